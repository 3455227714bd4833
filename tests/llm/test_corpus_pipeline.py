from collections import Counter

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_table_rows,
    table,
    add_conflicting_columns,
)
from viewmart.llm.token_files import read_token_files
from viewmart.sources.scratch import materialize


def run_stages(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, folder), name))
    return results


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    question = prose(50, 30, "bb")
    table(spark, "item_id long, text string", [(1, question)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    injected_rows = [
        (20, prose(20, 200), "aa", "web"),
        (21, prose(20, 200) + " more", "aa", "books"),
        (22, f"{prose(22, 90, 'bb')} {question}", "bb", "web"),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + injected_rows))
    results = run_stages(spark, docs, str(tmp_path))
    assert all(result.columns == docs.columns for result in results[:-1])

    identified, deduplicated, decontaminated, mixed, tokenised = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert identified == Counter([1, 1, 1, 5, None, 6, -(2**63), 20, 21, 22])
    assert identified - deduplicated == Counter(
        [1, 21]
    ) and deduplicated - decontaminated == Counter([22])
    assert (mixed[1], mixed[20], mixed[None], mixed[5]) == (
        6,
        3,
        3,
        1,
    ) and tokenised == mixed


def test_all_stages_handle_empty_input(spark, small_data):
    assert all(
        result.isEmpty()
        for result in run_stages(spark, documents(spark, []), small_data)
    )


def test_pipeline_writes_deduplicated_corpus_as_contiguous_tokens(
    spark, small_data, tmp_path
):
    rows = sorted(
        corpus_pipeline.run(spark, small_data, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert read_token_files(spark, str(tmp_path)).count() == len(rows)
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    texts = dict(read_table_rows(small_data, "documents", "doc_id", "text"))
    output_ids = {row.doc_id for row in rows}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )
