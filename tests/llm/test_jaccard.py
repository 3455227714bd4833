import itertools
import random

import duckdb
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    table,
    split_on_whitespace,
)
from viewmart.llm import parcels, queries
from viewmart.llm.jaccard import drop_near_duplicates, jaccard_components

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_components(rows, width=5, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    component_ids, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: low if label == high else label
                for key, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicates(seed):
    """Generate near duplicates of one text, a chain of sliding windows, growing prefixes and small-vocabulary texts."""
    rng = random.Random(seed)
    base_words = prose(seed, 90).split()
    long_doc_words = prose(seed + 1, 500).split()
    texts = [" ".join(long_doc_words[start : start + 60]) for start in range(0, 300, 6)]
    texts += [" ".join(long_doc_words[400 : 400 + length]) for length in range(1, 40)]
    texts += [" ".join(rng.choices("abC", k=rng.randint(1, 12))) for _ in range(80)]
    for copy_index in range(150):
        words = list(base_words)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(
                ["common", f"own{copy_index}", ""]
            )
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_records, most_parcels", [(5, 80, 8, 3), (2, 50, 1024, 4096)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, block_records, most_parcels
):
    monkeypatch.setattr(parcels, "MOST_PARCELS", most_parcels)
    texts = generate_near_duplicates(width)
    components_df = jaccard_components(
        make_numbered_documents(spark, texts, partitions=4),
        width,
        percent,
        block_records,
    )
    assert_rows_equal(
        components_df.select(RESULT_COLUMNS),
        brute_force_components(enumerate(texts), width, percent),
    )


def test_stored_corpus_components_match_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert_rows_equal(queries.near_duplicate_components(spark, medium_data), expected)


def test_handles_threshold_boundary_short_texts_casing_and_null_ids(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A B c d e f g h"),
        (3, "a b c d e f g"),
        (4, "É x"),
        (5, "é x"),
        (6, " é\tX\n"),
        (None, "é x"),
        (None, "alone"),
        (7, ""),
        (8, ""),
    ]
    assert_rows_equal(
        jaccard_components(table(spark, "doc_id long, text string", rows)).select(
            RESULT_COLUMNS
        ),
        [
            (1, 5, 1, 1),
            (2, 4, 1, 1),
            (3, 3, 3, 0),
            (4, 1, 4, 0),
            (5, 1, 5, 2),
            (6, 1, 5, 2),
            (None, 1, 5, 2),
        ]
        + [(None, 1, None, 0), (7, 0, 7, 0), (8, 0, 8, 0)],
    )


def test_removes_only_the_duplicate_from_edge_case_rows(spark):
    assert_rows_equal(
        drop_near_duplicates(make_edge_case_documents(spark)),
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS[1:]],
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_components(make_numbered_documents(spark, [])).isEmpty()
