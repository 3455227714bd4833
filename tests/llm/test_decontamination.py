import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    table,
)
from viewmart.llm import qgrams, queries
from viewmart.llm.decontamination import drop_contaminated, find_leaks
from viewmart.llm.qgrams import BenchmarkIndex, MatchRule

ITEMS_SCHEMA = "item_id long, text string"
LONG_PASSAGE_RULE = MatchRule(passage_chars=100, edits=10, stride=20)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, by full dynamic programming."""
    code_points = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (code_points != ord(character)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def reference_min_edits(item, text, rule):
    length = min(len(item), rule.passage_chars)
    starts = [*range(0, len(item) - length, rule.stride), len(item) - length]
    edits = min(
        substring_edit_distance(item[start : start + length], text) for start in starts
    )
    return edits if edits <= rule.edit_budget(length) else None


def corrupt_text(text, edits, rng):
    """Apply up to ``edits`` random character insertions, deletions or substitutions."""
    characters = list(text)
    for _ in range(edits):
        position = rng.randrange(len(characters) + 1)
        characters[position : position + rng.randint(0, 1)] = rng.choices(
            "abcd", k=rng.randint(0, 1)
        )
    return "".join(characters)


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(),
        LONG_PASSAGE_RULE,
        MatchRule(30, 4, stride=7, q=4),
        MatchRule(12, 0, 1, 5),
    ],
)
@pytest.mark.parametrize("hits_at_once", [50, 1 << 18])
def test_qgram_search_matches_full_alignment(rule, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(rule.q)

    def random_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = [
        random_letters(round(ratio * rule.passage_chars))
        for ratio in (0.1, 0.5, 0.8, 1, 1.7)
    ]
    texts = [
        random_letters(edits % 2 * 40)
        + corrupt_text(item[rng.randint(0, 2) :], edits, rng)
        + random_letters(edits % 3 * 9)
        for item in items
        for edits in range(0, 2 * rule.edits + 4)
    ]
    actual = {}
    for text, item, _, _, edits in BenchmarkIndex(items, rule).search(texts).tolist():
        actual[text, item] = min(edits, actual.get((text, item), edits))
    expected = {
        (t, i): reference_min_edits(item, text, rule)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert actual and actual == {
        pair: edits for pair, edits in expected.items() if edits is not None
    }


def test_finds_reformatted_partial_and_trailing_leaks_regardless_of_block_size(spark):
    first = prose(1, 40, "bb")
    second = prose(2, 80, "cc")
    filler = prose(3, 50_000)
    texts = [
        f"😀  {first}",
        first.upper().replace(" ", ",\n"),
        f"x {second[100:240]} y",
        f"{filler} {second}",
    ]
    docs = make_numbered_documents(spark, [*texts, first[:60]])
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, first),
            (1, first),
            (None, second),
            (3, None),
            (4, ""),
            (5, "ta"),
            (6, "?!"),
        ],
    )
    single_block, multi_block = (
        find_leaks(docs, benchmark, LONG_PASSAGE_RULE, size).collect()
        for size in (10**6, 100)
    )
    assert single_block == sorted(multi_block)
    assert [[leak.item_id for leak in row.leaks] for row in single_block] == [
        [1],
        [1],
        [None],
        [None],
        [],
    ]
    assert (
        single_block[0].leaks == [(1, 3, 3 + len(first), 0)]
        and single_block[3].leaks[0].start == len(filler) + 1
    )


def test_default_rule_matches_all_70_char_excerpts_and_no_50_char_excerpts():
    item = prose(1, 60, "bb")
    excerpts = [
        item[start : start + length] for length in (70, 50) for start in range(100)
    ]
    assert set(BenchmarkIndex([item], MatchRule()).search(excerpts)[:, 0]) == set(
        range(100)
    )


def test_search_handles_repetitive_text_and_item():
    assert set(
        BenchmarkIndex(["ab" * 60], LONG_PASSAGE_RULE).search(
            ["ab" * 20_000, "ab" * 30]
        )[:, 0]
    ) == {0}


def test_edge_case_rows_preserve_columns_and_empty_tables_match_nothing(spark):
    benchmark = table(spark, ITEMS_SCHEMA, [(1, EDGE_CASE_ROWS[0][1])])
    expected = [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        drop_contaminated(make_edge_case_documents(spark), benchmark), expected[2:]
    )
    assert_rows_equal(
        drop_contaminated(
            make_edge_case_documents(spark), table(spark, ITEMS_SCHEMA, [])
        ),
        expected,
    )
    assert find_leaks(make_numbered_documents(spark, []), benchmark).isEmpty()


def test_rejects_rule_without_qgram_bound():
    with pytest.raises(ValueError):
        MatchRule(passage_chars=50, edits=10)


def test_flags_all_verbatim_leaks_in_stored_corpus(spark, medium_data):
    items = [text for (text,) in read_table_rows(medium_data, "benchmark", "text")]
    texts = read_table_rows(medium_data, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_data).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
