import base64
import random
from collections import Counter

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    split_on_whitespace,
)
from viewmart.llm import queries
from viewmart.llm.quality_rules import (
    CompressionBands,
    fit_compression_bands,
    apply_quality_rules,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_noise(seed, n_words):
    """Generate deliberately incompressible text from random bytes."""
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def generate_form_lines(n_lines):
    return "\n".join(
        f"customer_reference {i} awaiting_confirmation unchanged"
        for i in range(n_lines)
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "é#\n",
        "\n",
        " \r\n",
        "😀|\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    repeated_phrase = " ".join(f"r{i}" for i in range(15))
    texts += [
        prose(1, 19),
        prose(1, 20),
        *[
            f"{repeated_phrase} {prose(2, n_filler_words)} {repeated_phrase}"
            for n_filler_words in (70, 69)
        ],
    ]
    expected = [reference_counts(*row) for row in enumerate(texts)]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_rows_equal(
        apply_quality_rules(make_numbered_documents(spark, texts)).select(
            COUNT_COLUMNS
        ),
        expected,
    )


def test_compression_bands_reject_junk_that_passes_base_rules(spark):
    texts = {
        "prose": prose(1, 900),
        "repetitive": generate_form_lines(200),
        "incompressible": generate_noise(1, 200),
        "repetitive_chunks": generate_noise(2, 150) + "\n" + generate_form_lines(140),
        "incompressible_chunks": prose(3, 1000) + " " + generate_noise(3, 130),
    }
    rows = apply_quality_rules(make_numbered_documents(spark, texts.values())).collect()
    assert [(row.band, row.base_failed, row.kept) for row in rows] == [
        (band, False, band == "prose") for band in texts
    ]


def test_fitted_bands_adapt_to_writing_system_and_ignore_duplicates(spark):
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x4E00, 0x9FFF)] + [
        chr(code_point) for code_point in range(0x21, 0x7F)
    ] * 400
    cjk_texts = [
        " ".join("".join(rng.choices(characters, k=20)) for _ in range(30))
        for _ in range(40)
    ]
    docs = make_numbered_documents(spark, cjk_texts + [generate_form_lines(19)] * 100)
    assert not any(row.kept for row in apply_quality_rules(docs).collect())
    assert [
        row.kept
        for row in apply_quality_rules(docs, fit_compression_bands(docs)).collect()
    ] == [True] * 40 + [False] * 100


def test_handles_edge_case_rows_and_empty_input(spark):
    result = apply_quality_rules(make_edge_case_documents(spark))
    assert_rows_equal(
        result.select(COUNT_COLUMNS),
        [reference_counts(*row[:2]) for row in EDGE_CASE_ROWS],
    )
    assert result.filter("kept = base_failed").isEmpty()
    assert (
        apply_quality_rules(make_numbered_documents(spark, [])).isEmpty()
        and fit_compression_bands(make_numbered_documents(spark, []))
        == CompressionBands()
    )


def test_quality_filter_retains_high_quality_corpus_documents(spark, medium_data):
    result = queries.quality_filter_results(spark, medium_data)
    document_rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    assert_rows_equal(
        result.select(COUNT_COLUMNS), [reference_counts(*row) for row in document_rows]
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            medium_data, "labels", "doc_id", "quality"
        )
        if quality
    }
    out_of_band_ids = {
        row.doc_id for row in result.filter("NOT base_failed AND NOT kept").collect()
    }
    assert len(high_quality_ids & out_of_band_ids) <= len(high_quality_ids) / 100
