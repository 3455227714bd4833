"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    read_table_rows,
)
from viewmart.llm import queries
from viewmart.llm.pii import find_pii, redact_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda s: s[1],
    )


def collect_pii_spans(spark, texts):
    return [
        row.spans for row in find_pii(make_numbered_documents(spark, texts)).collect()
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = "a _ @ . . - + ( ) 0 7 25 256 0001 4111111 11 x@y.z 1.2.3 😀 \ufeff test".split() + [
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices("0123456789 -+", k=60)) for _ in range(500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1",
    ]
    expected = [reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == PATTERNS.keys()
    assert [
        [span[:3] for span in spans if span.kind in PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ] == expected


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.7)],
        "IBAN: NL91ABNA0417164300": [("iban", 1.0)],
        "IBAN: NL92ABNA0417164300": [],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "4111 1111 1111 1111 is the order": [("card", 0.5)],
        "card 4111 1111 1111 1112": [],
        "my SSN is 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing 123456780": [("routing", 0.55)],
        "routing 123456781": [],
        "call (202) 555-0142": [("local_phone", 0.65)],
        "recalled (202) 555-0142": [],
        "call +1 (202) 555-0142": [("phone", 1.0)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 100_000,
        "7" * 400_000,
        "é a@b.c" * 20_000,
    ]
    (
        spaced_digit_spans,
        letter_spans,
        long_domain_spans,
        digit_spans,
        repeated_email_spans,
    ) = collect_pii_spans(spark, texts)
    assert spaced_digit_spans == letter_spans == digit_spans == [] and [
        span.end for span in long_domain_spans
    ] == [200_003]
    assert [span.start for span in repeated_email_spans] == list(range(2, 140_000, 7))


def test_redaction_masks_overlapping_spans_once(spark):
    texts = ["😀 a@b.co\ufeff and root@10.0.0.1, 10.0.0.2!", "nothing", None]
    redacted = find_pii(make_numbered_documents(spark, texts)).select(
        redact_spans("text", F.col("spans"))
    )
    assert [row[0] for row in redacted.collect()] == [
        "😀 <EMAIL>\ufeff and <EMAIL>, <IP>!",
        "nothing",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert [
        row.spans for row in find_pii(make_edge_case_documents(spark)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert find_pii(make_numbered_documents(spark, [])).isEmpty()


def test_corpus_spans_match_reference_without_python_udf_or_shuffle(
    spark, medium_data, capsys
):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = queries.pii_spans(spark, medium_data)
    assert_rows_equal(
        result.drop("spans"),
        [
            build_expected_row(*row)
            for row in read_table_rows(medium_data, "documents", "doc_id", "text")
        ],
    )
    result.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
