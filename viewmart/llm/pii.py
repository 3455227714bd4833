"""Detect and redact PII using only Spark SQL functions.

Regular expressions find candidate spans, checksums validate them, and context words adjust their score. Everything
runs in a single projection, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.llm.expressions import array_sum, let, running_sums
from viewmart.llm.rows import with_struct_fields

CONTEXT_CHARS = 40
SUPPORT_POINTS, DOUBT_POINTS = 30, 20
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "serial",
    "order",
    "invoice",
    "isbn",
    "tracking",
)


def _extract_digits(value: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(value, F.lit("[0-9]"), 0),
        lambda digit: F.ascii(digit) - ord("0"),
    )


def passes_luhn(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_digits(value)),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return array_sum(terms) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum (ISO 13616): with the first four characters moved to the end and A-Z mapped to 10-35,
    the number modulo 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character >= "A", 100).otherwise(10)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(14, 19) & passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(10, 15)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _is_routing_number(value: Column) -> Column:
    weights = F.lit([3, 7, 1])
    return (
        array_sum(
            F.transform(_extract_digits(value), lambda digit, i: digit * weights[i % 3])
        )
        % 10
        == 0
    )


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII. Leftmost non-overlapping matches of the Java regex ``pattern`` that pass
    ``confirm`` get a base score of ``points`` out of 100, boosted by nearby ``support`` words. ``needs`` is a cheap
    prefilter regex: texts that do not match it are skipped."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    points: int
    support: tuple[str, ...]
    needs: str = "[0-9]"


_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")

# Possessive quantifiers prevent stack overflows on long runs, and lookbehinds avoid rescanning a run from each of its
# characters. The first five kinds meet the default threshold without context; the others need a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        80,
        ("email", "mail", "contact", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        70,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card,
        70,
        ("card", "credit", "debit", "visa", "mastercard"),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 70, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        passes_mod_97,
        70,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        35,
        ("ssn", "social security"),
    ),
    Recognizer("routing", r"\b[0-9]{9}\b", _is_routing_number, 25, ("routing", "aba")),
    Recognizer(
        "local_phone",
        r"(?<![+0-9(][ .-]?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 for constant-time indexing by code point; slicing a string scans it from the start."""
    return F.encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
    return F.decode(
        F.concat(byte_order_mark, F.substring(utf32, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )


def _find_candidate_spans(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    """Return ``start, rank, end, value`` for every match. Offsets are running sums of the match and gap lengths."""
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def find_matches(
        prefilter_hits: Column, rank: int, recognizer: Recognizer
    ) -> Column:
        values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        gaps = F.split(text, recognizer.pattern)
        return let(
            F.when(prefilter_hits[prefilters.index(recognizer.needs)], values),
            lambda matches: F.when(
                F.size(matches) > 0,
                F.struct(
                    F.lit(rank).alias("rank"),
                    matches.alias("values"),
                    gaps.alias("gaps"),
                ),
            ),
        )

    def to_spans(result: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"),
                result["rank"].alias("rank"),
                end.alias("end"),
                value.alias("value"),
            )

        strides = F.transform(
            result["values"],
            lambda value, i: F.length(result["gaps"][i]) + F.length(value),
        )
        return F.zip_with(result["values"], running_sums(strides), build_span)

    results = let(
        F.array(*[text.rlike(pattern) for pattern in prefilters]),
        lambda prefilter_hits: F.array(
            *[
                find_matches(prefilter_hits, rank, recognizer)
                for rank, recognizer in enumerate(recognizers)
            ]
        ),
    )
    return F.flatten(F.transform(F.array_compact(results), to_spans))


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if ``context`` contains any of ``words`` as a whole word, otherwise 0."""
    alternatives = "|".join(map(re.escape, words)) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")


def _sanitize_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of ``kind, start, end, score`` structs, sorted by start and then by recognizer order.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds may overlap. A match
    that fails validation is dropped without retrying its substrings. Null text yields no spans.
    """

    def select_by_kind(
        span: Column, build_expr: Callable[[Recognizer], Column]
    ) -> Column:
        return F.coalesce(
            *[
                F.when(span["rank"] == rank, build_expr(recognizer))
                for rank, recognizer in enumerate(recognizers)
            ]
        )

    def score_span(span: Column, utf32: Column) -> Column:
        start, end = span["start"], span["end"]
        left_context = _slice_utf32(
            utf32, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        points = let(
            F.concat_ws(
                " ", left_context, _slice_utf32(utf32, end, end + CONTEXT_CHARS)
            ),
            lambda context: select_by_kind(
                span,
                lambda r: r.points
                + SUPPORT_POINTS * _contains_any_word(context, r.support),
            )
            - DOUBT_POINTS * _contains_any_word(context, NEGATIVE_CONTEXT_WORDS),
        )
        kind = F.lit([r.kind for r in recognizers])[span["rank"]]
        score = F.least(points, F.lit(100)) / 100
        return F.struct(
            kind.alias("kind"),
            start.alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    def detect_spans(clean_text: Column) -> Column:
        def score_spans(spans: Column) -> Column:
            encoded = F.when(F.size(spans) > 0, _encode_utf32(clean_text))
            return let(
                encoded,
                lambda utf32: F.transform(spans, lambda span: score_span(span, utf32)),
            )

        candidates = F.sort_array(_find_candidate_spans(clean_text, recognizers))
        return let(
            F.filter(
                candidates,
                lambda span: select_by_kind(span, lambda r: r.confirm(span["value"])),
            ),
            score_spans,
        )

    return F.filter(
        let(_sanitize_utf8(text), detect_spans), lambda span: span["score"] >= min_score
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace a ``spans`` column with the ``pii_spans`` of ``text``. All rows are preserved, including
    duplicates and rows with nulls in other columns."""
    return with_struct_fields(
        docs, F.struct(pii_spans("text", recognizers, min_score).alias("spans"))
    )


def redact_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span in the text with ``<KIND>``. Overlapping spans share one mask; null text stays null."""

    def redact(utf32: Column) -> Column:
        def append_mask(acc: Column, span: Column) -> Column:
            segment = F.concat(
                _slice_utf32(utf32, acc["end"], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            redacted = F.when(
                span["start"] >= acc["end"], F.concat(acc["text"], segment)
            ).otherwise(acc["text"])
            return F.struct(
                redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
            )

        def append_tail(acc: Column) -> Column:
            return F.concat(
                acc["text"],
                _slice_utf32(utf32, acc["end"], F.length(_sanitize_utf8(text))),
            )

        return F.aggregate(
            spans,
            F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
            append_mask,
            append_tail,
        )

    return F.coalesce(
        F.when(F.size(spans) > 0, let(_encode_utf32(_sanitize_utf8(text)), redact)),
        text,
    )
