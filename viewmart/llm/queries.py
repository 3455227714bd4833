"""Queries that run each text operator with production settings over a full table in a data directory."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmart.functions.categories import sum_columns
from viewmart.llm import (
    chat,
    decontamination,
    extraction,
    jaccard,
    language,
    mixing,
    pii,
    quality_model,
    quality_rules,
    token_files,
)
from viewmart.sources.scratch import generate_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MIN_QUALITY_SCORE = 0.3
BASE_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, component and link count at a Jaccard threshold of 0.8."""
    components = jaccard.jaccard_components(read_table(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good. The ``held_out`` fold (1/5) is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    scored = quality_model.score_quality(
        docs, quality_model.fit_quality_model(docs, labels)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def _decode_sections(sections: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    """Parse formatted sections into ``turns`` (role and text lines), ``loss`` (text in the loss mask) and sizes."""
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = sections.withColumns(
        {
            "turns": template.read_turns(formatted),
            "loss": F.array_join(template.read_loss_texts(formatted, spans), ""),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "section",
        F.array_join(lines, "").alias("turns"),
        "loss",
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )


def conversation_digests(events: DataFrame, rewind: bool = True) -> DataFrame:
    """Format an event log, parse it back, and hash each conversation's turns and the text in its loss mask.

    Hashing needs the full text in one row. Single-section conversations are hashed in the partition that formatted
    them, so only the text of multi-section conversations is shuffled for concatenation.
    """
    template = chat.ChatTemplate()
    sections = _decode_sections(
        chat.render_sections(chat.reconstruct_messages(events, rewind), template),
        template,
    )
    section_keys = events.select(chat.section_key().alias("section")).distinct()
    multi_section_keys = section_keys.withColumn(
        "divided", F.count("*").over(Window.partitionBy("section.conv_id")) > 1
    ).filter("divided")

    def build_digest(col_name: str) -> Column:
        part = (
            F.when(F.col("divided"), F.col(col_name))
            .otherwise(F.sha2(col_name, 256))
            .alias("part")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("section.number", part)))["part"], ""
        )
        return (
            F.when(F.bool_or("divided"), F.sha2(concatenated, 256))
            .otherwise(concatenated)
            .alias(f"{col_name}_sha256")
        )

    conversations = sections.join(multi_section_keys, "section", "left").groupBy(
        F.col("section.conv_id").alias("conv_id")
    )
    n_turns, loss_chars, formatted_chars = sum_columns(
        "n_turns", "loss_chars", "formatted_chars"
    )
    return conversations.agg(
        n_turns,
        build_digest("turns"),
        loss_chars,
        build_digest("loss"),
        formatted_chars,
    )


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.fit_block_model(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts, quality filter result and compression metrics."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    compression_cols = [
        "band",
        "ratio",
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    ]
    results = quality_rules.apply_quality_rules(read_table(spark, sf_dir, "documents"))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", *compression_cols
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the ``BASE_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and score. The ``held_out`` fold (1/3) is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that quote the benchmark, with item counts and comma-separated ``item:start:end:edits`` spans."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    spans = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return decontamination.find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.array_join(spans, ",").alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).drop(
        "row_key"
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a scratch directory that exists for the lifetime of the application. ``tokenizer_dir``
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or generate_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, END_ID, by_word=True
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full corpus as token shards and return each document's offset, length and checksum."""
    return export_tokens(read_table(spark, sf_dir, "documents"))
