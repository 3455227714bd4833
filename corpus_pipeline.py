"""Build a mixed, tokenised training corpus from raw documents: ``spark-submit corpus_pipeline.py DATA TOKENS``.

Each stage consumes the previous stage's output, and all but the last return input rows unchanged, including any extra
columns. Stage outputs are materialized in shared scratch storage, so executor loss never recomputes an earlier stage.
All stages accept an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from viewmart.llm import decontamination, jaccard, language, mixing
from viewmart.llm.queries import SOURCE_WEIGHT_CYCLE, export_tokens, read_table
from viewmart.session import build_session
from viewmart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop texts that are null, have no letters or are not mostly
    in a known language. A null ``lang`` alone does not drop a row, but with no labels no language is recognised.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster. Identical rows are deduplicated;
    otherwise, texts without words never count as duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain passages from the data folder's benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source, including null, has its target share of the word count. Upsampled rows keep
    their id, and texts without words are dropped."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token shards, treating null text as empty and sorting null ids last. Return each row's offset,
    length and checksum as read back from the shards."""
    return export_tokens(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run the stages in order on a data folder's ``documents`` table. Without a ``token_folder``, shards are written to
    scratch storage and exist only for the lifetime of the application."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        docs = materialize(stage(spark, docs, sf_dir, **options), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn documents into token shards.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="new folder for the token shards")
    args = parser.parse_args()
    result_df = run(build_session("corpus pipeline"), args.data, args.tokens)
    doc_count, token_count = result_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents and {token_count} tokens are in {args.tokens}")


if __name__ == "__main__":
    main()
