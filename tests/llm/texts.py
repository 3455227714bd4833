"""Synthetic text and DataFrame helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta ko mi su ne ra yo ki no ha".split(),
    "bb": "sch ung ei ber lich tz ö keit pf au".split(),
    "cc": "да ни ко ст ро ви ен ша лю за".split(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score Size row_key key times leaks spans kept n_words origin count col label rank a.b".split()


def prose(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# (doc_id, text, lang, source): covers nulls in every column, blank and very long texts, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, prose(1, 80), "aa", "web"),
    (1, prose(1, 80), "aa", "web"),
    (1, prose(2, 60, "bb"), "bb", "web"),
    (2, None, "aa", "web"),
    (3, "", None, "books"),
    (4, " \t\n\r\x0b\x0c", "bb", None),
    (5, prose(3, 40_000), "aa", "books"),
    (None, prose(4, 50, "bb"), "bb", None),
    (None, None, None, None),
    (6, "😀 no\u00a0break \x00 İß", None, "web"),
    (2**63 - 1, "12345 !?", "aa", "books"),
    (-(2**63), "x" * 50_000, None, "books"),
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 1
) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    column_names, rows = [column.split()[0] for column in schema.split(",")], list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    df = spark.createDataFrame(pa.table(columns), schema)
    return df.coalesce(1) if partitions == 1 else df.repartition(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 1
) -> DataFrame:
    return table(
        spark, "doc_id long, text string, lang string, source string", rows, partitions
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 1
) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts), partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS, partitions=3))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_gradients(weights: dict, loss_fn, gradients: dict) -> None:
    """Check each weight array's gradient against a central difference of ``loss_fn`` along a random direction."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        direction = rng.normal(size=values.shape) * (values != 0)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: values + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert np.isclose(
            (loss_plus - loss_minus) / 2e-6,
            (gradients[name] * direction).sum(),
            rtol=1e-4,
            atol=1e-9,
        ), name
