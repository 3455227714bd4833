"""JDBC reads and transactional writes for relational databases."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.sources.scratch import generate_scratch_path

CHUNK_ROWS = 1_000_000
_JDBC_CONFIG_PREFIX = "spark.viewmart.jdbc"
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``.

    Both may contain credentials, so they are excluded from ``repr``. ``connections`` limits concurrent write tasks.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.viewmart.jdbc.url``; other ``spark.viewmart.jdbc.*`` keys are properties."""
        prefix = f"{_JDBC_CONFIG_PREFIX}."
        config = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in config:
            return None
        return cls(
            config.pop("url"),
            connections=int(config.pop("connections", cls.connections)),
            properties=config,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database for trial runs. It opens no port, so it requires a local-mode
        session whose tasks run in the same process."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {_JDBC_CONFIG_PREFIX}.url"
            )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            f"jdbc:derby:memory:viewmart{uuid.uuid4().hex};create=true", connections=4
        )

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def append(self, df: DataFrame, table: str, chunk_rows: int = CHUNK_ROWS) -> None:
        """Append rows exactly once, creating the table if needed. ``df`` is read twice, so materialize it first.

        Each chunk of about ``chunk_rows`` rows is one transaction. Until a multi-chunk load completes, a progress table
        named after the data's checksum tracks committed chunks, so retrying with the same data loads only the rest.
        """
        spark = df.sparkSession
        row_hash = F.xxhash64(*[df[i] for i in range(len(df.columns))])
        row_count, checksum = df.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(20)"))
        ).first()
        if row_count <= chunk_rows:
            self._load(df, table, row_count)
            return
        num_chunks = -(-row_count // chunk_rows)
        folder = generate_scratch_path(spark, "chunks")
        df.withColumn("load_chunk", F.pmod(row_hash, num_chunks)).write.partitionBy(
            "load_chunk"
        ).parquet(folder)
        chunked_df = spark.read.parquet(folder)
        progress_table = f"{table}_{(int(checksum) + num_chunks) % 2**48:012x}"
        self._write(chunked_df.select("load_chunk").limit(0), progress_table, "append")
        loaded_chunks = {
            row.load_chunk
            for row in self.query(spark, f"SELECT * FROM {progress_table}").collect()
        }
        for chunk_id, chunk_size in sorted(
            chunked_df.groupBy("load_chunk").count().collect()
        ):
            if chunk_id not in loaded_chunks:
                chunk_df = chunked_df.filter(F.col("load_chunk") == chunk_id).drop(
                    "load_chunk"
                )
                self._load(
                    chunk_df,
                    table,
                    chunk_size,
                    f"INSERT INTO {progress_table} VALUES ({chunk_id})",
                )
        self._execute(spark, f"DROP TABLE {progress_table}")

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows in one transaction. The table is not dropped, so grants and indexes are preserved."""
        self._load(df, table, df.count(), f"DELETE FROM {table}")

    def even_cuts(self, df: DataFrame, column: str) -> list[float]:
        """Return bounds on a numeric column that split ``df`` into ``connections`` partitions of similar size."""
        quantiles = [i / self.connections for i in range(self.connections)]
        return (df.agg(F.percentile_approx(column, quantiles)).first()[0] or [])[1:]

    def query(
        self,
        spark: SparkSession,
        sql: str,
        partition_column: str = "",
        partition_bounds: Sequence[float] = (),
    ) -> DataFrame:
        """Run a SQL query in the database and return the result.

        Given a numeric ``partition_column`` and ``partition_bounds``, each range is read by a separate task.
        """
        predicates = None
        if partition_column and partition_bounds:
            column = self.quote(spark, partition_column)
            bounds = sorted(set(partition_bounds))
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *[
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ],
                f"{column} >= {bounds[-1]}",
            ]
        # Disable predicate pushdown: many databases ignore case or trailing spaces when comparing strings.
        properties = {
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url,
            f"({sql}) result_rows",
            predicates=predicates,
            properties=properties,
        )

    def _load(
        self, df: DataFrame, table: str, expected_count: int, *pre_statements: str
    ) -> None:
        """Load a new staging table and copy it to the target in one transaction, committing if the row count matches.

        Each task commits independently, so a task retried after executor loss can insert duplicate rows.
        """
        spark = df.sparkSession
        staging_table = generate_table_name(table)
        columns = ", ".join(self.quote(spark, column) for column in df.columns)
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
        )
        self._write(df.limit(0), table, "append")
        self._write(df.limit(0), staging_table, "errorifexists")
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._write(df, staging_table, "append")
                if self._execute(
                    spark, *pre_statements, insert_sql, last_count=expected_count
                ):
                    return
                self._execute(spark, f"DELETE FROM {staging_table}")
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows; {table} is unchanged"
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode, options)

    def _execute(
        self, spark: SparkSession, *statements: str, last_count: int | None = None
    ) -> bool:
        """Run statements in one transaction and return whether it was committed.

        If ``last_count`` is given, roll back unless the last statement affects exactly that many rows.
        """
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                update_counts = [
                    connection.createStatement().executeLargeUpdate(statement)
                    for statement in statements
                ]
                if last_count not in (None, update_counts[-1]):
                    return False
                connection.commit()
                return True
            finally:
                connection.rollback()


def generate_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def resolve_database(spark: SparkSession) -> Database:
    """Return the database from the session config, falling back to an empty embedded one."""
    return Database.from_settings(spark) or Database.embedded(spark)
