"""CSV exports that are compatible with other tools and round-trip without data loss.

Files are UTF-8 with a header and follow RFC 4180. Null is written as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmart.sources import files

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read CSV exports with an explicit schema. The job fails if a header or value does not match it."""
    # Spark reads fields equal to nullValue as null and substitutes nullValue for unquoted empty fields. With a
    # random sentinel that occurs in no file, only unquoted empty fields become null and "" stays an empty string.
    reader = spark.read.schema(schema).options(**DIALECT, nullValue=uuid.uuid4().hex)
    return reader.options(
        multiLine="true", mode="FAILFAST", enforceSchema="false", **options
    ).csv(paths)


@dataclass(frozen=True)
class CsvExport:
    """Output folder and write options for a CSV export.

    Tasks write part files in parallel unless ``single_file`` is set, which is only suitable for results small enough
    for one task. Writing to an existing folder fails unless ``replace`` is set.
    """

    folder: str
    single_file: bool = False
    replace: bool = False

    def check_target(self, spark: SparkSession) -> None:
        """Validate the output folder, failing fast if ``write`` would reject it."""
        if self.replace:
            files.check_safe_to_overwrite(spark, self.folder)
        elif files.exists(spark, self.folder):
            raise FileExistsError(f"the export folder {self.folder} already exists")

    def write(self, rows: DataFrame) -> None:
        self.check_target(rows.sparkSession)
        output_df = rows.repartition(1) if self.single_file else rows
        output_df.write.mode("overwrite" if self.replace else "errorifexists").options(
            **DIALECT
        ).csv(self.folder)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return read_csv(spark, self.folder, schema)
