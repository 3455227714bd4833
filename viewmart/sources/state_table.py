"""A Parquet table with atomic commits, needed because each version is computed from the previous one."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmart.sources import files

RETAINED_COMMITS = 3
_UNPARTITIONED_KEY = "all"


class StateTable:
    """A single-writer table for upserts and running totals, optionally partitioned by a date or a number.

    A commit writes its rows to a new folder, then a numbered commit file that maps each partition to its current
    folder. Readers see the previous commit until that file exists, so an interrupted job can safely be rerun.
    The file also stores the job's ``progress``, such as the last day applied, so it updates atomically with the data.
    Always read through ``open(...).read()``, because the table folder also contains superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema)
        layout = {"schema": schema, "partition_by": partition_by}
        self._known = _read_latest_commit(spark, path) or layout | {
            "number": 0,
            "folders": {},
            "progress": {},
        }
        if not layout.items() <= self._known.items():
            raise ValueError(
                f"{path} holds a table with another layout: {self._known['schema']}"
            )
        self._last_use_of_own_folder: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StateTable:
        """Open the existing table at ``path`` with the schema and partitioning of its latest commit."""
        commit = _read_latest_commit(spark, path)
        if commit is None:
            raise FileNotFoundError(f"nothing has been committed to {path}")
        return cls(spark, path, commit["schema"], commit["partition_by"])

    def exists(self) -> bool:
        return self._latest()["number"] > 0

    def progress(self) -> dict:
        return self._latest()["progress"]

    def partitions(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._latest()["folders"]))

    def read(self, partitions: Iterable[date | int] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to ``partitions``. Empty before the first commit."""
        folders = self._latest()["folders"]
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        paths = [f"{self.path}/{folders[name]}" for name in sorted(selected_partitions)]
        reader = self.spark.read.schema(self.schema)
        if not paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def commit(
        self,
        rows: DataFrame,
        partitions: Iterable[date | int] | None = None,
        **progress: str | int,
    ) -> None:
        """Atomically replace the whole table, or only the given partitions, with ``rows``."""
        previous = self._latest()
        version = previous["number"] + 1
        folder = f"commit=c{version}-{uuid.uuid4().hex[:8]}"
        written = self._write(rows.select(self.schema.names), folder)
        unchanged = {}
        if partitions is not None:
            replaced = set(map(str, partitions))
            if not written.keys() <= replaced:
                raise ValueError(
                    f"rows fall outside the replaced partitions: {sorted(written.keys() - replaced)}"
                )
            unchanged = {
                name: path
                for name, path in previous["folders"].items()
                if name not in replaced
            }
        commit = previous | {
            "number": version,
            "folders": unchanged | written,
            "progress": progress,
        }
        files.create_text(self.spark, self._commit_file(version), json.dumps(commit))
        self._last_use_of_own_folder[folder] = version
        self._expire_own_folders(commit)

    def superseded_folders(self) -> list[str]:
        """List folders the latest commit does not reference. A retention job may delete them while no writer runs."""
        referenced = _get_referenced_folders(self._latest())
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("commit=") and name not in referenced
        ]

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        if rows.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"rows of {rows.schema.simpleString()} do not fit {self.schema.simpleString()}"
            )
        if self.partition_by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {_UNPARTITIONED_KEY: folder}
        rows.write.partitionBy(self.partition_by).parquet(f"{self.path}/{folder}")
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _expire_own_folders(self, commit: dict) -> None:
        """Delete superseded folders so that a long-running stream does not fill the disk. Only folders written by
        this instance are deleted, ``RETAINED_COMMITS`` commits after their last use, so in-flight reads can finish.
        """
        referenced = _get_referenced_folders(commit)
        for folder, last_used_version in list(self._last_use_of_own_folder.items()):
            if folder in referenced:
                self._last_use_of_own_folder[folder] = commit["number"]
            elif commit["number"] - last_used_version >= RETAINED_COMMITS:
                files.remove_own_folder(self.spark, f"{self.path}/{folder}")
                del self._last_use_of_own_folder[folder]

    def _latest(self) -> dict:
        """Return the latest commit, scanning forward from the cached one to avoid listing the whole commit log."""
        while files.exists(
            self.spark, next_commit_path := self._commit_file(self._known["number"] + 1)
        ):
            self._known = json.loads(files.read_text(self.spark, next_commit_path))
        return self._known

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"


def _read_latest_commit(spark: SparkSession, path: str) -> dict | None:
    names = [
        name
        for name in files.list_names(spark, f"{path}/_commits")
        if name.endswith(".json")
    ]
    return (
        json.loads(files.read_text(spark, f"{path}/_commits/{names[-1]}"))
        if names
        else None
    )


def _get_referenced_folders(commit: dict) -> set[str]:
    return {folder.partition("/")[0] for folder in commit["folders"].values()}
