"""Versioned Parquet tables for idempotent incremental merges.

A streaming sink or a daily batch job updates a result table once per batch.
Each update writes a complete new version of the table into a folder of its
own and then adds one row to the table's commit log, a small Parquet table of
versions and folders. Readers take the logged version with the largest batch
id. A job that stops half-way leaves the log, and so the previous version, as
it was, and because a batch id is logged once, replaying a batch after a
restart changes nothing.

A table that only ever grows by sums needs no complete versions: each batch adds
its own rows, and readers combine them (``GrowingTable``).

Old versions are kept (they are the table's history); failed attempts leave
folders that no log names, which readers never see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# After so many batches one of them writes the combined rows of all.
BATCHES_PER_SUMMARY = 32


class CommitLog:
    """Which folder holds each finished version of something stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Folder of each version; empty when nothing was committed yet."""
        try:
            rows = self.spark.read.schema("version bigint, folder string").parquet(f"{self.path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {version: f"{self.path}/{folder}" for version, folder in sorted(map(tuple, rows))}

    def new_folder(self, version: int) -> str:
        """A folder for one attempt at writing a version."""
        return f"{self.path}/v{version:012d}-{uuid.uuid4().hex}"

    def commit(self, version: int, folder: str) -> None:
        """Make what was written to ``folder`` visible, all at once."""
        entry = self.spark.createDataFrame([(version, folder.rsplit("/", 1)[1])], "version bigint, folder string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


class VersionedTable:
    """A table stored as successive complete versions under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._log = CommitLog(spark, path)

    def has_version(self, batch_id: int) -> bool:
        return batch_id in self._log.committed()

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` if given); empty if none."""
        versions = {v: folder for v, folder in self._log.committed().items() if before is None or v < before}
        return self.read([versions[max(versions)]] if versions else [])

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def all_versions(self, before: int | None = None, since: int = 0) -> DataFrame:
        """The rows of all committed versions together (from ``since`` on, older than ``before`` if given)."""
        return self.read([
            folder for v, folder in self._log.committed().items() if v >= since and (before is None or v < before)])

    def versions(self) -> list[int]:
        """The batch ids committed so far."""
        return list(self._log.committed())

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as the version of ``batch_id``; False when that version already exists."""
        if self.has_version(batch_id):
            return False
        folder = self._log.new_folder(batch_id)
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        self._log.commit(batch_id, folder)
        return True


class AppendLog:
    """A table that grows by one committed slice per batch, written once per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._slices = VersionedTable(spark, path, schema)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        return self._slices.commit(batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """All committed slices (of batches older than ``before`` if given)."""
        return self._slices.all_versions(before)


class GrowingTable:
    """A table of combined rows to which each batch adds only its own.

    ``combine`` merges rows of equal keys, in any order and grouping. Every
    ``BATCHES_PER_SUMMARY``-th batch id writes the combined rows of all batches
    up to it instead of its own, so readers never combine more slices than
    that, and most batches write no more than they bring.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame]):
        self._slices = VersionedTable(spark, path, schema)
        self._combine = combine

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows of one batch; does nothing if that batch was added before."""
        if self._slices.has_version(batch_id):
            return
        if _is_summary(batch_id):
            rows = self._combine(self._all(batch_id).unionByName(rows))
        self._slices.commit(batch_id, rows)

    def versions(self) -> list[int]:
        """The batch ids added so far."""
        return self._slices.versions()

    def _all(self, before: int | None) -> DataFrame:
        earlier = [v for v in self._slices.versions() if before is None or v < before]
        return self._slices.all_versions(before, since=max(filter(_is_summary, earlier), default=0))

    def read(self, before: int | None = None) -> DataFrame:
        """The combined rows of all batches (older than ``before`` if given)."""
        return self._combine(self._all(before))


def _is_summary(batch_id: int) -> bool:
    return batch_id % BATCHES_PER_SUMMARY == BATCHES_PER_SUMMARY - 1
