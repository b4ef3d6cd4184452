"""Session settings and the shared working folder.

Jobs that cut lineage or keep state (checkpointed frames, streaming state,
versioned result tables) write below the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it gets a fresh temporary folder, so tests and laptops work
while a cluster never silently writes to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# Settings suited to the line-table jobs: adaptive execution coalesces the
# small post-aggregation partitions and splits skewed join partitions; the
# RocksDB state store keeps streaming de-duplication state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyframe", extra: dict[str, str] | None = None) -> SparkSession:
    """Session with ``RECOMMENDED_CONF`` plus ``extra`` settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    Reads ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``). A local-mode session without one gets a new
    temporary folder; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saver(spark: SparkSession, purpose: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes rows to a new shared folder and returns them as read from there.

    The shuffle files that the rows took are removed as soon as they are
    written. Otherwise those of all rounds of a loop stay on disk until the
    driver next collects garbage.
    """
    folder, saved = scratch_dir(spark, purpose), count()

    def save(rows: DataFrame) -> DataFrame:
        path, before = f"{folder}/{next(saved)}", spark.conf.get(_FREE_SHUFFLES, "false")
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            rows.write.parquet(path)
        finally:
            spark.conf.set(_FREE_SHUFFLES, before)
        return spark.read.schema(rows.schema).parquet(path)

    return save
