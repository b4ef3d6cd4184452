"""Deliveries told apart from stragglers: files of one folder that landed close together.

A burst is a run of landings in one folder with less than ``PAUSE`` between
them. The job follows the landings as a stream. Of bursts that may still go on
it keeps the landings, one row per file and time; a burst that has been silent
for long enough is written to the finished ones and forgotten. The stream's
memory of lines already seen, which keeps copies from counting twice, is
dropped at the same pace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tallyframe.streaming.jobs import run_batches
from tallyframe.streaming.tables import AppendLog, VersionedTable

PAUSE = "12 hours"

LINE_KEY_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("file_name", StringType()),
    StructField("line_no", LongType()), StructField("received_at", TimestampType()),
])

_PLACE = ["table_name", "folder"]
LANDING_SCHEMA = StructType([
    *(StructField(name, StringType()) for name in (*_PLACE, "file_name")),
    StructField("received_at", TimestampType()), StructField("lines", LongType()),
])
BURST_SCHEMA = StructType([
    *(StructField(name, StringType()) for name in _PLACE),
    StructField("first_landing", TimestampType()), StructField("last_landing", TimestampType()),
    StructField("files", LongType()), StructField("lines", LongType()),
])


def bursts_of(landings: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Session windows over landings (``LANDING_SCHEMA``): one row per burst.

    Spark lets a session go on with what comes exactly at its end, so the gap
    is a microsecond short of the pause.
    """
    session = F.session_window("received_at", f"{pause} -1 microseconds")
    return landings.groupBy(*_PLACE, session).agg(
        F.min("received_at").alias("first_landing"), F.max("received_at").alias("last_landing"),
        F.count_distinct("file_name").alias("files"), F.sum("lines").alias("lines"),
    ).select(BURST_SCHEMA.fieldNames())


def run_delivery_bursts(spark: SparkSession, landing_dir: str, work_dir: str, pause: str = PAUSE) -> DataFrame:
    """Process what has landed in ``landing_dir`` since the last run; return all bursts, open ones included.

    Expects files of line keys (``LINE_KEY_SCHEMA``) in the order of their
    landing times; lines more than ``pause`` behind what earlier runs have
    seen are late and not counted. Lines without a landing time are in no burst.
    """
    finished = AppendLog(spark, f"{work_dir}/finished", BURST_SCHEMA)
    going_on = VersionedTable(spark, f"{work_dir}/open", LANDING_SCHEMA)
    keys = LINE_KEY_SCHEMA.fieldNames()
    lines = (
        spark.readStream.schema(LINE_KEY_SCHEMA).parquet(landing_dir).where(F.col("received_at").isNotNull())
        .withWatermark("received_at", pause).dropDuplicates(keys)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("folder", F.regexp_extract("file_name", "(?s)^(.*)/", 1)).groupBy(
            *_PLACE, "file_name", "received_at").agg(F.count(F.lit(1)).alias("lines"))
        landings = going_on.latest(before=batch_id).unionByName(landed).persist()
        newest = landings.agg(F.max("received_at")).first()[0]
        over = F.col("last_landing") <= F.lit(newest) - F.expr(f"interval {pause}")
        bursts = bursts_of(landings, pause)
        finished.append(batch_id, bursts.where(over))
        still_open = bursts.where(~over).select(*_PLACE, "first_landing")
        going_on.commit(batch_id, landings.join(still_open, _PLACE).where(F.col("received_at") >= F.col("first_landing")))
        landings.unpersist()

    run_batches(lines, f"{work_dir}/checkpoint", handle)
    return finished.read().unionByName(bursts_of(going_on.latest(), pause))
