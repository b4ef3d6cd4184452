"""Incremental analyses fed by files arriving in a landing folder.

Each job is a Structured Streaming query over a folder where new Parquet line
files land (``file_name``, ``line_no``, ``line``, ``received_at``):

* the file source records in the checkpoint which files each micro-batch
  read, so a restart after a stop neither skips nor rereads a file;
* the lines that earlier micro-batches brought are kept as marks, one bit per
  line (see ``operators.copies``), so a file loaded twice, or a retried partial
  load, counts once. The quarantines have no such table: rejected lines are
  few, and Spark's state store remembers them;
* results are added per micro-batch (``foreachBatch``) to tables written once
  per batch id (see ``tables``), or appended by Spark's exactly-once file sink,
  so a replayed micro-batch changes nothing.

Each micro-batch is first reduced to its own per-key increments, and only
those are written; whoever reads a table adds them up.

The ``run_*`` functions process everything that has landed (trigger
``availableNow``, at most ``files_per_batch`` files per micro-batch) and
return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyframe.functions import exact_sum_parts, finish_exact_sum, merge_exact_sum_parts, upper_key
from tallyframe.functions.text import path_segment
from tallyframe.operators import copies, parsing, tokens
from tallyframe.operators.joins import broadcast_if_bounded
from tallyframe.streaming.tables import AppendLog, GrowingTable

LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

_KEY = ["file_name", "line_no"]


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the line files landing in ``landing_dir``, oldest first, copies included."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_new_lines(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int,
                  handler: Callable[[DataFrame, int], None]) -> None:
    """Give ``handler`` the lines of each micro-batch that no earlier one brought, each once.

    The marks of a batch are stored before it is handled. A batch that is
    replayed only looks at those of earlier batches, so it gets the same lines.
    """
    seen = GrowingTable(spark, f"{work_dir}/seen", spark.createDataFrame([], copies.MARKS_SCHEMA).schema, copies.add_marks)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = copies.line_marks(batch).persist()
        seen.add(batch_id, marks.drop("rows"))
        handler(copies.drop_copies(batch, marks, seen.read(before=batch_id)), batch_id)
        marks.unpersist()

    run_batches(landing_stream(spark, landing_dir, files_per_batch), f"{work_dir}/checkpoint", handle)


def _append(stream: DataFrame, checkpoint: str, output: str) -> None:
    query = (
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start(output)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _count_table(spark: SparkSession, path: str, schema: StructType) -> GrowingTable:
    """A table whose last column is a count that is added up per key, the other columns."""
    *keys, count = schema.fieldNames()

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))

    return GrowingTable(spark, path, schema, add_up)


def _count_schema(keys: list[StructField], count_col: str) -> StructType:
    return StructType([*keys, StructField(count_col, LongType())])


# --- citations ------------------------------------------------------------

CITED_COUNT_SCHEMA = _count_schema([StructField("cited", LongType())], "citation_count")
HISTOGRAM_SCHEMA = StructType([StructField("citation_count", LongType()), StructField("patent_count", LongType())])


def run_citation_count(spark: SparkSession, landing_dir: str, work_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Per-patent citation counts kept current as citation files land."""
    table = _count_table(spark, f"{work_dir}/counts", CITED_COUNT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parsing.cited_values(batch, fail_on_short=True)
        table.add(batch_id, valid.groupBy("cited").agg(F.count(F.lit(1)).alias("citation_count")))

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return table.read()


def run_citation_histogram(spark: SparkSession, landing_dir: str, work_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """The citation-count histogram, brought up to date with every batch of landed files.

    Per batch, each touched patent moves from its old count n to n + k: the
    histogram loses one at n and gains one at n + k. Only those changes are
    written, next to the per-patent counts they come from.
    """
    counts = _count_table(spark, f"{work_dir}/counts", CITED_COUNT_SCHEMA)
    histogram = _count_table(spark, f"{work_dir}/histogram", HISTOGRAM_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        increments = parsing.cited_values(batch).groupBy("cited").agg(F.count(F.lit(1)).alias("k")).persist()
        old, new = F.coalesce("citation_count", F.lit(0).cast("bigint")), F.col("old") + F.col("k")
        moved = increments.join(counts.read(before=batch_id), "cited", "left").select("k", old.alias("old"))
        changes = moved.select(F.explode(F.array(
            F.struct(F.col("old").alias("citation_count"), F.lit(-1).cast("bigint").alias("patent_count")),
            F.struct(new.alias("citation_count"), F.lit(1).cast("bigint").alias("patent_count")),
        )).alias("e")).select("e.*").where(F.col("citation_count") > 0)
        histogram.add(batch_id, changes.groupBy("citation_count").agg(F.sum("patent_count").alias("patent_count")))
        counts.add(batch_id, increments.withColumnRenamed("k", "citation_count"))
        increments.unpersist()

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return histogram.read().where(F.col("patent_count") != 0)


def run_daily_citation_counts(spark: SparkSession, landing_dir: str, work_dir: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Citation counts per export day (from the file path) and cited patent.

    A late file adds to the export day it belongs to, whenever it lands;
    nothing is dropped for lateness.
    """
    schema = _count_schema([StructField("export_day", StringType()), StructField("cited", LongType())],
                           "citation_count")
    table = _count_table(spark, f"{work_dir}/daily", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd").cast("string")
        table.add(batch_id, parsing.cited_values(batch).groupBy(day.alias("export_day"), "cited").agg(
            F.count(F.lit(1)).alias("citation_count")
        ))

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return table.read().select(F.col("export_day").cast("date").alias("export_day"), "cited", "citation_count")


def run_citation_quarantine(spark: SparkSession, landing_dir: str, work_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Citation lines that cannot be counted, appended to a quarantine table as files land."""
    stream = landing_stream(spark, landing_dir, files_per_batch)
    parsed = stream.withColumn("cited", parsing.second_int_field(stream, parsing.CITE_SEP))
    rejected = parsing.rejected_lines(parsed, "cited", ["file_name", "line_no", "line", "received_at"]).dropDuplicates(_KEY)
    output = f"{work_dir}/quarantine"
    _append(rejected, f"{work_dir}/checkpoint", output)
    return spark.read.parquet(output).select("file_name", "line_no", "line", "received_at", "reason")


# --- words ----------------------------------------------------------------

WORD_COUNT_SCHEMA = _count_schema([StructField("word", StringType())], "word_count")


def run_word_count(spark: SparkSession, landing_dir: str, work_dir: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Word counts kept current as text files land."""
    table = _count_table(spark, f"{work_dir}/words", WORD_COUNT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(batch_id, tokens.word_counts(tokens.words(batch)))

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return table.read()


# --- name facts -----------------------------------------------------------

_PARTS = StructType([StructField("exact", DecimalType(38, 20)), StructField("other", DoubleType())])

SHARE_STATE_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("gender", StringType()),
    StructField("matched_parts", _PARTS),
    StructField("matched_count", LongType()),
    StructField("total_parts", _PARTS),
])


def run_name_list_share(spark: SparkSession, landing_dir: str, entries: DataFrame, work_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Per-year, per-sex name-list share kept current as name fact files land.

    ``entries`` is the static lookup list (column ``entry``, upper-cased). The
    stored table keeps mergeable partial sums, so the shares stay exact
    however the files are split into batches.
    """
    def add_up(shares: DataFrame) -> DataFrame:
        return shares.groupBy("year", "gender").agg(
            merge_exact_sum_parts("matched_parts"),
            F.sum("matched_count").cast("bigint").alias("matched_count"),
            merge_exact_sum_parts("total_parts"),
        )

    table = GrowingTable(spark, f"{work_dir}/share", SHARE_STATE_SCHEMA, add_up)
    keys = broadcast_if_bounded(entries.select(F.col("entry").alias("_entry")).distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = parsing.name_facts(batch)
        tagged = facts.join(keys, upper_key("name") == F.col("_entry"), "left").withColumn(
            "matched", F.col("_entry").isNotNull()
        )
        table.add(batch_id, tagged.groupBy("year", "gender").agg(
            exact_sum_parts(F.when(F.col("matched"), F.col("percent")), "matched_parts"),
            F.count_if("matched").alias("matched_count"),
            exact_sum_parts("percent", "total_parts"),
        ))

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return table.read().select(
        "year", "gender",
        F.coalesce(finish_exact_sum("matched_parts"), F.lit(0.0)).alias("matched_percent"),
        "matched_count",
        F.coalesce(finish_exact_sum("total_parts"), F.lit(0.0)).alias("total_percent"),
    )


def run_name_fact_quarantine(spark: SparkSession, landing_dir: str, work_dir: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Malformed name fact lines, with the reason, appended as files land."""
    parsed = parsing.with_name_fact(landing_stream(spark, landing_dir, files_per_batch))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "received_at", "reason"
    ).dropDuplicates(_KEY)
    output = f"{work_dir}/quarantine"
    _append(rejected, f"{work_dir}/checkpoint", output)
    return spark.read.parquet(output).select("file_name", "line_no", "line", "received_at", "reason")


FACT_TABLE_SCHEMA = StructType([
    StructField("registry", StringType()),
    StructField("year", IntegerType()),
    StructField("name", StringType()),
    StructField("gender", StringType()),
    StructField("percent", DoubleType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
])

REJECTED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
    StructField("reason", StringType()),
])

_FACT_KEY = ["registry", "year", "name", "gender"]


def latest_fact_per_key(facts: DataFrame) -> DataFrame:
    """One row per fact key: the one applied last, by (received_at nulls first, file_name, line_no).

    Picking the greatest ordering key is commutative and idempotent, so the
    result does not depend on how rows are split into batches or repeated.
    """
    order = F.struct(
        F.col("received_at").isNotNull().alias("_known"), "received_at", "file_name", "line_no"
    )
    payload = F.struct("percent", "file_name", "line_no", "received_at")
    best = facts.groupBy(*_FACT_KEY).agg(F.max_by(payload, order).alias("_row"))
    return best.select(*_FACT_KEY, "_row.percent", "_row.file_name", "_row.line_no", "_row.received_at")


def run_name_fact_upsert(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Merge landed name fact files into a fact table keyed by registry, year, name and sex.

    Returns the fact table and the quarantine of rejected lines.
    """
    facts_table = GrowingTable(spark, f"{work_dir}/facts", FACT_TABLE_SCHEMA, latest_fact_per_key)
    rejected_log = AppendLog(spark, f"{work_dir}/rejected", REJECTED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsing.with_name_fact(batch).persist()
        rejected_log.append(batch_id, parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "received_at", "reason"))
        facts = parsed.where(F.col("reason").isNull()).withColumn("registry", path_segment("file_name", 1))
        facts_table.add(batch_id, latest_fact_per_key(facts))
        parsed.unpersist()

    run_new_lines(spark, landing_dir, work_dir, files_per_batch, handle)
    return facts_table.read(), rejected_log.read()


__all__ = [
    "landing_stream",
    "latest_fact_per_key",
    "run_citation_count",
    "run_citation_histogram",
    "run_citation_quarantine",
    "run_daily_citation_counts",
    "run_name_fact_quarantine",
    "run_name_fact_upsert",
    "run_name_list_share",
    "run_new_lines",
    "run_word_count",
]
