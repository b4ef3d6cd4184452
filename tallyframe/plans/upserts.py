"""Merging newly landed citation files into a stored per-patent count table.

Each run adds the lines that no earlier run has merged. What was merged is
kept as ranges of line numbers per file, so a file that lands late, a load
that was cut short and a rerun over everything all add exactly the lines that
are new. A run's counts and its ranges become visible by one commit: a run
that stops half-way has merged nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators import parsing
from tallyframe.operators.copies import drop_copies, line_marks
from tallyframe.session import checkpoint_root, scratch_dir
from tallyframe.sources.lines import read_line_table
from tallyframe.streaming.jobs import CITED_COUNT_SCHEMA
from tallyframe.streaming.tables import CommitLog

# Line numbers of one file that one task looks at.
BLOCK_LINES = 1_000_000

_RANGES = "file_name string, first_no bigint, last_no bigint"


def landing_days(rows: DataFrame) -> list[dt.date]:
    """The UTC days on which rows landed, in order; one value per day reaches the driver."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return sorted(r[0] for r in rows.where(F.col("received_at").isNotNull()).select(day).distinct().collect())


def landed_between(first: dt.date, last: dt.date) -> Column:
    """Whether a row landed on one of these UTC days, as a range that the scan can use to skip data."""
    start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))


def _joined(ranges: DataFrame, *within: Column) -> DataFrame:
    """Ranges of a file that follow each other without a gap as one, looked for ``within`` a part of it."""
    order = Window.partitionBy("file_name", *within).orderBy("first_no")
    follows = F.coalesce(F.lag("last_no").over(order) + 1 == F.col("first_no"), F.lit(False))
    return ranges.withColumn("_begins", (~follows).cast("int")).withColumn("_run", F.sum("_begins").over(order)).groupBy(
        "file_name", *within, "_run").agg(F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no")).select(
        "file_name", "first_no", "last_no")


def line_ranges(lines: DataFrame) -> DataFrame:
    """Distinct lines as unbroken ranges of line numbers per file.

    Lines are first reduced to marks, 64 line numbers to a row, where they lie.
    Ranges are found within blocks of ``BLOCK_LINES`` line numbers first, so a
    very large file is the work of many tasks; then the few ranges of a file
    that touch each other are joined.
    """
    start = F.col("block") * 64
    marked = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("marks", bit) == 1)
    pieces = F.when(F.col("marks") == -1, F.array(F.struct(start.alias("first_no"), (start + 63).alias("last_no")))).otherwise(
        F.transform(marked, lambda bit: F.struct((start + bit).alias("first_no"), (start + bit).alias("last_no"))))
    ranges = line_marks(lines).select("file_name", F.explode_outer(pieces).alias("_piece")).select("file_name", "_piece.*")
    return _joined(_joined(ranges, F.floor(F.col("first_no") / BLOCK_LINES)))


def merged_ranges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Line ranges of all files merged so far."""
    folders = [f"{folder}/ranges" for folder in CommitLog(spark, store_dir).committed().values()]
    return spark.read.schema(_RANGES).parquet(*folders) if folders else spark.createDataFrame([], _RANGES)


def merge_citations(spark: SparkSession, lines: DataFrame, store_dir: str) -> bool:
    """Add the valid citations among the lines that are new to the store; False when none is new.

    A run writes only its own increments; ``stored_citation_counts`` adds them up.
    """
    checkpoint_root(spark)
    known = merged_ranges(spark, store_dir).withColumnRenamed("file_name", "of_file")
    seen = (F.col("file_name") == F.col("of_file")) & F.col("line_no").between(F.col("first_no"), F.col("last_no"))
    # Lines without a number have no mark; their files are looked through for copies.
    marks = line_marks(lines).fillna(0, ["marks"]).checkpoint()
    fresh = drop_copies(lines, marks).join(known, seen, "left_anti")
    ranges = line_ranges(fresh).checkpoint()
    if ranges.isEmpty():
        return False
    log = CommitLog(spark, store_dir)
    version = max(log.committed(), default=-1) + 1
    folder = log.new_folder(version)
    ranges.write.parquet(f"{folder}/ranges")
    increments = parsing.cited_values(fresh).groupBy("cited").agg(F.count(F.lit(1)).alias("citation_count"))
    increments.write.parquet(f"{folder}/counts")
    log.commit(version, folder)
    return True


def stored_citation_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The citation count of every patent over all merged runs."""
    folders = [f"{folder}/counts" for folder in CommitLog(spark, store_dir).committed().values()]
    if not folders:
        return spark.createDataFrame([], CITED_COUNT_SCHEMA)
    runs = spark.read.schema(CITED_COUNT_SCHEMA).parquet(*folders)
    return runs.groupBy("cited").agg(F.sum("citation_count").cast("bigint").alias("citation_count"))


def citation_count_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the daily merge for every landing day in order; return the stored counts.

    Each run reads the rows of its day only. Rows with an unknown landing
    time go to the first run. Calling it again on the same store adds what has
    landed since, whatever its day.
    """
    store_dir = store_dir or scratch_dir(spark, "citation-count-upsert")
    lines = read_line_table(spark, tables_dir, "cite_lines", "file_name", "line_no", "line", "received_at")
    unknown = F.col("received_at").isNull()
    first, *others = [landed_between(day, day) for day in landing_days(lines)] or [unknown]
    for run in (first | unknown, *others):
        merge_citations(spark, lines.where(run), store_dir)
    return stored_citation_counts(spark, store_dir)
