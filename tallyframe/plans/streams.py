"""Streaming queries over the given line tables.

The streaming jobs read files from a landing folder. These functions first
land the rows of a line table there in landing-time order, in a few waves of
consecutive UTC landing days (rows with an unknown landing time first), so
the stream sees the files arrive in the order they did; then they run the
streaming job over the folder and return its result table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import citations as _citations
from tallyframe.plans import names as _names
from tallyframe.plans import text as _text
from tallyframe.plans.upserts import landed_between, landing_days
from tallyframe.session import scratch_dir
from tallyframe.sources.lines import read_table
from tallyframe.sources.lookup import entries_of
from tallyframe.streaming import jobs
from tallyframe.streaming.bursts import run_delivery_bursts

# Landing days are grouped into at most this many waves.
LANDING_WAVES = 6
DELIVERED_TABLES = ["cite_lines", "count_lines", "name_fact_lines", "register_name_lines", "text_lines"]


def landing_waves(rows: DataFrame, most: int = LANDING_WAVES) -> list[Column]:
    """Conditions that cut ``rows`` into at most ``most`` waves of consecutive landing days, unknown times first."""
    days = landing_days(rows)
    per_wave = max(1, -(-len(days) // most))
    waves = [landed_between(days[i], days[min(i + per_wave, len(days)) - 1]) for i in range(0, len(days), per_wave)]
    unknown = F.col("received_at").isNull()
    return [waves[0] | unknown, *waves[1:]] if waves else [unknown]


def stage_landing(spark: SparkSession, tables_dir: str, table: str, landing_dir: str) -> int:
    """Write ``table``'s rows into ``landing_dir`` wave by wave, each in parallel.

    Returns the number of files of an average wave, to be read per micro-batch.
    """
    rows = read_table(spark, tables_dir, table).select("file_name", "line_no", "line", "received_at")
    waves = landing_waves(rows)
    for wave in waves:
        rows.where(wave).write.mode("append").parquet(landing_dir)
    return max(1, -(-len(spark.read.parquet(landing_dir).inputFiles()) // len(waves)))


def _staged(spark: SparkSession, tables_dir: str, table: str, purpose: str) -> tuple[str, str, int]:
    work = scratch_dir(spark, purpose)
    landing = f"{work}/landing"
    per_batch = stage_landing(spark, tables_dir, table, landing)
    return landing, work, per_batch


def streaming_citation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-patent citation counts after all citation files have landed, each line counted once."""
    landing, work, per_batch = _staged(spark, tables_dir, "cite_lines", "streaming-citation-count")
    return jobs.run_citation_count(spark, landing, work, per_batch)


def streaming_citation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The citation-count histogram after all citation files have landed."""
    landing, work, per_batch = _staged(spark, tables_dir, "cite_lines", "streaming-citation-histogram")
    return jobs.run_citation_histogram(spark, landing, work, per_batch)


def streaming_citation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected citation lines, once each, after all citation files have landed."""
    landing, work, per_batch = _staged(spark, tables_dir, "cite_lines", "streaming-citation-quarantine")
    return jobs.run_citation_quarantine(spark, landing, work, per_batch)


def streaming_daily_citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation counts per export day and cited patent after all files have landed."""
    landing, work, per_batch = _staged(spark, tables_dir, "cite_lines", "streaming-daily-citation-counts")
    return jobs.run_daily_citation_counts(spark, landing, work, per_batch)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after all text files have landed, each line counted once."""
    landing, work, per_batch = _staged(spark, tables_dir, "text_lines", "streaming-word-count")
    return jobs.run_word_count(spark, landing, work, per_batch)


def streaming_name_list_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year, per-sex share of the elders list after all name fact files have landed."""
    landing, work, per_batch = _staged(spark, tables_dir, "name_fact_lines", "streaming-name-list-share")
    entries = entries_of(read_table(spark, tables_dir, "name_lists"), "lists/elders.txt")
    return jobs.run_name_list_share(spark, landing, entries, work, per_batch)


def streaming_name_fact_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed name fact lines, once each, after all name fact files have landed."""
    landing, work, per_batch = _staged(spark, tables_dir, "name_fact_lines", "streaming-name-fact-quarantine")
    return jobs.run_name_fact_quarantine(spark, landing, work, per_batch)


def name_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table keyed by registry, year, name and sex after merging all landed files."""
    landing, work, per_batch = _staged(spark, tables_dir, "name_fact_lines", "name-fact-upsert")
    facts, _rejected = jobs.run_name_fact_upsert(spark, landing, work, per_batch)
    return facts.select("registry", "year", "name", "gender", "percent", "file_name", "line_no")


def delivery_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and folder, the bursts in which files landed; the job runs anew for each wave of landings."""
    work = scratch_dir(spark, "delivery-bursts")
    keys = reduce(DataFrame.unionByName, (
        read_table(spark, tables_dir, table).select(F.lit(table).alias("table_name"), "file_name", "line_no", "received_at")
        for table in DELIVERED_TABLES))
    for wave in landing_waves(keys, 3):
        keys.where(wave).write.mode("append").parquet(f"{work}/landing")
        bursts = run_delivery_bursts(spark, f"{work}/landing", work)
    return bursts


# DuckDB statements of the streaming results: each (file_name, line_no)
# counts once, so they are the batch statements over one copy of each line.

def _over_distinct_lines(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table}\n", f"FROM (SELECT DISTINCT ON (file_name, line_no) * FROM {table})\n").replace(
        f"FROM {table})", f"FROM (SELECT DISTINCT ON (file_name, line_no) * FROM {table}))").replace(
        f"FROM {table} ", f"FROM (SELECT DISTINCT ON (file_name, line_no) * FROM {table}) ")


STREAMING_CITATION_COUNT_SQL = _over_distinct_lines(_citations.CITATION_COUNT_SQL, "cite_lines")
CITATION_COUNT_UPSERT_SQL = STREAMING_CITATION_COUNT_SQL
STREAMING_CITATION_HISTOGRAM_SQL = _over_distinct_lines(_citations.CITATION_HISTOGRAM_SQL, "cite_lines")
STREAMING_CITATION_QUARANTINE_SQL = _over_distinct_lines(_citations.CITE_TYPED_CTE, "cite_lines") + """
SELECT file_name, line_no, line, received_at, 'bad_number' AS reason FROM typed WHERE cited IS NULL"""
STREAMING_DAILY_CITATION_COUNTS_SQL = _over_distinct_lines(_citations.CITE_TYPED_CTE, "cite_lines") + """
SELECT TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS export_day, cited, count(*) AS citation_count
FROM valid GROUP BY 1, 2"""
STREAMING_WORD_COUNT_SQL = _over_distinct_lines(_text.WORD_COUNT_SQL, "text_lines")
STREAMING_NAME_LIST_SHARE_SQL = _over_distinct_lines(_names.NAME_LIST_SHARE_SQL, "name_fact_lines")
STREAMING_NAME_FACT_QUARANTINE_SQL = _over_distinct_lines(_names.FACT_TYPED_CTE, "name_fact_lines") + """
SELECT f.file_name, f.line_no, f.line, r.received_at, f.reason FROM (
  SELECT file_name, line_no, line, 'wrong_arity' AS reason FROM fl WHERE len(f) <> 4
  UNION ALL
  SELECT file_name, line_no, line, 'bad_number' FROM typed WHERE year IS NULL OR percent IS NULL
) f JOIN (SELECT DISTINCT file_name, line_no, received_at FROM name_fact_lines) r USING (file_name, line_no)"""
NAME_FACT_UPSERT_SQL = _names.FACT_TYPED_CTE + """
SELECT registry, year, name, gender, percent, file_name, line_no FROM (
  SELECT f.*, split_part(f.file_name, '/', 2) AS registry,
    row_number() OVER (PARTITION BY split_part(f.file_name, '/', 2), f.year, f.name, f.gender
                       ORDER BY r.received_at DESC NULLS LAST, f.file_name DESC, f.line_no DESC) AS rn
  FROM facts f JOIN (SELECT DISTINCT file_name, line_no, received_at FROM name_fact_lines) r USING (file_name, line_no)
) WHERE rn = 1"""
DELIVERY_BURSTS_SQL = "WITH lines AS (" + " UNION ".join(
    f"SELECT '{table}' AS table_name, file_name, line_no, received_at FROM {table} WHERE received_at IS NOT NULL"
    for table in DELIVERED_TABLES) + """
), placed AS (SELECT *, regexp_extract(file_name, '^(.*)/', 1) AS folder FROM lines),
begun AS (
  SELECT *, CASE WHEN received_at < lag(received_at) OVER place + INTERVAL 12 HOURS THEN 0 ELSE 1 END AS begins
  FROM placed WINDOW place AS (PARTITION BY table_name, folder ORDER BY received_at)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY table_name, folder ORDER BY received_at) AS burst FROM begun)
SELECT table_name, folder, min(received_at) AS first_landing, max(received_at) AS last_landing,
       count(DISTINCT file_name) AS files, count(*) AS lines
FROM numbered GROUP BY table_name, folder, burst"""
