"""Count-of-counts analyses over saved ``key TAB count`` output (``count_lines``).

The key is never read or de-duplicated: a key listed twice counts twice. A
line is valid when its field 1 is a strict signed 32-bit integer; malformed
lines are skipped. The histogram, the typed table and the quarantine fail on a
line with fewer than two fields; the audit and the text output skip it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import decimal_text, parse_int32
from tallyframe.operators import aggregates, parsing
from tallyframe.operators.copies import drop_copies
from tallyframe.operators.ordering import number_in_order
from tallyframe.sources.lines import read_line_table, read_text_lines
from tallyframe.sources.sinks import tab_line, write_sorted_tsv, write_table

CITE_TABLE = "cite_lines"
COUNT_TABLE = "count_lines"


def _parsed(spark: SparkSession, tables_dir: str, fail_on_short: bool = False) -> DataFrame:
    lines = read_line_table(spark, tables_dir, COUNT_TABLE, "file_name", "line_no", "line")
    return parsing.with_count(lines, fail_on_short=fail_on_short)


def _histogram(parsed: DataFrame) -> DataFrame:
    """Valid lines per parsed count; malformed lines form a null group that is dropped."""
    return (
        parsed.groupBy(F.col("count").cast("bigint").alias("citation_count"))
        .agg(F.count("count").alias("patent_count"))
        .where(F.col("patent_count") > 0)
    )


def count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many saved keys carry each count value."""
    return _histogram(_parsed(spark, tables_dir, fail_on_short=True))


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed key/count rows: key text as written, count parsed."""
    parsed = _parsed(spark, tables_dir, fail_on_short=True)
    return parsed.where(F.col("count").isNotNull()).select("file_name", "line_no", "key", "count")


def count_lines_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved key/count lines whose count does not parse, with the reason."""
    return parsing.rejected_lines(_parsed(spark, tables_dir, fail_on_short=True), "count", ["file_name", "line_no", "line"])


def count_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected, and output groups of the count-of-counts job."""
    return aggregates.record_audit(_parsed(spark, tables_dir).select("count"), "count")


def count_of_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-of-counts output lines, ``count TAB keys``, numbered in file order."""
    hist = _histogram(_parsed(spark, tables_dir))
    lines = hist.select("citation_count", tab_line(decimal_text("citation_count"), "patent_count").alias("line"))
    return number_in_order(lines, [F.asc("citation_count")]).select("position", "line")


def citation_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each patent's citation count differs from the saved output of an earlier run.

    Both sides become rows of one table and are added up per patent, so a
    patent found on one side only keeps its row without an outer join. A line
    that was loaded more than once counts once.
    """
    current, saved = (
        read_line_table(spark, tables_dir, table, "file_name", "line_no", "line") for table in (CITE_TABLE, COUNT_TABLE))
    current = current.select(
        "file_name", "line_no", parsing.second_int_field(current, parsing.CITE_SEP).alias("patent"),
        F.lit(0).cast("bigint").alias("saved"), F.lit(1).cast("bigint").alias("current"))
    saved = parsing.with_count(saved).where(F.col("count").isNotNull()).select(
        "file_name", "line_no", parse_int32("key").alias("patent"), "count", F.lit(0).cast("bigint").alias("current"))
    return drop_copies(current).union(drop_copies(saved)).groupBy("patent").agg(
        F.sum("saved").alias("saved_count"), F.sum("current").alias("current_count"),
    ).where(F.col("patent").isNotNull()).withColumn("difference", F.col("current_count") - F.col("saved_count"))


def run_parse_count_lines(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write the typed key/count table and, separately, the lines whose count does not parse."""
    write_table(parse_count_lines(spark, tables_dir), table_path)
    write_table(count_lines_rejected_rows(spark, tables_dir), quarantine_path)


def run_count_of_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Histogram of saved ``key TAB count`` part files into ``count TAB keys`` text."""
    parsed = parsing.with_count(read_text_lines(spark, input_path), fail_on_short=True)
    write_sorted_tsv(_histogram(parsed), output_path, ["citation_count", "patent_count"],
                     [F.asc("citation_count")])


COUNT_TYPED_CTE = """
WITH cl AS (SELECT file_name, line_no, line, rtrim(line, chr(9)) AS t FROM count_lines),
fields AS (
  SELECT *, split_part(t, chr(9), 1) AS f0,
         CASE WHEN strpos(t, chr(9)) > 0 THEN split_part(t, chr(9), 2) END AS f1 FROM cl
), typed AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS BIGINT) AS cnt
  FROM fields
)
"""

COUNT_OF_COUNTS_SQL = COUNT_TYPED_CTE + """
SELECT cnt AS citation_count, count(*) AS patent_count FROM typed WHERE cnt IS NOT NULL GROUP BY cnt"""

PARSE_COUNT_LINES_SQL = COUNT_TYPED_CTE + """
SELECT file_name, line_no, f0 AS key, cnt AS count FROM typed WHERE cnt IS NOT NULL"""

COUNT_LINES_REJECTED_ROWS_SQL = COUNT_TYPED_CTE + """
SELECT file_name, line_no, line, 'bad_number' AS reason FROM typed WHERE cnt IS NULL"""

COUNT_LINES_AUDIT_SQL = COUNT_TYPED_CTE + """
SELECT count(*) AS input_rows, count(cnt) AS accepted_rows, count(*) - count(cnt) AS rejected_rows,
       count(DISTINCT cnt) AS output_groups FROM typed"""

COUNT_OF_COUNTS_TSV_SQL = COUNT_TYPED_CTE + """
SELECT row_number() OVER (ORDER BY cnt) AS position, CAST(cnt AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) AS line
FROM (SELECT cnt, count(*) AS n FROM typed WHERE cnt IS NOT NULL GROUP BY cnt)"""

CITATION_COUNT_CHANGES_SQL = COUNT_TYPED_CTE + """
, saved AS (
  SELECT CAST(TRY_CAST(f0 AS INTEGER) AS BIGINT) AS patent, sum(cnt) AS n
  FROM (SELECT DISTINCT file_name, line_no, f0, cnt FROM typed)
  WHERE cnt IS NOT NULL AND regexp_full_match(f0, '[+-]?[0-9]+') AND TRY_CAST(f0 AS INTEGER) IS NOT NULL GROUP BY 1
), now AS (
  SELECT CAST(TRY_CAST(f AS INTEGER) AS BIGINT) AS patent, count(*) AS n
  FROM (SELECT DISTINCT file_name, line_no, split_part(line, ',', 2) AS f FROM cite_lines)
  WHERE regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL GROUP BY 1
)
SELECT patent, coalesce(saved.n, 0) AS saved_count, coalesce(now.n, 0) AS current_count,
       coalesce(now.n, 0) - coalesce(saved.n, 0) AS difference
FROM saved FULL JOIN now USING (patent)"""
