"""Citation analyses over the ``cite_lines`` table and raw citation exports.

Every query takes ``(spark, tables_dir)``, reads ``cite_lines`` from that
folder and returns a lazy DataFrame. The ``run_*`` jobs take input and output
locations instead and write tab-separated text, as a file-to-file batch job.

A citation line is ``citing,cited``. A line counts for the citation count
when its field 1 is a strict signed 32-bit integer; it is an edge when field
0 parses too. Headers and malformed lines are skipped. The jobs that make the
counts, their histogram, the edge table and the quarantine also fail on a line
with fewer than two fields, which means that the file is not a citation
export; the other analyses skip such lines too.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.functions import decimal_text, glob_regex, path_segment, split_fields
from tallyframe.operators import aggregates, citations, graph, parsing, sketches
from tallyframe.operators.ordering import number_in_order
from tallyframe.sources.lines import read_line_table, read_text_lines
from tallyframe.sources.sinks import tab_line, write_sorted_tsv, write_table
from tallyframe.streaming.tables import VersionedTable

CITE_TABLE = "cite_lines"
COUNT_TABLE = "count_lines"

# Parameters of the reports.
TOP_CITED_K = 100
HEAVY_HITTER_PHI = 0.001
QUANTILE_PROBABILITIES = [0.5, 0.9, 0.99, 0.999, 1.0]
EXPORT_GLOB = "cite/2014-08-*/*.txt"


def _lines(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return read_line_table(spark, tables_dir, CITE_TABLE, "file_name", "line_no", "line", *extra)


def _cited_of(lines: DataFrame, fail_on_short: bool = False) -> DataFrame:
    """``cited`` of every line, null where field 1 does not parse."""
    return lines.select(parsing.second_int_field(lines, parsing.CITE_SEP, fail_on_short=fail_on_short).alias("cited"))


def _cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cited_of(_lines(spark, tables_dir))


def _parsed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``citing`` and ``cited`` of every line, each null where it does not parse."""
    return parsing.with_citation(_lines(spark, tables_dir)).select("citing", "cited")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges only: lines whose citing and cited fields both parse."""
    return parsing.citation_edges(_lines(spark, tables_dir)).select("citing", "cited")


def _counts(spark: SparkSession, tables_dir: str, fail_on_short: bool = False) -> DataFrame:
    return citations.citations_received(_cited_of(_lines(spark, tables_dir), fail_on_short))


# --- counts and their histogram -------------------------------------------

def citation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cited patent, the number of valid citation lines naming it."""
    return _counts(spark, tables_dir, fail_on_short=True)


def citation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patents are cited exactly n times (counts, then counts of counts)."""
    return aggregates.count_of_counts(_counts(spark, tables_dir, fail_on_short=True), "citation_count",
                                      "citation_count", "patent_count")


def distinct_cited_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct cited patents: the count job's output rows."""
    return _cited(spark, tables_dir).agg(F.count_distinct("cited").alias("patents"))


def citation_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected, and output groups of the count job."""
    return aggregates.record_audit(_cited(spark, tables_dir), "cited")


def citation_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation lines the count job skips (headers included), with the reason."""
    lines = _lines(spark, tables_dir)
    parsed = lines.withColumn("cited", parsing.second_int_field(lines, parsing.CITE_SEP, fail_on_short=True))
    return parsing.rejected_lines(parsed, "cited", ["file_name", "line_no", "line"])


def parse_citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edge table: lines whose citing and cited fields both parse."""
    edges = parsing.citation_edges(_lines(spark, tables_dir, "received_at"), fail_on_short=True)
    return edges.select("file_name", "line_no", "received_at", "citing", "cited")


def cite_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each citation line split into fields with the jobs' splitting rule."""
    fields = split_fields("line", parsing.CITE_SEP)
    return _lines(spark, tables_dir).select(
        "file_name", "line_no", fields.alias("fields"), F.size(fields).cast("int").alias("field_count")
    )


def short_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of either input that would make its job fail (fewer than two fields)."""
    cite = parsing.short_lines(_lines(spark, tables_dir), parsing.CITE_SEP)
    count = parsing.short_lines(
        read_line_table(spark, tables_dir, COUNT_TABLE, "file_name", "line_no", "line"), parsing.COUNT_SEP
    )
    return cite.select(F.lit(CITE_TABLE).alias("source"), "file_name", "line_no", "line").unionByName(
        count.select(F.lit(COUNT_TABLE).alias("source"), "file_name", "line_no", "line")
    )


def citation_count_for_glob(spark: SparkSession, tables_dir: str, pattern: str = EXPORT_GLOB) -> DataFrame:
    """Citation count over the export files whose path matches ``pattern``.

    The literal prefix of the pattern is a plain ``startswith`` filter, which
    reaches the Parquet scan; the full pattern is checked after it.
    """
    prefix = pattern.split("*", 1)[0]
    lines = _lines(spark, tables_dir).where(F.col("file_name").startswith(prefix))
    lines = lines.where(F.col("file_name").rlike(glob_regex(pattern)))
    return citations.citations_received(_cited_of(lines, fail_on_short=True))


def citation_count_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid citation lines per export day (the date in the file path) and cited patent.

    Every row counts, repeated rows too: it is the per-day breakdown of the
    citation count, for spotting days whose exports add unusually many
    citations of a patent.
    """
    lines = _lines(spark, tables_dir)
    parsed = lines.select(export_day().alias("export_day"),
                          parsing.second_int_field(lines, parsing.CITE_SEP).alias("cited"))
    return (
        parsed.groupBy("export_day", "cited").agg(F.count("cited").alias("citation_count"))
        .where(F.col("citation_count") > 0)
    )


# --- rankings -------------------------------------------------------------

def most_cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most cited patent (ties go to the smaller id)."""
    return aggregates.top_k(_counts(spark, tables_dir), 1,
                            [F.desc("citation_count"), F.asc("cited")], rank_col=None)


def top_cited(spark: SparkSession, tables_dir: str, k: int = TOP_CITED_K) -> DataFrame:
    """The ``k`` most cited patents with rank 1..k."""
    best = aggregates.top_k(_counts(spark, tables_dir), k, [F.desc("citation_count"), F.asc("cited")])
    return best.select("rank", "cited", "citation_count")


# --- graph views ----------------------------------------------------------

def cited_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cited patent, the comma-joined ascending list of patents citing it."""
    return citations.cited_by(_parsed_edges(spark, tables_dir))


def citations_made(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree per citing patent."""
    return citations.citations_made(_parsed_edges(spark, tables_dir))


def citation_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations received and made, per patent on either side of an edge."""
    return citations.citation_degrees(_parsed_edges(spark, tables_dir))


def self_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents citing themselves and how many lines do so."""
    return citations.self_citations(_parsed_edges(spark, tables_dir))


def duplicate_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation pairs listed on more than one line."""
    return citations.duplicate_citations(_parsed_edges(spark, tables_dir))


def distinct_citing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cited patent, the number of distinct citing patents."""
    return citations.distinct_citing_count(_parsed_edges(spark, tables_dir))


def two_hop_citation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patent, the number of two-step citation paths ending at it."""
    return citations.two_hop_paths(_parsed_edges(spark, tables_dir))


def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every patent in the citation graph."""
    return graph.pagerank(_edges(spark, tables_dir))


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patent, the smallest patent of its connected component (direction ignored)."""
    return graph.connected_components(_edges(spark, tables_dir))


# --- delivery bookkeeping -------------------------------------------------

def file_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: landing time, loads, lines, accepted and rejected lines.

    Rows are first reduced to one per (file, line number), which also tells
    how many times each line was loaded; the per-file step then only sees
    distinct lines, and partial aggregation keeps a large file cheap.
    """
    lines = _lines(spark, tables_dir, "received_at")
    parsed = lines.withColumn("cited", parsing.second_int_field(lines, parsing.CITE_SEP))
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("received_at").alias("received_at"),
        F.max(F.col("cited").isNotNull().cast("int")).alias("accepted"),
    )
    return per_line.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.max("copies").cast("bigint").alias("loads"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("accepted").cast("bigint").alias("accepted_lines"),
    ).withColumn("rejected_lines", F.col("lines") - F.col("accepted_lines"))


# --- approximate summaries ------------------------------------------------

def approx_distinct_cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct cited patents (HyperLogLog sketch)."""
    return sketches.approx_distinct(_cited(spark, tables_dir), "cited", "patents_estimate")


def approx_top_cited(spark: SparkSession, tables_dir: str, phi: float = HEAVY_HITTER_PHI) -> DataFrame:
    """Patents cited on at least ``phi`` of the valid lines, with their counts."""
    return sketches.heavy_hitters(_cited(spark, tables_dir), "cited", phi)


def approx_citation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles (and the exact maximum) of per-patent citation counts."""
    return sketches.count_quantiles(_counts(spark, tables_dir), "citation_count", QUANTILE_PROBABILITIES)


# --- exact text output ----------------------------------------------------

def citation_count_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count job's output lines, ``cited TAB count``, numbered in file order."""
    counts = _counts(spark, tables_dir)
    lines = counts.select("cited", tab_line(decimal_text("cited"), "citation_count").alias("line"))
    return number_in_order(lines, [F.asc("cited")]).select("position", "line")


def cited_by_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted citation job's output lines, ``cited TAB citing,citing,...``, numbered in file order."""
    lines = cited_by(spark, tables_dir).select("cited", tab_line(decimal_text("cited"), "citing_list").alias("line"))
    return number_in_order(lines, [F.asc("cited")]).select("position", "line")


def citation_count_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid citation lines per UTC landing day and export day, with the days between the two."""
    lines = _lines(spark, tables_dir, "received_at")
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    days = lines.select(
        landed.alias("landing_day"), F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd").alias("export_day"),
        parsing.second_int_field(lines, parsing.CITE_SEP).alias("cited"),
    )
    counted = days.groupBy("landing_day", "export_day").agg(F.count("cited").alias("citation_count"))
    return counted.where(F.col("citation_count") > 0).withColumn("delay_days", F.datediff("landing_day", "export_day"))


# --- file-to-file jobs ----------------------------------------------------

SAVED_COUNTS = StructType([StructField("cited", LongType()), StructField("citation_count", LongType())])


def run_cited_by(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Invert the citations of raw export files into ``cited TAB citing,citing,...`` text, ascending by cited."""
    edges = parsing.with_citation(read_text_lines(spark, input_path))
    write_sorted_tsv(citations.cited_by(edges), output_path, [decimal_text("cited"), "citing_list"], [F.asc("cited")])


def run_citation_quarantine(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the lines that the count job skips, with the reason, as a Parquet table."""
    write_table(citation_rejected_rows(spark, tables_dir), output_path)


def run_citation_count(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Count citations of raw export files into ``cited TAB count`` text.

    Reads every file matching ``input_path``, writes lines ascending by cited
    into ``output_path`` (which must not exist) and returns the job counters.
    """
    lines = read_text_lines(spark, input_path)
    counts = citations.citations_received(_cited_of(lines, fail_on_short=True))
    observed = Observation("citation_count")
    ordered = counts.orderBy("cited").observe(observed, F.count(F.lit(1)).alias("patents"))
    ordered.select(tab_line(decimal_text("cited"), "citation_count").alias("value")) \
        .write.mode("errorifexists").text(output_path)
    return {"patents": int(observed.get["patents"])}


def run_citation_histogram(spark: SparkSession, input_path: str, stage_path: str,
                           output_path: str) -> None:
    """Chained job: citation counts saved to ``stage_path``, then their histogram.

    The saved stage stays. If it is already complete, the rerun starts from
    it instead of recounting the exports.
    """
    stage = VersionedTable(spark, stage_path, SAVED_COUNTS)
    if not stage.has_version(0):
        lines = read_text_lines(spark, input_path)
        stage.commit(0, citations.citations_received(_cited_of(lines, fail_on_short=True)))
    saved = stage.latest()
    histogram = aggregates.count_of_counts(saved, "citation_count", "citation_count", "patent_count")
    write_sorted_tsv(histogram, output_path, ["citation_count", "patent_count"], [F.asc("citation_count")])


def run_parse_citation_edges(spark: SparkSession, tables_dir: str, edges_path: str,
                             quarantine_path: str) -> None:
    """Write the typed edge table and, separately, the lines that are not edges.

    Quarantined lines carry ``reason = 'bad_number'``. A line with fewer than
    two fields fails the job before anything is committed to either table.
    """
    write_table(parse_citation_edges(spark, tables_dir), edges_path)
    parsed = parsing.with_citation(_lines(spark, tables_dir, "received_at"), fail_on_short=True)
    not_edges = parsed.where(F.col("cited").isNull() | F.col("citing").isNull())
    write_table(not_edges.select("file_name", "line_no", "line", "received_at",
                                 F.lit(parsing.BAD_NUMBER).alias("reason")), quarantine_path)


def export_day(file_name: str = "file_name"):
    """Export day of a citation file: the date in its second path segment."""
    return F.try_to_date(path_segment(file_name, 1), "yyyy-MM-dd")


# --- DuckDB statements of the same results --------------------------------

CITE_TYPED_CTE = """
WITH cl AS (
  SELECT file_name, line_no, line, received_at, rtrim(line, ',') AS t FROM cite_lines
), fields AS (
  SELECT *, split_part(t, ',', 1) AS f0,
         CASE WHEN strpos(t, ',') > 0 THEN split_part(t, ',', 2) END AS f1
  FROM cl
), typed AS (
  SELECT *,
    CAST(CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS BIGINT) AS cited,
    CAST(CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS INTEGER) END AS BIGINT) AS citing
  FROM fields
), valid AS (SELECT * FROM typed WHERE cited IS NOT NULL),
edges AS (SELECT * FROM typed WHERE cited IS NOT NULL AND citing IS NOT NULL),
counts AS (SELECT cited, count(*) AS citation_count FROM valid GROUP BY cited)
"""

CITATION_COUNT_SQL = CITE_TYPED_CTE + "SELECT cited, citation_count FROM counts"

CITATION_HISTOGRAM_SQL = CITE_TYPED_CTE + """
SELECT citation_count, count(*) AS patent_count FROM counts GROUP BY citation_count"""

DISTINCT_CITED_COUNT_SQL = CITE_TYPED_CTE + "SELECT count(DISTINCT cited) AS patents FROM valid"

CITATION_RECORD_AUDIT_SQL = CITE_TYPED_CTE + """
SELECT count(*) AS input_rows, count(cited) AS accepted_rows, count(*) - count(cited) AS rejected_rows,
       count(DISTINCT cited) AS output_groups FROM typed"""

CITATION_REJECTED_ROWS_SQL = CITE_TYPED_CTE + """
SELECT file_name, line_no, line, 'bad_number' AS reason FROM typed WHERE cited IS NULL"""

PARSE_CITATION_EDGES_SQL = CITE_TYPED_CTE + """
SELECT file_name, line_no, received_at, citing, cited FROM edges"""

CITE_LINE_FIELDS_SQL = """
SELECT file_name, line_no, f AS fields, CAST(len(f) AS INTEGER) AS field_count FROM (
  SELECT file_name, line_no,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM cite_lines)"""

SHORT_LINE_CHECK_SQL = """
SELECT 'cite_lines' AS source, file_name, line_no, line FROM cite_lines WHERE strpos(rtrim(line, ','), ',') = 0
UNION ALL
SELECT 'count_lines' AS source, file_name, line_no, line FROM count_lines
WHERE strpos(rtrim(line, chr(9)), chr(9)) = 0"""

CITATION_COUNT_FOR_GLOB_SQL = CITE_TYPED_CTE + """
SELECT cited, count(*) AS citation_count FROM valid
WHERE regexp_full_match(file_name, 'cite/2014-08-[^/]*/[^/]*\\.txt') GROUP BY cited"""

MOST_CITED_SQL = CITE_TYPED_CTE + """
SELECT cited, citation_count FROM counts ORDER BY citation_count DESC, cited LIMIT 1"""

TOP_CITED_SQL = CITE_TYPED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY citation_count DESC, cited) AS INTEGER) AS rank, cited, citation_count
FROM counts ORDER BY citation_count DESC, cited LIMIT 100"""

CITED_BY_SQL = CITE_TYPED_CTE + """
SELECT cited, string_agg(CAST(citing AS VARCHAR), ',' ORDER BY citing) AS citing_list FROM edges GROUP BY cited"""

CITATIONS_MADE_SQL = CITE_TYPED_CTE + "SELECT citing, count(*) AS citations_made FROM edges GROUP BY citing"

CITATION_DEGREES_SQL = CITE_TYPED_CTE + """
SELECT patent, sum(r) AS cited_count, sum(m) AS citing_count FROM (
  SELECT cited AS patent, 1 AS r, 0 AS m FROM edges UNION ALL SELECT citing, 0, 1 FROM edges
) GROUP BY patent"""

SELF_CITATIONS_SQL = CITE_TYPED_CTE + """
SELECT cited AS patent, count(*) AS self_lines FROM edges WHERE citing = cited GROUP BY cited"""

DUPLICATE_CITATIONS_SQL = CITE_TYPED_CTE + """
SELECT citing, cited, count(*) AS lines FROM edges GROUP BY citing, cited HAVING count(*) >= 2"""

DISTINCT_CITING_COUNT_SQL = CITE_TYPED_CTE + """
SELECT cited, count(DISTINCT citing) AS citing_patents FROM edges GROUP BY cited"""

TWO_HOP_CITATION_COUNT_SQL = CITE_TYPED_CTE + """
SELECT e2.cited AS patent, count(*) AS paths FROM edges e1 JOIN edges e2 ON e1.cited = e2.citing
GROUP BY e2.cited"""

FILE_INGEST_LOG_SQL = CITE_TYPED_CTE + """
SELECT file_name, max(received_at) AS received_at, max(copies) AS loads, count(*) AS lines,
       sum(accepted) AS accepted_lines, count(*) - sum(accepted) AS rejected_lines
FROM (SELECT file_name, line_no, count(*) AS copies, max(received_at) AS received_at,
             max(CASE WHEN cited IS NOT NULL THEN 1 ELSE 0 END) AS accepted
      FROM typed GROUP BY file_name, line_no)
GROUP BY file_name"""

CITATION_COUNT_BY_EXPORT_DAY_SQL = CITE_TYPED_CTE + """
SELECT TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS export_day, cited, count(*) AS citation_count
FROM valid GROUP BY 1, 2"""

CITATION_COUNT_BY_LANDING_DAY_SQL = CITE_TYPED_CTE + """
SELECT CAST(r.received_at AS DATE) AS landing_day, TRY_CAST(split_part(v.file_name, '/', 2) AS DATE) AS export_day,
       count(*) AS citation_count,
       date_diff('day', TRY_CAST(split_part(v.file_name, '/', 2) AS DATE), CAST(r.received_at AS DATE)) AS delay_days
FROM valid v JOIN (SELECT DISTINCT file_name, line_no, received_at FROM cite_lines) r USING (file_name, line_no)
GROUP BY ALL"""

CITED_BY_TSV_SQL = CITED_BY_SQL.replace("SELECT cited, string_agg", """
SELECT row_number() OVER (ORDER BY cited) AS position, CAST(cited AS VARCHAR) || chr(9) || string_agg""").replace(
    "AS citing_list", "AS line")

CITATION_COUNT_TSV_SQL = CITE_TYPED_CTE + """
SELECT row_number() OVER (ORDER BY cited) AS position,
       CAST(cited AS VARCHAR) || chr(9) || CAST(citation_count AS VARCHAR) AS line FROM counts"""
