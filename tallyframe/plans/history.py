"""The history of each patent's citation count, day by day as files land.

The history is a table of periods: a patent has held a count from one day
until another, and the last period is open. A run takes the days that have
landed since the last one. It closes the open period of each patent that they
cite, adds the new periods, and leaves all other patents alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators import parsing
from tallyframe.operators.copies import drop_copies
from tallyframe.plans.citations import CITE_TABLE, CITE_TYPED_CTE
from tallyframe.plans.upserts import landed_between, landing_days
from tallyframe.session import scratch_dir
from tallyframe.sources.lines import read_line_table
from tallyframe.streaming.tables import AppendLog, GrowingTable

_OPEN = "cited bigint, citation_count bigint, valid_from date"
_CLOSED = f"{_OPEN}, valid_to date"


class CountHistory:
    """Periods of equal citation counts, kept below ``path``.

    Finished periods are only ever added. Of the open ones each run writes
    those it changes; a patent's highest count is the one that holds.
    """

    def __init__(self, spark: SparkSession, path: str):
        def latest(periods: DataFrame) -> DataFrame:
            best = F.max(F.struct("citation_count", "valid_from")).alias("_best")
            return periods.groupBy("cited").agg(best).select("cited", "_best.*")

        closed, opened = (spark.createDataFrame([], schema).schema for schema in (_CLOSED, _OPEN))
        self._closed = AppendLog(spark, f"{path}/closed", closed)
        self._open = GrowingTable(spark, f"{path}/open", opened, latest)

    def last_day(self) -> int:
        """The last day that a run has finished, in days since 1970; -1 before the first run."""
        return max(self._open.versions(), default=-1)

    def extend(self, lines: DataFrame) -> None:
        """Take the citation lines of all landing days after the last one.

        Days that were taken before are skipped, so a rerun changes nothing.
        Lines without a landing time come before all days and are taken by the
        first run only. Each (file, line number) counts once.
        """
        day = F.floor(F.unix_seconds("received_at") / 86400).cast("int")
        last = self.last_day()
        fresh = day > last if last >= 0 else F.lit(True)
        cited = drop_copies(lines.where(fresh).select(
            "file_name", "line_no", day.alias("day"), parsing.second_int_field(lines, parsing.CITE_SEP).alias("cited")))
        daily = cited.where(F.col("cited").isNotNull()).groupBy("cited", "day").agg(F.count(F.lit(1)).alias("n")).persist()
        run = lines.where(fresh).agg(F.max(day)).first()[0]
        if run is None and last < 0:
            run = 0
        if run is not None:
            in_order = Window.partitionBy("cited").orderBy(F.asc_nulls_first("day"))
            before = self._open.read(before=run)
            grown = daily.join(before.select("cited", F.col("citation_count").alias("held")), "cited", "left").select(
                "cited", (F.coalesce("held", F.lit(0)) + F.sum("n").over(in_order)).alias("citation_count"),
                F.date_from_unix_date("day").alias("valid_from"), F.date_from_unix_date(F.lead("day").over(in_order)).alias("valid_to"))
            first = daily.groupBy("cited").agg(F.date_from_unix_date(F.min("day")).alias("valid_to"))
            ended = before.join(first, "cited")
            self._closed.append(run, grown.where(F.col("valid_to").isNotNull()).unionByName(ended))
            self._open.add(run, grown.where(F.col("valid_to").isNull()).drop("valid_to"))
        daily.unpersist()

    def read(self) -> DataFrame:
        """All periods: ``cited``, ``citation_count``, ``valid_from`` and ``valid_to`` (null while open)."""
        still = self._open.read().withColumn("valid_to", F.lit(None).cast("date"))
        return self._closed.read().unionByName(still)


def citation_count_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per patent and count it has held, the day from which and the day until which it did.

    Loads all days but the last at once, then the last one as a daily run does.
    """
    history = CountHistory(spark, store_dir or scratch_dir(spark, "citation-count-history"))
    lines = read_line_table(spark, tables_dir, CITE_TABLE, "file_name", "line_no", "line", "received_at")
    days = landing_days(lines)
    if len(days) > 1:
        history.extend(lines.where(F.col("received_at").isNull() | landed_between(days[0], days[-2])))
        history.extend(lines.where(landed_between(days[-1], days[-1])))
    else:
        history.extend(lines)
    return history.read()


CITATION_COUNT_HISTORY_SQL = CITE_TYPED_CTE + """
, landed AS (SELECT DISTINCT file_name, line_no, cited, CAST(received_at AS DATE) AS day FROM valid),
daily AS (SELECT cited, day, count(*) AS n FROM landed GROUP BY cited, day)
SELECT cited, CAST(sum(n) OVER held AS BIGINT) AS citation_count, day AS valid_from, lead(day) OVER held AS valid_to
FROM daily WINDOW held AS (PARTITION BY cited ORDER BY day NULLS FIRST)"""
