"""Counting every line once, however often its file was loaded.

Which lines there are is kept as marks: one bit per line, 64 line numbers of a
file to a row. Marks are added up where the lines lie, so lines need not
be moved to find out which files hold copies. Only the lines of those files
are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_bounded

MARKS_SCHEMA = "file_name string, block bigint, marks bigint"

_LINE = ["file_name", "line_no"]
_BLOCK = ["file_name", "block"]


def _block() -> Column:
    return F.shiftright("line_no", 6)


def _mark() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("line_no").bitwiseAND(63).cast("int"))


def line_marks(lines: DataFrame) -> DataFrame:
    """Per file and block of 64 line numbers, which of them occur (``marks``) and on how many rows (``rows``)."""
    return lines.groupBy("file_name", _block().alias("block")).agg(
        F.bit_or(_mark()).alias("marks"), F.count(F.lit(1)).alias("rows"))


def add_marks(marks: DataFrame) -> DataFrame:
    """Marks of several sets of lines as those of all."""
    return marks.groupBy(*_BLOCK).agg(F.bit_or("marks").alias("marks"))


def drop_copies(lines: DataFrame, marks: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """``lines`` with each file's line numbers once, and without those marked in ``known``.

    ``marks`` are the ``line_marks`` of ``lines``, if they are at hand. Both
    ``lines`` and ``marks`` are read more than once.
    """
    marks = line_marks(lines) if marks is None else marks
    files = marks.where(F.col("rows") > F.bit_count("marks")).select("file_name")
    if known is not None:
        now = marks.select(*_BLOCK, F.col("marks").alias("now"))
        known = known.join(now, _BLOCK).where(F.col("marks").bitwiseAND(F.col("now")) != 0).select(*_BLOCK, "marks")
        files = files.union(known.select("file_name"))
    files = broadcast_if_bounded(files.distinct())
    once = lines.join(files, "file_name", "left_semi").dropDuplicates(_LINE)
    if known is not None:
        once = once.withColumn("block", _block()).join(known, _BLOCK, "left").where(
            F.coalesce(F.col("marks").bitwiseAND(_mark()), F.lit(0)) == 0)
    return lines.join(files, "file_name", "left_anti").select(*lines.columns).union(once.select(*lines.columns))
