"""Lookup lists of names: one entry per line, matched case-insensitively.

An entry is its whole line upper-cased with full Unicode case mapping. Lines
are neither trimmed nor unquoted, so ``'Ann '``, ``' Ann'`` and ``'"ANN"'``
are three entries different from ``'ANN'``; entries differing only in case
collapse into one. A list that cannot be read fails the job rather than
quietly matching nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import upper_key
from tallyframe.sources.lines import read_text_lines


def list_entries(list_lines: DataFrame, line: str = "line", list_col: str = "file_name") -> DataFrame:
    """Distinct ``(file_name, entry)`` rows of one or more lists."""
    return list_lines.select(F.col(list_col).alias("file_name"), upper_key(line).alias("entry")).distinct()


def entries_of(list_lines: DataFrame, list_name: str, line: str = "line") -> DataFrame:
    """Distinct ``entry`` rows of the list stored under ``file_name = list_name``; raises when there is none."""
    own = list_lines.where(F.col("file_name") == F.lit(list_name))
    if own.isEmpty():
        raise FileNotFoundError(f"there is no lookup list {list_name}")
    return own.select(upper_key(line).alias("entry")).distinct()


def read_lookup_text(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ``entry`` rows of a lookup list stored as a text file.

    Raises when the path is missing (Spark refuses a missing input path).
    """
    return read_text_lines(spark, path).select(upper_key("line").alias("entry")).distinct()
