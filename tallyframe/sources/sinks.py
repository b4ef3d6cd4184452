"""Sinks: tab-separated text output and Parquet tables.

Text output is raw: fields joined by tabs, no header, no quoting or escaping
(the empty word gives a line starting with a tab). Output folders are never
overwritten: writing into an existing folder fails.

Sorted output is written with a global sort, so the part files read in name
order give the lines in order, without funnelling everything through one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import as_column


def tab_line(*fields: Column | str) -> Column:
    """Fields rendered as text and joined by tabs (nulls are not skipped)."""
    parts: list[Column] = []
    for i, field in enumerate(fields):
        if i:
            parts.append(F.lit("\t"))
        parts.append(as_column(field).cast("string"))
    return F.concat(*parts)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table; refuses an existing folder."""
    df.write.mode("errorifexists").parquet(path)


def write_sorted_tsv(df: DataFrame, path: str, fields: list[Column | str], order: list[Column]) -> None:
    """Write ``fields`` as tab-separated lines in ``order`` (part files in name order)."""
    out = df.orderBy(*order).select(tab_line(*fields).alias("value"))
    out.write.mode("errorifexists").text(path)
