"""Grouped counts, histograms, top-k and row accounting.

Every aggregation here is a plain ``groupBy().agg()``: Spark combines rows
map-side before the shuffle, so a key holding a large share of the rows (a
hot patent, the most frequent word) costs one partial row per partition, not
one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | list[str], out: str) -> DataFrame:
    """One row per distinct key with ``out`` = number of rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_of_counts(counts: DataFrame, count_col: str, value_out: str, number_out: str) -> DataFrame:
    """Histogram of a count column: how many rows carry each count value.

    Keys are ignored, so a key listed twice counts twice; empty buckets have
    no row.
    """
    return (
        counts.groupBy(F.col(count_col).cast("bigint").alias(value_out))
        .agg(F.count(F.lit(1)).alias(number_out))
    )


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its own
    top k and only those candidates meet in one task, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def record_audit(parsed: DataFrame, value: str) -> DataFrame:
    """One row: ``input_rows``, ``accepted_rows``, ``rejected_rows``, ``output_groups``.

    A row is accepted when ``value`` is not null; ``output_groups`` counts the
    distinct values among accepted rows. Rows are first counted per value
    (combined map-side; all rejected rows fall in the null group), and the
    per-value counts are then summed: one scan, one shuffle of at most one row
    per distinct value and partition.
    """
    per_value = parsed.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    accepted = F.col(value).isNotNull()
    return per_value.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(accepted, F.col("_rows"))), F.lit(0)).cast("bigint").alias("accepted_rows"),
        F.coalesce(F.sum(F.when(~accepted, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.count(value).alias("output_groups"),
    )


def distinct_count(df: DataFrame, key: str | list[str], out: str) -> DataFrame:
    """One row: the exact number of distinct keys (a de-duplicating shuffle, then a count)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias(out))

