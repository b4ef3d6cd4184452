"""Running totals over ordered rows without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, group: list[str], part: list[str], order: list[Column], size: str) -> DataFrame:
    """``rows`` with ``size_before`` and ``rows_before``: what precedes each row within its group.

    A group's order is first by the columns ``part``, which cut it into parts
    that one task can sort, then by ``order``. Only totals of parts are ever
    looked at together; their number, not that of the rows, is what is broadcast.
    """
    keys = [*group, *part]
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *(F.col(k).alias(f"_{k}") for k in keys),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_start"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_start"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_part = F.lit(True)
    for k in keys:
        same_part = same_part & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (
        rows.withColumn("_size_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .withColumn("_rows_inside", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
        .join(F.broadcast(starts), same_part)
        .withColumn("size_before", F.col("_size_start") + F.col("_size_inside"))
        .withColumn("rows_before", F.col("_rows_start") + F.col("_rows_inside"))
        .select(*rows.columns, "size_before", "rows_before")
    )
