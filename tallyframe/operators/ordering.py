"""Global ordering: consecutive positions for sorted output.

Text outputs are read in file order, so each line's position in the sorted
output is part of the result. A ``row_number()`` window without partitions
would pull every row into one task; instead the rows are range-sorted across
all partitions, each row is tagged with its partition and its place within
the partition, and only the per-partition row counts (one row per partition)
meet in one place to become offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index within its partition below it.
_PARTITION_SHIFT = 33


def number_in_order(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """``df`` with ``position`` = 1-based place of each row in ``order``.

    The sorted, tagged rows are checkpointed to the shared checkpoint folder,
    so the tags are fixed once and later stages (and retried tasks) read the
    same values. Keys should be distinct; ties get an arbitrary but
    consecutive numbering.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this window and broadcast are bounded by the
    # partition count, not by the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(position, (F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_row_id", "_part", "_offset"
    )
