"""Lookup joins with a checked broadcast.

A lookup side is broadcast only after its size has been measured: one small
aggregate gives its exact row count and text bytes. Within the bound every
executor gets a copy and the large side is probed where it lies, with no
shuffle (and so no trouble with a hot name). Beyond the bound the join is left
to Spark's shuffle join with adaptive skew handling.

Where both sides are large and a few keys hold many rows, ``spread_join`` deals
the rows of such a key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# Bound for a broadcast lookup: rows and UTF-8 bytes of all string columns.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# A key with more rows than this is dealt over several tasks.
ROWS_PER_KEY = 1_000_000


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Exact ``(rows, string bytes)`` of ``df`` from one aggregate."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    byte_sum = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in strings), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(byte_sum + F.lit(16)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                         max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within the bounds, else ``df``."""
    rows, size = measured_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def mark_join(facts: DataFrame, keys: DataFrame, fact_key: Column, key_col: str,
              matched: str = "matched", broadcast: bool = True) -> DataFrame:
    """Every fact row exactly once, with ``matched`` = its key is among ``keys``.

    ``keys`` is de-duplicated first, so repeated lookup entries never multiply
    facts. The join is a left outer equi-join; both branches (found and not
    found) are kept.
    """
    distinct_keys = keys.select(F.col(key_col).alias("_lookup_key")).distinct()
    if broadcast:
        distinct_keys = broadcast_if_bounded(distinct_keys)
    joined = facts.join(distinct_keys, fact_key == F.col("_lookup_key"), "left")
    return joined.withColumn(matched, F.col("_lookup_key").isNotNull()).drop("_lookup_key")


def heavy_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Keys with more than ``ROWS_PER_KEY`` rows and the tasks to deal them over; None if there are none.

    There are at most ``rows / ROWS_PER_KEY`` of them. They are saved, so ``rows`` is counted once.
    """
    checkpoint_root(rows.sparkSession)
    heavy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > ROWS_PER_KEY).select(
        key, F.ceil(F.col("_rows") / ROWS_PER_KEY).alias("_slots")).checkpoint()
    return None if heavy.isEmpty() else broadcast_if_bounded(heavy)


def deal_join(rows: DataFrame, table: DataFrame, key: str, heavy: DataFrame | None) -> DataFrame:
    """Inner join in which the rows of each of the ``heavy`` keys are dealt over several tasks.

    The part of ``table`` that belongs to such a key is repeated for each of them.
    """
    if heavy is None:
        return rows.join(table, key)
    slots = F.coalesce("_slots", F.lit(1).cast("long"))
    dealt = rows.join(heavy, key, "left").withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), slots)).drop("_slots")
    repeated = table.join(heavy, key, "left").withColumn(
        "_slot", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1))).drop("_slots")
    return dealt.join(repeated, [key, "_slot"]).drop("_slot")


def spread_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with the few rows of ``table`` that each ``key`` has, safe for keys with very many rows.

    ``rows`` is read twice, so it should be saved or cheap.
    """
    return deal_join(rows, table, key, heavy_keys(rows, key))
