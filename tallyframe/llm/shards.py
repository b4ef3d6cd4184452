"""Shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, then by id, so copies of a text
lie together. A sample of keys, drawn in proportion to size, gives boundaries
that cut this order into ranges of about equal size. A range that comes out
too large, because one text has very many copies, has these copies divided
further; all else in it stays in order. With
the exact totals of the ranges, every record then knows how many bytes lie
before it in the whole order, and from that its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.positions import with_positions
from tallyframe.session import checkpoint_root

SHARDS = 16
RANGES_PER_SHARD = 16
# Sampled keys for each range, on average.
_DRAWS = 40
# Copies stay in one shard while they take up at most this part of it.
_TOGETHER = 0.02


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters lie below the key."""
    bounds = F.array(*map(F.lit, splitters)).cast("array<bigint>")
    return F.size(F.filter(bounds, lambda bound: bound < key))


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``records`` (``key``, ``doc_id``, ``size``, all long) with ``shard`` and ``slot``.

    Shards are numbered from 0 and differ in size by about one record or one
    small group of copies; ``slot`` counts the records of a shard from 0.
    Sizes must be positive. The same records always get the same places;
    records that agree in all columns share theirs out among them.
    """
    checkpoint_root(records.sparkSession)
    ranges = shards * RANGES_PER_SHARD
    total = records.agg(F.sum("size")).first()[0]
    if not total:
        return records.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit(5)), F.lit(max(1, total // (ranges * _DRAWS))))
    shares = [i / ranges for i in range(1, ranges)]
    splitters = records.where(draw < F.col("size")).agg(F.percentile_approx("key", shares, 10_000)).first()[0]
    placed = records.withColumn("range", _range_of(F.col("key"), sorted(set(splitters or []))))

    fair = max(1, total // ranges)
    overfull = placed.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * fair)
    crowded = placed.join(F.broadcast(overfull.select("range")), "range", "left_semi")
    large = F.broadcast(  # fewer rows than ranges
        crowded.groupBy(F.col("key").alias("large_key")).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
        .select("large_key", F.ceil(F.col("bytes") / (2 * fair)).alias("pieces"))
    )
    divided = placed.join(large, F.col("key") == F.col("large_key"), "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))
    ).drop("pieces")
    parts = ["range", "large_key", "piece"]  # what isn't large comes first in its range, by key
    ordered = with_positions(divided.withColumn("all", F.lit(0)), ["all"], parts, [F.col("key"), F.col("doc_id")], "size")
    copies = Window.partitionBy(*parts, "key")
    group_size, group_start = F.sum("size").over(copies), F.min("size_before").over(copies)
    together = group_size <= int(_TOGETHER * total / shards)
    middle = F.when(together, 2 * group_start + group_size).otherwise(2 * F.col("size_before") + F.col("size"))
    shard = F.least(F.floor(middle.cast("double") * shards / (2 * total)), F.lit(shards - 1)).cast("int")
    sharded = ordered.withColumn("shard", shard).select(*records.columns, "rows_before", "shard").checkpoint()
    first = F.broadcast(  # one row per shard
        sharded.groupBy(F.col("shard").alias("of_shard")).agg(F.min("rows_before").alias("first"))
    )
    return sharded.join(first, F.col("shard") == F.col("of_shard")).select(
        *records.columns, "shard", (F.col("rows_before") - F.col("first")).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as one folder per shard (``shard=0`` and so on); refuses an existing folder.

    Rows with one ``doc_id`` are one document.
    """
    places = assign_shards(text_records(docs).dropDuplicates(["doc_id"]), shards).select(
        F.col("doc_id").alias("of_doc"), "shard", "slot"
    )
    placed = docs.join(places, F.col("doc_id").eqNullSafe(F.col("of_doc"))).drop("of_doc")
    pieces = F.floor(F.col("slot") / 100_000)
    placed.repartition("shard", pieces).write.partitionBy("shard").mode("errorifexists").parquet(path)


def text_records(docs: DataFrame) -> DataFrame:
    """What sharding needs of each document: ``doc_id``, ``key``, ``size`` in bytes plus 1, and ``text_crc32``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes; a null text counts as an empty one."""
    checkpoint_root(spark)
    records = text_records(spark.read.parquet(f"{sf_dir}/documents.parquet")).checkpoint()
    return assign_shards(records).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
