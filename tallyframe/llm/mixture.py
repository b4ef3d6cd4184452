"""Mixing sources to target weights with a low-discrepancy schedule.

Training should meet the sources in their target proportions at every moment,
not just on average. The schedule is a row of slots, each for one block of
``BLOCK_WORDS`` words. Slot ``n`` takes the source on which the ``n``-th van
der Corput point falls when the sources' shares lie end to end between 0 and
1; those points fill the interval evenly at every length of the row.

Each source's documents are shuffled into one stream, which is cut into equal
blocks. The source's first slot takes its first block, and so on, and starts
over when the stream is used up. The last slot takes only what is missing to
the target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyframe.llm.positions import with_positions
from tallyframe.session import checkpoint_root

BLOCK_WORDS = 2048
MOST_REPEATS = 3
# Documents or slots that one task orders.
_PART_ROWS = 50_000


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Targets in proportion to the weights that add up to all sizes together.

    No target is above ``most`` times its source's size; what a source can't
    take goes to the others by weight.
    """
    targets, open_ones, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0], float(sum(sizes))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_ones:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ones = [i for i in open_ones if i not in {*full}]
    return targets


_SOURCES = StructType([
    StructField("source", StringType()), StructField("source_size", LongType()), StructField("target", DoubleType()),
    StructField("words", LongType()), StructField("slots", LongType()), StructField("first_slot", LongType()),
])


@dataclass(frozen=True)
class Mixture:
    """``documents`` with their place in their source's stream, ``sources`` with targets, and the ``schedule``.

    ``schedule`` has a row for each stretch of a document in each slot: the
    slot's ``turn``, ``source``, ``document_start`` (which names the document
    within the source's stream), ``from_word`` and ``words``.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame


def _slots(sources: DataFrame, total: int) -> DataFrame:
    """Every slot with its source, its turn in the schedule, and its rank among its source's slots."""
    bits = max(1, (total - 1).bit_length())
    point = F.col("first_slot") + F.col("slot")
    turn = F.conv(F.reverse(F.lpad(F.conv(point.cast("string"), 10, 2), bits, "0")), 2, 10).cast("long")
    many = F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _PART_ROWS)))
    few = F.explode(F.sequence(
        F.col("run") * _PART_ROWS, F.least((F.col("run") + 1) * _PART_ROWS, F.col("slots")) - 1
    ))
    slots = (
        sources.where(F.col("slots") > 0).withColumn("run", many).withColumn("slot", few)
        .select("source", turn.alias("turn"))
        .withColumn("stretch", F.floor(F.col("turn") / _PART_ROWS)).withColumn("one", F.lit(1))
    )
    return with_positions(slots, ["source"], ["stretch"], [F.col("turn")], "one").select(
        "source", "turn", F.col("rows_before").alias("rank")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 11) -> Mixture:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``); the mixture has as many words as the documents.

    Sources in the order of their names, null last, weigh ``weights``, over
    and over. A document without words is in no slot. The sources' names and
    sizes are brought to the driver, their documents never are.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = share_out([row["size"] for row in found], [weights[i % len(weights)] for i in range(len(found))])
    described, first_slot = [], 0
    for row, target in zip(found, targets, strict=True):
        words = round(target)
        blocks = -(-row["size"] // BLOCK_WORDS)
        again, rest = divmod(words, row["size"]) if row["size"] else (0, 0)
        slots = again * blocks + -(-rest // BLOCK_WORDS)
        described.append((row["source"], row["size"], target, words, slots, first_slot))
        first_slot += slots
    sources = spark.createDataFrame(described, _SOURCES)

    parts = 1 + sum(row["rows"] for row in found) // _PART_ROWS
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    documents = with_positions(
        sized.withColumn("part", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(parts))),
        ["source"], ["part"], [shuffled, F.col("doc_id"), F.col("size")], "size",
    ).select("doc_id", "source", "size", F.col("size_before").alias("start")).checkpoint()

    block = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))
    pieces = (
        documents.where(F.col("size") > 0).withColumn("block", F.explode(block))
        .withColumn("piece_start", F.greatest("start", F.col("block") * BLOCK_WORDS))
        .withColumn("piece_end", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS))
    )
    named = F.broadcast(sources.select(
        F.col("source").alias("name"), "source_size", "words", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks")
    ))
    served = (
        _slots(sources, first_slot).join(named, F.col("source").eqNullSafe(F.col("name")))
        .select(
            "name", "turn", (F.col("rank") % F.col("blocks")).alias("of_block"),
            # Where in the stream this round of the source has to end.
            (F.col("words") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")).alias("until"),
        )
    )
    taken = F.least("piece_end", "until") - F.col("piece_start")
    schedule = (
        pieces.join(served, (F.col("block") == F.col("of_block")) & F.col("source").eqNullSafe(F.col("name")))
        .select(
            "turn", "source", F.col("start").alias("document_start"),
            (F.col("piece_start") - F.col("start")).alias("from_word"), taken.alias("words"),
        ).where(F.col("words") > 0)
    )
    return Mixture(documents, sources, schedule)


def taken_words(mixture: Mixture) -> DataFrame:
    """Per document, how many of its words the mixture takes, repeats counted."""
    taken = mixture.schedule.groupBy("source", "document_start").agg(F.sum("words").alias("taken")).select(
        F.col("source").alias("of_source"), "document_start", "taken"
    )
    same = (
        (F.col("start") == F.col("document_start")) & F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") > 0)
    )
    return mixture.documents.join(taken, same, "left").select(
        "doc_id", "source", "size", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the mixture's proportions: each as often as the mixture takes it whole, rounded.

    Rows with one ``doc_id`` are repeated alike.
    """
    copies = (
        taken_words(mix(docs)).groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")).where(F.col("copies") > 0)
    )
    columns = [F.col(f"d.{name}") for name in docs.columns]
    return (
        docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.of_doc")))
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("c.copies"))).alias("_copy")).select(
            *(F.col(name) for name in docs.columns)
        )
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, and tell how much of each the mixture takes."""
    mixture = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    sources = mixture.sources.select(F.col("source").alias("name"), "source_size", "target")
    return (
        taken_words(mixture).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
