"""How filters of a corpus act on one another, in every order they could be applied.

Applied one after another, a filter only sees what those before it left, so
its toll depends on its place. The audit tells, per part of the corpus and for
each order, what every step keeps and removes, what the filter would have
removed had it come first, and its average share over all orders (its Shapley
value, given as the sum).

The texts are read once. A table-driven machine walks over their UTF-8 bytes:
its state says whether the last byte was within a word, and each step tells
whether a word or a code point begins and whether the byte is a capital or a
symbol. The words go into a hash table that compares their bytes before it
takes two for equal, so the number of distinct words is exact.

What remains of a document is which filters it fails. All orders follow from
the number of documents that pass each set of filters, 32 numbers per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyframe.llm.digests import text_parts
from tallyframe.llm.textarrays import TextSlice, slices

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"

COUNTS = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")

# What the machine says about a byte. The first is also its state after that byte.
_WORD, _BEGINS, _POINT, _CAPITAL, _SYMBOL = (np.uint8(1 << bit) for bit in range(5))


def _steps() -> np.ndarray:
    """The machine's answer for each state (outside or within a word) and byte."""
    answer = np.full((2, 256), _WORD, dtype=np.uint8)
    answer[:, [9, 10, 11, 12, 13, 32]] = 0
    answer[0, answer[0] == _WORD] |= _BEGINS
    answer[:, :0x80] |= _POINT
    answer[:, 0xC0:] |= _POINT
    answer[:, ord("A"): ord("Z") + 1] |= _CAPITAL
    answer[:, list(SYMBOLS)] |= _SYMBOL
    return answer


_STEPS = _steps()


def _walk(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the machine over each row: its answer for every byte, and where words begin and end."""
    state = _STEPS[0][part.data] & _WORD  # after a byte it only depends on that byte
    before = np.zeros(len(state) + 1, dtype=np.uint8)
    before[1:] = state
    before[part.offsets] = 0
    answers = np.where(before[:-1], _STEPS[1][part.data], _STEPS[0][part.data])
    goes_on = np.append(state & before[:-1], 0)[1:]
    return answers, np.flatnonzero(answers & _BEGINS), np.flatnonzero(state > goes_on) + 1


def first_of_equals(part: TextSlice, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether each word is the one of its row that stands for all its equals.

    The words are put into an open hash table all at once. Where several claim
    a place one gets it; those with other bytes or of another row move on.
    """
    size = ends - starts
    places = (1 << int(2 * len(starts)).bit_length()) - 1
    table = np.full(places + 1, -1, dtype=np.int64)
    at = ((part.hashes(starts, ends) >> np.uint64(8)).astype(np.int64) + row * 0x9E3779B1) & places
    chosen = np.zeros(len(starts), dtype=bool)
    pending = np.arange(len(starts))
    while len(pending):
        free = table[at] < 0
        table[at[free]] = pending[free]
        holder = table[at]
        chosen[pending[holder == pending]] = True
        same = (row[holder] == row[pending]) & (size[holder] == size[pending])
        same[same] = _equal_bytes(part.data, starts[holder[same]], starts[pending[same]], size[pending[same]])
        pending, at = pending[~same], (at[~same] + 1) & places
    return chosen


def _equal_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans of ``size`` bytes at ``one`` and ``other`` are equal, eight bytes at a time."""
    eights = np.ndarray(len(data), dtype="<u8", buffer=np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    equal = np.ones(len(one), dtype=bool)
    left = np.flatnonzero(one != other)
    for done in range(0, 64, 8):
        spare = np.maximum(8 - (size[left] - done), 0).astype(np.uint64) * np.uint64(8)
        equal[left] = (eights[one[left] + done] ^ eights[other[left] + done]) << spare == 0
        left = left[equal[left] & (size[left] > done + 8)]
    for i in left.tolist():  # what is longer than 64 bytes
        equal[i] = np.array_equal(data[one[i]: one[i] + size[i]], data[other[i]: other[i] + size[i]])
    return equal


def count_texts(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row each; all 0 for null."""
    counts = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    long_row, known = -1, set()
    for portion, rows in text_parts(texts):
        for part in slices(portion, 4 << 20):
            answers, starts, ends = _walk(part)
            row_words = np.searchsorted(starts, part.offsets)
            row = np.repeat(np.arange(part.rows), np.diff(row_words))
            chosen = first_of_equals(part, starts, ends, row)
            found = np.column_stack([
                np.diff(row_words), np.bincount(row[chosen], minlength=part.rows),
                *(part.count_in_rows(answers & kind != 0) for kind in (_CAPITAL, _POINT, _SYMBOL)),
            ])
            here = rows[part.first_row: part.first_row + part.rows]
            if len(rows) == 1:  # perhaps one part of several of a long text
                if here[0] != long_row:
                    long_row, known = here[0], set()
                else:
                    found[0, COUNTS.index("n_points")] += 1  # the space between two parts
                known.update(part.data[a:b].tobytes() for a, b in zip(starts[chosen], ends[chosen], strict=True))
                found[0, 1] = len(known) - counts[here[0], 1]
            counts[here] += found
    return counts


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the ``COUNTS`` of each text and ``text_key``, equal for equal texts only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).fill_null("")
            keys = pa.array([hashlib.sha256(text.as_buffer() or b"").digest() for text in texts], pa.binary())
            counts = [pa.array(column) for column in count_texts(texts).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts, keys], schema.names)

    needed = docs.select("doc_id", "source", "text")
    schema = StructType([
        *needed.schema[:2], *(StructField(name, LongType()) for name in COUNTS), StructField("text_key", BinaryType()),
    ])
    return needed.mapInArrow(run, schema)


def text_failures() -> list[Column]:
    """Filters on a text alone: too short, too few distinct words, too many capitals, any symbol."""
    return [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        100 * F.col("n_capitals") > MAX_CAPITAL_PERCENT * F.col("n_points"),
        F.col("n_symbols") > 0,
    ]


def count_failures(measured: DataFrame, labels: DataFrame, failures: list[Column]) -> DataFrame:
    """Documents per ``part``, set of filters failed (``failed``, a bit each), and labels ``good`` and ``toxic``.

    One filter more is added at the end: a text that a document of smaller id
    has too. Copies are first counted together per text, part and labels, so
    a text that a third of all documents share is a handful of rows. A null
    id comes after all others; rows with equal ids don't count as copies of
    each other. A document labelled more than once is good or toxic if any
    of its labels says so.
    """
    mask = sum((F.when(failure, 1 << bit).otherwise(0) for bit, failure in enumerate(failures)), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = measured.select(
        "doc_id", "text_key", F.coalesce("source", F.lit("")).alias("part"), mask.alias("failed"),
    ).join(marks, F.col("doc_id") == F.col("_labelled"), "left").select(
        F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("id"), "text_key", "part", "failed",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    copies = rows.groupBy("id", "text_key", *kind).agg(F.count(F.lit(1)).alias("n")).groupBy("text_key", *kind).agg(
        F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("text_key"))
    firsts = F.when(F.col("first.id") == smallest, F.col("first.n")).otherwise(0)
    split = copies.withColumn("firsts", firsts).withColumn("_one", F.explode(F.array(*(
        F.struct(failed.alias("failed"), documents.alias("documents")) for failed, documents in (
            (F.col("failed"), F.col("firsts")),
            (F.col("failed").bitwiseOR(1 << len(failures)), F.col("n") - F.col("firsts")),
        ))))).select("part", "_one.failed", "good", "toxic", "_one.documents")
    return split.groupBy(*kind).agg(F.sum("documents").alias("documents")).where("documents > 0")


def audit_orders(counted: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``count_failures``.

    ``names`` has one letter per filter, in the order of their bits. For the
    filter of the step: ``kept`` after it, ``removed`` by it, ``redundant``
    (fail it but were removed earlier), ``unique_fails`` (fail nothing else),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what
    it removes summed over all orders.
    """
    every = (1 << len(names)) - 1
    # Documents that pass all filters of a set, for each set.
    sets = counted.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(every)))).where(
        F.col("set").bitwiseAND(F.col("failed")) == 0)
    passing = sets.groupBy("part", "set").agg(
        F.sum("documents").alias("all"),
        *(F.sum(F.when(F.col(mark), F.col("documents")).otherwise(0)).alias(mark) for mark in ("good", "toxic")),
    ).groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("set", F.struct("all", "good", "toxic")))).alias("passing"))

    def passed(filters: Column | int, which: str = "all") -> Column:
        key = F.lit(filters) if isinstance(filters, int) else filters
        return F.coalesce(F.try_element_at("passing", key)[which], F.lit(0).cast("long"))

    def over_all_orders(bit: int) -> Column:
        """What a filter removes after each set of others, times the orders that begin with that set."""
        earlier = [chosen for chosen in range(every + 1) if not chosen & bit]
        return sum((
            (passed(chosen) - passed(chosen | bit)) * factorial(chosen.bit_count()) * factorial(len(names) - 1 - chosen.bit_count())
            for chosen in earlier), F.lit(0))

    orders = ["".join(order) for order in permutations(names)]
    steps = [(order[:step], order[step]) for order in orders for step in range(len(names))]
    bit_of = {name: 1 << bit for bit, name in enumerate(names)}
    at = F.col("_order") * len(names) + F.col("step")
    laid_out = passing.withColumn("_shapley", F.array(*(over_all_orders(1 << bit) for bit in range(len(names))))).select(
        "*", F.posexplode(F.lit(orders)).alias("_order", "filter_order"),
    ).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names))))).withColumns({
        "_before": F.element_at(F.lit([sum(bit_of[name] for name in earlier) for earlier, _ in steps]), at),
        "_bit": F.element_at(F.lit([bit_of[name] for _, name in steps]), at),
        "_place": F.element_at(F.lit([names.index(name) + 1 for _, name in steps]), at),
    }).withColumn("_after", F.col("_before").bitwiseOR(F.col("_bit")))
    before, after, bit = F.col("_before"), F.col("_after"), F.col("_bit")
    removed = passed(before) - passed(after)
    return laid_out.select(
        "part", "filter_order", "step",
        passed(after).alias("kept"), removed.alias("removed"),
        (passed(0) - passed(bit) - removed).alias("redundant"),
        (passed(F.lit(every).bitwiseXOR(bit)) - passed(every)).alias("unique_fails"),
        *((passed(before, mark) - passed(after, mark)).alias(f"{mark}_lost") for mark in ("good", "toxic")),
        F.element_at("_shapley", F.col("_place")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five filters over all documents, per source and in all 120 orders.

    A: under 200 words; B: under half of the words distinct; C: over 2%
    capitals; D: any of the symbols ``#$%&*|``; E: a copy of a document of
    smaller id. Null texts are empty ones; a null source is the empty one. An
    empty table gives no rows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return audit_orders(count_failures(measure_documents(docs), labels, text_failures()), "ABCDE")
