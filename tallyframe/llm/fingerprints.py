"""Document fingerprints: bottom-k sketches of word shingles.

A text's sketch is the ``SKETCH_SIZE`` smallest hashes among its distinct
five-word shingles (a shorter text is one shingle). Hashes are the same
everywhere, so the sketch of several parts together is the smallest hashes of
their sketches: parts can be sketched where they lie and merged later. Two
sketches estimate how alike two texts are, how much of one is in the other,
and one sketch how many distinct shingles a text has.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import SET_BITS, row_sets, slices, windows

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_DIGITS = SET_BITS // 4  # hexadecimal digits of one hash


def sketch_texts(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text; no hashes for null, empty or blank texts."""
    out = []
    for part in slices(texts):
        starts, ends, row_words = part.words()
        shingles, first = windows(part.hashes(starts, ends), row_words, SHINGLE_WORDS)
        values, until = row_sets(shingles, first)
        out += [values[a: min(b, a + SKETCH_SIZE)] for a, b in zip(until[:-1], until[1:], strict=True)]
    return out


def merged(sketches: Iterable[np.ndarray]) -> np.ndarray:
    """The sketch of all the sketched parts together."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))[:SKETCH_SIZE]


def resemblance(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the distinct shingles of either text that both have; 1 if neither has any."""
    both = merged([one, other])
    if not len(both):
        return 1.0
    return float(np.isin(both, one, assume_unique=True)[np.isin(both, other, assume_unique=True)].sum() / len(both))


def distinct_shingles(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SKETCH_SIZE``."""
    if len(sketch) < SKETCH_SIZE:
        return float(len(sketch))
    return (SKETCH_SIZE - 1) * float(1 << SET_BITS) / float(sketch[-1])


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 for a part without any."""
    own = distinct_shingles(part)
    if not own:
        return 1.0
    return min(1.0, resemblance(part, whole) * distinct_shingles(merged([part, whole])) / own)


def to_text(sketch: np.ndarray) -> str:
    """Hexadecimal digits of the hashes, all of one width, in ascending order."""
    wide = sketch.astype(">u8").tobytes().hex()
    return "".join(wide[i + 16 - _DIGITS: i + 16] for i in range(0, len(wide), 16))


def from_text(fingerprint: str) -> np.ndarray:
    digits = (fingerprint[i: i + _DIGITS] for i in range(0, len(fingerprint), _DIGITS))
    return np.array([int(x, 16) for x in digits], dtype=np.uint64)


def fingerprint(text: Column | str) -> Column:
    """Text column with the fingerprint of each text; equal texts have equal ones."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(x) for x in sketch_texts(texts)], pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text)


def merge_fingerprints(parts: DataFrame, keys: list[str], column: str = "fingerprint") -> DataFrame:
    """One fingerprint per key from those of its parts.

    Each task first cuts a key's hashes to the smallest ``SKETCH_SIZE``, so a
    key with very many parts sends no more than that from any task.
    """
    hashes = F.explode(F.regexp_extract_all(column, F.lit("." * _DIGITS), F.lit(0)))
    least = Window.partitionBy(*keys).orderBy("_hash")
    smallest = (
        parts.select(*keys, hashes.alias("_hash")).distinct()
        .withColumn("_place", F.row_number().over(least)).where(F.col("_place") <= SKETCH_SIZE)
    )
    return smallest.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list("_hash")), "").alias(column))


def with_next_text(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the row after it by ``doc_id``.

    The last row is followed by the first. Rows with one id are ordered by
    text; rows without an id have no place in the order and an empty
    ``next_text``. Null texts are empty.

    Rows are dealt into ranges of ids, and the first rows of a range are also
    given to the range before it. So the texts move once, and what the driver
    sees is two ids for each range.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * buckets))).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound < F.col("doc_id")))
    dealt = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(buckets))).otherwise(bucket))
    held = (
        dealt.select("doc_id", "bucket").where(F.col("doc_id").isNotNull())
        .groupBy("bucket").agg(F.min("doc_id").alias("first")).orderBy("bucket").collect()
    )
    first_id = [None] * (buckets + 1)
    earlier = [None] * (buckets + 1)
    for i, row in enumerate(held):
        first_id[row["bucket"]] = row["first"]
        earlier[row["bucket"]] = held[i - 1]["bucket"]  # the first range follows the last

    def of_bucket(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast("array<bigint>"), F.col("bucket").cast("int") + 1)

    copies = F.when(of_bucket(first_id) == F.col("doc_id"), F.array(
        F.struct(F.lit(False).alias("copy"), F.col("bucket").cast("bigint").alias("bucket")),
        F.struct(F.lit(True).alias("copy"), of_bucket(earlier).alias("bucket")),
    )).otherwise(F.array(F.struct(F.lit(False).alias("copy"), F.col("bucket").cast("bigint").alias("bucket"))))
    placed = dealt.select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.copy", "at.bucket")
    following = F.lead("text").over(Window.partitionBy("bucket", F.col("doc_id").isNull()).orderBy("copy", "doc_id", "text"))
    return placed.withColumn("next_text", F.when(F.col("doc_id").isNull(), "").otherwise(following)).where(~F.col("copy")).select(
        "doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text")
    )


_COMPARED = "struct<fingerprint:string,edited_fingerprint:string,near_edited:double,near_next:double>"


def compared(text: Column | str, edited: Column | str, following: Column | str) -> Column:
    """Fingerprints of a text and its edited form, and its likeness to that and to another text."""

    def run(texts: pa.Array, edited_texts: pa.Array, next_texts: pa.Array) -> pa.Array:
        own, changed, after = map(sketch_texts, (texts, edited_texts, next_texts))
        return pa.StructArray.from_arrays(
            [
                pa.array([to_text(x) for x in own], pa.string()),
                pa.array([to_text(x) for x in changed], pa.string()),
                pa.array([resemblance(a, b) for a, b in zip(own, changed, strict=True)], pa.float64()),
                pa.array([resemblance(a, b) for a, b in zip(own, after, strict=True)], pa.float64()),
            ],
            ["fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    return F.arrow_udf(run, _COMPARED).asNondeterministic()(text, edited, following)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, and test the fingerprints on an edited copy and on a neighbour.

    In the edited copy the last quarter of the text gives way to the
    beginning of the next document. A good fingerprint finds the copy near
    and the next document far.
    """
    docs = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_chars = F.length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next_text", F.lit(1), changed))
    return docs.withColumn("edited", edited).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        compared("text", "edited", "next_text").alias("c"),
    ).select("doc_id", "n_chars", "edited_sha256", "c.*")
