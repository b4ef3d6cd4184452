"""Near-duplicate documents, found with MinHash and odd sketches.

Each document is the set of its word shingles, sampled by MinHash values. They serve twice:

* Part of them form bucket keys, in ``BANDS`` groups. Documents with a similarity of
  0.8 share no bucket with a probability below 0.00001, more similar ones
  far less often.
* Each value flips one bit of a short bitmap, so that only the parity of the
  flips remains (an odd sketch). The number of bits in which two bitmaps
  differ estimates a high similarity precisely, and dismisses documents that
  met in a bucket by chance.

Pairs that pass are confirmed on their full shingle sets, and linked
documents form groups.

No group is ever expanded into its pairs. Documents with one and the same set
are one entry. In each bucket, every entry is first held against a single
hub. Hubs are the first of their bucket in one order of all entries, so the
entries of a large group agree on few hubs and are joined at once. Only
entries with a common hub that aren't joined yet are then held against each
other, so no link between groups is lost. Two entries of one bucket always
have its hub in common. Full sets travel with the entries, once per hub and
not once per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import list_array, mix, row_sets, slices, windows
from tallyframe.operators.graph import connected_components
from tallyframe.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 80

BANDS = 42
BAND_VALUES = 6
# MinHash values of a set, and 64-bit words of the odd sketch that they are folded into.
SAMPLES = 1024
BITMAP_WORDS = 32
# Entries of a large group that are compared with as many others at once.
BLOCK_ENTRIES = 512
# Pairs are confirmed from this estimated percentage on: five standard errors below the limit.
_LEAST_ESTIMATE = 72
# From this one on, they are expected to be confirmed.
_SURE_ESTIMATE = 82

_FACTORS, _SHIFTS, _SAMPLE_SEEDS = mix(np.arange(3 * SAMPLES, dtype=np.uint64)).reshape(3, -1)
_FACTORS, _SHIFTS = (_FACTORS | np.uint64(1)).astype(np.uint32), _SHIFTS.astype(np.uint32)

_SKETCH = "struct<n_shingles:bigint,set_key:bigint,set_key2:bigint,bands:array<bigint>,bitmap:array<bigint>>"


def _samples(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, one row per set; ``starts`` are those of sets that aren't empty."""
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    out = np.empty((SAMPLES, len(starts)), dtype=np.uint32)
    hashed = np.empty_like(low)
    for i in range(SAMPLES):
        np.multiply(low, _FACTORS[i], out=hashed)
        np.add(hashed, _SHIFTS[i], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[i])
    return out.T


def _band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per set and band; keys of different bands never mix."""
    grouped = samples[:, : BANDS * BAND_VALUES].astype(np.uint64).reshape(len(samples), BANDS, BAND_VALUES)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for i in range(BAND_VALUES):
        key = mix(key ^ (grouped[:, :, i] << np.uint64(16)))
    return key


def _bitmaps(samples: np.ndarray) -> np.ndarray:
    """Odd sketch of each row of samples, as 64-bit numbers."""
    bits = 64 * BITMAP_WORDS
    bit = mix(samples.astype(np.uint64) ^ _SAMPLE_SEEDS) % np.uint64(bits)
    at = bit.astype(np.int64) + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(at.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, BITMAP_WORDS)


def most_differing_bits(percent: float) -> int:
    """Bits in which two bitmaps differ at an estimated similarity of ``percent``."""
    bits = 64 * BITMAP_WORDS
    return math.floor(bits / 2 * (1 - math.exp(-4 * SAMPLES * (1 - percent / 100) / bits)))


def sketch_texts(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Size, identity, bucket keys and odd sketch of each text's shingle set."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for part in slices(texts):
        part = part.lowered()
        starts, ends, row_words = part.words()
        values, until = row_sets(*windows(part.hashes(starts, ends), row_words, shingle_words))
        size = np.diff(until)
        full = size > 0
        identity = np.zeros((2, part.rows), dtype=np.uint64)
        bands = np.zeros((part.rows, BANDS), dtype=np.uint64)
        bitmap = np.zeros((part.rows, BITMAP_WORDS), dtype=np.int64)
        if full.any():
            begin = until[:-1][full]
            identity[0, full] = np.add.reduceat(mix(values), begin)
            identity[1, full] = np.bitwise_xor.reduceat(mix(values ^ np.uint64(1 << 60)), begin)
            samples = _samples(values, begin)
            bands[full], bitmap[full] = _band_keys(samples), _bitmaps(samples)
        for column, found in zip(columns, (size, *identity, bands, bitmap), strict=True):
            column.append(found)
    if not columns[0]:
        return pa.array([], pa.struct([("n_shingles", pa.int64())]))
    size, one, other, bands, bitmap = map(np.concatenate, columns)
    rows = np.arange(len(size) + 1)
    return pa.StructArray.from_arrays(
        [
            pa.array(size, pa.int64()), pa.array(one.view(np.int64)), pa.array(other.view(np.int64)),
            list_array(bands.view(np.int64).ravel(), rows * BANDS, pa.int64()),
            list_array(bitmap.ravel(), rows * BITMAP_WORDS, pa.int64()),
        ],
        ["n_shingles", "set_key", "set_key2", "bands", "bitmap"],
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """The full set of 32-bit shingle hashes of each text."""
    members, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for part in slices(texts):
        part = part.lowered()
        starts, ends, row_words = part.words()
        found, until = row_sets(*windows(part.hashes(starts, ends), row_words, shingle_words))
        members.append(found.astype(np.uint32))
        sizes.append(np.diff(until))
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    return list_array(np.concatenate(members).view(np.int32), offsets, pa.int32())


def _sketch(text: str, shingle_words: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, shingle_words)

    return F.arrow_udf(run, _SKETCH).asNondeterministic()(text)


def _set(text: str, shingle_words: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, shingle_words)

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def _differing_bits(one: str, other: str) -> Column:
    differing = F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _alike(one: str, other: str) -> Column:
    """Whether two full sets are similar enough."""
    shared = F.size(F.array_intersect(one, other))
    return 100 * shared >= MIN_PERCENT * (F.size(one) + F.size(other) - shared)


def _hub_links(met: DataFrame, bitmaps: DataFrame, sets: DataFrame, preferred: Column) -> DataFrame:
    """Confirmed links of each entry with one hub of its buckets: the similar one that ``preferred`` ranks first."""
    hub_bitmaps = bitmaps.select(F.col("id").alias("hub"), F.col("bitmap").alias("hub_bitmap"))
    chosen = (
        met.where(F.col("id") != F.col("hub")).select("id", "hub").distinct()
        .join(bitmaps, "id").join(hub_bitmaps, "hub")
        .select("id", "hub", _differing_bits("bitmap", "hub_bitmap").alias("differ"))
        .where(F.col("differ") <= most_differing_bits(_LEAST_ESTIMATE))
        .groupBy("id").agg(F.min_by("hub", preferred).alias("hub"))
    )
    hub_sets = sets.select(F.col("id").alias("hub"), F.col("members").alias("hub_members"))
    return (
        chosen.join(sets, "id").join(hub_sets, "hub").where(_alike("members", "hub_members"))
        .select(F.col("id").alias("a"), F.col("hub").alias("b"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """``id`` and ``component``: where each entry gets from hub to hub, in up to eight steps.

    Entries with one root are surely linked. Others may be too, which costs
    some comparisons and changes no result.
    """
    up = links
    for _ in range(3):
        further = up.select(F.col("a").alias("b"), F.col("b").alias("beyond"))
        up = up.join(further, "b", "left").select("a", F.coalesce("beyond", "b").alias("b")).checkpoint()
    return up.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _still_apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries with all their ``hubs``, at each hub whose entries aren't all in one component.

    ``outside`` tells those that aren't in the hub's own component.
    """
    labelled = (
        met.groupBy("id").agg(F.collect_set("hub").alias("hubs")).join(groups, "id", "left")
        .withColumn("component", F.coalesce("component", "id")).select("*", F.explode("hubs").alias("hub"))
    ).checkpoint()
    open_hubs = (
        labelled.groupBy("hub").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.when(F.col("id") == F.col("hub"), F.col("component"))).alias("home"),
        ).where(F.col("low") < F.col("high")).select("hub", "home")
    )
    return labelled.join(open_hubs, "hub").withColumn("outside", F.col("component") != F.col("home")).checkpoint()


def _compare(cell: pa.Table) -> pa.Table:
    """Similar pairs between the entries that ask and the others of one cell."""
    hub = cell["hub"][0].as_py()
    ids, components = cell["id"].to_numpy(), cell["component"].to_numpy()
    asks, outside = (cell[name].to_numpy(zero_copy_only=False) for name in ("asks", "outside"))
    bitmaps = cell["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
    lists = cell["members"].combine_chunks()
    members, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    until = np.concatenate(([0], np.cumsum(size)))
    hubs = [set(found) for found in cell["hubs"].to_pylist()]
    links: list[tuple[int, int]] = []
    for one in np.flatnonzero(asks):
        # Two entries outside the hub's component ask for each other; the smaller id does the work.
        wanted = ~asks & (components != components[one]) & (~outside | (ids > ids[one]))
        others = np.flatnonzero(wanted)
        differing = np.bitwise_count(bitmaps[others] ^ bitmaps[one]).sum(axis=1, dtype=np.int64)
        others = others[differing <= most_differing_bits(_LEAST_ESTIMATE)]
        # Entries with several hubs in common are compared at one of them.
        others = np.array([other for other in others if min(hubs[one] & hubs[other]) == hub], dtype=np.int64)
        if not len(others):
            continue
        own = np.sort(members[until[one]: until[one + 1]])
        theirs = np.concatenate([members[until[other]: until[other + 1]] for other in others])
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, np.cumsum(size[others]) - size[others], dtype=np.int64)
        alike = 100 * shared >= MIN_PERCENT * (len(own) + size[others] - shared)
        links.extend((ids[one], ids[other]) for other in others[alike])
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_across(apart: DataFrame, bitmaps: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links between entries of one hub that are in different components.

    At each hub, the entries outside its component ask all entries. Both
    sides are cut into blocks, and each pair of blocks is a cell of bounded
    size that one task compares, however large the hub's group is.
    """
    blocks = apart.groupBy("hub").agg(
        F.ceil(F.count_if("outside") / BLOCK_ENTRIES).alias("asking"), F.ceil(F.count("id") / BLOCK_ENTRIES).alias("asked")
    )
    cut = apart.join(blocks, "hub")
    columns = ["hub", "id", "component", "hubs", "outside"]

    def spread(own: str, other: str) -> list[Column]:
        return [
            F.pmod(F.xxhash64("id"), own).alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_block"),
        ]

    asking = cut.where("outside").select(*columns, F.lit(True).alias("asks"), *spread("asking", "asked"))
    asked = cut.select(*columns, F.lit(False).alias("asks"), *spread("asked", "asking"))
    cells = asking.unionByName(asked).join(bitmaps.join(sets, "id"), "id")
    return cells.groupBy("hub", "asking_block", "asked_block").applyInArrow(_compare, "a bigint, b bigint")


def _grouped(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for every linked id."""
    found = connected_components(links.select(F.col("a").alias("citing"), F.col("b").alias("cited")))
    return found.select(F.col("patent").alias("id"), "component").checkpoint()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets are at least 80% alike, directly or through others.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``
    (whether this is that document). Letters A to Z count as lower case. A
    text with fewer words than a shingle is one shingle; one without words,
    or null, is linked with nothing. A row without ``doc_id`` can't be named
    by others: it stands alone, has no group id and is kept. Rows with one
    ``doc_id`` are one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketched = texts.select("doc_id", _sketch("text", shingle_words).alias("s")).select("doc_id", "s.*").checkpoint()
    # One entry for all documents with the same set: the smallest id stands for them.
    entries = (
        sketched.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("set_key", "set_key2")
        .agg(F.min(F.struct("doc_id", "bands", "bitmap")).alias("e"))
        .select("set_key", "set_key2", F.col("e.doc_id").alias("id"), "e.bands", "e.bitmap").checkpoint()
    )
    bitmaps = entries.select("id", "bitmap")
    placed = entries.select("id", F.explode("bands").alias("bucket"))
    order = F.xxhash64("id")
    hubs = (
        placed.groupBy("bucket").agg(F.min_by("id", order).alias("hub"), F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1).drop("entries").checkpoint()
    )
    met = placed.join(hubs, "bucket").checkpoint()
    sets = (
        texts.join(met.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi")
        .select(F.col("doc_id").alias("id"), _set("text", shingle_words).alias("members")).checkpoint()
    )

    # The first hub in the common order of those that are surely similar, else the most similar one.
    sure = F.col("differ") <= most_differing_bits(_SURE_ESTIMATE)
    preferred = F.struct(~sure, F.when(sure, F.xxhash64("hub")).otherwise(F.col("differ").cast("long")))
    links = _hub_links(met, bitmaps, sets, preferred).checkpoint()

    across = _links_across(_still_apart(met, _roots(links)), bitmaps, sets)
    groups = _grouped(links.union(across))

    members = entries.select("set_key", "set_key2", "id").join(groups, "id", "left").select(
        "set_key", "set_key2", F.coalesce("component", "id").alias("component")
    ).checkpoint()
    grouped = sketched.select("doc_id", "n_shingles", "set_key", "set_key2").join(members, ["set_key", "set_key2"], "left")
    return grouped.select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
        .otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without the near copies of a document that stays."""
    copies = near_duplicates(docs, shingle_words).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share at least 80% of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
