"""Citation-graph operators over typed edges (``citing``, ``cited``).

All of them are joins and aggregations keyed by patent. They take parsed
citation rows whose ``citing`` or ``cited`` may be null (malformed lines) and
count only edges (both parsed) inside the aggregates, so the parse runs once
per line.

A hot patent (one cited on a large share of lines) is only ever an
aggregation key, where map-side combining absorbs it, or the key of a join
against a table with one row per key, where adaptive skew handling splits the
other side. No operator here enumerates pairs of rows within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Citing ids are grouped into blocks of 2**12 consecutive ids when building a
# cited patent's list, so the list of a hot patent is sorted in many tasks.
_CITED_BY_BLOCK_BITS = 12

# Citation pairs that one task tells apart.
PAIRS_PER_TASK = 2_000_000


def edge_ok() -> Column:
    """A parsed row is an edge when both its citing and cited values parsed."""
    return F.col("citing").isNotNull() & F.col("cited").isNotNull()


def citations_received(parsed: DataFrame, out: str = "citation_count") -> DataFrame:
    """In-degree: one row per cited value with the number of rows naming it.

    ``parsed`` may hold rows whose ``cited`` is null (malformed lines); they
    form one group whose ``count(cited)`` is zero and which the final filter
    drops. Filtering on the aggregate, rather than before it, keeps the
    optimizer from copying the whole parse expression into a row filter, so
    each line is parsed once.
    """
    return parsed.groupBy("cited").agg(F.count("cited").alias(out)).where(F.col(out) > 0)


def citations_made(parsed: DataFrame) -> DataFrame:
    """Out-degree: one row per citing value with the number of its edge rows."""
    return (
        parsed.groupBy("citing").agg(F.count_if(edge_ok()).alias("citations_made"))
        .where(F.col("citations_made") > 0)
    )


def citation_degrees(parsed: DataFrame) -> DataFrame:
    """Per patent on either end of an edge: ``cited_count`` and ``citing_count``.

    Both ends go through one shuffle: each edge row contributes a received
    mark to its cited patent and a made mark to its citing patent.
    """
    mark = edge_ok().cast("int")
    ends = parsed.select(
        F.explode(F.array(
            F.struct(F.col("cited").alias("patent"), mark.alias("r"), F.lit(0).alias("m")),
            F.struct(F.col("citing").alias("patent"), F.lit(0).alias("r"), mark.alias("m")),
        )).alias("e")
    )
    return ends.groupBy(F.col("e.patent").alias("patent")).agg(
        F.sum("e.r").cast("bigint").alias("cited_count"),
        F.sum("e.m").cast("bigint").alias("citing_count"),
    ).where((F.col("cited_count") + F.col("citing_count")) > 0)


def self_citations(parsed: DataFrame) -> DataFrame:
    """Patents citing themselves, with the number of such edge rows."""
    own = edge_ok() & (F.col("citing") == F.col("cited"))
    return (
        parsed.groupBy(F.col("cited").alias("patent"))
        .agg(F.count_if(own).alias("self_lines"))
        .where(F.col("self_lines") > 0)
    )


def duplicate_citations(parsed: DataFrame) -> DataFrame:
    """(citing, cited) pairs found on two or more edge rows, with their row count."""
    return (
        parsed.groupBy("citing", "cited")
        .agg(F.count_if(edge_ok()).alias("lines"))
        .where(F.col("lines") >= 2)
    )


def distinct_citing_count(parsed: DataFrame) -> DataFrame:
    """Per cited patent, the number of distinct citing patents.

    Hardly any pair repeats, so combining pairs before the shuffle would only
    fill memory with all pairs of an input split. They are dealt out first, over
    as many tasks as their number needs.
    """
    tasks = max(parsed.sparkSession.sparkContext.defaultParallelism, -(-parsed.count() // PAIRS_PER_TASK))
    pairs = parsed.repartition(tasks, "cited", "citing").groupBy("cited", "citing").agg(F.count_if(edge_ok()).alias("_n")).where(F.col("_n") > 0)
    return pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("citing_patents"))


def cited_by(parsed: DataFrame) -> DataFrame:
    """Per cited patent, all citing values (duplicates kept) ascending, comma-joined.

    Edge rows are first counted per (cited, citing) pair, so repeated lines
    and reloaded files collapse map-side into one row with a count. The list
    is then built in two steps: per (cited, block of citing ids) the distinct
    ids are sorted and written out, each repeated as often as it was cited;
    then the blocks of each cited patent are concatenated in block order,
    which is numeric order because blocks are ranges of ids. A patent cited on
    a large share of lines is thus sorted by many tasks; only the final
    concatenation of its (complete) list is one row.
    """
    pairs = (
        parsed.groupBy("cited", "citing").agg(F.count_if(edge_ok()).alias("_m"))
        .where(F.col("_m") > 0)
    )
    block = F.shiftright(F.col("citing"), _CITED_BY_BLOCK_BITS).alias("_block")
    repeated = F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("citing", "_m"))),
        lambda p: F.array_repeat(p["citing"].cast("string"), p["_m"].cast("int")),
    ))
    parts = pairs.groupBy("cited", block).agg(F.array_join(repeated, ",").alias("_part"))
    return parts.groupBy("cited").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_block", "_part"))), lambda s: s["_part"]),
            ",",
        ).alias("citing_list")
    )


def two_hop_paths(parsed: DataFrame) -> DataFrame:
    """Per patent P, the number of ordered edge-row pairs (A cites B, B cites P).

    Edge rows are first counted per (citing, cited) pair, m(B, P). The
    in-degree of B is the sum of m over pairs citing B, and the paths ending
    at P number the sum over B of m(B, P) times that in-degree. Both come from
    the same pair counts, so the input is read and shuffled once; the join is
    against a table with one row per B, and no path is materialised.
    """
    pairs = (
        parsed.groupBy("citing", "cited").agg(F.count_if(edge_ok()).alias("_m"))
        .where(F.col("_m") > 0)
    )
    indegree = pairs.groupBy(F.col("cited").alias("_mid")).agg(F.sum("_m").alias("_into_mid"))
    # The in-degree table has no null key, so a null-safe equality joins the
    # same rows; unlike a plain equality it does not make the optimizer add a
    # not-null filter below the join.
    return (
        pairs.join(indegree, F.col("citing").eqNullSafe(F.col("_mid")))
        .groupBy(F.col("cited").alias("patent"))
        .agg(F.sum(F.col("_m") * F.col("_into_mid")).cast("bigint").alias("paths"))
    )
