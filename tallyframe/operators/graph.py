"""Iterative graph algorithms on citation edges: PageRank and connected components.

Both run as a short driver loop of Spark jobs. Each round reads the previous
round's result from a table written to the shared checkpoint folder, which
keeps the lineage (and the cost of recovering a lost executor) one round deep. The loop only pulls a single number per round to
the driver, to decide whether to stop.
"""

from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.operators.joins import spread_join
from tallyframe.session import scratch_dir

# PageRank tables get one bucket per this many edges (see ``pagerank``).
EDGES_PER_BUCKET = 1_000_000


def _schema(numbers: str, arrays: str) -> pa.Schema:
    return pa.schema([*((name, pa.int32()) for name in numbers.split()), *((name, pa.binary()) for name in arrays.split())])


_DEALT = _schema("bucket sender", "ids src slot buckets ends")
_SETTLED = _schema("bucket", "ids y src slot buckets ends places sizes")
_SENT = _schema("bucket sender", "sums")
_VALUES = _schema("bucket", "y").append(pa.field("change", pa.float64()))


def _column(rows: pa.Table, name: str, kind: type, row: int = 0) -> np.ndarray:
    return np.frombuffer(rows.column(name)[row].as_buffer(), kind)


def _deal_arcs(key: tuple, edges: pa.Table) -> pa.Table:
    """The arcs from one bucket's patents, and per bucket they lead to, the patents there that they name."""
    citing, cited, to = (edges.column(name).to_numpy() for name in ("citing", "cited", "to"))
    sources, src = np.unique(citing, return_inverse=True)
    other = citing != cited
    src, cited, to = src[other], cited[other], to[other]
    order = np.lexsort((cited, to))
    src, cited, to = src[order], cited[order], to[order]
    first = np.append(True, cited[1:] != cited[:-1])[:len(cited)]
    targets, to = cited[first], to[first]
    arcs = np.unique((np.cumsum(first) - 1) * len(sources) + src)
    slot, src = np.divmod(arcs, len(sources))
    buckets, starts = np.unique(to, return_index=True)
    own = {"bucket": key[0].as_py(), "sender": -1, "ids": sources.tobytes(), "src": src.astype(np.int32).tobytes(),
           "slot": slot.astype(np.int32).tobytes(), "buckets": buckets.astype(np.int32).tobytes(),
           "ends": np.append(starts[1:], len(targets)).astype(np.int64)[:len(buckets)].tobytes()}
    parts = np.split(targets, starts[1:]) if len(buckets) else []
    named = [{"bucket": b, "sender": key[0].as_py(), "ids": ids.tobytes()} for b, ids in zip(buckets.tolist(), parts)]
    return pa.Table.from_pylist([own, *named], _DEALT)


def _settle(key: tuple, dealt: pa.Table) -> pa.Table:
    """One bucket: its patents in order, the places of those that arcs start from, and of those that others name."""
    dealt = dealt.sort_by("sender")
    senders = dealt.column("sender").to_numpy()
    named = [_column(dealt, "ids", np.int64, row) for row in range(len(senders))]
    ids, places = np.unique(np.concatenate(named), return_inverse=True)
    places = places.astype(np.int32)
    row = {"bucket": key[0].as_py(), "ids": ids.tobytes(), "y": np.ones(len(ids)).tobytes()}
    if senders[0] == -1:
        row |= {name: dealt.column(name)[0].as_py() for name in ("slot", "buckets", "ends")}
        row["src"] = places[_column(dealt, "src", np.int32)].tobytes()
        places, named = places[len(named[0]):], named[1:]
    return pa.Table.from_pylist([row | {
        "places": places.tobytes(),
        "sizes": np.array([len(ids) for ids in named], np.int64).tobytes()}], _SETTLED)


def _send(damping: float, key: tuple, arcs: pa.Table, values: pa.Table) -> pa.Table:
    """What one bucket's patents pass on, summed per patent that they cite, and their own values."""
    y, bucket = _column(values, "y", np.float64), key[0].as_py()
    sent = [{"bucket": bucket, "sender": -1, "sums": y.tobytes()}]
    if arcs.column("src")[0].is_valid:
        src, slot, ends = _column(arcs, "src", np.int32), _column(arcs, "slot", np.int32), _column(arcs, "ends", np.int64)
        share = damping * y / np.maximum(np.bincount(src, minlength=len(y)), 1)
        parts = np.split(np.bincount(slot, share[src]), ends[:-1])
        sent += [{"bucket": to, "sender": bucket, "sums": part.tobytes()}
                 for to, part in zip(_column(arcs, "buckets", np.int32).tolist(), parts)]
    return pa.Table.from_pylist(sent, _SENT)


def _receive(key: tuple, routes: pa.Table, sent: pa.Table) -> pa.Table:
    """The new values of one bucket's patents, and the largest relative change among them."""
    sent = sent.sort_by("sender")
    before = _column(sent, "sums", np.float64)
    y = np.ones(len(before))
    places = np.split(_column(routes, "places", np.int32), np.cumsum(_column(routes, "sizes", np.int64))[:-1])
    for row, place in enumerate(places[:sent.num_rows - 1], 1):
        y[place] += _column(sent, "sums", np.float64, row)
    return pa.Table.from_pylist([{"bucket": key[0].as_py(), "y": y.tobytes(), "change": float(np.max(np.abs(y - before) / y))}], _VALUES)


def _name_values(key: tuple, nodes: pa.Table, values: pa.Table) -> pa.Table:
    return pa.table({"node": _column(nodes, "ids", np.int64), "y": _column(values, "y", np.float64)})


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int = 500, buckets: int | None = None) -> DataFrame:
    """PageRank of every node, with uniform teleport and dangling redistribution.

    Nodes are all values on either end of ``edges`` (``citing``, ``cited``);
    arcs are the distinct pairs with ``citing != cited``. The ranks solve
    ``r(v) = (1-d)/N + d * (sum over arcs u->v of r(u)/outdeg(u) + dangling/N)``
    and sum to 1.

    Because dangling mass is spread uniformly, just like the teleport, the
    ranks are proportional to the solution ``y`` of the plain linear system
    ``y = 1 + d * sum over arcs u->v of y(u)/outdeg(u)``. That system is
    solved by fixed-point rounds, stopping when no value changes by more than
    ``tolerance`` relative in a round; the result is ``y / sum(y)``. Values
    only grow towards the solution and each round's total change is at most
    ``d`` times the previous one, so the default leaves errors far below 1e-4
    relative (the tests compare with a direct solve).

    Nodes are dealt over buckets by a hash, about ``EDGES_PER_BUCKET`` edges
    each. A bucket is one row of arrays: its nodes, its arcs, and the places of
    the nodes that each other bucket's arcs lead to. As these never change, a
    round only moves sums, without the names of the nodes they are for: one
    number per bucket and node that it cites. The tables are bucketed in the shared
    checkpoint folder, so arcs don't move again.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "pagerank")
    tables: list[str] = []

    def save(df: DataFrame, name: str) -> DataFrame:
        table = f"tallyframe_pagerank_{folder.rsplit('-', 1)[1]}_{name}"
        df.write.bucketBy(buckets, "bucket").option("path", f"{folder}/{name}").saveAsTable(table)
        tables.append(table)
        return spark.table(table)

    def bucket(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(buckets)).cast("int")

    if not buckets:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-edges.count() // EDGES_PER_BUCKET))
    try:
        dealt = edges.select("citing", "cited", bucket("citing").alias("bucket"), bucket("cited").alias("to"))
        settled = save(dealt.groupBy("bucket").applyInArrow(_deal_arcs, from_arrow_schema(_DEALT))
                       .groupBy("bucket").applyInArrow(_settle, from_arrow_schema(_SETTLED)), "nodes")
        arcs = settled.select("bucket", "src", "slot", "buckets", "ends").groupBy("bucket")
        routes = settled.select("bucket", "places", "sizes").groupBy("bucket")
        values = settled.select("bucket", "y")
        for round_no in range(1, max_rounds + 1):
            sent = arcs.cogroup(values.groupBy("bucket")).applyInArrow(partial(_send, damping), from_arrow_schema(_SENT))
            received = routes.cogroup(sent.groupBy("bucket")).applyInArrow(_receive, from_arrow_schema(_VALUES))
            watch = Observation(f"pagerank-round-{round_no}")
            values = save(received.observe(watch, F.max("change").alias("worst")), f"round_{round_no}").drop("change")
            worst = watch.get["worst"]
            if worst is None or worst <= tolerance:
                break
        else:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    nodes, values = (spark.read.schema(kind).parquet(f"{folder}/{name}").groupBy("bucket") for name, kind in (
        ("nodes", "bucket int, ids binary"), (f"round_{round_no}", "bucket int, y binary")))
    final = nodes.cogroup(values).applyInArrow(_name_values, "node bigint, y double")
    total = final.agg(F.sum("y")).scalar()
    return final.select(F.col("node").alias("patent"), (F.col("y") / total).alias("pagerank"))


def _choose(links: DataFrame, key: int) -> DataFrame:
    """Per node, the smallest of itself and its neighbours when the bits of ``key`` are flipped in all numbers."""
    one, other = (F.col(end).bitwiseXOR(F.lit(key)) for end in ("citing", "cited"))
    ends = links.select(F.explode(F.array(
        F.struct(F.col("citing").alias("node"), F.least(one, other).alias("_least")),
        F.struct(F.col("cited").alias("node"), F.least(one, other).alias("_least")))).alias("_end")).select("_end.*")
    return ends.groupBy("node").agg(F.min("_least").bitwiseXOR(F.lit(key)).alias("chosen"))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Per node, the smallest node of its undirected connected component.

    In each round every node chooses the smallest node next to it, or itself,
    and all that chose the same one become one node (Bögeholz et al.,
    "In-database connected component analysis", 2019). What is linked stays
    linked, so this goes on with the far smaller network until no links are
    left. The first rounds follow the oldest patents, which many cite; after them
    a random key decides anew which numbers count as small, so long chains
    shrink by a constant share too. Each key serves twice: the first round makes
    the smallest node of a star its hub, the second draws the others to it. At
    last the choices are followed from the smallest network back to the nodes. A node with only
    self-citations is its own component.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    links = save(edges.select("citing", "cited"), "links_0")
    choices: list[DataFrame] = []
    keys, key = Random(0), 0
    while not choices or not links.isEmpty():
        round_no = len(choices) + 1
        if round_no > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        if round_no > 1 and round_no % 2:
            key = keys.getrandbits(63)
        chosen = save(_choose(links, key), f"chosen_{round_no}")
        moved = spread_join(links, chosen.select(F.col("node").alias("cited"), F.col("chosen").alias("_b")), "cited").join(
            chosen.select(F.col("node").alias("citing"), F.col("chosen").alias("_a")), "citing")
        links = save(moved.where(F.col("_a") != F.col("_b")).select(
            F.least("_a", "_b").alias("citing"), F.greatest("_a", "_b").alias("cited")).distinct(), f"links_{round_no}")
        choices.append(chosen)

    centre = choices.pop()
    while choices:
        further = centre.select(F.col("node").alias("chosen"), F.col("chosen").alias("_centre"))
        centre = choices.pop().join(further, "chosen", "left").select("node", F.coalesce("_centre", "chosen").alias("chosen"))
    centre = save(centre, "centres")
    smallest = centre.groupBy("chosen").agg(F.min("node").alias("component"))
    return centre.join(smallest, "chosen").select(F.col("node").alias("patent"), "component")
