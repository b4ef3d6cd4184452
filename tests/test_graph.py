"""PageRank and connected components against brute-force versions on built graphs."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import graph
from tallyframe.operators.graph import connected_components, pagerank

# Small graph with the awkward cases: a self-citation, a repeated edge, a
# cycle, a node cited by many, dangling nodes, a node whose only edge is a
# self-citation, and two separate components.
EDGES = [
    (10, 1), (10, 2), (10, 2), (11, 1), (11, 10), (12, 11), (12, 1), (13, 13), (13, 1),
    (1, 12), (20, 21), (21, 22), (22, 20), (30, 30), (40, 41), (41, 42), (43, 41), (-5, 40),
]


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(nodes)}
    arcs = sorted({(a, b) for a, b in edges if a != b})
    out = collections.Counter(a for a, _ in arcs)
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = np.full(n, (1 - damping) / n)
        dangling = sum(r[index[v]] for v in nodes if out[v] == 0)
        nxt += damping * dangling / n
        for a, b in arcs:
            nxt[index[b]] += damping * r[index[a]] / out[a]
        if np.abs(nxt - r).max() < 1e-16:
            break
        r = nxt
    return dict(zip(nodes, r))


def brute_components(edges):
    parent = {v: v for e in edges for v in e}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "citing bigint, cited bigint").repartition(3)


@pytest.mark.parametrize("tolerance,accuracy", [(None, 1e-4), (1e-12, 1e-9)])
def test_pagerank_matches_power_iteration(edges, tolerance, accuracy):
    ranks = pagerank(edges) if tolerance is None else pagerank(edges, tolerance=tolerance)
    got = {r["patent"]: r["pagerank"] for r in ranks.collect()}
    expected = brute_pagerank(EDGES)
    assert got.keys() == expected.keys()
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=accuracy)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_sends_one_number_per_bucket_and_cited_node():
    arcs = pa.Table.from_pylist([{
        "bucket": 7, "src": np.array([0, 1, 2, 2], np.int32).tobytes(), "slot": np.array([0, 0, 0, 1], np.int32).tobytes(),
        "buckets": np.array([3, 5], np.int32).tobytes(), "ends": np.array([1, 2]).tobytes()}])
    values = pa.Table.from_pylist([{"bucket": 7, "y": np.array([1.0, 2.0, 4.0]).tobytes()}])
    sent = graph._send(0.5, (pa.scalar(7),), arcs, values).to_pylist()
    assert [(row["bucket"], row["sender"], np.frombuffer(row["sums"]).tolist()) for row in sent] == [
        (7, -1, [1.0, 2.0, 4.0]), (3, 7, [2.5]), (5, 7, [1.0])]


def test_connected_components_match_union_find(edges):
    got = {r["patent"]: r["component"] for r in connected_components(edges).collect()}
    assert got == brute_components(EDGES)


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(200)] + [(1000 + i, 1001 + i) for i in range(50)]
    df = spark.createDataFrame(chain, "citing bigint, cited bigint")
    got = {r["patent"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(chain)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "citing bigint, cited bigint")
    assert pagerank(empty).count() == 0
    assert connected_components(empty).count() == 0


def test_components_of_a_long_chain_take_few_rounds(spark):
    chain = spark.range(1, 3000).selectExpr("id + 1 AS citing", "id AS cited")
    rows = connected_components(chain, max_rounds=25).agg(F.count("*"), F.min("component"), F.max("component")).first()
    assert tuple(rows) == (3000, 1, 1)
