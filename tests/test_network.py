"""Disruption, reach and cores against plain versions on built graphs."""

from __future__ import annotations

import collections
import random

import pytest
from tallyframe.operators import joins, parsing

# A much cited patent (1), a cycle (10 -> 11 -> 12 -> 10), repeated edges, self-citations, a triangle
# (30 cites 31 and 32, 31 cites 32), a group that all cite each other (40 to 44) and a chain.
EDGES = (
    [(100 + i, 1) for i in range(40)] + [(10, 11), (11, 12), (12, 10), (10, 1), (10, 1), (13, 13), (1, 1)]
    + [(30, 31), (30, 32), (31, 32), (33, 31), (33, 31)] + [(a, b) for a in range(40, 45) for b in range(40, a)]
    + [(200 + i, 199 + i) for i in range(12)] + [(199, 1), (1, 2), (100, 2), (101, 2), (102, -7)]
)


def random_edges(seed: int, patents: int, edges: int) -> list[tuple[int, int]]:
    draw = random.Random(seed)
    return [(draw.randrange(patents), min(draw.randrange(patents), draw.randrange(patents))) for _ in range(edges)]


GRAPHS = [EDGES, random_edges(1, 60, 300), random_edges(2, 300, 500), []]


@pytest.fixture(params=[1_000_000, 7], ids=["whole keys", "split keys"])
def rows_per_key(request, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_KEY", request.param)


def frame(spark, edges):
    return spark.createDataFrame(edges, "citing bigint, cited bigint").repartition(3)


def links(edges):
    made, received = collections.defaultdict(set), collections.defaultdict(set)
    for citing, cited in edges:
        if citing != cited:
            made[citing].add(cited)
            received[cited].add(citing)
    return made, received


def test_citations_are_parsed_once_however_often_they_are_filtered(spark):
    lines = spark.createDataFrame([("1,2",), ("3,3",), ("x,4",), ("5",)], "line string")
    edges = parsing.citation_edges(lines).where("citing <> cited")
    assert [tuple(r) for r in edges.collect()] == [("1,2", 2, 1)]
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 2


def modularity(edges, community):
    pairs = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    degree = collections.Counter(patent for pair in pairs for patent in pair)
    size = collections.Counter()
    for patent, links_of in degree.items():
        size[community[patent]] += links_of
    inside = sum(len({community[patent] for patent in pair}) == 1 for pair in pairs)
    return inside / len(pairs) - sum((n / (2 * len(pairs))) ** 2 for n in size.values())
