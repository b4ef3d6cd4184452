"""Approximate summaries checked against exact values over the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import sketches
from tallyframe.plans import citations, text


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_cited_within_two_percent(spark, tables):
    exact = citations.citation_count(spark, tables).count()
    estimate = citations.approx_distinct_cited(spark, tables).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_distinct_words_within_two_percent(spark, tables):
    exact = text.word_count(spark, tables).count()
    estimate = text.approx_distinct_words(spark, tables).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def _check_heavy_hitters(exact_counts, reported, phi=0.001, eps=0.0001):
    n = sum(exact_counts.values())
    for key, c in exact_counts.items():
        if c >= phi * n:
            assert key in reported
    for key, estimate in reported.items():
        assert exact_counts[key] >= (phi - eps) * n
        assert abs(estimate - exact_counts[key]) <= eps * n


def test_approx_top_cited_bounds(spark, tables):
    exact = {r[0]: r[1] for r in citations.citation_count(spark, tables).collect()}
    reported = {r[0]: r[1] for r in citations.approx_top_cited(spark, tables).collect()}
    _check_heavy_hitters(exact, reported)


def test_approx_top_words_bounds(spark, tables):
    exact = {r[0]: r[1] for r in text.word_count(spark, tables).collect()}
    reported = {r[0]: r[1] for r in text.approx_top_words(spark, tables).collect()}
    _check_heavy_hitters(exact, reported)


def test_approx_citation_quantiles_rank_error(spark, tables):
    counts = sorted(r[0] for r in citations.citation_count(spark, tables).select("citation_count").collect())
    m = len(counts)
    got = {r[0]: r[1] for r in citations.approx_citation_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == counts[-1]
    for p, value in got.items():
        target = math.ceil(p * m)
        positions = [i + 1 for i, c in enumerate(counts) if c == value]
        assert min(abs(pos - target) for pos in positions) <= 0.001 * m + 1e-9


def test_top_words_ties_break_by_utf8_bytes(spark, tables):
    top = [tuple(r) for r in text.top_words(spark, tables).orderBy("rank").collect()]
    assert [r[0] for r in top] == list(range(1, len(top) + 1))
    ordered = text.word_count(spark, tables).orderBy(F.desc("word_count"), "word").limit(100).collect()
    assert [(r[0], r[1]) for r in ordered] == [(r[1], r[2]) for r in top]


def test_the_empty_word_is_a_distinct_word(spark):
    words = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "word string")
    assert round(sketches.approx_distinct(words, "word", "n").first()["n"]) == 3
