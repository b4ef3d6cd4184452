"""Building blocks: global numbering, checked broadcasts, lookup marking, top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.operators import aggregates
from tallyframe.operators.joins import broadcast_if_bounded, mark_join, measured_size
from tallyframe.operators.ordering import number_in_order


def test_number_in_order_is_consecutive_across_partitions(spark):
    keys = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).repartition(7)
    numbered = number_in_order(keys, [F.asc("k")]).collect()
    positions = sorted((r["position"], r["k"]) for r in numbered)
    assert [p for p, _ in positions] == list(range(1, 5001))
    assert [k for _, k in positions] == sorted(k for _, k in positions)


def test_number_in_order_sorts_text_by_utf8_bytes(spark):
    words = spark.createDataFrame([(w,) for w in ["b", "B", "", "é", "e", "😀", "a\tb", "ab"]], "w string")
    got = [r["w"] for r in number_in_order(words, [F.asc("w")]).orderBy("position").collect()]
    assert got == sorted(["b", "B", "", "é", "e", "😀", "a\tb", "ab"], key=lambda w: w.encode("utf-8"))


def test_broadcast_only_within_the_measured_bound(spark):
    small = spark.createDataFrame([("ANN",), ("BO",)], "entry string")
    assert measured_size(small) == (2, 2 * 16 + 5)
    hinted = broadcast_if_bounded(small)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    not_hinted = broadcast_if_bounded(small, max_rows=1)
    assert "broadcast" not in not_hinted._jdf.queryExecution().analyzed().toString().lower()


def test_mark_join_keeps_every_fact_once_with_repeated_keys(spark):
    facts = spark.createDataFrame([(1, "ann"), (2, "bo"), (3, None), (4, "ANN")], "id int, name string")
    keys = spark.createDataFrame([("ANN",), ("ANN",), ("ann",)], "entry string")
    for use_broadcast in (True, False):
        tagged = mark_join(facts, keys, F.upper("name"), "entry", broadcast=use_broadcast)
        assert sorted((r["id"], r["matched"]) for r in tagged.collect()) == [
            (1, True), (2, False), (3, False), (4, True)
        ]


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 7), (4, 1)], "key int, n int")
    best = aggregates.top_k(df, 3, [F.desc("n"), F.asc("key")]).orderBy("rank").collect()
    assert [(r["rank"], r["key"]) for r in best] == [(1, 3), (2, 1), (3, 2)]
    assert aggregates.top_k(df, 10, [F.desc("n"), F.asc("key")]).count() == 4


def test_record_audit_counts_rejected_and_groups(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,), (None,)], "v bigint")
    assert [tuple(r) for r in aggregates.record_audit(df, "v").collect()] == [(5, 3, 2, 2)]
    empty = spark.createDataFrame([], "v bigint")
    assert [tuple(r) for r in aggregates.record_audit(empty, "v").collect()] == [(0, 0, 0, 0)]


def test_number_in_order_of_nothing(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert number_in_order(empty, [F.asc("k")]).count() == 0
