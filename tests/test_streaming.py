"""Streaming jobs over landing folders built by the tests: duplicates, restarts, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixture_tables import SCHEMA, line_rows
from tallyframe.plans import upserts
from tallyframe.plans.history import CountHistory
from tallyframe.streaming import bursts, jobs, tables
from tallyframe.streaming.tables import VersionedTable

DAY1 = dt.datetime(2014, 8, 1, 9, 0, tzinfo=dt.timezone.utc)
DAY2 = dt.datetime(2014, 8, 2, 9, 0, tzinfo=dt.timezone.utc)
DAY9 = dt.datetime(2014, 8, 9, 9, 0, tzinfo=dt.timezone.utc)


def land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_survive_double_loads_retries_and_restarts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first = line_rows("cite/2014-08-01/a.txt", ['"CITING","CITED"', "1,100", "2,100", "3,20"], DAY1)
    land(spark, landing, first)
    land(spark, landing, first)
    land(spark, landing, first[:2])
    assert as_dict(jobs.run_citation_count(spark, landing, work), "cited", "citation_count") == {100: 2, 20: 1}

    land(spark, landing, line_rows("cite/2014-08-02/b.txt", ["4,100", "5,+20", "6,x"], DAY2))
    result = jobs.run_citation_count(spark, landing, work)
    assert as_dict(result, "cited", "citation_count") == {100: 3, 20: 2}


def test_histogram_and_late_files_update_their_export_day(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, line_rows("cite/2014-08-02/b.txt", ["1,100", "2,100", "3,20"], DAY2))
    land(spark, landing, line_rows("cite/2014-08-01/a.txt", ["4,100", "5,30"], DAY9))
    hist = jobs.run_citation_histogram(spark, landing, str(tmp_path / "hist"))
    assert as_dict(hist, "citation_count", "patent_count") == {1: 2, 3: 1}
    daily = jobs.run_daily_citation_counts(spark, landing, str(tmp_path / "daily"))
    got = sorted((str(r[0]), r[1], r[2]) for r in daily.collect())
    assert got == [("2014-08-01", 30, 1), ("2014-08-01", 100, 1), ("2014-08-02", 20, 1), ("2014-08-02", 100, 2)]


def test_quarantine_lists_each_rejected_line_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = line_rows("cite/2014-08-01/a.txt", ['"CITING","CITED"', "1,100", "2, 7"], DAY1)
    land(spark, landing, rows)
    land(spark, landing, rows)
    got = jobs.run_citation_quarantine(spark, landing, str(tmp_path / "q")).select("line_no", "reason").collect()
    assert sorted(tuple(r) for r in got) == [(1, "bad_number"), (3, "bad_number")]


def test_name_fact_upsert_applies_rows_in_landing_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, line_rows("names/r1/yob1900.txt", ['1900,"Ann",0.5,"girl"', '1900,"Bo",0.1,"boy"'], DAY2))
    land(spark, landing, line_rows("names/r1/yob1900b.txt", ['1900,"Ann",0.25,"girl"', "bad line"], None))
    land(spark, landing, line_rows("names/r2/yob1900.txt", ['1900,"Ann",0.75,"girl"'], DAY1))
    land(spark, landing, line_rows("names/r1/yob1900.txt", ['1900,"Ann",0.5,"girl"'], DAY2))
    facts, rejected = jobs.run_name_fact_upsert(spark, landing, str(tmp_path / "upsert"))
    got = sorted((r["registry"], r["name"], r["percent"], r["file_name"]) for r in facts.collect())
    assert got == [("r1", "Ann", 0.5, "names/r1/yob1900.txt"), ("r1", "Bo", 0.1, "names/r1/yob1900.txt"),
                   ("r2", "Ann", 0.75, "names/r2/yob1900.txt")]
    assert [r["reason"] for r in rejected.collect()] == ["wrong_arity"]


def test_name_list_share_sums_stay_exact_across_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, line_rows("names/r1/yob1900.txt", ['1900,"Ann",0.1,"girl"', '1900,"Bea",0.2,"girl"'], DAY1))
    land(spark, landing, line_rows("names/r2/yob1900.txt", ['1900,"ann",0.7,"girl"'], DAY2))
    entries = spark.createDataFrame([("ANN",)], "entry string")
    share = jobs.run_name_list_share(spark, landing, entries, str(tmp_path / "share")).collect()
    assert [tuple(r) for r in share] == [(1900, "girl", 0.8, 2, 1.0)]


def test_versioned_table_writes_a_batch_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    assert table.commit(0, spark.range(3))
    assert not table.commit(0, spark.range(5))
    assert table.commit(1, spark.range(2).withColumn("id", F.col("id") + 10))
    assert sorted(r[0] for r in table.latest().collect()) == [10, 11]
    assert sorted(r[0] for r in table.latest(before=1).collect()) == [0, 1, 2]


def test_daily_upsert_adds_exactly_the_lines_that_are_new(spark, tmp_path):
    from fixture_tables import write_table
    from tallyframe.plans.upserts import citation_count_upsert, merged_ranges

    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")

    def counts_after(rows):
        write_table(spark, tables, "cite_lines", rows)
        return as_dict(citation_count_upsert(spark, tables, store), "cited", "citation_count")

    a = line_rows("cite/2014-08-01/a.txt", ['"CITING","CITED"', "1,100", "2,100"], DAY1)
    b_known = line_rows("cite/2014-08-02/b.txt", ["3,100", "4,20"], DAY2)
    b_unknown = line_rows("cite/2014-08-02/b.txt", ["5,20", "6,30"], None, first_no=3)
    retried = line_rows("cite/2014-08-02/b.txt", ["3,100"], DAY2)
    late = line_rows("cite/2014-08-01/late.txt", ["7,100"], DAY1)
    assert counts_after(a + a) == {100: 2}
    assert counts_after(b_known + b_unknown + retried) == {100: 3, 20: 2, 30: 1}
    assert counts_after(late) == {100: 4, 20: 2, 30: 1}
    assert counts_after(a + b_known + b_unknown + late) == {100: 4, 20: 2, 30: 1}
    lines = sum(r["last_no"] - r["first_no"] + 1 for r in merged_ranges(spark, store).collect())
    assert lines == 8


def test_histogram_restart_continues_from_stored_counts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, line_rows("cite/2014-08-01/a.txt", ["1,100", "2,100", "3,20"], DAY1))
    first = jobs.run_citation_histogram(spark, landing, work)
    assert as_dict(first, "citation_count", "patent_count") == {1: 1, 2: 1}
    land(spark, landing, line_rows("cite/2014-08-02/b.txt", ["4,20", "5,30", "6,100"], DAY2))
    land(spark, landing, line_rows("cite/2014-08-01/a.txt", ["1,100", "2,100", "3,20"], DAY1))
    second = jobs.run_citation_histogram(spark, landing, work)
    assert as_dict(second, "citation_count", "patent_count") == {1: 1, 2: 1, 3: 1}


def test_summaries_replace_slices_and_skipped_batches_lose_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SUMMARY", 3)
    table = tables.GrowingTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "k int, n bigint").schema,
                                lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    expected = {}
    for batch_id in (0, 1, 2, 3, 4, 6, 7, 8, 9):  # 5 would have been a summary
        rows = [(batch_id % 2, 1), (batch_id, 10)]
        table.add(batch_id, spark.createDataFrame(rows, "k int, n bigint"))
        table.add(batch_id, spark.createDataFrame(rows, "k int, n bigint"))
        for k, n in rows:
            expected[k] = expected.get(k, 0) + n
        assert as_dict(table.read(), "k", "n") == expected
    assert table.read().inputFiles() and all("v000000000000" not in name for name in table.read().inputFiles())
    assert as_dict(table.read(before=1), "k", "n") == {0: 11}


def test_bursts_end_after_a_pause_and_survive_restarts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    hours = [DAY1 + dt.timedelta(hours=h) for h in range(80)]

    def after(*landings):
        rows = [("t", name, line, at) for name, at, lines in landings for line in lines]
        spark.createDataFrame(rows, bursts.LINE_KEY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = bursts.run_delivery_bursts(spark, landing, work).collect()
        return sorted((r["folder"], hours.index(r["first_landing"].replace(tzinfo=dt.timezone.utc)),
                       hours.index(r["last_landing"].replace(tzinfo=dt.timezone.utc)), r["files"], r["lines"]) for r in found)

    assert after(("a/x", hours[0], [1, 2]), ("a/x", hours[0], [1, 2]), ("a/y", hours[11], [1]), ("z", None, [1])) == [("a", 0, 11, 2, 3)]
    # The first burst goes on in a later run; 12 hours of silence end it.
    assert after(("a/x", hours[22], [3]), ("a/b/x", hours[22], [1]), ("top", hours[23], [1])) == [
        ("", 23, 23, 1, 1), ("a", 0, 22, 2, 4), ("a/b", 22, 22, 1, 1)]
    assert after(("a/z", hours[34], [1]), ("a/z", hours[34], [1])) == [
        ("", 23, 23, 1, 1), ("a", 0, 22, 2, 4), ("a", 34, 34, 1, 1), ("a/b", 22, 22, 1, 1)]
    open_ones = tables.VersionedTable(spark, f"{work}/open", bursts.LANDING_SCHEMA).latest()
    assert {(r["folder"], r["file_name"]) for r in open_ones.collect()} == {("a", "a/z"), ("", "top")}


def test_count_history_grows_by_days(spark, tmp_path):
    store = str(tmp_path / "history")
    day = [dt.date(2014, 8, 1), dt.date(2014, 8, 2), dt.date(2014, 8, 9)]

    def after(*rows):
        CountHistory(spark, store).extend(spark.createDataFrame([row for some in rows for row in some], SCHEMA))
        return sorted((tuple(row) for row in CountHistory(spark, store).read().collect()), key=str)

    unknown = line_rows("cite/u.txt", ["1,100"], None)
    first = line_rows("cite/a.txt", ["CITING,CITED", "1,100", "2,100", "3,20", "9"], DAY1)
    start = [(100, 1, None, day[0]), (100, 3, day[0], None), (20, 1, day[0], None)]
    assert after(unknown, first, first) == start
    assert after(first, unknown) == start  # a rerun
    second = line_rows("cite/b.txt", ["4,100", "5,30", "x,y"], DAY2)
    both = [(100, 1, None, day[0]), (100, 3, day[0], day[1]), (100, 4, day[1], None), (20, 1, day[0], None), (30, 1, day[1], None)]
    assert after(second, first) == both
    third = [(100, 1, None, day[0]), (100, 3, day[0], day[1]), (100, 4, day[1], day[2]), (100, 5, day[2], None),
             (20, 1, day[0], None), (30, 1, day[1], None)]
    assert after(line_rows("cite/c.txt", ["6,100"], DAY9)) == third
    assert after([]) == third


def test_line_ranges_go_on_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(upserts, "BLOCK_LINES", 10)
    numbers = [*range(1, 36), *range(37, 40), 40, 40, 52]
    lines = spark.createDataFrame([("a", n) for n in numbers] + [("b", 5)], "file_name string, line_no bigint")
    assert sorted(map(tuple, upserts.line_ranges(lines).select("file_name", "first_no", "last_no").collect())) == [
        ("a", 1, 35), ("a", 37, 40), ("a", 52, 52), ("b", 5, 5)]


def test_line_ranges_are_joined_from_marks_of_many_lines(spark, monkeypatch):
    given = []
    monkeypatch.setattr(upserts, "_joined", lambda ranges, *within, f=upserts._joined: given.append(ranges) or f(ranges, *within))
    lines = spark.range(6400).selectExpr("'a' AS file_name", "id AS line_no")
    assert [tuple(r) for r in upserts.line_ranges(lines).collect()] == [("a", 0, 6399)]
    assert given[0].count() == 100
