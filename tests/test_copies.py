"""Lines that were loaded more than once count once."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixture_tables import SCHEMA, line_rows, write_table
from tallyframe.operators import citations
from tallyframe.operators.copies import add_marks, drop_copies, line_marks
from tallyframe.plans import counts, history
from tallyframe.streaming import jobs


def _keys(df):
    return sorted((r["file_name"], r["line_no"], r["line"]) for r in df.collect())


def test_copies_and_known_lines_are_dropped(spark):
    a = line_rows("cite/a.txt", [f"{n},100" for n in range(130)], None)
    b = line_rows("cite/b.txt", [f"{n},20" for n in range(70)], None)
    lines = spark.createDataFrame(a + a[60:70] + b, SCHEMA)
    every = sorted((r[0], r[1], r[2]) for r in a + b)
    assert _keys(drop_copies(lines)) == every
    known = add_marks(line_marks(spark.createDataFrame(b[62:65] + a[:1], SCHEMA)).drop("rows"))
    earlier = {(r[0], r[1]) for r in b[62:65] + a[:1]}
    assert _keys(drop_copies(lines, known=known)) == [key for key in every if key[:2] not in earlier]


def _land(spark, tmp_path):
    rows = line_rows("cite/2014-08-01/a.txt", ['"CITING","CITED"', *(f"{n},100" for n in range(200)), "2, 7"], None)
    for part in (rows, rows[:90], rows):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    return str(tmp_path / "landing"), str(tmp_path / "work")


def test_histogram_keeps_a_bit_per_line(spark, tmp_path):
    landing, work = _land(spark, tmp_path)
    assert [tuple(r) for r in jobs.run_citation_histogram(spark, landing, work).collect()] == [(200, 1)]
    assert not (tmp_path / "work/checkpoint/state").exists()
    seen = spark.read.parquet(*(str(p) for p in (tmp_path / "work/seen").glob("v*")))
    assert seen.select("file_name", "block").distinct().count() == 4
    assert seen.agg(F.max(F.bit_count("marks"))).first()[0] == 64


def test_daily_counts_keep_no_state_per_line(spark, tmp_path):
    landing, work = _land(spark, tmp_path)
    assert [(str(r[0]), *r[1:]) for r in jobs.run_daily_citation_counts(spark, landing, work).collect()] == [
        ("2014-08-01", 100, 200)]
    assert not (tmp_path / "work/checkpoint/state").exists()


def test_quarantine_remembers_rejected_lines_only(spark, tmp_path):
    landing, work = _land(spark, tmp_path)
    assert sorted(r["line_no"] for r in jobs.run_citation_quarantine(spark, landing, work).collect()) == [1, 202]
    assert spark.read.format("statestore").load(f"{work}/checkpoint").count() == 2


def test_counts_keep_no_state_per_line(spark, tmp_path):
    landing, work = _land(spark, tmp_path)
    assert [tuple(r) for r in jobs.run_citation_count(spark, landing, work).collect()] == [(100, 200)]
    assert not (tmp_path / "work/checkpoint/state").exists()


def test_history_compares_lines_only_where_there_are_copies(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(history, "drop_copies", lambda lines: plans.append(lines.columns) or drop_copies(lines))
    rows = line_rows("cite/a.txt", ["1,100", "2,100", "3,x"], None)
    kept = history.CountHistory(spark, str(tmp_path / "history"))
    kept.extend(spark.createDataFrame(rows + rows[:1], SCHEMA))
    assert [tuple(r) for r in kept.read().collect()] == [(100, 2, None, None)]
    assert plans == [["file_name", "line_no", "day", "cited"]]


def test_count_changes_compare_lines_only_where_there_are_copies(spark, tmp_path):
    rows = line_rows("cite/a.txt", ["1,100", "2,100", "3,x"], None)
    write_table(spark, str(tmp_path), "cite_lines", rows + rows[:1])
    write_table(spark, str(tmp_path), "count_lines", line_rows("counts/a.txt", ["100\t5", "20\t1"], None) * 2)
    changes = counts.citation_count_changes(spark, str(tmp_path))
    assert sorted(tuple(r) for r in changes.collect()) == [(20, 1, 0, -1), (100, 5, 2, -3)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == 2


def test_distinct_citing_patents_take_more_tasks_for_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(citations, "PAIRS_PER_TASK", 10)
    pairs = spark.createDataFrame([(n, n % 2) for n in range(300)] + [(0, 0), (None, 1)], "citing bigint, cited bigint")
    found = citations.distinct_citing_count(pairs)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 150), (1, 150)]
    assert ", 31)" in found._jdf.queryExecution().executedPlan().toString()
