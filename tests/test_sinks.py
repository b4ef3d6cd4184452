"""File-to-file jobs: raw text in, ordered tab-separated text out."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyframe import launch
from tallyframe.plans import citations, counts, names, text
from tallyframe.streaming.tables import VersionedTable


def _write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _read_output(folder: str) -> list[str]:
    lines: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                lines.extend(f.read().splitlines())
    return lines


def test_citation_jobs_write_sorted_text_and_refuse_existing_output(spark, tmp_path):
    _write_text(str(tmp_path / "in/a.txt"), ['"CITING","CITED"', "1,100", "2,100", "3,20", "4,+9"])
    _write_text(str(tmp_path / "in/b.txt"), ["5,009,extra", "7,7", "6, 100", "8,100"])
    _write_text(str(tmp_path / "in/_SUCCESS"), ["not data"])
    out = str(tmp_path / "out")
    counters = citations.run_citation_count(spark, str(tmp_path / "in"), out)
    assert _read_output(out) == ["7\t1", "9\t2", "20\t1", "100\t3"]
    assert counters == {"patents": 4}
    with pytest.raises((Py4JJavaError, PySparkException)):
        citations.run_citation_count(spark, str(tmp_path / "in"), out)


def test_jobs_start_from_a_command_line(spark, tmp_path):
    _write_text(str(tmp_path / "in/a.txt"), ["3,100", "2,100", "3,20"])
    arguments = ["cited_by", str(tmp_path / "in/*.txt"), str(tmp_path / "out")]
    launch.main(arguments)
    assert _read_output(arguments[-1]) == ["20\t3", "100\t2,3"]
    with pytest.raises((Py4JJavaError, PySparkException)):
        launch.main(arguments)
    with pytest.raises(SystemExit):
        launch.main(arguments[:2])


def test_chained_histogram_reuses_a_complete_stage(spark, tmp_path):
    _write_text(str(tmp_path / "in/a.txt"), ["1,100", "2,100", "3,20", "4,+9", "5,9", "6,7"])
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")
    citations.run_citation_histogram(spark, str(tmp_path / "in/*.txt"), stage, out)
    assert _read_output(out) == ["1\t2", "2\t2"]
    out2 = str(tmp_path / "out2")
    citations.run_citation_histogram(spark, str(tmp_path / "missing-input"), stage, out2)
    assert _read_output(out2) == _read_output(out)
    counts.run_count_of_counts(spark, out, str(tmp_path / "hist-of-hist"))
    assert _read_output(str(tmp_path / "hist-of-hist")) == ["2\t2"]


def test_an_unfinished_stage_is_not_used(spark, tmp_path):
    stage = VersionedTable(spark, str(tmp_path / "stage"), spark.range(1).schema)
    (tmp_path / "stage" / "v000000000000-stopped").mkdir(parents=True)
    assert not stage.has_version(0)
    assert stage.commit(0, spark.range(3))
    assert stage.latest().count() == 3


def test_word_count_job_with_counters(spark, tmp_path):
    _write_text(str(tmp_path / "in/doc.txt"), ["the cat the", "a  be", "", "😀 x\ty"])
    out = str(tmp_path / "out")
    counters = text.run_word_count(spark, str(tmp_path / "in"), out)
    assert _read_output(out) == ["\t2", "a\t1", "be\t1", "cat\t1", "the\t2", "x\ty\t1", "😀\t1"]
    assert counters == {"len_1": 1, "len_2": 2, "len_3": 4, "len_4": 0}


def test_name_share_job_needs_its_lookup(spark, tmp_path):
    _write_text(str(tmp_path / "facts/yob1880.txt"), ['1880,"Aaron",0.25,"boy"', '1880,"Ruth",0.5,"girl"'])
    _write_text(str(tmp_path / "lookup.txt"), ["Aaron"])
    out = str(tmp_path / "out")
    names.run_name_list_share(spark, str(tmp_path / "facts"), str(tmp_path / "lookup.txt"), out)
    assert _read_output(out) == ["1880\tboy\t0.25\t1\t0.25", "1880\tgirl\t0.0\t0\t0.5"]
    with pytest.raises((Py4JJavaError, PySparkException)):
        names.run_name_list_share(spark, str(tmp_path / "facts"), str(tmp_path / "no-such-list.txt"),
                                  str(tmp_path / "out2"))


def test_parse_jobs_write_typed_and_quarantine_tables(spark, tmp_path):
    from fixture_tables import write_lines

    tables = str(tmp_path / "tables")
    # Made-up lines for the test, with one malformed line of each kind.
    write_lines(spark, tables, "cite_lines", "cite/2014-08-01/a.txt", ['"CITING","CITED"', "1,100", "x,20", "2, 5"])
    write_lines(spark, tables, "count_lines", "counts/run-0/part-r-00000", ["7\t1", "9\tx"])
    write_lines(spark, tables, "name_fact_lines", "names/r0/yob1880.txt",
                ['1880,"Ann",0.5,"girl"', '1880,"Bo",x,"boy"', "1880,Cy"])
    citations.run_parse_citation_edges(spark, tables, str(tmp_path / "edges"), str(tmp_path / "not-edges"))
    assert [(r.citing, r.cited) for r in spark.read.parquet(str(tmp_path / "edges")).collect()] == [(1, 100)]
    assert sorted(r.line_no for r in spark.read.parquet(str(tmp_path / "not-edges")).collect()) == [1, 3, 4]
    counts.run_parse_count_lines(spark, tables, str(tmp_path / "kc"), str(tmp_path / "kc-q"))
    assert [(r.key, r["count"]) for r in spark.read.parquet(str(tmp_path / "kc")).collect()] == [("7", 1)]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "kc-q")).collect()] == ["9\tx"]
    names.run_parse_name_facts(spark, tables, str(tmp_path / "facts"), str(tmp_path / "facts-q"))
    assert [r.name for r in spark.read.parquet(str(tmp_path / "facts")).collect()] == ["Ann"]
    rejected = sorted((r.line_no, r.reason) for r in spark.read.parquet(str(tmp_path / "facts-q")).collect())
    assert rejected == [(2, "bad_number"), (3, "wrong_arity")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        names.run_parse_name_facts(spark, tables, str(tmp_path / "facts"), str(tmp_path / "facts-q2"))


def test_raw_count_job_names_the_file_of_a_short_line(spark, tmp_path):
    _write_text(str(tmp_path / "saved/part-r-00000"), ["7\t1", "9\t2"])
    _write_text(str(tmp_path / "saved/part-r-00001"), ["3\t1", "7 1"])
    with pytest.raises((Py4JJavaError, PySparkException), match="part-r-00001: 7 1"):
        counts.run_count_of_counts(spark, str(tmp_path / "saved"), str(tmp_path / "out"))


def test_raw_text_lines_split_on_any_line_break_and_keep_blank_lines(spark, tmp_path):
    from tallyframe.sources.lines import read_text_lines

    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"1,100\r\n\r\n2,100\r3,20\n")
    (folder / "_SUCCESS").write_bytes(b"")
    lines = sorted(r.line for r in read_text_lines(spark, str(folder)).collect())
    assert lines == ["", "1,100", "2,100", "3,20"]
