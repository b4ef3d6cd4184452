"""Hand-worked fixtures: small inputs with every awkward case, and their exact results."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from fixture_tables import write_lines
from tallyframe.plans import citations, counts, names, text

# All lines below are made up for the tests; each list mixes well-formed
# lines with the awkward cases the parsers must handle.
TEXT_LINES = ["the cat the", "The cat,", "a  be", " a", "", "   ", "four words ", "x\ty", "😀"]

CITE_LINES = ['"CITING","CITED"', "1,100", "2,100", "2,100", "3,20", "x,20", "4,+9",
              "5,009,extra", "7,7", "6, 100", "6,,5", "6,2147483648"]

COUNT_LINES = ["7\t1", "9\t2", "20\t2", "100\t3", "any\t10", "5\tx"]

LOOKUP = ["Aaron", "aaron", "RUTH", "Noah ", '"Eve"']
FACT_LINES = [
    '"year","name","percent","gender"',
    '1880,"Aaron",0.25,"boy"',
    "01880,aaron, 0.125,boy",
    '1880,"Noah",0.5,"boy"',
    '1880,"Ruth",0.5,"girl",,',
    '1880,"Eve",0.25,"girl"',
    '999,"Zed",1e-4,"Boy"',
    '1880,"Smith, Jr",0.5,"boy"',
    '1880,"Ruth",0.5,',
    '1880,"Ruth","0.5","girl"',
    '1880,"Ruth",inf,"girl"',
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("fixture-tables"))
    write_lines(spark, d, "text_lines", "text/2014-08-01/doc-0.txt", TEXT_LINES)
    write_lines(spark, d, "cite_lines", "cite/2014-08-01/cite-0.txt", CITE_LINES)
    write_lines(spark, d, "count_lines", "counts/run-0/part-r-00000", COUNT_LINES)
    write_lines(spark, d, "name_fact_lines", "names/r0000/yob1880.txt", FACT_LINES)
    write_lines(spark, d, "name_lists", "lists/elders.txt", LOOKUP)
    return d


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count(spark, tables):
    assert rows(text.word_count(spark, tables)) == sorted([
        ("", 3), ("The", 1), ("a", 2), ("be", 1), ("cat", 1), ("cat,", 1), ("four", 1),
        ("the", 2), ("words", 1), ("x\ty", 1), ("😀", 1),
    ])


def test_word_length_counters(spark, tables):
    assert rows(text.word_length_counters(spark, tables)) == [(2, 2, 5, 2)]


def test_word_count_with_counters_repeats_totals_on_every_row(spark, tables):
    got = rows(text.word_count_with_counters(spark, tables))
    assert len(got) == 11
    assert {r[2:] for r in got} == {(2, 2, 5, 2)}


def test_tokenize_positions(spark, tables):
    got = rows(text.tokenize(spark, tables).where("line_no = 3").select("position", "word"))
    assert got == [(1, "a"), (2, ""), (3, "be")]


def test_text_record_audit(spark, tables):
    assert rows(text.text_record_audit(spark, tables)) == [(9, 1, 1, 15, 11)]


def test_word_count_tsv_orders_by_utf8_bytes(spark, tables):
    got = [r["line"] for r in text.word_count_tsv(spark, tables).orderBy("position").collect()]
    assert got[0] == "\t3" and got[1] == "The\t1" and got[-1] == "😀\t1"
    assert got.index("x\ty\t1") < got.index("😀\t1")


def test_citation_count(spark, tables):
    assert rows(citations.citation_count(spark, tables)) == [(7, 1), (9, 2), (20, 2), (100, 3)]


def test_citation_histogram(spark, tables):
    assert rows(citations.citation_histogram(spark, tables)) == [(1, 1), (2, 2), (3, 1)]


def test_citation_record_audit(spark, tables):
    assert rows(citations.citation_record_audit(spark, tables)) == [(12, 8, 4, 4)]


def test_cited_by(spark, tables):
    assert rows(citations.cited_by(spark, tables)) == [(7, "7"), (9, "4,5"), (20, "3"), (100, "1,2,2")]


def test_most_cited(spark, tables):
    assert rows(citations.most_cited(spark, tables)) == [(100, 3)]


def test_citation_rejected_rows(spark, tables):
    got = rows(citations.citation_rejected_rows(spark, tables).select("line", "reason"))
    assert got == sorted([('"CITING","CITED"', "bad_number"), ("6, 100", "bad_number"),
                          ("6,,5", "bad_number"), ("6,2147483648", "bad_number")])


def test_citation_count_tsv(spark, tables):
    got = [tuple(r) for r in citations.citation_count_tsv(spark, tables).orderBy("position").collect()]
    assert got == [(1, "7\t1"), (2, "9\t2"), (3, "20\t2"), (4, "100\t3")]


def test_count_of_counts(spark, tables):
    assert rows(counts.count_of_counts(spark, tables)) == [(1, 1), (2, 2), (3, 1), (10, 1)]


def test_count_lines_audit(spark, tables):
    assert rows(counts.count_lines_audit(spark, tables)) == [(6, 5, 1, 4)]


def test_name_share_report_lines(spark, tables):
    got = [r["line"] for r in names.name_share_report_lines(spark, tables).orderBy("position").collect()]
    assert got == ["1880\tboy\t0.375\t2\t0.875", "1880\tgirl\t0.5\t1\t0.75", "999\tBoy\t0.0\t0\t1.0E-4"]


def test_name_fact_rejections(spark, tables):
    got = rows(names.name_fact_rejected_rows(spark, tables).groupBy("reason").count())
    assert got == [("bad_number", 3), ("wrong_arity", 2)]
    assert rows(names.name_fact_audit(spark, tables)) == [(11, 6, 2, 3)]


def test_lookup_mark_join_keeps_each_fact_once(spark, tables):
    tagged = names.lookup_mark_join(spark, tables)
    assert tagged.count() == 6
    assert rows(tagged.where("matched").select("name")) == [("Aaron",), ("Ruth",), ("aaron",)]


def test_load_name_list_collapses_case_only(spark, tables):
    got = rows(names.load_name_list(spark, tables).select("entry"))
    assert got == [('"EVE"',), ("AARON",), ("NOAH ",), ("RUTH",)]


def test_unmatched_list_names(spark, tables):
    assert rows(names.unmatched_list_names(spark, tables).select("entry")) == [('"EVE"',), ("NOAH ",)]


@pytest.mark.parametrize("bad", ["", "5", "5,"])
def test_short_citation_line_fails_the_job(spark, tmp_path_factory, bad):
    d = str(tmp_path_factory.mktemp("fatal-cite"))
    write_lines(spark, d, "cite_lines", "cite/2014-08-01/cite-0.txt", ["1,100", bad, "2,100"])
    with pytest.raises((Py4JJavaError, PySparkException), match="fewer than two fields"):
        citations.citation_count(spark, d).collect()


def test_short_line_check_lists_lines_that_would_fail(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("short-lines"))
    write_lines(spark, d, "cite_lines", "cite/2014-08-01/cite-0.txt", ["1,100", "", "5", "5,", ",,", "a,,b"])
    write_lines(spark, d, "count_lines", "counts/run-0/part-r-00000", ["7\t1", "7 1", "7\t", "\t\tx"])
    got = rows(citations.short_line_check(spark, d).select("source", "line_no", "line"))
    assert got == [("cite_lines", 2, ""), ("cite_lines", 3, "5"), ("cite_lines", 4, "5,"), ("cite_lines", 5, ",,"),
                   ("count_lines", 2, "7 1"), ("count_lines", 3, "7\t")]


@pytest.mark.parametrize("bad", ["", "7 1", "7\t"])
def test_short_count_line_fails_the_job_naming_the_line(spark, tmp_path_factory, bad):
    d = str(tmp_path_factory.mktemp("fatal-count"))
    write_lines(spark, d, "count_lines", "counts/run-0/part-r-00000", ["7\t1", bad])
    with pytest.raises((Py4JJavaError, PySparkException), match="part-r-00000:2"):
        counts.count_of_counts(spark, d).collect()


def test_name_list_share_by_list_covers_every_list(spark, tmp_path_factory):
    from fixture_tables import line_rows, write_table

    d = str(tmp_path_factory.mktemp("by-list"))
    # Made-up facts and lists: Ann is on two lists, the third list matches nothing.
    write_lines(spark, d, "name_fact_lines", "names/r0/yob1900.txt",
                ['1900,"Ann",0.25,"girl"', '1900,"Bo",0.5,"boy"', '1900,"Cy",0.125,"boy"', "bad"])
    write_table(spark, d, "name_lists",
                line_rows("lists/a.txt", ["ann", "Bo"]) + line_rows("lists/b.txt", ["ANN"])
                + line_rows("lists/c.txt", ["Zed"]))
    got = rows(names.name_list_share_by_list(spark, d))
    assert got == [
        ("lists/a.txt", 1900, "boy", 0.5, 1, 0.625), ("lists/a.txt", 1900, "girl", 0.25, 1, 0.25),
        ("lists/b.txt", 1900, "boy", 0.0, 0, 0.625), ("lists/b.txt", 1900, "girl", 0.25, 1, 0.25),
        ("lists/c.txt", 1900, "boy", 0.0, 0, 0.625), ("lists/c.txt", 1900, "girl", 0.0, 0, 0.25),
    ]


def test_a_missing_lookup_list_fails_the_query(spark, tmp_path):
    d = str(tmp_path)
    write_lines(spark, d, "name_fact_lines", "names/r0/yob1900.txt", ['1900,"Ann",0.5,"girl"'])
    write_lines(spark, d, "name_lists", "lists/others.txt", ["Ann"])
    with pytest.raises(FileNotFoundError):
        names.name_list_share(spark, d)


def test_counts_by_day_and_the_inverted_lists(spark, tmp_path):
    d = str(tmp_path)
    write_lines(spark, d, "cite_lines", "cite/2014-07-30/a.txt", ['"CITING","CITED"', "2,100", "1,100", "2,100", "3,20", "4,x"])
    days = [tuple(map(str, r)) for r in citations.citation_count_by_landing_day(spark, d).collect()]
    assert days == [("2014-08-01", "2014-07-30", "4", "2")]
    assert [tuple(r) for r in citations.cited_by_tsv(spark, d).orderBy("position").collect()] == [
        (1, "20\t3"), (2, "100\t1,2,2")]
    write_lines(spark, d, "text_lines", "text/2014-07-30/a.txt", ["a b a", ""])
    words = {r.word: r.word_count for r in text.word_count_by_export_day(spark, d).collect()}
    assert words == {"a": 2, "b": 1, "": 1}
