"""Exact results of queries on hand-worked lines, repeated rows among them."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fixture_tables import LANDED, line_rows, write_table
from test_fixtures import tables
from tallyframe.functions import exact_double_sum
from tallyframe.operators import joins
from tallyframe.plans import citations, counts, names, text

CITE_FILE, TEXT_FILE = "cite/2014-08-01/cite-0.txt", "text/2014-08-01/doc-0.txt"
DAY = dt.date(2014, 8, 1)
WORD_COUNTS = {"": 3, "The": 1, "a": 2, "be": 1, "cat": 1, "cat,": 1, "four": 1, "the": 2, "words": 1, "x\ty": 1, "😀": 1}

EXPECTED = [
    (citations.citation_count_by_export_day, [(DAY, 7, 1), (DAY, 9, 2), (DAY, 20, 2), (DAY, 100, 3)]),
    (citations.citation_count_for_glob, [(7, 1), (9, 2), (20, 2), (100, 3)]),
    (citations.citation_degrees, [
        (1, 0, 1), (2, 0, 2), (3, 0, 1), (4, 0, 1), (5, 0, 1), (7, 1, 1), (9, 2, 0), (20, 1, 0), (100, 3, 0)]),
    (citations.citations_made, [(1, 1), (2, 2), (3, 1), (4, 1), (5, 1), (7, 1)]),
    (citations.self_citations, [(7, 1)]),
    (citations.duplicate_citations, [(2, 100, 2)]),
    (citations.distinct_citing_count, [(7, 1), (9, 2), (20, 1), (100, 2)]),
    (citations.two_hop_citation_count, [(7, 1)]),
    (citations.top_cited, [(1, 100, 3), (2, 9, 2), (3, 20, 2), (4, 7, 1)]),
    (citations.distinct_cited_count, [(4,)]),
    (citations.file_ingest_log, [(CITE_FILE, LANDED.replace(tzinfo=None), 1, 12, 8, 4)]),
    (counts.count_lines_rejected_rows, [("counts/run-0/part-r-00000", 6, "5\tx", "bad_number")]),
    (counts.count_of_counts_tsv, [(1, "1\t1"), (2, "2\t2"), (3, "3\t1"), (4, "10\t1")]),
    (names.name_list_share_by_year, [(999, 0.0, 0, 1e-4), (1880, 0.875, 3, 1.625)]),
    (names.top_name_per_year, [(999, "Boy", "ZED", 1e-4), (1880, "boy", "NOAH", 0.5), (1880, "girl", "RUTH", 0.5)]),
    (text.token_length_histogram, [(0, 3), (1, 2), (2, 2), (3, 5), (4, 2), (5, 1)]),
    (text.word_frequency_histogram, [(1, 8), (2, 2), (3, 1)]),
    (text.word_count_by_file, [(TEXT_FILE, word, n) for word, n in WORD_COUNTS.items()]),
    (text.word_document_frequency, [(word, 1) for word in WORD_COUNTS]),
    (text.word_length_buckets, [
        ("", 0, None), ("The", 3, "Three"), ("a", 1, "One"), ("be", 2, "Two"), ("cat", 3, "Three"), ("cat,", 4, "Four"),
        ("four", 4, "Four"), ("the", 3, "Three"), ("words", 5, None), ("x\ty", 3, "Three"), ("😀", 2, "Two")]),
]


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("query,expected", EXPECTED, ids=[query.__name__ for query, _ in EXPECTED])
def test_rows(spark, tables, query, expected):
    assert rows(query(spark, tables)) == sorted(expected)


def test_fields_of_a_line(spark, tables):
    found = {row["line_no"]: (row["fields"], row["field_count"]) for row in citations.cite_line_fields(spark, tables).collect()}
    assert found[8] == (["5", "009", "extra"], 3) and found[11] == (["6", "", "5"], 3)


def test_count_changes_keep_patents_of_either_side(spark, tmp_path):
    cites = line_rows("cite/a.txt", ["CITING,CITED", "1,10", "2,10", "3,+11", "x,12", "4", ""])
    saved = line_rows("counts/a", ["10\t2", "011\t5", "11\t1", "13\t7", "x\t3", "14\tx", "15", "2147483648\t1"])
    write_table(spark, str(tmp_path), "cite_lines", cites + cites[:3])
    write_table(spark, str(tmp_path), "count_lines", saved + saved)
    assert rows(counts.citation_count_changes(spark, str(tmp_path))) == [(10, 2, 2, 0), (11, 6, 1, -5), (12, 0, 1, 1), (13, 7, 0, -7)]


def test_keywords_of_files(spark, tmp_path):
    first = line_rows("text/a", ["all b b", "b c", ""])
    write_table(spark, str(tmp_path), "text_lines",
                first + first[:1] + line_rows("text/b", ["all c d", "D d"]) + line_rows("text/c", ["all", "  "]))
    found = text.file_keywords(spark, str(tmp_path), k=2)
    one, two = round(math.log(3), 6), round(math.log(1.5), 6)
    assert rows(found) == [
        ("text/a", 1, "b", round(3 * math.log(3), 6)), ("text/a", 2, "", one), ("text/b", 1, "d", round(2 * math.log(3), 6)),
        ("text/b", 2, "D", one)]
    assert ("text/a", 3, "c", two) in rows(text.file_keywords(spark, str(tmp_path)))


@pytest.mark.parametrize("rows_per_key", [1_000_000, 2])
def test_collocations(spark, tmp_path, monkeypatch, rows_per_key):
    monkeypatch.setattr(joins, "ROWS_PER_KEY", rows_per_key)
    lines = line_rows("text/a", ["new york is", "in new york"] * 6 + [f"the a{i} the b{i}" for i in range(20)] + ["", "x", "new"])
    write_table(spark, str(tmp_path), "text_lines", lines + lines)
    found = {row[:2]: row[2:] for row in map(tuple, text.word_collocations(spark, str(tmp_path)).collect())}
    assert set(found) == {("new", "york"), ("york", "is"), ("in", "new")}
    # 84 pairs: 12 "new york", and neither word in that place of another pair.
    assert found["new", "york"] == (12, pytest.approx(2 * (12 * math.log(84 / 12) + 72 * math.log(84 / 72))))


def test_share_trend_needs_the_very_year_before(spark, tmp_path):
    facts = [f'{year},"{name}",{percent},"girl"' for year, name, percent in [
        (1900, "Ann", 0.25), (1900, "Bo", 0.75), (1901, "ann", 0.5), (1901, "Bo", 0.5), (1903, "Ann", 1), (1904, "Bo", 0),
        (1905, "Ann", 0.5), (1906, "Ann", "Infinity"), (1907, "Bo", 0.5)]]
    write_table(spark, str(tmp_path), "name_fact_lines", line_rows("names/r0/a.txt", facts))
    write_table(spark, str(tmp_path), "name_lists", line_rows("lists/elders.txt", ["Ann"]))
    assert [tuple(row) for row in names.name_share_trend(spark, str(tmp_path)).orderBy("year").collect()] == [
        (1900, "girl", 0.25, None), (1901, "girl", 0.5, 0.25), (1903, "girl", 1.0, None), (1904, "girl", None, None),
        (1905, "girl", 1.0, None), (1906, "girl", None, None), (1907, "girl", 0.0, None)]


def test_popularity_history(spark, tmp_path):
    facts = line_rows("names/r0/a.txt", [
        '1900,"Ann",0.25,"girl"', '1901,"ANN",0.125,"girl"', '1901,ann,0.125,"girl"', '1903,"Ann",0.1,"girl"',
        '1902,"Ann",0.5,"boy"', '1899,"Ann",NaN,"girl"', "bad"])
    write_table(spark, str(tmp_path), "name_fact_lines", facts + facts)
    assert rows(names.name_popularity_history(spark, str(tmp_path))) == [
        ("ANN", "boy", 1902, 1902, 1902, 0.5), ("ANN", "girl", 1900, 1903, 1900, 0.25)]


def test_spelling_variants_are_one_edit_apart(spark, tmp_path):
    spelled = ["Anna", "Ana", "Anne", "Ann", "Aana", "Naan", "Anan", "É", "E", "", "Eß", "ESS", "ESSS", "Annna", "Xnna"]
    facts = line_rows("names/r0/a.txt", [f'1900,"{name}",0.1,"girl"' for name in spelled] + ["1901,anna,0.1,boy"])
    write_table(spark, str(tmp_path), "name_fact_lines", facts + facts)

    def close(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    lines = {name.upper(): 1 for name in spelled} | {"ANNA": 2, "ESS": 2}
    expected = [(a, b, lines[a], lines[b]) for a in sorted(lines) for b in sorted(lines) if a < b and close(a, b)]
    assert rows(names.name_spelling_variants(spark, str(tmp_path))) == expected


def test_each_share_is_added_in_its_own_way(spark):
    shares = [0.1, 0.2, 0.3] * 1000
    for extra in ([], [1e-30], [5e-324], [-1e300, 1e300]):
        values = spark.createDataFrame([(value,) for value in shares + extra], "v double").repartition(7)
        assert values.agg(exact_double_sum("v")).first()[0] == 600.0
    some = spark.createDataFrame([(1, None), (2, 1e-12), (2, 1e-12), (3, float("nan")), (3, 0.5), (4, 0.0)], "k int, v double")
    found = dict(map(tuple, some.groupBy("k").agg(exact_double_sum("v")).collect()))
    assert found[1] is None and found[2] == 2e-12 and math.isnan(found[3]) and found[4] == 0.0
    assert some.where(F.col("k") > 9).agg(exact_double_sum("v")).first()[0] is None
