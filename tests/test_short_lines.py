"""Lines with fewer than two fields: most analyses skip them, strict jobs fail on them."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fixture_tables import LANDED, line_rows, write_table
from tallyframe.plans import citations, counts, streams, upserts

SHORT = ["9", "5,", "", ",,"]
CITATIONS = ['"CITING","CITED"', "1,100", "2,100", "2,100", "100,20", "4,+9", "7,7", "x,20"]
FILE = "cite/2014-08-01/cite-0.txt"

SKIPPING = [
    citations.cited_by, citations.cited_by_tsv, citations.most_cited, citations.top_cited, citations.citation_count_tsv,
    citations.distinct_cited_count, citations.citations_made, citations.citation_degrees, citations.self_citations,
    citations.duplicate_citations, citations.distinct_citing_count, citations.two_hop_citation_count,
    citations.citation_count_by_landing_day, citations.citation_count_by_export_day, citations.approx_distinct_cited,
    citations.approx_top_cited, citations.approx_citation_quantiles, citations.citation_components, citations.citation_pagerank,
    counts.count_of_counts_tsv, upserts.citation_count_upsert, streams.streaming_citation_histogram,
    streams.streaming_daily_citation_counts,
]
STRICT = [
    citations.citation_count, citations.citation_histogram, citations.citation_rejected_rows, citations.parse_citation_edges,
    citations.citation_count_for_glob, counts.count_of_counts, counts.parse_count_lines, counts.count_lines_rejected_rows,
    streams.streaming_citation_count,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The same lines without and with short ones; those of the saved counts are cut at tabs."""
    folders = []
    for short in ([], SHORT):
        folder = str(tmp_path_factory.mktemp("lines"))
        write_table(spark, folder, "cite_lines", line_rows(FILE, CITATIONS + short))
        saved = ["7\t1", "9\t2", "20\t2", "5\tx", *(line.replace(",", "\t") for line in short)]
        write_table(spark, folder, "count_lines", line_rows("counts/run-0/part-r-00000", saved))
        folders.append(folder)
    return folders


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("query", SKIPPING, ids=lambda query: query.__name__)
def test_short_lines_change_nothing(spark, tables, query):
    expected, found = (rows(query(spark, folder)) for folder in tables)
    assert found == expected and found


@pytest.mark.parametrize("query", STRICT, ids=lambda query: query.__name__)
def test_short_lines_fail_strict_jobs(spark, tables, query):
    assert rows(query(spark, tables[0]))
    with pytest.raises((Py4JJavaError, PySparkException), match="fewer than two fields"):
        query(spark, tables[1]).collect()


def test_short_lines_are_rejected_rows_of_the_audits(spark, tables):
    assert rows(citations.citation_record_audit(spark, tables[1])) == [(12, 7, 5, 4)]
    assert rows(counts.count_lines_audit(spark, tables[1])) == [(8, 3, 5, 2)]
    assert rows(citations.file_ingest_log(spark, tables[1])) == [(FILE, LANDED.replace(tzinfo=None), 1, 12, 7, 5)]


def test_short_lines_are_quarantined_as_they_land(spark, tables):
    quarantined = streams.streaming_citation_quarantine(spark, tables[1]).collect()
    assert sorted(row["line"] for row in quarantined) == sorted(['"CITING","CITED"', *SHORT])
