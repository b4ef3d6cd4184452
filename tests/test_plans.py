"""Physical plans: the shapes the analyses are meant to have at any scale."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import citations, counts, names, text

BATCH_QUERIES = [
    (module, name)
    for module, names_ in [
        (citations, ["citation_count", "citation_histogram", "distinct_cited_count", "citation_record_audit",
                     "citation_rejected_rows", "parse_citation_edges", "cite_line_fields", "short_line_check",
                     "citation_count_for_glob", "most_cited", "top_cited", "cited_by", "citations_made",
                     "citation_degrees", "self_citations", "duplicate_citations", "distinct_citing_count",
                     "two_hop_citation_count", "file_ingest_log", "approx_distinct_cited", "approx_top_cited",
                     "approx_citation_quantiles", "citation_count_by_export_day"]),
        (counts, ["count_of_counts", "parse_count_lines", "count_lines_rejected_rows", "count_lines_audit", "citation_count_changes"]),
        (names, ["name_list_share", "name_list_share_by_year", "name_list_share_by_list", "load_name_list",
                 "lookup_mark_join", "parse_name_facts", "name_fact_rejected_rows", "name_fact_audit",
                 "unmatched_list_names", "top_name_per_year", "name_share_trend", "name_popularity_history",
                 "name_spelling_variants"]),
        (text, ["word_count", "word_count_with_counters", "word_length_counters", "tokenize",
                "token_length_histogram", "word_length_buckets", "word_frequency_histogram", "top_words",
                "word_count_by_file", "word_document_frequency", "text_record_audit", "approx_top_words",
                "approx_distinct_words", "file_keywords", "word_collocations"]),
    ]
    for name in names_
]


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(small_tables):
    return small_tables


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_rows_no_cartesian_products(spark, tables, module, name):
    plan = executed_plan(getattr(module, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_name_share_probes_a_broadcast_lookup(spark, tables):
    plan = executed_plan(names.name_list_share(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_chained_histogram_is_one_scan_with_partial_aggregates(spark, tables):
    plan = executed_plan(citations.citation_histogram(spark, tables))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("partial_count") >= 2


def test_citation_count_reads_only_the_columns_it_needs(spark, tables):
    plan = executed_plan(citations.citation_count(spark, tables))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
    assert "received_at" not in plan


def test_glob_prefix_reaches_the_scan(spark, tables):
    plan = executed_plan(citations.citation_count_for_glob(spark, tables))
    assert "StringStartsWith(file_name,cite/2014-08-)" in plan


def test_list_filter_reaches_the_scan(spark, tables):
    plan = executed_plan(names.name_list_share(spark, tables))
    assert "EqualTo(file_name,lists/elders.txt)" in plan


def test_top_k_does_not_sort_everything(spark, tables):
    plan = executed_plan(citations.top_cited(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_word_counters_reuse_the_word_count_shuffle(spark, tables):
    plan = executed_plan(text.word_count_with_counters(spark, tables))
    assert "ReusedExchange" in plan


def test_data_root_is_configured(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.001"))


def test_two_hop_reads_the_input_once(spark, tables):
    plan = executed_plan(citations.two_hop_citation_count(spark, tables))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_keywords_are_cut_to_the_best_before_they_meet(spark, tables):
    assert "WindowGroupLimit" in executed_plan(text.file_keywords(spark, tables))


def test_name_variants_meet_by_equal_texts(spark, tables):
    plan = executed_plan(names.name_spelling_variants(spark, tables))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
