"""Column expressions: splitting, strict parsing, lengths, case keys and formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import (
    field_count,
    first_field,
    glob_regex,
    java_double_text,
    parse_double,
    parse_int32,
    second_field,
    split_fields,
    strip_quotes,
    upper_key,
    utf16_length,
)

SPLIT_CASES = [
    ("a,,b", ["a", "", "b"]),
    ("a,b,", ["a", "b"]),
    (",a", ["", "a"]),
    ("", [""]),
    (",,,", []),
    ("a", ["a"]),
    ("5,", ["5"]),
    ("a,b,,,", ["a", "b"]),
    (" , ", [" ", " "]),
]


def test_split_fields_keeps_leading_and_inner_empty_fields(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    got = df.select("line", split_fields("line", ",").alias("f"), field_count("line", ",").alias("n")).collect()
    expected = dict(SPLIT_CASES)
    for row in got:
        assert row["f"] == expected[row["line"]], row["line"]
        assert row["n"] == len(expected[row["line"]]), row["line"]


def test_first_and_second_field_match_the_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    for row in df.select("line", first_field("line", ",").alias("f0"), second_field("line", ",").alias("f1")).collect():
        fields = dict(SPLIT_CASES)[row["line"]]
        assert row["f1"] == (fields[1] if len(fields) >= 2 else None), row["line"]
        if fields:
            assert row["f0"] == fields[0], row["line"]


@pytest.mark.parametrize("text,value", [
    ("5", 5), ("+9", 9), ("009", 9), ("-12", -12), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), (" 5", None), ("5 ", None), ('"5"', None), ("5.0", None), ("x5", None),
    ("", None), ("+", None), ("1e3", None), ("٣", None), ("0x10", None),
])
def test_parse_int32_is_strict(spark, text, value):
    assert spark.range(1).select(parse_int32(F.lit(text))).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("0.5", 0.5), (" 0.125", 0.125), ("0.25 ", 0.25), ("1e-4", 1e-4), ("2.5E+2", 250.0), ("-1.", -1.0),
    (".5", 0.5), ("Infinity", float("inf")), ("-Infinity", float("-inf")),
    ('"0.5"', None), ("inf", None), ("nan", None), ("0.5x", None), ("", None), ("1,5", None),
])
def test_parse_double_accepts_decimal_and_scientific_only(spark, text, value):
    assert spark.range(1).select(parse_double(F.lit(text))).first()[0] == value


def test_parse_double_nan(spark):
    got = spark.range(1).select(parse_double(F.lit("NaN"))).first()[0]
    assert got != got


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("😀",), ("é",), ("abc",), ("",), ("x\ty",)], "w string")
    got = dict(df.select("w", utf16_length("w")).collect())
    assert got == {"😀": 2, "é": 1, "abc": 3, "": 0, "x\ty": 3}


def test_upper_key_uses_full_case_mapping_without_trimming(spark):
    df = spark.createDataFrame([("Straße",), (" ann ",), ('"Eve"',)], "n string")
    assert [r[0] for r in df.select(upper_key("n")).collect()] == ["STRASSE", " ANN ", '"EVE"']


def test_strip_quotes_removes_every_quote(spark):
    assert spark.range(1).select(strip_quotes(F.lit('"Smi"th"'))).first()[0] == "Smith"


def test_java_double_text(spark):
    values = [0.0, 0.375, 1e-4, 1e7, 9999999.0, 0.001, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(java_double_text("v")).collect()]
    assert got == ["0.0", "0.375", "1.0E-4", "1.0E7", "9999999.0", "0.001", "NaN", "Infinity"]


def test_glob_regex_star_stays_within_a_segment():
    import re
    rx = re.compile(glob_regex("cite/2014-08-*/*.txt"))
    assert rx.match("cite/2014-08-09/cite-000.txt")
    assert not rx.match("cite/2014-08-09/sub/cite-000.txt")
    assert not rx.match("cite/2014-09-09/cite-000.txt")
    assert not rx.match("cite/2014-08-09/cite-000.txt.bak")


def test_project_fields_and_filter_arity(spark):
    from tallyframe.operators.parsing import filter_arity, project_fields

    df = spark.createDataFrame([("a,b,c,d",), ("x,y",), ("p,q,r,s,,",), ("",)], "line string")
    kept = filter_arity(df, ",", 4)
    assert sorted(r[0] for r in kept.collect()) == ["a,b,c,d", "p,q,r,s,,"]
    picked = project_fields(df, ",", {"second": 1, "fourth": 3}).orderBy("line").collect()
    assert [(r["second"], r["fourth"]) for r in picked] == [(None, None), ("b", "d"), ("q", "s"), ("y", None)]


def test_a_trailing_line_break_is_no_part_of_a_number(spark):
    from tallyframe.functions import parse_int32

    rows = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("5\r\n",)], "t string")
    assert [r[0] for r in rows.select(parse_int32("t")).collect()] == [5, None, None, None]
