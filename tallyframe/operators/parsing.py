"""Validation of raw line tables into typed rows.

Three line formats are handled, each exactly as its analysis reads it:

* citation lines, ``citing,cited``: comma separated; field 1 (cited) must be a
  strict 32-bit integer for the line to count, field 0 (citing) only matters
  to analyses that need both ends of the edge;
* key/count lines, ``key<TAB>count``: tab separated; only field 1 is checked,
  the key stays text;
* name fact lines, ``year,"Name",percent,"sex"``: exactly four comma fields,
  strict integer year and a decimal or scientific percent.

A line table has at least a ``line`` column; ``file_name`` and ``line_no``
are carried along when present and name the offending line when a job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import (
    first_field,
    known_second_field,
    parse_double,
    parse_int32,
    require_two_fields,
    second_field,
    split_fields,
    strip_quotes,
)

CITE_SEP = ","
COUNT_SEP = "\t"
FACT_SEP = ","

BAD_NUMBER = "bad_number"
WRONG_ARITY = "wrong_arity"


def line_location(lines: DataFrame, line: str = "line") -> Column:
    """Text naming a line in error messages: ``file:line_no`` when known."""
    cols = set(lines.columns)
    if {"file_name", "line_no"} <= cols:
        return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    if "file_name" in cols:
        return F.concat_ws(": ", F.col("file_name"), F.col(line))
    return F.col(line)


def second_int_field(lines: DataFrame, sep: str, line: str = "line", fail_on_short: bool = False) -> Column:
    """Field 1 as a strict 32-bit integer (``bigint``), null when malformed or missing.

    With ``fail_on_short`` a line with fewer than two fields fails the job
    instead: it shows that the file isn't what the job takes it for.
    """
    if not fail_on_short:
        return parse_int32(second_field(line, sep))
    return require_two_fields(parse_int32(known_second_field(line, sep)), line, sep, line_location(lines, line))


def with_citation(lines: DataFrame, line: str = "line", fail_on_short: bool = False) -> DataFrame:
    """Add ``citing`` and ``cited``: the parsed fields 0 and 1, null when malformed."""
    return lines.withColumns({
        "cited": second_int_field(lines, CITE_SEP, line, fail_on_short),
        "citing": parse_int32(first_field(line, CITE_SEP)),
    })


def cited_values(lines: DataFrame, line: str = "line", fail_on_short: bool = False) -> DataFrame:
    """Valid citation lines (field 1 parses), with ``cited``."""
    parsed = lines.withColumn("cited", second_int_field(lines, CITE_SEP, line, fail_on_short))
    return parsed.where(F.col("cited").isNotNull())


def citation_edges(lines: DataFrame, line: str = "line", fail_on_short: bool = False) -> DataFrame:
    """Edges: citation lines whose fields 0 and 1 both parse, with ``citing``, ``cited``.

    A filter on a parsed column would parse the line again for each mention of
    it. The parsed fields pass through a one-element array, so each line is
    parsed once.
    """
    fields = F.struct(
        second_int_field(lines, CITE_SEP, line, fail_on_short).alias("cited"),
        parse_int32(first_field(line, CITE_SEP)).alias("citing"),
    )
    parsed = lines.select("*", F.explode(F.array(fields)).alias("_edge")).select(*lines.columns, "_edge.*")
    return parsed.where(F.col("cited").isNotNull() & F.col("citing").isNotNull())


def with_count(lines: DataFrame, line: str = "line", fail_on_short: bool = False) -> DataFrame:
    """Add ``key`` (field 0 as text) and ``count`` (field 1 parsed, null when malformed)."""
    return lines.withColumns({
        "key": first_field(line, COUNT_SEP),
        "count": second_int_field(lines, COUNT_SEP, line, fail_on_short),
    })


def rejected_lines(parsed: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """Rows whose parsed ``value`` is null, with ``reason = 'bad_number'``."""
    return parsed.where(F.col(value).isNull()).select(*keep, F.lit(BAD_NUMBER).alias("reason"))


def with_name_fact(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed fact columns and ``reason`` (null for a valid fact).

    ``reason`` is ``wrong_arity`` unless the line has exactly four fields, else
    ``bad_number`` when the year or the percent does not parse.
    """
    fields = F.col("_fields")
    four = F.size(fields) == F.lit(4)
    parsed = lines.withColumn("_fields", split_fields(line, FACT_SEP)).withColumns({
        "year": F.when(four, parse_int32(F.get(fields, 0))).cast("int"),
        "percent": F.when(four, parse_double(F.get(fields, 2))),
        "name": F.when(four, strip_quotes(F.get(fields, 1))),
        "gender": F.when(four, strip_quotes(F.get(fields, 3))),
    })
    reason = (
        F.when(F.size("_fields") != F.lit(4), F.lit(WRONG_ARITY))
        .when(F.col("year").isNull() | F.col("percent").isNull(), F.lit(BAD_NUMBER))
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def name_facts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid name facts: ``year``, ``name``, ``percent``, ``gender`` plus the carried columns."""
    return with_name_fact(lines, line).where(F.col("reason").isNull()).drop("reason")


def project_fields(lines: DataFrame, sep: str, positions: dict[str, int], line: str = "line") -> DataFrame:
    """Add the fields at the given 0-based ``positions`` as named text columns.

    Other fields are ignored; a position past the end gives null.
    """
    fields = split_fields(line, sep)
    return lines.withColumns({name: F.get(fields, index) for name, index in positions.items()})


def filter_arity(lines: DataFrame, sep: str, n: int, line: str = "line") -> DataFrame:
    """Keep the lines with exactly ``n`` fields, silently dropping the others."""
    return lines.where(F.size(split_fields(line, sep)) == F.lit(n))


def short_lines(lines: DataFrame, sep: str, line: str = "line") -> DataFrame:
    """Lines with fewer than two fields: the lines that make a strict job fail."""
    trimmed = F.rtrim(F.col(line), F.lit(sep))
    return lines.where(F.instr(trimmed, sep) == F.lit(0))
