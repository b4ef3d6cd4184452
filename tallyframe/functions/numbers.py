"""Strict number parsing and number formatting as column expressions.

The analyses accept a number only in the exact textual forms a Java
``Integer.parseInt`` / ``Double.valueOf`` style parser accepts, while Spark's
own casts are more lenient (they trim spaces, accept ``inf``, ...). Each parser
therefore guards the cast with a pattern, and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import as_column

# Optional sign, then ASCII digits only; leading zeros allowed.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Optional sign, then NaN, Infinity, or a decimal with an optional exponent:
# 12, 12., .5, 1.25, 1e-3, 2.5E+4.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# Characters a Java-style trim() removes around a number: all code points up
# to and including the space.
_EDGE_WHITESPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Exact decimal type used to add shares without order-dependent rounding, and
# the magnitudes it takes: room for 10**12 of the largest values, and at least
# eleven digits of the smallest.
EXACT_SUM_TYPE = "decimal(38,20)"
EXACT_SUM_RANGE = (1e-9, 1e6)


def parse_int32(text: Column | str) -> Column:
    """Strict signed 32-bit integer as ``bigint``; null when invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int")).cast("bigint")


def parse_double(text: Column | str) -> Column:
    """Decimal or scientific number, NaN or Infinity, surrounding white space trimmed.

    Quoted numbers, ``inf`` and any other text give null.
    """
    trimmed = F.regexp_replace(as_column(text), _EDGE_WHITESPACE, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def exact_sum_parts(value: Column | str, name: str = "parts") -> Column:
    """Aggregate: mergeable partial state of ``exact_double_sum`` as one struct.

    Partial states of separate batches combine with ``merge_exact_sum_parts``
    and turn into the double with ``finish_exact_sum``, giving the same value
    as one ``exact_double_sum`` over all rows.
    """
    value = as_column(value)
    least, most = map(F.lit, EXACT_SUM_RANGE)
    exact = (value == F.lit(0.0)) | F.abs(value).between(least, most)
    return F.struct(
        F.sum(F.when(exact, value.try_cast(EXACT_SUM_TYPE))).cast(EXACT_SUM_TYPE).alias("exact"),
        F.sum(F.when(~exact, value)).alias("other"),
    ).alias(name)


def merge_exact_sum_parts(name: str) -> Column:
    """Aggregate: combine the partial states in struct column ``name``."""
    part = F.col(name)
    return F.struct(
        F.sum(part["exact"]).cast(EXACT_SUM_TYPE).alias("exact"), F.sum(part["other"]).alias("other")
    ).alias(name)


def finish_exact_sum(parts: Column | str) -> Column:
    """The double total of a partial state; null if nothing was added."""
    part = as_column(parts)
    exact = part["exact"].cast("double")
    return F.coalesce(exact + part["other"], exact, part["other"])


def exact_double_sum(value: Column | str) -> Column:
    """Sum of doubles that does not depend on the order rows are added in.

    Each value is added in the way its own magnitude asks for, whatever else is
    in the group: shares, and anything else in ``EXACT_SUM_RANGE``, as exact
    decimals whose total is rounded to a double once; tiny and huge values,
    NaN and infinities as doubles beside it.
    """
    return finish_exact_sum(exact_sum_parts(value))


def exact_double_sum_if(value: Column | str, cond: Column) -> Column:
    """``exact_double_sum`` over the rows where ``cond`` holds; ``0.0`` when none do."""
    value = as_column(value)
    return F.coalesce(
        exact_double_sum(F.when(cond, value)),
        F.lit(0.0),
    )


def decimal_text(value: Column | str) -> Column:
    """Integer in plain decimal: minus sign if negative, no plus, no leading zeros."""
    return as_column(value).cast("bigint").cast("string")


def java_double_text(value: Column | str) -> Column:
    """Double in Java notation: ``0.0``, ``0.375``, ``1.0E-4``, ``NaN``, ``Infinity``."""
    return as_column(value).cast("double").cast("string")
