"""Field splitting with the rule every line-oriented job relies on.

A line is cut at every occurrence of a one-character separator. Leading and
inner empty fields are kept, trailing empty fields are dropped:

* ``'a,,b'`` gives ``['a', '', 'b']`` and ``'a,b,'`` gives ``['a', 'b']``;
* ``',a'`` gives ``['', 'a']``;
* an empty line gives one empty field, ``['']``;
* a line made only of separators gives no field at all, ``[]``.

Spark's ``split`` keeps trailing empty fields, so the trailing separators are
stripped first with a character-set ``rtrim`` (no regular expression on the
hot path). Everything here is a plain column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import as_column


def _trimmed(line: Column, sep: str) -> Column:
    return F.rtrim(line, F.lit(sep))


def split_fields(line: Column | str, sep: str) -> Column:
    """``array<string>`` of the fields of ``line`` cut at ``sep``."""
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    line = as_column(line)
    trimmed = _trimmed(line, sep)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep)))
    )


def field_count(line: Column | str, sep: str) -> Column:
    """Number of fields ``split_fields`` would give, without building the array."""
    line = as_column(line)
    trimmed = _trimmed(line, sep)
    seps = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit("")))
    return (
        F.when(line == F.lit(""), F.lit(1))
        .when(trimmed == F.lit(""), F.lit(0))
        .otherwise(seps + F.lit(1))
        .cast("int")
    )


def first_field(line: Column | str, sep: str) -> Column:
    """Field 0: the text before the first separator (the whole line if none)."""
    return F.substring_index(as_column(line), sep, 1)


def second_field(line: Column | str, sep: str) -> Column:
    """Field 1, or null when the line has fewer than two fields.

    Trailing separators only decide whether a second field exists: when it
    does, the text between the first and second separator of the raw line is
    the same as in the trimmed line, so it is cut from the raw line directly.
    """
    line = as_column(line)
    return F.when(
        F.instr(_trimmed(line, sep), sep) > 0,
        F.substring_index(F.substring_index(line, sep, 2), sep, -1),
    )


def known_second_field(line: Column | str, sep: str) -> Column:
    """Field 1 of a line already known to have at least two fields."""
    return F.substring_index(F.substring_index(as_column(line), sep, 2), sep, -1)


def require_two_fields(value: Column, line: Column | str, sep: str, where: Column) -> Column:
    """``value``, but fail the job when ``line`` has fewer than two fields.

    The check sits inside the value expression on purpose: the optimizer
    prunes unused columns, so a separate check column could silently vanish.
    ``where`` describes the offending line (file and line number) in the error.
    """
    trimmed = _trimmed(as_column(line), sep)
    return F.when(
        F.instr(trimmed, sep) == 0,
        F.raise_error(F.concat(F.lit("line with fewer than two fields: "), where)),
    ).otherwise(value)
