"""Text column expressions: quote stripping, case keys, lengths and glob matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import as_column


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote, not only enclosing ones."""
    return F.replace(as_column(text), F.lit('"'), F.lit(""))


def upper_key(text: Column | str) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``).

    Used as the case-insensitive matching key between name facts and lookup
    lists. Nothing is trimmed or unquoted.
    """
    return F.upper(as_column(text))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return (F.octet_length(F.encode(as_column(text), "UTF-16BE")) / F.lit(2)).cast("int")


def glob_regex(pattern: str) -> str:
    """Regular expression matching a whole path against a simple glob.

    ``*`` stands for any run of characters other than ``/``; every other
    character matches itself.
    """
    return "^" + "[^/]*".join(re.escape(part) for part in pattern.split("*")) + "$"


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) ``/``-separated segment of a path."""
    return F.try_element_at(F.split(as_column(path), "/"), F.lit(index + 1))
