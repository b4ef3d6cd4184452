"""Word tokens of text lines.

A line is split on the space character U+0020 only (tabs stay inside words),
keeping leading and inner empty tokens and dropping trailing ones: an empty
line gives one empty word, a line of only spaces gives none. Words compare as
exact strings.

Per-word properties (length, bucket) are computed after counting, on the
distinct words, rather than once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import split_fields, utf16_length

WORD_SEP = " "

# Names of the word-length buckets for lengths 1 to 4.
LENGTH_BUCKETS = ["One", "Two", "Three", "Four"]


def words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token with column ``word`` (plus the ``keep`` columns)."""
    return lines.select(*(keep or []), F.explode(split_fields(line, WORD_SEP)).alias("word"))


def positioned_words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 1-based ``position`` in the line and ``word``."""
    return lines.select(
        *(keep or []), F.posexplode(split_fields(line, WORD_SEP)).alias("_pos", "word")
    ).select(*(keep or []), (F.col("_pos") + 1).cast("int").alias("position"), "word")


def neighbours(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per two consecutive tokens of a line: ``first_word`` and ``second_word``."""
    split = lines.select(split_fields(line, WORD_SEP).alias("_words")).where(F.size("_words") > 1)
    followed = F.arrays_zip(
        F.slice("_words", F.lit(1), F.size("_words") - 1).alias("first_word"),
        F.slice("_words", F.lit(2), F.size("_words") - 1).alias("second_word"))
    return split.select(F.inline(followed).alias("first_word", "second_word"))


def token_count(line: str = "line"):
    """Number of tokens of a line, without exploding it."""
    return F.size(split_fields(line, WORD_SEP))


def word_counts(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``word_count`` per word (and per ``keys``)."""
    return tokens.groupBy(*(keys or []), "word").agg(F.count(F.lit(1)).alias("word_count"))


def length_bucket(length):
    """Bucket name for lengths 1 to 4, null otherwise."""
    bucket = F.lit(None).cast("string")
    for size, name in reversed(list(enumerate(LENGTH_BUCKETS, start=1))):
        bucket = F.when(length == F.lit(size), F.lit(name)).otherwise(bucket)
    return bucket


def length_totals(counts: DataFrame):
    """Aggregate columns ``len_1``..``len_4``: occurrences of words of each UTF-16 length."""
    length = utf16_length("word")
    return [
        F.coalesce(F.sum(F.when(length == F.lit(n), F.col("word_count"))), F.lit(0)).cast("bigint").alias(f"len_{n}")
        for n in range(1, 5)
    ]
