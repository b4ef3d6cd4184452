"""Document quality by weak supervision.

Several rules each look at one property of a text and vote to keep it, to
reject it, or abstain. No rule is trusted outright: how often each is right
is estimated from how the rules agree over the whole corpus
(expectation-maximisation for a two-class model with votes independent given
the class), and a document's verdict is the posterior probability that it is
good. A text that only one unreliable rule dislikes stays.

What is estimated depends on the documents only through the number of
documents with each combination of votes: at most ``3 ** len(RULES)`` rows,
whatever the size of the corpus.

A firm base comes first: fewer than 50 words, or more than half of all words
inside three-word sequences that the text repeats, is always rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import TextSlice, row_keys, slices, windows
from tallyframe.session import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_letters", "n_capitals", "n_marks", "n_same_as_last",
)
SIGNALS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">"


@dataclass(frozen=True)
class Rule:
    """Votes on the ratio ``part / whole``: keep inside ``good``, reject outside ``bearable``."""

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    bearable: tuple[float, float]


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0, 0.01), (0, 0.05)),
    Rule("repeated lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    Rule("repeated sequences", "n_repeat_words", "n_words", (0, 0.1), (0, 0.3)),
    Rule("capitals", "n_capitals", "n_letters", (0, 0.1), (0, 0.3)),
    Rule("marks", "n_marks", "n_words", (0, 0.05), (0, 0.2)),
    Rule("word repeated at once", "n_same_as_last", "n_words", (0, 0.05), (0, 0.2)),
    Rule("letters", "n_letters", "word_chars", (0.85, 1), (0.6, 1)),
    Rule("word length", "word_chars", "n_words", (3, 9), (2, 14)),
)


def _byte_table(signs: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in signs]] = True
    return table


_SYMBOLS = _byte_table("#*$%&|<>")
_MARKS = _byte_table("!?|")
_LINE_BREAK = _byte_table("\n")
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[65:91] = True
# The first byte of a two-byte or longer character counts as a letter.
_LETTERS = _CAPITALS | np.roll(_CAPITALS, 32)
_LETTERS[0xC0:] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _measure(part: TextSlice) -> list[np.ndarray]:
    starts, ends, row_words = part.words()
    hashes = part.hashes(starts, ends)
    n_words = np.diff(row_words)
    data = part.data

    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    word_chars = part.count_in_rows((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80))

    line_starts, line_ends, row_lines = part.spans(_LINE_BREAK)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    kept_before = np.concatenate(([0], np.cumsum(worded)))
    row_lines = kept_before[row_lines]
    line_keys = np.sort(row_keys(part.hashes(line_starts[worded], line_ends[worded]), row_lines))
    again = np.flatnonzero(line_keys[1:] == line_keys[:-1]) + 1
    n_dup_lines = np.bincount((line_keys[again] >> np.uint64(52)).astype(np.int64), minlength=part.rows)

    triples, first = windows(hashes, row_words, 3, whole_if_short=False)
    repeats = _repeated(row_keys(triples, first))
    row_of = np.repeat(np.arange(part.rows), np.diff(first))
    at = (np.arange(len(triples)) - first[row_of] + row_words[row_of])[repeats]
    covered = np.zeros(len(hashes), dtype=bool)
    for place in range(3):
        covered[at + place] = True

    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[row_words[:-1][n_words > 0]] = False

    def words_marked(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return total[row_words[1:]] - total[row_words[:-1]]

    return [
        n_words, word_chars, part.count_in_rows(_SYMBOLS[data]), np.diff(row_lines), n_dup_lines,
        words_marked(covered), part.count_in_rows(_LETTERS[data]), part.count_in_rows(_CAPITALS[data]),
        part.count_in_rows(_MARKS[data]), words_marked(same),
    ]


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """The ``SIGNALS`` of each text; all 0 for null."""
    parts = [_measure(part) for part in slices(texts)]
    columns = [np.concatenate([part[i] for part in parts]) if parts else [] for i in range(len(SIGNALS))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(SIGNALS))


def signals(text: Column | str) -> Column:
    """Struct column of the counts that the rules look at."""

    def run(texts: pa.Array) -> pa.Array:
        return measure_texts(texts)

    return F.arrow_udf(run, SIGNALS_TYPE).asNondeterministic()(text)


def votes(measured: str) -> Column:
    """Array column with one vote per rule: 1 keep, -1 reject, 0 abstain or nothing to measure."""
    cast = []
    for rule in RULES:
        ratio = F.try_divide(F.col(f"{measured}.{rule.part}"), F.col(f"{measured}.{rule.whole}"))
        cast.append(
            F.when(ratio.between(*rule.good), 1).when(~ratio.between(*rule.bearable), -1).otherwise(0)
        )
    return F.array(*cast)


def base_failed(measured: str) -> Column:
    """Too few words, or too many of them in repeated sequences."""
    n_words, repeated = F.col(f"{measured}.n_words"), F.col(f"{measured}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


@dataclass(frozen=True)
class QualityModel:
    """What the votes are worth: log odds of a good document, and what each vote adds to them."""

    prior: float
    weights: np.ndarray  # by rule and by vote -1, 0, 1

    def probability(self, cast: Column) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(float(self.prior))
        for i, of_votes in enumerate(self.weights.tolist()):
            odds = odds + F.element_at(F.array(*map(F.lit, of_votes)), F.element_at(cast, i + 1) + 2)
        return 1 / (1 + F.exp(-odds))


# Before any document is seen: most are good, and a rule is more often right than not.
_GOOD_SHARE = 0.8
_VOTES_IF_GOOD = np.array([0.05, 0.15, 0.8])
_VOTES_IF_BAD = np.array([0.35, 0.25, 0.4])
_PRIOR_DOCUMENTS = 20.0


def estimate(patterns: np.ndarray, documents: np.ndarray, rounds: int = 100) -> QualityModel:
    """Expectation-maximisation over vote patterns and the number of documents with each.

    The beliefs above count as ``_PRIOR_DOCUMENTS`` documents, which keeps the
    two classes from changing places and decides small corpora.
    """
    belief = np.stack([_VOTES_IF_BAD, _VOTES_IF_GOOD])
    share = np.array([1 - _GOOD_SHARE, _GOOD_SHARE])
    rules = len(RULES)
    chance = np.repeat(belief[:, None], rules, axis=1)  # class, rule, vote
    seen = (patterns.reshape(-1, rules)[:, :, None] == np.array([-1, 0, 1])).astype(float)
    for _ in range(rounds):
        log_joint = np.log(share) + np.einsum("prv,crv->pc", seen, np.log(chance))
        of_class = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        of_class *= (documents / of_class.sum(axis=1))[:, None]
        counted = np.einsum("pc,prv->crv", of_class, seen) + _PRIOR_DOCUMENTS * belief[:, None]
        chance = counted / counted.sum(axis=2, keepdims=True)
        share = of_class.sum(axis=0) + _PRIOR_DOCUMENTS * np.array([1 - _GOOD_SHARE, _GOOD_SHARE])
        share /= share.sum()
    return QualityModel(float(np.log(share[1] / share[0])), np.log(chance[1] / chance[0]))


def fit(measured: DataFrame, column: str) -> QualityModel:
    """Estimate the rules' worth from all documents that pass the base."""
    counted = (
        measured.where(~base_failed(column)).groupBy(votes(column).alias("votes"))
        .agg(F.count(F.lit(1)).alias("documents")).collect()
    )
    return estimate(
        np.array([row["votes"] for row in counted], dtype=int),
        np.array([row["documents"] for row in counted], dtype=float),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged.

    The texts are read twice, once to estimate the rules' worth and once to
    apply it, so that no copy of them is written.
    """
    added = next(name for name in map("_measured_{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    model = fit(docs.select(signals("text").alias("m")), "m")
    verdict = ~base_failed(added) & (model.probability(votes(added)) >= KEEP_FROM)
    return docs.withColumn(added, signals("text")).where(verdict).drop(added)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, posterior probability and verdict of every document.

    A null text has no words, so the base rejects it. The counts are saved in
    the shared checkpoint folder, and the texts are read once.
    """
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = docs.select("doc_id", signals("text").alias("m")).checkpoint()
    model = fit(measured, "m")
    return measured.select(
        "doc_id",
        *(F.col(f"m.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed("m").alias("base_failed"),
        (~base_failed("m") & (model.probability(votes("m")) >= KEEP_FROM)).alias("kept"),
        model.probability(votes("m")).alias("quality"),
    )
