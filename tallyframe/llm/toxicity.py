"""Toxicity scores from gradient-boosted trees over dense text features.

A text is described by how densely it uses insulting words, how many of those
stand near a word of address ("you", "your"), and how much it shouts, exclaims
and disguises letters. Boosted trees turn that into a score, and isotonic
calibration on examples the trees didn't see turns the score into a
probability.

Insulting words come from a short list in four languages and from the
labelled examples: words, and beginnings of longer words (which catch
inflected forms), that toxic texts use far more often than others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boosting import BoostedTrees, Calibration, boost, calibrate
from tallyframe.llm.textarrays import TextSlice, slices

TOXIC_FROM = 0.7
# Labelled texts that a model is fitted on, at most so many of each label and none longer than so many
# characters; chosen by a hash of their id.
MAX_EXAMPLES = 6_000
MAX_EXAMPLE_CHARS = 20_000

# Common insults, by language: English, German, French, Spanish.
INSULTS = (
    "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown fool jerk imbecile vermin filth "
    "idioten dumm dummkopf abschaum arschloch trottel ekelhaft wertlos versager "
    "stupide imbécile ordure racaille minable dégoûtant crétin connard "
    "estúpido idiota imbécil basura escoria patético asqueroso inútil payaso"
).split()
ADDRESSED = "you your you're yourself u ur du dich dein deine tu te ton toi vous votre tú usted tus ustedes".split()
NEAR_WORDS = 5

# A term is learned when it is this many times as frequent in toxic texts, and
# when its texts there, each counting the logarithm of that ratio, add up to this.
_LEARNED_RATIO = 8.0
_LEARNED_EVIDENCE = 16.0
# Lengths of the beginnings of longer words that count as terms, in bytes.
_BEGINNINGS = (6, 7, 8)

_NO_WORD = np.ones(256, dtype=bool)
_NO_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 39]] = False
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL | np.roll(_CAPITAL, 32)
_LETTER[192:] = True
_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[[ord(c) for c in "@$*#0134"]] = True
_EXCLAIM = np.zeros(256, dtype=bool)
_EXCLAIM[[ord(c) for c in "!?"]] = True


def hash_words(words: list[str]) -> np.ndarray:
    """Sorted hashes of lower-case words, comparable with those of texts."""
    out = [np.zeros(0, np.uint64)]
    for part in slices(pa.array(sorted({*words}), pa.string())):
        out.append(part.hashes(part.offsets[:-1], part.offsets[1:]))
    return np.sort(np.concatenate(out))


def _words(part: TextSlice) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the words, of their beginnings (0 for shorter words), and the first word of each row."""
    part = part.lowered()
    starts, ends, row_words = part.spans(_NO_WORD)
    beginnings = []
    for length in _BEGINNINGS:
        longer = ends - starts > length
        hashes = np.zeros(len(starts), dtype=np.uint64)
        hashes[longer] = part.hashes(starts[longer], starts[longer] + length) ^ np.uint64(length)
        beginnings.append(hashes)
    return part.hashes(starts, ends), beginnings, row_words


def _listed(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def describe(texts: pa.Array, insults: np.ndarray, learned: np.ndarray, addressed: np.ndarray) -> np.ndarray:
    """One row of integer features per text; densities are per 10,000 words or characters."""
    out = [np.zeros((0, 10), dtype=np.int64)]
    for part in slices(texts):
        hashes, beginnings, row_words = _words(part)
        n_words = np.maximum(np.diff(row_words), 1)
        rude = _listed(hashes, insults)
        taught = np.logical_or.reduce([_listed(terms, learned) for terms in (hashes, *beginnings)])
        spoken_to = np.concatenate(([0], np.cumsum(_listed(hashes, addressed))))
        at = np.flatnonzero(rude | taught)
        row = np.searchsorted(row_words, at, side="right") - 1
        low = np.maximum(at - NEAR_WORDS, row_words[row])
        high = np.minimum(at + NEAR_WORDS + 1, row_words[row + 1])
        near = np.zeros(len(hashes), dtype=bool)
        near[at[spoken_to[high] > spoken_to[low]]] = True

        def in_rows(marked: np.ndarray, row_words: np.ndarray = row_words) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(marked)))
            return total[row_words[1:]] - total[row_words[:-1]]

        letters = _LETTER[part.data]
        hidden = _DISGUISE[part.data]
        inner = np.zeros_like(hidden)
        inner[1:-1] = hidden[1:-1] & letters[:-2] & letters[2:]
        size = np.maximum(np.diff(part.offsets), 1)
        n_letters = np.maximum(part.count_in_rows(letters), 1)
        out.append(np.stack([
            np.minimum(in_rows(rude), 20), 10_000 * in_rows(rude) // n_words,
            np.minimum(in_rows(taught), 20), 10_000 * in_rows(taught) // n_words,
            np.minimum(in_rows(near), 20), 100 * part.count_in_rows(_CAPITAL[part.data]) // n_letters,
            1_000 * part.count_in_rows(_EXCLAIM[part.data]) // size,
            1_000 * part.count_in_rows(~letters & (part.data > 32)) // size,
            10_000 * part.count_in_rows(inner) // size, np.log2(n_words).astype(np.int64),
        ], axis=1))
    return np.concatenate(out)


def learn_words(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms that toxic texts use far more often than the others."""
    used: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
    row_no = 0
    for part in slices(texts):
        hashes, beginnings, row_words = _words(part)
        terms = np.stack([hashes, *beginnings])
        for a, b in zip(row_words[:-1], row_words[1:], strict=True):
            used[int(toxic[row_no])].append(np.unique(terms[:, a:b]))
            row_no += 1
    words, count = np.unique(np.concatenate(used[1]), return_counts=True)
    plain, plain_count = np.unique(np.concatenate(used[0]), return_counts=True)
    elsewhere = np.zeros(len(words))
    _, here, there = np.intersect1d(words, plain, assume_unique=True, return_indices=True)
    elsewhere[here] = plain_count[there]
    n_toxic, n_plain = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    ratio = (count / n_toxic) / ((elsewhere + 1) / n_plain)
    return words[(words > 0) & (ratio >= _LEARNED_RATIO) & (count * np.log(ratio) >= _LEARNED_EVIDENCE)]


@dataclass(frozen=True)
class ToxicityModel:
    learned: np.ndarray
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        insults, addressed = hash_words(INSULTS), hash_words(ADDRESSED)
        return self.calibration(self.trees.score(describe(texts, insults, self.learned, addressed)))


def train(texts: pa.Array, toxic: np.ndarray, folds: int = 4, standing_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit words, trees and calibration.

    ``standing_for`` tells how many texts of the corpus an example of label 0
    and of label 1 stands for, so that probabilities fit a corpus in which one
    label is rarer than among the examples.

    Each fold is scored by words and trees learned from the other folds, and
    the calibration is fitted on those scores. Without any example of one of
    the two labels, the short list decides.
    """
    insults, addressed = hash_words(INSULTS), hash_words(ADDRESSED)
    if not 0 < toxic.sum() < len(toxic):
        texts, toxic = pa.array(["x"] * 8 + ["x " + INSULTS[0]] * 8, pa.string()), np.repeat([0, 1], 8)

    def fit(rows: np.ndarray) -> tuple[np.ndarray, BoostedTrees]:
        some, labels = texts.take(pa.array(rows)), toxic[rows]
        learned = learn_words(some, labels)
        found = describe(some, insults, learned, addressed)
        return learned, boost(found, labels.astype(float), np.ones(len(labels)))

    order = np.argsort(toxic, kind="stable")
    fold = np.empty(len(toxic), dtype=np.int64)
    fold[order] = np.arange(len(toxic)) % folds
    scores = np.zeros(len(toxic))
    for k in range(folds):
        learned, trees = fit(np.flatnonzero(fold != k))
        held = np.flatnonzero(fold == k)
        scores[held] = trees.score(describe(texts.take(pa.array(held)), insults, learned, addressed))
    learned, trees = fit(np.arange(len(toxic)))
    return ToxicityModel(learned, trees, calibrate(scores, toxic.astype(float), np.array(standing_for)[toxic]))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Column with the probability that a text is toxic; a null text counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text)


def fit_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null for unknown). Each
    label is drawn by itself, so a rare one keeps all its examples however
    large the table is. The ids are chosen first, so that few texts move.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    number = dict(known.groupBy("toxic").count().collect())
    chosen = reduce(DataFrame.union, (
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES) for label in (0, 1)))
    text = F.coalesce("text", F.lit("")).alias("text")
    examples = docs.select("doc_id", text).where(F.length("text") <= MAX_EXAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
    rows = examples.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").select("text", "toxic").toArrow()
    standing_for = tuple(max(1.0, number.get(label, 0) / MAX_EXAMPLES) for label in (0, 1))
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64), standing_for=standing_for)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that saw two thirds of the labels.

    Labels of documents whose ``crc32`` of the id leaves 1 when divided by 3 are held out.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
