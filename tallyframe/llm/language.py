"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths
slide over a window, each keeps its strongest response, and a softmax layer
turns the responses into language probabilities. A text's language is that
of its windows together, each counting by its length.

The network is trained in numpy on a bounded sample of labelled texts of each language. A
filter is a table of one weight per place and byte value, so sliding it means
looking weights up and adding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"

# Labelled texts of each language that a model is trained on, at most; the longest part taken from one
# of them, in characters; and the windows taken from that.
MAX_EXAMPLES = 2_500
EXCERPT_CHARS = 8_000
WINDOWS_PER_TEXT = 2
EPOCHS = 10
_BATCH = 128
_PLACES = WINDOW - max(WIDTHS) + 1  # where a filter can lie


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows (padded with 0), the row of each, and its length in bytes."""
    for part in slices(texts):
        part = part.lowered()
        size = np.diff(part.offsets)
        count = -(-size // WINDOW)
        row = np.repeat(np.arange(part.rows), count)
        if not len(row):
            continue
        at = part.offsets[row] + WINDOW * (np.arange(len(row)) - (np.cumsum(count) - count)[row])
        length = np.minimum(part.offsets[row + 1] - at, WINDOW)
        padded = np.concatenate((part.data, np.zeros(WINDOW, np.uint8)))
        cut = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[at]
        cut = np.where(np.arange(WINDOW) < length[:, None], cut, 0).astype(np.uint8)
        yield cut, row + part.first_row, length


@dataclass
class Network:
    """Filter tables by width (place, byte, filter), the output layer, and the languages."""

    filters: list[np.ndarray]
    output: np.ndarray
    languages: list[str]

    def _respond(self, windows: np.ndarray, width: int, table: np.ndarray) -> np.ndarray:
        return sum(np.take(table[k], windows[:, k: k + _PLACES], axis=0) for k in range(width))

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Weights of all filters for each two neighbouring bytes: places 1 and 2, 3 and 4, and so on."""
        wide = np.zeros((max(WIDTHS) + max(WIDTHS) % 2, 256, FILTERS * len(WIDTHS)), np.float32)
        for i, (width, table) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            wide[:width, :, i * FILTERS: (i + 1) * FILTERS] = table
        return [(wide[k][:, None] + wide[k + 1][None]).reshape(1 << 16, -1) for k in range(0, len(wide), 2)]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter (and a constant 1), and where it was."""
        best, where = [], []
        for width, table in zip(WIDTHS, self.filters, strict=True):
            response = self._respond(windows, width, table)
            at = response.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        best.append(np.ones((len(windows), 1), np.float32))
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), dtype=np.float64)
        for a in range(0, len(windows), _BATCH):
            some = windows[a: a + _BATCH].astype(np.intp)
            pairs = some[:, :-1] << 8 | some[:, 1:]
            response = np.take(self._pair_tables[0], pairs[:, :_PLACES], axis=0)
            for k, table in enumerate(self._pair_tables[1:], 1):
                response += np.take(table, pairs[:, 2 * k: 2 * k + _PLACES], axis=0)
            pooled = np.concatenate((np.maximum(response.max(axis=1), 0), np.ones((len(some), 1), np.float32)), axis=1)
            out[a: a + _BATCH] = _log_softmax(pooled @ self.output)
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability."""
        total = np.zeros((len(texts), len(self.languages)))
        weight = np.zeros(len(texts))
        for windows, row, length in _windows(texts):
            np.add.at(total, row, self.log_chances(windows) * length[:, None])
            np.add.at(weight, row, length)
        chance = np.exp(_log_softmax(total / np.maximum(weight, 1)[:, None]))
        return chance.argmax(axis=1), chance.max(axis=1)


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def train(texts: pa.Array, languages: list[str], seed: int = 7) -> Network:
    """Fit the network by gradient descent (Adam) on windows of labelled texts.

    Every language counts the same, however many texts it has.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(languages)) or [UNKNOWN]
    label_of = np.array([names.index(x) for x in languages], dtype=np.int64)
    network = Network(
        [random.normal(0, 0.3 / width, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(names))).astype(np.float32), names,
    )
    windows, labels = [np.zeros((0, WINDOW), np.uint8)], [np.zeros(0, np.int64)]
    for cut, row, _ in _windows(texts):
        place = np.argsort(random.random(len(row)))
        _, rank = np.unique(row[place], return_inverse=True)
        order = np.argsort(rank, kind="stable")
        first = np.searchsorted(rank[order], rank[order])
        chosen = place[order][np.arange(len(order)) - first < WINDOWS_PER_TEXT]
        windows.append(cut[chosen])
        labels.append(label_of[row[chosen]])
    windows, labels = np.concatenate(windows), np.concatenate(labels)
    if not len(windows):
        return network
    share = np.bincount(labels, minlength=len(names)) / len(labels)
    importance = (1 / np.maximum(share, 1e-9) / len(names)).astype(np.float32)

    weights = [*network.filters, network.output]
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(windows))
        for a in range(0, len(order), _BATCH):
            some = order[a: a + _BATCH]
            cut, wanted = windows[some], labels[some]
            pooled, where = network.pooled(cut)
            error = np.exp(_log_softmax(pooled @ network.output)).astype(np.float32)
            error[np.arange(len(some)), wanted] -= 1
            error *= importance[wanted][:, None] / len(some)
            back = (error @ network.output.T) * (pooled > 0)
            slopes = [np.zeros_like(w) for w in network.filters]
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS: (i + 1) * FILTERS]
                for k in range(width):
                    seen = np.take_along_axis(cut, where[i] + k, axis=1)
                    np.add.at(slopes[i][k], (seen, np.arange(FILTERS)[None, :]), part)
            slopes.append(pooled.T @ error)
            step += 1
            for w, m, s, slope in zip(weights, mean, square, slopes, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return network


def language(text: Column | str, network: Network) -> Column:
    """Struct column ``lang``, ``score``; ``und`` with score 0 for null and for texts without letters."""

    def run(texts: pa.Array) -> pa.Array:
        best, chance = network.predict(texts)
        names = pa.array(network.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(chance, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(run, "struct<lang:string,score:double>").asNondeterministic()(text)
    lettered = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    return F.when(lettered, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def fit_model(examples: DataFrame) -> Network:
    """Train on at most ``MAX_EXAMPLES`` rows of ``doc_id``, ``text`` and ``lang`` for each language, chosen by a hash of the id.

    A language with fewer rows has all of them in the sample, however large the table is.
    The ids are chosen first, so that only the chosen texts move. Rows with one id and
    language are one example.
    """
    labelled = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", "doc_id")
    ids = labelled.select("lang", "doc_id")
    # Somewhat more than are needed pass by their hash, so that no language is ever sorted as a whole.
    share = ids.groupBy("lang").agg((F.lit(1.4 * MAX_EXAMPLES) / F.approx_count_distinct("doc_id")).alias("share"))
    some = ids.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen = some.distinct().withColumn("place", place).where(F.col("place") <= MAX_EXAMPLES).drop("place")
    # A longer text is an example by a part of it; where that begins is up to the id.
    spare = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("doc_id"), spare) + 1).cast("int")
    excerpts = labelled.withColumn("text", F.col("text").substr(begin, F.lit(EXCERPT_CHARS)))
    texts = excerpts.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").groupBy("lang", "doc_id").agg(F.min("text").alias("text"))
    rows = texts.orderBy(*order, "lang").toArrow()
    return train(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model that saw part of the labels.

    Documents whose ``crc32`` of the id leaves 2 when divided by 4 are held out.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = fit_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", network).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )
