"""Token counts of byte-pair encodings, without making the tokens.

The number of tokens of a word is its number of bytes less the merges that
apply to it. The merges are played through on a linked list of symbols with a
heap of adjacent pairs: the pair of lowest rank (leftmost of equals) is
merged until none is left. Each distinct word of a batch is counted once.

Words are cut the way the byte-level pre-tokenizer cuts them: runs of
letters, of numbers, or of other signs, each with one space before it;
English endings such as 's; and white space. The cutting works on arrays of
code points rather than by matching a pattern per word.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import TextSlice, slices

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Counts of recent words kept per worker process; emptied when full.
_KNOWN_WORDS = 800_000
_TABLE_BYTES = 4 << 20
_POSITION_BITS = 40


class MergeCounter:
    """Counts tokens of byte strings with the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        merges = described["model"]["merges"]
        specials = [re.escape(x["content"].encode()) for x in described.get("added_tokens", [])]
        self.special = re.compile(b"|".join(specials)) if specials else None
        shown = sorted({c for pair in merges for part in pair for c in part} | set(described["model"]["vocab"]) & _SHOWN)
        symbol = {c: i for i, c in enumerate(shown)}
        # A pair of symbols, as one number, to its rank and merged symbol, as one number.
        self._merged: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            made = symbol.setdefault(left + right, len(symbol))
            self._merged.setdefault(symbol[left] << 20 | symbol[right], rank << 20 | made)
        self._byte = [symbol.get(c, -1 - i) for i, c in enumerate(_BYTE_SIGNS)]
        self._known: dict[bytes, int] = {}

    def tokens(self, word: bytes) -> int:
        """Bytes of ``word`` less the merges that apply."""
        merged, low = self._merged, (1 << 20) - 1
        symbols = [self._byte[b] for b in word]
        size = len(symbols)
        heap = []
        for at in range(size - 1):
            found = merged.get(symbols[at] << 20 | symbols[at + 1])
            if found is not None:
                heap.append((found >> 20) << _POSITION_BITS | at)
        if not heap:
            return size
        heapq.heapify(heap)
        following = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        left_over = size
        while heap:
            top = heapq.heappop(heap)
            at = top & ((1 << _POSITION_BITS) - 1)
            right = following[at]
            if right >= size or symbols[at] is None:
                continue
            found = merged.get(symbols[at] << 20 | symbols[right])
            if found is None or found >> 20 != top >> _POSITION_BITS:
                continue  # one of the two was merged with another since
            made = symbols[at] = found & low
            symbols[right] = None
            left_over -= 1
            beyond = following[at] = following[right]
            if beyond < size:
                previous[beyond] = at
                found = merged.get(made << 20 | symbols[beyond])
                if found is not None:
                    heapq.heappush(heap, (found >> 20) << _POSITION_BITS | at)
            before = previous[at]
            if before >= 0:
                found = merged.get(symbols[before] << 20 | made)
                if found is not None:
                    heapq.heappush(heap, (found >> 20) << _POSITION_BITS | before)
        return left_over

    def count(self, words: list[bytes]) -> np.ndarray:
        known, tokens = self._known, self.tokens
        if len(known) > _KNOWN_WORDS:
            known.clear()
        out = np.empty(len(words), dtype=np.int64)
        for i, word in enumerate(words):
            found = known.get(word)
            if found is None:
                found = tokens(word)
                if len(word) < 64:
                    known[word] = found
            out[i] = found
        return out


def _byte_signs() -> list[str]:
    """The printable sign that vocabulary files write for each byte value.

    Visible Latin-1 signs stand for themselves; the others follow from code point 256.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


_BYTE_SIGNS = _byte_signs()
_SHOWN = set(_BYTE_SIGNS)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kind = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for point in range(sys.maxunicode + 1):
        group = unicodedata.category(chr(point))[0]
        if group == "L":
            kind[point] = _LETTER
        elif group == "N":
            kind[point] = _NUMBER
        elif group == "Z":
            kind[point] = _SPACE
    kind[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return kind


@lru_cache(maxsize=2)
def load_counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def word_starts(part: TextSlice) -> np.ndarray:
    """Byte positions at which a pre-tokenized word begins."""
    lead = np.flatnonzero((part.data & 0xC0) != 0x80)
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    size = len(points)
    kind = _kinds()[points]
    first = np.zeros(size + 1, dtype=bool)  # of a row
    first[np.searchsorted(lead, part.offsets)] = True
    space = kind == _SPACE
    begins = first[:-1].copy()
    inner = ~first[1:-1]  # whether 1, 2, ... continue the row of the one before
    left_space, here_space = space[:-1], space[1:]
    changed = kind[1:] != kind[:-1]
    begins[1:] |= inner & changed & ~(left_space & (points[:-1] == 32))
    # The last of several spaces before a word goes with that word.
    ends_run = np.zeros(size, dtype=bool)
    ends_run[:-1] = space[:-1] & ~space[1:] & inner
    begins[1:] |= inner & left_space & here_space & ends_run[1:]
    quotes = np.flatnonzero((points == 39) & begins)
    for ending in _ENDINGS if len(quotes) else ():
        at = quotes[quotes + len(ending) < size]
        for place, letter in enumerate(ending, 1):
            at = at[(points[at + place] == ord(letter)) & ~first[at + place]]
        begins[at + 1] = False
        after = at + 1 + len(ending)
        begins[after[after < size]] = True
    return lead[begins]


def _count_slice(counter: MergeCounter, part: TextSlice) -> np.ndarray:
    """Tokens of each row, special strings taken for ordinary text."""
    held = part.data.tobytes()
    starts = word_starts(part) if len(held) else np.zeros(0, np.int64)
    ends = np.concatenate((starts, [len(held)])).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(held)])
    table = words.dictionary_encode()
    each = counter.count(table.dictionary.to_pylist())[table.indices.to_numpy(zero_copy_only=False)]
    until = np.concatenate(([0], np.cumsum(each)))
    return np.diff(until[np.searchsorted(starts, part.offsets)])


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text; special strings inside a text are one token each."""
    counter = load_counter(path)
    counts = [np.zeros(0, np.int64)]
    for part in slices(texts, _TABLE_BYTES):
        special = counter.special.search(part.data) if counter.special else None
        counts.append(_with_specials(counter, part) if special else _count_slice(counter, part))
    return np.concatenate(counts)


def _with_specials(counter: MergeCounter, part: TextSlice) -> np.ndarray:
    """Cut the rows at special strings, count what lies between, and add one for each.

    What lies between is not searched again: two pieces side by side may look
    like a special string that the text doesn't hold.
    """
    held = part.data.tobytes()
    cut = [counter.special.split(held[a:b]) for a, b in pairwise(part.offsets.tolist())]
    size = np.array([len(pieces) for pieces in cut])
    between = pa.array([piece for pieces in cut for piece in pieces], pa.large_binary()).cast(pa.large_string())
    counted = np.concatenate([_count_slice(counter, pieces) for pieces in slices(between, _TABLE_BYTES)])
    return np.add.reduceat(counted, np.cumsum(size) - size) + size - 1


def token_count(text: Column | str, path: str) -> Column:
    """Column with the number of tokens of a text column; 0 for null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, path), pa.int64())

    return F.arrow_udf(run, "bigint").asNondeterministic()(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens.

    A null text counts as an empty one: no bytes, no tokens.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", vocabulary_path()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
