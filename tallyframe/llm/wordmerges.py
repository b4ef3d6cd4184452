"""Byte-pair encoding of many words at once, in rounds of array operations.

A vocabulary with word ends never joins text across white space, so a text is
the sequence of its words, and each distinct word of a batch is encoded once.
The symbols of all those words lie in one flat array. Each round looks up the
rank of every pair of neighbours by binary search among the sorted pairs of
the vocabulary and merges the pairs of lowest rank, in all words together.
Words without a pair to merge leave the array.

In a long word a round merges in many places: no symbol is longer than
``longest`` bytes, so what happens further away than that cannot reach a pair
before its turn, and a pair only has to be the lowest one in its surroundings.
A run of equal letters a million long takes some twenty rounds.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.digests import digest_documents, text_parts
from tallyframe.llm.mergecount import _BYTE_SIGNS
from tallyframe.llm.textarrays import slices

VOCABULARY_FILE = "word_bpe_49k.json"

# Words of lower-case ASCII text: English endings, letters, single digits, other signs.
_ASCII_WORDS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
_NO_PAIR = np.int32(np.iinfo(np.int32).max)


def joined(flat: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists number ``picks`` of a ragged array, one after another: values and offsets."""
    size = np.diff(offsets)[picks]
    until = np.concatenate(([0], np.cumsum(size)))
    return flat[np.arange(until[-1]) + np.repeat(offsets[:-1][picks] - until[:-1], size)], until


class WordEncoder:
    """Encodes words with one vocabulary file; its normalization and word pattern are the library's."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        library = Tokenizer.from_file(path)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        vocabulary, end = library.get_vocab(with_added_tokens=True), model["end_of_word_suffix"]
        self.tokens = pa.array([token for token, _ in sorted(vocabulary.items(), key=lambda item: item[1])])
        self.specials = {token.content: number for number, token in library.get_added_tokens_decoder().items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self._inner = np.array([vocabulary[sign] for sign in _BYTE_SIGNS], dtype=np.int32)
        self._last = np.array([vocabulary[sign + end] for sign in _BYTE_SIGNS], dtype=np.int32)
        self._byte_of = {ord(sign): byte for byte, sign in enumerate(_BYTE_SIGNS)}

        left, right, made = (np.array([vocabulary[token] for token in tokens], dtype=np.int64)
                             for tokens in zip(*((a, b, a + b) for a, b in model["merges"]), strict=True))
        rank = np.arange(len(made))
        made_at = np.full(len(vocabulary), -1)
        made_at[made] = rank
        if len(np.unique(made)) < len(made) or (np.maximum(made_at[left], made_at[right]) >= rank).any():
            raise ValueError(f"{path} merges symbols before it makes them")
        self._made = made.astype(np.int32)
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs, self._rank = pairs[order], rank[order].astype(np.int32)
        self.longest = max(len(token.removesuffix(end)) for token in model["vocab"])

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; none at the ``last`` symbol of a word."""
        pair = np.empty(len(symbols), dtype=np.int64)
        pair[:-1] = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        pair[last] = -1
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._rank[at], _NO_PAIR)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Play the merges through; ``sizes`` are the numbers of symbols per word, none of them 0.

        Returns the remaining symbols and the offsets of the words.
        """
        number = np.arange(len(sizes))
        finished = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            rank = self._ranks(symbols, starts + sizes - 1)
            going = np.minimum.reduceat(rank, starts) < _NO_PAIR
            if not going.all():
                stay = np.repeat(going, sizes)
                finished.append((np.repeat(number[~going], sizes[~going]), symbols[~stay]))
                symbols, rank, number, sizes = symbols[stay], rank[stay], number[going], sizes[going]
                if not len(symbols):
                    break
                starts = np.cumsum(sizes) - sizes
            merged = self._lowest(rank, starts, sizes)
            symbols[merged] = self._made[rank[merged]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[merged + 1] = False
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)
            symbols = symbols[keep]
        word, symbols = (np.concatenate(column) for column in zip(*finished, strict=True))
        count = np.bincount(word, minlength=len(sizes) and int(number.max()) + 1)
        return symbols[np.argsort(word, kind="stable")], np.concatenate(([0], np.cumsum(count)))

    def _lowest(self, rank: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where pairs begin that no other pair can forestall, each at least two symbols from the next.

        Words are looked at in blocks of ``longest`` symbols; a pair is due if
        none in its own block and the two beside it has a lower rank.
        """
        blocks = -(-sizes // self.longest)
        block_word = np.repeat(np.arange(len(sizes)), blocks)
        inside = np.arange(len(block_word)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        block_starts = starts[block_word] + inside * self.longest
        low = np.minimum.reduceat(rank, block_starts)
        due = low.copy()
        follows = np.flatnonzero(inside)
        due[follows] = np.minimum(due[follows], low[follows - 1])
        due[follows - 1] = np.minimum(due[follows - 1], low[follows])
        lowest = rank == np.repeat(due, np.diff(np.append(block_starts, len(rank))))
        lowest &= rank < _NO_PAIR
        # Equal pairs side by side share symbols: every other one is merged, once all of the run are due.
        run = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
        length = np.diff(np.append(run, len(rank)))
        whole = np.repeat(np.logical_and.reduceat(lowest, run), length)
        place = np.arange(len(rank)) - np.repeat(run, length)
        return np.flatnonzero(whole & (place % 2 == 0))

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word of a binary column without empty words: values and offsets."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1) if len(words) else np.zeros(1, np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]] if len(words) else np.zeros(0, np.uint8)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        return self.merge(symbols, np.diff(offsets))

    def _words_of(self, chunk: str) -> list[bytes]:
        """The words of a piece of text without white space, in the form that is encoded."""
        found = []
        for part in self._special.split(chunk):
            if part in self.specials:
                found.append(part.encode())
            elif part:
                for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part)):
                    found.append(bytes(word.translate(self._byte_of).encode("latin-1")))
        return found

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece of text without white space: values and offsets."""
        plain = [chunk.isascii() and self._special.search(chunk) is None for chunk in chunks]
        listed = _ASCII_WORDS.findall("\n".join(chunk.lower() if easy else "" for chunk, easy in zip(chunks, plain, strict=True)))
        words, sizes = [], np.zeros(len(chunks), dtype=np.int64)
        row = began = 0
        for at, word in enumerate([*listed, "\n"]) if chunks else ():
            if word == "\n":
                found = listed[began:at] if plain[row] else self._words_of(chunks[row])
                words += found
                sizes[row] = len(found)
                row, began = row + 1, at + 1
        table = pa.array(words, pa.binary()).dictionary_encode()
        ids, offsets = self.encode_words(table.dictionary)
        code = table.indices.to_numpy(zero_copy_only=False)
        for content, number in self.specials.items():
            at = pc.index(table.dictionary, pa.scalar(content.encode(), pa.binary())).as_py()
            if at >= 0:
                size = np.diff(offsets)
                ids = np.concatenate((ids[: offsets[at]], [number], ids[offsets[at + 1]:]))
                size[at] = 1
                offsets = np.concatenate(([0], np.cumsum(size)))
        values, until = joined(ids, offsets, code)
        return values, until[np.concatenate(([0], np.cumsum(sizes)))]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(texts: pa.Array, path: str) -> pa.ListArray:
    """Ids of each text, as the library gives them without adding special tokens; none for null."""
    encoder = load_encoder(path)
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in slices(texts, 8 << 20):
        starts, ends, row_words = part.words()
        held = np.concatenate(([0], np.cumsum(ends - starts)))
        data, _ = joined(part.data, np.ravel(np.column_stack((starts, ends))), 2 * np.arange(len(starts)))
        chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(held), pa.py_buffer(data)).dictionary_encode()
        values, until = joined(*encoder.encode_chunks(chunks.dictionary.to_pylist()), chunks.indices.to_numpy(zero_copy_only=False))
        ids.append(values)
        sizes.append(np.diff(until[row_words]))
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def decode_ids(ids: pa.ListArray, path: str) -> pa.Array:
    """The tokens of each list of ids, joined by spaces as the library's ``decode`` does; null for null."""
    tokens = load_encoder(path).tokens.take(ids.values)
    lists = pa.ListArray.from_arrays(ids.offsets, tokens, mask=ids.is_null() if ids.null_count else None)
    return pc.binary_join(lists, " ")


def vocabulary_path(folder: str | None = None) -> str:
    """The 49k vocabulary with word ends in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode(text: Column | str, path: str) -> Column:
    """Column of token ids (``array<int>``) of a text column, in one pass and without a shuffle."""

    def run(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, path)

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, path: str) -> Column:
    """Column of texts of a column of token ids."""

    def run(rows: pa.Array) -> pa.Array:
        return decode_ids(rows, path)

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def document_word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of ids and decoded text.

    One row per row of ``documents``, repeated rows included. A null or empty
    text has no ids and decodes to an empty text.
    """
    path = vocabulary_path()
    return digest_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        lambda texts: encode_texts(texts, path), lambda ids: decode_ids(ids, path),
    )
