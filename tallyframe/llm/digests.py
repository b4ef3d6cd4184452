"""Digests of encoded and decoded texts, worked out part by part.

A digest needs no more of a text at a time than the part that is being
encoded, so a worker holds a few megabytes of ids however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Text encoded at once.
PART_BYTES = 2 << 20
_SPACE = 32


def _cut(data: np.ndarray, start: int, end: int, max_bytes: int) -> int:
    """Place of a single space, after a visible ASCII sign, near ``start + max_bytes``; ``end`` if there is none."""
    at = start + max_bytes
    while at < end - 1:
        block = data[at - 1: min(at + max_bytes, end - 1)]
        found = np.flatnonzero((block[1:] == _SPACE) & (block[:-1] > _SPACE) & (block[:-1] < 127))
        if len(found):
            return at + int(found[0])
        at += max_bytes
    return end


def row_portions(texts: pa.Array, max_bytes: int = PART_BYTES) -> Iterator[range]:
    """Consecutive rows of a text column, about ``max_bytes`` at a time; a longer text is by itself."""
    until = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)))
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(until, until[row] + max_bytes, side="right")) - 1)
        yield range(row, end)
        row = end


def text_parts(texts: pa.Array, max_bytes: int = PART_BYTES) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """A text column in portions of about ``max_bytes``: some texts, and the row of each.

    A longer text comes in several parts. It is cut at spaces, and the space
    at a cut is in neither part. Nulls are empty texts.
    """
    for rows in row_portions(texts, max_bytes):
        part = texts.slice(rows.start, len(rows)).cast(pa.large_string()).fill_null("")
        if len(rows) > 1 or pc.binary_length(part[0]).as_py() <= max_bytes:
            yield part, np.array(rows)
            continue
        data = np.frombuffer(part[0].as_buffer(), dtype=np.uint8)
        start = 0
        while start < len(data):
            end = _cut(data, start, len(data), max_bytes)
            yield pa.array([data[start:end].tobytes()], pa.large_binary()).cast(pa.large_string()), np.array(rows)
            start = end + 1


def digest_texts(texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray], decode: Callable[[pa.ListArray], pa.Array],
                 last: tuple[int, ...] = ()) -> list[pa.Array]:
    """Per text: number of ids, SHA-256 of the ids joined by spaces, SHA-256 of the decoded text.

    ``encode`` must give the parts of ``text_parts`` the ids that they have
    within the whole text, and ``decode`` its text but for the spaces at the
    cuts. The ids ``last`` end every text and decode to nothing.
    """
    count = np.zeros(len(texts), dtype=np.int64)
    digests = [(hashlib.sha256(), hashlib.sha256()) for _ in range(len(texts))]
    for part, rows in text_parts(texts):
        ids = encode(part)
        shown = pc.binary_join(ids.cast(pa.list_(pa.string())), " ").to_pylist()
        sizes = np.diff(ids.offsets.to_numpy())
        for row, size, numbers, text in zip(rows.tolist(), sizes.tolist(), shown, decode(ids).to_pylist(), strict=True):
            if size:
                between = b" " if count[row] else b""
                digests[row][0].update(between + numbers.encode())
                digests[row][1].update(between + text.encode())
                count[row] += size
    for of_ids, size in zip((pair[0] for pair in digests), count.tolist(), strict=True):
        of_ids.update((" " * bool(size and last) + " ".join(map(str, last))).encode())
    hexes = [pa.array([digest.hexdigest() for digest in column], pa.string()) for column in zip(*digests, strict=True)]
    return [pa.array(count + len(last)), *(hexes or [pa.array([], pa.string())] * 2)]


def digest_documents(docs: DataFrame, encode: Callable[[pa.Array], pa.ListArray], decode: Callable[[pa.ListArray], pa.Array],
                     last: tuple[int, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row; see ``digest_texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), *digest_texts(batch.column(1), encode, decode, last)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = StructType([
        docs.select("doc_id").schema[0], StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()),
    ])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
