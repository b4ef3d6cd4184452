"""SentencePiece encoding and decoding of whole documents.

Pieces of the models this is for never reach across the start of a marked
word: a run of spaces and the characters up to the next space. So a text is
the sequence of its marked words, and each can be segmented on its own. A
batch of documents is cut into marked words, every distinct one is segmented
once, and the ids are joined back by position. Language repeats itself, so
most of the segmentation work disappears, and the table of distinct words
never outgrows one batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from tallyframe.llm.digests import digest_documents, row_portions
from tallyframe.llm.textarrays import TextSlice, list_array, slices

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"  # how pieces write a space

# Distinct words are found per this much text.
_TABLE_BYTES = 8 << 20
_SPACE = 32


@lru_cache(maxsize=2)
def load_model(path: str):
    """The model at ``path``, once per process; refuses one whose pieces span words."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spanning = (WORD_MARK in model.id_to_piece(i).lstrip(WORD_MARK) for i in range(model.get_piece_size()))
    probe = " a  b "
    if any(spanning) or model.decode(model.encode(probe)) != probe:
        raise ValueError(f"{path} has pieces that reach across words, or changes white space")
    return model


def _marked_words(part: TextSlice) -> tuple[pa.Array, np.ndarray]:
    """The marked words of a slice without their first space, and the first word of each row.

    Encoding adds one leading space, which stands for the one cut off here
    (and, in a row's first word, for the one every text gets).
    """
    data, offsets = part.data, part.offsets
    space = data == _SPACE
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = False
    cut = np.flatnonzero(begins)
    kept = data[~begins]
    removed_before = np.concatenate(([0], np.cumsum(begins)))
    starts = np.sort(np.concatenate((cut, row_starts)))
    ends = np.concatenate((starts - removed_before[starts], [len(kept)])).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(kept))
    return words, np.searchsorted(starts, offsets)


def encode_texts(texts: pa.Array, model_path: str, end_id: bool = True) -> pa.ListArray:
    """Ids of each text, as the library's ``encode`` gives them; a null text is an empty one."""
    model = load_model(model_path)
    mark_id, last_id = model.piece_to_id(WORD_MARK), model.eos_id()
    if pc.any(pc.match_substring(texts, WORD_MARK)).as_py():
        texts = pc.replace_substring(texts, WORD_MARK, " ")
    ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in slices(texts, _TABLE_BYTES):
        words, row_words = _marked_words(part)
        table = words.dictionary_encode()
        code = table.indices.to_numpy(zero_copy_only=False)
        # A lone space between two others' places has nothing left to encode but its mark.
        pieces = [found or [mark_id] for found in model.encode(table.dictionary.to_pylist(), num_threads=1)]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), np.int32, int(size.sum()))
        first = np.cumsum(size) - size
        word_size = size[code]
        until = np.concatenate(([0], np.cumsum(word_size)))
        row_ends = until[row_words]
        joined = flat[np.arange(until[-1]) + np.repeat(first[code] - until[:-1], word_size)]
        if end_id:
            joined = np.insert(joined, row_ends[1:], last_id)
        ids.append(joined)
        lengths.append(np.diff(row_ends) + end_id)
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    return list_array(np.concatenate(ids), offsets, pa.int32())


def decode_ids(ids: pa.ListArray, model_path: str) -> pa.Array:
    """Text of each list of ids, as the library's ``decode`` gives it; null for null."""
    model = load_model(model_path)
    flat = ids.values.to_numpy(zero_copy_only=False)
    offsets = ids.offsets.to_pylist()
    present = ids.is_valid().to_pylist()
    texts = [model.decode(flat[a:b].tolist()) if a < b else "" for a, b in pairwise(offsets)]
    return pa.array([text if there else None for text, there in zip(texts, present, strict=True)], pa.string())


def model_path(folder: str | None = None) -> str:
    """The 32k model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(text: Column | str, path: str, end_id: bool = True) -> Column:
    """Column of piece ids (``array<int>``) of a text column, in one pass and without a shuffle."""

    def run(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, path, end_id)

    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, path: str) -> Column:
    """Column of texts of a column of piece ids."""

    def run(rows: pa.Array) -> pa.Array:
        return decode_ids(rows, path)

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def with_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of the whole text with the end id, and ``exact``.

    ``exact`` says whether the ids decode to the very text. One row per row of
    ``docs``, repeated rows included. A null or empty text has just the end
    id. A worker encodes and decodes a few megabytes of text at a time and
    passes on the ids alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for part in row_portions(texts):
                here = texts.slice(part.start, len(part)).fill_null("")
                ids = encode_texts(here, path)
                exact = pc.equal(decode_ids(ids, path), here)
                columns = [column.slice(part.start, len(part)) for column in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, ids, exact], schema.names)

    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])
    return docs.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of ids and decoded text.

    One row per row of ``documents``. A null or empty text has just the end id
    and decodes to an empty text.
    """
    path = model_path()
    return digest_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        lambda texts: encode_texts(texts, path, end_id=False), lambda ids: decode_ids(ids, path),
        last=(load_model(path).eos_id(),),
    )
