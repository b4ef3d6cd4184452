"""Word-level byte-pair encoding against the library, on odd and made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import digests, wordmerges

ODD = [
    None, "", " \n", "Hello World's  it's 12", "a<|endoftext|>b <|ENDOFTEXT|> <|end<|endoftext|>oftext|>", "'s's 'ss \"'s it'll've",
    "é́ ▁ 😀 x\r\ny", "\x1c\x85​ İSTANBUL ß ǅ", "a\x00b� \x7f\x1f", " a b　", "ΑΣ ΣΑΣ. 'ſ", "的" * 50,
]
SIGNS = ["abcdefghijklmnopqrstuvwxyz", "ab", "the in ing er", "aA1'.,!-s t\n\t\x1d", "éüñß的中日本 ́İΣſ "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(wordmerges.vocabulary_path())


def expected(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_ids_and_texts_equal_those_of_the_library(library):
    path, draw = wordmerges.vocabulary_path(), random.Random(1)
    texts = ODD + ["".join(draw.choices(draw.choice(SIGNS) + draw.choice(SIGNS), k=draw.randrange(200))) for _ in range(3000)]
    ids = wordmerges.encode_texts(pa.array(texts), path)
    assert ids.to_pylist() == expected(library, texts)
    assert wordmerges.decode_ids(ids, path).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in ids.to_pylist()]


def test_very_long_words_merge_as_short_ones(library):
    draw = random.Random(2)
    texts = ["a" * 50_001, "ab" * 5000 + "the" * 3000, "-" * 3333 + "." * 999, *("".join(draw.choices(s, k=9000)) for s in ("thein", SIGNS[0]))]
    assert wordmerges.encode_texts(pa.array(texts), wordmerges.vocabulary_path()).to_pylist() == expected(library, texts)


def test_long_texts_in_parts_have_the_digests_of_whole_ones(library, monkeypatch):
    path = wordmerges.vocabulary_path()
    texts = [*ODD, "one  two\tthree é four " * 40, "x" * 300 + " y", " " * 200]
    monkeypatch.setattr(digests.text_parts, "__defaults__", (32,))
    counts, of_ids, of_texts = digests.digest_texts(
        pa.array(texts), lambda part: wordmerges.encode_texts(part, path), lambda ids: wordmerges.decode_ids(ids, path), last=(7, 8))
    whole = expected(library, texts)
    assert counts.to_pylist() == [len(ids) + 2 for ids in whole]
    assert of_ids.to_pylist() == [hashlib.sha256(" ".join(map(str, [*ids, 7, 8])).encode()).hexdigest() for ids in whole]
    assert of_texts.to_pylist() == [
        hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest() for ids in whole]


def test_every_document_has_a_row(spark, tmp_path):
    schema = "doc_id bigint, text string, ids string, n_tokens int"
    for name, rows in {"odd": [(i % 7 or None, text, "as is", 1) for i, text in enumerate(ODD)], "empty": []}.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        found = wordmerges.document_word_tokens(spark, str(tmp_path / name)).collect()
        assert len(found) == len(rows)
        assert sum(row["n_tokens"] for row in found) == sum(
            len(x) for x in expected(Tokenizer.from_file(wordmerges.vocabulary_path()), [row[1] for row in rows]))


def test_columns_of_ids_decode(spark):
    path = wordmerges.vocabulary_path()
    docs = spark.createDataFrame([("A b",), (None,)], "text string").select(wordmerges.encode("text", path).alias("ids"))
    assert {row[0] for row in docs.select(wordmerges.decode("ids", path)).collect()} == {"a</w> b</w>", ""}
