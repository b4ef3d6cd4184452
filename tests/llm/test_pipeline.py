"""The stages of preparing a corpus, one after another, on a small made-up table."""

from __future__ import annotations

import collections

import corpus_pipeline
from tallyframe.llm import pieces
from test_texts import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, folder, texts):
    rows = [(i, text, "en", "abc"[i % 3], None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")


def test_stages_take_effect_one_after_another(spark, tmp_path):
    # Made-up addresses.
    good = {i: f"{prose(i, 80)}. Write to jo{i}@books.example soon." for i in range(60)}
    copies = {60 + i: good[i] for i in range(5)} | {70: good[7].replace("soon", "now")}
    bad = {80: None, 81: "", 82: "too short", 83: "buy now " * 200}
    documents(spark, tmp_path, good | copies | bad)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "exact"]
    rows = result.collect()
    taken = collections.Counter(row["source"] for row in rows)
    assert {row["doc_id"] for row in rows} <= set(good)
    assert taken["a"] < taken["b"] < taken["c"] and abs(len(rows) - len(good)) <= 3
    model = pieces.load_model(pieces.model_path())
    for row in rows:
        assert row["exact"] and row["n_tokens"] == len(row["ids"])
        assert model.decode(row["ids"]) == good[row["doc_id"]].replace(f"jo{row['doc_id']}@books.example", "[EMAIL]")


def test_nothing_in_nothing_out(spark, tmp_path):
    documents(spark, tmp_path / "empty", {1: None})
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
