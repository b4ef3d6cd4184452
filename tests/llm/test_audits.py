"""Audits of filters and of sources against plain versions, on small made-up tables."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pyarrow as pa
import pytest

from tallyframe.llm import digests, filteraudit, sourceaudit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, failed string, n int"
ODD_TEXTS = [None, "", " \t\n", "é ▁ 😀 x\r\ny", "A" * 70 + " " + "A" * 70 + " " + "A" * 69 + "B", "one", "One one ONE #"]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_documents(seed: int, rows: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = list(ODD_TEXTS)
    for _ in range(rows // 2):
        vocabulary = [f"{draw.choice('abcdé')}{i}" for i in range(draw.choice([20, 400]))]
        text = " ".join(draw.choices(vocabulary, k=draw.choice([30, 230, 300])))
        texts.append(text + draw.choice(["", "", " $", " " + "CAPITALS " * 20]))
    return [
        (i, draw.choice(texts), draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "c", "", None]), "as is", 1)
        for i in range(rows)
    ]


def plain_audit(docs, labels):
    failed, seen = [], set()
    for doc_id, text, _, source, *_ in sorted(docs, key=lambda row: row[0]):
        text, words = text or "", WORD.findall(text or "")
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        failed.append((source or "", {name for name, fails_it in fails.items() if fails_it}, labels.get(doc_id, (0, 0))))
    rows, shapley = {}, collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {part for part, *_ in failed}:
            left = [row for row in failed if row[0] == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                fail = sum(name in row[1] for row in every)
                rows[part, order, step] = (
                    len(left), len(gone), fail - len(gone), sum(row[1] == {name} for row in every),
                    sum(row[2][0] == 1 for row in gone), sum(row[2][1] == 1 for row in gone))
                shapley[part, name] += len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@pytest.mark.parametrize("rows", [0, 7, 400])
def test_filter_audit_equals_filters_played_through(spark, tmp_path, rows):
    docs = made_up_documents(1, rows)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, rows, 2)}
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(a), int(b) or None) for i, (a, b) in labels.items()],
                          "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = filteraudit.document_filter_audit(spark, str(tmp_path)).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == plain_audit(docs, labels)
    assert len(found) == 600 * len({row[3] or "" for row in docs})


def test_rows_with_one_id_are_no_copies_of_each_other(spark):
    rows = [(1, "x", None, "a"), (1, "x", None, "a"), (2, "x", None, "b"), (None, "x", None, "b"), (None, "y", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 0)], "doc_id bigint, quality int, toxic int")
    counted = filteraudit.count_failures(filteraudit.measure_documents(docs), labels, []).collect()
    assert sorted(map(tuple, counted)) == [("a", 0, True, False, 2), ("b", 0, False, False, 1), ("b", 1, False, False, 2)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 32])
def test_counts_of_texts(monkeypatch, part_bytes):
    monkeypatch.setattr(digests.text_parts, "__defaults__", (part_bytes,))
    texts = ODD_TEXTS + [row[1] for row in made_up_documents(2, 40)] + ["ab" * 400 + " " + "ab" * 400 + " " + "ab" * 399 + "ac"]
    expected = [
        [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))]
        for text in (text or "" for text in texts) for words in [WORD.findall(text)]]
    assert filteraudit.count_texts(pa.array(texts)).tolist() == expected


def plain_source_audit(docs, least):
    found = {}
    for lang in {row[2] or "" for row in docs}:
        counts, documents = collections.defaultdict(collections.Counter), collections.Counter()
        for _, text, in_lang, source, *_ in docs:
            if (in_lang or "") == lang:
                terms = TERM.findall(lower(text or ""))
                counts[source or ""].update(terms)
                documents.update(set(terms))
        kept = [term for term, n in documents.items() if n >= least]
        everything = sum(counts.values(), collections.Counter())

        def shares(of):
            total = sum(of[term] for term in kept)
            return {term: 1 + 10**9 * (of[term] + 5) // (total + 5 * len(kept)) for term in kept}

        p, q = {source: shares(of) for source, of in counts.items()}, shares(everything)
        for source, own in p.items():
            pairs = [(-sum(abs(own[t] - theirs[t]) for t in kept), other.encode(), other) for other, theirs in p.items() if other != source]
            terms = [(q[t] - own[t], t.encode(), t) for t in kept if counts[source][t] and own[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                for rank, (value, _, item) in enumerate(ranked, 1):
                    found[lang, source, part, rank] = (item, -value)
    return found


@pytest.mark.parametrize("rows,cells", [(0, 100), (40, 100), (500, 100), (500, 2_000_000)])
def test_source_audit_equals_a_plain_version(spark, monkeypatch, rows, cells):
    monkeypatch.setattr(sourceaudit, "BLOCK_CELLS", cells)
    docs = made_up_documents(3, rows)
    found = sourceaudit.audit_sources(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert {(row["lang"], row["source"], row["part"], row["rank"]): (row["item"], row["value"]) for row in found} == \
        plain_source_audit(docs, 30)
    assert len(found) == len(plain_source_audit(docs, 30))


def test_terms_of_long_texts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(digests.text_parts, "__defaults__", (32,))
    docs = made_up_documents(4, 60)
    monkeypatch.setattr(sourceaudit, "MIN_DOCUMENTS", 5)
    terms = [list(x) for x in sourceaudit._terms(pa.array([row[1] for row in docs]))]
    count, documents = collections.Counter(), collections.Counter()
    for words, text, term, n, new in terms:
        for i, size, first in zip(term.tolist(), n.tolist(), new.tolist(), strict=True):
            count[words[i].as_py().decode()] += size
            documents[words[i].as_py().decode()] += first
    texts = [TERM.findall(lower(row[1] or "")) for row in docs]
    assert count == collections.Counter(itertools.chain(*texts))
    assert documents == collections.Counter(itertools.chain(*map(set, texts)))
