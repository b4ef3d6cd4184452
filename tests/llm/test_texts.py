"""Corpus operators on small made-up texts: odd rows, and plain versions of the same results."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import (
    digests,
    fingerprints, language, mergecount, mixture, neardup, personal, pieces, quality, shards, textarrays, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, size string"


def prose(seed: int, words: int) -> str:
    """Made-up words, none of them in any list."""
    random = np.random.default_rng(seed)
    syllables = ["ka", "lo", "mi", "nu", "re", "sa", "ti", "vo", "za", "pe"]
    return " ".join("".join(random.choice(syllables, 3)) for _ in range(words))


LONG = prose(1, 3000)
NEAR = prose(2, 120)
ODD = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n", "en", "a", 3), (4, LONG, "en", "a", len(LONG)),
    (5, NEAR, "en", "b", None), (6, NEAR, "en", "b", None), (7, NEAR + " end", "en", None, None),
    (8, "one", None, "c", 3), (None, "no id", "en", "a", 5), (9, "é ▁ 😀 x\r\ny", "fr", "c", 9),
    (9, "é ▁ 😀 x\r\ny", "fr", "c", 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with two more columns whose names operators might use themselves."""
    return spark.createDataFrame([(*row, "kept", "as is") for row in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_depend_on_the_word_alone():
    texts = pa.array([None, "", "b a  b", "a", "x" * 3_000_000, "a"])
    found = collections.defaultdict(set)
    for part in textarrays.slices(texts, 16):
        starts, ends, _ = part.words()
        for a, b, value in zip(starts, ends, part.hashes(starts, ends), strict=True):
            found[bytes(part.data[a:b])].add(int(value))
    assert len(found) == 3 and all(len(values) == 1 for values in found.values())


def test_pieces_equal_those_of_the_library():
    path = pieces.model_path()
    texts = [text or "" for _, text, *_ in ODD] + [" a", "a ", "  ", "▁", "a▁b", "\x00", "tab\tx"]
    model = pieces.load_model(path)
    ids = pieces.encode_texts(pa.array(texts), path)
    assert ids.to_pylist() == [[*model.encode(text), 2] for text in texts]
    assert pieces.decode_ids(ids, path).to_pylist() == [model.decode(model.encode(text)) for text in texts]


def test_token_counts_equal_those_of_the_library():
    from tokenizers import Tokenizer

    path = mergecount.vocabulary_path()
    texts = [text or "" for _, text, *_ in ODD] + ["it's we'll 'S", "a<|endoftext|>b", "x  y \n z", "12a٣", "!'s", "\x1c\x85"]
    library = Tokenizer.from_file(path)
    assert mergecount.count_tokens(pa.array(texts), path).tolist() == [
        len(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_special_strings_within_and_across_texts(monkeypatch):
    from tokenizers import Tokenizer

    path, end = mergecount.vocabulary_path(), "<|endoftext|>"
    draw = random.Random(1)
    texts = [f"<|end{end}oftext|>", "a <|endof", "text|> b", f"{end}{end} x", "", None, end, "<|end", "oftext|>"]
    texts += ["".join(draw.choices([end, end[:5], end[5:], " a", "'s", "é"], k=draw.randrange(9))) for _ in range(2000)]
    library = Tokenizer.from_file(path)
    expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert mergecount.count_tokens(pa.array(texts), path).tolist() == expected


def test_quality_counts_and_verdicts(docs, empty):
    def plain(text):
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i: i + 3])] > 1 for k in range(3)}
        return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_dup_lines": repeated, "n_repeat_words": len(covered)}

    texts = ["a b c a b c d", "x y\nx y\n\n\nx y ", "é é\n \n \n", "", NEAR]
    for found, text in zip(quality.measure_texts(pa.array(texts)).to_pylist(), texts, strict=True):
        assert {name: found[name] for name in plain(text)} == plain(text)
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [4, 5, 6, 7]
    assert quality.good_documents(empty).count() == 0


def test_rules_are_weighed_by_their_agreement():
    good, bad = [1] * len(quality.RULES), [-1] * len(quality.RULES)
    doubtful = [-1, *good[1:]]
    model = quality.estimate(np.array([good, bad, doubtful]), np.array([900.0, 80.0, 20.0]))
    odds = [model.prior + sum(model.weights[i, vote + 1] for i, vote in enumerate(votes)) for votes in (good, bad, doubtful)]
    assert odds[0] > 0 > odds[1] and odds[2] > 0


def test_near_duplicates_equal_a_plain_search(docs, empty):
    found = {row["doc_id"]: row for row in neardup.near_duplicates(docs, 2).collect()}
    assert {i: found[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)} == {
        1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9}
    assert found[None]["component_id"] is None and found[None]["kept"]
    assert found[2]["n_shingles"] == 0 and found[8]["n_shingles"] == 1
    kept = neardup.one_of_each_group(docs)
    assert kept.columns == docs.columns and {6, 7}.isdisjoint(row["doc_id"] for row in kept.collect())
    assert neardup.near_duplicates(empty).count() == 0


def test_chains_of_near_copies_are_one_group(spark):
    words = prose(3, 200).split()
    rows = [(i, " ".join(words[4 * i: 4 * i + 160])) for i in range(10)]
    groups = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 2)
    assert {row["component_id"] for row in groups.collect()} == {0}


def test_links_in_groups_of_several_blocks_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_ENTRIES", 8)
    random, base = np.random.default_rng(7), prose(8, 150).split()
    texts = {}
    for i in range(90):
        words = list(base)
        for at in random.choice(len(words), 2 + i % 14, replace=False):
            words[at] = f"own{i}x{at}"
        texts[i] = " ".join(words)
    sets = {i: set(zip(text.split(), text.split()[1:])) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert 1 < len(set(group.values())) < 90
    found = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 2)
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == group


def test_sketches_dismiss_no_pair_at_the_limit():
    random = np.random.default_rng(1)
    one, new = random.integers(0, 2**32, (2, 4000, neardup.SAMPLES), dtype=np.uint32)
    other = np.where(random.random(one.shape) < neardup.MIN_PERCENT / 100, one, new)
    differ = np.bitwise_count((neardup._bitmaps(one) ^ neardup._bitmaps(other)).view(np.uint64)).sum(axis=1, dtype=np.int64)
    assert differ.mean() + 4.9 * differ.std() < neardup.most_differing_bits(neardup._LEAST_ESTIMATE)


def test_fingerprints_merge_and_estimate(spark, docs):
    one, other = prose(4, 2000), prose(5, 2000)
    a, b, both = fingerprints.sketch_texts(pa.array([one, other, f"{one} {other}"]))
    assert fingerprints.resemblance(a, b) == 0 and fingerprints.resemblance(a, a) == 1
    assert fingerprints.containment(a, both) > 0.85
    assert abs(fingerprints.distinct_shingles(both) / 3996 - 1) < 0.3
    assert fingerprints.from_text(fingerprints.to_text(a)).tolist() == a.tolist()
    parts = spark.createDataFrame([(1, fingerprints.to_text(a)), (1, fingerprints.to_text(b))], "k int, fingerprint string")
    merged = fingerprints.merge_fingerprints(parts, ["k"]).first()["fingerprint"]
    assert merged == fingerprints.to_text(fingerprints.merged([a, b]))
    following = {(row["doc_id"], row["next_text"][:9]) for row in fingerprints.with_next_text(docs, 5).collect()}
    assert {(4, NEAR[:9]), (7, "one"), (9, ""), (None, "")} <= following


def test_mixture_meets_its_targets(docs, empty):
    assert mixture.share_out([100, 10, 0, 50], [1, 2, 3, 1]) == [65.0, 30.0, 0.0, 65.0]
    mixed = mixture.mix(docs)
    wanted = {row["source"]: row["words"] for row in mixed.sources.collect()}
    taken = collections.Counter()
    for row in mixture.taken_words(mixed).collect():
        assert row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
    assert {source: taken[source] for source in wanted} == wanted
    assert mixture.mixed_documents(docs).columns == docs.columns
    assert mixture.mixed_documents(empty).count() == 0


def test_languages_are_learned(docs):
    texts = [prose(i, 60) for i in range(80)] + [prose(i, 60).replace("a", "ø").replace("k", "gj") for i in range(80)]
    network = language.train(pa.array(texts), ["xa"] * 80 + ["xb"] * 80)
    best, chance = network.predict(pa.array([prose(900, 50), prose(901, 50).replace("a", "ø").replace("k", "gj"), ""]))
    assert [network.languages[i] for i in best[:2]] == ["xa", "xb"] and (chance > 0.3).all()
    found = {row["doc_id"]: row["l"] for row in docs.select("doc_id", language.language("text", network).alias("l")).collect()}
    assert found[1]["lang"] == found[2]["lang"] == "und" and found[4]["lang"] == "xa"


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_EXAMPLES", 20)
    rows = [(i, f"{NEAR} {i}", "xb" if i == 1234 else "xa") for i in range(3000)]
    assert language.fit_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).languages == ["xa", "xb"]


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = [(i, prose(i % 700, 5 + i % 40)) for i in range(2000)] + [(5000 + i, "the same text") for i in range(1500)]
    records = shards.text_records(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = shards.assign_shards(records, 8).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for row in found:
        size[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(found) == 3500 and max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert shards.assign_shards(shards.text_records(docs)).count() == len(ODD)
    assert shards.assign_shards(shards.text_records(empty)).count() == 0


def test_small_groups_of_copies_stay_together_beside_a_large_one(spark):
    rows = [(i, f"{i % 1200:04} " + "x" * 95) for i in range(3600)] + [(5000 + i, "y" * 100) for i in range(1800)]
    found = shards.assign_shards(shards.text_records(spark.createDataFrame(rows, "doc_id bigint, text string")), 8).collect()
    places, size = collections.defaultdict(set), collections.Counter()
    for row in found:
        places[row["key"]].add(row["shard"])
        size[row["shard"]] += row["size"]
    assert len(found) == 5400 and max(size.values()) < 1.05 * min(size.values())
    assert sum(len(shard) > 1 for shard in places.values()) == 1


def test_personal_data_is_found_and_replaced(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "write a.b@c.example, or +49 (30) 1234-5678; 4111 1111 1111 1111 and 10.0.0.255, not 300.1.1.1 or 4111 1111 1111 1112"
    found = personal.find(spark.createDataFrame([(text,), ("1" * 50_000,)], "text string"))
    spans = found.select("text", personal.spans_text("base_spans").alias("s"), personal.redacted("text", "base_spans").alias("r"))
    rows = {row["text"]: row for row in spans.collect()}
    starts = [("email", "a.b@c.example"), ("phone", "+49 (30) 1234-5678"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert rows[text]["s"] == ",".join(f"{kind}:{text.index(hit)}:{text.index(hit) + len(hit)}" for kind, hit in starts)
    assert rows[text]["r"].startswith("write [EMAIL], or [PHONE]; [CARD] and [IP], not 300.1.1.1")
    clean = personal.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
    assert personal.without_personal_data(empty).count() == 0


def found_personal_data(spark, texts):
    """What is found in each text, as pairs of kind and match."""
    found = personal.find(spark.createDataFrame(list(enumerate(texts)), "n int, text string"))
    rows = found.select("n", personal.spans_text(personal.all_spans(personal.learn_shapes(found))).alias("s")).collect()
    spans = {row["n"]: [span.split(":") for span in row["s"].split(",") if span] for row in rows}
    return [[(kind, text[int(a):int(b)]) for kind, a, b in spans[n]] for n, text in enumerate(texts)]


def test_personal_data_side_by_side_is_found(spark):
    # Made-up numbers.
    card, other, phone, ip = "4111111111111111", "5500005555555559", "+1 (826) 555-4081", "190.137.223.204"
    alone = [f"so {x} it is" for x in (card, phone) for _ in range(30)]
    found = found_personal_data(spark, [f"so {card} {other} it is", f"so {phone} {ip} it is", *alone])
    assert found[:2] == [[("card", card), ("card", other)], [("phone", phone), ("ip", ip)]]


def test_announced_formats_without_a_strict_pattern_are_found(spark):
    # Made-up addresses and numbers.
    new = [("phone", "(212) 555-0143"), ("phone", "030 1234567"), ("email", "jo@bücher.example")]
    lines = ["Tel. {} is right", "so Telefon: {}, or", "e-mail {}."]
    texts = [line.format(hit) for line, (_, hit) in zip(lines, new, strict=True)]
    other = ["so jo@books.example it is", "in all 1234567 of them", "the hotel has 030 1234567 of them", 'token = "ab1234567cd"']
    found = found_personal_data(spark, texts + other * 30 + texts * 30)
    assert found[:3] == [[pair] for pair in new]
    assert found[3:7] == [[("email", "jo@books.example")], [], [], []]


def test_rare_formats_are_found_in_tables_of_any_size(spark):
    # Made-up numbers.
    texts = ["so 4111111111111111 5500005555555559 it is", "Tel. (212) 555-0143", "in all 1234567 of them"]
    found = found_personal_data(spark, texts)
    assert found == [[("card", "4111111111111111"), ("card", "5500005555555559")], [("phone", "(212) 555-0143")], []]
    common = ["so 4111111111111111 it is", "so 4111111111111112 it is", "so +1 (826) 555-4081 it is"]
    assert found_personal_data(spark, texts + common * 500)[:3] == found


def test_phone_numbers_with_wide_gaps_are_certain(spark):
    phone = "+" + "    ".join("493012345")  # made up
    found = personal.find(spark.createDataFrame([(f"so {phone} it is",)], "text string"))
    assert found.select(personal.spans_text("base_spans")).first()[0] == f"phone:3:{3 + len(phone)}"


def test_toxicity_is_learned_from_examples():
    insult = toxicity.INSULTS[0]
    plain = [prose(i, 40) for i in range(120)]
    texts = plain + [f"{text} you {insult} {insult}" for text in plain[:40]] + [f"{text} grumblewort" for text in plain[40:80]]
    model = toxicity.train(pa.array(texts), np.repeat([0, 1], [120, 80]))
    scores = model.score(pa.array([prose(500, 40), f"{prose(501, 40)} {insult}", f"{prose(502, 40)} grumbleworts", None]))
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[2] > 0.7 and 0 <= scores[3] < 0.7


def test_digests_of_decoded_texts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in pieces.document_pieces(spark, str(tmp_path)).collect()}
    assert found[1]["n_tokens"] == 1 and found[1]["ids_sha256"] == hashlib.sha256(b"2").hexdigest()
    assert found[4]["decoded_sha256"] == hashlib.sha256(LONG.encode()).hexdigest()


def test_pieces_beside_their_documents(docs, empty):
    path = pieces.model_path()
    found = pieces.with_pieces(docs.drop("ids"), path)
    assert found.columns == [*(name for name in docs.columns if name != "ids"), "ids", "exact"]
    rows = found.collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row["ids"] == [*pieces.load_model(path).encode(row["text"] or ""), 2]
        assert row["exact"] == ("▁" not in (row["text"] or ""))
    assert pieces.with_pieces(empty.drop("ids"), path).count() == 0


def test_piece_digests_of_long_texts_in_parts(monkeypatch):
    path = pieces.model_path()
    texts = ["a  b c", "▁ x ▁▁ y z" * 9, "  two  spaces  " * 9, "é " * 40, "x" * 99, " " * 50, None]
    monkeypatch.setattr(digests.text_parts, "__defaults__", (16,))
    found = digests.digest_texts(
        pa.array(texts), lambda part: pieces.encode_texts(part, path, end_id=False), lambda ids: pieces.decode_ids(ids, path), (2,))
    model = pieces.load_model(path)
    whole = [[*model.encode(text or ""), 2] for text in texts]
    assert [column.to_pylist() for column in found] == [
        list(map(len, whole)), [hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in whole],
        [hashlib.sha256(model.decode(ids).encode()).hexdigest() for ids in whole]]


def test_rare_toxic_texts_are_all_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXAMPLES", 60)
    insult = f" you {toxicity.INSULTS[0]}"
    rows = [(i, f"{prose(i, 30)}{insult * 2 if i % 100 == 3 else ''}") for i in range(3000)] + [(3000, "x" * 30_000), (3001, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 100 == 3, 1).otherwise(0).alias("toxic"))
    model = toxicity.fit_model(docs, labels.union(spark.createDataFrame([(5, None)], "doc_id bigint, toxic int")))
    scores = model.score(pa.array([prose(9000, 30) + insult * 2, prose(9001, 30), None]))
    assert scores[0] >= 0.7 and (scores[1:] < 0.2).all()
    alone = toxicity.fit_model(docs.limit(0), labels.limit(0)).score(pa.array([insult, "fine"]))
    assert alone[0] > alone[1]


def test_long_texts_teach_a_language_by_a_part(spark, monkeypatch):
    monkeypatch.setattr(language, "EXCERPT_CHARS", 300)
    rows = [(i, prose(i, 500), "xa") for i in range(40)] + [(100 + i, prose(i, 500).replace("a", "ø"), "xb") for i in range(40)]
    network = language.fit_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    best, _ = network.predict(pa.array([prose(900, 50), prose(901, 50).replace("a", "ø")]))
    assert [network.languages[i] for i in best] == ["xa", "xb"]
