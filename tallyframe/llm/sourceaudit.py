"""How the sources of each language differ in the words they use.

Every source of a language, and the language as a whole, gives each common
term a smoothed share of its words. Two of them differ by the sum of the
differences of these shares, and the terms that a source uses most beyond the
language's habit describe it.

Corpora hold many copies of the same text. So equal texts of a language are
first brought together, with the number of copies in each source, and are cut
into terms once; their counts are then added as often as there are copies.

Most terms are missing from most sources, and all terms that a source lacks
have the same share there. Pairs of sources are therefore compared on the
terms that one of them uses, and the rest is a product.

All arithmetic is on integers, shares in billionths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.digests import text_parts
from tallyframe.llm.textarrays import slices
from tallyframe.session import checkpoint_root

MIN_DOCUMENTS = 30
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 50
# Shares (sources times terms) compared in one task.
BLOCK_CELLS = 2_000_000

COUNTS_SCHEMA = "lang string, source string, term string, n bigint, documents bigint"

# What ends a term: every ASCII byte but letters.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[:128] = True
_BREAKS[65:91] = _BREAKS[97:123] = False


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (source and number of rows), one row per text of a language.

    Nulls are empty strings. Copies are counted before they are moved, so a
    text with very many is no burden; a row of the result lists each source once.
    """
    rows = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text"))).withColumn(
        "key", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "key", "source").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "key").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"))
    return rows.groupBy("lang", "key").agg(F.any_value("text").alias("text")).join(copies, ["lang", "key"])


def _terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For portions of a text column: its terms; then, for each text and term in it, the number of the
    text and of the term, the count, and whether the text had the term in no earlier portion."""
    long_row, known = -1, set()
    for portion, rows in text_parts(texts):
        for part in slices(portion, 4 << 20):
            part = part.lowered()
            starts, ends, row_terms = part.spans(_BREAKS)
            if not len(starts):
                continue
            row = np.repeat(rows[part.first_row: part.first_row + part.rows], np.diff(row_terms))
            bounds = np.ravel(np.column_stack((starts, ends)))
            spans = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(part.data)])
            coded = spans.take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode()
            terms = coded.dictionary
            pairs, count = np.unique(row * len(terms) + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
            text, term = np.divmod(pairs, len(terms))
            new = np.ones(len(pairs), dtype=np.int64)
            if len(rows) == 1:  # perhaps one part of several of a long text
                if rows[0] != long_row:
                    long_row, known = rows[0], set()
                here = terms.to_pylist()
                new[:] = [here[i] not in known for i in term]
                known.update(here)
            yield terms, text, term, count, new


def count_terms(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of each term per language and source, copies included.

    Takes the result of ``distinct_texts``. The rows are sums over some texts
    each and have to be added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, copies = batch.column(0).dictionary_encode(), batch.column(2)
            first = copies.offsets.to_numpy().astype(np.int64)
            first = first - first[0]
            sources, weight = copies.flatten().field(0).dictionary_encode(), copies.flatten().field(1).to_numpy()
            # A group is a language and source.
            group = np.repeat(langs.indices.to_numpy(), np.diff(first)).astype(np.int64) * len(sources.dictionary)
            group += sources.indices.to_numpy()
            for terms, text, term, count, new in _terms(batch.column(1)):
                held = np.diff(first)[text]
                until = np.cumsum(held)
                at = np.arange(until[-1]) + np.repeat(first[text] - until + held, held)
                key = group[at] * len(terms) + np.repeat(term, held)
                order = np.argsort(key, kind="stable")
                key = key[order]
                cells = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
                sums = [np.add.reduceat((weight[at] * np.repeat(x, held))[order], cells) for x in (count, new)]
                of_group, term = np.divmod(key[cells], len(terms))
                lang, source = np.divmod(of_group, len(sources.dictionary))
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                    terms.take(pa.array(term)).cast(pa.binary()).cast(pa.string()), *map(pa.array, sums),
                ], ["lang", "source", "term", "n", "documents"])

    return texts.select("lang", "text", "copies").mapInArrow(run, COUNTS_SCHEMA)


def common_terms(counted: DataFrame) -> DataFrame:
    """Of each language the terms in at least ``MIN_DOCUMENTS`` documents: ``n`` per source, ``lang_n`` in all."""
    cells = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    return cells.withColumns({
        "lang_n": F.sum("n").over(of_term), "documents": F.sum("documents").over(of_term),
    }).where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(27, 0)) * {SHARE_UNIT}) div ({total} + {SMOOTHING} * {terms})")


def group_totals(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` that occur: words ``total``, and of the language ``lang_total``, ``terms``, ``sources``."""
    groups = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    of_lang = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(
        cells.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
            F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms")), "lang", "left")
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    return groups.join(of_lang, "lang").join(sums, ["lang", "source"], "left").fillna(0, ["total", "lang_total", "terms"])


def compare_block(sources: pa.Table, cells: pa.Table) -> pa.Table:
    """Sums of differences between all sources over the terms of one block.

    ``sources`` has ``source`` and ``absent``, its share of a term it lacks;
    ``cells`` has ``source``, ``term`` and ``share`` where there is one. With
    ``a`` and ``b`` lacking all terms, they differ by the product of the terms
    and the difference of ``absent``; each term present corrects that.
    """
    names = sources.column("source").combine_chunks()
    absent = sources.column("absent").to_numpy()
    terms = cells.column("term").combine_chunks().dictionary_encode()
    place = dict(zip(names.to_pylist(), range(len(names)), strict=True))
    row = np.array([place[name] for name in cells.column("source").to_pylist()], dtype=np.int64)
    column = terms.indices.to_numpy(zero_copy_only=False)
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[row, column] = cells.column("share").to_numpy()
    apart = np.abs(absent[:, None] - absent)
    total = apart * len(terms.dictionary)
    order = np.argsort(row, kind="stable")
    for one, used in enumerate(np.split(column[order], np.searchsorted(row[order], np.arange(1, len(names))))):
        own, others = shares[one, used], shares[:, used]
        total[one] += (np.abs(own - others) - np.abs(absent[one] - others)).sum(axis=1)
        total[:, one] += np.abs(absent[:, None] - own).sum(axis=1) - apart[one] * len(used)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]})


def source_pairs(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """``value`` for every two sources of a language: the sum of the differences of all terms' shares.

    The terms of a language are dealt into blocks that hold at most about
    ``BLOCK_CELLS`` shares; a block is compared in one task.
    """
    blocks = F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / BLOCK_CELLS)
    sized = totals.withColumns({"blocks": blocks, "absent": F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0)})
    everywhere = sized.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = cells.join(sized, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", share("n", "total", "terms").alias("share"))

    def run(key: tuple, sources: pa.Table, present: pa.Table) -> pa.Table:
        found = compare_block(sources, present)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    sums = everywhere.select("lang", "block", "source", "absent").groupBy("lang", "block").cogroup(
        dealt.groupBy("lang", "block")).applyInArrow(run, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def favourite_terms(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Terms whose share in a source exceeds that in its language, with the difference as ``value``."""
    return cells.join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).alias("value"),
    ).where("value > 0")


def audit_sources(docs: DataFrame) -> DataFrame:
    """For each language and source, how far the others are (part ``pair``) and its favourite terms (part ``term``).

    Ranked by ``value`` from 1 on; pairs in full, the first ``TOP_TERMS``
    terms. Nulls in text, language and source are empty strings, repeated rows
    are documents of their own, and a source without terms still has its pairs.
    """
    checkpoint_root(docs.sparkSession)
    cells = common_terms(count_terms(distinct_texts(docs))).checkpoint()
    totals = group_totals(docs, cells).checkpoint()
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    parts = [
        found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranking).alias("rank"))
        for part, found in (("pair", source_pairs(cells, totals)), ("term", favourite_terms(cells, totals)))
    ]
    return parts[0].union(parts[1].where(F.col("rank") <= TOP_TERMS))


def document_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the ``documents`` table differ, per language."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
