"""Word statistics over the ``text_lines`` table and raw text files.

Words are the space-separated tokens of each line (see
``tallyframe.operators.tokens``); case, punctuation and accents are kept.
Lengths count UTF-16 code units, so a character beyond U+FFFF counts 2.

Counting is one explode and one aggregation: the most frequent word is
combined map-side, so it costs one shuffled row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import path_segment, split_fields, utf16_length
from tallyframe.operators import aggregates, sketches, tokens
from tallyframe.operators.joins import spread_join
from tallyframe.operators.ordering import number_in_order
from tallyframe.session import checkpoint_root
from tallyframe.sources.lines import read_line_table, read_text_lines
from tallyframe.sources.sinks import tab_line

TEXT_TABLE = "text_lines"
TOP_WORDS_K = 100
HEAVY_HITTER_PHI = 0.001
KEYWORDS_K = 10
# A pair of words is a phrase from so many occurrences on, and from this
# log-likelihood ratio on (a chance of one in a thousand).
MIN_PAIR_COUNT = 5
MIN_PAIR_SCORE = 10.83


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEXT_TABLE, *(cols or ("line",)))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.word_counts(tokens.words(_lines(spark, tables_dir)))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word, the empty word included."""
    return _counts(spark, tables_dir)


def word_count_with_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, each row carrying the four job-wide length totals.

    The totals come from the same word counts through a scalar subquery, so
    every occurrence is counted once and no join is needed.
    """
    counts = _counts(spark, tables_dir)
    totals = counts.agg(F.struct(*tokens.length_totals(counts))).scalar()
    return counts.select("word", "word_count", totals.alias("_t")).select(
        "word", "word_count", *[F.col(f"_t.len_{n}").alias(f"len_{n}") for n in range(1, 5)]
    )


def word_length_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences of length one, two, three and four."""
    counts = _counts(spark, tables_dir)
    return counts.agg(*tokens.length_totals(counts))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its file, line number and position."""
    lines = _lines(spark, tables_dir, "file_name", "line_no", "line")
    return tokens.positioned_words(lines, keep=["file_name", "line_no"])


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per UTF-16 length, length 0 included."""
    counts = _counts(spark, tables_dir)
    return counts.groupBy(utf16_length("word").alias("length")).agg(
        F.sum("word_count").cast("bigint").alias("occurrences")
    )


def word_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word with its UTF-16 length and bucket One..Four (or null)."""
    distinct_words = tokens.words(_lines(spark, tables_dir)).distinct()
    length = utf16_length("word")
    return distinct_words.select("word", length.alias("length"), tokens.length_bucket(length).alias("bucket"))


def word_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct words occur exactly n times."""
    return aggregates.count_of_counts(_counts(spark, tables_dir), "word_count", "word_count", "words")


def top_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The ``k`` most frequent words with rank (ties by the word's UTF-8 bytes)."""
    best = aggregates.top_k(_counts(spark, tables_dir), k, [F.desc("word_count"), F.asc("word")])
    return best.select("rank", "word", "word_count")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per delivered text file."""
    lines = _lines(spark, tables_dir, "file_name", "line")
    return tokens.word_counts(tokens.words(lines, keep=["file_name"]), ["file_name"])


def word_count_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per export day (from the file path), to follow how the vocabulary drifts."""
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    lines = _lines(spark, tables_dir, "file_name", "line").select(day.alias("export_day"), "line")
    return tokens.word_counts(tokens.words(lines, keep=["export_day"]), ["export_day"])


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the number of distinct files it appears in."""
    lines = _lines(spark, tables_dir, "file_name", "line")
    pairs = tokens.words(lines, keep=["file_name"]).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def word_count_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count job's output lines, ``word TAB count``, numbered in file order."""
    counts = _counts(spark, tables_dir)
    lines = counts.select("word", tab_line("word", "word_count").alias("line"))
    return number_in_order(lines, [F.asc("word")]).select("position", "line")


def text_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, empty and space-only lines, tokens and distinct words.

    One pass: each line becomes its tokens (or one empty row when it has
    none) carrying the line's flags; line totals count each line's first row.
    The distinct-word count groups by word first, combining map-side.
    """
    line = F.col("line")
    flagged = _lines(spark, tables_dir).select(
        (line == F.lit("")).alias("_empty"),
        ((line != F.lit("")) & (F.rtrim(line, F.lit(" ")) == F.lit(""))).alias("_blank"),
        F.posexplode_outer(split_fields("line", tokens.WORD_SEP)).alias("_pos", "word"),
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == F.lit(0))
    return flagged.agg(
        F.count_if(first).alias("input_rows"),
        F.count_if(first & F.col("_empty")).alias("empty_lines"),
        F.count_if(first & F.col("_blank")).alias("blank_lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


def _distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once, however often its file was loaded."""
    return _lines(spark, tables_dir, "file_name", "line_no", "line").distinct()


def file_keywords(spark: SparkSession, tables_dir: str, k: int = KEYWORDS_K) -> DataFrame:
    """The ``k`` words that best set each text file apart from the others (TF-IDF).

    A word scores its occurrences in the file times ``ln(files / files with
    the word)``, so words found everywhere never appear. Each task first keeps
    the best ``k`` of the files it holds, and only those meet for the ranking.
    """
    counts = tokens.word_counts(tokens.words(_distinct_lines(spark, tables_dir), keep=["file_name"]), ["file_name"])
    files_with = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    files = _lines(spark, tables_dir, "file_name").agg(F.count_distinct("file_name")).scalar()
    scored = counts.join(files_with, "word").select(
        "file_name", "word", F.round(F.col("word_count") * F.ln(files / F.col("files")), 6).alias("score"))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "score")


def word_collocations(spark: SparkSession, tables_dir: str, min_count: int = MIN_PAIR_COUNT,
                      min_score: float = MIN_PAIR_SCORE) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains, with the log-likelihood ratio.

    Pairs are counted once and saved; how often their words begin and end a
    pair comes from those counts. The pairs of a very common word are dealt
    over several tasks when they are joined with its totals.
    """
    checkpoint_root(spark)
    pairs = tokens.neighbours(_distinct_lines(spark, tables_dir)).groupBy("first_word", "second_word").agg(
        F.count(F.lit(1)).alias("pair_count")).checkpoint()
    every = pairs.agg(F.sum("pair_count").cast("double")).scalar()
    joined = pairs.where(F.col("pair_count") >= min_count)
    for word, total in (("first_word", "a"), ("second_word", "b")):
        totals = pairs.groupBy(word).agg(F.sum("pair_count").cast("double").alias(total))
        joined = spread_join(joined, totals, word)
    k, a, b, n = F.col("pair_count"), F.col("a"), F.col("b"), F.col("n")
    cells = [(k, a * b / n), (a - k, a * (n - b) / n), (b - k, (n - a) * b / n), (n - a - b + k, (n - a) * (n - b) / n)]
    score = 2 * sum((F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    scored = joined.withColumn("n", every).where(k > a * b / n).withColumn("score", score)
    return scored.where(F.col("score") >= min_score).select("first_word", "second_word", "pair_count", "score")


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = HEAVY_HITTER_PHI) -> DataFrame:
    """Words making up at least ``phi`` of all occurrences, with their counts."""
    return sketches.heavy_hitters(tokens.words(_lines(spark, tables_dir)), "word", phi)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog sketch)."""
    return sketches.approx_distinct(tokens.words(_lines(spark, tables_dir)), "word", "words_estimate")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Count words of raw text files into ``word TAB count`` text, ascending by word.

    Returns the length counters ``len_1``..``len_4``. They are observed on the
    sorted counts, above the sort's sampling pass, so each occurrence is
    counted once.
    """
    counts = tokens.word_counts(tokens.words(read_text_lines(spark, input_path)))
    observed = Observation("word_count")
    ordered = counts.orderBy("word").observe(observed, *tokens.length_totals(counts))
    ordered.select(tab_line("word", "word_count").alias("value")).write.mode("errorifexists").text(output_path)
    return {k: int(v) for k, v in observed.get.items()}


TOKENS_CTE = """
WITH tl AS (
  SELECT file_name, line_no, line,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
), tokens AS (SELECT file_name, line_no, unnest(toks) AS word FROM tl),
counts AS (SELECT word, count(*) AS word_count FROM tokens GROUP BY word),
lengths AS (
  SELECT word, word_count,
    CAST(length(regexp_replace(word, '[\\x{10000}-\\x{10FFFF}]', 'xx', 'g')) AS INTEGER) AS n
  FROM counts
)
"""

WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, word_count FROM counts"

WORD_COUNT_WITH_COUNTERS_SQL = TOKENS_CTE + """
SELECT word, word_count,
  (SELECT coalesce(sum(word_count) FILTER (n = 1), 0) FROM lengths) AS len_1,
  (SELECT coalesce(sum(word_count) FILTER (n = 2), 0) FROM lengths) AS len_2,
  (SELECT coalesce(sum(word_count) FILTER (n = 3), 0) FROM lengths) AS len_3,
  (SELECT coalesce(sum(word_count) FILTER (n = 4), 0) FROM lengths) AS len_4
FROM counts"""

WORD_LENGTH_COUNTERS_SQL = TOKENS_CTE + """
SELECT coalesce(sum(word_count) FILTER (n = 1), 0) AS len_1, coalesce(sum(word_count) FILTER (n = 2), 0) AS len_2,
       coalesce(sum(word_count) FILTER (n = 3), 0) AS len_3, coalesce(sum(word_count) FILTER (n = 4), 0) AS len_4
FROM lengths"""

TOKENIZE_SQL = """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS position, toks[pos] AS word FROM (
  SELECT file_name, line_no, toks, unnest(range(1, len(toks) + 1)) AS pos FROM (
    SELECT file_name, line_no,
      CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines))"""

TOKEN_LENGTH_HISTOGRAM_SQL = TOKENS_CTE + "SELECT n AS length, sum(word_count) AS occurrences FROM lengths GROUP BY n"

WORD_LENGTH_BUCKETS_SQL = TOKENS_CTE + """
SELECT word, n AS length,
  CASE n WHEN 1 THEN 'One' WHEN 2 THEN 'Two' WHEN 3 THEN 'Three' WHEN 4 THEN 'Four' END AS bucket
FROM lengths"""

WORD_FREQUENCY_HISTOGRAM_SQL = TOKENS_CTE + """
SELECT word_count, count(*) AS words FROM counts GROUP BY word_count"""

TOP_WORDS_SQL = TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM counts ORDER BY word_count DESC, word LIMIT 100"""

WORD_COUNT_BY_FILE_SQL = TOKENS_CTE + """
SELECT file_name, word, count(*) AS word_count FROM tokens GROUP BY file_name, word"""

WORD_COUNT_BY_EXPORT_DAY_SQL = TOKENS_CTE + """
SELECT TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS export_day, word, count(*) AS word_count
FROM tokens GROUP BY 1, 2"""

WORD_DOCUMENT_FREQUENCY_SQL = TOKENS_CTE + """
SELECT word, count(DISTINCT file_name) AS files FROM tokens GROUP BY word"""

WORD_COUNT_TSV_SQL = TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY word) AS position, word || chr(9) || CAST(word_count AS VARCHAR) AS line
FROM counts"""

TEXT_RECORD_AUDIT_SQL = TOKENS_CTE + """
SELECT count(*) AS input_rows, count(*) FILTER (line = '') AS empty_lines,
       count(*) FILTER (line <> '' AND rtrim(line, ' ') = '') AS blank_lines,
       sum(len(toks)) AS tokens, (SELECT count(*) FROM counts) AS distinct_words
FROM tl"""

DISTINCT_TOKENS_CTE = TOKENS_CTE.replace("FROM text_lines\n", "FROM (SELECT DISTINCT file_name, line_no, line FROM text_lines)\n")

FILE_KEYWORDS_SQL = DISTINCT_TOKENS_CTE + """
, per_file AS (SELECT file_name, word, count(*) AS n FROM tokens GROUP BY file_name, word),
scored AS (
  SELECT file_name, word, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines)
                                       / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM per_file)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

WORD_COLLOCATIONS_SQL = DISTINCT_TOKENS_CTE + """
, placed AS (SELECT toks, unnest(range(1, len(toks))) AS i FROM tl),
pairs AS (SELECT toks[i] AS first_word, toks[i + 1] AS second_word, count(*) AS k FROM placed GROUP BY 1, 2),
totals AS (
  SELECT *, CAST(sum(k) OVER (PARTITION BY first_word) AS DOUBLE) AS a, CAST(sum(k) OVER () AS DOUBLE) AS n,
         CAST(sum(k) OVER (PARTITION BY second_word) AS DOUBLE) AS b
  FROM pairs),
scored AS (
  SELECT *, 2 * (k * ln(k / (a * b / n))
    + CASE WHEN a > k THEN (a - k) * ln((a - k) / (a * (n - b) / n)) ELSE 0 END
    + CASE WHEN b > k THEN (b - k) * ln((b - k) / ((n - a) * b / n)) ELSE 0 END
    + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) / ((n - a) * (n - b) / n)) ELSE 0 END) AS score
  FROM totals WHERE k >= 5 AND k > a * b / n)
SELECT first_word, second_word, k AS pair_count, score FROM scored WHERE score >= 10.83"""
