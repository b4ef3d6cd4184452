"""Name-list share: how much of each year's and sex's name share belongs to listed names.

Facts come from ``name_fact_lines`` (``year,"Name",percent,"sex"`` per line);
lookup lists from ``name_lists`` (one name per line, one list per file). A
fact matches when its upper-cased name equals an upper-cased list entry. The
sums are exact (see ``exact_double_sum``), so the result does not depend on
the order rows meet in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import (
    exact_double_sum,
    exact_double_sum_if,
    exact_sum_parts,
    finish_exact_sum,
    java_double_text,
    merge_exact_sum_parts,
    upper_key,
)
from tallyframe.operators import parsing
from tallyframe.operators.joins import broadcast_if_bounded, mark_join
from tallyframe.operators.ordering import number_in_order
from tallyframe.sources.lines import read_line_table, read_text_lines
from tallyframe.sources.lookup import entries_of, list_entries, read_lookup_text
from tallyframe.sources.sinks import tab_line, write_table

FACT_TABLE = "name_fact_lines"
LIST_TABLE = "name_lists"
DEFAULT_LIST = "lists/elders.txt"

def _fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, FACT_TABLE, "file_name", "line_no", "line")


def _list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, LIST_TABLE, "file_name", "line_no", "line")


def share_by(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: matched share, matched rows and total share of tagged facts.

    When ``tagged`` still holds rejected lines (a non-null ``reason``), only
    valid facts count and groups without one are dropped after aggregating.
    Folding validity into the aggregates, instead of filtering first, keeps
    the optimizer from copying the parse into a row filter, so each line is
    split and parsed once.
    """
    valid = F.col("reason").isNull() if "reason" in tagged.columns else F.lit(True)
    matched = F.col("matched") & valid
    return tagged.groupBy(*keys).agg(
        exact_double_sum_if("percent", matched).alias("matched_percent"),
        F.count_if(matched).alias("matched_count"),
        exact_double_sum(F.when(valid, F.col("percent"))).alias("total_percent"),
        F.count_if(valid).alias("_valid_rows"),
    ).where(F.col("_valid_rows") > 0).drop("_valid_rows")


def tag_facts(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Facts with ``matched``: the upper-cased name is one of ``entries.entry``."""
    return mark_join(facts, entries, upper_key("name"), "entry")


def _tagged(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Every fact line, parsed (``reason`` null when valid) and tagged against the list."""
    facts = parsing.with_name_fact(_fact_lines(spark, tables_dir))
    return tag_facts(facts, entries_of(_list_lines(spark, tables_dir), list_name))


def name_list_share(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Per year and sex: share of listed names, their rows, and the total share."""
    return share_by(_tagged(spark, tables_dir, list_name), ["year", "gender"])


def name_list_share_by_year(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Per year only: share of listed names, their rows, and the total share."""
    return share_by(_tagged(spark, tables_dir, list_name), ["year"])


def name_list_share_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-list share of every list at once, per list, year and sex.

    Shares are first added up per year, sex and name, which is all that both
    the totals and the matches need; a name can be on several lists. Every
    list gets a row for every (year, sex), with zeros where nothing matched.
    """
    facts = parsing.with_name_fact(_fact_lines(spark, tables_dir)).withColumn("entry", upper_key("name"))
    valid = F.col("reason").isNull()
    per_name = facts.groupBy("year", "gender", "entry").agg(
        exact_sum_parts(F.when(valid, F.col("percent"))), F.count_if(valid).alias("rows")).where(F.col("rows") > 0)
    entries = list_entries(_list_lines(spark, tables_dir)).withColumnRenamed("file_name", "list_name")
    matched = per_name.join(broadcast_if_bounded(entries), "entry").groupBy("list_name", "year", "gender").agg(
        merge_exact_sum_parts("parts"), F.sum("rows").alias("matched_count"))
    lists = entries.agg(F.collect_set("list_name")).scalar()  # one name per list file
    totals = per_name.groupBy("year", "gender").agg(merge_exact_sum_parts("parts")).select(
        "year", "gender", finish_exact_sum("parts").alias("total_percent"), F.explode(lists).alias("list_name"))
    return totals.join(matched, ["list_name", "year", "gender"], "left").select(
        "list_name", "year", "gender",
        F.coalesce(finish_exact_sum("parts"), F.lit(0.0)).alias("matched_percent"),
        F.coalesce("matched_count", F.lit(0)).cast("bigint").alias("matched_count"),
        "total_percent",
    )


def load_name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of upper-cased entries of each list."""
    return list_entries(_list_lines(spark, tables_dir))


def lookup_mark_join(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Every valid fact exactly once, tagged as on or off the list."""
    tagged = _tagged(spark, tables_dir, list_name).where(F.col("reason").isNull())
    return tagged.select("file_name", "line_no", "year", "name", "percent", "gender", "matched")


def parse_name_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fact table of the valid name fact lines."""
    facts = parsing.name_facts(_fact_lines(spark, tables_dir))
    return facts.select("file_name", "line_no", "year", "name", "percent", "gender")


def run_parse_name_facts(spark: SparkSession, tables_dir: str, facts_path: str, quarantine_path: str) -> None:
    """Write the typed fact table and, separately, the rejected lines with their reason."""
    write_table(parse_name_facts(spark, tables_dir), facts_path)
    write_table(name_fact_rejected_rows(spark, tables_dir), quarantine_path)


def name_fact_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name fact lines the analysis skips, with ``wrong_arity`` or ``bad_number``."""
    parsed = parsing.with_name_fact(_fact_lines(spark, tables_dir))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def name_fact_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted, and rejected by reason."""
    reason = F.col("reason")
    return parsing.with_name_fact(_fact_lines(spark, tables_dir)).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(reason.isNull()).alias("accepted_rows"),
        F.count_if(reason == F.lit(parsing.WRONG_ARITY)).alias("wrong_arity_rows"),
        F.count_if(reason == F.lit(parsing.BAD_NUMBER)).alias("bad_number_rows"),
    )


def unmatched_list_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List entries equal to no valid fact name.

    Facts are probed against the (broadcast) entries where they lie; only the
    entries that were hit, at most as many as there are entries, meet the
    lists again for the anti-join.
    """
    entries = list_entries(_list_lines(spark, tables_dir))
    fact_names = parsing.name_facts(_fact_lines(spark, tables_dir)).select(upper_key("name").alias("entry"))
    hit = fact_names.join(broadcast_if_bounded(entries.select("entry").distinct()), "entry", "left_semi")
    return entries.join(hit.distinct(), "entry", "left_anti").select("file_name", "entry")


def top_name_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and sex, the most popular name: the largest share summed over all facts.

    Names compare upper-cased, so spellings differing only in case are one
    name; ties go to the name that sorts first. Shares are summed per name
    first (combined map-side), then each (year, sex) keeps its best name with
    a ``min_by`` aggregate, so no group is ever sorted as a whole.
    """
    facts = parsing.with_name_fact(_fact_lines(spark, tables_dir))
    valid = F.col("reason").isNull()
    per_name = facts.groupBy("year", "gender", upper_key("name").alias("name")).agg(
        exact_double_sum(F.when(valid, F.col("percent"))).alias("total_percent"),
        F.count_if(valid).alias("_valid_rows"),
    ).where(F.col("_valid_rows") > 0)
    best = per_name.groupBy("year", "gender").agg(
        F.min_by(F.struct("name", "total_percent"), F.struct(-F.col("total_percent"), F.col("name"))).alias("_best")
    )
    return best.select("year", "gender", "_best.name", "_best.total_percent")


def name_share_trend(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Per year and sex, the part of the total share that listed names hold, and its change since the year before.

    The window looks exactly one year back, so a year after a gap has no
    change rather than the one since the last year on record. A total of 0, or
    one that isn't finite, gives no share.
    """
    shares = share_by(_tagged(spark, tables_dir, list_name), ["year", "gender"])
    total = F.col("total_percent")
    usable = (total != 0) & (F.abs(total) < F.lit(float("inf")))
    year_before = Window.partitionBy("gender").orderBy("year").rangeBetween(-1, -1)
    return shares.select(
        "year", "gender", F.when(usable, F.col("matched_percent") / total).alias("listed_share"),
    ).withColumn("change", F.round(F.col("listed_share") - F.first("listed_share").over(year_before), 9))


def _distinct_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid facts with a finite percent, each line once however often it was loaded; names in upper case."""
    facts = parsing.name_facts(_fact_lines(spark, tables_dir).distinct())
    return facts.where(F.abs("percent") < F.lit(float("inf"))).withColumn("name", upper_key("name"))


def name_popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and sex, the first and last year it was given and the year it was most popular.

    The registries' shares of a year are added up first; a tie goes to the
    earlier year. No name's years are ever sorted: the best one is an aggregate.
    """
    yearly = _distinct_facts(spark, tables_dir).groupBy("name", "gender", "year").agg(
        F.round(exact_double_sum("percent"), 9).alias("percent"))
    best = F.max_by(F.struct("year", "percent"), F.struct("percent", -F.col("year")))
    return yearly.groupBy("name", "gender").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), best.alias("_peak"),
    ).select("name", "gender", "first_year", "last_year",
             F.col("_peak.year").alias("peak_year"), F.col("_peak.percent").alias("peak_percent"))


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of rows of ``names`` whose ``name`` differs by one inserted, deleted or replaced character.

    Each name gives the texts it leaves when one character is taken out. Two
    names that leave the same text at the same place differ by a replacement
    there; a name that equals what another leaves lacks one character. So the
    pairs come from joins on equal texts and need no comparison. Names must be
    distinct; a pair comes once, in the order of the names' UTF-8 bytes.
    """
    name, place = F.col("name"), F.col("place")
    row = F.struct(*names.columns)
    cut = names.where(F.length("name") > 0).select(
        row.alias("row"), "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"),
    ).select("row", "place", F.concat(name.substr(F.lit(1), place - 1), name.substr(place + 1, F.length(name))).alias("rest"),
             (name.substr(place, F.lit(1)) == name.substr(place - 1, F.lit(1))).alias("again"))
    one, other = cut.alias("one"), cut.alias("other")
    replaced = one.join(other, ["place", "rest"]).where("one.row.name < other.row.name").select(
        F.col("one.row").alias("a"), F.col("other.row").alias("b"))
    # Taking out any letter of a run of equal ones leaves the same text.
    longer = cut.where(~F.col("again") | (F.col("place") == 1)).select(F.col("row").alias("long"), "rest")
    inserted = longer.join(names.select(row.alias("short"), F.col("name").alias("rest")), "rest").select(
        F.when(F.col("long.name") < F.col("short.name"), F.col("long")).otherwise(F.col("short")).alias("a"),
        F.when(F.col("long.name") < F.col("short.name"), F.col("short")).otherwise(F.col("long")).alias("b"))
    return replaced.union(inserted)


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ by a single letter, with the number of lines that record each."""
    counted = _distinct_facts(spark, tables_dir).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    return one_edit_apart(counted).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        F.col("a.lines").alias("lines_a"), F.col("b.lines").alias("lines_b"))


def share_report_line(share: DataFrame) -> DataFrame:
    """Report lines ``year TAB gender TAB matched TAB count TAB total`` with their sort key."""
    return share.select(
        F.concat(F.col("year").cast("string"), F.lit("\t"), F.col("gender")).alias("_key"),
        tab_line(
            F.col("year").cast("string"), "gender", java_double_text("matched_percent"),
            "matched_count", java_double_text("total_percent"),
        ).alias("line"),
    )


def name_share_report_lines(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """The share job's output lines, numbered by the UTF-8 bytes of ``year TAB gender``."""
    lines = share_report_line(name_list_share(spark, tables_dir, list_name))
    return number_in_order(lines, [F.asc("_key")]).select("position", "line")


def run_name_list_share(spark: SparkSession, facts_path: str, lookup_path: str, output_path: str) -> None:
    """Name-list share of raw fact files against a lookup list file, as report text.

    Fails when the lookup list cannot be read; skips malformed fact lines;
    refuses an existing output folder.
    """
    entries = read_lookup_text(spark, lookup_path)
    facts = parsing.with_name_fact(read_text_lines(spark, facts_path))
    lines = share_report_line(share_by(tag_facts(facts, entries), ["year", "gender"]))
    lines.orderBy("_key").select(F.col("line").alias("value")).write.mode("errorifexists").text(output_path)


FACT_TYPED_CTE = r"""
WITH fl AS (
  SELECT file_name, line_no, line,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM name_fact_lines
), pf AS (
  SELECT *, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p FROM fl WHERE len(f) = 4
), typed AS (
  SELECT file_name, line_no, line,
    CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS INTEGER) AS year,
    replace(f[2], '"', '') AS name,
    CASE WHEN regexp_full_match(p, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
         THEN TRY_CAST(p AS DOUBLE) END AS percent,
    replace(f[4], '"', '') AS gender
  FROM pf
), facts AS (SELECT * FROM typed WHERE year IS NOT NULL AND percent IS NOT NULL),
entries AS (
  SELECT DISTINCT file_name, replace(replace(upper(line), 'ẞ', 'SS'), 'ß', 'SS') AS entry FROM name_lists
), elders AS (SELECT DISTINCT entry FROM entries WHERE file_name = 'lists/elders.txt'),
tagged AS (
  SELECT facts.*, replace(replace(upper(name), 'ẞ', 'SS'), 'ß', 'SS') IN (SELECT entry FROM elders) AS matched FROM facts
)
"""

NAME_LIST_SHARE_SQL = FACT_TYPED_CTE + """
SELECT year, gender, coalesce(sum(percent) FILTER (matched), 0.0) AS matched_percent,
       count(*) FILTER (matched) AS matched_count, sum(percent) AS total_percent
FROM tagged GROUP BY year, gender"""

NAME_LIST_SHARE_BY_YEAR_SQL = FACT_TYPED_CTE + """
SELECT year, coalesce(sum(percent) FILTER (matched), 0.0) AS matched_percent,
       count(*) FILTER (matched) AS matched_count, sum(percent) AS total_percent
FROM tagged GROUP BY year"""

NAME_LIST_SHARE_BY_LIST_SQL = FACT_TYPED_CTE + """
, lists AS (SELECT DISTINCT file_name AS list_name FROM name_lists),
groups AS (SELECT year, gender, sum(percent) AS total_percent FROM facts GROUP BY year, gender),
hits AS (
  SELECT e.file_name AS list_name, f.year, f.gender, sum(f.percent) AS matched_percent, count(*) AS matched_count
  FROM facts f JOIN entries e ON replace(replace(upper(f.name), 'ẞ', 'SS'), 'ß', 'SS') = e.entry
  GROUP BY e.file_name, f.year, f.gender
)
SELECT l.list_name, g.year, g.gender, coalesce(h.matched_percent, 0.0) AS matched_percent,
       coalesce(h.matched_count, 0) AS matched_count, g.total_percent
FROM lists l, groups g
LEFT JOIN hits h ON h.list_name = l.list_name AND h.year = g.year AND h.gender = g.gender"""

LOAD_NAME_LIST_SQL = FACT_TYPED_CTE + "SELECT file_name, entry FROM entries"

LOOKUP_MARK_JOIN_SQL = FACT_TYPED_CTE + """
SELECT file_name, line_no, year, name, percent, gender, matched FROM tagged"""

PARSE_NAME_FACTS_SQL = FACT_TYPED_CTE + """
SELECT file_name, line_no, year, name, percent, gender FROM facts"""

NAME_FACT_REJECTED_ROWS_SQL = FACT_TYPED_CTE + """
SELECT file_name, line_no, line, 'wrong_arity' AS reason FROM fl WHERE len(f) <> 4
UNION ALL
SELECT file_name, line_no, line, 'bad_number' FROM typed WHERE year IS NULL OR percent IS NULL"""

NAME_FACT_AUDIT_SQL = FACT_TYPED_CTE + """
SELECT (SELECT count(*) FROM fl) AS input_rows, (SELECT count(*) FROM facts) AS accepted_rows,
       (SELECT count(*) FROM fl WHERE len(f) <> 4) AS wrong_arity_rows,
       (SELECT count(*) FROM typed WHERE year IS NULL OR percent IS NULL) AS bad_number_rows"""

TOP_NAME_PER_YEAR_SQL = FACT_TYPED_CTE + """
SELECT year, gender, name, total_percent FROM (
  SELECT year, gender, name, total_percent,
         row_number() OVER (PARTITION BY year, gender ORDER BY total_percent DESC, name) AS rn
  FROM (SELECT year, gender, replace(replace(upper(name), 'ẞ', 'SS'), 'ß', 'SS') AS name,
               sum(percent) AS total_percent
        FROM facts GROUP BY 1, 2, 3))
WHERE rn = 1"""

UNMATCHED_LIST_NAMES_SQL = FACT_TYPED_CTE + """
SELECT file_name, entry FROM entries
WHERE entry NOT IN (SELECT replace(replace(upper(name), 'ẞ', 'SS'), 'ß', 'SS') FROM facts)"""

NAME_SHARE_TREND_SQL = FACT_TYPED_CTE + """
, shares AS (
  SELECT year, gender, CASE WHEN sum(percent) <> 0 AND isfinite(sum(percent))
                            THEN coalesce(sum(percent) FILTER (matched), 0.0) / sum(percent) END AS listed_share
  FROM tagged GROUP BY year, gender)
SELECT s.year, s.gender, s.listed_share, round(s.listed_share - b.listed_share, 9) AS change
FROM shares s LEFT JOIN shares b ON b.year = s.year - 1 AND b.gender = s.gender"""

DISTINCT_FACTS_CTE = FACT_TYPED_CTE + """
, named AS (
  SELECT DISTINCT file_name, line_no, year, gender, percent, replace(replace(upper(name), 'ẞ', 'SS'), 'ß', 'SS') AS name
  FROM facts WHERE isfinite(percent))
"""

NAME_POPULARITY_HISTORY_SQL = DISTINCT_FACTS_CTE + """
, yearly AS (SELECT name, gender, year, round(sum(percent), 9) AS percent FROM named GROUP BY name, gender, year)
SELECT name, gender, min(year) AS first_year, max(year) AS last_year,
       arg_max(year, (percent, -year)) AS peak_year, max(percent) AS peak_percent
FROM yearly GROUP BY name, gender"""

NAME_SPELLING_VARIANTS_SQL = DISTINCT_FACTS_CTE + """
, counted AS (SELECT name, count(*) AS lines FROM named GROUP BY name),
-- Names one edit apart share the text that is left when a character is taken out of one or both.
forms AS (
  SELECT name, lines, name AS form FROM counted
  UNION ALL
  SELECT name, lines, name[1:i - 1] || name[i + 1:] FROM (
    SELECT name, lines, unnest(range(1, length(name) + 1)) AS i FROM counted)),
candidates AS (
  SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.lines AS lines_a, b.lines AS lines_b
  FROM forms a JOIN forms b USING (form) WHERE a.name < b.name)
SELECT * FROM candidates
WHERE length(name_a) = length(name_b)
  AND list_sum([CASE WHEN name_a[i] <> name_b[i] THEN 1 ELSE 0 END FOR i IN range(1, length(name_a) + 1)]) = 1
  OR abs(length(name_a) - length(name_b)) = 1
  AND list_contains([name_a[1:i - 1] || name_a[i + 1:] FOR i IN range(1, length(name_a) + 1)]
    || [name_b[1:i - 1] || name_b[i + 1:] FOR i IN range(1, length(name_b) + 1)],
    CASE WHEN length(name_a) < length(name_b) THEN name_a ELSE name_b END)"""
