"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (card numbers must pass the Luhn test, parts of
an IP address are at most 255, and so on) find the certain spans, which
always count. Beside them, wide patterns propose everything that looks like
an address or a longer number. Numbers that stand side by side are proposed in
every combination of neighbouring groups of digits, so that each is judged on
its own as well. Boosted trees judge a proposal by its format, its check digit
and what stands before it, and a calibrated probability decides.

The trees learn from the corpus itself, but only where there is evidence: a
certain span, or a number or address that words before it announce, is a
positive example; one that fails the check of its own format, or is part of
a longer code, is a negative one. Proposals without evidence teach nothing,
so formats that no strict pattern covers aren't held against themselves. A
few examples of what holds in any corpus are always added.

All work on texts is done by DataFrame functions. The trees are fitted on the
number of proposals with each combination of features, a table that the
features bound, not the corpus.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boosting import boost, calibrate
from tallyframe.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")

# Repetitions that can't give anything back are possessive, and no match starts
# inside a run that was already tried, so the time stays linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "address": r"""(?<![^\s@,;<>"'|()])[^\s@,;<>"'|()]++@[^\s@,;<>"'|()]*[\p{L}\p{N}]""",
    "number": r"[+(]?[0-9](?:[\x20().:/-]{0,3}[0-9])++",
}
# Where a group of digits begins inside a longer number, with the signs that belong to it.
_GROUP = r"(?<=[^0-9+(])(?=[+(]{0,2}[0-9])|(?<=[0-9])(?=[+(]{1,2}[0-9])"
# No card number has more digits than the upper limit, and no phone number.
LEAST_DIGITS, MOST_DIGITS = 7, 19
# How card numbers are written: in one block, or in groups with one sign between them.
_CARD_GROUPS = r"^(?:[0-9]{12,19}|[0-9]{4}([\x20-])(?:[0-9]{4}\1){2,3}[0-9]{1,4}|[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{4,5})$"
# An address as it is written in any script, and an IP address whatever its parts.
_WHOLE_ADDRESS = r"^[\p{L}\p{M}\p{N}._%+-]+@(?:[\p{L}\p{M}\p{N}-]+\.)+[\p{L}\p{M}]{2,}$"
_IP_GROUPS = r"^[0-9]+(?:\.[0-9]+){3}$"
MOST_PHONE_DIGITS = 15
# Words that announce an address or a phone number, in the 20 characters before it.
ANNOUNCED = {
    "address": r"(?i)mail|correo|courriel",
    "number": r"(?i)(?<!\p{L})(?:t[eé]l(?:[eé](?:ph|f)on\p{L}*)?|phone|fon|call|fax|mobile?|mobil\p{L}*nummer|m[oó]vil|portable|cell|handy\p{L}*|rufnummer|whatsapp)(?!\p{L})",
}
BEFORE_CHARS = 20

# Proposals are added from this share of personal data among their like.
ADDED_FROM = 0.9

_FOUND = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
_SPANS = "array<struct<start:int,kind:int,end:int>>"
# The features of a proposal and the number of values each can take.
_FEATURES = {"number": 2, "digits": 21, "dots": 4, "gaps": 4, "brackets": 2, "plus": 2, "other_signs": 2, "announced": 2, "inside": 2, "checked": 2}
# How much each example of what holds in any corpus counts, and at most all of one shape in this corpus.
_KNOWN_WEIGHT, _MOST_WEIGHT = 5, 100


def matches(text: str, pattern: str) -> Column:
    """All matches from left to right: start, end (in characters), the match, and what stands before and after it."""
    between = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(
        F.slice(between, 1, F.size(hits)).alias("gap"), hits.alias("hit"), F.slice(between, 2, F.size(hits)).alias("next")
    )

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(F.concat(state["last"], pair["gap"]), F.lit(BEFORE_CHARS))
        found = F.struct(
            start.alias("start"), end.alias("end"), pair["hit"].alias("hit"), before.alias("before"), F.left(pair["next"], F.lit(1)).alias("after")
        )
        last = F.right(F.concat(before, pair["hit"]), F.lit(BEFORE_CHARS))
        return F.struct(end.alias("at"), last.alias("last"), F.concat(state["found"], F.array(found)).cast(_FOUND).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(pairs, nothing, add, lambda state: state["found"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, r"[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum up to a multiple of ten."""
    size = F.length(digits)

    def worth(place: Column) -> Column:
        digit = F.ascii(F.substring(digits, place, F.lit(1))) - 48
        double = digit * 2
        return F.when((size - place) % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(hit, r"\."),
            lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return F.when(F.length(_digits(hit)).between(12, 19), passes_luhn(_digits(hit))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _parts(found: Column) -> Column:
    """All runs of neighbouring digit groups of a number that have a fitting number of digits.

    What announces the number announces each of them.
    """
    groups = F.split(found["hit"], _GROUP, -1)
    starts = F.aggregate(
        groups, F.array(found["start"]), lambda done, group: F.concat(done, F.array(F.element_at(done, -1) + F.length(group)))
    )
    whole = F.struct(groups.alias("groups"), starts.alias("starts"), found["before"].alias("before"), found["after"].alias("after"))

    def run(number: Column, first: Column, last: Column) -> Column:
        hit = F.regexp_replace(F.array_join(F.slice(number["groups"], first, last - first + 1), ""), r"[^0-9]+$", "")
        start = F.element_at(number["starts"], first)
        return F.struct(
            start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("hit"),
            F.when(first == 1, number["before"]).otherwise(F.concat(number["before"], F.lit(" "))).alias("before"),
            F.when(last == F.size(number["groups"]), number["after"]).otherwise("").alias("after"),
        )

    def runs(number: Column) -> Column:
        count = F.size(number["groups"])
        return F.flatten(F.transform(F.sequence(F.lit(1), count), lambda first: F.transform(
            F.sequence(first, F.least(count, first + MOST_DIGITS - 1)), lambda last: run(number, first, last)
        )))

    # The array of one number lets its groups be computed once.
    return F.filter(
        F.flatten(F.transform(F.array(whole), runs)), lambda x: F.length(_digits(x["hit"])).between(LEAST_DIGITS, MOST_DIGITS)
    )


def _announced(source: str, found: Column) -> Column:
    return F.regexp_like(found["before"], F.lit(ANNOUNCED[source]))


def _inside(found: Column) -> Column:
    """Whether letters or digits adjoin, as in a longer code."""
    return F.regexp_like(found["before"], F.lit(r"[\p{L}\p{N}_]$")) | F.regexp_like(found["after"], F.lit(r"^[\p{L}\p{N}_]"))


def _checked(source: str, hit: Column) -> Column:
    """Whether a proposal passes the check of its format; null for formats without one."""
    if source == "address":
        return F.regexp_like(hit, F.lit(_WHOLE_ADDRESS))
    return F.when(F.regexp_like(hit, F.lit(_IP_GROUPS)), _valid("ip", hit)).when(
        F.regexp_like(hit, F.lit(_CARD_GROUPS)), passes_luhn(_digits(hit))
    )


def _features(source: str, found: Column) -> list[Column]:
    hit = found["hit"]

    def count(signs: str) -> Column:
        return F.regexp_count(hit, F.lit(signs))

    values = {
        "number": F.lit(int(source == "number")),
        "digits": F.length(_digits(hit)),
        "dots": count(r"\."),
        "gaps": count(r"[\x20-]+"),
        "brackets": F.instr(hit, "(").cast("boolean").cast("int"),
        "plus": F.instr(hit, "+").cast("boolean").cast("int"),
        "other_signs": F.regexp_like(hit, F.lit(r"[^\p{L}\p{M}0-9\x20().@_%+-]")).cast("int"),
        "announced": _announced(source, found).cast("int"),
        "inside": _inside(found).cast("int"),
        "checked": F.coalesce(_checked(source, hit), F.lit(False)).cast("int"),
    }
    return [F.least(values[name], F.lit(most - 1)) for name, most in _FEATURES.items()]


def _evidence(source: str, found: Column, certain: Column) -> Column:
    """1 for a proposal that is personal data by evidence, 0 for one that isn't, null if nothing tells."""
    if source == "address":
        return F.when(certain | (_announced(source, found) & _checked(source, found["hit"])), 1)
    digits = F.length(_digits(found["hit"]))
    plus = F.instr(found["hit"], "+") > 0
    return (
        F.when(certain, 1).when(_inside(found), 0).when(plus & ~digits.between(9, MOST_PHONE_DIGITS), 0)
        .when(_announced(source, found) & (digits <= MOST_PHONE_DIGITS), 1).when(~_checked(source, found["hit"]), 0)
    )


def _likely_kind(source: str, found: Column) -> Column:
    if source == "address":
        return F.lit(KINDS.index("email"))
    hit = found["hit"]
    return (
        F.when((F.instr(hit, "+") > 0) | ~F.coalesce(_checked(source, hit), F.lit(False)), KINDS.index("phone"))
        .when(F.regexp_like(hit, F.lit(_IP_GROUPS)), KINDS.index("ip")).otherwise(KINDS.index("card"))
    )


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (certain) and ``proposals`` (each with its shape and whether it is a certain one).

    Proposals that overlap a certain span without being one are left out.

    Spans count characters from 0, with an exclusive end. Null texts have none.
    """
    has = {"email": F.contains(text, F.lit("@")), "number": F.regexp_like(text, F.lit(r"[0-9][^A-Za-z]{0,3}[0-9]|\+[0-9]"))}
    none = F.array().cast(_FOUND)
    for name, pattern in {**PATTERNS, **PROPOSALS}.items():
        worth_it = has["email"] if name in ("email", "address") else has["number"]
        docs = docs.withColumn(f"_{name}", F.when(worth_it, matches(text, pattern)).otherwise(none))

    def certain(number: int, kind: str) -> Column:
        return F.transform(
            F.filter(f"_{kind}", lambda x: _valid(kind, x["hit"])),
            lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")),
        ).cast(_SPANS)

    docs = docs.withColumn("base_spans", F.array_sort(F.concat(*(certain(i, kind) for i, kind in enumerate(KINDS)))))

    def shape(source: str, found: Column) -> Column:
        code = F.lit(0)
        for value, most in zip(_features(source, found), _FEATURES.values(), strict=True):
            code = code * most + value
        certain = F.exists("base_spans", lambda x: (x["start"] == found["start"]) & (x["end"] == found["end"]))
        return F.struct(
            found["start"].alias("start"), _likely_kind(source, found).alias("kind"), found["end"].alias("end"),
            code.alias("shape"), certain.alias("certain"), _evidence(source, found, certain).alias("personal"),
        )

    def crosses(found: Column) -> Column:
        """Whether a certain span overlaps, other than in full."""
        return F.exists("base_spans", lambda x: (x["start"] < found["end"]) & (found["start"] < x["end"])) & ~F.exists(
            "base_spans", lambda x: (x["start"] == found["start"]) & (x["end"] == found["end"])
        )

    def proposed(source: str) -> Column:
        found = F.col(f"_{source}")
        if source == "number":
            long = F.filter(found, lambda x: F.length(_digits(x["hit"])) >= LEAST_DIGITS)
            found = F.flatten(F.transform(long, _parts))
        return F.transform(F.filter(found, lambda x: ~crosses(x)), lambda x: shape(source, x))

    return docs.withColumn("proposals", F.concat(*map(proposed, PROPOSALS))).drop(*(f"_{name}" for name in (*PATTERNS, *PROPOSALS)))


def _known_examples() -> tuple[np.ndarray, np.ndarray]:
    """Features of proposals as any corpus may hold them, and whether each is personal data.

    Addresses and numbers that pass the check of their format are, and so are numbers of a
    phone's length with a country code or an announcement. Parts of longer codes aren't.
    """
    rows, personal = [], []
    for checked, inside, announced in product((0, 1), repeat=3):
        rows.append({"announced": announced, "inside": inside, "checked": checked})
        personal.append(checked)
        for digits, gaps, brackets, plus in product(range(LEAST_DIGITS, MOST_DIGITS + 1), range(4), (0, 1), (0, 1)):
            if checked and (digits < 12 or brackets or plus):
                continue
            phone = (plus and 9 <= digits <= MOST_PHONE_DIGITS) or (announced and not plus and digits <= MOST_PHONE_DIGITS)
            rows.append({
                "number": 1, "digits": digits, "gaps": gaps, "brackets": brackets, "plus": plus,
                "announced": announced, "inside": inside, "checked": checked,
            })
            personal.append(int((checked or phone) and not inside))
    return np.array([[row.get(name, 0) for name in _FEATURES] for row in rows]), np.array(personal, dtype=float)


def learn_shapes(found: DataFrame) -> list[int]:
    """The shapes whose proposals are personal data with a calibrated probability of ``ADDED_FROM``.

    Few examples of a shape are smoothed, and very many count no more than enough of them,
    so a text is judged much the same in a small table and in a large one.
    """
    rows = (
        found.select(F.explode("proposals").alias("p")).groupBy("p.shape")
        .agg(F.count("p.personal").alias("told"), F.sum("p.personal").alias("personal")).collect()
    )
    if not rows:
        return []
    shapes, told = (np.array([row[name] for row in rows]) for name in ("shape", "told"))
    share = (np.array([row["personal"] or 0 for row in rows]) + 0.5) / (told + 1)
    left, features = shapes.copy(), []
    for most in reversed(_FEATURES.values()):
        left, value = np.divmod(left, most)
        features.append(value)
    features = np.stack(features[::-1], axis=1)
    known, personal = _known_examples()
    examples = np.concatenate((features[told > 0], known))
    share = np.concatenate((share[told > 0], personal))
    weight = np.concatenate((np.minimum(told[told > 0], _MOST_WEIGHT), np.full(len(known), _KNOWN_WEIGHT))).astype(float)
    trees = boost(examples, share, weight)
    sure = calibrate(trees.score(examples), share, weight)(trees.score(features)) >= ADDED_FROM
    return [int(shape) for shape in shapes[sure]]


def all_spans(shapes: list[int]) -> Column:
    """Certain spans and the proposals of the given shapes beside them, by start and kind.

    Of proposals that overlap, the one that begins first counts, and of those the longest.
    """
    if not shapes:
        return F.col("base_spans")
    fitting = F.filter("proposals", lambda x: ~x["certain"] & x["shape"].isin(shapes))
    ordered = F.array_sort(F.transform(fitting, lambda x: F.struct(x["start"], -x["end"], x["kind"])))

    def add(done: Column, x: Column) -> Column:
        free = F.coalesce(F.try_element_at(done, F.lit(-1))["end"] <= x["start"], F.lit(True))
        span = F.struct(x["start"].alias("start"), x["kind"].alias("kind"), (-x["end"]).alias("end"))
        return F.when(free, F.concat(done, F.array(span)).cast(_SPANS)).otherwise(done)

    ordered = ordered.cast(_SPANS.replace("kind:int,end:int", "end:int,kind:int"))
    return F.array_sort(F.concat("base_spans", F.aggregate(ordered, F.array().cast(_SPANS), add)))


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def redacted(text: str, spans: str) -> Column:
    """The text with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each span; overlapping ones count as one."""

    def merge(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], span["end"]).alias("end"))
        earlier = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        joined = F.concat(earlier, F.array(longer)).cast(_SPANS)
        return F.when(F.coalesce(span["start"] < last["end"], F.lit(False)), joined).otherwise(F.concat(done, F.array(span)).cast(_SPANS))

    apart = F.aggregate(spans, F.array().cast(_SPANS), merge)
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    starts = F.concat(F.array(F.lit(0)), F.transform(apart, lambda x: x["end"]))

    def piece(span: Column, i: Column) -> Column:
        begin = F.element_at(starts, i + 1)
        return F.concat(F.substring(text, begin + 1, span["start"] - begin), F.element_at(labels, span["kind"] + 1))

    tail = F.substring(text, F.element_at(starts, -1) + 1, F.length(text))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.concat(F.array_join(F.transform(apart, piece), ""), tail))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by labels; all other columns and texts stay as they are."""
    inner = "_text"
    shapes = learn_shapes(find(docs.select("text")))
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias(inner))
    spanned = find(packed, inner).withColumn("_spans", all_spans(shapes))
    return spanned.withColumn("_clean", redacted(inner, "_spans")).select(
        *(F.col("_clean").alias(name) if name == "text" else F.col(f"_row.`{name}`") for name in docs.columns)
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in all documents: numbers and digest of the certain spans, and all spans."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find(docs).drop("text").checkpoint()

    def number_of(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, KINDS), F.sha2(spans_text("base_spans"), 256).alias("base_sha256"),
        spans_text(all_spans(learn_shapes(found))).alias("spans"),
    )
