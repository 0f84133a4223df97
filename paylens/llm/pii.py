"""Personal data in texts: spans of emails, IP addresses, payment cards and phone numbers.

Strict patterns with validity checks give the base spans, which always stay.  Looser
generators propose further, overlapping spans; boosted trees judge them by format and
context, and a threshold calibrated on held-out candidates decides which join the result.
Everything is column expressions: regular expressions find the candidates, the trees are
plain conditions, and a document's spans stay in its row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 16  # characters before a candidate that the trees see

# Runs are possessive and start where a run starts (or the last match ended), so that long
# runs cost linear time; they match the same spans as their plain greedy forms.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_NUMBER = r"(?:\G|(?<![0-9]))[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
LOOSE_EMAIL = r"(?:\G|(?<![^\s]))(?:(?![\[(]at[\])])[^\s@])++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@]++"
LOOSER_FORM = r"[\[(]at[\])]|^\([0-9]+\)"  # at sign written out, area code without a country's

SPAN = "struct<kind:int,start:int,end:int,value:string,before:string>"


def _matches(text: Column, pattern: str, kind: Callable[[Column], Column] | int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of ``pattern`` in ``text``, left to right, offsets in code points, end exclusive."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = (start + F.coalesce(F.length(x["value"]), F.lit(0))).cast("int")
        own = F.lit(kind) if isinstance(kind, int) else kind(x["value"])
        span = F.struct(
            own.cast("int").alias("kind"),
            start.cast("int").alias("start"),
            end.alias("end"),
            x["value"].alias("value"),
            F.substring(x["gap"], -CONTEXT, CONTEXT).alias("before"),
        ).cast(SPAN)
        good = x["value"].isNotNull() if keep is None else x["value"].isNotNull() & keep(x["value"])
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True where the digits pass the Luhn check: from the right, every second one doubled."""
    step = lambda done, c: F.struct(
        (done["sum"] + F.when(done["odd"], c * 2 - F.when(c > 4, 9).otherwise(0)).otherwise(c)).cast("int").alias("sum"),
        (~done["odd"]).alias("odd"),
    )
    each = F.transform(F.split(F.reverse(digits), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    return F.aggregate(each, F.struct(F.lit(0).alias("sum"), F.lit(False).alias("odd")), step, lambda done: done["sum"] % 10 == 0)


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def base_spans(text: Column) -> Column:
    """Strictly matched spans by kind, then start."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(
        F.when(text.contains("@"), _matches(text, EMAIL, 0)).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), _matches(text, IP, 1, _is_ip)).otherwise(none),
        F.when(text.rlike(CARD), _matches(text, CARD, 2, _is_card)).otherwise(none),
        F.when(text.contains("+"), _matches(text, PHONE, 3, _is_phone)).otherwise(none),
    )


def proposed_spans(text: Column) -> Column:
    """Loosely matched candidates, overlapping the base spans and each other."""
    none = F.array().cast(f"array<{SPAN}>")
    number_kind = lambda v: F.when(v.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), 1).when(F.length(_digits(v)) > 15, 2).otherwise(3)
    return F.concat(
        F.when(text.rlike(r"@|[\[(]at[\])]"), _matches(text, LOOSE_EMAIL, 0)).otherwise(none),
        F.when(text.rlike(LOOSE_NUMBER), _matches(text, LOOSE_NUMBER, number_kind)).otherwise(none),
    )


def _loosened(base: Column) -> Column:
    """The emails and phone numbers among ``base`` as people also write them: the at sign
    spelt out, no plus, no country code."""

    def forms(s: Column) -> Column:
        v = s["value"]
        phones = F.array(F.regexp_replace(v, r"^\+", ""), F.regexp_replace(v, r"^\+[0-9]{1,3}(?:[\x20.-]+|(?=\())", ""))
        phones = F.filter(phones, lambda p: ~p.startswith("+") & (F.length(_digits(p)) >= 7))
        emails = F.array(F.replace(v, F.lit("@"), F.lit(" [at] ")), F.replace(v, F.lit("@"), F.lit("(at)")))
        values = F.when(s["kind"] == 3, phones).when(s["kind"] == 0, emails).otherwise(F.array().cast("array<string>"))
        return F.transform(values, lambda value: s.withField("value", value))

    return F.flatten(F.transform(base, forms))


def _count(value: Column, chars: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, f"[{chars}]", ""))


FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda s: F.length(s["value"]),
    "digits": lambda s: _count(s["value"], "0-9"),
    "letters": lambda s: _count(s["value"], "A-Za-z"),
    "dots": lambda s: _count(s["value"], "."),
    "dashes": lambda s: _count(s["value"], "-"),
    "spaces": lambda s: _count(s["value"], " "),
    "brackets": lambda s: _count(s["value"], "()"),
    "plus": lambda s: s["value"].startswith("+").cast("int"),
    "at": lambda s: _count(s["value"], "@"),
    "first_digit": lambda s: F.coalesce(F.regexp_extract(s["value"], "[0-9]", 0).try_cast("int"), F.lit(-1)),
    "after_space": lambda s: s["before"].rlike(r"\s$").cast("int"),
    "after_letters": lambda s: _count(s["before"], "A-Za-z"),
    "after_sign": lambda s: s["before"].rlike(r"[=:#$\"'/]\s?$").cast("int"),
    "after_cue": lambda s: s["before"].rlike(r"(?i)(mail|phone|tel|call|fax|card|visa|ip|host|contact)\W*$").cast("int"),
}


@dataclass
class SpanJudge:
    """Boosted trees as nested ``(feature, cut, low, high)`` tuples with leaf values, their
    weights, and the margin from which a candidate is taken."""

    trees: list
    weights: list[float]
    threshold: float

    def margin(self, span: Column) -> Column:
        make = list(FEATURES.values())

        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, cut, low, high = node
            return F.when(make[feature](span) <= cut, walk(low)).otherwise(walk(high))

        return sum((walk(t) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))


def _parse(lines: list[str]):
    """One tree from its printed form, two lines of conditions around every split."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:"))
    feature, cut = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _parse(lines)
    lines.pop(0)
    return int(feature), float(cut), low, _parse(lines)


def fit_judge(docs: DataFrame, sample_docs: int = 60_000, trees: int = 8, depth: int = 3, precision: float = 0.98) -> SpanJudge:
    """Trains on the candidates in about ``sample_docs`` documents, drawn by a hash of id and
    text wherever they lie, so that no task gathers them; copies count once.  A candidate
    counts as personal data if it covers a base span.  Base spans in looser forms are added
    as further examples, and other candidates that have such a form or follow a cue word are
    left out, as they may be either; the features do not include the validity checks.  The
    threshold is the lowest margin at which candidates kept out of the training reach
    ``precision``.  Without candidates of both classes none is ever taken."""
    text = F.coalesce("text", F.lit(""))
    share = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_007)) < share * 1_000_000_007)
    drawn = drawn.select(text.alias("text")).where(F.col("text").rlike("[0-9]{3}|@") & (F.length("text") < 20_000))
    drawn = drawn.withColumn("at", F.xxhash64("text")).dropDuplicates(["at"])
    found = drawn.select("at", base_spans(F.col("text")).alias("base"), proposed_spans(F.col("text")).alias("proposed"))
    marked = lambda spans, made: F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(made).alias("made")))
    each = found.select("at", "base", F.explode(F.concat(marked("proposed", False), marked(_loosened(F.col("base")), True))).alias("one"))
    each = each.select("at", "base", "one.span", "one.made")
    covers = F.exists("base", lambda b: (b["start"] >= F.col("span.start")) & (b["end"] <= F.col("span.end")))
    unclear = F.col("span.value").rlike(LOOSER_FORM) | (FEATURES["after_cue"](F.col("span")) == 1)
    each = each.withColumn("label", F.col("made") | covers).where(F.col("label") | ~unclear)
    rows = each.select(
        (F.pmod("at", F.lit(4)) == 0).alias("test"),
        F.col("span"),
        F.col("label").cast("double").alias("label"),
        *[f(F.col("span")).cast("double").alias(name) for name, f in FEATURES.items()],
    )
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).cache()
    classes = {r["label"] for r in rows.where("not test").select("label").distinct().collect()}
    if len(classes) < 2:
        rows.unpersist()
        return SpanJudge([], [], 1.0)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, cacheNodeIds=False).fit(rows.where("not test").select("features", "label"))
    parsed = [_parse(t.toDebugString.splitlines()[1:]) for t in model.trees]
    judge = SpanJudge(parsed, list(model.treeWeights), 1.0)
    marks = rows.where("test").select(F.round(judge.margin(F.col("span")), 2).alias("m"), "label")
    marks = marks.groupBy("m").agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy(F.desc("m")).collect()
    rows.unpersist()
    hits = n = 0
    for r in marks:  # at most a few hundred different margins: one for each mix of leaves
        hits, n = hits + r["hits"], n + r["n"]
        if r["m"] > 0 and hits >= precision * n:
            judge.threshold = r["m"] - 0.005
    return judge


def with_spans(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """``docs`` with ``base`` and ``spans`` (base and added), each by kind, then start.  A
    null text counts as empty and has none.  Further columns stay, but ones named ``base``,
    ``spans`` or ``proposed`` are replaced.  Addresses with parts above 255 and card numbers
    that fail the check digit are never added."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({"base": base_spans(text), "proposed": proposed_spans(text)})
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    valid = lambda s: F.when(s["kind"] == 1, _is_ip(s["value"])).when(s["kind"] == 2, _is_card(s["value"])).otherwise(True)
    possible = lambda s: apart(s) & valid(s)
    taken = (lambda s: possible(s) & (judge.margin(s) >= judge.threshold)) if judge.trees else lambda s: F.lit(False)
    added = F.filter("proposed", taken)
    merged = F.when(F.size(added) > 0, F.array_sort(F.concat("base", added))).otherwise(F.col("base"))
    return found.withColumn("spans", merged).drop("proposed")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are
    replaced as one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    tags = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.array(between, F.element_at(tags, s["kind"] + 1))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, rest)).otherwise(text)


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of base spans per kind and all spans of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = with_spans(docs, fit_judge(docs))
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
