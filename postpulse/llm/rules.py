"""Quality rules learned from labelled documents, as Spark conditions.

Text statistics are plain column expressions. A decision list over them is
learned by sequential covering: a rule grows by the threshold that separates
its rows best, is cut back where the held-out rows say so, and takes the rows it
covers out of the next rule's sight. Each step is one aggregation over all
labelled rows; only counts by threshold reach the driver. The list comes out as
one CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import stored

WINDOW = 8
MEASURES = ["symbol_rate", "mark_rate", "capital_rate", "distinct_rate", "repeat_rate", "line_repeat_rate", "word_length"]

_WHITE = r"[\x20\x09-\x0D]"


def _left(text: str, others: str) -> Column:
    """How many characters stay when runs of the class `others` go."""
    return F.length(F.regexp_replace(text, others, "")).cast("bigint")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds the struct `stats` to the input row, packed as the struct `row`.

    It has n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words inside runs of eight that occur
    again in the text), base_failed, and the rates in MEASURES. A null text
    counts as empty.
    """
    text = F.coalesce("row.text", F.lit(""))
    words = docs.select(F.struct("*").alias("row")).select(
        "row", text.alias("text"), F.array_remove(F.split(text, f"{_WHITE}+"), "").alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _left("text", r"[^#*$%&|<>]+").alias("n_symbols"),
        _left("text", r"[^!?]+").alias("n_marks"),
        _left("text", r"[^A-ZÀ-ÖØ-Þ]+").alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")))
    windows = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    counted = counted.withColumn("windows", windows).withColumn("n_lines", F.size("lines"))
    counted = counted.withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
    # Places are only put in order where some window occurs again.
    ordered = F.sort_array(F.transform("windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
    counted = counted.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)
    ).drop("windows", "hashes", "lines")
    same = lambda window, other: F.coalesce(F.get("ordered", other)["hash"] == window["hash"], F.lit(False))
    again = F.filter("ordered", lambda window, i: same(window, i - 1) | same(window, i + 1))
    counted = counted.withColumn("again", F.sort_array(F.transform(again, lambda window: window["at"]))).drop("ordered")
    gaps = F.transform("again", lambda at, i: F.least(F.lit(WINDOW), at - F.coalesce(F.get("again", i - 1), at - WINDOW)))
    covered = F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("bigint")
    counted = counted.withColumn("n_repeat_words", covered)
    per_word = lambda name: F.coalesce(F.try_divide(name, "n_words"), F.lit(0.0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(
        "row",
        F.struct(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            per_word("n_symbols").alias("symbol_rate"),
            per_word("n_marks").alias("mark_rate"),
            F.coalesce(F.try_divide("n_capitals", "word_chars"), F.lit(0.0)).alias("capital_rate"),
            per_word("n_distinct").alias("distinct_rate"),
            per_word("n_repeat_words").alias("repeat_rate"),
            F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("line_repeat_rate"),
            per_word("word_chars").alias("word_length"),
        ).alias("stats"),
    )


class Condition(NamedTuple):
    """A measure is at least, or below, a threshold."""

    measure: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.at_least else value < self.threshold


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a row is kept: the first rule whose conditions all hold rejects it."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(reduce(Column.__and__, [c.column() for c in rule]), F.lit(False)).otherwise(kept)
    return kept


def _thresholds(rows: DataFrame, measures: list[str], cuts: int) -> dict[str, list[float]]:
    """Values halfway between neighbouring quantiles of either label."""
    shares = F.array(*[F.lit(i / cuts) for i in range(cuts + 1)])
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(m, shares, F.lit(10_000)).alias(m) for m in measures])
    found: dict[str, set[float]] = {m: set() for m in measures}
    for row in quantiles.collect():
        for m in measures:
            found[m].update(row[m] or ())
    ordered = {m: sorted(values) for m, values in found.items()}
    return {m: [(a + b) / 2 for a, b in zip(values, values[1:])] for m, values in ordered.items()}


def _place(measure: str, thresholds: list[float]) -> Column:
    """How many thresholds a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: t <= F.col(measure)))


class _Counts(NamedTuple):
    bad: int
    good: int
    held_bad: int
    held_good: int


def _by_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, _Counts]:
    """What each possible condition covers, from one pass over the rows."""
    places = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_place").alias("place")) for m in thresholds]))
    count = lambda held, bad: F.count(F.when((F.col("held") == held) & (F.col("bad") == bad), True))
    counts = rows.select("held", "bad", places.alias("p")).groupBy("p.measure", "p.place").agg(
        count(False, True), count(False, False), count(True, True), count(True, False)
    )
    by_place = {(row[0], row[1]): row[2:] for row in counts.collect()}
    found = {}
    for m, values in thresholds.items():
        places_of = [by_place.get((m, k), (0, 0, 0, 0)) for k in range(len(values) + 1)]
        below = [0, 0, 0, 0]
        total = [sum(c) for c in zip(*places_of)]
        for k, threshold in enumerate(values):
            below = [a + b for a, b in zip(below, places_of[k])]
            found[Condition(m, False, threshold)] = _Counts(*below)
            found[Condition(m, True, threshold)] = _Counts(*[t - b for t, b in zip(total, below)])
    return found


def learn_rules(
    rows: DataFrame,
    measures: list[str] = MEASURES,
    max_rules: int = 8,
    max_conditions: int = 3,
    least_precision: float = 0.9,
    cuts: int = 32,
) -> list[list[Condition]]:
    """Rules that tell bad rows by their measures, the most telling one first.

    `rows` has a boolean `bad`, a boolean `held` (rows that only judge rules) and
    the measures. Learning ends when a new rule is right about less than
    `least_precision` of the held-out rows it covers. Rows with a null label are
    left out; without bad or without good rows there are no rules.
    """
    rows = rows.where("bad is not null").select("bad", "held", *measures)
    thresholds = _thresholds(rows, measures, cuts)
    places = {f"{m}_place": _place(m, values) for m, values in thresholds.items()}
    left = stored(rows.withColumns(places), "labelled")
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule, steps, covered = [], [], left
        before = None
        while len(rule) < max_conditions:
            options = _by_condition(covered, thresholds)
            if before is None:
                whole = next(iter(options), None)
                if whole is None:
                    return rules
                other = Condition(whole.measure, not whole.at_least, whole.threshold)
                before = _Counts(*[a + b for a, b in zip(options[whole], options[other])])
            best = max(options, key=lambda c: (_gain(before, options[c]), -options[c].good, c.measure, c.threshold))
            if _gain(before, options[best]) <= 0:
                break
            rule.append(best)
            before = options[best]
            steps.append(before)
            covered = covered.where(best.column())
            if not before.good:
                break
        precision = [s.held_bad / max(1, s.held_bad + s.held_good) for s in steps]
        if not steps or max(precision) < least_precision:
            return rules
        rules.append(rule[: precision.index(max(precision)) + 1])
        left = left.where(verdict(rules[-1:]))
    return rules


def _gain(before: _Counts, after: _Counts) -> float:
    """Bad rows still covered, times the information won about each."""
    if not after.bad or not before.bad:
        return 0.0
    purity = lambda c: math.log2(c.bad / (c.bad + c.good))
    return after.bad * (purity(after) - purity(before))


def judge(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """For each row of docs: doc_id, the struct `stats`, `kept`, and these columns of docs as the struct `row`.

    `kept` is false for rows that fail the base rules (under 20 words, or over
    30 % of them in repeated runs) or a rule learned from the labelled ones: those
    with a quality of 0 or 1 in labels (the lower, if there are two) that pass the
    base rules. A third of these only judge the rules.

    A null text counts as empty and fails. Only texts count, so rows with a
    null doc_id and repeated rows are judged like others.
    """
    own = F.struct(*[F.col("row").getField(name).alias(name) for name in columns]).alias("row")
    # Rows are stored with their statistics, so that the rules need no join to filter them.
    rows = stored(with_statistics(docs).select("row.doc_id", own, "stats"), "statistics")
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    labelled = rows.select("doc_id", "stats.*").where("not base_failed").join(labels, "doc_id")
    rules = learn_rules(labelled.withColumns({"bad": F.col("quality") == 0, "held": held}))
    kept = rows.select("doc_id", "row", "stats", "stats.*").withColumn("kept", ~F.col("base_failed") & verdict(rules))
    return kept.select("doc_id", "row", "stats", "kept")
