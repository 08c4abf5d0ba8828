"""Lexicon sentiment scoring as Spark column expressions.

A text is split into sentences; each sentence gets an integer class from 0
(very negative) to 4 (very positive) from a polarity lexicon with negation;
the text's score is the length-weighted mean of its sentence classes:

    score = sum(class * length) / sum(length)      (lengths in code points)

Everything stays inside JVM expressions (regular expressions and higher-order
array functions), so scoring runs map-side with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sentence ends after a run of '.', '!' or '?' followed by white space (the
# white space is dropped) and at every line break.
SENTENCE_BREAK = r"([.!?]+)\s+"
LINE_BREAK = r"\r\n|\r|\n"
AROUND_BREAK = r"\s*(?:\r\n|\r|\n)\s*"
EDGE_SPACE = r"^\s+|\s+$"
# Words are maximal runs of a-z and the apostrophe in the lower-cased sentence.
WORD = r"[a-z']+"
# How many preceding words can negate a word.
NEGATION_REACH = 3
NEUTRAL_CLASS = 2
MAX_CLASS = 4

# The largest lexicon inlined into the plan as a literal map; larger ones are
# joined instead (see `LexiconJoinScorer`).
MAX_INLINE_LEXICON = 20_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def sentences(text: str | Column) -> Column:
    """Array of the text's sentences, trimmed, empty pieces dropped.

    URLs stay whole, since their dots are not followed by white space.
    A null text gives a null array. Trimming is done on the whole text (white
    space around every break, then at both ends), so no regular expression
    runs per piece.
    """
    marked = F.regexp_replace(_col(text), SENTENCE_BREAK, "$1\n")
    joined = strip_space(F.regexp_replace(marked, AROUND_BREAK, "\n"))
    return F.filter(F.split(joined, "\n"), lambda p: F.length(p) > 0)


def words(sentence: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit(WORD), 0)


def normalized_lexicon(polarity_words: DataFrame) -> DataFrame:
    """Entries lower-cased and trimmed; equal entries share one row."""
    return (
        polarity_words.select(
            F.lower(strip_space(F.col("word"))).alias("word"),
            F.col("polarity"),
            F.col("negator"),
        )
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.max("polarity").alias("polarity"),
            F.max(F.col("negator").cast("int")).cast("boolean").alias("negator"),
        )
    )


@dataclass(frozen=True)
class Lexicon:
    """Word polarities (-2..2) and the set of negating words."""

    polarity: dict[str, int] = field(default_factory=dict)
    negators: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, polarity_words: DataFrame, max_entries: int = MAX_INLINE_LEXICON):
        """Read a lexicon table into the plan, refusing one above `max_entries`.

        Returns None when the lexicon is too large to inline; callers then
        use `LexiconJoinScorer`.
        """
        rows = normalized_lexicon(polarity_words).limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            return None
        return cls(
            {r.word: int(r.polarity) for r in rows if r.polarity},
            frozenset(r.word for r in rows if r.negator),
        )

    def _polarity_of(self, w: Column) -> Column:
        """A word's polarity: one set-membership test per polarity value."""
        by_value: dict[int, list[str]] = {}
        for word, p in self.polarity.items():
            by_value.setdefault(p, []).append(word)
        expr = None
        for p, group in sorted(by_value.items()):
            test = w.isin(*sorted(group))
            expr = F.when(test, F.lit(p)) if expr is None else expr.when(test, F.lit(p))
        return F.lit(0) if expr is None else expr.otherwise(F.lit(0))

    def class_of_words(self, ws: Column) -> Column:
        """Class of a sentence given its word array, in one pass over the words.

        The accumulator carries the running sum and the distance (in words)
        back to the last negator; a word within NEGATION_REACH words after a
        negator counts with the opposite sign.
        """
        if not self.polarity:
            return F.lit(NEUTRAL_CLASS)
        negs = sorted(self.negators)
        start = F.struct(F.lit(0).alias("t"), F.lit(NEGATION_REACH + 1).alias("d"))

        def step(acc: Column, w: Column) -> Column:
            p = self._polarity_of(w)
            signed = F.when(acc["d"] <= NEGATION_REACH, -p).otherwise(p)
            after = F.when(w.isin(*negs), F.lit(1)).otherwise(acc["d"] + 1) if negs else acc["d"] + 1
            return F.struct((acc["t"] + signed).alias("t"), after.alias("d"))

        total = F.aggregate(ws, start, step, lambda acc: acc["t"])
        return F.least(F.greatest(total + NEUTRAL_CLASS, F.lit(0)), F.lit(MAX_CLASS))

    def sentence_class(self, sentence: str | Column) -> Column:
        """Integer class 0-4: 2 plus the sum of (possibly negated) polarities."""
        return self._with_words(F.array(_col(sentence)), lambda x: self.class_of_words(x["w"]))[0]

    @staticmethod
    def _with_words(sents: Column, f):
        # Words are extracted once per sentence and passed on as a lambda
        # variable, so later steps never re-run the regular expression.
        prepared = F.transform(sents, lambda s: F.struct(F.length(s).cast("long").alias("n"), words(s).alias("w")))
        return F.transform(prepared, f)

    def score(self, text: str | Column) -> Column:
        """Length-weighted mean sentence class; null when there is no sentence."""
        parts = self._with_words(
            sentences(text),
            lambda x: F.struct(x["n"].alias("n"), self.class_of_words(x["w"]).cast("long").alias("c")),
        )
        num = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a + x["n"] * x["c"])
        den = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a + x["n"])
        return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


class LexiconJoinScorer:
    """Scoring with a lexicon too large to inline: words are joined to it.

    The word table is exploded and joined on the word; negation looks back
    over a three-row frame within each sentence. Costs two shuffles, so the
    inline `Lexicon` is preferred whenever it fits.
    """

    def __init__(self, polarity_words: DataFrame):
        self.lexicon = normalized_lexicon(polarity_words)

    def sentence_classes(self, sents: DataFrame) -> DataFrame:
        """(key..., pos, sentence) -> (key..., pos, class) for sentence rows."""
        from pyspark.sql import Window

        keys = [c for c in sents.columns if c not in ("sentence", "n_chars")]
        ws = sents.select(*keys, F.posexplode(words("sentence")).alias("wpos", "word"))
        joined = ws.join(self.lexicon, "word", "left")
        w = Window.partitionBy(*keys).orderBy("wpos").rowsBetween(-NEGATION_REACH, -1)
        signed = joined.select(
            *keys,
            (
                F.coalesce(F.col("polarity"), F.lit(0))
                * F.when(F.max(F.coalesce(F.col("negator").cast("int"), F.lit(0))).over(w) == 1, -1)
                .otherwise(1)
            ).alias("p"),
        )
        sums = signed.groupBy(*keys).agg(F.sum("p").alias("total"))
        base = sents.select(*keys)
        return base.join(sums, keys, "left").select(
            *keys,
            F.least(
                F.greatest(F.coalesce(F.col("total"), F.lit(0)) + NEUTRAL_CLASS, F.lit(0)),
                F.lit(MAX_CLASS),
            ).cast("int").alias("class"),
        )


def sentence_rows(df: DataFrame, key: str = "id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, pos, sentence, n_chars): one row per sentence, in text order."""
    return df.select(
        F.col(key), *keep, F.posexplode(sentences(text)).alias("pos", "sentence")
    ).withColumn("n_chars", F.length("sentence"))


def weighted_score(classes: DataFrame, key: str = "id") -> DataFrame:
    """(key, n_chars, class) rows -> (key, sentiment) length-weighted means."""
    return classes.groupBy(key).agg(
        F.try_divide(
            F.sum(F.col("class").cast("long") * F.col("n_chars")).cast("double"),
            F.sum("n_chars").cast("double"),
        ).alias("sentiment")
    )


def score_column_or_join(
    df: DataFrame, polarity_words: DataFrame, text: str, key: str = "id", max_inline: int = MAX_INLINE_LEXICON
):
    """Adds `sentiment` to `df`, inline when the lexicon fits, by joins otherwise.

    The join path keys sentences by the row key and a 64-bit hash of the
    text, so repeated deliveries of one id with different texts keep their
    own scores.
    """
    lex = Lexicon.from_table(polarity_words, max_inline)
    if lex is not None:
        return df.withColumn("sentiment", lex.score(text))
    scorer = LexiconJoinScorer(polarity_words)
    keyed = df.withColumn("_th", F.xxhash64(text))
    # Each distinct text is scored once; repeated rows share its score.
    sents = sentence_rows(keyed.select(key, "_th", text).distinct(), key, text, keep=("_th",))
    classes = scorer.sentence_classes(sents.select(key, "_th", "pos", "sentence")).join(
        sents.select(key, "_th", "pos", "n_chars"), [key, "_th", "pos"]
    )
    scores = classes.groupBy(key, "_th").agg(
        F.try_divide(
            F.sum(F.col("class").cast("long") * F.col("n_chars")).cast("double"),
            F.sum("n_chars").cast("double"),
        ).alias("sentiment")
    )
    return keyed.join(scores, [key, "_th"], "left").drop("_th")
