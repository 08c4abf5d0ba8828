"""Finds phrases whose words occur together more often than they would by chance.

Tasks index the words of about a million words of text at a time and read the
counts of phrases from that index. Spark adds them up. A phrase can be frequent
only if the phrases within it are, so each length is counted after the one
before, and leaves out what a filter of the frequent shorter phrases rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.filters import FILTER_BITS, may_hold, seen_filter
from postpulse.llm.phrase_index import PhraseIndex, Phrases
from postpulse.llm.scratch import stored
from postpulse.llm.words import as_bytes, mix

#: Words of text that are indexed together, give or take a batch of texts.
INDEXED_WORDS = 1_000_000
#: Rows sent back at once.
ROWS = 100_000

UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\x0b\f\r"
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_FOLDED = bytes.maketrans(_UPPER + _ENDS, _LOWER + b"." * len(_ENDS))
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers for the words of one language; all languages of an index share the list of words."""

    def __init__(self, language: str, words: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.language, self.words = language, words

    def __missing__(self, word: bytes) -> int:
        self.words.append((self.language, word))
        self[word] = len(self.words)
        return len(self.words)


def _keys(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word numbers."""
    total = np.zeros(len(words), dtype=np.uint64)
    for column in words.T:
        total = total * _ODD + hashes[column]
    return mix(total).view(np.int64)


def _grown(index: PhraseIndex, length: int, hashes: np.ndarray, frequent: Broadcast | None) -> Phrases:
    """The phrases of one length whose two longest parts may both be frequent."""
    phrases = index.single_words()
    for size in range(1, length):
        if size == length - 1:
            phrases = phrases.where(may_hold(frequent.value, _keys(phrases.words, hashes)))
        to_left = size % 2 == 0
        phrases = index.extended(phrases, to_left)
    if length > 1:
        other_part = phrases.words[:, :-1] if to_left else phrases.words[:, 1:]
        phrases = phrases.where(may_hold(frequent.value, _keys(other_part, hashes)))
    return phrases


def _counted(docs: DataFrame, length: int, frequent: Broadcast | None = None) -> DataFrame:
    """lang, phrase, key (its hash) and count of each phrase of this many words that may be frequent.

    With single words comes an empty phrase that counts all of them.
    """

    def rows(words: list[tuple[str, bytes]], sequence: np.ndarray) -> Iterator[pa.RecordBatch]:
        digests = [xxhash.xxh3_64_intdigest(word, seed=xxhash.xxh32_intdigest(lang)) for lang, word in words]
        hashes = np.array([0, *digests], dtype=np.uint64)
        phrases = _grown(PhraseIndex(sequence, length), length, hashes, frequent)
        texts = pa.array([b"", *(word for _, word in words)], pa.binary()).cast(pa.string())
        languages = pa.array(["", *(lang for lang, _ in words)]).dictionary_encode()
        for start in range(0, len(phrases.words), ROWS):
            part = phrases.where(slice(start, start + ROWS))
            columns = [texts.take(pa.array(column)) for column in part.words.T]
            phrase = pc.binary_join_element_wise(*columns, " ") if length > 1 else columns[0]
            language = languages.take(pa.array(part.words[:, 0])).cast(pa.string())
            key = pa.array(_keys(part.words, hashes))
            yield pa.record_batch([language, phrase, key, pa.array(part.count)], names=["lang", "phrase", "key", "count"])
        if length == 1:
            totals = pa.table({"lang": languages.take(pa.array(sequence[sequence > 0])).cast(pa.string())})
            totals = totals.group_by("lang").aggregate([([], "count_all")])
            none, zero = pa.array([""] * len(totals)), pa.array([0] * len(totals), pa.int64())
            totals = pa.table({"lang": totals["lang"], "phrase": none, "key": zero, "count": totals["count_all"]})
            yield from totals.combine_chunks().to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers, texts, size = [], {}, [], 0
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                own = numbers.setdefault(language, _Numbers(language, words))
                found = text.translate(_FOLDED).replace(b".", b" . ").split()
                texts.append(np.fromiter(map(own.__getitem__, found), np.int64, len(found)))
                texts.append(np.zeros(1, np.int64))
                size += len(found)
                if size > INDEXED_WORDS:
                    yield from rows(words, np.concatenate(texts))
                    words, numbers, texts, size = [], {}, [], 0
        if size:
            yield from rows(words, np.concatenate(texts))

    counts = docs.mapInArrow(count, "lang string, phrase string, key bigint, count bigint")
    return counts.groupBy("lang", "phrase").agg(F.min("key").alias("key"), F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, words (their number) and count of all phrases that occur `least` times or more.

    Texts are cut into pieces at `.,;:!?` and line breaks, and these into words
    at blanks and tabs; A-Z is folded. Overlapping occurrences all count. The
    empty phrase stands for all words of a language.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    docs = docs.where("text is not null").select(language.alias("lang"), "text")
    found, frequent = None, None
    for length in range(1, longest + 1):
        level = stored(_counted(docs, length, frequent).where(F.col("count") >= least), f"phrases-{length}")
        if length < longest:
            frequent = seen_filter(level.select("key"), bits=FILTER_BITS // 2)
        words = F.when(F.col("phrase") == "", 0).otherwise(length).alias("words")
        level = level.select("lang", "phrase", words, "count")
        found = level if found is None else found.unionByName(level)
    return found


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _contained(phrases: DataFrame) -> DataFrame:
    """For each phrase of two words or more within longer ones: the count of the most frequent of these."""
    lengths = phrases.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    places = lengths.withColumn("first", F.explode(F.expr("sequence(1, words - length + 1)")))
    parts = places.select("lang", _part(F.col("first"), F.col("length")).alias("phrase"), "count")
    return parts.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` best-scored phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two to `longest` words with a >= `least` occurrences is cut in two
    where that explains it best; the parts occur l and r times, and the score is
    1,000,000 * a * a / (l * r), rounded down. Phrases of which `percent` % or more
    of occurrences may lie in one longer phrase are left out. n counts all words
    of the language.

    A null language counts as `und`; null and empty texts have no words. Repeated
    rows count each time. An empty table has no phrases.
    """
    known = stored(frequent_phrases(docs, longest, least), "phrases")
    phrases = known.where("words > 1")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select(
        "lang", "phrase", "cut", F.col("count").alias("a"),
        _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    count_of = lambda part, name: known.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(16,0)")
    cuts = cuts.withColumn("up", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"))
    cuts = cuts.withColumn("down", wide("l") * wide("r")).withColumn("score", F.expr("up div down"))
    best = F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase").agg(best).select("lang", "phrase", "best.*")

    scored = scored.join(_contained(phrases), ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = known.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
