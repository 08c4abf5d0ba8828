"""Removal of benchmark passages from documents.

The words of all benchmark items form one generalised suffix automaton.
Streaming a document's words through it gives, at each word, the longest run
ending there that also stands in an item. Runs of `window` words, and whole
items that are shorter, are hits.

A large benchmark is split into parts with an automaton each. A filter of all
windows finds the documents that may have hits. These go through one part after
the other, and what the parts find is merged before anything is counted or cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.filters import may_hold, seen_filter
from postpulse.llm.scratch import stored
from postpulse.llm.words import ALNUM_FOLDED, as_bytes, hash_windows, hash_words, text_slices

#: Words of benchmark items in one automaton. Each takes about 1 KB in every Python worker.
PART_WORDS = 300_000
#: Largest filter of windows: 128 MB in every Python worker.
MAX_FILTER_BITS = 1 << 30

MATCH = "struct<n_words: bigint, n_hit: bigint, items: array<string>, clean_text: string>"
MATCH_KIND = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "clean_text": pa.string()})

_WORD = re.compile(rb"[^ ]+")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALNUM_FOLDED).split()


class PassageAutomaton:
    """Suffix automaton over the words of several items, with each window's items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = 10):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        holders: list[tuple[int, int]] = []  # state after a whole window, number of its item
        self.items = [item for item, _ in items]
        texts = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in _words(text)] for _, text in items]
        for words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(words), window) for words in texts if words), default=window)
        for number, words in enumerate(texts):
            state = length = 0
            for word in words:
                state, length = self.next[state][word], length + 1
                if length >= min(window, len(words)):
                    holders.append((self._suffix(state, min(window, len(words))), number, min(window, len(words))))
        self.windows: dict[int, dict[int, set[int]]] = {}  # by state and length: the items
        for state, number, size in holders:
            self.windows.setdefault(state, {}).setdefault(size, set()).add(number)
        self.found = [self._ending_at(state) for state in range(len(self.next))]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._split(at, word, target)
        return new

    def _add(self, edges: dict[int, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of `target` for the shorter runs that reach it through `at`."""
        copy = self._add(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last `length` words of a run that ends in `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _ending_at(self, state: int) -> list[tuple[int, tuple[int, ...]]]:
        """Windows that end wherever the longest run of `state` ends: length and items, longest first."""
        found = []
        while state > 0:
            found += [(size, tuple(items)) for size, items in self.windows.get(state, {}).items()]
            state = self.link[state]
        return sorted(found, reverse=True)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie inside a window, and the numbers of the items whose windows occur."""
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        numbers = np.fromiter((self.vocabulary.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        # No window crosses a word that no item has.
        breaks = np.flatnonzero(numbers < 0)
        starts, ends = np.r_[0, breaks + 1], np.r_[breaks, len(words)]
        seen: set[int] = set()
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            state = length = 0
            for at, word in enumerate(numbers[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                widest = 0
                for size, items in self.found[state]:
                    if size <= length:
                        widest = max(widest, size)
                        seen.update(items)
                if widest:
                    hit[at - widest] += 1
                    hit[at] -= 1
        return np.cumsum(hit)[:-1] > 0, seen


def _cut(text: str, inside: np.ndarray) -> str:
    """The text without the stretches from the first to the last word of each run of hits."""
    raw = text.encode()
    spans = [m.span() for m in _WORD.finditer(raw.translate(ALNUM_FOLDED))]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(raw[at : spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def item_parts(items: DataFrame, window: int, part_words: int) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id, text) in parts of at most `part_words` words.

    A longer item is cut into pieces. They overlap, so that each window lies in one of them.
    """
    part_words = max(part_words, window)
    part, size = [], 0
    for item, text in items.toLocalIterator():
        words = _words(text)
        for at in range(0, max(1, len(words) - window + 1), part_words - window + 1):
            piece = words[at : at + part_words]
            if size + len(piece) > part_words:
                yield part
                part, size = [], 0
            part.append((item, b" ".join(piece).decode()))
            size += len(piece)
    yield part


def _window_hashes(texts: pa.Array, window: int, sizes: list[int] | None = None) -> Iterator[np.ndarray]:
    """For each text the hashes of its windows, or of all runs of so many words as `sizes` has."""
    for start, end in text_slices(texts):
        hashes, starts = hash_words(as_bytes(texts[start:end]), ALNUM_FOLDED)
        for first, after in zip(starts[:-1], starts[1:]):
            own = hashes[first:after]
            runs = [hash_windows(own, size) for size in sizes or [min(window, len(own))] if size]
            yield np.concatenate([np.zeros(0, dtype=np.uint64), *runs]).view(np.int64)


def _may_match(text: Column, items: DataFrame, window: int) -> Column:
    """Whether a text may have windows of the items; false only if it has none."""
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    total, sizes = items.select(F.sum(n_words), F.collect_set(F.least(n_words, F.lit(window)))).first()
    bits = min(MAX_FILTER_BITS, 1 << max(16, (64 * (total or 0)).bit_length()))
    hashed = lambda texts: np.concatenate([np.zeros(0, dtype=np.int64), *_window_hashes(texts, window)])
    windows = seen_filter(items.select("text"), bits=bits, hashed=hashed)
    sizes = sorted(set(sizes) - {0}) or [window]

    @F.arrow_udf("boolean")
    def may_match(texts: pa.Array) -> pa.Array:
        return pa.array([bool(may_hold(windows.value, own).any()) for own in _window_hashes(texts, window, sizes)], pa.bool_())

    return may_match(text)


def _marked(part: Broadcast) -> object:
    """Adds the hits of one part to those of the parts before it: a bit for each word, and item ids."""
    kind = pa.struct({"inside": pa.binary(), "items": pa.list_(pa.string())})

    @F.arrow_udf("struct<inside: binary, items: array<string>>")
    def marked(texts: pa.Array, hits: pa.Array) -> pa.Array:
        automaton, rows = part.value, []
        for text, before in zip(texts.to_pylist(), hits.to_pylist()):
            inside, seen = automaton.match(_words(text))
            bits, items = np.packbits(inside), {automaton.items[i] for i in seen}
            if before:
                bits, items = bits | np.frombuffer(before["inside"], dtype=np.uint8), items.union(before["items"])
            rows.append({"inside": bits.tobytes(), "items": sorted(items)})
        return pa.array(rows, kind)

    return marked


def _judged(max_coverage: float) -> object:
    """Counts the merged hits of a text, if that is not yet done, and cuts them out."""

    @F.arrow_udf(MATCH)
    def judged(texts: pa.Array, hits: pa.Array, matches: pa.Array) -> pa.Array:
        rows = []
        for text, hit, match in zip(texts.to_pylist(), hits.to_pylist(), matches.to_pylist()):
            n_words = len(_words(text))
            hit = hit or {"inside": bytes(-(-n_words // 8)), "items": []}
            inside = np.unpackbits(np.frombuffer(hit["inside"], dtype=np.uint8), count=n_words).astype(bool)
            n_hit = int(inside.sum())
            clean = _cut(text, inside) if n_hit else text
            if match is None:
                clean = None if n_hit > max_coverage * n_words else clean
                match = {"n_words": n_words, "n_hit": n_hit, "items": hit["items"]}
            rows.append(match | {"clean_text": clean})
        return pa.array(rows, MATCH_KIND)

    return judged


def _match_parts(docs: DataFrame, likely: Column, parts: list[Broadcast], max_coverage: float) -> DataFrame:
    """match_benchmark() with several automata, of which a Python worker holds one at a time."""
    judged, no_hits = _judged(max_coverage), F.lit(None).cast("struct<inside: binary, items: array<string>>")
    rows = docs.select(F.struct("*").alias("row")).withColumn("match", F.lit(None).cast(MATCH))
    rows = rows.withColumn("likely", likely)
    done = rows.where("not likely").select("row", judged("row.text", no_hits, "match").alias("match"))
    left = rows.where("likely").select("row", "match", F.col("row.text").alias("text"), no_hits.alias("hits"))
    # Cutting can join words to new windows, so texts come back until none is left.
    while True:
        for part in parts:
            left = stored(left.withColumn("hits", _marked(part)("text", "hits")), "benchmark-hits")
        after = left.select("row", "text", judged("text", "hits", "match").alias("match"))
        after = stored(after.withColumn("again", F.coalesce(F.col("match.clean_text") != F.col("text"), F.lit(False))), "benchmark-cuts")
        done = done.union(after.where("not again").select("row", "match"))
        left = after.where("again").select("row", "match", F.col("match.clean_text").alias("text"), no_hits.alias("hits"))
        if left.isEmpty():
            return done


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, part_words: int = PART_WORDS
) -> DataFrame:
    """What each document shares with the benchmark, and its text without that.

    Returns the struct `row` (the input row) and the struct `match`: n_words,
    n_hit (words inside a window), items (sorted ids whose windows occur) and
    clean_text. Words are runs of digits, letters and non-ASCII characters,
    with A-Z folded. A window is `window` consecutive words of an item, or the
    whole of a shorter item. Cutting goes on until no window is left;
    clean_text is null if more than `max_coverage` of the words are hit.

    Null and empty texts have no words and stay as they are. Items without
    words or without an id match nothing. Every row is judged on its own, so
    repeated rows get equal results. The result does not depend on `part_words`,
    the most words in one automaton.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").distinct()
    share = docs.sparkSession.sparkContext.broadcast
    parts = [share(PassageAutomaton(part, window)) for part in item_parts(items, window, part_words)]
    if len(parts) > 1:
        return _match_parts(docs, _may_match(F.col("row.text"), items, window), parts, max_coverage)
    shared = parts[0]

    @F.arrow_udf(MATCH)
    def matched(texts: pa.Array) -> pa.Array:
        automaton, rows = shared.value, []
        for text in texts.to_pylist():
            words = _words(text)
            inside, seen = automaton.match(words)
            n_hit, clean = int(inside.sum()), text
            if n_hit > max_coverage * len(words):
                clean = None
            elif n_hit:
                left = inside
                while left.any():
                    clean = _cut(clean, left)
                    left, _ = automaton.match(_words(clean))
            items = sorted({automaton.items[i] for i in seen})
            rows.append({"n_words": len(words), "n_hit": n_hit, "items": items, "clean_text": clean})
        return pa.array(rows, MATCH_KIND)

    return docs.select(F.struct("*").alias("row")).withColumn("match", matched("row.text"))
