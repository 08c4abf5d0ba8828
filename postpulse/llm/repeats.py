"""Removal of word sequences that an earlier document already holds.

Windows of the shortest length are examined first, and only those that other
documents repeat are extended to about twice their length, until the wanted
length is reached. At the first length, one window stands for its neighbours:
the one with the smallest hash. Equal passages choose equal windows, so nothing
that is repeated gets lost, and most of the text is never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.filters import FILTER_BITS, may_hold, seen_filter
from postpulse.llm.scratch import stored
from postpulse.llm.words import WHITE_SPACE, as_bytes, hash_windows, hash_words, text_slices

#: No level is shorter: runs of fewer words repeat by chance.
SHORTEST = 6


def levels(window: int) -> list[int]:
    """Window lengths up to `window`, each at most twice the one before: 13 gives 7, 13."""
    lengths = [window]
    while -(-lengths[0] // 2) >= SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of `span` neighbouring hashes, the place of its smallest (the first of equals)."""
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return view.argmin(axis=1) + np.arange(len(view))


def _texts(texts: pa.Array):
    """The word hashes of each text."""
    for start, end in text_slices(texts):
        hashes, starts = hash_words(as_bytes(texts[start:end]), WHITE_SPACE)
        for first, after in zip(starts[:-1], starts[1:]):
            yield hashes[first:after]


def _survivors(words: np.ndarray, lengths: list[int], window: int, filled: list[np.ndarray]) -> np.ndarray:
    """Starts of the windows of the next length whose parts were repeated at every length before."""
    length = lengths[len(filled)]
    starts = np.arange(max(0, len(words) - length + 1))
    if not filled:
        return starts
    shortest = hash_windows(words, lengths[0]).view(np.int64)
    anchors = _anchors(shortest, window - lengths[0] + 1)
    repeated = np.zeros(len(anchors), dtype=bool)
    if len(anchors):
        places, own = np.unique(anchors, return_inverse=True)
        repeated = may_hold(filled[0], shortest[places])[own]
    # A part of a wanted window is worth a look if any wanted window around it has a repeated anchor.
    ahead = np.cumsum(np.r_[0, repeated])
    low = np.clip(starts - (window - length), 0, len(repeated))
    high = np.clip(starts + 1, 0, len(repeated))
    starts = starts[ahead[high] > ahead[low]]
    for size, table in zip(lengths[1:], filled[1:]):
        if len(starts):
            parts = hash_windows(words, size).view(np.int64)
            starts = starts[may_hold(table, parts[starts]) & may_hold(table, parts[starts + length - size])]
    return starts


def _windows(lengths: list[int], window: int, broadcasts: list) -> object:
    first = not broadcasts
    length = lengths[len(broadcasts)]
    kind = pa.struct({"hash": pa.int64(), "at": pa.int32()})

    @F.arrow_udf("array<struct<hash: bigint, at: int>>")
    def windows(texts: pa.Array) -> pa.Array:
        hashes, places = [], []
        filled = [b.value for b in broadcasts]
        for words in _texts(texts):
            own = hash_windows(words, length).view(np.int64)
            at = _survivors(words, lengths, window, filled)
            if first and len(lengths) > 1:
                at = np.unique(_anchors(own, window - length + 1))
            hashes.append(own[at])
            places.append(at.astype(np.int32))
        ends = np.cumsum([0] + [len(h) for h in hashes]).astype(np.int32)
        empty = [np.zeros(0)]
        values = pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(hashes or empty).astype(np.int64)),
                pa.array(np.concatenate(places or empty).astype(np.int32)),
            ],
            fields=list(kind),
        )
        return pa.ListArray.from_arrays(pa.array(ends), values)

    return windows


def _without(window: int) -> object:
    kind = pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, starts in zip(as_bytes(texts), repeated):
            words = (text or b"").split()
            removed = np.zeros(len(words) + 1, dtype=np.int64)
            if starts.is_valid:
                at = starts.values.to_numpy(zero_copy_only=False)
                np.add.at(removed, at, 1)
                np.add.at(removed, at + window, -1)
            removed = np.cumsum(removed)[:-1] > 0
            kept = b" ".join([w for w, r in zip(words, removed.tolist()) if not r]).decode()
            rows.append({"text": kept, "n_words": len(words), "n_removed": int(removed.sum())})
        return pa.array(rows, kind)

    return without


def drop_repeated_passages(docs: DataFrame, window: int = 13, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The words of each document that no document before it already has in the same passage.

    A word goes if it lies in `window` consecutive words (split at ASCII white
    space) that also stand in a row with a smaller doc_id, so a passage stays
    where it is first. All windows are judged on the texts as given.

    Returns the struct `row` (the input row), the kept words joined by blanks
    as `text`, `n_words` and `n_removed`. A null text has no words. Rows with
    a null doc_id keep everything and count for no other row; repeated rows,
    having one doc_id, do not count against each other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"))
    texts = rows.where("id is not null").select("id", F.col("row.text").alias("text"))
    lengths, broadcasts = levels(window), []
    for length in lengths:
        found = texts.select("id", F.explode(_windows(lengths, window, broadcasts)("text")).alias("w"))
        found = found.select("id", "w.*")
        repeated = found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
        repeated = stored(repeated, "repeated")  # so that the join below can split frequent windows
        if length < window:
            broadcasts.append(seen_filter(repeated.select("hash"), bits=filter_bits))
    later = found.join(repeated, "hash").where("id > first").groupBy("id").agg(F.collect_set("at").alias("starts"))
    done = rows.join(later, "id", "left").select("row", _without(window)("row.text", "starts").alias("done"))
    return done.select("row", "done.*")
