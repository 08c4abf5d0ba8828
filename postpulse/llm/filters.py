"""Bloom filters over 64-bit hashes, built by all tasks and merged by segment.

A filter is a bit table of fixed size, however many hashes go in. It never
misses a hash that was added; a full table only lets more strangers pass. So
callers use it to leave rows out of a shuffle early and confirm the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postpulse.llm.scratch import small_batches

#: Size of the table: 32 MB in each Python worker that reads it.
FILTER_BITS = 1 << 28
PROBES = 3

_SEGMENT = 1 << 16
_DENSE = _SEGMENT // 16  # positions take two bytes each, the bit table an eighth of a byte per bit


def _positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    hashes = hashes.view(np.uint64)
    step = (hashes >> np.uint64(33)) | np.uint64(1)
    return [((hashes + np.uint64(k) * step) & np.uint64(bits - 1)).astype(np.int64) for k in range(PROBES)]


def _pack(positions: np.ndarray) -> bytes:
    """Positions within a segment, as a list while they are few and as a bit table beyond."""
    if len(positions) < _DENSE:
        return positions.astype("<u2").tobytes()
    table = np.zeros(_SEGMENT, dtype=np.uint8)
    table[positions] = 1
    return np.packbits(table).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    if len(packed) < _SEGMENT // 8:
        return np.frombuffer(packed, dtype="<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, dtype=np.uint8)))


def seen_filter(
    hashes: DataFrame, times: int = 1, bits: int = FILTER_BITS, hashed: Callable[[pa.Array], np.ndarray] | None = None
) -> Broadcast:
    """A filter of the values that occur at least `times` (1 or 2) times in a bigint column.

    Each task keeps a table of positions hit once and one of positions hit
    twice; a position is hit twice in all if one task says so or if two tasks
    hit it once. Nulls are left out.

    `hashed` turns a batch of another column into hashes. A UDF before this step
    would do so, too, but take a second Python worker for every task.
    """
    if times not in (1, 2):
        raise ValueError("times must be 1 or 2")

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(bits // 8, dtype=np.uint8)
        twice = np.zeros(bits // 8 if times == 2 else 0, dtype=np.uint8)
        for batch in batches:
            column = batch.column(0)
            values = hashed(column) if hashed else column.drop_null().to_numpy(zero_copy_only=False)
            for hit in _positions(values, bits):
                at, count = np.unique(hit, return_counts=True)
                byte, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
                if times == 2:
                    again = (count > 1) | (once[byte] & bit != 0)
                    np.bitwise_or.at(twice, byte[again], bit[again])
                np.bitwise_or.at(once, byte, bit)
        for segment in range(bits // _SEGMENT):
            part = slice(segment * _SEGMENT // 8, (segment + 1) * _SEGMENT // 8)
            if once[part].any():
                packed = [_pack(np.flatnonzero(np.unpackbits(t[part], bitorder="little"))) for t in (once, twice)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int64()), *(pa.array([p], pa.binary()) for p in packed)],
                    names=["segment", "once", "twice"],
                )

    def merged(rows: pa.Table) -> pa.Table:
        total = np.zeros(_SEGMENT, dtype=np.uint8)
        for once, twice in zip(rows["once"], rows["twice"]):
            at = _unpack(once.as_py())
            total[at] = np.minimum(total[at] + 1, 2)
            total[_unpack(twice.as_py())] = 2
        kept = _pack(np.flatnonzero(total >= times))
        return pa.table({"segment": rows["segment"][:1], "bits": pa.array([kept], pa.binary())})

    segments = (
        hashes.mapInArrow(by_task, "segment bigint, once binary, twice binary")
        .groupBy("segment")
        .applyInArrow(merged, "segment bigint, bits binary")
    )
    with small_batches(hashes.sparkSession):
        segments = segments.toArrow()
    table = np.zeros(bits // 8, dtype=np.uint8)
    for segment, packed in zip(segments["segment"].to_pylist(), segments["bits"].to_pylist()):
        part = np.zeros(_SEGMENT, dtype=np.uint8)
        part[_unpack(packed)] = 1
        table[segment * _SEGMENT // 8 : (segment + 1) * _SEGMENT // 8] = np.packbits(part, bitorder="little")
    return hashes.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every value that went into the filter, and for a few others."""
    found = np.ones(len(hashes), dtype=bool)
    for at in _positions(hashes, len(table) * 8):
        found &= (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found
