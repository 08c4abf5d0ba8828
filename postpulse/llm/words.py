"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

A text is folded and cut into words byte by byte: every byte value is either a
separator or maps to the byte it counts as. Words are maximal runs of
non-separators. Each gets a 64-bit hash of its bytes; texts are taken in
slices of half a MB, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_WHITE = b"\t\n\x0b\f\r "
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"

#: Byte maps for bytes.translate(): separators become a blank.
WHITE_SPACE = bytes.maketrans(_WHITE, b" " * len(_WHITE))
WHITE_SPACE_FOLDED = bytes.maketrans(_WHITE + _UPPER, b" " * len(_WHITE) + _LOWER)
ALNUM_FOLDED = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads close values apart."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_powers = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; at least count of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES) + 1, base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about SLICE_BYTES of text each, and one row at least."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield at, to
        at = to


def split_at_blanks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different parts that blanks cut texts into, which of them each part is, and where each text's parts start.

    The last array has one entry more than there are texts. Each text has one
    part more than blanks; a null one counts as empty.
    """
    parts = pc.split_pattern(texts.fill_null(""), " ")
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(), parts.offsets.to_numpy()


def hash_words(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words start.

    The second array has one entry more than there are texts. None counts as
    a text without words.
    """
    joined = b" ".join([t or b"" for t in texts]).translate(table) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.not_equal(data, 32, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])
    text_starts = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_starts)


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the words i to i + length - 1 for every i that has so many after it."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * _ODD + words[k : k + count]
    return mix(total)


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()
