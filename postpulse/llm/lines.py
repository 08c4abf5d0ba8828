"""Removal of lines that many documents share.

Line hashes seen once and seen twice go into two Bloom filters. Only lines in
the second one, the suspected repeats, are shuffled; counting them by a
128-bit digest confirms the real repeats and finds where each occurs first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.filters import FILTER_BITS, may_hold, seen_filter
from postpulse.llm.scratch import evaluated_once, stored


def _key(line: bytes) -> bytes:
    """White space at the ends and the case of A-Z don't count."""
    return line.strip().lower()


def _digests(text: str | None) -> set[bytes]:
    return {xxhash.xxh3_128_digest(key) for line in (text or "").encode().split(b"\n") if (key := _key(line))}


def _line_hashes(texts: pa.Array) -> np.ndarray:
    """The hashes of the different lines of each text, one text after the other."""
    return np.frombuffer(b"".join(d[:8] for text in texts for d in _digests(text.as_py())), dtype=np.int64)


def _suspects(text: Column, filled) -> Column:
    @F.arrow_udf("array<binary>")
    def suspects(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            digests = sorted(_digests(value))
            passed = may_hold(filled.value, np.frombuffer(b"".join(d[:8] for d in digests), dtype=np.int64))
            out.append([d for d, p in zip(digests, passed) if p])
        return pa.array(out, pa.list_(pa.binary()))

    return suspects(text)


def _without(text: Column, dropped: Column, first: Column) -> Column:
    """Texts without the lines whose digests are in `dropped`, but for the first one of each in `first`."""
    kind = pa.struct({"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()})

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, dropped: pa.Array, first: pa.Array) -> pa.Array:
        rows = []
        for text, drop, keep in zip(texts.to_pylist(), dropped.to_pylist(), first.to_pylist()):
            lines = kept = (text or "").split("\n")
            if drop:
                drop, keep, kept = set(drop), set(keep or ()), []
                for line in lines:
                    digest = xxhash.xxh3_128_digest(_key(line.encode()))
                    if digest in keep:
                        keep.remove(digest)
                    elif digest in drop:
                        continue
                    kept.append(line)
                text = "\n".join(kept)
            rows.append({"text": text, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, kind)

    return evaluated_once(without)(text, dropped, first)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """The documents without the lines that at least `min_docs` (2 or more) rows hold.

    Returns the struct `row` (the input row with its new text), `n_lines`
    (before) and `n_dropped`. With `keep_first`, the row that comes first by
    doc_id, then by text hash, keeps a common line's first occurrence;
    otherwise every occurrence goes.

    Lines compare without ASCII white space at their ends and without the case
    of A-Z; blank lines are never common. A null text stays null and counts as
    one empty line. Rows with a null doc_id come first; repeated rows each
    count as a document and get equal results.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be 2 or more")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.struct(F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("hash")).alias("key")
    )
    twice = seen_filter(docs.select("text"), times=2, bits=filter_bits, hashed=_line_hashes)
    suspects = rows.select("key", F.explode(_suspects(F.col("row.text"), twice)).alias("line"))
    common = suspects.groupBy("line").agg(F.count("*").alias("n"), F.min("key").alias("first"))
    # Stored, so that the join with it can split the most frequent lines.
    common = stored(common.where(F.col("n") >= min_docs).drop("n"), "common-lines")
    first = F.when(F.col("first") == F.col("key"), F.col("line")) if keep_first else F.lit(None).cast("binary")
    by_row = (
        suspects.join(common, "line")
        .withColumn("first", first)
        .groupBy("key")
        .agg(F.collect_set("line").alias("dropped"), F.collect_set("first").alias("first"))
        .select(F.col("key.id").alias("_id"), F.col("key.hash").alias("_hash"), "dropped", "first")
    )
    joined = rows.join(by_row, F.col("key.id").eqNullSafe(F.col("_id")) & (F.col("key.hash") == F.col("_hash")), "left")
    done = joined.select("row", _without(F.col("row.text"), F.col("dropped"), F.col("first")).alias("done"))
    return done.select(
        F.col("row").withField("text", F.col("done.text")).alias("row"), "done.n_lines", "done.n_dropped"
    )
