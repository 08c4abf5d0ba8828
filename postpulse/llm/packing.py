"""Packing of documents into training sequences of fixed length.

Best fit, longest first: each document goes into the fullest sequence that has
room for it and holds neither another document of its source nor one of its
duplicate cluster. Sequences carry their sources and clusters as bitmaps and
are kept by the room left; the search goes on to the next larger room until a
compatible sequence is found. Documents are dealt to groups by hash, and each
group is packed by one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.encoder import encoder_for
from postpulse.llm.scratch import stored

#: Documents packed together by one task. More would hardly fill sequences better.
GROUP_DOCS = 8192

PLACES = "bin_id string, slot int, doc_id string, start bigint, n_tokens bigint"


class OpenBins:
    """Bins by the room left in them, found by the tightest fit that has no conflict."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        self.used = 0  # bit r is set while a bin with room r is open
        self.count = 0

    def place(self, length: int, source: int, cluster: int) -> int:
        """Puts an item of one source bit and one cluster bit (or 0: no conflict) into a bin; returns its number."""
        left = self.used >> length
        room = length
        while left:
            step = (left & -left).bit_length() - 1
            room += step
            for held in self.rooms[room]:
                if not held[0] & source and not held[1] & cluster:
                    return self._move(room, held, length, source, cluster)
            left >>= step + 1
            room += 1
        self.count += 1
        self._keep(self.capacity - length, (source, cluster), self.count - 1)
        return self.count - 1

    def _move(self, room: int, held: tuple[int, int], length: int, source: int, cluster: int) -> int:
        same = self.rooms[room][held]
        number = same.pop()
        if not same:
            del self.rooms[room][held]
            if not self.rooms[room]:
                self.used &= ~(1 << room)
        self._keep(room - length, (held[0] | source, held[1] | cluster), number)
        return number

    def _keep(self, room: int, held: tuple[int, int], number: int) -> None:
        if room:
            self.rooms[room][held].append(number)
            self.used |= 1 << room


def pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Places all rows (doc_id, length, source, cluster) of a group.

    A document longer than a sequence fills whole ones; its rest is placed like
    a short document. Bits for clusters are given only to those with several
    rows here, and none to null sources.
    """
    rows = rows.sort_values(["length", "doc_id"], ascending=[False, True], kind="stable")
    sources = {s: 1 << i for i, s in enumerate(sorted(rows["source"].dropna().unique()))}
    repeated = (c for c, n in Counter(rows["cluster"]).items() if n > 1)
    clusters = {c: 1 << i for i, c in enumerate(repeated)}
    pieces = []
    for doc_id, length, source, cluster in rows[["doc_id", "length", "source", "cluster"]].itertuples(index=False):
        whole = length - length % capacity
        pieces += [(doc_id, at, capacity, source, cluster) for at in range(0, whole, capacity)]
        if length > whole:
            pieces.append((doc_id, whole, length - whole, source, cluster))
    pieces.sort(key=lambda piece: -piece[2])
    bins, numbers = OpenBins(capacity), []
    for _, _, length, source, cluster in pieces:
        numbers.append(bins.place(length, sources.get(source, 0), clusters.get(cluster, 0)))
    placed = pd.DataFrame([piece[:3] for piece in pieces], columns=["doc_id", "start", "n_tokens"])
    placed["bin"] = np.array(numbers, dtype=np.int64)
    placed["slot"] = placed.groupby("bin").cumcount()
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, group_docs: int = GROUP_DOCS, clusters: DataFrame | None = None
) -> DataFrame:
    """Where each document's tokens go: bin_id, slot (order in the bin), doc_id, start, n_tokens.

    Every document is placed whole, with one end token; one longer than
    `capacity` continues in other bins from token `start`. No bin holds two
    pieces of one source, or of one duplicate cluster. `clusters` names these by
    doc_id and cluster, with one row for each doc_id; other texts form one cluster
    if they have the same words but for case.

    A null or empty text has its end token alone. A null source conflicts with
    nothing. Repeated rows and rows with a null doc_id are placed one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(shared.value)
        for texts in batches:
            yield pa.array(encoder.token_counts(texts) + 1, pa.int64())
        encoder.forget_sizes()

    words = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    # Texts end here: later steps need only their lengths and hashes.
    rows = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas would round large numbers beside nulls
        token_count("text").alias("length"),
        "source",
        F.xxhash64(words).alias("cluster"),
        F.xxhash64("doc_id", "text").alias("part"),
    )
    rows = stored(rows, "lengths")
    groups = max(1, -(-rows.count() // group_docs))
    rows = rows.withColumn("part", F.pmod("part", F.lit(groups)))
    if clusters is not None:
        named = clusters.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("cluster").alias("named"))
        rows = rows.join(named, "doc_id", "left").withColumn("cluster", F.coalesce("named", "cluster")).drop("named")

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        placed = pack_group(group, capacity)
        placed["bin_id"] = f"{key[0]}-" + placed.pop("bin").astype(str)
        return placed[["bin_id", "slot", "doc_id", "start", "n_tokens"]]

    return rows.groupBy("part").applyInPandas(pack, PLACES).withColumn("doc_id", F.col("doc_id").cast("bigint"))
