"""Which tokens of two vocabularies stand for the same text, and how often they do.

Both vocabularies cut a text at some of the same places. The tokens between two
such places form a group, and each token of one vocabulary is linked with each of
the other there. The first pass over the documents counts in how many of them each
pair of ids is linked; the second one aligns them again and looks the counts up.
Texts are encoded once and the ids stored, so that aligning again costs little.

Counts are kept without keys while they are added: a perfect hash function numbers
the pairs, and tasks add plain vectors of counts, first in branches, then in all.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.encoder import encoder_for
from postpulse.llm.perfect_hash import PerfectHash
from postpulse.llm.scratch import stored
from postpulse.llm.words import text_slices

#: The most pairs in a table of counts, of at most 17 bytes each. Workers hold one table; more pairs take more passes.
TABLE_PAIRS = 16_000_000
#: Pairs that a task counts before it passes them on.
HELD_PAIRS = 2_000_000
#: Words whose ids each Python worker remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 500_000
#: Vectors of counts travel in pieces of this many, and are first added in this many branches.
SEGMENT = 1 << 13
BRANCHES = 64

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_NOTHING = np.zeros(0, dtype=np.int64)
_WHITE_RUN = re.compile(r"\s\s")
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Aligned:
    """Tokens and links of some texts, with the number of the text for each group and link."""

    texts: int
    tokens: tuple[np.ndarray, np.ndarray]  # ids in each vocabulary
    groups: tuple[np.ndarray, np.ndarray]  # the group of each token
    group_text: np.ndarray
    link_text: np.ndarray
    pair: np.ndarray  # both ids as one number
    times: np.ndarray  # how often the pair is linked in the group

    def per_text(self, where: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        total = np.zeros(self.texts, dtype=np.int64)
        np.add.at(total, where, values)
        return total

    def written(self) -> pa.Array:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        sides = []
        for ids, groups in zip(self.tokens, self.groups):
            starts = np.searchsorted(groups, np.arange(len(self.group_text) + 1)).astype(np.int32)
            sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), pa.array(ids).cast(pa.string())), ","))
        both = pc.binary_join_element_wise(*sides, "|")
        starts = np.searchsorted(self.group_text, np.arange(self.texts + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), both), ";")


class Aligner:
    """Aligns a byte-level vocabulary with one of merged pieces.

    Neither joins text across a single blank between other characters. So texts
    are cut there, and each different word is encoded once.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        self.encoder, self.processor = encoder_for(tokenizer_json), SentencePieceProcessor(model_proto=model)
        tokenizer, pieces = self.encoder.tokenizer, self.processor
        # Byte-level entries have a character for each byte.
        entries = [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        merged = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.bytes = [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(merged)]
        self.lengths = np.array(entries), np.array(list(map(len, self.bytes)))
        self.stored_as = np.dtype("<u2" if max(len(entries), len(merged)) <= 1 << 16 else "<u4")
        self.pieces: dict[str, bytes | None] = {}

    def _learn(self, words: set[str]) -> None:
        """Encodes words with a blank before them in pieces; None if the pieces do not spell the word."""
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
            self.encoder.later.clear()
        new = [word for word in words if word not in self.pieces]
        ids = self.processor.encode(new, num_threads=1)
        spell = lambda ids: b"".join(map(self.bytes.__getitem__, ids))
        exact = spell(chain.from_iterable(ids)) == "".join(f" {word}" for word in new).encode()
        for word, own in zip(new, ids):
            self.pieces[word] = array("I", own).tobytes() if exact or spell(own) == f" {word}".encode() else None

    def _tokens(self, words: list[str]) -> tuple[bytes, bytes]:
        """A text's ids in both vocabularies; none if either does not spell the text with a blank before it."""
        pieces = list(map(self.pieces.__getitem__, words))
        if not words or None in pieces:
            return b"", b""
        both = b"".join(map(self.encoder.later.__getitem__, words)), b"".join(pieces)
        tokens = [np.frombuffer(ids, dtype="<u4") for ids in both]
        # Bytes that the first vocabulary lacked would be missing.
        length_a, length_b = (int(length[ids].sum()) for length, ids in zip(self.lengths, tokens))
        return tuple(ids.astype(self.stored_as).tobytes() for ids in tokens) if length_a == length_b else (b"", b"")

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        split = lambda text: _LONE_BLANK.split(text) if _WHITE_RUN.search(f" {text} ") else text.split(" ")
        words = [split(text) if text else [] for text in texts]
        self._learn(set().union(*words))
        return [self._tokens(own) for own in words]

    def align(self, encoded: Sequence[pa.Array]) -> Aligned:
        """Aligns texts by the ids that `encode` gave for them, a column for each vocabulary."""
        tokens = tuple(np.frombuffer(b"".join(ids.to_pylist()), self.stored_as).astype(np.int64) for ids in encoded)
        counts = pc.binary_length(encoded[0]).to_numpy() // self.stored_as.itemsize
        # Both sides spell the same bytes, so their tokens end at comparable places.
        ends = [np.cumsum(length[ids]) for length, ids in zip(self.lengths, tokens)]
        cut = []
        for own, other in (ends, ends[::-1]):
            marked = np.zeros(int(own[-1]) + 1 if len(own) else 1, dtype=bool)
            marked[other] = True
            cut.append(marked[own])
        groups = tuple(np.cumsum(c) - c for c in cut)
        text_of_token = np.repeat(np.arange(len(counts)), counts)
        group_text = text_of_token[cut[0]]

        # Equal tokens of a group share their links, so long runs of one token stay small.
        (group_a, id_a, times_a), (group_b, id_b, times_b) = (
            self._distinct(g, ids, len(length)) for g, ids, length in zip(groups, tokens, self.lengths)
        )
        partners = np.bincount(group_b, minlength=len(group_text))
        first = np.cumsum(partners) - partners
        count = partners[group_a]
        a = np.repeat(np.arange(len(group_a)), count)
        b = first[group_a[a]] + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        pair = id_a[a] * len(self.lengths[1]) + id_b[b]
        return Aligned(len(counts), tokens, groups, group_text, group_text[group_a[a]], pair, times_a[a] * times_b[b])

    @staticmethod
    def _distinct(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique(groups * size + ids, return_counts=True)
        return keys // size, keys % size, times


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The worker's aligner, kept with its words from task to task."""
    return Aligner(tokenizer_json, model)


def _encoded(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """doc_id and the ids of its text in both vocabularies, a and b, as binary numbers."""

    @F.arrow_udf("struct<a: binary, b: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        aligner, done = _aligner(tokenizer_json, model), []
        for start, end in text_slices(texts):
            done += aligner.encode(texts[start:end].to_pylist())
        return pa.StructArray.from_arrays([pa.array([ids[side] for ids in done], pa.binary()) for side in (0, 1)], ["a", "b"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), encode("text").alias("ids")).select("doc_id", "ids.*")


def _count_pairs(encoded: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """pair, docs: in how many documents pairs are linked; a pair comes from many tasks."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        total = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(total, place, np.concatenate([n for _, n in held]))
        return pairs, total

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = _aligner(tokenizer_json, model), []
        ready = lambda: pa.record_batch([pa.array(column) for column in held[0]], names=["pair", "docs"])
        for batch in batches:
            for start, end in text_slices(batch.column(0)):
                done = aligner.align([ids[start:end] for ids in batch.columns])
                span = len(aligner.lengths[0]) * len(aligner.lengths[1])
                once = np.unique(done.link_text * span + done.pair) % span
                held.append(np.unique(once, return_counts=True))
                if sum(len(pairs) for pairs, _ in held) > HELD_PAIRS:
                    held = [merged(held)]
                    if len(held[0][0]) > HELD_PAIRS // 2:
                        yield ready()
                        held = []
        if held:
            held = [merged(held)]
            yield ready()

    return encoded.select("a", "b").mapInArrow(count, "pair bigint, docs bigint")


@dataclass
class PairTable:
    """Document counts of known pairs, and which are the highest of their first id."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest; 0 and False for pairs of other tables."""
        if not len(self.pairs):
            return np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        at = self.number(pairs)
        known = (at >= 0) & (self.pairs[at] == pairs)
        return np.where(known, self.counts[at], 0), known & self.best[at]


def _added(vectors: DataFrame, *keys: str) -> DataFrame:
    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SEGMENT, dtype=np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts.as_py(), dtype=np.int64)
        return rows.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    return vectors.groupBy(*keys).applyInArrow(add, vectors.schema)


def _pair_table(counted: DataFrame, second_size: int) -> PairTable:
    """Adds the counts of all tasks up. `counted` has a bounded number of different pairs."""
    pairs = counted.select("pair").distinct().toArrow()["pair"].to_numpy()
    number = PerfectHash(pairs)
    shared = counted.sparkSession.sparkContext.broadcast(number)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(-(-len(pairs) // SEGMENT) * SEGMENT, dtype=np.int64)
        for batch in batches:
            np.add.at(vector, shared.value(batch["pair"].to_numpy()), batch["docs"].to_numpy())
        branch = TaskContext.get().partitionId() % BRANCHES
        for segment, counts in enumerate(vector.reshape(-1, SEGMENT)):
            if counts.any():
                columns = [pa.array([segment]), pa.array([branch]), pa.array([counts.tobytes()], pa.binary())]
                yield pa.record_batch(columns, names=["segment", "branch", "counts"])

    vectors = counted.mapInArrow(dense, "segment bigint, branch bigint, counts binary")
    total = _added(_added(vectors, "segment", "branch"), "segment").toArrow().sort_by("segment")
    counts = np.frombuffer(b"".join(total["counts"].to_pylist()), dtype=np.int64)[: len(pairs)]
    by_number = np.empty_like(pairs)
    by_number[number(pairs)] = pairs
    first = by_number // second_size
    highest = np.zeros(int(first.max()) + 1 if len(first) else 0, dtype=np.int64)
    np.maximum.at(highest, first, counts)
    return PairTable(number, by_number, counts, counts == highest[first])


def align_vocabularies(
    docs: DataFrame, tokenizer_json: str, model: bytes, table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """For each row of docs: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    `tokenizer_json` is the file of a byte-level vocabulary (a), `model` that of one of
    merged pieces (b); n_a and n_b count their tokens. A pair's count is the number of rows in which it
    is linked. count_sum adds the counts of all links; n_best counts the links whose
    count is the highest of their first id. `groups` lists the ids of each group.

    A text that is null or empty, or that either vocabulary does not spell exactly,
    has no tokens. Repeated rows count each time.
    """
    spark = docs.sparkSession
    size = SentencePieceProcessor(model_proto=model).get_piece_size()
    encoded = stored(_encoded(docs, tokenizer_json, model), "encoded")
    counted = stored(_count_pairs(encoded, tokenizer_json, model), "linked-pairs")
    # All pairs of a first id go into one table, so that it knows the highest count.
    tables = max(1, -(-counted.select("pair").distinct().count() // table_pairs))
    first_id = F.floor(F.col("pair") / size)
    kind = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("groups", pa.string())])

    def with_table(number: int):
        table = spark.sparkContext.broadcast(_pair_table(counted.where(first_id % tables == number), size))

        @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _COUNTS)}, groups: string>")
        def aligned(a: pa.Array, b: pa.Array) -> pa.Array:
            aligner, parts = _aligner(tokenizer_json, model), [pa.array([], kind)]
            for start, end in text_slices(a):
                done = aligner.align([a[start:end], b[start:end]])
                pairs, place = np.unique(done.pair, return_inverse=True)
                count, best = (values[place] for values in table.value.look_up(pairs))
                tokens = [done.group_text[groups] for groups in done.groups]
                columns = [
                    *(done.per_text(where) for where in tokens),
                    done.per_text(done.group_text),
                    done.per_text(done.link_text, done.times),
                    done.per_text(done.link_text, done.times * best),
                    done.per_text(done.link_text, done.times * count),
                ]
                parts.append(pa.StructArray.from_arrays([*map(pa.array, columns), done.written()], fields=list(kind)))
            return pa.concat_arrays(parts)

        return aligned("a", "b")

    if tables == 1:
        return encoded.select("doc_id", with_table(0).alias("found")).select("doc_id", "found.*")
    # What a table adds depends on the ids alone, so equal texts may share it.
    key = F.md5(F.concat("a", "b")).alias("key")
    rows = stored(encoded.select("doc_id", key, with_table(0).alias("found")).select("doc_id", "key", "found.*"), "aligned")
    more = []
    for number in range(1, tables):
        own = encoded.select(key, with_table(number).alias("found"))
        more.append(stored(own.groupBy("key").agg(F.first("found.n_best").alias("b"), F.first("found.count_sum").alias("c")), "aligned"))
    sums = reduce(DataFrame.unionByName, more).groupBy("key").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    total = lambda name, added: (F.col(name) + F.col(added)).alias(name)
    return rows.join(sums, "key").select("doc_id", *_COUNTS[:4], total("n_best", "b"), total("count_sum", "c"), "groups")
