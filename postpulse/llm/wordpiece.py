"""Lengths in word pieces, without making the pieces.

The vocabulary is a trie with failure links. A node also knows how many pieces
are complete when its link is taken. So a word is read once, letter by letter,
and the greedy longest-match length is the sum of what its links complete.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import WHITE_SPACE

#: Words whose length each task remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 1_000_000

_START, _INSIDE = 0, 1


class PieceCounter:
    """Greedy word-piece lengths for a vocabulary of word starts and continuations."""

    def __init__(self, starts: set[str], inside: set[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        self.link: list[int | None] = [None, None]
        self.completed = [0, 0]
        ends = {self._add(root, piece) for root, own in ((_START, starts), (_INSIDE, inside)) for piece in own if piece}
        queue = deque((root, letter, node) for root in (_START, _INSIDE) for letter, node in self.next[root].items())
        while queue:
            parent, letter, node = queue.popleft()
            if node in ends:
                self.link[node], self.completed[node] = _INSIDE, 1
            else:
                at, count = self.link[parent], self.completed[parent]
                while at is not None and letter not in self.next[at]:
                    count += self.completed[at]
                    at = self.link[at]
                if at is not None:
                    self.link[node], self.completed[node] = self.next[at][letter], count
            queue.extend((node, following, child) for following, child in self.next[node].items())

    def _add(self, node: int, piece: str) -> int:
        for letter in piece:
            if letter not in self.next[node]:
                self.next[node][letter] = len(self.next)
                self.next.append({})
                self.link.append(None)
                self.completed.append(0)
            node = self.next[node][letter]
        return node

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if the vocabulary can't spell it."""
        node, pieces = _START, 0
        for letter in word:
            while letter not in self.next[node]:
                pieces += self.completed[node]
                node = self.link[node]
                if node is None:
                    return 0
            node = self.next[node][letter]
        while node != _INSIDE:
            pieces += self.completed[node]
            node = self.link[node]
            if node is None:
                return 0
        return pieces


def read_pieces(path: str) -> tuple[set[str], set[str]]:
    """Word starts and continuations of a sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in ordinary]
    return {p[1:] for p in pieces if p[0] == "▁" and p != "▁"}, {p for p in pieces if p[0] != "▁"}


def piece_counts(docs: DataFrame, starts: set[str], inside: set[str]) -> DataFrame:
    """For each row: doc_id, n_words (split at ASCII white space), n_pieces, n_unknown.

    A word that the vocabulary can't spell is unknown and counts as one piece.
    A null or empty text has no words. Every row is counted on its own.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((starts, inside))
    kind = pa.struct({"n_words": pa.int64(), "n_pieces": pa.int64(), "n_unknown": pa.int64()})

    def count(batches):
        counter, known = PieceCounter(*vocabulary.value), {}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().translate(WHITE_SPACE).split()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(word.decode())
                lengths = [known[word] for word in words]
                unknown = lengths.count(0)
                rows.append({"n_words": len(words), "n_pieces": sum(lengths) + unknown, "n_unknown": unknown})
            counts = pa.array(rows, kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts.flatten()], names=["doc_id", *kind.names])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_words bigint, n_pieces bigint, n_unknown bigint"
    )
