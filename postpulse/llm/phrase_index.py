"""An index of word sequences that counts phrases by growing them at either end.

It keeps, for a sequence of word numbers and for its reverse, the word that
precedes each position, with positions ordered by the words that follow (the
Burrows-Wheeler transform). All places of a phrase are one range of positions in
either order. A range grows by a word at one end without looking at the sequence
again: the preceding words in the range say by which words, how often, and where
the longer phrase's ranges are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass
class Phrases:
    """Phrases of one length: their words, and their ranges in both orders."""

    words: np.ndarray  # one row of word numbers for each phrase
    first: np.ndarray  # start of the range in the order of the sequence
    mirrored: np.ndarray  # start of the range in the order of its reverse
    count: np.ndarray  # size of both ranges: the phrase's occurrences

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.first[chosen], self.mirrored[chosen], self.count[chosen])


def _order(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Positions by the `depth` words that start there."""
    if not depth:
        return np.arange(len(sequence))
    ahead = np.concatenate([sequence, np.zeros(depth, sequence.dtype)])
    columns = [ahead[k : k + len(sequence)] for k in range(depth)]
    bits = int(sequence.max()).bit_length()
    if bits * depth > 63:
        return np.lexsort(columns[::-1])
    key = columns[0]
    for column in columns[1:]:
        key = key << bits | column
    return np.argsort(key)


class _Transform:
    """Preceding words in the order of the following `depth` words, and where a step back leads."""

    def __init__(self, sequence: np.ndarray, depth: int):
        self.before = sequence[_order(sequence, depth) - 1]

    @cached_property
    def back(self) -> np.ndarray:
        back = np.empty(len(self.before), dtype=np.int64)
        back[np.argsort(self.before, kind="stable")] = np.arange(len(self.before))
        return back


class PhraseIndex:
    """Finds the phrases of up to `longest` words in a sequence of word numbers; 0 separates pieces."""

    def __init__(self, sequence: np.ndarray, longest: int):
        # The sequence starts and ends with a separator, so nothing is found around its ends.
        self.sequence = np.concatenate([[0], sequence, [0]]).astype(np.int64)
        self.depth = longest - 1  # the longest phrases need no range of their own

    @cached_property
    def forward(self) -> _Transform:
        return _Transform(self.sequence, self.depth)

    @cached_property
    def reverse(self) -> _Transform:
        return _Transform(self.sequence[::-1], self.depth)

    def single_words(self) -> Phrases:
        counts = np.bincount(self.sequence)
        starts = np.cumsum(counts) - counts
        words = np.flatnonzero(counts[1:]) + 1
        return Phrases(words[:, None], starts[words], starts[words], counts[words])

    def extended(self, phrases: Phrases, to_left: bool) -> Phrases:
        """All phrases with one more word at the left (or right) end that occur.

        The longest phrases grow no further, so they come without ranges.
        """
        own = self.forward if to_left else self.reverse
        first, mirrored = (phrases.first, phrases.mirrored) if to_left else (phrases.mirrored, phrases.first)
        phrase = np.repeat(np.arange(len(first)), phrases.count)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(phrases.count) - phrases.count, phrases.count)
        row = first[phrase] + offset
        word = own.before[row]
        order = np.argsort(phrase * (int(self.sequence.max()) + 1) + word)
        phrase, word, row = phrase[order], word[order], row[order]
        new = np.flatnonzero(np.diff(phrase, prepend=-1) | np.diff(word, prepend=-1))
        count = np.diff(new, append=len(phrase))
        old, added = phrases.words[phrase[new]], word[new][:, None]
        words = np.hstack([added, old] if to_left else [old, added])
        if words.shape[1] > self.depth:
            none = np.zeros(len(words), dtype=np.int64)
            return Phrases(words, none, none, count).where(word[new] != 0)
        # The first row with a word leads to the start of the longer phrase's range.
        grown_first = own.back[np.minimum.reduceat(row, new)] if len(new) else new
        # In the other order, longer phrases share the range of the shorter one, by their new word.
        start = np.cumsum(phrases.count) - phrases.count
        grown_mirrored = mirrored[phrase[new]] + new - start[phrase[new]]
        ranges = (grown_first, grown_mirrored) if to_left else (grown_mirrored, grown_first)
        return Phrases(words, *ranges, count).where(word[new] != 0)
