"""Tokenizer ids of many texts, with the ids of frequent words remembered."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from postpulse.llm.words import split_at_blanks

#: Words remembered by each Python worker; the memory starts anew when it is full.
REMEMBERED_WORDS = 600_000
#: Words whose numbers of ids are remembered, until a task ends.
REMEMBERED_SIZES = 300_000
#: ASCII characters that are neither letters, digits nor white space. An apostrophe may join the letters after it.
MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")


def byte_symbols() -> dict[int, int]:
    """The characters that byte-level vocabularies write for bytes: visible Latin-1 ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + n for n, b in enumerate(others)}


class _Words(dict):
    """Ids by word, as bytes of 32-bit numbers. `blank` is what stands before each word."""

    def __init__(self, tokenizer: Tokenizer, blank: str, plain: _Words | None = None):
        self.tokenizer, self.blank, self.symbols = tokenizer, blank, byte_symbols()
        self.plain = self if plain is None else plain

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            symbols = (self.blank + word).encode().decode("latin-1").translate(self.symbols)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.plain[word[-1]]
        else:
            before, newline, after = word.partition("\n")
            if newline and before[-1:].strip() and after[:1].strip():
                return self[before] + self.plain[newline] + self.plain[after]
            ids = array("I", self.tokenizer.encode(self.blank + word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class _Sizes(dict):
    """Numbers of ids by word. They take less time and room than the ids."""

    def __init__(self, words: _Words, plain: _Sizes | None = None):
        self.tokenize, self.encode = words.tokenizer.model.tokenize, words.tokenizer.encode
        self.blank, self.symbols = words.blank, words.symbols
        self.start = words.blank.translate(words.symbols)
        self.plain = self if plain is None else plain

    def __missing__(self, word: str) -> int:
        letters = word if word.isalpha() else word.rstrip(MARKS)
        if not letters.isalpha():
            before, newline, after = word.partition("\n")
            if newline and before[-1:].strip() and after[:1].strip():
                return self[before] + 1 + self.plain[after]
            size = len(self.encode(self.blank + word, add_special_tokens=False))
        elif len(letters) < len(word):
            return self[letters] + self.plain[word[len(letters) :]]
        elif word.isascii():
            size = len(self.tokenize(self.start + word))
        else:
            size = len(self.tokenize(self.start + word.encode().decode("latin-1").translate(self.symbols)))
        self[word] = size
        return size


class Encoder:
    """Encodes whole texts with the same ids as the tokenizers library gives them.

    Byte-level vocabularies never join text across a single blank, so such texts
    are cut there and each different word is encoded once. Other texts and
    vocabularies go through the library whole. The names of special tokens count
    as ordinary text, unless `names_are_tokens`; a null or empty text has no ids.
    """

    def __init__(self, tokenizer_json: str, names_are_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.names = []
        if names_are_tokens:
            self.with_names = Tokenizer.from_str(tokenizer_json)
            self.names = [token.content for token in self.with_names.get_added_tokens_decoder().values()]
        self.first = _Words(self.tokenizer, "")
        self.later = _Words(self.tokenizer, " ", self.first)
        self.first_sizes = _Sizes(self.first)
        self.sizes = _Sizes(self.later, self.first_sizes)
        self.by_word = (
            isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
            and not self.tokenizer.pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and isinstance(self.tokenizer.model, BPE)
        )

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype="<u4")
        if any(name in text for name in self.names):
            return np.array(self.with_names.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if not self.by_word or "  " in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        self._make_room()
        first, *rest = text.split(" ")
        ids = [self.first[first] if first else b"", *map(self.later.__getitem__, rest)]
        return np.frombuffer(b"".join(ids), dtype="<u4")

    def _make_room(self) -> None:
        if len(self.first) + len(self.later) > REMEMBERED_WORDS:
            self.first.clear()
            self.later.clear()

    def forget_sizes(self) -> None:
        """Frees their memory, which a worker's next task may need for other work."""
        self.first_sizes.clear()
        self.sizes.clear()

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids `encode` gives each text; a word that many texts have is looked up once."""
        whole = np.ones(len(texts), dtype=bool)
        if self.by_word and not self.names:
            whole = pc.match_substring(texts, "  ").fill_null(False).to_numpy(zero_copy_only=False)
        if len(self.sizes) + len(self.first_sizes) > REMEMBERED_SIZES:
            self.forget_sizes()
        words, which, starts = split_at_blanks(pc.if_else(pa.array(whole), "", texts))
        sizes = np.fromiter(map(self.sizes.__getitem__, words.tolist()), np.int64, len(words))
        totals = np.concatenate([[0], np.cumsum(sizes[which])])
        counts = totals[starts[1:]] - totals[starts[:-1] + 1]
        # No blank stands before the first word of a text.
        firsts, own = np.unique(which[starts[:-1]], return_inverse=True)
        counts += np.fromiter(map(self.first_sizes.__getitem__, words[firsts]), np.int64, len(firsts))[own]
        for at in np.flatnonzero(whole):
            counts[at] = len(self.encode(texts[at].as_py()))
        return counts


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str, names_are_tokens: bool = False) -> Encoder:
    """The worker's encoder, kept with its words from task to task."""
    return Encoder(tokenizer_json, names_are_tokens)


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, to be sent to the workers: they may not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
