"""Encodes texts into the pieces of a merge-type vocabulary, and decodes them.

Merging starts from single characters and joins the best-scored neighbours until
none are left to join. The result has a property that makes merging a whole text
needless: pieces are its encoding exactly if each two neighbours, merged anew on
their own, come out unchanged. So an automaton finds the longest piece at each
position of a word, and pieces are laid one after the other as long as they fit;
where nothing fits any more, the last piece gives way to a shorter one, and the
position after it is marked so that it is never tried again.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.scratch import evaluated_once
from postpulse.llm.words import split_at_blanks

#: Encoded words and compared neighbours that a worker remembers; each memory starts anew when it is full.
REMEMBERED = 400_000
#: Texts that a worker encodes or decodes at a time.
ROWS = 2048

BLANK = "▁"
_NONE = -1
#: Words for which no piece reaches from one into the next (checked when a vocabulary is read).
_WORDS = re.compile(f"{BLANK}*(?:[^\\W\\d_¹²³¼½¾]+|(?:[^\\w{BLANK}]|[\\d_¹²³¼½¾])+)|{BLANK}+")
_NOT_UTF8 = re.compile("[\udc80-\udcff]")
#: Stands for control pieces while decoding: they have no text, but keep bytes around them apart.
_CONTROL = "\ud800"


def read_piece_model(path: str) -> list[tuple[str, str, float]]:
    """Each piece of a sentencepiece model by id: its text, its kind (piece, byte, control or unknown) and score.

    The codec knows merge-type models that take texts as they are, put a blank
    before them and spell unknown characters in bytes. Others are refused.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    how, trained, kinds = model.normalizer_spec, model.trainer_spec, model.SentencePiece
    plain = not how.precompiled_charsmap and how.add_dummy_prefix and how.escape_whitespaces
    if trained.model_type != trained.BPE or not plain or how.remove_extra_whitespaces or not trained.byte_fallback:
        raise ValueError(f"{path} is not a merge-type model of plain texts with byte fallback")
    names = {kinds.NORMAL: "piece", kinds.BYTE: "byte", kinds.CONTROL: "control", kinds.UNKNOWN: "unknown"}
    if any(p.type not in names for p in model.pieces):
        raise ValueError(f"{path} has user-defined or unused pieces")
    return [(p.piece, names[p.type], p.score) for p in model.pieces]


def _characters(text: str) -> str:
    """Puts single bytes together as characters; those left over become replacement characters."""
    if not _NOT_UTF8.search(text):
        return text
    text = text.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape")
    return _NOT_UTF8.sub("�", text)


class _Memory(dict):
    """Remembers the results of a function of its keys."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


class PieceCodec:
    """Encodes and decodes with the pieces that `read_piece_model` gives."""

    def __init__(self, model: list[tuple[str, str, float]]):
        self.texts = [text for text, _, _ in model]
        self.ids = {text: i for i, (text, kind, _) in enumerate(model) if kind == "piece"}
        self.costs = {text: -score for text, kind, score in model if kind == "piece"}
        self.lengths = [len(text) for text in self.texts]
        self.bytes = {int(text[1:-1], 16): i for i, (text, kind, _) in enumerate(model) if kind == "byte"}
        if not set("".join(self.ids)) <= self.ids.keys():
            raise ValueError("some pieces have characters that are no pieces themselves")
        self.shorter = [self._longest_start(text) if text in self.ids else _NONE for text in self.texts]
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        by_word = all(_WORDS.fullmatch(text) for text in self.ids)
        self.words = _WORDS.findall if by_word else lambda text: [text]
        # Texts that must not be cut at each blank.
        self.uncut = f"^ |  |{BLANK}" if by_word else ""
        self.encoded = _Memory(self._encode_word)
        self.fits = _Memory(self._fit)
        # What ids stand for; bytes of longer characters are put together when decoding.
        plain = {"piece": lambda text: text.replace(BLANK, " "), "control": lambda _: _CONTROL, "unknown": lambda _: " ⁇ "}
        self.decoded = [plain[kind](text) if kind in plain else None for text, kind, _ in model]
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte]).decode("utf-8", "surrogateescape")
        # Ids that always stand for the same text, whatever is beside them.
        self.steady = np.array([kind == "piece" or kind == "byte" and int(text[1:-1], 16) < 128 for text, kind, _ in model])
        self.steady_texts = pa.array([text if steady else "" for text, steady in zip(self.decoded, self.steady)], pa.string())
        self.steady_sizes = pc.binary_length(self.steady_texts).to_numpy()
        self.after_blank = np.array([text[:1] == BLANK for text in self.texts])

    def _longest_start(self, text: str) -> int:
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), _NONE)

    def merge(self, text: str) -> list[str]:
        """Joins the best-scored neighbours, the leftmost of equals, until none can be joined."""
        parts = list(text)
        cost = lambda i: self.costs.get(parts[i] + parts[i + 1], math.inf)
        costs = [cost(i) for i in range(len(parts) - 1)]
        while costs and (least := min(costs)) < math.inf:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            for i in range(max(at - 1, 0), min(at + 1, len(costs))):
                costs[i] = cost(i)
        return parts

    def _fit(self, neighbours: int) -> bool:
        """Whether merging the text of a piece and the one before it gives both again."""
        before, piece = divmod(neighbours, len(self.texts))
        texts = [self.texts[i] for i in (before - 1, piece) if i >= 0]
        return self.merge("".join(texts)) == texts

    def _encode_word(self, word: str) -> bytes:
        lengths, shorter, fits, count = self.lengths, self.shorter, self.fits, len(self.texts)
        longest = [_NONE] * len(word)
        for end, piece in self.automaton.iter(word):
            longest[end + 1 - lengths[piece]] = piece
        failed = bytearray(len(word) // 8 + 1)  # one bit for each position
        found, before, at = array("I"), 0, 0  # `before` is the last piece + 1, or 0 where none reaches
        while at < len(word):
            piece = longest[at]
            if piece == _NONE:
                # No piece has this character, so none reaches across it.
                found.extend(self.bytes[b] for b in word[at].encode())
                before, at = 0, at + 1
                continue
            while failed[(end := at + lengths[piece]) >> 3] >> (end & 7) & 1 or not fits[before * count + piece]:
                piece = shorter[piece]
                while piece == _NONE:
                    failed[at >> 3] |= 1 << (at & 7)
                    last = found.pop()
                    at -= lengths[last]
                    before = found[-1] + 1 if at and longest[at - 1] != _NONE else 0
                    piece = shorter[last]
            found.append(piece)
            before, at = piece + 1, end
        return found.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return np.zeros(0, dtype="<u4")
        words = self.words(BLANK + text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, words)), dtype="<u4")

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as `encode` gives them; a part between blanks that many texts have is encoded once."""
        cut = pc.invert(pc.match_substring_regex(texts, self.uncut)).fill_null(False)
        parts, which, starts = split_at_blanks(pc.if_else(cut, texts, ""))
        encoded, words = self.encoded.__getitem__, self.words
        ids = [b"".join(map(encoded, words(BLANK + part))) for part in parts.tolist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), dtype="<i4"))
        found = lists.take(pa.array(which)).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(np.diff(ends)[which])])[starts]
        cut = pc.and_(cut, pc.greater(pc.binary_length(texts), 0)).fill_null(False).to_numpy(zero_copy_only=False)
        if not cut.all():
            own = [found[ends[i] : ends[i + 1]] if cut[i] else self.encode(texts[i].as_py()).view("<i4") for i in range(len(texts))]
            found, ends = np.concatenate([np.zeros(0, "<i4"), *own]), np.cumsum([0, *map(len, own)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text of ids[ends[i] : ends[i + 1]] for each i, as `decode` gives it."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.texts):
            raise IndexError("an id is not in the vocabulary")
        joined = self.steady_texts.take(pa.array(ids))
        sizes = np.concatenate([[0], np.cumsum(self.steady_sizes[ids])])[ends]
        texts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(sizes.astype(np.int32)), joined.buffers()[2])
        filled = ends[1:] > ends[:-1]
        blank = np.zeros(len(texts), dtype=bool)
        blank[filled] = self.after_blank[ids[ends[:-1][filled]]]
        texts = pc.if_else(pa.array(blank), pc.utf8_slice_codeunits(texts, 1), texts)
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(~self.steady[ids]), "right") - 1)
        if len(odd):
            changed = np.zeros(len(texts), dtype=bool)
            changed[odd] = True
            own = pa.array([self.decode(ids[ends[i] : ends[i + 1]]) for i in odd], pa.string())
            texts = pc.replace_with_mask(texts, pa.array(changed), own)
        return texts

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: without the blank put before it, and with a mark for each byte that is no character."""
        text = "".join(map(self.decoded.__getitem__, ids.tolist()))
        first = next((i for i in ids if self.decoded[i] != _CONTROL), None)
        if first is not None and self.texts[first][:1] == BLANK:
            text = text.replace(" ", "", 1)
        return "".join(map(_characters, text.split(_CONTROL)))


@lru_cache(maxsize=1)
def _codec(model: tuple) -> PieceCodec:
    return PieceCodec(list(model))


def codec_for(model) -> PieceCodec:
    """The worker's codec for a broadcast model, kept with its words from task to task."""
    return _codec(tuple(model.value))


def encode_text(spark: SparkSession, text: Column, model: list[tuple[str, str, float]]) -> Column:
    """The ids of whole texts as array<int>; a null or empty text has none."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_for(shared)
        return pa.concat_arrays([codec.encode_all(texts[i : i + ROWS]) for i in range(0, len(texts) or 1, ROWS)])

    return evaluated_once(encode)(text)


def decode_ids(spark: SparkSession, ids: Column, model: list[tuple[str, str, float]]) -> Column:
    """The texts of id arrays. An id that the model lacks is an error; a null array counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        codec, texts = codec_for(shared), []
        for i in range(0, len(arrays) or 1, ROWS):
            own = arrays[i : i + ROWS]
            sizes = pc.list_value_length(own).fill_null(0).to_numpy(zero_copy_only=False)
            texts.append(codec.decode_all(own.flatten().to_numpy(), np.cumsum([0, *sizes])))
        return pa.concat_arrays(texts)

    return decode(ids)
