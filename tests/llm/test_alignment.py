"""Aligned vocabularies against a plain comparison of token ends."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm.alignment import align_vocabularies
from postpulse.llm.encoder import byte_symbols, read_tokenizer
from postpulse.llm.perfect_hash import PerfectHash
from postpulse.llm.queries import piece_file, tokenizer_file

SCHEMA = "doc_id bigint, text string, pair string, key int"


@pytest.mark.parametrize("count", [0, 1, 2, 64, 5000, 200_000])
def test_known_keys_get_the_numbers_below_their_count(count):
    keys = np.unique(np.random.default_rng(count).integers(-(2**62), 2**62, count))
    number = PerfectHash(keys)
    assert np.array_equal(np.sort(number(keys)), np.arange(len(keys)))
    assert number(keys + 1).max(initial=-1) < len(keys)


def piece_model():
    with open(piece_file(), "rb") as file:
        return file.read()


def plain_alignment(texts):
    """The groups of each text by walking along both lists of tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    library = SentencePieceProcessor(model_file=piece_file())
    byte = {chr(symbol): value for value, symbol in byte_symbols().items()}

    def piece_bytes(i):
        piece = library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()

    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in library.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            out.append([])
            continue
        groups, at_a, at_b = [([], [])], 0, 0
        while a or b:
            if at_a == at_b and groups[-1][0]:
                groups.append(([], []))
            if a and at_a <= at_b:
                groups[-1][0].append(a[0][0])
                at_a += len(a.pop(0)[1])
            else:
                groups[-1][1].append(b[0][0])
                at_b += len(b.pop(0)[1])
        out.append(groups)
    return out


def plain_rows(rows):
    aligned = plain_alignment([text for _, text, *_ in rows])
    links = [[pair for a, b in groups for pair in product(a, b)] for groups in aligned]
    counts = Counter(pair for own in links for pair in set(own))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    for (doc, *_), groups, own in zip(rows, aligned, links):
        listed = lambda ids: ",".join(map(str, ids))
        written = ";".join(f"{listed(a)}|{listed(b)}" for a, b in groups)
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == best[pair[0]] for pair in own)
        yield doc, n_a, n_b, len(groups), len(own), n_best, sum(counts[pair] for pair in own), written


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with blanks, digits, signs and characters that either vocabulary spells in bytes."""
    rng = random.Random(2)
    parts = ["the ", "Hope", "ful ", "xqz", "1234", "  ", "\n", "漢字", "😀", "é", "...", "=" * 9, "<|endoftext|>", "</s>", "'s ", "naïve ", " ", "\t \t", "\xa0 "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(120)]
    odd = [None, "", " ", "a▁b", "-" * 1000, "xyzzy" * 300, "\x00"]
    rows = [(i, text, "p", i) for i, text in enumerate(texts + odd)]
    return rows + rows[:5] + [(None, "the hope", None, None)]


@pytest.mark.parametrize("table_pairs", [16_000_000, 100])
def test_alignment_matches_plain_comparison(spark, rows, table_pairs):
    """With one table of counts, and with several that take a pass each."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = align_vocabularies(docs, read_tokenizer(tokenizer_file()), piece_model(), table_pairs)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_rows(rows)))


def test_no_documents(no_docs):
    assert align_vocabularies(no_docs, read_tokenizer(tokenizer_file()), piece_model()).count() == 0
