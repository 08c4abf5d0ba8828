"""Phrase counts and scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from postpulse.llm.phrase_index import PhraseIndex
from postpulse.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase int, count string"


@pytest.mark.parametrize("seed", range(40))
def test_ranges_grow_at_either_end(seed):
    rng = np.random.default_rng(seed)
    sequence = rng.integers(0, rng.integers(2, 6), rng.integers(0, 80))
    index = PhraseIndex(sequence, 4)
    phrases = index.single_words()
    for length, to_left in zip(range(1, 5), rng.integers(0, 2, 4)):
        places = [tuple(sequence[i : i + length].tolist()) for i in range(len(sequence) - length + 1)]
        want = Counter(place for place in places if 0 not in place)
        assert dict(zip(map(tuple, phrases.words.tolist()), phrases.count.tolist())) == want
        if length < 4:
            phrases = index.extended(phrases, bool(to_left))


def plain_counts(rows, longest):
    """Occurrences of each phrase by language, with the empty phrase for all words."""
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, longest, least, percent, top):
    out = []
    for lang, counts in plain_counts(rows, longest).items():
        known = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        found = []
        for phrase, a in known.items():
            inside = lambda other: any(other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
            if any(len(other) > len(phrase) and 100 * c >= percent * a and inside(other) for other, c in known.items()):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, counts[()], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, in three languages, with odd and repeated rows."""
    rng = random.Random(9)
    words = ["la", "Le", "of", "the", "new", "york", "NEW", "é", "Éa", "x\x00y", "\x1c", "​"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " new york city "]) for _ in range(rng.randint(0, 60)))
    odd = [None, "", " ", "..", "york", "la " * 5000, "z" * 9000]
    texts = [text() for _ in range(150)] + odd
    rows = [(i % 100, t, rng.choice(["en", "de", None]), i, "c") for i, t in enumerate(texts)]
    return rows + rows[:20]


@pytest.mark.parametrize("longest, least, percent, top", [(3, 10, 50, 2000), (2, 1, 50, 7), (4, 3, 90, 2000)])
def test_collocations_match_plain_counting(spark, rows, longest, least, percent, top):
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), longest, least, percent, top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, longest, least, percent, top)


def test_counts_add_up_over_many_small_indexes(spark, rows, monkeypatch):
    """One row to a batch and an index for every few words."""
    monkeypatch.setattr("postpulse.llm.phrases.INDEXED_WORDS", 50)
    monkeypatch.setattr("postpulse.llm.phrases.ROWS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        found = frequent_phrases(spark.createDataFrame(rows, SCHEMA), 3, 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {(lang, " ".join(p), len(p), c) for lang, counts in plain_counts(rows, 3).items() for p, c in counts.items() if c >= 5}
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_no_documents_have_no_phrases(no_docs):
    assert collocations(no_docs).count() == 0
