"""A small made-up document table with the odd rows that operators must bear."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, row int, value bigint"


def made_up_texts(seed: int, count: int) -> list[str]:
    """Random sentences over a small vocabulary, with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "bcdfghklmnprstvz" for b in ("a", "eno", "ir", "ou", "éa")]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for i in range(count):
        kind = rng.random()
        if texts and kind < 0.15:
            text = rng.choice(texts)
        elif texts and kind < 0.35:
            own = rng.choice(texts).split(" ")
            for _ in range(rng.randint(1, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            text = " ".join(own)
        else:
            text = " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(rng.randint(1, 160)))
        if kind > 0.85:
            text += "\n" + passage + "\n" + rng.choice(["Read  More ", "read  more", "© Home"])
        texts.append(text)
    return texts


ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "one  TWO", "　 x", "\n\n", "a" * 5000, "la " * 3000]


@pytest.fixture(scope="session")
def odd_rows():
    texts = made_up_texts(7, 220) + ODD_TEXTS
    rows = [(i * 3 % 997, text, None, f"s{i % 3}" if i % 5 else None, None, "k", i, -i) for i, text in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Unique ids, but null and empty texts, copies, and columns named like the operators' own."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def repeated_docs(spark, odd_rows):
    """Rows that occur twice, ids with two texts, and null ids."""
    more = [(None, *row[1:]) for row in odd_rows[:6]] + odd_rows[:9] + [(odd_rows[0][0], "another text", *odd_rows[0][2:])]
    return spark.createDataFrame(odd_rows + more, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
