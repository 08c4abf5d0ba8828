"""Line, passage and near-duplicate removal against plain versions over all rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate
from postpulse.llm import near_dups
from postpulse.llm.lines import drop_common_lines
from postpulse.llm.near_dups import near_duplicates
from postpulse.llm.repeats import drop_repeated_passages, levels

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def line_key(line):
    return fold(line).strip(" \t\n\x0b\f\r")


@pytest.mark.parametrize("min_docs", [2, 10])
def test_common_lines_go_everywhere(odd_docs, odd_rows, min_docs):
    lines = {row[0]: (row[1] or "").split("\n") for row in odd_rows}
    common = Counter(key for own in lines.values() for key in {line_key(x) for x in own} if key)
    done = drop_common_lines(odd_docs, min_docs=min_docs).select("row.doc_id", "row.text", "n_lines", "n_dropped")
    got = {r[0]: (r[1] or "", r[2], r[3]) for r in done.collect()}
    want = {}
    for doc, own in lines.items():
        kept = [x for x in own if common[line_key(x)] < min_docs or not line_key(x)]
        want[doc] = ("\n".join(kept), len(own), len(own) - len(kept))
    assert got == want
    assert sum(n for _, _, n in want.values()) > 10


def test_first_occurrence_of_a_line_can_stay(odd_docs, odd_rows):
    done = drop_common_lines(odd_docs, min_docs=2, keep_first=True)
    left = [r[0] for r in done.select("row.text").collect()]
    before = {line_key(x) for row in odd_rows for x in (row[1] or "").split("\n")}
    after = Counter(line_key(x) for text in left for x in (text or "").split("\n"))
    assert before <= set(after)
    shared = Counter(k for row in odd_rows for k in {line_key(x) for x in (row[1] or "").split("\n")})
    assert all(after[k] == 1 for k, n in shared.items() if n > 1 and k)


def test_a_full_filter_changes_nothing(odd_docs):
    small = drop_common_lines(odd_docs, min_docs=3, filter_bits=1 << 16)
    assert sorted(small.select("row.doc_id", "row.text").collect(), key=str) == sorted(
        drop_common_lines(odd_docs, min_docs=3).select("row.doc_id", "row.text").collect(), key=str
    )


def test_levels_at_most_double():
    assert levels(13) == [7, 13]
    assert levels(50) == [7, 13, 25, 50]
    assert levels(5) == [5]


@pytest.mark.parametrize("window", [5, 13, 27])
def test_repeated_passages_stay_where_they_are_first(odd_docs, odd_rows, window):
    words = {row[0]: WORD.findall(row[1] or "") for row in odd_rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i : i + window]), doc)
    want = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone.update(range(i, i + window))
        want[doc] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    done = drop_repeated_passages(odd_docs, window=window)
    got = {r[0]: tuple(r[1:]) for r in done.select("row.doc_id", "text", "n_words", "n_removed").collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 100


def groups_by_all_pairs(rows, words, percent):
    sets = {}
    for row in rows:
        own = WORD.findall(fold(row[1]))
        sets[row[0]] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


@pytest.mark.parametrize(("words", "percent"), [(2, 80), (5, 80), (1, 90)])
def test_near_duplicates_match_all_pairs(odd_docs, odd_rows, words, percent):
    want = groups_by_all_pairs(odd_rows, words, percent)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(odd_docs, words, percent).collect()}
    assert got == want
    assert sum(not kept for _, _, kept in want.values()) > 20


def test_lists_of_many_blocks_match_all_pairs(spark, monkeypatch):
    """Made-up copies of one text, most pairs of which are just below or just above the limit."""
    monkeypatch.setattr(near_dups, "BLOCK_CLASSES", 7)
    monkeypatch.setattr(near_dups, "STRIP", 50)
    rng = random.Random(3)
    rows = []
    for n in range(120):
        own = [f"w{i}" for i in range(120)]
        for at in rng.sample(range(0, 120, 3), rng.randint(3, 7)):
            own[at] = f"x{rng.randrange(40)}"
        rows.append((n, " ".join(own)))
    want = groups_by_all_pairs(rows, 2, 80)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 2, 80)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert 1 < len({component for _, component, _ in want.values()}) < 100


@pytest.mark.parametrize("size", [9, 90, 9000])
def test_sets_just_similar_enough_share_a_key(size):
    rng, orders = np.random.default_rng(4), near_dups.key_orders(80)
    for _ in range(300):
        values = rng.integers(-(2**63), 2**63 - 1, size * 10 // 9)
        firsts = [near_dups.first_shingles(own, orders) for own in (values[:size], values[size // 9 :])]
        a, b = near_dups.set_keys(firsts, orders)
        assert (a == b).any()


def test_texts_that_share_frequent_words_alone_are_not_compared(spark):
    """Made-up texts, half of whose word pairs are in all others, too; two are near copies."""
    common = " ".join(f"c{i}" for i in range(40))
    rows = [(n, common + " " + " ".join(f"w{n}-{i}" for i in range(200))) for n in range(60)]
    rows.append((60, rows[7][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    classes = docs.select(F.col("doc_id").alias("node"), near_dups._sketches(F.col("text"), 2, 80).alias("s")).select("node", "s.*")
    lists = near_dups._shared_keys(classes).select("node", F.size("values").alias("lists")).collect()
    lists = dict(map(tuple, lists))
    assert lists[7] > 10 and lists[60] > 10
    assert sum(lists.values()) - lists[7] - lists[60] < 60


def test_blocks_return_only_links_that_connect_more():
    sets = [[1, 2, 3, 4], [1, 2, 3, 4, 5], [2, 3, 4, 5], [9], [], [1, 2, 3, 4]]
    rows = np.arange(len(sets))
    similar = near_dups.similar_sets(pa.array(sets, pa.list_(pa.int64())), rows, rows, 80)
    assert similar[0].tolist() == [True, True, False, False, False, True]
    a, b = near_dups.spanning_links(rows, rows, rows, similar & (rows != 4))
    assert len(a) == 3 and {*a, *b} == {0, 1, 2, 5}
    assert near_dups.spanning_links(np.zeros(6), rows, rows, similar) == ([], [])


def test_copies_of_one_original_that_differ_among_each_other(spark):
    """Each copy is close to the original only; no two copies are close."""
    base = [f"w{i}" for i in range(200)]
    rows = [(5000, " ".join(base))]
    for n in range(150):
        own = list(base)
        for k in range(9):
            own[(n * 7 + k * 21) % 200] = f"x{n}-{k}"
        rows.append((n, " ".join(own)))
    want = groups_by_all_pairs(rows, 2, 80)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, 2, 80).collect()} == want
    assert {component for _, component, _ in want.values()} == {0}


def test_long_texts_whose_sets_are_thinned_for_comparison(spark):
    """Made-up texts around the sizes at which parity tables take fewer shingles."""
    rng = random.Random(5)
    rows = []
    for size in (470, 510, 515, 900, 1020, 1030, 2100, 4000):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        rows.append((len(rows), " ".join(base)))
        for edits in (0.01, 0.03, 0.05, 0.06, 0.1):
            own = [f"x{rng.randrange(3000)}" if rng.random() < edits else w for w in base]
            rows.append((len(rows), " ".join(own + base[: rng.randrange(3)])))
        rows.append((len(rows), " ".join(base[: size * 81 // 100])))
    want = groups_by_all_pairs(rows, 2, 80)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, 2, 80).collect()} == want
    assert 20 < sum(not kept for _, _, kept in want.values()) < len(rows) - 8


def test_repeated_rows_and_null_ids(repeated_docs):
    rows = repeated_docs.count()
    near = near_duplicates(repeated_docs, 2, 80)
    assert near.count() == rows
    assert near.where("doc_id is null and (component_id is not null or not kept)").count() == 0
    lines = drop_common_lines(repeated_docs, min_docs=2)
    assert lines.count() == rows
    assert lines.select("row.*").schema == repeated_docs.schema
    passages = drop_repeated_passages(repeated_docs, window=5)
    assert passages.count() == rows
    assert passages.where("row.doc_id is null and n_removed > 0").count() == 0


def test_empty_tables(no_docs):
    assert drop_common_lines(no_docs).count() == 0
    assert drop_repeated_passages(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
    assert no_docs.select(F.col("doc_id")).count() == 0


def test_copies_emptied_by_line_removal_leave_the_corpus(spark):
    texts = ["one line\nand another"] * 12 + ["one line\nof its own", "", " \n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r.doc_id: r.text for r in drop_boilerplate(spark, docs, "").collect()}
    assert left == {0: texts[0], 12: "of its own", 13: "", 14: " \n", 15: None}
