"""Text statistics against a plain count; learned rules on held-out rows."""

import random
import re

from pyspark.sql import functions as F

from postpulse.llm.rules import Condition, judge, learn_rules, verdict, with_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def test_statistics_match_a_plain_count(spark, odd_docs, odd_rows):
    run = " ".join("abcdefgh")
    more = [f"{run} x {run}", "z " * 9, f"{run} {run} {run}", "a|b # $5 <p>\nq\nq\n \n \nq", " ".join("abcdefghi" * 3)]
    texts = [row[1] for row in odd_rows if len(row[1] or "") < 6000] + more
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r[0]: tuple(r[1:]) for r in with_statistics(docs).select("row.doc_id", *[f"stats.{c}" for c in columns]).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_learns_the_conditions_behind_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((a > 0.8 or (b < 0.3 and c > 0.6), i % 3 == 0, a, b, c))
    docs = spark.createDataFrame(rows, "bad boolean, held boolean, a double, b double, c double")
    rules = learn_rules(docs, ["a", "b", "c"])
    assert 2 <= len(rules) <= 8
    right = docs.where("held").select(F.avg((verdict(rules) != F.col("bad")).cast("int"))).first()[0]
    assert right > 0.95


def test_first_matching_rule_decides(spark):
    rules = [[Condition("a", True, 5.0), Condition("b", False, 1.0)], [Condition("a", False, 2.0)]]
    docs = spark.createDataFrame([(6.0, 0.0), (6.0, 3.0), (1.0, 3.0), (3.0, 3.0)], "a double, b double")
    assert [r[0] for r in docs.select(verdict(rules)).collect()] == [False, True, False, True]


def test_junk_goes_and_prose_stays(spark, odd_docs, odd_rows):
    junk = [(10_000 + i, " ".join(f"{w}***" for w in (row[1] or "").split()), *row[2:]) for i, row in enumerate(odd_rows)]
    docs = odd_docs.unionByName(spark.createDataFrame(junk, odd_docs.schema))
    labels = [(row[0], 1, 0) for row in odd_rows[::2]] + [(row[0], 0, 0) for row in junk[::2]] + [(None, 0, 0), (3, None, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    done = judge(docs, labels).where("not stats.base_failed")
    assert done.where("doc_id >= 10000 and kept").count() == 0
    assert done.where("doc_id < 10000 and not kept").count() == 0


def test_no_labels_and_no_documents(spark, odd_docs, no_docs, repeated_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert judge(odd_docs, labels).where("kept = stats.base_failed").count() == 0
    assert judge(no_docs, labels).count() == 0
    assert judge(repeated_docs, labels).count() == repeated_docs.count()
