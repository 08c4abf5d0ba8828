"""Token files, packing and benchmark passages against plain versions and round trips."""

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import elias_fano
from postpulse.llm.benchmark import match_benchmark
from postpulse.llm.encoder import Encoder, encoder_for, read_tokenizer
from postpulse.llm.packing import pack_documents, pack_group
from postpulse.llm.queries import packed_sequences
from postpulse.llm.token_files import TokenFile, read_token_files, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("values", [[], [0], [7], [0] * 700, [3, 3, 10**12], list(range(2000)), [10**15 + i * i for i in range(999)]])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, dtype=np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(coded))] == values


def test_elias_fano_random_gaps():
    rng = random.Random(3)
    values = np.cumsum([rng.choice([0, 1, 5, 300, 70_000]) for _ in range(5000)])
    data = elias_fano.encode(values)
    coded = elias_fano.EliasFano(data)
    assert [coded[i] for i in range(0, 5000, 7)] == values[::7].tolist()
    assert len(data) < 5000 * 4


@pytest.mark.parametrize(
    "text",
    ["", " ", "a", " a ", "a  b", "a   b \n c", "x\n\ny z", "a \nb", "a\n b", "it's 'S don't", "é_a²x ½ a1b", "a, b.\nc,d",
     "<|endoftext|> x", "　  x  y", "n.\n.n", "a,\n", "The end.\nAnd on"],
)
def test_encoder_gives_the_library_ids(vocabulary, text):
    encoder = Encoder(vocabulary)
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_look_up_each_word_once(vocabulary, monkeypatch):
    texts = [None, "", " ", " a", "a ", "a  b", "x\n\ny z", "end.\nAnd on, é,", "é. 12 it's", "。 x", "end.\nAnd on"] * 3
    encoder = Encoder(vocabulary)
    want = [len(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert encoder.token_counts(pa.array(texts)).tolist() == want
    assert encoder.token_counts(pa.array(texts)[4:9]).tolist() == want[4:9]
    assert encoder.token_counts(pa.array([], pa.string())).tolist() == []
    monkeypatch.setattr(encoder, "encode", None)
    assert encoder.token_counts(pa.array(["one two, one", "two."])).tolist() == [4, 2]


def test_token_counts_encode_words_without_their_marks(vocabulary):
    """The letters of a word are encoded once, whatever marks follow; the counts are those of the library."""
    texts = ["so word word, word. word!! word***\nword", "word's (word) word_1 é_ éa... 'word' '' word'.", "1, 2. _ a_b é\nword?"]
    encoder = Encoder(vocabulary)
    assert encoder.token_counts(pa.array(texts[:1])).tolist() == [len(encoder.tokenizer.encode(texts[0]).ids)]
    assert {word for word in encoder.sizes if "word" in word} == {"word"}
    assert encoder.token_counts(pa.array(texts)).tolist() == [len(encoder.tokenizer.encode(text).ids) for text in texts]


def test_workers_forget_words_after_packing(spark, vocabulary):
    """A worker's next task may need the memory for other work."""
    docs = spark.range(40).selectExpr("id as doc_id", "concat('some words ', id) as text", "'a' as source").repartition(4)
    pack_documents(docs, vocabulary).count()

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(encoder_for(vocabulary).sizes)], pa.int64())})

    left = spark.range(0, 40, 1, 4).mapInArrow(remembered, "n bigint").collect()
    assert [row.n for row in left] == [0] * 4


def test_names_of_special_tokens_in_token_files(vocabulary):
    """As an untouched tokenizer reads them."""
    library = Tokenizer.from_str(vocabulary)
    for text in ("x <|endoftext|> y", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b", "<|endoftext"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert Encoder(vocabulary, names_are_tokens=True).encode(text).tolist() == ids


def test_token_files_round_trip(repeated_docs, vocabulary):
    manifest = write_token_files(repeated_docs, vocabulary, end_id=2)
    encode = Encoder(vocabulary).tokenizer.encode
    want = {}
    for doc, text in repeated_docs.select("doc_id", "text").collect():
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.setdefault(doc, []).append((len(ids), zlib.crc32(ids)))
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    got, at = {}, 0
    for doc, start, n_tokens, crc in rows:
        assert start == at
        at += n_tokens
        got.setdefault(doc, []).append((n_tokens, crc))
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    first = manifest.orderBy("part").first()
    file = TokenFile(first.path)
    assert [file.doc_id(i) for i in range(len(file))] == ids[: first.n_docs]
    assert zlib.crc32(file.ids(len(file) - 1).astype("<u4")) == rows[first.n_docs - 1].ids_crc32


def test_token_files_of_an_empty_table(no_docs, vocabulary):
    assert read_token_files(write_token_files(no_docs, vocabulary, end_id=2)).count() == 0


def test_each_piece_goes_to_the_tightest_bin_without_conflict():
    rng = random.Random(11)
    rows = pd.DataFrame(
        {
            "doc_id": range(400),
            "length": [rng.choice([1, 5, 30, 60, 99, 100, 250]) for _ in range(400)],
            "source": [rng.choice(["a", "a", "b", "c", "d", None]) for _ in range(400)],
            "cluster": [rng.randrange(300) for _ in range(400)],
        }
    )
    placed = pack_group(rows, 100)
    bins: list[list] = []
    for piece in placed.itertuples():
        row = rows.iloc[piece.doc_id]
        fits = [
            100 - sum(n for n, _, _ in held)
            for held in bins
            if sum(n for n, _, _ in held) + piece.n_tokens <= 100
            and all((row.source is None or s != row.source) and c != row.cluster for _, s, c in held)
        ]
        if piece.bin == len(bins):
            assert not fits
            bins.append([])
        else:
            assert 100 - sum(n for n, _, _ in bins[piece.bin]) == min(fits)
        bins[piece.bin].append((piece.n_tokens, row.source, row.cluster))
    assert placed.groupby("doc_id")["n_tokens"].sum().tolist() == rows["length"].tolist()


def test_packing_places_every_token_once(repeated_docs, no_docs, vocabulary):
    placed = pack_documents(repeated_docs, vocabulary, capacity=256, group_docs=50).toPandas()
    encoder = Encoder(vocabulary)
    total = sum(len(encoder.encode(r[0])) + 1 for r in repeated_docs.select("text").collect())
    assert placed["n_tokens"].sum() == total
    assert placed.groupby("bin_id")["n_tokens"].sum().max() <= 256
    assert not placed.duplicated(["bin_id", "slot"]).any()
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_near_copies_of_different_sources_are_packed_apart(spark, scratch):
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(5)] + [(9, "something else", "s9")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    placed = {r.doc_id: r.bin_id for r in packed_sequences(spark, scratch).collect()}
    assert len(placed) == 6
    assert len({placed[i] for i in range(5)}) == 5


def plain_match(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(window, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_benchmark_windows_match_a_plain_search(spark, odd_docs, odd_rows):
    rng = random.Random(5)
    texts = [row[1] for row in odd_rows if row[1]]
    cut = lambda t, k: " ".join(t.split()[k : k + rng.randint(3, 40)]).upper()
    items = [(str(i), cut(rng.choice(texts), rng.randrange(20))) for i in range(40)]
    items += [("x", "one"), ("y", None), ("z", ""), ("y2", "la la la la la la la la la la la la"), ("40", items[3][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    done = match_benchmark(odd_docs, benchmark, window=10).select("row.doc_id", "match.*").collect()
    want = {row[0]: plain_match(row[1], items, 10) for row in odd_rows}
    assert {r[0]: (r.n_words, r.n_hit, r["items"]) for r in done} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 20
    for row in done:
        if row.clean_text is not None:
            assert plain_match(row.clean_text, items, 10)[1] == 0
        else:
            assert row.n_words == 0 or row.n_hit * 2 > row.n_words


def test_a_benchmark_in_parts_gives_the_same_matches(spark, repeated_docs, odd_rows):
    texts = [row[1] for row in odd_rows if row[1]]
    items = [(str(i), " ".join(text.split()[:40])) for i, text in enumerate(texts[:60:4])]
    items += [("long", " ".join(texts[1:12])), ("short", "one two"), ("none", None), (None, texts[0])]
    # Without the first passage the second one closes up.
    items += [("a", "p1 p2 p3 p4 p5 p6 p7 p8 p9 p10"), ("b", "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10")]
    nested = "start of it q1 q2 q3 q4 q5 p1 p2 p3 p4 p5 p6 p7 p8 p9 p10 q6 q7 q8 q9 q10 and a long enough end of the text"
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = repeated_docs.union(repeated_docs.limit(1).withColumn("text", F.lit(nested)))
    found = [
        sorted(map(repr, match_benchmark(docs, benchmark, window=10, part_words=size).select("row", "match").collect()))
        for size in (10_000, 60)
    ]
    assert found[0] == found[1]
    assert sum("clean_text='start of it " in row and "q" not in row.split("clean_text=")[1] for row in found[1]) == 1


def test_no_benchmark_and_no_documents(spark, odd_docs, no_docs):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert match_benchmark(odd_docs, empty).where("match.n_hit > 0 or not (match.clean_text <=> row.text)").count() == 0
    assert match_benchmark(no_docs, empty).count() == 0
