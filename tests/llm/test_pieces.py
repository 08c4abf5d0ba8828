"""The piece codec against the sentencepiece library."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.piece_codec import PieceCodec, decode_ids, encode_text, read_piece_model
from postpulse.llm.queries import piece_round_trip

PARTS = [" ", "  ", "     ", "a", "b", "th", "the", "ing", "aa", "▁", "\n", "\t", "é", "漢", "😀", "0", "12", ".", ",", "'s", "</s>",
         "<s>", "<0x41>", "_", "{", "²", "².", "\xa0", "\x00", "​", "==", "--"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(read_piece_model(path))


def test_random_texts_get_the_library_ids(codec, library):
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)


@pytest.mark.parametrize("text", ["a" * 20_000, "ab" * 9_999 + "c", " " * 5_001, "漢" * 3_000, "=-" * 4_000, "thethe" * 2_000])
def test_very_long_words(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


def test_random_ids_decode_as_in_the_library(codec, library):
    """Broken characters, control pieces and blanks in all places."""
    rng = random.Random(6)
    for _ in range(20_000):
        few = [0, 1, 2, 29871, rng.randrange(3, 259), rng.randrange(3, 259), rng.randrange(259, 400), rng.randrange(32_000)]
        ids = rng.choices(few, k=rng.randint(0, 7))
        assert codec.decode(np.array(ids, dtype=np.int64)) == library.decode(ids), ids


def test_a_small_vocabulary_where_pieces_must_give_way():
    """`abc` is the longest start of `abcd`, but merging joins `cd` first."""
    scores = {"a": -9, "b": -9, "c": -9, "d": -9, "▁": -9, "cd": 0, "ab": -1, "abc": -2, "bcd": -3}
    codec = PieceCodec([(text, "piece", score) for text, score in scores.items()])
    for word in ("abcd", "abc", "dabcab", "bcd", "abcdabc"):
        assert [codec.texts[i] for i in codec.encode(word)] == codec.merge("▁" + word)


def test_models_of_another_kind_are_refused(tmp_path, path):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    other = tmp_path / "other.model"
    other.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        read_piece_model(str(other))


def test_columns_of_odd_rows(spark, repeated_docs, path, library):
    model = read_piece_model(path)
    ids = repeated_docs.select("text", encode_text(spark, F.col("text"), model).alias("ids"))
    rows = ids.select("text", "ids", decode_ids(spark, F.col("ids"), model).alias("again")).collect()
    assert len(rows) == repeated_docs.count()
    for text, ids, again in rows:
        assert ids == library.encode(text or "") and again == (text or "")


def test_digests_of_the_documents(spark, odd_docs, scratch, library):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc, text in odd_docs.select("doc_id", "text").collect():
        ids = library.encode(text or "")
        want.append((doc, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, piece_round_trip(spark, scratch).collect())) == sorted(want)


def test_whole_columns_get_the_ids_of_single_texts(codec):
    rng = random.Random(8)
    texts = [None, ""] + ["".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(5000)]
    ids = codec.encode_all(pa.array(texts))
    assert ids.to_pylist() == [codec.encode(text).tolist() for text in texts]
    again = codec.decode_all(ids.flatten().to_numpy(), ids.offsets.to_numpy())
    assert again.to_pylist() == [codec.decode(codec.encode(text)) for text in texts]


def test_texts_are_encoded_once_for_ids_and_decoding(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    plan = piece_round_trip(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[encode\(", plan)) == 1
    assert not re.search(r"decode\(encode\(", plan)


def test_no_documents(spark, no_docs, path):
    assert no_docs.select(encode_text(spark, F.col("text"), read_piece_model(path))).count() == 0
