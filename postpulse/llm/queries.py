"""Jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.alignment import align_vocabularies
from postpulse.llm.benchmark import match_benchmark
from postpulse.llm.encoder import read_tokenizer
from postpulse.llm.language import predict_language, train_language_model
from postpulse.llm.lines import drop_common_lines
from postpulse.llm.near_dups import near_duplicates
from postpulse.llm.packing import pack_documents
from postpulse.llm.phrases import collocations
from postpulse.llm.piece_codec import decode_ids, encode_text, read_piece_model
from postpulse.llm.repeats import drop_repeated_passages
from postpulse.llm.rules import judge
from postpulse.llm.scratch import stored
from postpulse.llm.token_files import read_token_files, write_token_files
from postpulse.llm.wordpiece import piece_counts, read_pieces
from postpulse.tables import table_path

#: Closes each document in token files.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges all documents by rules learned from the labelled ones; returns the base statistics, too."""
    judged = judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"stats.{name}" for name in counts], "kept")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of all documents; a quarter of them are never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train_language_model(docs.where(~held_out).select("text", "lang"))
    done = predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), *model)
    return done.select("row.doc_id", "row.held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def piece_file() -> str:
    """The vocabulary of merged pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents in pieces and decodes them again; returns digests of the ids and the texts."""
    model = read_piece_model(piece_file())
    docs = _table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", encode_text(spark, F.col("text"), model).alias("ids"))
    texts = ids.select("doc_id", "ids", decode_ids(spark, F.col("ids"), model).alias("text"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links the byte-level tokens of all documents with their pieces; returns counts and a digest of the groups."""
    docs = _table(spark, tables_dir, "documents")
    with open(piece_file(), "rb") as file:
        done = align_vocabularies(docs, read_tokenizer(tokenizer_file()), file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return stored(done.select(*[name for name in done.columns if name != "groups"], digest), "alignments")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents."""
    return collocations(_table(spark, tables_dir, "documents"), longest=3, least=10, percent=50, top=2000)


def word_piece_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts the greedy word pieces of all documents."""
    return piece_counts(_table(spark, tables_dir, "documents"), *read_pieces(piece_file()))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads their boundaries and checksums back."""
    docs = _table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, read_tokenizer(tokenizer_file()), END_ID))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in training sequences of 2,048 tokens, with near duplicates in different ones."""
    docs = _table(spark, tables_dir, "documents")
    groups = near_duplicates(docs, words=2, percent=80).where("doc_id is not null")
    groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    return pack_documents(docs, read_tokenizer(tokenizer_file()), clusters=groups)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share 80 % of their word pairs."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes passages of 13 words that an earlier document has; returns a digest of what stays."""
    done = drop_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes lines that ten documents or more share; returns a digest of what stays."""
    done = drop_common_lines(_table(spark, tables_dir, "documents"), min_docs=10)
    kept = F.coalesce("row.text", F.lit(""))
    return done.select("row.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds passages of ten words that documents share with benchmark items."""
    done = match_benchmark(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    return done.select(
        "row.doc_id",
        "match.n_words",
        "match.n_hit",
        F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
        (F.col("match.n_hit") > 0).alias("contaminated"),
    )
