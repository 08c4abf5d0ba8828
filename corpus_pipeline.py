"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the one before it wrote, and all but the
last return documents. What a stage decides holds for all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.benchmark import match_benchmark
from postpulse.llm.encoder import read_tokenizer
from postpulse.llm.lines import drop_common_lines
from postpulse.llm.near_dups import near_duplicates
from postpulse.llm.packing import pack_documents
from postpulse.llm.queries import tokenizer_file
from postpulse.llm.rules import judge
from postpulse.llm.scratch import stored
from postpulse.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and those learned from the labelled ones."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judge(docs, labels, docs.columns).where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more share, but for the first occurrence of each.

    Those that had nothing else go; they are copies of what others keep.
    """
    done = drop_common_lines(docs, min_docs=10, keep_first=True)
    return done.where(F.expr("n_dropped = 0") | F.col("row.text").rlike(r"[^\t\n\x0B\f\r ]")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    dropped = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    done = match_benchmark(docs, benchmark, window=10, max_coverage=0.5)
    kept = done.where("match.clean_text is not null or row.text is null")
    return kept.select(F.col("row").withField("text", F.col("match.clean_text")).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of each document go in training sequences of 2,048."""
    return pack_documents(docs, read_tokenizer(tokenizer_file()), capacity=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
