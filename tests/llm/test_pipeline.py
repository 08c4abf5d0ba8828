"""The whole corpus pipeline over a small made-up corpus with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm.filters import seen_filter
from postpulse.llm.lines import drop_common_lines
from postpulse.llm.near_dups import _full_sets


def test_stages_keep_clean_documents_and_place_each_once(spark, odd_docs, no_docs, scratch):
    labels = spark.createDataFrame([(3, 1, 0), (6, 0, 0), (None, 0, 0)], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([("b1", "one two three four five six seven eight nine ten eleven")], "item_id string, text string")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        benchmark.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert placed.columns == ["bin_id", "slot", "doc_id", "start", "n_tokens"]
    rows = placed.collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 80
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_quality_stage_returns_whole_rows(spark, repeated_docs, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, repeated_docs, scratch)
    assert kept.schema == repeated_docs.schema
    long_enough = [r for r in repeated_docs.collect() if len((r.text or "").split()) >= 20]
    assert 0 < kept.count() <= len(long_enough)


@pytest.mark.parametrize("step", ["lines", "sets"])
def test_filters_on_a_result_do_not_compute_it_again(spark, odd_docs, step):
    if step == "lines":
        done = drop_common_lines(odd_docs).where("n_dropped = 0 or row.text != ''").select("row.*")
        calls = 2  # one finds common lines, the other takes them out
    else:
        nodes = seen_filter(odd_docs.select("doc_id"), bits=1 << 16)
        done = odd_docs.select(_full_sets(nodes, 2)("doc_id", "text").alias("set")).where(F.size("set") > 0)
        calls = 1
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == calls, plan
