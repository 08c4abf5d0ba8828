"""Learned models by held-out accuracy and laws; approximate aggregates
against exact counts; document export, tier maintenance and compaction by
round trips."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postpulse.functions.sentiment import Lexicon
from postpulse.operators import learned, normalize
from postpulse.plans import feed, models, stats, stored, weekly
from postpulse.plans.stats import compact_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sentence_model_beats_the_majority_on_held_out_rows(spark, scratch, folder):
    out = models.train_sentiment_model(spark, data_dir(folder), os.path.join(scratch, "model"))
    rows = out.collect()
    labels = spark.read.parquet(os.path.join(data_dir(folder), "sentence_labels.parquet"))
    held = labels.where(F.col("sentence_id") % 5 == 0)
    assert len(rows) == held.count()
    acc = sum(r.label == r.predicted for r in rows) / len(rows)
    mae = sum(abs(r.label - r.predicted) for r in rows) / len(rows)
    majority = held.groupBy("label").count().agg(F.max("count")).first()[0] / len(rows)
    assert all(0 <= r.predicted <= 4 for r in rows)
    assert acc >= 0.55 and acc >= majority + 0.10 and mae <= 0.7, (acc, majority, mae)
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_model_scores_obey_the_laws(spark, scratch):
    tables = data_dir("sf0.01")
    model_dir = os.path.join(scratch, "model")
    models.train_sentiment_model(spark, tables, model_dir)
    first = {r.id: r.sentiment for r in models.apply_sentiment_model(spark, tables, model_dir).collect()}
    again = {r.id: r.sentiment for r in models.apply_sentiment_model(spark, tables, model_dir).collect()}
    assert first == again
    wishes = normalize.wishes_once(spark.read.parquet(os.path.join(tables, "post_feed.parquet")))
    assert len(first) == wishes.count()
    assert all(s is None or 0 <= s <= 4 for s in first.values())
    # A text whose sentences share one class gets that class.
    model = learned.LinearRegressionModel.load(model_dir)
    one = spark.createDataFrame([(1, "good good"), (2, "good good")], "id long, sentence string")
    classes = {r.predicted for r in learned.predicted_class(model, one).collect()}
    assert len(classes) == 1


def test_distinct_authors_within_error(spark):
    tables = data_dir("sf0.1")
    got = {r.hour: r.authors for r in feed.approx_distinct_authors(spark, tables).collect()}
    posts = spark.read.parquet(os.path.join(tables, "post_feed.parquet"))
    exact = {
        r.hour: r.n
        for r in posts.groupBy(F.date_trunc("hour", "created_at").alias("hour"))
        .agg(F.countDistinct("user.id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for h, n in exact.items():
        limit = 0.02 if n <= 1000 else 0.06
        assert abs(got[h] - n) <= limit * n + 1e-9, (h, got[h], n)


def test_heavy_hitter_tags_within_bounds(spark):
    tables = data_dir("sf0.1")
    got = {r.hashtag: r["count"] for r in feed.approx_top_hashtags(spark, tables).collect()}
    wishes = normalize.wishes_once(spark.read.parquet(os.path.join(tables, "post_feed.parquet")))
    occ = wishes.select(F.explode("hashtags").alias("h")).where(F.col("h").isNotNull()).select(F.lower("h").alias("h"))
    exact = {r.h: r["count"] for r in occ.groupBy("h").count().collect()}
    n = sum(exact.values())
    for tag, c in exact.items():
        if c >= 0.005 * n:
            assert tag in got
        if c < 0.0025 * n:
            assert tag not in got
    for tag, c in got.items():
        assert abs(c - exact[tag]) <= 0.0005 * n


def test_quartiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r.hour: (r.q1, r.median, r.q3) for r in feed.sentiment_quantiles(spark, tables).collect()}
    lex = Lexicon.from_table(spark.read.parquet(os.path.join(tables, "polarity_words.parquet")))
    wishes = normalize.wishes_once(spark.read.parquet(os.path.join(tables, "post_feed.parquet")))
    scores = wishes.select(F.date_trunc("hour", "created_at").alias("hour"), lex.score("text").alias("s")).where("s is not null")
    by_hour = {}
    for r in scores.collect():
        by_hour.setdefault(r.hour, []).append(r.s)
    assert set(got) == set(by_hour)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        q1, med, q3 = got[h]
        assert q1 <= med <= q3 and 0 <= q1 and q3 <= 4
        for q, target in zip((q1, med, q3), (0.25, 0.5, 0.75)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n - 1 <= target * n <= hi + 0.01 * n + 1


def test_documents_round_trip(spark, scratch):
    tables = data_dir("sf0.01")
    out = os.path.join(scratch, "users")
    docs = stored.export_user_documents(spark, tables, out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == docs.count()
    assert all(isinstance(d["id"], str) and d["id"].isdigit() for d in lines)
    ranking = [json.loads(r.doc) for r in weekly.export_ranking_documents(spark, tables).collect()]
    assert {tuple(sorted(d)) for d in ranking} == {("count", "hashtag"), ("mention_count", "user")}
    with pytest.raises(ValueError):
        stored.export_stats_documents(spark, tables, "5m", os.path.join(scratch, "s"))


def test_maintenance_rerun_changes_nothing(spark, scratch):
    tables = data_dir("sf0.01")
    out = os.path.join(scratch, "tiers")
    first = sorted(tuple(r) for r in stats.maintain_stats_tiers(spark, tables, out_dir=out).collect())
    second = sorted(tuple(r) for r in stats.maintain_stats_tiers(spark, tables, out_dir=out).collect())
    assert first == second
    tiers = {t for t, *_ in first}
    assert tiers <= {"40s", "20m", "1d"}


def test_compaction_keeps_the_multiset(spark, scratch):
    # A made-up table written as many tiny batch partitions, with nulls, NaN
    # and a repeated row.
    rows = [(i % 7, None if i % 5 == 0 else f"t{i}", float("nan") if i % 11 == 0 else i / 3.0, i % 13) for i in range(300)]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "id long, tweet_text string, sentiment double, batch_id long")
    src = os.path.join(scratch, "batches")
    df.repartition(40).write.partitionBy("batch_id").parquet(src)
    out = compact_table(spark, src, os.path.join(scratch, "compacted"))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, df.drop("batch_id").collect()))
    assert len([f for f in os.listdir(os.path.join(scratch, "compacted", "v000000")) if f.endswith(".parquet")]) == 1


def test_compaction_splits_by_size(spark, scratch):
    """Few rows with long made-up texts go into several files, as do many rows."""
    rows = spark.range(4000).select("id", F.concat_ws("", *[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(10)]).alias("tweet_text"))
    src = os.path.join(scratch, "batches")
    rows.withColumn("batch_id", F.col("id") % 5).write.partitionBy("batch_id").parquet(src)
    limits = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        by_size = compact_table(spark, src, os.path.join(scratch, "by-size"))
    finally:
        for name in limits:
            spark.conf.unset(name)
    by_rows = compact_table(spark, src, os.path.join(scratch, "by-rows"), target_file_rows=1000)
    for out in (by_size, by_rows):
        assert len(out.inputFiles()) >= 4
        assert sorted(out.collect()) == sorted(rows.collect())


def test_stats_documents_parse_back_to_the_rows(spark, scratch):
    tables = data_dir("odd")
    docs = stored.export_stats_documents(spark, tables, "20m", os.path.join(scratch, "s")).collect()
    rows = spark.read.parquet(os.path.join(tables, "stats_20m.parquet")).collect()
    parsed = sorted((
        (d["datetime"], d["tweets_total"], d["tweets_english"], d["wishes_total"], d["sentiment_average"])
        for d in (json.loads(r.doc) for r in docs)
    ), key=repr)
    expect = sorted((
        (r.datetime.strftime("%Y-%m-%d %H:%M:%S"), r.tweets_total, r.tweets_english, r.wishes_total, r.sentiment_average)
        for r in rows
    ), key=repr)
    assert parsed == expect
    assert [r.datetime for r in docs] == sorted(r.datetime for r in docs)


def test_wish_documents_parse_back_to_the_joined_rows(spark, scratch):
    tables = data_dir("sf0.01")
    docs = {r.id: json.loads(r.doc) for r in stored.export_wish_documents(spark, tables, os.path.join(scratch, "w")).collect()}
    rows = {r.id: r for r in stored.wishes_with_author(spark, tables).collect()}
    assert set(docs) == set(rows)
    for i, r in list(rows.items())[:200]:
        d = docs[i]
        assert d["id"] == str(i) and d["author"]["id"] == str(r.author)
        assert d["author"]["username"] == r.username
        assert d["tweet_text"] == (None if r.tweet_text is None else r.tweet_text.replace("&quot;", '"'))
        assert d["retweet_tweet_id"] == (None if r.retweet_tweet_id is None else str(r.retweet_tweet_id))
