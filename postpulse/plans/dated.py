"""Rankings over long intervals from daily counts.

`index_links` writes the counts once, or anew for the days that changed; the
rankings then read a row for each day and tag (or user), whatever the number of
posts. They return the same rows as those in `postpulse.plans.stored`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators import dated, rankings
from postpulse.operators.lookups import check_count
from postpulse.plans.params import report_interval
from postpulse.session import new_run_dir
from postpulse.tables import Tables


def index_links(spark: SparkSession, tables_dir: str, index_dir: str) -> None:
    """Writes the links and daily counts of tags and mentioned users under `index_dir`."""
    t = Tables(spark, tables_dir)
    tags = t.hashtag_links.select("tweet_id", tx.normalize_hashtag("hashtag").alias("key"))
    users = t.mention_links.select("tweet_id", F.col("user_id").alias("key"))
    dated.write_dated(t.wishes, tags, os.path.join(index_dir, "tags"))
    dated.write_dated(t.wishes, users, os.path.join(index_dir, "users"))


def _prepared(spark: SparkSession, tables_dir: str, index_dir: str | None, start, end):
    """The index, written first if there is none yet, and the interval: by default the week up to the latest wish."""
    if index_dir is None:
        index_dir = new_run_dir(spark, "links-by-day")
        index_links(spark, tables_dir, index_dir)
    if start is None and end is None:
        start, end, _ = report_interval(Tables(spark, tables_dir).wishes)
    return index_dir, start, end


def top_hashtags_by_day(
    spark: SparkSession, tables_dir: str, count: int = 6, start=None, end=None, index_dir: str | None = None
) -> DataFrame:
    """The most used tags of wishes created in [start, end)."""
    index_dir, start, end = _prepared(spark, tables_dir, index_dir, start, end)
    counts = dated.counts_between(spark, os.path.join(index_dir, "tags"), "string", start, end)
    ranked = rankings.ranked_hashtags(counts.withColumnRenamed("key", "hashtag"), Tables(spark, tables_dir).hashtags)
    return ranked.limit(check_count(count))


def top_mentions_by_day(
    spark: SparkSession, tables_dir: str, count: int = 6, start=None, end=None, index_dir: str | None = None
) -> DataFrame:
    """The most mentioned users of wishes created in [start, end)."""
    index_dir, start, end = _prepared(spark, tables_dir, index_dir, start, end)
    counts = dated.counts_between(spark, os.path.join(index_dir, "users"), "bigint", start, end)
    counts = counts.select(F.col("key").alias("user_id"), F.col("count").alias("mention_count"))
    return rankings.ranked_users(counts, Tables(spark, tables_dir).profiles).limit(check_count(count))
