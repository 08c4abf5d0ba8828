"""The interval jobs over the week that ends with the latest stored row.

The jobs themselves default to the ten minutes before now, which suits a live
store; these report on an archive, whatever its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import feed, params, stats, stored
from postpulse.tables import Tables


def _week(spark: SparkSession, tables_dir: str, table: str = "wishes", column: str = "created_at") -> dict:
    start, end, _ = params.report_interval(Tables(spark, tables_dir).read(table), column)
    return {"start": start, "end": end}


def filter_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.filter_interval(spark, tables_dir, **_week(spark, tables_dir, "post_feed"))


def wishes_in_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.wishes_in_interval(spark, tables_dir, **_week(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.hashtag_counts(spark, tables_dir, **_week(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.top_hashtags(spark, tables_dir, **_week(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.mention_counts(spark, tables_dir, **_week(spark, tables_dir))


def top_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.top_mentions(spark, tables_dir, **_week(spark, tables_dir))


def export_ranking_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.export_ranking_documents(spark, tables_dir, **_week(spark, tables_dir))


def stats_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stats_series(spark, tables_dir, **_week(spark, tables_dir, "stats_40s", "datetime"))
