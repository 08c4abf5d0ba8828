"""Jobs that bring the stored tables up to date with the feed. Each writes new
tables and leaves those it read as they are."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.functions.scoring import Classifier, model_score
from postpulse.functions.sentiment import score_column_or_join
from postpulse.operators import upkeep
from postpulse.operators.partitioning import spread_if_narrow
from postpulse.plans.feed import text_scores_cte
from postpulse.session import new_run_dir
from postpulse.sources.raw import withdrawn_ids
from postpulse.sources.store import VersionedTable
from postpulse.tables import Tables, table_path


def refresh_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the user table with each user's newest name and picture; returns it."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "profiles")
    upkeep.refresh_profiles(t.profiles, t.post_feed).write.parquet(table_path(out_dir, "profiles"))
    return Tables(spark, out_dir).profiles


def apply_delete_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the wish and link tables without withdrawn posts; returns, per
    withdrawn id, how many rows went from each."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "withdrawn")
    notices = os.path.join(out_dir, "withdrawn_ids")
    withdrawn_ids(t.raw_statuses).write.parquet(notices)
    ids = spark.read.schema("id bigint").parquet(notices)
    for name, key in [("wishes", "id"), ("mention_links", "tweet_id"), ("hashtag_links", "tweet_id")]:
        rest = t.read(name).join(ids.withColumnRenamed("id", key), key, "left_anti")
        rest.select(schemas.TABLES[name].fieldNames()).write.parquet(table_path(out_dir, name))
    return upkeep.removed_counts(ids, t.wishes, t.mention_links, t.hashtag_links)


def rescore_stored_wishes(
    spark: SparkSession, tables_dir: str, load_model: Callable[[], Classifier] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Scores all stored wishes anew, with the lexicon or with a model that `load_model` returns.

    Writes them as the next version of the table in `out_dir` and returns that version:
    readers see either all old scores or all new ones.
    """
    t = Tables(spark, tables_dir)
    wishes = spread_if_narrow(t.wishes.drop("sentiment"), t.wishes)
    if load_model is None:
        done = score_column_or_join(wishes, t.polarity_words, "tweet_text")
    else:
        done = wishes.withColumn("sentiment", model_score("tweet_text", load_model))
    table = VersionedTable(spark, os.path.join(out_dir or new_run_dir(spark, "rescored"), "wishes"))
    table.publish(done.select(schemas.WISH_COLUMNS))
    return table.read(schemas.WISHES)


# DuckDB statements of what the jobs above return.

REFRESH_PROFILES_SQL = """
WITH seen AS (
  SELECT "user".id AS id, "user".name AS name, "user".profile_image_url AS picture, created_at, id AS post, received_at
  FROM post_feed
),
names AS (
  SELECT id, name FROM seen WHERE name <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, post DESC, received_at DESC, name DESC) = 1
),
pictures AS (
  SELECT id, picture FROM seen WHERE picture <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, post DESC, received_at DESC, picture DESC) = 1
),
prof AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY username NULLS LAST, profile_picture_url NULLS LAST) = 1
)
SELECT p.id, coalesce(n.name, p.username) AS username, coalesce(i.picture, p.profile_picture_url) AS profile_picture_url
FROM prof p LEFT JOIN names n ON n.id = p.id LEFT JOIN pictures i ON i.id = p.id
"""

APPLY_DELETE_NOTICES_SQL = """
WITH notices AS (
  SELECT json_extract_string(payload, '$.delete.status.id') AS id FROM raw_statuses WHERE json_valid(payload)
),
ids AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM notices
  WHERE regexp_matches(id, '^-?[0-9]{1,19}$') AND TRY_CAST(id AS BIGINT) IS NOT NULL
)
SELECT id, (SELECT count(*) FROM wishes w WHERE w.id = ids.id) AS wishes_removed,
       (SELECT count(*) FROM mention_links m WHERE m.tweet_id = ids.id) AS mentions_removed,
       (SELECT count(*) FROM hashtag_links h WHERE h.tweet_id = ids.id) AS hashtags_removed
FROM ids
"""

RESCORE_STORED_WISHES_SQL = f"""
WITH texts AS (SELECT tweet_text AS text FROM wishes), {text_scores_cte("texts")}
SELECT w.id, w.author, w.tweet_text, w.created_at, w.is_retweet, w.retweet_tweet_id, s.sentiment
FROM wishes w LEFT JOIN text_scores s ON s.text = w.tweet_text
"""
