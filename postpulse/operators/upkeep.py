"""Upkeep of the stored tables from what the feed says later: newer names and
pictures of users, and posts that were withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.dedupe import profiles_once_per_id


def _newest(value: str) -> Column:
    """The value of the newest row in which it is neither null nor empty."""
    order = F.struct("created_at", "post", "received_at", F.col(value).alias("value"))
    return F.max(F.when(F.col(value) != "", order))["value"]


def refresh_profiles(profiles: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored users with the newest name and picture they posted with.

    Users who wrote nothing keep what is stored; no user is added. A busy
    account is reduced before the shuffle.
    """
    seen = feed.select(
        F.col("user.id").alias("id"),
        F.col("user.name").alias("name"),
        F.col("user.profile_image_url").alias("picture"),
        F.col("id").alias("post"),
        "created_at",
        "received_at",
    )
    latest = seen.groupBy("id").agg(_newest("name").alias("name"), _newest("picture").alias("picture"))
    return profiles_once_per_id(profiles).join(latest, "id", "left").select(
        "id",
        F.coalesce("name", "username").alias("username"),
        F.coalesce("picture", "profile_picture_url").alias("profile_picture_url"),
    )


def removed_counts(ids: DataFrame, wishes: DataFrame, mention_links: DataFrame, hashtag_links: DataFrame) -> DataFrame:
    """Per withdrawn id, the rows that go from each table (0 when it has none)."""
    rows = (
        wishes.select("id", F.lit("wishes").alias("kind"))
        .unionByName(mention_links.select(F.col("tweet_id").alias("id"), F.lit("mentions").alias("kind")))
        .unionByName(hashtag_links.select(F.col("tweet_id").alias("id"), F.lit("hashtags").alias("kind")))
    )
    kinds = ["wishes", "mentions", "hashtags"]
    counts = rows.join(ids, "id", "left_semi").groupBy("id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_removed") for kind in kinds]
    )
    return ids.join(counts, "id", "left").na.fill(0, [f"{kind}_removed" for kind in kinds])
