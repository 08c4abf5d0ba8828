"""Hashtag and mention rankings over an interval of stored wishes.

Plan shape: pruned, time-filtered scan of wishes -> one row per id -> join
to the link table -> partial aggregate -> shuffle on the tag (or user) ->
final aggregate -> join to the dimension -> top-k. Aggregating before the
dimension join keeps that join as small as the number of distinct keys;
the dimension is never force-broadcast, AQE picks the strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import resolve_interval
from postpulse.operators.dedupe import profiles_once_per_id
from postpulse.operators.lookups import check_count, first_copies_in_interval


def _qualifying_ids(wishes: DataFrame, start, end, now) -> DataFrame:
    """Ids of stored wishes whose first copy was created in the interval."""
    lo, hi = resolve_interval(start, end, now)
    return first_copies_in_interval(wishes, lo, hi).select(F.col("id").alias("tweet_id"))


def hashtag_counts(wishes, hashtag_links, hashtags, start=None, end=None, now=None) -> DataFrame:
    """Per stored tag, how many link rows of qualifying wishes match it.

    A link matches the stored value equal to its lower-cased tag; links
    without a stored value are left out. Highest count first, then tag.
    """
    ids = _qualifying_ids(wishes, start, end, now)
    per_tag = (
        hashtag_links.join(ids, "tweet_id", "left_semi")
        .groupBy(tx.normalize_hashtag("hashtag").alias("hashtag"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return ranked_hashtags(per_tag, hashtags)


def ranked_hashtags(per_tag: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Counts (hashtag, count) of stored tags, highest first."""
    # The dimension holds each value once, so this join cannot multiply counts.
    return (
        hashtags.select("hashtag").join(per_tag, "hashtag", "inner")
        .select("hashtag", "count")
        .orderBy(F.col("count").desc(), F.col("hashtag").asc())
    )


def top_hashtags(wishes, hashtag_links, hashtags, count=6, start=None, end=None, now=None):
    """The first `count` rows of `hashtag_counts`; ties go to the lower tag."""
    n = check_count(count)
    return hashtag_counts(wishes, hashtag_links, hashtags, start, end, now).limit(n)


def mention_counts(wishes, mention_links, profiles, start=None, end=None, now=None) -> DataFrame:
    """Per mentioned user with a profile, mention link rows of qualifying wishes."""
    ids = _qualifying_ids(wishes, start, end, now)
    per_user = (
        mention_links.join(ids, "tweet_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )
    return ranked_users(per_user, profiles)


def ranked_users(per_user: DataFrame, profiles: DataFrame) -> DataFrame:
    """Counts (user_id, mention_count) of users with a profile, highest first."""
    prof = profiles_once_per_id(profiles).select(
        F.col("id").alias("user_id"), "username", "profile_picture_url"
    )
    return (
        per_user.join(prof, "user_id", "inner")
        .select("user_id", "username", "profile_picture_url", "mention_count")
        .orderBy(F.col("mention_count").desc(), F.col("user_id").asc())
    )


def top_mentions(wishes, mention_links, profiles, count=6, start=None, end=None, now=None):
    """The first `count` rows of `mention_counts`; ties go to the lower user id."""
    n = check_count(count)
    return mention_counts(wishes, mention_links, profiles, start, end, now).limit(n)
