"""Read queries over the stored wish tables: timelines, lookups and rankings.

Stored wishes and profiles are taken once per id before any join, so repeated
stored rows never multiply results. Time filters compare the bare
`created_at` column with literal bounds so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import in_interval, resolve_interval
from postpulse.operators.dedupe import profiles_once_per_id, wishes_once_per_id
from postpulse.schemas import WISH_WITH_AUTHOR_COLUMNS



def newest_first() -> list[Column]:
    """created_at descending (nulls last), then id descending."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def check_count(count) -> int:
    """A row count must be a non-negative integer."""
    if isinstance(count, bool) or not isinstance(count, int):
        raise ValueError(f"count must be a non-negative integer, got {count!r}")
    if count < 0:
        raise ValueError(f"count must be a non-negative integer, got {count!r}")
    return count


def check_id(value) -> int:
    """Ids are 64-bit integers; other types are an error."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"id must be an integer, got {value!r}")
    if not -(2**63) <= value < 2**63:
        raise ValueError(f"id out of 64-bit range: {value}")
    return value


def with_author(wishes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Wishes (already one per id) joined to their author's profile.

    Wishes whose author has no profile are left out. The profile side is
    one row per user, so the join never multiplies wishes.
    """
    prof = profiles_once_per_id(profiles).select(
        F.col("id").alias("author"), "username", "profile_picture_url"
    )
    return wishes.join(prof, "author", "inner").select(*WISH_WITH_AUTHOR_COLUMNS)


def wishes_with_author(wishes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every stored wish, once per id, with its author's profile."""
    return with_author(wishes_once_per_id(wishes), profiles)


def first_copies_in_interval(wishes: DataFrame, lo, hi) -> DataFrame:
    """Stored wishes, once per id, whose first copy was created in [lo, hi).

    The first copy is the earliest, so an id qualifies when its earliest
    copy at or after `lo` is before `hi` and no copy precedes `lo`. Both
    scans carry a bare `created_at` bound, which reaches Parquet; the second
    reads only ids and times.
    """
    recent = wishes_once_per_id(wishes.where(F.col("created_at") >= F.lit(lo))).where(
        F.col("created_at") < F.lit(hi)
    )
    earlier = wishes.where(F.col("created_at") < F.lit(lo)).select("id")
    return recent.join(earlier, "id", "left_anti")


def first_copies_where(wishes: DataFrame, predicate: Column) -> DataFrame:
    """Stored wishes, once per id, whose first copy satisfies `predicate`.

    Candidate ids come from a filtered scan; all copies of just those ids
    are deduplicated before the predicate is applied again.
    """
    ids = wishes.where(predicate).select("id").distinct()
    return wishes_once_per_id(wishes.join(ids, "id", "left_semi")).where(predicate)


def wishes_in_interval(wishes, profiles, start=None, end=None, now=None) -> DataFrame:
    """Wishes created in [start, end), once per id, newest first, with their authors."""
    lo, hi = resolve_interval(start, end, now)
    return with_author(first_copies_in_interval(wishes, lo, hi), profiles).orderBy(*newest_first())


def latest_wishes(wishes, profiles, count) -> DataFrame:
    """The newest `count` wishes of all time, with their authors."""
    n = check_count(count)
    return wishes_with_author(wishes, profiles).orderBy(*newest_first()).limit(n)


def wish_by_id(wishes, profiles, wish_id) -> DataFrame:
    """One stored wish with its author, or no row."""
    i = check_id(wish_id)
    return with_author(wishes_once_per_id(wishes.where(F.col("id") == F.lit(i))), profiles)


def user_by_id(profiles, user_id) -> DataFrame:
    """One stored user (smallest username when stored twice), or no row."""
    i = check_id(user_id)
    return profiles_once_per_id(profiles.where(F.col("id") == F.lit(i)))


def list_users(profiles) -> DataFrame:
    """All stored user rows by ascending id, then username."""
    return profiles.select("id", "username", "profile_picture_url").orderBy(
        F.col("id").asc(), F.col("username").asc_nulls_last()
    )


def wish_mentions(mention_links, profiles, wish_id) -> DataFrame:
    """Users mentioned in one wish, each once; ids without a profile left out."""
    i = check_id(wish_id)
    links = mention_links.where(F.col("tweet_id") == F.lit(i)).select(F.col("user_id").alias("id"))
    return profiles_once_per_id(profiles).join(links, "id", "left_semi").select(
        "id", "username", "profile_picture_url"
    )


def wish_hashtags(hashtag_links, hashtags, wish_id) -> DataFrame:
    """Stored tags of one wish in the dimension's spelling, each once."""
    i = check_id(wish_id)
    links = hashtag_links.where(F.col("tweet_id") == F.lit(i)).select(
        tx.normalize_hashtag("hashtag").alias("_k")
    )
    return (
        hashtags.select("hashtag")
        .join(links, tx.normalize_hashtag(hashtags["hashtag"]) == links["_k"], "left_semi")
        .distinct()
    )


def user_wishes(wishes, profiles, user_id) -> DataFrame:
    """Every wish one user wrote, no time limit."""
    i = check_id(user_id)
    return with_author(first_copies_where(wishes, F.col("author") == F.lit(i)), profiles)


def user_mentioned_in(wishes, profiles, mention_links, user_id) -> DataFrame:
    """Wishes that mention one user, each once, with their own authors."""
    i = check_id(user_id)
    ids = mention_links.where(F.col("user_id") == F.lit(i)).select(F.col("tweet_id").alias("id"))
    return with_author(wishes_once_per_id(wishes.join(ids, "id", "left_semi")), profiles)


def hashtag_wishes(wishes, profiles, hashtag_links, tag: str) -> DataFrame:
    """Wishes carrying a tag, compared after lower-casing both sides."""
    if not isinstance(tag, str):
        raise TypeError(f"tag must be a string, got {tag!r}")
    ids = hashtag_links.where(tx.normalize_hashtag("hashtag") == F.lower(F.lit(tag))).select(
        F.col("tweet_id").alias("id")
    )
    return with_author(wishes_once_per_id(wishes.join(ids, "id", "left_semi")), profiles)


def search_wishes(
    wishes,
    profiles,
    mention_links,
    hashtag_links,
    where: Column | None = None,
    order_by: list[Column] | None = None,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Filter, order, offset and limit over wishes, each with its author,
    mentioned user ids and lower-cased tags.

    The link tables are aggregated per tweet (partial aggregation before the
    shuffle) and left-joined, so a wish without links gets empty arrays.
    """
    base = wishes_with_author(wishes, profiles)
    if where is not None:
        base = base.where(where)
    mentions = mention_links.groupBy("tweet_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("mentioned_user_ids")
    )
    tags = hashtag_links.groupBy("tweet_id").agg(
        F.array_sort(F.collect_set(tx.normalize_hashtag("hashtag"))).alias("hashtags")
    )
    out = (
        base.join(mentions.withColumnRenamed("tweet_id", "id"), "id", "left")
        .join(tags.withColumnRenamed("tweet_id", "id"), "id", "left")
        .withColumn(
            "mentioned_user_ids",
            F.coalesce("mentioned_user_ids", F.array().cast("array<bigint>")),
        )
        .withColumn("hashtags", F.coalesce("hashtags", F.array().cast("array<string>")))
    )
    order = order_by if order_by is not None else [F.col("id").asc()]
    out = out.orderBy(*order)
    offset = check_count(offset)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(check_count(limit))
    return out
