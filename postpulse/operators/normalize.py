"""Normalise posts into the wish fact table, the user and hashtag dimensions
and the two link tables.

All functions are `DataFrame -> DataFrame` and work the same on a batch
DataFrame and inside a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import truncate_seconds
from postpulse.operators.dedupe import feed_once_per_id

AUTHOR = "author"
MENTION = "mention"


def filter_language(posts: DataFrame, lang: str = tx.WISH_LANG) -> DataFrame:
    """Posts whose source-given language equals `lang` exactly."""
    return posts.where(tx.language_is("lang", lang))


def filter_keywords(posts: DataFrame, terms: Iterable[str] = tx.WISH_TERMS) -> DataFrame:
    """Posts whose text holds any term as a case-sensitive substring."""
    return posts.where(tx.contains_any("text", terms))


def wish_rows(
    posts: DataFrame, lang: str = tx.WISH_LANG, terms: Iterable[str] = tx.WISH_TERMS
) -> DataFrame:
    """Every delivery of a wish: language and keyword filters, repeats kept.

    The language test stays a bare equality so it is pushed into the scan.
    """
    return posts.where(tx.language_is("lang", lang) & tx.contains_any("text", terms))


def wishes_once(
    posts: DataFrame, lang: str = tx.WISH_LANG, terms: Iterable[str] = tx.WISH_TERMS
) -> DataFrame:
    """The feed's wishes, one row per post id (first received, then smallest text)."""
    return feed_once_per_id(wish_rows(posts, lang, terms))


def retweet_origin(posts: DataFrame) -> DataFrame:
    """(id, is_retweet, retweet_tweet_id); the origin is the post itself when not a retweet."""
    return posts.select(
        "id",
        F.col("retweeted_id").isNotNull().alias("is_retweet"),
        F.coalesce(F.col("retweeted_id"), F.col("id")).alias("retweet_tweet_id"),
    )


def project_wishes(scored_posts: DataFrame, sentiment: Column | str = "sentiment") -> DataFrame:
    """The seven-column wish fact row of each (scored) post."""
    return scored_posts.select(
        F.col("id"),
        F.col("user.id").alias("author"),
        F.col("text").alias("tweet_text"),
        truncate_seconds("created_at").alias("created_at"),
        F.col("retweeted_id").isNotNull().alias("is_retweet"),
        F.coalesce(F.col("retweeted_id"), F.col("id")).alias("retweet_tweet_id"),
        (F.col(sentiment) if isinstance(sentiment, str) else sentiment)
        .cast("double")
        .alias("sentiment"),
    )


def explode_mentions(posts: DataFrame) -> DataFrame:
    """Mention links: one row per mention entity, repeats kept."""
    return posts.select(
        F.col("id").alias("tweet_id"), F.explode("mentions").alias("m")
    ).select("tweet_id", F.col("m.id").alias("user_id"))


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Hashtag links: one row per tag entity in original spelling, repeats kept."""
    return (
        posts.select(F.col("id").alias("tweet_id"), F.explode("hashtags").alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
    )


def normalize_hashtag(links: DataFrame) -> DataFrame:
    """Adds the dimension's lower-case spelling of each link's tag."""
    return links.select("tweet_id", "hashtag", tx.normalize_hashtag("hashtag").alias("normalized"))


def project_authors(posts: DataFrame) -> DataFrame:
    """One user row per post, from the embedded author."""
    return posts.select(
        F.col("user.id").alias("id"),
        F.col("user.name").alias("username"),
        F.col("user.profile_image_url").alias("profile_picture_url"),
    )


def project_mentioned_users(posts: DataFrame) -> DataFrame:
    """One user row per mention entity, with an empty picture."""
    return posts.select(F.explode("mentions").alias("m")).select(
        F.col("m.id").alias("id"),
        F.col("m.name").alias("username"),
        F.lit("").alias("profile_picture_url"),
    )


def _candidates(posts: DataFrame) -> DataFrame:
    """User candidates with the columns that order them."""
    authors = posts.select(
        F.col("user.id").alias("id"),
        F.col("user.name").alias("username"),
        F.col("user.profile_image_url").alias("profile_picture_url"),
        F.lit(AUTHOR).alias("source"),
        F.col("created_at").alias("_at"),
        F.col("id").alias("_post"),
        F.col("received_at").alias("_received"),
    )
    mentions = posts.select(
        F.explode("mentions").alias("m"),
        F.col("created_at").alias("_at"),
        F.col("id").alias("_post"),
        F.col("received_at").alias("_received"),
    ).select(
        F.col("m.id").alias("id"),
        F.col("m.name").alias("username"),
        F.lit("").alias("profile_picture_url"),
        F.lit(MENTION).alias("source"),
        "_at",
        "_post",
        "_received",
    )
    return authors.unionByName(mentions)


def user_candidates(posts: DataFrame) -> DataFrame:
    """Bag union of author rows and mentioned-user rows, tagged by source."""
    return _candidates(posts).select("id", "username", "profile_picture_url", "source")


def distinct_users(posts: DataFrame) -> DataFrame:
    """One row per user id: author rows first, then earliest post, lowest post id,
    earliest arrival.

    Aggregated with `min_by` on a sortable key so a hot account is reduced
    map-side before the shuffle.
    """
    cand = _candidates(posts).where(F.col("id").isNotNull())
    order_key = F.struct(
        (F.col("source") != F.lit(AUTHOR)).alias("not_author"),
        F.col("_at"),
        F.col("_post"),
        F.col("_received"),
    )
    picked = cand.groupBy("id").agg(
        F.min_by(F.struct("username", "profile_picture_url"), order_key).alias("u")
    )
    return picked.select("id", "u.username", "u.profile_picture_url")


def new_users(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct users that the stored profiles do not hold; stored rows never change."""
    return distinct_users(posts).join(profiles.select("id"), "id", "left_anti")


def distinct_hashtags(posts: DataFrame) -> DataFrame:
    """Distinct lower-cased entity tags."""
    return (
        posts.select(F.explode("hashtags").alias("h"))
        .select(tx.normalize_hashtag("h").alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
        .distinct()
    )


def new_hashtags(posts: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Lower-cased tags the stored dimension lacks (exact comparison)."""
    return distinct_hashtags(posts).join(hashtags.select("hashtag"), "hashtag", "left_anti")


def drop_stored(posts: DataFrame, wishes: DataFrame) -> DataFrame:
    """Posts whose id is not already a stored wish."""
    return posts.join(wishes.select("id"), "id", "left_anti")


def dedupe_redeliveries(feed: DataFrame, wishes: DataFrame) -> DataFrame:
    """One row per post id (first received), minus posts already stored."""
    return feed_once_per_id(drop_stored(feed, wishes))


def incremental_dimensions(posts: DataFrame, profiles: DataFrame, hashtags: DataFrame) -> DataFrame:
    """New dimension keys of a set of wish posts, as (kind, key_text, id, name, picture)."""
    users = new_users(posts, profiles).select(
        F.lit("user").alias("kind"),
        F.col("id").cast("string").alias("key_text"),
        F.col("id"),
        F.col("username").alias("name"),
        F.col("profile_picture_url").alias("picture"),
    )
    tags = new_hashtags(posts, hashtags).select(
        F.lit("hashtag").alias("kind"),
        F.col("hashtag").alias("key_text"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("picture"),
    )
    return users.unionByName(tags)


def log_lines(posts: DataFrame) -> DataFrame:
    """The human-readable line printed for each ingested wish."""
    line = F.concat(
        F.lit("ID: "),
        F.col("id").cast("string"),
        F.lit("\nUSER: "),
        F.coalesce(F.col("user.name"), F.lit("null")),
        F.lit("\nTWEET: "),
        F.coalesce(F.col("text"), F.lit("null")),
        F.lit("\nRETWEETED: "),
        F.when(F.col("retweeted_id").isNotNull(), F.lit("true")).otherwise(F.lit("false")),
    )
    return posts.select("id", line.alias("line"))
