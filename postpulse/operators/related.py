"""Wish search by conditions on related rows: the author, mentioned users and tags."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.dedupe import profiles_once_per_id, wishes_once_per_id
from postpulse.operators.lookups import check_count, with_author

HASHTAG, MENTIONED = "hashtag", "mentioned user"


class Condition:
    """What holds for a wish. Conditions combine with `&`, `|` and `~`; each holds or doesn't, also where values are null."""

    def __init__(self, holds: Column, related: dict[str, tuple[str, Column]] | None = None):
        self.holds = holds
        #: The column that marks wishes with such a related row: its kind, and what holds for the row.
        self.related = related or {}

    def __and__(self, other: Condition) -> Condition:
        return Condition(self.holds & other.holds, self.related | other.related)

    def __or__(self, other: Condition) -> Condition:
        return Condition(self.holds | other.holds, self.related | other.related)

    def __invert__(self) -> Condition:
        return Condition(~self.holds, self.related)


def wish(predicate: Column) -> Condition:
    """A test of the wish's own columns or its author's username and profile_picture_url."""
    return Condition(F.coalesce(predicate, F.lit(False)))


def _some(kind: str, predicate: Column) -> Condition:
    mark = f"_{uuid4().hex}"
    return Condition(F.col(mark).isNotNull(), {mark: (kind, predicate)})


def some_hashtag(predicate: Column) -> Condition:
    """The wish carries a stored tag that passes a test of the column `hashtag`."""
    return _some(HASHTAG, predicate)


def some_mentioned_user(predicate: Column) -> Condition:
    """The wish mentions a user that passes a test of `id`, `username` and `profile_picture_url`."""
    return _some(MENTIONED, predicate)


def search_related_wishes(
    wishes: DataFrame,
    profiles: DataFrame,
    mention_links: DataFrame,
    hashtags: DataFrame,
    hashtag_links: DataFrame,
    where: Condition,
    order_by: list[Column] | None = None,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """The wishes for which `where` holds, each with its author, all mentioned users and all tags.

    Related rows are tested first, and only the ids of wishes that have a fitting
    one are joined. Links are read again for the wishes that are left after order,
    offset and limit.
    """
    users = profiles_once_per_id(profiles).select("id", "username", "profile_picture_url")
    tagged = hashtag_links.select(F.col("tweet_id").alias("id"), tx.normalize_hashtag("hashtag").alias("hashtag"))
    mentions = mention_links.select("tweet_id", F.col("user_id").alias("id"))

    found = with_author(wishes_once_per_id(wishes), profiles)
    for mark, (kind, predicate) in where.related.items():
        if kind == HASHTAG:
            ids = tagged.join(hashtags.where(predicate), "hashtag", "left_semi").select("id")
        else:
            ids = mentions.join(users.where(predicate), "id", "left_semi").select(F.col("tweet_id").alias("id"))
        found = found.join(ids.distinct().withColumn(mark, F.lit(True)), "id", "left")
    found = found.where(where.holds).drop(*where.related).orderBy(*(order_by or [F.col("id").asc()]))
    if check_count(offset):
        found = found.offset(offset)
    if limit is not None:
        found = found.limit(check_count(limit))

    own_tags = tagged.join(found.select("id"), "id", "left_semi").distinct().join(hashtags.distinct(), "hashtag")
    own_tags = own_tags.groupBy("id").agg(F.array_sort(F.collect_list("hashtag")).alias("hashtags"))
    named = mentions.join(found.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi").distinct().join(users, "id")
    user = F.struct("id", "username", "profile_picture_url")
    named = named.groupBy(F.col("tweet_id").alias("id")).agg(F.array_sort(F.collect_list(user)).alias("mentioned_users"))
    joined = found.join(named, "id", "left").join(own_tags, "id", "left")
    none = lambda name: F.coalesce(name, F.array().cast(joined.schema[name].dataType)).alias(name)
    done = joined.select(*found.columns, none("mentioned_users"), none("hashtags"))
    return done.orderBy(*(order_by or [F.col("id").asc()]))
