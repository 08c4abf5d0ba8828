"""JSON documents in the shapes the wish API serves.

Ids become strings of decimal digits (64-bit ids exceed what JSON numbers
carry exactly), times become `yyyy-MM-dd HH:mm:ss` UTC strings, and nulls
are written as `null` rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import utc_text
from postpulse.operators.dedupe import profiles_once_per_id
from postpulse.operators.lookups import wishes_with_author

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_doc(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def user_struct(id_col: str = "id", name: str = "username", picture: str = "profile_picture_url") -> Column:
    return F.struct(
        F.col(id_col).cast("string").alias("id"),
        F.col(name).alias("username"),
        F.col(picture).alias("profile_picture_url"),
    )


def user_documents(profiles: DataFrame) -> DataFrame:
    """(id, doc) per stored user id."""
    return profiles_once_per_id(profiles).select(
        "id",
        to_doc(
            F.col("id").cast("string").alias("id"),
            F.col("username"),
            F.col("profile_picture_url"),
        ).alias("doc"),
    )


def wish_documents(wishes: DataFrame, profiles: DataFrame) -> DataFrame:
    """(id, doc) per stored wish with an author profile; quotes decoded."""
    w = wishes_with_author(wishes, profiles)
    return w.select(
        "id",
        to_doc(
            F.col("id").cast("string").alias("id"),
            user_struct("author").alias("author"),
            tx.unescape_quotes("tweet_text").alias("tweet_text"),
            utc_text("created_at").alias("created_at"),
            F.col("is_retweet"),
            F.col("retweet_tweet_id").cast("string").alias("retweet_tweet_id"),
            F.when(F.isnan("sentiment"), F.lit(None).cast("double")).otherwise(F.col("sentiment")).alias("sentiment"),
        ).alias("doc"),
    )


def ranking_documents(top_tags: DataFrame, top_users: DataFrame) -> DataFrame:
    """(kind, rank, doc) for a hashtag ranking and a mention ranking.

    Both inputs are already limited to the top rows; ranks are numbered
    after a sort of that bounded set.
    """
    from pyspark.sql import Window

    tags = top_tags.select(
        F.lit("hashtag").alias("kind"),
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("hashtag").asc())).alias("rank"),
        to_doc(F.col("hashtag"), F.col("count")).alias("doc"),
    )
    users = top_users.select(
        F.lit("mention").alias("kind"),
        F.row_number().over(Window.orderBy(F.col("mention_count").desc(), F.col("user_id").asc())).alias("rank"),
        to_doc(user_struct("user_id").alias("user"), F.col("mention_count")).alias("doc"),
    )
    return tags.unionByName(users)


def stats_documents(stats: DataFrame) -> DataFrame:
    """(datetime, doc) per statistics row, by time."""
    return stats.select(
        "datetime",
        to_doc(
            utc_text("datetime").alias("datetime"),
            F.col("tweets_total"),
            F.col("tweets_english"),
            F.col("wishes_total"),
            F.col("sentiment_average"),
        ).alias("doc"),
    ).orderBy("datetime")


def write_json_lines(docs: DataFrame, path: str, column: str = "doc") -> None:
    """Writes one JSON document per line (text files under `path`)."""
    docs.select(column).write.mode("overwrite").text(path)
