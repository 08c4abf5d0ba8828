"""Declared schemas of every table the engine reads or writes.

Schemas are declared once here and passed to every reader, so no job ever
infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("profile_image_url", T.StringType()),
    ]
)

MENTION = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

# One landed post, as the feed delivers it.
POST_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("retweeted_id", T.LongType()),
        T.StructField("mentions", T.ArrayType(MENTION)),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

RAW_STATUSES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("profile_picture_url", T.StringType()),
    ]
)

WISHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("author", T.LongType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("retweet_tweet_id", T.LongType()),
        T.StructField("sentiment", T.DoubleType()),
    ]
)

MENTION_LINKS = T.StructType(
    [T.StructField("tweet_id", T.LongType()), T.StructField("user_id", T.LongType())]
)

HASHTAGS = T.StructType([T.StructField("hashtag", T.StringType())])

HASHTAG_LINKS = T.StructType(
    [T.StructField("tweet_id", T.LongType()), T.StructField("hashtag", T.StringType())]
)

STATS = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("tweets_total", T.LongType()),
        T.StructField("tweets_english", T.LongType()),
        T.StructField("wishes_total", T.LongType()),
        T.StructField("sentiment_average", T.DoubleType()),
    ]
)

POLARITY_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("negator", T.BooleanType()),
    ]
)

SENTENCE_LABELS = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("annotator", T.StringType()),
    ]
)

# Table name -> schema, for every table kept in a tables folder.
TABLES = {
    "post_feed": POST_FEED,
    "raw_statuses": RAW_STATUSES,
    "profiles": PROFILES,
    "wishes": WISHES,
    "mention_links": MENTION_LINKS,
    "hashtags": HASHTAGS,
    "hashtag_links": HASHTAG_LINKS,
    "stats_40s": STATS,
    "stats_20m": STATS,
    "stats_1d": STATS,
    "polarity_words": POLARITY_WORDS,
    "sentence_labels": SENTENCE_LABELS,
}

WISH_COLUMNS = [f.name for f in WISHES.fields]
STATS_COLUMNS = [f.name for f in STATS.fields]
WISH_WITH_AUTHOR_COLUMNS = [
    "id",
    "author",
    "username",
    "profile_picture_url",
    "tweet_text",
    "created_at",
    "is_retweet",
    "retweet_tweet_id",
    "sentiment",
]
