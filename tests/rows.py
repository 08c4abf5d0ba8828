"""Small hand-built tables for tests. Every post, user and text here is made up
for the tests."""

from __future__ import annotations

import datetime as dt

from postpulse import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 15, 12, 0, 0, tzinfo=UTC)
B = 724692000000000000  # ids above 2**53, as real post ids are


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def post(
    pid,
    text,
    lang="en",
    created=0,
    received=None,
    user=(1, "Ann", "http://pic/1"),
    retweeted_id=None,
    mentions=(),
    hashtags=(),
):
    return (
        B + pid,
        at(created),
        at(received if received is not None else created + 1),
        text,
        lang,
        None if user is None else tuple(user),
        retweeted_id,
        None if mentions is None else [tuple(m) for m in mentions],
        None if hashtags is None else list(hashtags),
    )


def feed_df(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_FEED)


def wish(pid, author, text, created, is_retweet=False, origin=None, sentiment=2.0):
    return (B + pid, author, text, at(created), is_retweet, origin if origin is not None else B + pid, sentiment)


def wishes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WISHES)


def stats_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STATS)


def lexicon_df(spark):
    """A small polarity lexicon, with one untrimmed and one upper-case entry."""
    rows = [
        ("awful", -2, False),
        ("bad", -1, False),
        ("good", 1, False),
        ("happy", 1, False),
        ("great", 2, False),
        ("not", 0, True),
        ("neither", 0, True),
        ("nor", 0, True),
        ("  Nice", 1, False),
    ]
    return spark.createDataFrame(rows, schemas.POLARITY_WORDS)


def write_tables(spark, folder: str, **tables) -> str:
    """Writes DataFrames as `<name>.parquet` folders, the layout jobs read."""
    import os

    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
