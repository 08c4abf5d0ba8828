"""Parameters that jobs derive from the data when the caller gives none.

Each is one small aggregate returning a single row (a bounded result), so a
job can be run against any folder of tables without hand-picked ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import from_micros

ONE_SECOND = dt.timedelta(seconds=1)
# Jobs that report on an interval default to the week ending at the data's
# latest time.
REPORT_SPAN = dt.timedelta(days=7)


def latest_time(df: DataFrame, column: str) -> dt.datetime | None:
    """The latest time in a column, read as epoch microseconds."""
    return from_micros(df.select(F.max(F.unix_micros(column))).first()[0])


def time_range(df: DataFrame, column: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    row = df.select(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    return from_micros(row[0]), from_micros(row[1])


def data_now(df: DataFrame, column: str = "created_at") -> dt.datetime:
    """One second after the latest time in `column` (so the latest row is inside
    a half-open interval ending at `now`)."""
    t = latest_time(df, column)
    return (t or dt.datetime.now(dt.timezone.utc)) + ONE_SECOND


def report_interval(df: DataFrame, column: str = "created_at", span: dt.timedelta = REPORT_SPAN):
    """(start, end, now) of the week ending just after the latest row."""
    now = data_now(df, column)
    return now - span, now, now


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value of a column (ties: the smallest)."""
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .first()
    )
    return None if row is None else row[0]


def busiest_wish(wishes: DataFrame, links: DataFrame) -> int | None:
    """The stored wish id with the most link rows (ties: lowest id)."""
    ids = links.join(wishes.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi")
    return most_frequent(ids, "tweet_id")


def most_used_tag(hashtag_links: DataFrame) -> str | None:
    return most_frequent(hashtag_links.select(tx.normalize_hashtag("hashtag").alias("h")), "h")
