"""Links by the day of their wish, and how often each key occurs on each day.

A ranking over an interval adds up the counts of the whole days in it and reads
links only for the days at its ends. So it reads a row for each day and key
instead of all links and all wishes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import UTC, in_interval, resolve_interval, utc_date
from postpulse.operators.dedupe import wishes_once_per_id

DAY = "event_date"
LINKS, COUNTS = "links", "counts"


def dated_links(wishes: DataFrame, links: DataFrame) -> DataFrame:
    """created_at, key and event_date of each link (tweet_id, key) of a stored wish; the wish's first copy counts."""
    times = wishes_once_per_id(wishes).where("created_at is not null").select(F.col("id").alias("tweet_id"), "created_at")
    return links.join(times, "tweet_id").select("created_at", "key", utc_date("created_at").alias(DAY))


def write_dated(wishes: DataFrame, links: DataFrame, folder: str) -> None:
    """Writes both tables under `folder`, a partition for each day. A day written again replaces the old one."""
    write = lambda df, name: (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(os.path.join(folder, name))
    )
    # One task writes a day's counts; a busy day's links stay spread over those that hold them.
    write(dated_links(wishes, links), LINKS)
    stored = read_dated(links.sparkSession, folder, LINKS, links.schema["key"].dataType.simpleString())
    write(stored.groupBy(DAY, "key").agg(F.count(F.lit(1)).alias("count")), COUNTS)


def read_dated(spark: SparkSession, folder: str, name: str, key_type: str) -> DataFrame:
    columns = f"created_at timestamp, key {key_type}" if name == LINKS else f"key {key_type}, count bigint"
    return spark.read.schema(f"{columns}, {DAY} date").parquet(os.path.join(folder, name))


def counts_between(spark: SparkSession, folder: str, key_type: str, start=None, end=None, now=None) -> DataFrame:
    """key and count of the links whose wish was created in [start, end)."""
    lo, hi = resolve_interval(start, end, now)
    midnight = lambda t: dt.datetime.combine(t.astimezone(UTC).date(), dt.time(), UTC)
    first = midnight(lo) if lo == midnight(lo) else midnight(lo) + dt.timedelta(days=1)
    last = max(midnight(hi), first)  # whole days are [first, last)
    day = F.col(DAY)
    whole = read_dated(spark, folder, COUNTS, key_type).where((day >= F.lit(first.date())) & (day < F.lit(last.date())))
    ends = [t for t in (lo, hi) if t != midnight(t)]
    links = read_dated(spark, folder, LINKS, key_type).where(day.isin(*{t.astimezone(UTC).date() for t in ends}) if ends else F.lit(False))
    outside = (F.col("created_at") < F.lit(first)) | (F.col("created_at") >= F.lit(last))
    links = links.where(in_interval("created_at", lo, hi) & outside).groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return whole.select("key", "count").unionByName(links).groupBy("key").agg(F.sum("count").alias("count"))
