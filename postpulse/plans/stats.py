"""Jobs over the statistics tiers: rollups, retention, maintenance, series,
charts, gap filling and compaction of batch-partitioned tables.

Jobs that change a tier never write over the table they read: rollups are
appended to a batch store, and retention and maintenance publish each tier's
survivors as a new committed version.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions import text as tx
from postpulse.functions.sentiment import Lexicon
from postpulse.operators import stats
from postpulse.operators.partitioning import spread_if_narrow
from postpulse.plans import params
from postpulse.plans.feed import FEED_SCORED_CTE, scored
from postpulse.session import new_run_dir
from postpulse.sources.store import BatchStore, VersionedTable
from postpulse.tables import Tables

TIER_TABLES = {"40s": "stats_40s", "20m": "stats_20m", "1d": "stats_1d"}


def _tiers(t: Tables) -> dict[str, DataFrame]:
    return {k: t.read(v).select(*schemas.STATS_COLUMNS) for k, v in TIER_TABLES.items()}


def _now(df: DataFrame, now):
    return now if now is not None else params.latest_time(df, "datetime")


def rollup_stats_20m(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rolls the 40-second tier into 20-minute rows and appends them."""
    t = Tables(spark, tables_dir)
    rows = stats.rollup_20m(t.stats_40s)
    store = BatchStore(spark, store_dir or new_run_dir(spark, "stats"), tables_dir)
    store.write_batch("stats_20m", rows, 0)
    return store.appended("stats_20m")


def rollup_stats_1d(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rolls the 20-minute tier into daily rows and appends them."""
    t = Tables(spark, tables_dir)
    rows = stats.rollup_1d(t.stats_20m)
    store = BatchStore(spark, store_dir or new_run_dir(spark, "stats"), tables_dir)
    store.write_batch("stats_1d", rows, 0)
    return store.appended("stats_1d")


def _publish(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    table = VersionedTable(spark, root)
    table.publish(df, sort_within=["datetime"])
    return table.read(schemas.STATS)


def expire_stats_40s(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Survivors of the 40-second retention, written to a new location."""
    t = Tables(spark, tables_dir)
    s = t.stats_40s
    kept = stats.expire_stats_40s(s, _now(s, now))
    return _publish(spark, kept, out_dir or os.path.join(new_run_dir(spark, "retention"), "stats_40s"))


def expire_stats_20m(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Survivors of the 20-minute retention, written to a new location."""
    t = Tables(spark, tables_dir)
    s = t.stats_20m
    kept = stats.expire_stats_20m(s, _now(s, now))
    return _publish(spark, kept, out_dir or os.path.join(new_run_dir(spark, "retention"), "stats_20m"))


def maintain_stats_tiers(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Roll up, then expire, and publish a new version of each tier.

    Later runs take in what has landed since: the 40-second rows are read
    anew, and the coarser tiers go on from their published versions. Rerunning
    with the same `now` and rows changes nothing, as new rollup rows only come
    after each tier's newest label.
    """
    t = Tables(spark, tables_dir)
    current = _tiers(t)
    out_dir = out_dir or new_run_dir(spark, "tiers")
    for k in ("20m", "1d"):
        published = VersionedTable(spark, os.path.join(out_dir, k)).read(schemas.STATS)
        newest = None if published is None else params.latest_time(published, "datetime")
        if newest is not None:
            current[k] = published.unionByName(current[k].where(F.col("datetime") > F.lit(newest)))
    if now is None:
        now = params.latest_time(current["40s"], "datetime")
    kept = stats.maintain_tiers(current, now)
    published = {k: _publish(spark, kept[k], os.path.join(out_dir, k)) for k in stats.DENSITIES}
    return stats.tiers_with_label(published)


def stats_series(spark: SparkSession, tables_dir: str, density: str = "40s", start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    stats.check_density(density)
    return stats.stats_series(_tiers(t), density, start, end, now)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.chart_series(Tables(spark, tables_dir).stats_40s)


def feed_stats_40s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40-second statistics computed from the whole feed in one batch pass."""
    t = Tables(spark, tables_dir)
    return stats.stats_40s(_scored_feed(t))


def _scored_feed(t: Tables) -> DataFrame:
    """Every feed row, with a score on wish rows only."""
    lex = Lexicon.from_table(t.polarity_words)
    feed = spread_if_narrow(t.post_feed)
    if lex is not None:
        return feed.withColumn("sentiment", F.when(tx.is_wish(), lex.score("text")))
    others = feed.where(~tx.is_wish()).withColumn("sentiment", F.lit(None).cast("double"))
    return others.unionByName(scored(feed.where(tx.is_wish()), t.polarity_words))


def fill_empty_intervals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """40-second statistics of the feed for every window ending in (start, end]."""
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        lo, hi = params.time_range(t.post_feed, "created_at")
        start = start if start is not None else lo - dt.timedelta(seconds=40)
        end = end if end is not None else hi + dt.timedelta(seconds=40)
    return stats.fill_empty_intervals(spark, stats.stats_40s(_scored_feed(t)), start, end)


def compact_table(spark: SparkSession, source_path: str, out_dir: str, target_file_rows: int = 5_000_000) -> DataFrame:
    """Rewrites a batch-partitioned table as a new version with fewer, larger files.

    Contents are unchanged as a multiset: the same rows, repeats, nulls and
    NaN. The number of output files follows the size of the table, with at most
    `target_file_rows` rows in each, and rows are sorted by event time within a
    file so time filters can skip parts of it.
    """
    df = spark.read.parquet(source_path)
    cols = [c for c in df.columns if c not in ("batch_id", "event_date")]
    data = df.select(*cols)
    order = ["created_at"] if "created_at" in cols else None
    table = VersionedTable(spark, out_dir)
    table.publish(data, target_file_rows, order)
    return table.read()


# DuckDB statements of what the jobs above return with their default
# parameters, over the tables registered as views under their own names.
# Rollup buckets are (end - length, end]: a label exactly on a bucket end
# belongs to that bucket.

ROLLUP_STATS_20M_SQL = """
SELECT to_timestamp(ceil((epoch_us(datetime) - 60000000) / 1200000000.0) * 1200 + 60) AS datetime,
       sum(tweets_total) AS tweets_total, sum(tweets_english) AS tweets_english,
       sum(wishes_total) AS wishes_total, avg(sentiment_average) AS sentiment_average
FROM stats_40s GROUP BY 1
"""

ROLLUP_STATS_1D_SQL = """
SELECT to_timestamp(ceil((epoch_us(datetime) - 120000000) / 86400000000.0) * 86400 + 120) AS datetime,
       sum(tweets_total) AS tweets_total, sum(tweets_english) AS tweets_english,
       sum(wishes_total) AS wishes_total, avg(sentiment_average) AS sentiment_average
FROM stats_20m GROUP BY 1
"""

EXPIRE_STATS_40S_SQL = """
SELECT * FROM stats_40s WHERE datetime >= (SELECT max(datetime) FROM stats_40s) - INTERVAL 1 HOUR
"""

EXPIRE_STATS_20M_SQL = """
SELECT * FROM stats_20m WHERE datetime >= (SELECT max(datetime) FROM stats_20m) - INTERVAL 72 HOUR
"""

STATS_SERIES_SQL = """
WITH b AS (SELECT max(datetime) + INTERVAL 1 SECOND AS hi FROM stats_40s)
SELECT s.* FROM stats_40s s, b WHERE s.datetime >= b.hi - INTERVAL 168 HOUR AND s.datetime < b.hi
ORDER BY s.datetime
"""

CHART_SERIES_SQL = """
SELECT datetime, series, value FROM (
  SELECT datetime, 'tweets_total' AS series, CAST(tweets_total AS DOUBLE) AS value FROM stats_40s
  UNION ALL SELECT datetime, 'tweets_english', CAST(tweets_english AS DOUBLE) FROM stats_40s
  UNION ALL SELECT datetime, 'wishes_total', CAST(wishes_total AS DOUBLE) FROM stats_40s
  UNION ALL SELECT datetime, 'sentiment_average',
         CAST(round(CAST(sentiment_average AS DECIMAL(38, 18)), 1) AS DOUBLE) FROM stats_40s
) WHERE value IS NOT NULL
"""

FILL_EMPTY_INTERVALS_SQL = f"""
WITH {FEED_SCORED_CTE},
per_window AS (
  SELECT to_timestamp(((epoch(created_at)::BIGINT - 20) // 40) * 40 + 60) AS datetime,
         count(*) AS tweets_total, count(*) FILTER (WHERE lang = 'en') AS tweets_english,
         count(*) FILTER (WHERE wish) AS wishes_total,
         coalesce(avg(sentiment) FILTER (WHERE wish), 2.0) AS sentiment_average
  FROM scored GROUP BY 1
),
b AS (SELECT epoch(min(created_at))::BIGINT - 40 AS lo, epoch(max(created_at))::BIGINT + 40 AS hi FROM post_feed),
grid AS (
  SELECT to_timestamp(e) AS datetime
  FROM (SELECT unnest(range(lo - ((lo - 20) % 40) + 40, hi + 1, 40)) AS e FROM b)
)
SELECT g.datetime, coalesce(w.tweets_total, 0) AS tweets_total, coalesce(w.tweets_english, 0) AS tweets_english,
       coalesce(w.wishes_total, 0) AS wishes_total, coalesce(w.sentiment_average, 2.0) AS sentiment_average
FROM grid g LEFT JOIN per_window w ON w.datetime = g.datetime
"""

FEED_STATS_40S_SQL = f"""
WITH {FEED_SCORED_CTE}
SELECT to_timestamp(((epoch(created_at)::BIGINT - 20) // 40) * 40 + 60) AS datetime,
       count(*) AS tweets_total, count(*) FILTER (WHERE lang = 'en') AS tweets_english,
       count(*) FILTER (WHERE wish) AS wishes_total,
       coalesce(avg(sentiment) FILTER (WHERE wish), 2.0) AS sentiment_average
FROM scored GROUP BY 1
"""

MAINTAIN_STATS_TIERS_SQL = """
WITH now AS (SELECT max(datetime) AS n FROM stats_40s),
r20 AS (
  SELECT to_timestamp(ceil((epoch_us(datetime) - 60000000) / 1200000000.0) * 1200 + 60) AS datetime,
         sum(tweets_total) AS tweets_total, sum(tweets_english) AS tweets_english,
         sum(wishes_total) AS wishes_total, avg(sentiment_average) AS sentiment_average
  FROM stats_40s GROUP BY 1
),
new20 AS (
  SELECT r.* FROM r20 r, now
  WHERE r.datetime <= now.n
    AND ((SELECT max(datetime) FROM stats_20m) IS NULL OR r.datetime > (SELECT max(datetime) FROM stats_20m))
),
all20 AS (SELECT * FROM stats_20m UNION ALL SELECT * FROM new20),
r1d AS (
  SELECT to_timestamp(ceil((epoch_us(datetime) - 120000000) / 86400000000.0) * 86400 + 120) AS datetime,
         sum(tweets_total) AS tweets_total, sum(tweets_english) AS tweets_english,
         sum(wishes_total) AS wishes_total, avg(sentiment_average) AS sentiment_average
  FROM all20 GROUP BY 1
),
new1d AS (
  SELECT r.* FROM r1d r, now
  WHERE r.datetime <= now.n
    AND ((SELECT max(datetime) FROM stats_1d) IS NULL OR r.datetime > (SELECT max(datetime) FROM stats_1d))
)
SELECT '40s' AS tier, s.* FROM stats_40s s, now WHERE s.datetime >= now.n - INTERVAL 1 HOUR
UNION ALL SELECT '20m', a.* FROM all20 a, now WHERE a.datetime >= now.n - INTERVAL 72 HOUR
UNION ALL SELECT '1d', * FROM stats_1d
UNION ALL SELECT '1d', * FROM new1d
"""
