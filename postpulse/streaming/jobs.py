"""Streaming jobs over landed tables, runnable to completion (`availableNow`)
or continuously (a processing-time trigger).

Each job keeps its state in a `BatchStore` under the cluster's shared
folder, with the stream checkpoint beside it, so a stopped job resumes where
it stopped and a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse import schemas
from postpulse.functions import text as tx
from postpulse.functions.sentiment import Lexicon
from postpulse.functions.time import UTC, to_datetime
from postpulse.operators import analytics, normalize, stats
from postpulse.operators.dedupe import first_per_key
from postpulse.plans import stored
from postpulse.plans.feed import IS_WISH_SQL, PARSE_RAW_STATUSES_SQL, WISH_ROWS_CTE, text_scores_cte
from postpulse.plans.params import latest_time
from postpulse.plans.stats import FEED_STATS_40S_SQL, ROLLUP_STATS_1D_SQL, ROLLUP_STATS_20M_SQL
from postpulse.session import new_run_dir
from postpulse.sources import raw as rawsrc
from postpulse.sources.feed import read_stream
from postpulse.sources.store import BatchStore, VersionedTable
from postpulse.streaming.ingest import (
    WishIngest,
    add_heartbeats,
    anti_join_stored,
    fill_gaps,
    heartbeats,
    run_stream,
    stored_stats,
)
from postpulse.streaming.windows import ClosedWindows
from postpulse.tables import Tables

TREND_WINDOW = ("10 minutes", "40 seconds", "20 seconds")
TREND_TOP = 6
TREND_SPAN = dt.timedelta(minutes=10)
# How late rows may land and still count in a window before it is stored.
TREND_DELAY = "3 hours"
ROLLUP_DELAY = "2 minutes"
# Bounds that every stored time lies between.
EARLIEST, LATEST = dt.datetime(1970, 1, 1, tzinfo=UTC), dt.datetime(9999, 1, 1, tzinfo=UTC)
SEEN_IDS = T.StructType([T.StructField("id", T.LongType())])


def _lexicon(spark: SparkSession, tables_dir: str) -> Lexicon | DataFrame:
    """The lexicon, or its table if it is too large to inline."""
    words = Tables(spark, tables_dir).polarity_words
    return Lexicon.from_table(words) or words


def _root(spark: SparkSession, store_dir: str | None, purpose: str) -> str:
    return store_dir or new_run_dir(spark, purpose)


def ingest_wish_stream(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the landed feed into the wish store; returns the appended wishes."""
    root = _root(spark, store_dir, "ingest")
    job = WishIngest(spark, live_store(spark, tables_dir, root), _lexicon(spark, tables_dir))
    posts = read_stream(spark, tables_dir, "post_feed", max_files_per_trigger)
    run_stream(posts, job.process, os.path.join(root, "checkpoint"))
    return job.appended_wishes()


def start_wish_ingest(spark: SparkSession, tables_dir: str, store_dir: str, every: str = "40 seconds") -> StreamingQuery:
    """Starts the same ingest as a service that takes a batch at each interval."""
    job = WishIngest(spark, live_store(spark, tables_dir, store_dir), _lexicon(spark, tables_dir))
    posts = read_stream(spark, tables_dir, "post_feed")
    return run_stream(posts, job.process, os.path.join(store_dir, "checkpoint"), False, every)


def start_heartbeat(spark: SparkSession, store_dir: str, every: str = "40 seconds") -> StreamingQuery:
    """Starts a service beside the ingest: each interval gets its row of statistics, even if no post ever arrives."""
    store = BatchStore(spark, os.path.join(store_dir, "tables"))
    add = lambda beats, batch_id: add_heartbeats(store, beats, batch_id)
    return run_stream(heartbeats(spark), add, os.path.join(store_dir, "heartbeat"), False, every)


def live_store(spark: SparkSession, tables_dir: str, store_dir: str) -> BatchStore:
    """The stored tables together with what an ingest added under `store_dir`.
    Jobs take it in place of a folder of tables."""
    return BatchStore(spark, os.path.join(store_dir, "tables"), tables_dir)


def live_store_rankings(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, count: int = 6, start=EARLIEST, end=LATEST
) -> DataFrame:
    """Ingests the feed, then ranks tags and mentioned users over old and new wishes."""
    root = _root(spark, store_dir, "ingest")
    ingest_wish_stream(spark, tables_dir, root)
    store = live_store(spark, tables_dir, root)
    tags = stored.top_hashtags(spark, store, count, start, end).select(
        F.lit("hashtag").alias("kind"), "hashtag", F.lit(None).cast("bigint").alias("user_id"), "count"
    )
    users = stored.top_mentions(spark, store, count, start, end).select(
        F.lit("user").alias("kind"), F.lit(None).cast("string").alias("hashtag"), "user_id", F.col("mention_count").alias("count")
    )
    order = [F.col("count").desc(), F.col("hashtag").asc(), F.col("user_id").asc()]
    ranked = analytics.rank_within(tags.unionByName(users), ["kind"], order, count)
    return ranked.select("kind", F.col("rank").cast("int"), "hashtag", "user_id", "count")


def live_stats_tiers(
    spark: SparkSession, tables_dir: str, now=None, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the feed into 40-second statistics, then rolls up, expires and
    publishes each tier as of `now` (by default the first 00:02 UTC after them).

    The tiers are built from the stored partial sums, so posts that land later,
    however late, are in the next run's rows.
    """
    root = _root(spark, store_dir, "stats")
    fine = stats_40s_stream(spark, tables_dir, root, max_files_per_trigger)
    if now is None:
        last = latest_time(fine, "datetime") or EARLIEST
        now = last.replace(hour=0, minute=2, second=0, microsecond=0)
        now = now if now >= last else now + dt.timedelta(days=1)
    until_now = F.col("datetime") <= F.lit(to_datetime(now))
    fine = fine.where(until_now)
    mid = stats.rollup_20m(fine).where(until_now)
    tiers = {
        "40s": stats.expire_stats_40s(fine, now),
        "20m": stats.expire_stats_20m(mid, now),
        "1d": stats.rollup_1d(mid).where(until_now),
    }
    published = {}
    for tier, rows in tiers.items():
        table = VersionedTable(spark, os.path.join(root, "tiers", tier))
        table.publish(rows.select(*schemas.STATS_COLUMNS))
        published[tier] = table.read(schemas.STATS)
    return stats.tiers_with_label(published)


def stats_40s_stream(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the feed into 40-second statistics; returns the final rows
    (every row counted, late ones included)."""
    root = _root(spark, store_dir, "stats")
    store = BatchStore(spark, os.path.join(root, "tables"))
    job = WishIngest(spark, store, _lexicon(spark, tables_dir))
    posts = read_stream(spark, tables_dir, "post_feed", max_files_per_trigger)
    run_stream(posts, job.process_stats, os.path.join(root, "checkpoint"))
    return job.final_stats()


def live_gapless_stats(
    spark: SparkSession, tables_dir: str, now=None, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams the feed into 40-second statistics without gaps: intervals without posts have a neutral row.

    The rows go from the first window with posts to the last that ends by `now`
    (by default, the last with posts). A post that lands later changes its
    window's row, also one that was neutral.
    """
    root = _root(spark, store_dir, "stats")
    stats_40s_stream(spark, tables_dir, root, max_files_per_trigger)
    store = BatchStore(spark, os.path.join(root, "tables"))
    end = fill_gaps(store, now) or LATEST
    return stored_stats(store).where(F.col("datetime") <= F.lit(end))


def _raw_first_per_id(posts: DataFrame) -> DataFrame:
    return first_per_key(posts, ["id"], [F.col("line_id").asc()])


def ingest_raw_stream(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams raw feed lines: parse, quarantine rejects, ingest wishes."""
    root = _root(spark, store_dir, "raw-ingest")
    store = BatchStore(spark, os.path.join(root, "tables"), tables_dir)
    job = WishIngest(spark, store, _lexicon(spark, tables_dir), first_per_id=_raw_first_per_id, with_stats=False)

    def handle(lines: DataFrame, batch_id: int) -> None:
        classified = rawsrc.classify_lines(lines).persist()
        try:
            store.write_batch("quarantine", rawsrc.rejects(classified), batch_id)
            job.process(rawsrc.as_feed_posts(rawsrc.statuses(classified)), batch_id)
        finally:
            classified.unpersist()

    lines = read_stream(spark, tables_dir, "raw_statuses", max_files_per_trigger)
    run_stream(lines, handle, os.path.join(root, "checkpoint"))
    return job.appended_wishes()


def quarantined_lines(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected raw lines kept by `ingest_raw_stream` under `store_root`."""
    return BatchStore(spark, os.path.join(store_root, "tables")).appended("quarantine", None, schemas.RAW_STATUSES)


def ingest_quarantine(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Runs the raw ingest and returns the malformed lines it set aside."""
    root = _root(spark, store_dir, "raw-ingest")
    ingest_raw_stream(spark, tables_dir, root, max_files_per_trigger)
    return quarantined_lines(spark, root)


def trend_counts(items: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """window_end, key, count of (created_at, key) rows over each trailing ten minutes.

    On a stream, a window waits for rows that come up to `delay` late.
    """
    window = F.window("created_at", *TREND_WINDOW)
    counts = items.withWatermark("created_at", delay).groupBy(window, "key").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.end").alias("window_end"), "key", "count")


def top_of_window(counts: DataFrame) -> DataFrame:
    order = [F.col("count").desc(), F.col("key").asc()]
    ranked = analytics.rank_within(counts, ["window_end"], order, TREND_TOP)
    return ranked.select("window_end", F.col("rank").cast("int"), "key", "count")


def _sliding_trend(spark, tables_dir, store_dir, kind: str, max_files_per_trigger, delay: str) -> DataFrame:
    """Two streams: wishes leave their tags or users once per post id, and Spark counts these in windows."""
    root = _root(spark, store_dir, f"trend-{kind}")
    store = BatchStore(spark, os.path.join(root, "tables"))
    key = T.StructField("key", T.StringType() if kind == "hashtag" else T.LongType())
    item_schema = T.StructType([T.StructField("created_at", T.TimestampType()), key])

    def add_items(posts: DataFrame, batch_id: int) -> None:
        wishes = normalize.wishes_once(posts)
        fresh = anti_join_stored(wishes, store.appended("posts", batch_id, SEEN_IDS), "id").persist()
        try:
            if kind == "hashtag":
                keys = fresh.select("created_at", F.explode("hashtags").alias("key"))
                keys = keys.withColumn("key", tx.normalize_hashtag("key"))
            else:
                keys = fresh.select("created_at", F.explode("mentions.id").alias("key"))
            store.write_once("items", keys.where(F.col("key").isNotNull()), batch_id)
            store.write_batch("posts", fresh.select("id"), batch_id)
        finally:
            fresh.unpersist()

    posts = read_stream(spark, tables_dir, "post_feed", max_files_per_trigger)
    run_stream(posts, add_items, os.path.join(root, "checkpoint"))

    row = [T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()), key, T.StructField("count", T.LongType())]
    windows = ClosedWindows(store, "trend", T.StructType(row), "window_end")
    items = store.stream("items", item_schema)
    windows.append(trend_counts(items, delay), os.path.join(root, "windows"), top_of_window)

    def recent(upto):
        landed = store.appended("items", None, item_schema)
        if upto is not None:
            landed = landed.where(F.col("created_at") >= F.lit(upto - TREND_SPAN))
        return top_of_window(trend_counts(landed))

    return windows.with_open(recent)


def sliding_trend_hashtags(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    delay: str = TREND_DELAY,
) -> DataFrame:
    """Top six tags over each trailing ten minutes of wishes, every 40 seconds.

    Windows are stored once no post that comes up to `delay` late can change them;
    later posts count in windows that are still open.
    """
    out = _sliding_trend(spark, tables_dir, store_dir, "hashtag", max_files_per_trigger, delay)
    return out.select("window_end", "rank", F.col("key").alias("hashtag"), "count")


def sliding_trend_mentions(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    delay: str = TREND_DELAY,
) -> DataFrame:
    """Top six mentioned users over each trailing ten minutes of wishes.

    Windows are stored once no post that comes up to `delay` late can change them;
    later posts count in windows that are still open.
    """
    out = _sliding_trend(spark, tables_dir, store_dir, "mention", max_files_per_trigger, delay)
    return out.select("window_end", "rank", F.col("key").alias("user_id"), F.col("count").alias("mention_count"))


def _stream_rollup(spark, tables_dir, store_dir, source: str, target: str, rollup, max_files_per_trigger) -> DataFrame:
    root = _root(spark, store_dir, "rollup")
    windows = ClosedWindows(BatchStore(spark, os.path.join(root, "tables")), target, schemas.STATS, "datetime")
    rows = read_stream(spark, tables_dir, source, max_files_per_trigger)
    windows.append(rollup(rows, delay=ROLLUP_DELAY), os.path.join(root, "checkpoint"))

    def recent(upto):
        landed = Tables(spark, tables_dir).read(source)
        return rollup(landed if upto is None else landed.where(F.col("datetime") > F.lit(upto)))

    return windows.with_open(recent)


def stream_rollup_20m(spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the 20-minute tier current from the 40-second rows as they land.

    Each bucket is stored once, when Spark's watermark has passed its end. The
    result also has the buckets that are still open, as they stand.
    """
    return _stream_rollup(spark, tables_dir, store_dir, "stats_40s", "stats_20m", stats.rollup_20m, max_files_per_trigger)


def stream_rollup_1d(spark: SparkSession, tables_dir: str, store_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the daily tier current from the 20-minute rows as they land."""
    return _stream_rollup(spark, tables_dir, store_dir, "stats_20m", "stats_1d", stats.rollup_1d, max_files_per_trigger)


def stream_log_lines(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Writes one log line per wish to a text sink as the stream runs."""
    posts = read_stream(spark, tables_dir, "post_feed")
    lines = normalize.log_lines(normalize.wish_rows(posts)).select("line")
    writer = lines.writeStream.format("text").option("path", out_dir).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def wish_log_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams a log line for each wish into text files under `out_dir`; returns the lines with their post ids."""
    root = _root(spark, out_dir, "wish-log")
    stream_log_lines(spark, tables_dir, os.path.join(root, "lines"), os.path.join(root, "checkpoint"))
    return normalize.log_lines(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def backfill_wish_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Batch rebuild from the whole landed feed, merged into the stores.

    The whole feed is one batch of the same ingest the stream runs, so the
    stored result equals the stream's; a rerun into the same store rewrites
    the same batch and changes nothing.
    """
    root = _root(spark, store_dir, "backfill")
    store = BatchStore(spark, os.path.join(root, "tables"), tables_dir)
    job = WishIngest(spark, store, _lexicon(spark, tables_dir), with_stats=False)
    job.process(Tables(spark, tables_dir).post_feed, 0)
    return job.appended_wishes()


def append_batch_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Writes the feed as one micro-batch to the six stores; returns
    (table, rows) counts of what the batch appended."""
    root = _root(spark, store_dir, "append")
    store = BatchStore(spark, os.path.join(root, "tables"), tables_dir)
    job = WishIngest(spark, store, _lexicon(spark, tables_dir))
    job.process(Tables(spark, tables_dir).post_feed, 0)
    written = {name: store.appended(name) for name in ["profiles", "hashtags", "wishes", "mention_links", "hashtag_links"]}
    written["stats_40s"] = job.final_stats()
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# DuckDB statements of what the jobs above return over the landed tables
# (one bounded run from an empty store), registered as views by name.

BACKFILL_WISH_TABLES_SQL = f"""
WITH {WISH_ROWS_CTE}, {text_scores_cte("wish_once")}
SELECT o.id, o."user".id AS author, o.text AS tweet_text, date_trunc('second', o.created_at) AS created_at,
       o.retweeted_id IS NOT NULL AS is_retweet, coalesce(o.retweeted_id, o.id) AS retweet_tweet_id, s.sentiment
FROM wish_once o LEFT JOIN text_scores s ON s.text = o.text
WHERE o.id NOT IN (SELECT id FROM wishes WHERE id IS NOT NULL)
"""

INGEST_WISH_STREAM_SQL = BACKFILL_WISH_TABLES_SQL

STATS_40S_STREAM_SQL = FEED_STATS_40S_SQL

# Each post falls in the 15 ten-minute windows whose ends are the first end
# after it (ends lie 20 s past multiples of 40 s) and the 14 that follow.
_TREND_ENDS = """
ends AS (
  SELECT key, unnest(range(first_end, first_end + 600, 40)) AS e
  FROM (SELECT key, s - ((s - 20) % 40) + 40 AS first_end FROM items)
),
counts AS (SELECT to_timestamp(e) AS window_end, key, count(*) AS count FROM ends GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, key) AS rank FROM counts
)"""

SLIDING_TREND_HASHTAGS_SQL = f"""
WITH {WISH_ROWS_CTE},
items AS (
  SELECT epoch(created_at)::BIGINT AS s, lower(h) AS key
  FROM (SELECT created_at, unnest(hashtags) AS h FROM wish_once) WHERE h IS NOT NULL
),
{_TREND_ENDS}
SELECT window_end, CAST(rank AS INTEGER) AS rank, key AS hashtag, count FROM ranked WHERE rank <= 6
"""

SLIDING_TREND_MENTIONS_SQL = f"""
WITH {WISH_ROWS_CTE},
items AS (
  SELECT epoch(created_at)::BIGINT AS s, m.id AS key
  FROM (SELECT created_at, unnest(mentions) AS m FROM wish_once) WHERE m.id IS NOT NULL
),
{_TREND_ENDS}
SELECT window_end, CAST(rank AS INTEGER) AS rank, key AS user_id, count AS mention_count FROM ranked WHERE rank <= 6
"""

STREAM_ROLLUP_20M_SQL = ROLLUP_STATS_20M_SQL

STREAM_ROLLUP_1D_SQL = ROLLUP_STATS_1D_SQL

INGEST_RAW_STREAM_SQL = f"""
WITH parsed AS ({PARSE_RAW_STATUSES_SQL}),
wish_once AS (
  SELECT * FROM parsed WHERE {IS_WISH_SQL}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
),
{text_scores_cte("wish_once")}
SELECT o.id, o.user_id AS author, o.text AS tweet_text, date_trunc('second', o.created_at) AS created_at,
       o.retweeted_id IS NOT NULL AS is_retweet, coalesce(o.retweeted_id, o.id) AS retweet_tweet_id, s.sentiment
FROM wish_once o LEFT JOIN text_scores s ON s.text = o.text
WHERE o.id NOT IN (SELECT id FROM wishes WHERE id IS NOT NULL)
"""

LIVE_GAPLESS_STATS_SQL = f"""
WITH fine AS ({FEED_STATS_40S_SQL}),
grid AS (
  SELECT to_timestamp(unnest(range(first, last + 1, 40))) AS datetime
  FROM (SELECT epoch(min(datetime))::BIGINT AS first, epoch(max(datetime))::BIGINT AS last FROM fine)
)
SELECT grid.datetime, coalesce(tweets_total, 0) AS tweets_total, coalesce(tweets_english, 0) AS tweets_english,
       coalesce(wishes_total, 0) AS wishes_total, coalesce(sentiment_average, 2.0) AS sentiment_average
FROM grid LEFT JOIN fine USING (datetime)
"""

LIVE_STATS_TIERS_SQL = f"""
WITH fine AS ({FEED_STATS_40S_SQL}),
b AS (SELECT to_timestamp(ceil((epoch(max(datetime)) - 120) / 86400.0) * 86400 + 120) AS now FROM fine),
mid AS ({ROLLUP_STATS_20M_SQL.replace("stats_40s", "fine")}),
mid_done AS (SELECT mid.* FROM mid, b WHERE datetime <= now),
day AS ({ROLLUP_STATS_1D_SQL.replace("stats_20m", "mid_done")})
SELECT '40s' AS tier, fine.* FROM fine, b WHERE datetime >= now - INTERVAL 1 HOUR
UNION ALL SELECT '20m', mid_done.* FROM mid_done, b WHERE datetime >= now - INTERVAL 72 HOUR
UNION ALL SELECT '1d', day.* FROM day, b WHERE datetime <= now
"""

LIVE_STORE_RANKINGS_SQL = f"""
WITH {WISH_ROWS_CTE},
added AS (SELECT * FROM wish_once WHERE id NOT IN (SELECT id FROM wishes)),
ids AS (
  SELECT id FROM wishes GROUP BY id HAVING min(created_at) IS NOT NULL UNION ALL SELECT id FROM added
),
tags AS (
  SELECT tweet_id, lower(hashtag) AS tag FROM hashtag_links
  UNION ALL SELECT id, lower(h) FROM (SELECT id, unnest(hashtags) AS h FROM added)
),
users AS (
  SELECT tweet_id, user_id FROM mention_links
  UNION ALL SELECT id, m.id FROM (SELECT id, unnest(mentions) AS m FROM added)
),
known_tags AS (SELECT hashtag FROM hashtags UNION SELECT lower(h) FROM (SELECT unnest(hashtags) AS h FROM added)),
known_users AS (
  SELECT id FROM profiles UNION SELECT "user".id FROM added UNION SELECT m.id FROM (SELECT unnest(mentions) AS m FROM added)
),
counts AS (
  SELECT 'hashtag' AS kind, tag AS hashtag, NULL::BIGINT AS user_id, count(*) AS count FROM tags
  WHERE tweet_id IN (SELECT id FROM ids) AND tag IN (SELECT hashtag FROM known_tags WHERE hashtag IS NOT NULL) GROUP BY tag
  UNION ALL
  SELECT 'user', NULL, user_id, count(*) FROM users
  WHERE tweet_id IN (SELECT id FROM ids) AND user_id IN (SELECT id FROM known_users WHERE id IS NOT NULL) GROUP BY user_id
)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY count DESC, hashtag, user_id) AS INTEGER) AS rank,
       hashtag, user_id, count
FROM counts QUALIFY rank <= 6
"""
