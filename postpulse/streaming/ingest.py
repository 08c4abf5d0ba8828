"""Streaming ingest: landed posts -> stored wishes, dimensions, links and
40-second statistics, one micro-batch at a time through `foreachBatch`.

Per batch, parents are written before facts: new users, then new hashtags,
then wishes (partitioned by event date), mention links, hashtag links, and
finally what the batch adds to each window's statistics. Every write replaces only its own batch
partition, and every "already stored?" test reads only earlier batches, so a
replayed batch (after a failure, from the checkpoint) rewrites identical
rows. Stored rows are never updated.

The 40-second statistics are the sums of these additions. So a late post counts
in its own window however late it lands, and nothing has to be closed, kept open
or corrected. An idle interval adds nothing to its window, but gives it a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas
from postpulse.functions import text as tx
from postpulse.functions.sentiment import Lexicon, score_column_or_join
from postpulse.functions.time import from_micros, stats_window_end, to_datetime
from postpulse.operators import normalize, stats
from postpulse.operators.partitioning import spread_if_narrow
from postpulse.sources.store import BatchStore

# The most distinct keys of one batch that are broadcast to probe a stored
# table; larger batches use a shuffled anti-join instead.
MAX_PROBE_KEYS = 2_000_000
#: What batches of posts, and what heartbeats, add to the statistics of a window.
STATS_TABLE, HEARTBEATS = "stats_40s_parts", "stats_40s_heartbeats"
#: The batch of heartbeats that fills the gaps of a bounded run.
FILLED = -1

STATS_PARTIALS = T.StructType(
    [
        T.StructField("window_end", T.TimestampType()),
        T.StructField("tweets_total", T.LongType()),
        T.StructField("tweets_english", T.LongType()),
        T.StructField("wishes_total", T.LongType()),
        T.StructField("sentiment_sum", T.DoubleType()),
        T.StructField("sentiment_n", T.LongType()),
    ]
)


def anti_join_stored(batch: DataFrame, stored: DataFrame, key: str, max_probe_keys: int = MAX_PROBE_KEYS) -> DataFrame:
    """Batch rows whose key is not in a (large) stored table.

    When the batch has at most `max_probe_keys` distinct keys, they are
    broadcast to probe the stored table (a map-side semi-join, so the
    stored table is scanned but never shuffled); the few hits are then
    removed from the batch. Beyond that bound it is a plain shuffled
    anti-join.
    """
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    n, lo, hi = keys.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    if n == 0:
        return batch
    # The key range is a plain comparison, so Parquet skips row groups and
    # files outside it (post ids grow with time).
    in_range = stored.select(key).where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi)))
    if n <= max_probe_keys:
        hits = in_range.join(F.broadcast(keys), key, "left_semi").distinct()
        return batch.join(hits, key, "left_anti")
    return batch.join(in_range, key, "left_anti")


def finish_stats(partials: DataFrame) -> DataFrame:
    """Final 40-second rows from partials: sums, and the mean or 2.0."""
    return stats.finish_counters(
        partials.withColumnRenamed("window_end", "datetime"), ["datetime"], neutral_if_empty=True
    ).select(*schemas.STATS_COLUMNS)


def stats_partials(scored_posts: DataFrame, lang=tx.WISH_LANG, terms=tx.WISH_TERMS) -> DataFrame:
    """Per 40-second window, mergeable counters of one batch (every delivery).

    Rows without an id are heartbeats: they count as no post.
    """
    _, *others = stats.partial_counters(scored_posts, lang, terms)
    return scored_posts.groupBy(stats_window_end("created_at").alias("window_end")).agg(
        F.count("id").alias("tweets_total"), *others
    )


def heartbeats(spark: SparkSession) -> DataFrame:
    """A row of the feed each second with nothing but a time, also for seconds in which the stream was down."""
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.POST_FEED if f.name != "created_at"]
    return beats.select(F.col("timestamp").alias("created_at"), *nothing)


def add_heartbeats(store: BatchStore, beats: DataFrame, batch_id: int) -> None:
    """Gives the windows of a batch of heartbeats a row; they add nothing to those that have posts or get some later."""
    parts = stats_partials(beats.withColumn("sentiment", F.lit(None).cast("double")))
    store.write_batch(HEARTBEATS, parts, batch_id, by_event_date=True, date_of="window_end")


def fill_gaps(store: BatchStore, end=None) -> dt.datetime | None:
    """Gives every window from the first with posts to the last that ends by `end` a row.

    `end` is the end of the last window with posts unless given; returns it.
    """
    with_posts = store.appended(STATS_TABLE, None, STATS_PARTIALS)
    filled = store.appended(HEARTBEATS, None, STATS_PARTIALS)
    micros = lambda df: [from_micros(us) for us in df.select(F.min(F.unix_micros("window_end")), F.max(F.unix_micros("window_end"))).first()]
    first, last = micros(with_posts)
    end = to_datetime(end) or last
    if first is None:
        return end
    # Never less than before: this batch replaces the one of the last run.
    upto = max(end, first, micros(filled)[1] or first)
    grid = stats.window_grid(store.spark, first, upto).withColumnRenamed("datetime", "window_end")
    nothing = [F.lit(0).cast(f.dataType).alias(f.name) for f in STATS_PARTIALS if f.name != "window_end"]
    store.write_batch(HEARTBEATS, grid.select("window_end", *nothing), FILLED, by_event_date=True, date_of="window_end")
    return end


def stored_stats(store: BatchStore) -> DataFrame:
    """The 40-second statistics of everything the store has taken in."""
    parts = [store.appended(name, None, STATS_PARTIALS) for name in (STATS_TABLE, HEARTBEATS)]
    return finish_stats(parts[0].unionByName(parts[1]))


class WishIngest:
    """The per-batch ingest of landed posts into a `BatchStore`."""

    def __init__(
        self,
        spark: SparkSession,
        store: BatchStore,
        lexicon: Lexicon | DataFrame,
        lang: str = tx.WISH_LANG,
        terms=tx.WISH_TERMS,
        first_per_id: Callable[[DataFrame], DataFrame] | None = None,
        with_stats: bool = True,
    ):
        self.spark = spark
        self.store = store
        self.lexicon = lexicon
        self.lang = lang
        self.terms = tuple(terms)
        self.first_per_id = first_per_id or normalize.feed_once_per_id
        self.with_stats = with_stats

    def _scored(self, posts: DataFrame) -> DataFrame:
        """The batch with a score on wish rows, computed once and kept, so new
        wishes and the statistics share one scoring pass."""
        wish = tx.is_wish("lang", "text", self.lang, self.terms)
        scored = spread_if_narrow(posts)
        if isinstance(self.lexicon, Lexicon):
            scored = scored.withColumn("sentiment", F.when(wish, self.lexicon.score("text")))
        else:
            scored = score_column_or_join(scored, self.lexicon, "text").withColumn("sentiment", F.when(wish, F.col("sentiment")))
        return scored.persist(StorageLevel.MEMORY_AND_DISK)

    def process(self, posts: DataFrame, batch_id: int) -> None:
        scored = self._scored(posts)
        try:
            self._entities(scored, batch_id)
            if self.with_stats:
                self.add_stats(scored, batch_id)
        finally:
            scored.unpersist()

    def _entities(self, posts: DataFrame, batch_id: int) -> None:
        store = self.store
        keep = StorageLevel.MEMORY_AND_DISK
        # Intermediates read twice (key probe, then the anti-join) are kept
        # for the batch and released at its end.
        held = []
        try:
            wish_posts = self.first_per_id(normalize.wish_rows(posts, self.lang, self.terms)).persist(keep)
            held.append(wish_posts)
            fresh = anti_join_stored(wish_posts, store.read("wishes", before_batch=batch_id), "id").persist(keep)
            held.append(fresh)
            candidates = normalize.distinct_users(fresh).persist(keep)
            held.append(candidates)
            users = anti_join_stored(candidates, store.read("profiles", before_batch=batch_id), "id")
            store.write_batch("profiles", users.select(*[f.name for f in schemas.PROFILES.fields]), batch_id)
            tags = normalize.distinct_hashtags(fresh).join(
                store.read("hashtags", before_batch=batch_id), "hashtag", "left_anti"
            )
            store.write_batch("hashtags", tags, batch_id)
            store.write_batch("wishes", normalize.project_wishes(fresh), batch_id, by_event_date=True)
            store.write_batch("mention_links", normalize.explode_mentions(fresh), batch_id)
            store.write_batch("hashtag_links", normalize.explode_hashtags(fresh), batch_id)
        finally:
            for df in held:
                df.unpersist()

    def process_stats(self, posts: DataFrame, batch_id: int) -> None:
        """Statistics only (no entity tables) for one micro-batch."""
        scored = self._scored(posts)
        try:
            self.add_stats(scored, batch_id)
        finally:
            scored.unpersist()

    def add_stats(self, scored: DataFrame, batch_id: int) -> None:
        """What a batch whose wish rows carry `sentiment` adds to the statistics."""
        parts = stats_partials(scored, self.lang, self.terms)
        self.store.write_batch(STATS_TABLE, parts, batch_id, by_event_date=True, date_of="window_end")

    def appended_wishes(self) -> DataFrame:
        return self.store.appended("wishes")

    def final_stats(self) -> DataFrame:
        """Statistics over every row seen, late ones included."""
        return stored_stats(self.store)


def run_stream(
    posts: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_available_now: bool = True,
    processing_time: str = "40 seconds",
):
    """Starts `foreachBatch(handler)` with a checkpoint; waits when bounded."""
    writer = posts.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time).start()
