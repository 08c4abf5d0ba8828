"""Streaming jobs against batch computations over the same rows, a stop and
restart from the checkpoint, and a replayed micro-batch."""

import os
import time

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.sentiment import Lexicon
from postpulse.operators import analytics, normalize, stats
from postpulse.sources.store import BatchStore
from postpulse.streaming import jobs
from postpulse.streaming.ingest import WishIngest, stored_stats
from tests.rows import B, feed_df, lexicon_df, post, stats_df, wish, wishes_df, write_tables, at


def _feed_rows():
    # Made-up posts across three landing files, with repeats, a late row,
    # null and non-English languages, case-variant tags and a repeated mention.
    first = [
        post(1, "I wish it was good", created=0, user=(10, "Ann", "a.png"), mentions=[(20, "Bo"), (20, "Bo")], hashtags=["Rain", "rain"]),
        post(2, "hope so. not good!", created=30, user=(11, "Cy", "c.png"), hashtags=["café"]),
        post(3, "pray", lang=None, created=35),
        post(4, "spray paint", created=50, user=(12, "Di", "d.png"), mentions=[(10, "Ann")]),
    ]
    second = [
        post(1, "I wish it was good", created=0, received=400, user=(10, "Ann", "a.png"), mentions=[(20, "Bo"), (20, "Bo")], hashtags=["Rain", "rain"]),
        post(5, "Wish you", created=420, user=(13, "Ed", "e.png")),
        post(6, "great hope", created=500, user=(20, "Bo", "b.png"), hashtags=["cafe", "RAIN"]),
    ]
    third = [
        post(7, "late wish", created=10, received=900, user=(14, "Fa", "f.png"), hashtags=["rain"]),
        post(8, "I hope", lang="es", created=910),
        post(9, "hopeless wish", created=2000, user=(10, "Ann", "a.png"), mentions=[(30, "Gi")]),
    ]
    return [first, second, third]


def _landing(spark, scratch):
    """Feed files in a landing folder (one per batch), plus the stored tables."""
    files = _feed_rows()
    landing = os.path.join(scratch, "tables", "post_feed.parquet")
    for i, rows in enumerate(files):
        feed_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "parts", str(i)))
        part = [f for f in os.listdir(os.path.join(scratch, "parts", str(i))) if f.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.replace(os.path.join(scratch, "parts", str(i), part), os.path.join(landing, f"part-{i}.parquet"))
    stored = wishes_df(spark, [wish(4, 12, "spray paint", 50)])
    write_tables(
        spark,
        os.path.join(scratch, "tables"),
        wishes=stored,
        profiles=spark.createDataFrame([(12, "Di", "d.png")], schemas.PROFILES),
        hashtags=spark.createDataFrame([("café",)], schemas.HASHTAGS),
        polarity_words=lexicon_df(spark),
        mention_links=spark.createDataFrame([], schemas.MENTION_LINKS),
        hashtag_links=spark.createDataFrame([], schemas.HASHTAG_LINKS),
    )
    all_rows = [r for rows in files for r in rows]
    return os.path.join(scratch, "tables"), feed_df(spark, all_rows)


def _bag(df):
    """Sorted rows, floats rounded (sums in another order differ in the last bits)."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_ingest_stream_matches_batch_and_survives_restart(spark, scratch):
    tables, feed = _landing(spark, scratch)
    store_dir = os.path.join(scratch, "ingest")
    got = jobs.ingest_wish_stream(spark, tables, store_dir=store_dir, max_files_per_trigger=1)
    lex = Lexicon.from_table(lexicon_df(spark))
    expect = normalize.project_wishes(
        normalize.drop_stored(normalize.wishes_once(feed), wishes_df(spark, [wish(4, 12, "x", 50)])).withColumn(
            "sentiment", lex.score("text")
        )
    )
    assert _bag(got) == _bag(expect)
    assert sorted(r.id - B for r in got.collect()) == [1, 2, 6, 7, 9]

    store = BatchStore(spark, os.path.join(store_dir, "tables"))
    users = {r.id: (r.username, r.profile_picture_url) for r in store.appended("profiles").collect()}
    assert users == {10: ("Ann", "a.png"), 11: ("Cy", "c.png"), 20: ("Bo", ""), 14: ("Fa", "f.png"), 30: ("Gi", "")}
    assert sorted(r.hashtag for r in store.appended("hashtags").collect()) == ["cafe", "rain"]
    assert store.appended("mention_links").where(F.col("tweet_id") == B + 1).count() == 2
    assert sorted(r.hashtag for r in store.appended("hashtag_links").where(F.col("tweet_id") == B + 1).collect()) == ["Rain", "rain"]

    # A restart from the same checkpoint finds no new files and adds nothing.
    again = jobs.ingest_wish_stream(spark, tables, store_dir=store_dir, max_files_per_trigger=1)
    assert _bag(again) == _bag(got)

    # Stream statistics: every delivery counts, late ones included.
    final = {r.datetime: tuple(r)[1:] for r in jobs.stats_40s_stream(spark, tables, os.path.join(scratch, "s"), 1).collect()}
    batch = {r.datetime: tuple(r)[1:] for r in stats.stats_40s(feed.withColumn("sentiment", F.when(
        normalize.tx.is_wish(), lex.score("text")))).collect()}
    assert final == batch


def test_replayed_batch_adds_nothing(spark, scratch):
    tables, feed = _landing(spark, scratch)
    store = BatchStore(spark, os.path.join(scratch, "replay"), tables)
    job = WishIngest(spark, store, Lexicon.from_table(lexicon_df(spark)))
    parts = _feed_rows()
    job.process(feed_df(spark, parts[0]), 0)
    job.process(feed_df(spark, parts[1]), 1)
    names = ["profiles", "hashtags", "wishes", "mention_links", "hashtag_links"]
    contents = lambda: [_bag(store.appended(n)) for n in names] + [_bag(job.final_stats())]
    before = contents()
    job.process(feed_df(spark, parts[1]), 1)
    assert before == contents()


def test_backfill_equals_stream(spark, scratch):
    tables, _ = _landing(spark, scratch)
    streamed = jobs.ingest_wish_stream(spark, tables, store_dir=os.path.join(scratch, "a"), max_files_per_trigger=1)
    backfilled = _bag(jobs.backfill_wish_tables(spark, tables, store_dir=os.path.join(scratch, "b")))
    assert _bag(streamed) == backfilled
    rerun = jobs.backfill_wish_tables(spark, tables, store_dir=os.path.join(scratch, "b"))
    assert _bag(rerun) == backfilled


def _brute_force_trends(feed, kind):
    """Every (window, key) count by listing the 15 windows of each post directly."""
    wishes = normalize.wishes_once(feed)
    if kind == "hashtag":
        items = wishes.select("created_at", F.explode("hashtags").alias("h")).select("created_at", F.lower("h").alias("key"))
    else:
        items = wishes.select("created_at", F.explode("mentions.id").alias("key"))
    secs = F.unix_seconds("created_at")
    first_end = secs - F.pmod(secs - 20, F.lit(40)) + 40
    ends = items.select("key", F.explode(F.sequence(first_end, first_end + 14 * 40, F.lit(40))).alias("e"))
    counts = ends.groupBy(F.timestamp_seconds("e").alias("window_end"), "key").count()
    ranked = analytics.rank_within(counts, ["window_end"], [F.col("count").desc(), F.col("key").asc()], 6)
    return ranked.select("window_end", F.col("rank").cast("int"), "key", "count")


@pytest.mark.parametrize("kind", ["hashtag", "mention"])
def test_sliding_trends_match_brute_force(spark, scratch, kind):
    """The third file brings a late post; its windows are still open and count it."""
    tables, feed = _landing(spark, scratch)
    job = jobs.sliding_trend_hashtags if kind == "hashtag" else jobs.sliding_trend_mentions
    got = job(spark, tables, os.path.join(scratch, "t"), 1)
    assert _bag(got) == _bag(_brute_force_trends(feed, kind))


def test_closed_trend_windows_are_stored_once_and_never_change(spark, scratch):
    tables, store = os.path.join(scratch, "tables"), os.path.join(scratch, "t")
    land = lambda *posts: feed_df(spark, list(posts)).coalesce(1).write.mode("append").parquet(f"{tables}/post_feed.parquet")
    table = lambda: _bag(spark.read.parquet(f"{store}/tables/trend").select("window_end", "rank", "key", "count"))
    run = lambda: jobs.sliding_trend_hashtags(spark, tables, store, delay="1 minute")

    land(post(1, "I wish", created=0, hashtags=["a"]), post(2, "I hope", created=3600, hashtags=["b"]))
    both = run()
    assert {(r.hashtag, r["count"]) for r in both.collect()} == {("a", 1), ("b", 1)}
    closed = table()
    assert len(closed) == 15 and {row[2] for row in closed} == {"a"}  # those of the second post are open
    # One more post for closed windows, too late, and one for open windows.
    land(post(3, "I pray", created=1, hashtags=["a"]), post(4, "I pray", created=3601, hashtags=["b"]))
    again = run()
    assert table() == closed
    assert {(r.hashtag, r["count"]) for r in again.collect()} == {("a", 1), ("b", 2)}
    land(post(5, "I wish", created=9000))  # without a tag, so nothing moves on
    land(post(6, "I wish", created=9000, hashtags=["c"]))
    run()
    assert len(table()) == 30 and ("b", 2) in {row[2:] for row in table()}


def test_stream_rollup_equals_batch_rollup(spark, scratch):
    rows = stats_df(
        spark,
        [(at(s), 10 + s, 5, 1, None if s % 3 else 2.5) for s in range(-3000, 3000, 40)] + [(at(0), 1, 1, 1, 1.0)],
    )
    tables = write_tables(spark, os.path.join(scratch, "tables"), stats_40s=rows)
    got = jobs.stream_rollup_20m(spark, tables, os.path.join(scratch, "r"))
    assert _bag(got) == _bag(stats.rollup_20m(rows))


def test_closed_buckets_are_appended_once_across_restarts(spark, scratch):
    """Each run lands another hour; the stored table only ever grows by closed buckets."""
    tables, store = f"{scratch}/tables", f"{scratch}/store"
    rows = [(at(s), 10, 5, 1, 2.0 + s % 3) for s in range(0, 4 * 3600, 40)]
    kept = []
    for hour in range(4):
        part = rows[hour * 90 : (hour + 1) * 90]
        stats_df(spark, part).coalesce(1).write.mode("append").parquet(f"{tables}/stats_40s.parquet")
        for _ in range(2):  # the second time, nothing is new
            jobs.stream_rollup_20m(spark, tables, store)
            stored = _bag(spark.read.parquet(f"{store}/tables/stats_20m").select(*schemas.STATS_COLUMNS))
            assert set(kept) <= set(stored) and len(set(stored)) == len(stored)
            kept = stored
    last = max(row[0] for row in kept)
    whole = _bag(stats.rollup_20m(stats_df(spark, rows)))
    assert kept == [row for row in whole if row[0] <= last] and len(kept) == 12


def _stored_40s(spark, root):
    return _bag(stored_stats(BatchStore(spark, f"{root}/tables")))


def test_statistics_after_service_restart_and_late_post(spark, scratch):
    """A bounded run, the service, then a post for a window long past: the same table as in one run."""
    tables, feed = _landing(spark, scratch)
    store = os.path.join(scratch, "store")
    jobs.ingest_wish_stream(spark, tables, store)
    more = [post(20, "I wish", created=2400), post(21, "I hope it is good", created=5)]
    feed_df(spark, more).coalesce(1).write.mode("append").parquet(f"{tables}/post_feed.parquet")
    query = jobs.start_wish_ingest(spark, tables, store, "1 second")
    query.processAllAvailable()
    query.stop()
    once = os.path.join(scratch, "once")
    jobs.ingest_wish_stream(spark, tables, once)
    assert _stored_40s(spark, store) == _stored_40s(spark, once)
    assert sum(row[1] for row in _stored_40s(spark, store)) == feed.count() + 2


def test_idle_intervals_have_a_neutral_row(spark, scratch):
    tables, _ = _landing(spark, scratch)
    store = os.path.join(scratch, "store")
    rows = jobs.live_gapless_stats(spark, tables, at(3000), store).orderBy("datetime").collect()
    steps = {(b.datetime - a.datetime).total_seconds() for a, b in zip(rows, rows[1:])}
    assert steps == {40} and tuple(rows[-1])[1:] == (0, 0, 0, 2.0) and len(rows) == 75
    assert sum(r.tweets_total for r in rows) == 10
    # A post for an idle interval changes its row; an earlier end takes no row back.
    feed_df(spark, [post(30, "I wish", created=2900)]).coalesce(1).write.mode("append").parquet(f"{tables}/post_feed.parquet")
    again = jobs.live_gapless_stats(spark, tables, None, store)
    assert again.count() == 74 and again.agg(F.sum("tweets_total")).first()[0] == 11
    assert len(_stored_40s(spark, store)) == 75


def test_the_service_writes_a_row_though_no_post_arrives(spark, scratch):
    query = jobs.start_heartbeat(spark, scratch, "1 second")
    deadline = time.time() + 60
    while not (rows := _stored_40s(spark, scratch)) and time.time() < deadline:
        time.sleep(1)
    query.stop()
    assert rows and {row[1:] for row in rows} == {(0, 0, 0, 2.0)}


def test_stream_daily_rollup_equals_batch_rollup(spark, scratch):
    day = 86400
    rows = stats_df(spark, [(at(s), 3, 2, 1, 2.0 + (s % 7) / 10) for s in range(-3 * day, 3 * day, 1200)])
    tables = write_tables(spark, os.path.join(scratch, "tables"), stats_20m=rows)
    got = jobs.stream_rollup_1d(spark, tables, os.path.join(scratch, "r"))
    assert _bag(got) == _bag(stats.rollup_1d(rows))


def test_log_lines_stream_to_text(spark, scratch):
    tables, feed = _landing(spark, scratch)
    out = os.path.join(scratch, "log")
    jobs.stream_log_lines(spark, tables, out, os.path.join(scratch, "ck"))
    text = "\n".join(r.value for r in spark.read.text(out).collect())
    expected = normalize.log_lines(normalize.wish_rows(feed)).collect()
    for r in expected:
        assert r.line in text
    assert "ID: %d\nUSER: Ann\nTWEET: I wish it was good\nRETWEETED: false" % (B + 1) in text


def test_rollup_counts_files_that_land_after_a_restart(spark, scratch):
    """The folder is given as a URI; the second file adds to an open bucket and to new ones."""
    tables, store = f"{scratch}/tables", f"{scratch}/store"
    rows = [(at(s), 10, 5, 1, 2.0 + s % 3) for s in range(0, 6000, 40)]
    for part in (rows[:70], rows[70:]):
        stats_df(spark, part).coalesce(1).write.mode("append").parquet(f"{tables}/stats_40s.parquet")
        got = jobs.stream_rollup_20m(spark, f"file://{tables}", store)
    want = stats.rollup_20m(stats_df(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
