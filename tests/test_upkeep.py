"""Jobs that run again and again over growing tables. All posts, users and
statistics here are made up for the tests."""

import datetime as dt
import json
import os

from postpulse import schemas
from postpulse.operators import upkeep
from postpulse.plans import feed, stats, stored
from postpulse.plans import upkeep as jobs_upkeep
from postpulse.sources import raw as rawsrc
from postpulse.streaming import jobs
from postpulse.tables import Tables
from tests.rows import B, at, feed_df, lexicon_df, post, stats_df, wish, wishes_df, write_tables


def store_tables(spark, folder, posts, wishes=()):
    return write_tables(
        spark,
        folder,
        post_feed=feed_df(spark, posts),
        wishes=wishes_df(spark, list(wishes)),
        profiles=spark.createDataFrame([(1, "Ann", "")], schemas.PROFILES),
        hashtags=spark.createDataFrame([("old",)], schemas.HASHTAGS),
        hashtag_links=spark.createDataFrame([(B + 90, "OLD")] if wishes else [], schemas.HASHTAG_LINKS),
        mention_links=spark.createDataFrame([], schemas.MENTION_LINKS),
        polarity_words=lexicon_df(spark),
    )


def land(spark, folder, table, df):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_newest_name_and_picture_are_taken_separately(spark):
    posts = [
        post(1, "a", user=(1, "Ann", "http://pic/1"), created=0),
        post(2, "b", user=(1, "Anna", ""), created=10),
        post(3, None, user=(1, None, None), created=20, lang=None),
        post(4, "c", user=(9, "New", "http://pic/9"), mentions=[(2, "Bob")]),
    ]
    profiles = spark.createDataFrame([(1, "ann", ""), (1, "zoe", "x"), (2, "bob", None)], schemas.PROFILES)
    once = upkeep.refresh_profiles(profiles, feed_df(spark, posts + posts))
    assert sorted(map(tuple, once.collect())) == [(1, "Anna", "http://pic/1"), (2, "bob", None)]
    again = upkeep.refresh_profiles(once, feed_df(spark, posts))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_withdrawn_posts_leave_the_tables(spark, scratch):
    notice = json.dumps({"delete": {"status": {"id": B + 1}}})
    text_id = json.dumps({"delete": {"status": {"id": str(B + 7)}}})
    lines = [notice, notice, text_id, notice[:-3], "", "[]", '{"delete": {"status": {"id": "x"}}}']
    tables = write_tables(
        spark,
        os.path.join(scratch, "in"),
        raw_statuses=spark.createDataFrame([(i, "f", p) for i, p in enumerate(lines)], schemas.RAW_STATUSES),
        wishes=wishes_df(spark, [wish(1, 1, "a wish", 0), wish(1, 1, "a wish", 0), wish(2, 1, "b wish", 0)]),
        mention_links=spark.createDataFrame([(B + 1, 5), (B + 2, 5)], schemas.MENTION_LINKS),
        hashtag_links=spark.createDataFrame([(B + 7, "t"), (B + 2, "t")], schemas.HASHTAG_LINKS),
    )
    out = os.path.join(scratch, "out")
    got = jobs_upkeep.apply_delete_notices(spark, tables, out)
    assert sorted(map(tuple, got.collect())) == [(B + 1, 2, 1, 0), (B + 7, 0, 0, 1)]
    rest = Tables(spark, out)
    assert [r.id for r in rest.wishes.collect()] == [B + 2]
    assert rest.mention_links.count() == rest.hashtag_links.count() == 1
    write_tables(spark, out, raw_statuses=Tables(spark, tables).raw_statuses)
    again = jobs_upkeep.apply_delete_notices(spark, out, os.path.join(scratch, "again"))
    assert sorted(map(tuple, again.collect())) == [(B + 1, 0, 0, 0), (B + 7, 0, 0, 0)]


def test_rankings_read_the_live_store(spark, scratch):
    posts = [
        post(1, "I wish", hashtags=["Rain", "rain"], mentions=[(7, "Gil")]),
        post(2, "I hope", hashtags=["old"], mentions=[(7, "Gil"), (8, "Hal")], created=5),
    ]
    tables = store_tables(spark, os.path.join(scratch, "in"), posts, [wish(90, 1, "a wish", -50)])
    root = os.path.join(scratch, "store")
    expected = [
        ("hashtag", 1, "old", None, 2),
        ("hashtag", 2, "rain", None, 2),
        ("user", 1, None, 7, 2),
        ("user", 2, None, 8, 1),
    ]
    assert sorted(map(tuple, jobs.live_store_rankings(spark, tables, root).collect())) == expected

    land(spark, tables, "post_feed", feed_df(spark, [post(3, "I pray", hashtags=["rain"], created=9)]))
    expected[0], expected[1] = ("hashtag", 1, "rain", None, 3), ("hashtag", 2, "old", None, 2)
    assert sorted(map(tuple, jobs.live_store_rankings(spark, tables, root).collect())) == expected

    store = jobs.live_store(spark, tables, root)
    for name in ("wishes", "hashtag_links", "mention_links", "hashtags", "profiles"):
        before = sorted(map(str, store.read(name).collect()))
        store.compact(name, 0)
        store.compact(name, 1)
        assert sorted(map(str, store.read(name).collect())) == before
    assert sorted(map(tuple, jobs.live_store_rankings(spark, tables, root).collect())) == expected
    top = stored.top_hashtags(spark, store, 1, start=at(-60), end=at(60))
    assert [tuple(r) for r in top.collect()] == [("rain", 3)]


def test_maintenance_takes_in_rows_that_land_later(spark, scratch):
    def rows(first, last):
        return stats_df(spark, [(at(s), 10, 5, 1, 2.0) for s in range(first, last, 40)])

    tables = write_tables(
        spark, os.path.join(scratch, "in"), stats_40s=rows(0, 3600), stats_20m=stats_df(spark, []), stats_1d=stats_df(spark, [])
    )
    out = os.path.join(scratch, "tiers")
    first = stats.maintain_stats_tiers(spark, tables, at(3600), out).collect()
    same = stats.maintain_stats_tiers(spark, tables, at(3600), out).collect()
    assert sorted(first) == sorted(same)
    land(spark, tables, "stats_40s", rows(3600, 7200))
    later = stats.maintain_stats_tiers(spark, tables, at(7200), out).collect()
    at_once = stats.maintain_stats_tiers(spark, tables, at(7200), os.path.join(scratch, "once")).collect()
    assert sorted(later) == sorted(at_once)
    assert sum(r.tier == "40s" for r in later) == 90
    assert sum(r.tier == "20m" for r in later) == 6


def test_tiers_of_the_live_feed_count_late_posts(spark, scratch):
    posts = [post(i, "I wish", created=60 * i) for i in range(60)]
    tables = store_tables(spark, os.path.join(scratch, "in"), posts[10:50])
    root, now = os.path.join(scratch, "store"), at(3600)
    jobs.live_stats_tiers(spark, tables, now, root).collect()
    land(spark, tables, "post_feed", feed_df(spark, posts[:10] + posts[50:]))
    twice = jobs.live_stats_tiers(spark, tables, now, root).collect()
    whole = store_tables(spark, os.path.join(scratch, "whole"), posts)
    assert sorted(twice) == sorted(jobs.live_stats_tiers(spark, whole, now).collect())
    # Twenty-minute buckets end at 12:01, 12:21 and 12:41; the next is still open at 13:00.
    assert [r.tweets_total for r in sorted(twice) if r.tier == "20m"] == [1, 20, 20]


def test_lines_are_parsed_once_and_odd_entities_are_no_fault(spark, scratch):
    status = {"id": B + 1, "created_at": "Thu Mar 07 14:03:11 +0000 2024", "user": {"id": "5"}, "text": "café"}
    good = [status | {"entities": e} for e in ([], None, "x", {"hashtags": [{"text": "a"}]})]
    good.append(status | {"retweeted_status": []})
    lines = [json.dumps(s) for s in good] + [json.dumps(status)[:-4]]
    raw = spark.createDataFrame([(i, "f", p) for i, p in enumerate(lines)], schemas.RAW_STATUSES)
    posts, _ = rawsrc.parse_raw_statuses(raw)
    assert [r.hashtags for r in posts.orderBy("line_id").collect()] == [[], [], [], ["a"], []]
    plan = posts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(id") == 1

    tables = write_tables(spark, os.path.join(scratch, "in"), raw_statuses=raw)
    assert feed.parse_raw_statuses(spark, tables, os.path.join(scratch, "raw")).count() == 5
    kept = spark.read.parquet(os.path.join(scratch, "raw", "quarantine")).collect()
    assert [(r.line_id, r.landed_file, r.payload) for r in kept] == [(5, "f", lines[5])]


def test_text_after_a_status_and_empty_delete_notices(spark, scratch):
    """Also through the streamed ingest, which is stopped and started again."""
    status = json.dumps({"id": B + 1, "created_at": "Thu Mar 07 14:03:11 +0000 2024", "user": {"id": 5}, "text": "I wish", "lang": "en"})
    more = json.dumps(json.loads(status) | {"id": B + 2})
    skipped = ['{"delete": null}', '{"delete": {}}', " "]
    rejected = [status + " x", status + status, status + "," + more, status + "]", "['delete']", status.replace('"', "'"), '{"delete": null} x']
    lines = [status, more, *skipped, *rejected]
    tables = store_tables(spark, os.path.join(scratch, "in"), [])
    store = os.path.join(scratch, "store")
    for part in (lines[:7], lines[7:]):
        rows = [(lines.index(line), "f", line) for line in part]
        land(spark, tables, "raw_statuses", spark.createDataFrame(rows, schemas.RAW_STATUSES))
        wishes = jobs.ingest_raw_stream(spark, tables, store)
    assert sorted(r.id for r in wishes.collect()) == [B + 1, B + 2]
    assert sorted(r.line_id for r in jobs.quarantined_lines(spark, store).collect()) == list(range(5, 12))


def test_ingest_with_a_lexicon_too_large_to_inline(spark, scratch):
    tables = store_tables(spark, os.path.join(scratch, "in"), [post(1, "I wish for good rain")])
    more = spark.createDataFrame([(f"word{i}", 1, False) for i in range(20_001)], schemas.POLARITY_WORDS)
    land(spark, tables, "polarity_words", more)
    assert [r.sentiment for r in jobs.ingest_wish_stream(spark, tables).collect()] == [3.0]


def test_the_default_interval_is_the_last_ten_minutes(spark, scratch):
    now = dt.datetime.now(dt.timezone.utc)
    recent = [(B + 1, 1, "a wish", now - dt.timedelta(minutes=5), False, B + 1, 2.0)]
    tables = store_tables(spark, os.path.join(scratch, "in"), [], recent + [wish(2, 1, "old wish", 0)])
    assert [r.id for r in stored.wishes_in_interval(spark, tables).collect()] == [B + 1]
