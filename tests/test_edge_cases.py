"""Decisions on odd inputs, each on rows the test builds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postpulse.functions.time import utc_text
from postpulse import schemas
from postpulse.functions.sentiment import Lexicon
from postpulse.operators import analytics, audit, export, lookups, normalize, rankings, stats
from postpulse.sources import raw as rawsrc
from tests.rows import B, T0, at, feed_df, lexicon_df, post, stats_df, wish, wishes_df


def test_keywords_are_case_sensitive_substrings(spark):
    rows = [post(1, "spray"), post(2, "hopeless"), post(3, "Wish"), post(4, "HOPE"), post(5, None)]
    got = sorted(r.id - B for r in normalize.wish_rows(feed_df(spark, rows)).collect())
    assert got == [1, 2]


def test_language_is_exact(spark):
    rows = [post(1, "wish", "en"), post(2, "wish", "EN"), post(3, "wish", "en "), post(4, "wish", None)]
    assert [r.id - B for r in normalize.filter_language(feed_df(spark, rows)).collect()] == [1]


def test_interval_is_half_open(spark):
    w = wishes_df(spark, [wish(1, 7, "a", 0), wish(2, 7, "b", 60)])
    prof = spark.createDataFrame([(7, "u", "p")], schemas.PROFILES)
    got = lookups.wishes_in_interval(w, prof, start=at(0), end=at(60), now=at(100)).collect()
    assert [r.id - B for r in got] == [1]


def test_interval_defaults_are_independent(spark):
    w = wishes_df(spark, [wish(1, 7, "a", 0)])
    prof = spark.createDataFrame([(7, "u", "p")], schemas.PROFILES)
    # An old end without a start leaves nothing between now - 10 minutes and the end.
    assert lookups.wishes_in_interval(w, prof, end=at(-3600), now=at(0)).count() == 0
    with pytest.raises(ValueError):
        lookups.wishes_in_interval(w, prof, start=at(0), end=at(-3600))
    assert lookups.wishes_in_interval(w, prof, now=at(1)).count() == 1
    assert lookups.wishes_in_interval(w, prof, now=at(601)).count() == 0


def test_utc_text_on_the_day_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp())
        hours = spark.range(24).select(utc_text(F.timestamp_seconds(F.lit(first) + F.col("id") * 3600))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in hours] == [f"2024-03-10 {h:02d}:00:00" for h in range(24)]


def test_every_wish_a_day_old(spark):
    w = wishes_df(spark, [wish(1, 7, "a", -86400), wish(2, 7, "b", -86400)])
    prof = spark.createDataFrame([(7, "u", "p")], schemas.PROFILES)
    assert lookups.wishes_in_interval(w, prof, now=T0).count() == 0
    assert lookups.latest_wishes(w, prof, 1).count() == 1


def test_tag_case_folds_but_links_keep_case(spark):
    posts = feed_df(spark, [post(1, "I wish", hashtags=["Rain", "rain"]), post(2, "hope", hashtags=["café", "cafe"])])
    assert sorted(r.hashtag for r in normalize.distinct_hashtags(posts).collect()) == ["cafe", "café", "rain"]
    links = normalize.explode_hashtags(posts)
    assert sorted(r.hashtag for r in links.where(F.col("tweet_id") == B + 1).collect()) == ["Rain", "rain"]
    w = wishes_df(spark, [wish(1, 7, "I wish", 0), wish(2, 7, "hope", 0)])
    tags = spark.createDataFrame([("rain",), ("café",), ("cafe",)], schemas.HASHTAGS)
    counts = {r.hashtag: r["count"] for r in rankings.hashtag_counts(w, links, tags, at(-1), at(1)).collect()}
    assert counts == {"rain": 2, "café": 1, "cafe": 1}
    prof = spark.createDataFrame([(7, "u", "p")], schemas.PROFILES)
    assert lookups.hashtag_wishes(w, prof, links, "RAIN").count() == 1


def test_author_row_wins_over_mention(spark):
    posts = feed_df(
        spark,
        [
            post(1, "wish", created=0, user=(9, "Bob", "pic-b"), mentions=[(5, "Eve")]),
            post(2, "hope", created=10, user=(5, "Eve A.", "pic-e")),
        ],
    )
    users = {r.id: (r.username, r.profile_picture_url) for r in normalize.distinct_users(posts).collect()}
    assert users == {9: ("Bob", "pic-b"), 5: ("Eve A.", "pic-e")}


def test_mentioned_only_user_gets_empty_picture(spark):
    posts = feed_df(spark, [post(1, "wish", user=(9, "Bob", "pic-b"), mentions=[(5, "Eve"), (5, "Eve")])])
    users = {r.id: r.profile_picture_url for r in normalize.distinct_users(posts).collect()}
    assert users[5] == ""
    assert normalize.explode_mentions(posts).count() == 2


def test_links_never_come_from_text(spark):
    posts = feed_df(spark, [post(1, "I wish #x @y", mentions=[], hashtags=None), post(2, "hope", mentions=None, hashtags=[])])
    assert normalize.explode_hashtags(posts).count() == 0
    assert normalize.explode_mentions(posts).count() == 0


def _score(spark, texts):
    lex = Lexicon.from_table(lexicon_df(spark))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r.s for r in df.select(lex.score("text").alias("s")).orderBy("id").collect()]


def test_length_weighted_score(spark):
    ten = "bad xxxxxx"  # 10 characters, class 1
    thirty = "good " + "y" * 25  # 30 characters, class 3
    assert _score(spark, [ten + "\n" + thirty]) == [pytest.approx(2.5)]
    assert _score(spark, ["", "   ", None]) == [None, None, None]


def test_negation_and_clamping(spark):
    lex = Lexicon.from_table(lexicon_df(spark))
    df = spark.createDataFrame(
        [
            ("not good",),
            ("neither good nor happy",),
            ("great great great",),
            ("awful awful",),
            ("nice",),
            ("GOOD",),
            ("plain words",),
        ],
        "s string",
    )
    got = [r.c for r in df.select(lex.sentence_class("s").alias("c")).collect()]
    assert got == [1, 0, 4, 0, 3, 3, 2]


def test_sentences_split_on_punctuation_runs_and_line_breaks(spark):
    from postpulse.functions.sentiment import sentence_rows

    df = spark.createDataFrame(
        [(1, "Hi!! you. see https://a.example/x.y ok?\n\nend  "), (2, "  "), (3, None)], "id long, text string"
    )
    rows = sentence_rows(df).orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.sentence, r.n_chars) for r in rows] == [
        (1, 0, "Hi!!", 4),
        (1, 1, "you.", 4),
        (1, 2, "see https://a.example/x.y ok?", 29),
        (1, 3, "end", 3),
    ]


def test_batch_mean_fallbacks(spark):
    base = [post(1, "nothing here", lang="es")]
    empty = stats.batch_counts(feed_df(spark, base).withColumn("sentiment", F.lit(None).cast("double"))).first()
    assert (empty.tweets_total, empty.wishes_total, empty.sentiment_average) == (1, 0, 2.0)
    zeros = feed_df(spark, [post(2, "wish"), post(3, "hope")]).withColumn("sentiment", F.lit(0.0))
    assert stats.batch_counts(zeros).first().sentiment_average == 0.0
    assert stats.batch_counts(zeros, zero_is_neutral=True).first().sentiment_average == 2.0


# Made-up statistics: three 40-second rows and three 20-minute rows, at offsets
# in seconds from T0 = 2024-01-15 12:00:00 UTC.
S40 = [(-200, 10, 6, 1, 1.0), (-90, 20, 9, 3, 3.0), (-15, 30, 12, 0, 2.0)]
S20 = [(-7140, 1000, 400, 5, 1.5), (-5940, 2000, 700, 10, 2.5), (-4740, 4000, 900, 20, 3.5)]


def _tier(spark, rows):
    return stats_df(spark, [(at(s), a, b, c, d) for s, a, b, c, d in rows])


def test_rollup_20m_of_seeded_rows(spark):
    row = stats.rollup_20m(_tier(spark, S40)).collect()
    assert len(row) == 1
    r = row[0]
    assert r.datetime == dt.datetime(2024, 1, 15, 12, 1)
    assert (r.tweets_total, r.tweets_english, r.wishes_total) == (60, 27, 4)
    assert r.sentiment_average == pytest.approx(2.0)
    weighted = stats.rollup_20m(_tier(spark, S40), weighted=True).first()
    assert weighted.sentiment_average == pytest.approx(2.5)


def test_rollup_1d_of_seeded_rows(spark):
    r = stats.rollup_1d(_tier(spark, S20)).collect()
    assert len(r) == 1
    assert r[0].datetime == dt.datetime(2024, 1, 16, 0, 2)
    assert (r[0].tweets_total, r[0].tweets_english, r[0].wishes_total) == (7000, 2000, 35)
    assert r[0].sentiment_average == pytest.approx(2.5)


def test_rollup_bucket_edges(spark):
    day = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
    rows = stats_df(
        spark,
        [
            (day + dt.timedelta(minutes=21), 1, 1, 1, 2.0),
            (day + dt.timedelta(minutes=21, seconds=1), 1, 1, 1, 2.0),
        ],
    )
    labels = sorted(r.datetime for r in stats.rollup_20m(rows).collect())
    assert labels == [dt.datetime(2024, 1, 15, 0, 21), dt.datetime(2024, 1, 15, 0, 41)]


def test_rollup_null_measures(spark):
    rows = stats_df(spark, [(at(-100), None, None, None, None), (at(-90), 5, None, 1, None)])
    r = stats.rollup_20m(rows).first()
    assert (r.tweets_total, r.tweets_english, r.wishes_total, r.sentiment_average) == (5, None, 1, None)


def test_expiry_limit_survives(spark):
    rows = _tier(spark, [(-3600, 1, 1, 1, 2.0), (-3601, 1, 1, 1, 2.0), (60, 1, 1, 1, 2.0)])
    kept = sorted(r.datetime for r in stats.expire_stats_40s(rows, T0).collect())
    assert kept == [dt.datetime(2024, 1, 15, 11, 0), dt.datetime(2024, 1, 15, 12, 1)]


def test_bad_arguments(spark):
    w = wishes_df(spark, [wish(1, 7, "a", 0)])
    prof = spark.createDataFrame([(7, "u", "p")], schemas.PROFILES)
    with pytest.raises(ValueError):
        lookups.latest_wishes(w, prof, -1)
    with pytest.raises(ValueError):
        lookups.latest_wishes(w, prof, "5")
    with pytest.raises(TypeError):
        lookups.wish_by_id(w, prof, "12")
    with pytest.raises(ValueError):
        stats.stats_series({"40s": None}, "5m")
    links = spark.createDataFrame([(B + 1, "x")], schemas.HASHTAG_LINKS)
    assert lookups.hashtag_wishes(w, prof, links, "unknown").count() == 0
    assert lookups.wish_by_id(w, prof, 1234).count() == 0


def test_documents_use_strings_for_ids_and_keep_nulls(spark):
    w = wishes_df(spark, [(B + 1, 7, "&quot;a&quot; &amp;", None, None, B + 1, float("nan"))])
    prof = spark.createDataFrame([(7, "u", "")], schemas.PROFILES)
    doc = json.loads(export.wish_documents(w, prof).first().doc)
    assert doc["id"] == str(B + 1)
    assert doc["tweet_text"] == '"a" &amp;'
    assert doc["created_at"] is None and doc["is_retweet"] is None and doc["sentiment"] is None
    assert doc["author"] == {"id": "7", "username": "u", "profile_picture_url": ""}


def test_ties_at_the_limit_go_to_the_lower_key(spark):
    w = wishes_df(spark, [wish(1, 7, "a", 0), wish(2, 7, "b", 0)])
    links = spark.createDataFrame([(B + 1, "b"), (B + 2, "a")], schemas.HASHTAG_LINKS)
    tags = spark.createDataFrame([("a",), ("b",)], schemas.HASHTAGS)
    assert [r.hashtag for r in rankings.top_hashtags(w, links, tags, 1, at(-1), at(1)).collect()] == ["a"]


def test_labels(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.5, 2.0, 2.5, 3.0, float("nan"), None])], "id long, sentiment double")
    got = [r.label for r in analytics.sentiment_labels(df).orderBy("id").collect()]
    assert got == ["very negative", "negative", "neutral", "positive", "very positive", "neutral", "neutral"]


def test_chart_rounding_is_half_up_on_the_decimal_value(spark):
    rows = stats_df(spark, [(at(0), None, 1, 2, 1.45), (at(40), 3, None, None, 1.25)])
    got = {(r.datetime, r.series): r.value for r in stats.chart_series(rows).collect()}
    assert got[(dt.datetime(2024, 1, 15, 12, 0), "sentiment_average")] == 1.5
    assert got[(dt.datetime(2024, 1, 15, 12, 0, 40), "sentiment_average")] == 1.3
    assert len(got) == 5


def test_truncated_json_line_is_rejected(spark):
    # Made-up raw feed lines: a status with a numeric id, one with a string id
    # and escaped Unicode, a delete notice, a blank line, a truncated line and
    # one with an ISO time.
    ok = '{"id": 5, "created_at": "Thu Mar 07 14:03:11 +0000 2024", "text": "I wish", "lang": "en", "user": {"id": 1, "name": "A", "profile_image_url_https": "p"}, "entities": {"hashtags": [{"text": "Hope"}], "user_mentions": [{"id": "2", "name": "B"}]}}'
    escaped = '{"id": "6", "created_at": "Thu Mar 07 14:03:12 +0000 2024", "text": "caf\\u00e9", "user": {"id": "1"}, "retweeted_status": {"id": 5}}'
    lines = [
        (1, "f", ok),
        (2, "f", escaped),
        (3, "f", '{"delete": {"status": {"id": 1}}}'),
        (4, "f", "   "),
        (5, "f", ok[:60]),
        (6, "f", ok.replace("Thu Mar 07 14:03:11 +0000 2024", "2024-03-07T14:03:11Z")),
    ]
    raw = spark.createDataFrame(lines, schemas.RAW_STATUSES)
    posts, rejects = rawsrc.parse_raw_statuses(raw)
    got = {r.line_id: r for r in posts.collect()}
    assert sorted(got) == [1, 2]
    assert got[1].id == 5 and got[1].hashtags == ["Hope"] and got[1].mentions[0].id == 2
    assert got[1].created_at == dt.datetime(2024, 3, 7, 14, 3, 11)
    assert got[2].text == "café" and got[2].lang is None and got[2].retweeted_id == 5 and got[2].hashtags == []
    assert sorted(r.line_id for r in rejects.collect()) == [5, 6]


def test_audit_catches_planted_faults(spark):
    prof = spark.createDataFrame([(7, "u", "p"), (7, "U", "p"), (8, "x" * 141, "p")], schemas.PROFILES)
    w = wishes_df(spark, [wish(1, 7, "a", 0), wish(2, 9, "b", 0)])
    ml = spark.createDataFrame([(B + 1, 8), (B + 3, 7)], schemas.MENTION_LINKS)
    tags = spark.createDataFrame([("rain",), ("t" * 141,)], schemas.HASHTAGS)
    hl = spark.createDataFrame([(B + 1, "RAIN"), (B + 2, "snow")], schemas.HASHTAG_LINKS)
    got = {r.rule: r.n for r in audit.integrity_violations(prof, w, ml, tags, hl).collect()}
    assert got == {
        "pk_profiles": 1,
        "pk_wishes": 0,
        "pk_hashtags": 0,
        "fk_wishes_author": 1,
        "fk_mention_tweet": 1,
        "fk_hashtag_tweet": 0,
        "fk_mention_user": 0,
        "fk_hashtag_tag": 1,
        "nn_required": 0,
        "len_username": 1,
        "len_hashtag": 1,
        "len_link_hashtag": 0,
    }


def test_join_scorer_equals_inline_scorer(spark):
    from postpulse.functions.sentiment import score_column_or_join
    from tests.conftest import data_dir

    feed = spark.read.parquet(data_dir("sf0.01") + "/post_feed.parquet")
    words = spark.read.parquet(data_dir("sf0.01") + "/polarity_words.parquet")
    posts = normalize.wish_rows(feed).select("id", "text")
    inline = score_column_or_join(posts, words, "text")
    joined = score_column_or_join(posts, words, "text", max_inline=0)
    a = sorted((r.id, r.text, None if r.sentiment is None else round(r.sentiment, 9)) for r in inline.collect())
    b = sorted((r.id, r.text, None if r.sentiment is None else round(r.sentiment, 9)) for r in joined.collect())
    assert a == b


def test_search_filters_orders_and_pages(spark):
    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    from postpulse.plans import stored

    everything = stored.search_wishes(spark, tables).collect()
    author = everything[0].author
    got = stored.search_wishes(
        spark,
        tables,
        where=F.col("author") == author,
        order_by=[F.col("created_at").desc(), F.col("id").desc()],
        offset=1,
        limit=2,
    ).collect()
    mine = sorted((r for r in everything if r.author == author), key=lambda r: (r.created_at, r.id), reverse=True)
    assert [r.id for r in got] == [r.id for r in mine[1:3]]
    assert all(r.mentioned_user_ids == sorted(set(r.mentioned_user_ids)) for r in everything)
