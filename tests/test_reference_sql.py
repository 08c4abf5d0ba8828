"""Each job whose result SQL can state exactly is compared with that SQL,
run by DuckDB over the same tables."""

import pytest

from postpulse.plans import dated, feed, stats, stored, upkeep, weekly
from postpulse.streaming import jobs
from tests.compare import duck, duck_rows, same_bag, spark_rows
from tests.conftest import data_dir

CASES = {
    "top_hashtags_by_day": (dated.top_hashtags_by_day, stored.TOP_HASHTAGS_SQL),
    "top_mentions_by_day": (dated.top_mentions_by_day, stored.TOP_MENTIONS_SQL),
    "rescore_stored_wishes": (upkeep.rescore_stored_wishes, upkeep.RESCORE_STORED_WISHES_SQL),
    "search_related_wishes": (stored.search_related_wishes, stored.SEARCH_RELATED_WISHES_SQL),
    "refresh_profiles": (upkeep.refresh_profiles, upkeep.REFRESH_PROFILES_SQL),
    "apply_delete_notices": (upkeep.apply_delete_notices, upkeep.APPLY_DELETE_NOTICES_SQL),
    "opinion_by_term": (feed.opinion_by_term, feed.OPINION_BY_TERM_SQL),
    "ingest_quarantine": (jobs.ingest_quarantine, feed.RAW_LINE_REJECTS_SQL),
    "live_store_rankings": (jobs.live_store_rankings, jobs.LIVE_STORE_RANKINGS_SQL),
    "live_gapless_stats": (jobs.live_gapless_stats, jobs.LIVE_GAPLESS_STATS_SQL),
    "live_stats_tiers": (jobs.live_stats_tiers, jobs.LIVE_STATS_TIERS_SQL),
    "wishes_with_author": (stored.wishes_with_author, stored.WISHES_WITH_AUTHOR_SQL),
    "wishes_in_interval": (weekly.wishes_in_interval, stored.WISHES_IN_INTERVAL_SQL),
    "latest_wishes": (stored.latest_wishes, stored.LATEST_WISHES_SQL),
    "list_users": (stored.list_users, stored.LIST_USERS_SQL),
    "user_wishes": (stored.user_wishes, stored.USER_WISHES_SQL),
    "user_by_id": (stored.user_by_id, stored.USER_BY_ID_SQL),
    "user_mentioned_in": (stored.user_mentioned_in, stored.USER_MENTIONED_IN_SQL),
    "hashtag_wishes": (stored.hashtag_wishes, stored.HASHTAG_WISHES_SQL),
    "wish_by_id": (stored.wish_by_id, stored.WISH_BY_ID_SQL),
    "wish_mentions": (stored.wish_mentions, stored.WISH_MENTIONS_SQL),
    "wish_hashtags": (stored.wish_hashtags, stored.WISH_HASHTAGS_SQL),
    "search_wishes": (stored.search_wishes, stored.SEARCH_WISHES_SQL),
    "hashtag_counts": (weekly.hashtag_counts, stored.HASHTAG_COUNTS_SQL),
    "top_hashtags": (weekly.top_hashtags, stored.TOP_HASHTAGS_SQL),
    "mention_counts": (weekly.mention_counts, stored.MENTION_COUNTS_SQL),
    "top_mentions": (weekly.top_mentions, stored.TOP_MENTIONS_SQL),
    "sentiment_label": (stored.sentiment_label, stored.SENTIMENT_LABEL_SQL),
    "unescape_quotes": (stored.unescape_quotes, stored.UNESCAPE_QUOTES_SQL),
    "opinion_by_hashtag": (stored.opinion_by_hashtag, stored.OPINION_BY_HASHTAG_SQL),
    "sentiment_by_hour": (stored.sentiment_by_hour, stored.SENTIMENT_BY_HOUR_SQL),
    "daily_mean_sentiment": (stored.daily_mean_sentiment, stored.DAILY_MEAN_SENTIMENT_SQL),
    "hashtag_daily_trend": (stored.hashtag_daily_trend, stored.HASHTAG_DAILY_TREND_SQL),
    "rising_hashtags": (stored.rising_hashtags, stored.RISING_HASHTAGS_SQL),
    "top_retweeted_origins": (stored.top_retweeted_origins, stored.TOP_RETWEETED_ORIGINS_SQL),
    "author_activity": (stored.author_activity, stored.AUTHOR_ACTIVITY_SQL),
    "integrity_audit": (stored.integrity_audit, stored.INTEGRITY_AUDIT_SQL),
    "filter_language": (feed.filter_language, feed.FILTER_LANGUAGE_SQL),
    "filter_keywords": (feed.filter_keywords, feed.FILTER_KEYWORDS_SQL),
    "filter_interval": (weekly.filter_interval, feed.FILTER_INTERVAL_SQL),
    "retweet_origin": (feed.retweet_origin, feed.RETWEET_ORIGIN_SQL),
    "utc_seconds": (feed.utc_seconds, feed.UTC_SECONDS_SQL),
    "keyword_share_by_language": (feed.keyword_share_by_language, feed.KEYWORD_SHARE_BY_LANGUAGE_SQL),
    "project_authors": (feed.project_authors, feed.PROJECT_AUTHORS_SQL),
    "project_mentioned_users": (feed.project_mentioned_users, feed.PROJECT_MENTIONED_USERS_SQL),
    "user_candidates": (feed.user_candidates, feed.USER_CANDIDATES_SQL),
    "distinct_users": (feed.distinct_users, feed.DISTINCT_USERS_SQL),
    "new_users": (feed.new_users, feed.NEW_USERS_SQL),
    "distinct_hashtags": (feed.distinct_hashtags, feed.DISTINCT_HASHTAGS_SQL),
    "new_hashtags": (feed.new_hashtags, feed.NEW_HASHTAGS_SQL),
    "dedupe_redeliveries": (feed.dedupe_redeliveries, feed.DEDUPE_REDELIVERIES_SQL),
    "explode_mentions": (feed.explode_mentions, feed.EXPLODE_MENTIONS_SQL),
    "explode_hashtags": (feed.explode_hashtags, feed.EXPLODE_HASHTAGS_SQL),
    "normalize_hashtag": (feed.normalize_hashtag, feed.NORMALIZE_HASHTAG_SQL),
    "wish_log_lines": (jobs.wish_log_lines, feed.WISH_LOG_LINES_SQL),
    "late_post_report": (feed.late_post_report, feed.LATE_POST_REPORT_SQL),
    "split_sentences": (feed.split_sentences, feed.SPLIT_SENTENCES_SQL),
    "classify_sentences": (feed.classify_sentences, feed.CLASSIFY_SENTENCES_SQL),
    "score_sentiment": (feed.score_sentiment, feed.SCORE_SENTIMENT_SQL),
    "distinct_wishes": (feed.distinct_wishes, feed.DISTINCT_WISHES_SQL),
    "rollup_stats_20m": (stats.rollup_stats_20m, stats.ROLLUP_STATS_20M_SQL),
    "rollup_stats_1d": (stats.rollup_stats_1d, stats.ROLLUP_STATS_1D_SQL),
    "expire_stats_40s": (stats.expire_stats_40s, stats.EXPIRE_STATS_40S_SQL),
    "expire_stats_20m": (stats.expire_stats_20m, stats.EXPIRE_STATS_20M_SQL),
    "stats_series": (weekly.stats_series, stats.STATS_SERIES_SQL),
    "chart_series": (stats.chart_series, stats.CHART_SERIES_SQL),
    "project_wishes": (feed.project_wishes, feed.PROJECT_WISHES_SQL),
    "feed_batch_counts": (feed.feed_batch_counts, feed.FEED_BATCH_COUNTS_SQL),
    "feed_stats_40s": (stats.feed_stats_40s, stats.FEED_STATS_40S_SQL),
    "topic_tracking": (feed.topic_tracking, feed.TOPIC_TRACKING_SQL),
    "scorer_agreement": (feed.scorer_agreement, feed.SCORER_AGREEMENT_SQL),
    "incremental_dimensions": (feed.incremental_dimensions, feed.INCREMENTAL_DIMENSIONS_SQL),
    "fill_empty_intervals": (stats.fill_empty_intervals, stats.FILL_EMPTY_INTERVALS_SQL),
    "backfill_wish_tables": (jobs.backfill_wish_tables, jobs.BACKFILL_WISH_TABLES_SQL),
    "ingest_wish_stream": (jobs.ingest_wish_stream, jobs.INGEST_WISH_STREAM_SQL),
    "stats_40s_stream": (jobs.stats_40s_stream, jobs.STATS_40S_STREAM_SQL),
    "sliding_trend_hashtags": (jobs.sliding_trend_hashtags, jobs.SLIDING_TREND_HASHTAGS_SQL),
    "sliding_trend_mentions": (jobs.sliding_trend_mentions, jobs.SLIDING_TREND_MENTIONS_SQL),
    "stream_rollup_20m": (jobs.stream_rollup_20m, jobs.STREAM_ROLLUP_20M_SQL),
    "stream_rollup_1d": (jobs.stream_rollup_1d, jobs.STREAM_ROLLUP_1D_SQL),
    "maintain_stats_tiers": (stats.maintain_stats_tiers, stats.MAINTAIN_STATS_TIERS_SQL),
    "parse_raw_statuses": (feed.parse_raw_statuses, feed.PARSE_RAW_STATUSES_SQL),
    "ingest_raw_stream": (jobs.ingest_raw_stream, jobs.INGEST_RAW_STREAM_SQL),
    "approx_top_hashtags": (feed.approx_top_hashtags, feed.APPROX_TOP_HASHTAGS_SQL),
    "raw_line_rejects": (feed.raw_line_rejects, feed.RAW_LINE_REJECTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables), sql, df.columns)
    ok, why = same_bag(got, want)
    assert ok, f"{name} on {folder}: {why}"
    assert got, f"{name} on {folder} returned no rows"


@pytest.mark.parametrize("name", sorted(CASES))
def test_sql_does_not_depend_on_the_duckdb_time_zone(spark, name):
    """The statements name UTC explicitly, so a DST zone changes nothing."""
    job, sql = CASES[name]
    tables = data_dir("sf0.001")
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables, "America/New_York"), sql, df.columns)
    ok, why = same_bag(got, want)
    assert ok, f"{name}: {why}"


ZONE_SENSITIVE = [
    "utc_seconds",
    "sentiment_by_hour",
    "daily_mean_sentiment",
    "hashtag_daily_trend",
    "rising_hashtags",
    "rollup_stats_1d",
    "feed_stats_40s",
    "late_post_report",
    "topic_tracking",
    "wishes_in_interval",
    "maintain_stats_tiers",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_jobs_do_not_depend_on_the_session_time_zone(spark, name):
    """Hours, days and texts are UTC whatever the session's zone."""
    job, sql = CASES[name]
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = job(spark, tables)
        got = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duck_rows(duck(tables), sql, df.columns)
    ok, why = same_bag(got, want)
    assert ok, f"{name}: {why}"


def test_late_posts_over_many_arrival_ranges(spark):
    """Cut into ~13 arrival ranges, the report equals the single-order SQL."""
    from postpulse.operators.lateness import late_post_report

    tables = data_dir("sf0.01")
    df = late_post_report(spark.read.parquet(tables + "/post_feed.parquet"), rows_per_range=1000)
    got = spark_rows(df)
    want = duck_rows(duck(tables), feed.LATE_POST_REPORT_SQL, df.columns)
    ok, why = same_bag(got, want)
    assert ok and got, why
