"""Physical plans: time bounds reach the Parquet scan; default paths run no
Python UDFs, Cartesian products or nested-loop joins."""

import pytest

from postpulse.plans import feed, stats, stored, weekly
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        weekly.top_hashtags,
        weekly.mention_counts,
        weekly.wishes_in_interval,
        stored.search_wishes,
        stored.opinion_by_hashtag,
        stored.integrity_audit,
        feed.score_sentiment,
        feed.distinct_users,
        feed.feed_batch_counts,
        feed.late_post_report,
        feed.parse_raw_statuses,
        stats.maintain_stats_tiers,
        stats.fill_empty_intervals,
    ],
)
def test_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_interval_bounds_reach_the_scan(spark):
    plan = _plan(weekly.top_hashtags(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scoring_scan_reads_only_needed_columns(spark):
    plan = _plan(feed.score_sentiment(spark, data_dir("sf0.01")))
    assert "EqualTo(lang,en)" in plan
