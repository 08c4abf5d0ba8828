"""Rankings from daily counts against those from all links."""

import datetime as dt
import os

import pytest

from postpulse.operators import dated as dated_ops
from postpulse.plans import dated, stored
from tests.conftest import data_dir

DAY = "2024-03-0"


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    dated.index_links(spark, data_dir("odd"), folder)
    return folder


@pytest.mark.parametrize(
    "start, end",
    [
        (f"{DAY}2T00:00:00", f"{DAY}5T00:00:00"),
        (f"{DAY}2T09:30:00", f"{DAY}5T17:00:01"),
        (f"{DAY}2T09:30:00", f"{DAY}3T00:00:00"),
        (f"{DAY}2T09:30:00", f"{DAY}2T21:00:00"),
        (f"{DAY}2T23:00:00", f"{DAY}3T01:00:00"),
        (f"{DAY}3T00:00:00", f"{DAY}3T00:00:00"),
        ("1970-01-01", "9999-01-01"),
    ],
)
def test_same_rankings_as_from_all_links(spark, index, start, end):
    tables = data_dir("odd")
    for by_day, plain in ((dated.top_hashtags_by_day, stored.top_hashtags), (dated.top_mentions_by_day, stored.top_mentions)):
        assert by_day(spark, tables, 50, start, end, index).collect() == plain(spark, tables, 50, start, end).collect()


def test_only_counts_of_whole_days_and_links_of_the_ends_are_read(spark, index):
    counts = dated_ops.counts_between(spark, os.path.join(index, "tags"), "string", f"{DAY}2T12:00:00", f"{DAY}6T00:00:00")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    whole, ends = (line.split("PartitionFilters: ")[1] for line in plan.splitlines() if "PartitionFilters" in line)
    assert f">= {DAY}3" in whole and f"< {DAY}6" in whole
    assert f"= {DAY}2" in ends and f"{DAY}3" not in ends.split("PushedFilters")[0]


def test_a_day_written_again_replaces_its_counts(spark, index):
    before = dated_ops.counts_between(spark, os.path.join(index, "tags"), "string", dt.date(1970, 1, 1), dt.date(9999, 1, 1))
    before = sorted(map(tuple, before.collect()))
    dated.index_links(spark, data_dir("odd"), index)
    again = dated_ops.counts_between(spark, os.path.join(index, "tags"), "string", dt.date(1970, 1, 1), dt.date(9999, 1, 1))
    assert sorted(map(tuple, again.collect())) == before
