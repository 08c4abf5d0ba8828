"""Rows that arrived after their statistics window closed under a watermark.

The watermark at a row's arrival is the greatest `created_at` among rows
received strictly earlier, minus a delay. That is a running maximum in
arrival order, which is computed without a global single-task sort:

1. arrival times are cut into ranges of roughly equal row counts (bounds
   from `approxQuantile`, a bounded list);
2. each range's maximum `created_at` is aggregated (one row per range) and
   a prefix maximum over earlier ranges is taken on that small table;
3. within a range, a window ordered by arrival time gives the maximum over
   strictly earlier rows of the same range.

Rows with equal arrival times always land in one range and never see each
other, matching "received strictly before".
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.time import stats_window_end

WATERMARK_DELAY_SECONDS = 120
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096


def _range_bounds(feed: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> list[int]:
    n = feed.count()
    ranges = max(1, min(MAX_RANGES, math.ceil(n / rows_per_range)))
    if ranges == 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    micros = feed.select(F.unix_micros("received_at").cast("double").alias("r"))
    qs = micros.approxQuantile("r", probs, 0.5 / ranges)
    return sorted({int(q) for q in qs if q is not None})


def late_post_report(
    feed: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """(id, created_at, received_at, window_end, lateness_seconds) per late row."""
    rows = feed.select("id", "created_at", "received_at", F.unix_micros("received_at").alias("_r"))
    bounds = _range_bounds(feed, rows_per_range)
    if bounds:
        lit_bounds = F.array(*[F.lit(b) for b in bounds])
        rng = F.size(F.filter(lit_bounds, lambda b: b <= F.col("_r")))
    else:
        rng = F.lit(0)
    rows = rows.withColumn("_range", rng)

    within = Window.partitionBy("_range").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_within", F.max("created_at").over(within))
    if bounds:
        per_range = rows.groupBy("_range").agg(F.max("created_at").alias("_m"))
        prefix = per_range.select(
            "_range",
            F.max("_m").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        )
        # One row per range: a bounded table of at most MAX_RANGES rows.
        seen = seen.join(F.broadcast(prefix), "_range")
    else:
        # A single range has no earlier range to inherit from.
        seen = seen.withColumn("_before", F.lit(None).cast("timestamp"))
    greatest_before = F.greatest(F.col("_within"), F.col("_before"))
    gap_us = F.unix_micros(greatest_before) - F.unix_micros("created_at")
    return (
        seen.where(gap_us > F.lit(delay_seconds * 1_000_000))
        .select(
            "id",
            "created_at",
            "received_at",
            stats_window_end("created_at").alias("window_end"),
            (F.floor(gap_us / F.lit(1_000_000)) - delay_seconds).cast("bigint").alias("lateness_seconds"),
        )
    )
