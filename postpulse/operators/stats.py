"""Activity statistics: per-window counters, rollups across tiers, retention,
gap filling and chart reshaping.

Counters are one conditional aggregate over the posts (a single pass, with
partial aggregation before the shuffle on the window). Rollups are time
windows over stored rows; rows are labelled by their window's end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import STATS_WINDOW, STATS_WINDOW_OFFSET, in_interval, resolve_interval, to_datetime
from postpulse.schemas import STATS_COLUMNS

NEUTRAL = 2.0
MEASURES = ["tweets_total", "tweets_english", "wishes_total", "sentiment_average"]
DENSITIES = ("40s", "20m", "1d")

# Rollup buckets (end - length, end]: 20 minutes ending at minute 1, 21 or 41,
# and one day ending at 00:02 UTC.
ROLLUP_20M = ("20 minutes", "1 minute")
ROLLUP_1D = ("1 day", "2 minutes")
ONE_MICROSECOND = dt.timedelta(microseconds=1)


def partial_counters(posts: DataFrame, lang: str = tx.WISH_LANG, terms=tx.WISH_TERMS) -> list[Column]:
    """Mergeable counters of a set of posts carrying a `sentiment` column.

    Kept as sums so per-batch partials can be added up later.
    """
    english = F.coalesce(tx.language_is("lang", lang), F.lit(False))
    wish = tx.is_wish("lang", "text", lang, terms)
    scored = wish & F.col("sentiment").isNotNull()
    return [
        F.count(F.lit(1)).alias("tweets_total"),
        F.count_if(english).alias("tweets_english"),
        F.count_if(wish).alias("wishes_total"),
        F.sum(F.when(scored, F.col("sentiment"))).alias("sentiment_sum"),
        F.count_if(scored).alias("sentiment_n"),
    ]


def finish_counters(partials: DataFrame, keys: list[str], neutral_if_empty: bool = True) -> DataFrame:
    """Adds per-key partial counters and turns the sentiment sum into a mean."""
    mean = F.try_divide(F.col("s"), F.col("n").cast("double"))
    if neutral_if_empty:
        mean = F.when(F.col("n") > 0, mean).otherwise(F.lit(NEUTRAL))
    return (
        partials.groupBy(*keys)
        .agg(
            F.sum("tweets_total").alias("tweets_total"),
            F.sum("tweets_english").alias("tweets_english"),
            F.sum("wishes_total").alias("wishes_total"),
            F.sum("sentiment_sum").alias("s"),
            F.sum("sentiment_n").alias("n"),
        )
        .select(*keys, "tweets_total", "tweets_english", "wishes_total", mean.alias("sentiment_average"))
    )


def _mean_of_scores(zero_is_neutral: bool) -> Column:
    mean = F.try_divide(F.col("sentiment_sum"), F.col("sentiment_n").cast("double"))
    fallback = F.col("sentiment_n") == 0
    if zero_is_neutral:
        fallback = fallback | (mean == 0)
    return F.when(fallback, F.lit(NEUTRAL)).otherwise(mean)


def batch_counts(posts: DataFrame, zero_is_neutral: bool = False, lang=tx.WISH_LANG, terms=tx.WISH_TERMS) -> DataFrame:
    """One statistics row over all posts (every delivery counts).

    The mean falls back to 2.0 only when no wish has a score; with
    `zero_is_neutral=True` a mean of exactly 0 also becomes 2.0.
    """
    return posts.agg(*partial_counters(posts, lang, terms)).select(
        "tweets_total", "tweets_english", "wishes_total", _mean_of_scores(zero_is_neutral).alias("sentiment_average")
    )


def stats_40s(posts: DataFrame, lang=tx.WISH_LANG, terms=tx.WISH_TERMS) -> DataFrame:
    """Per 40-second event-time window (labelled by its end), the four measures."""
    w = F.window("created_at", STATS_WINDOW, STATS_WINDOW, STATS_WINDOW_OFFSET)
    return (
        posts.groupBy(w.end.alias("datetime"))
        .agg(*partial_counters(posts, lang, terms))
        .select("datetime", "tweets_total", "tweets_english", "wishes_total", _mean_of_scores(False).alias("sentiment_average"))
    )


def window_grid(spark: SparkSession, start, end) -> DataFrame:
    """The ends of all 40-second windows that end in (start, end], as `datetime`."""
    lo, hi = to_datetime(start), to_datetime(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    lo_us = int((lo - dt.datetime.fromtimestamp(0, dt.timezone.utc)) / ONE_MICROSECOND)
    hi_us = int((hi - dt.datetime.fromtimestamp(0, dt.timezone.utc)) / ONE_MICROSECOND)
    step = 40_000_000
    offset = 20_000_000
    # First window end strictly after lo: ends are offset + k * step.
    first = lo_us - ((lo_us - offset) % step) + step
    return spark.range(first, hi_us + 1, step).select(F.timestamp_micros("id").alias("datetime"))


def fill_empty_intervals(spark: SparkSession, stats: DataFrame, start, end) -> DataFrame:
    """Every 40-second window ending in (start, end], neutral where `stats` has no row.

    The window grid is generated with `spark.range` (distributed, one row
    per window) and left-joined to the computed rows.
    """
    return (
        window_grid(spark, start, end).join(stats, "datetime", "left")
        .select(
            "datetime",
            F.coalesce("tweets_total", F.lit(0).cast("bigint")).alias("tweets_total"),
            F.coalesce("tweets_english", F.lit(0).cast("bigint")).alias("tweets_english"),
            F.coalesce("wishes_total", F.lit(0).cast("bigint")).alias("wishes_total"),
            F.coalesce("sentiment_average", F.lit(NEUTRAL)).alias("sentiment_average"),
        )
    )


def _rollup(stats: DataFrame, length: str, start: str, weighted: bool = False, delay: str = "0 seconds") -> DataFrame:
    # Buckets are (end - length, end]: shift each label back by 1 us so a row
    # exactly at a bucket end falls in that bucket's half-open window.
    stats = stats.withColumn("_inside", F.col("datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    stats = stats.withWatermark("_inside", delay)
    w = F.window("_inside", length, length, start)
    if weighted:
        mean = F.try_divide(
            F.sum(F.col("sentiment_average") * F.col("wishes_total")),
            F.sum(F.when(F.col("sentiment_average").isNotNull(), F.col("wishes_total"))).cast("double"),
        )
    else:
        mean = F.avg("sentiment_average")
    return (
        stats.groupBy(w.alias("bucket"))
        .agg(
            F.sum("tweets_total").alias("tweets_total"),
            F.sum("tweets_english").alias("tweets_english"),
            F.sum("wishes_total").alias("wishes_total"),
            mean.alias("sentiment_average"),
        )
        .select(F.col("bucket.end").alias("datetime"), *MEASURES)
    )


def rollup_20m(stats_40s: DataFrame, weighted: bool = False, delay: str = "0 seconds") -> DataFrame:
    """20-minute rows labelled at :01, :21 and :41 from 40-second rows.

    Sums skip nulls; the mean is the plain mean of the rows' means unless
    `weighted` is set (then weighted by wishes). Empty buckets give no row.
    On a stream, a bucket waits for rows that come up to `delay` late.
    """
    return _rollup(stats_40s, *ROLLUP_20M, weighted=weighted, delay=delay)


def rollup_1d(stats_20m: DataFrame, weighted: bool = False, delay: str = "0 seconds") -> DataFrame:
    """Daily rows labelled 00:02 UTC from 20-minute rows."""
    return _rollup(stats_20m, *ROLLUP_1D, weighted=weighted, delay=delay)


def expire(stats: DataFrame, now, keep: dt.timedelta) -> DataFrame:
    """Rows with `datetime >= now - keep`; a row exactly at the limit survives."""
    limit = to_datetime(now) - keep
    return stats.where(F.col("datetime") >= F.lit(limit))


def expire_stats_40s(stats: DataFrame, now) -> DataFrame:
    """Retention of the 40-second tier: the last hour before `now`."""
    return expire(stats, now, dt.timedelta(hours=1))


def expire_stats_20m(stats: DataFrame, now) -> DataFrame:
    """Retention of the 20-minute tier: the last three days before `now`."""
    return expire(stats, now, dt.timedelta(days=3))


def check_density(density: str) -> str:
    if density not in DENSITIES:
        raise ValueError(f"density must be one of {DENSITIES}, got {density!r}")
    return density


def stats_series(tiers: dict[str, DataFrame], density="40s", start=None, end=None, now=None) -> DataFrame:
    """One tier's rows in [start, end), unaggregated, by time."""
    check_density(density)
    lo, hi = resolve_interval(start, end, now)
    return tiers[density].where(in_interval("datetime", lo, hi)).select(*STATS_COLUMNS).orderBy("datetime")


def chart_series(stats: DataFrame) -> DataFrame:
    """Long table (datetime, series, value) of the four measures.

    Sentiment is rounded to one decimal, halves away from zero on the decimal
    value (through a decimal cast, so 1.45 gives 1.5). Null measures give no row.
    """
    rounded = F.round(F.col("sentiment_average").cast("decimal(38,18)"), 1).cast("double")
    wide = stats.select(
        "datetime",
        F.col("tweets_total").cast("double").alias("tweets_total"),
        F.col("tweets_english").cast("double").alias("tweets_english"),
        F.col("wishes_total").cast("double").alias("wishes_total"),
        F.when(F.isnan("sentiment_average"), F.col("sentiment_average")).otherwise(rounded).alias("sentiment_average"),
    )
    return wide.unpivot("datetime", MEASURES, "series", "value").where(F.col("value").isNotNull())


def tiers_with_label(tiers: dict[str, DataFrame]) -> DataFrame:
    """All tiers in one frame with a `tier` column."""
    out = None
    for name in DENSITIES:
        part = tiers[name].select(F.lit(name).alias("tier"), *STATS_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def _after_latest(rolled: DataFrame, stored: DataFrame, now_t) -> DataFrame:
    """Rolled-up rows ending at or before `now` and after the newest stored label.

    The newest label is a scalar subquery, evaluated once before the scan.
    """
    latest = stored.select(F.max("datetime")).scalar()
    return rolled.where(
        (F.col("datetime") <= F.lit(now_t))
        & F.coalesce(F.col("datetime") > latest, F.lit(True))
    )


def maintain_tiers(tiers: dict[str, DataFrame], now) -> dict[str, DataFrame]:
    """Roll finer tiers into coarser ones up to `now`, then expire.

    New 20-minute rows: buckets of the 40-second tier ending at or before
    `now` and after the newest stored 20-minute label; likewise for days
    over stored plus new 20-minute rows. Rolling up happens before expiry.
    Returns the surviving rows of each tier (stored and new).
    """
    now_t = to_datetime(now)
    s40, s20, s1d = tiers["40s"], tiers["20m"], tiers["1d"]
    new20 = _after_latest(rollup_20m(s40), s20, now_t)
    all20 = s20.select(*STATS_COLUMNS).unionByName(new20)
    new1d = _after_latest(rollup_1d(all20), s1d, now_t)
    return {
        "40s": expire_stats_40s(s40.select(*STATS_COLUMNS), now_t),
        "20m": expire_stats_20m(all20, now_t),
        "1d": s1d.select(*STATS_COLUMNS).unionByName(new1d),
    }
