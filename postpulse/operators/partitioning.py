"""Partitioning guards for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Round-robin `df` over all cores when its source scan is narrower than them.

    CPU-heavy per-row work (sentence scoring) after a scan of one unsplittable
    file, or after a shuffle of a small input that adaptive execution
    coalesces, would otherwise run in a single task. Large inputs already
    have more splits than cores and are left as they are, so no shuffle is
    added at scale.
    """
    src = source if source is not None else df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
