"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import new_run_dir

#: Texts go to Python workers in batches of about this size, so memory does not follow the number of rows.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)


def evaluated_once(function: Callable) -> Callable:
    """The UDF, kept from being called a second time where a later filter uses its result.

    Spark moves such a filter before the call and repeats the call there, which
    takes twice the time and a second Python worker for every task.
    """
    return function.asNondeterministic()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes df once and returns the written table.

    Later steps read it instead of computing it again, also after an executor
    is lost.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
