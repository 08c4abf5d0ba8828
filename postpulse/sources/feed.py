"""Batch and streaming readers of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.tables import table_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the path's own file system, which need not be a local one."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one landed table, with its declared schema.

    A table stored as a folder of files streams file by file; a table stored
    as a single file streams from its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def read_batch(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A stored table read over JDBC, split into parallel range scans on a
    numeric key when one is given (each executor reads one id range)."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Appends rows to a JDBC table with batched inserts from every partition.

    JDBC appends are at-least-once: a retried task can insert its rows
    again, so batch-partitioned Parquet stores are the replay-safe sink.
    """
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=dict(properties or {}))
