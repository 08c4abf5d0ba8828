"""Access to a folder of stored tables, one Parquet file or directory per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


class Tables:
    """Lazy holder of the stored tables under one folder.

    Every table is read with its declared schema; nothing is read until a
    query runs, so column pruning and filters reach the Parquet scan. In place
    of a folder, a live store (`BatchStore`) gives its stored and added rows.
    """

    def __init__(self, spark: SparkSession, tables_dir):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        if hasattr(self.tables_dir, "read"):
            return self.tables_dir.read(name)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            table_path(self.tables_dir, name)
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
