"""Written tables: replay-safe batch partitions and versioned snapshots.

`BatchStore` keeps append-only tables as Parquet partitioned by the
micro-batch id that wrote them. Writing a batch overwrites only that batch's
partitions (dynamic partition overwrite), so replaying a batch after a
failure adds nothing. Readers see a stored base snapshot (read-only, any
folder) plus every appended batch.

`VersionedTable` keeps whole-table rewrites (compaction, retention) as
numbered versions; readers take the newest committed version, so they never
see a partial or doubled table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import schemas
from postpulse.functions.time import utc_date
from postpulse.tables import table_path

BATCH = "batch_id"
EVENT_DATE = "event_date"


class BatchStore:
    """Append-only tables under `root`, each partitioned by batch id.

    `base_dir` holds the stored snapshot the appends extend (the tables
    folder the job was started from); it is only read.
    """

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        return self._exists_path(self.path(name))

    def _date_folders(self, name: str, lo, hi) -> list[str] | None:
        """Existing `event_date=` folders of a table for dates in [lo, hi], or
        None when the range is open (then the whole table is listed)."""
        if lo is None or hi is None:
            return None
        folders = []
        day = lo
        while day <= hi:
            folder = os.path.join(self.path(name), f"{EVENT_DATE}={day.isoformat()}")
            if self._exists_path(folder):
                folders.append(folder)
            day += dt.timedelta(days=1)
        return folders

    def _exists_path(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def appended(self, name: str, before_batch: int | None = None, schema=None, dates=None) -> DataFrame:
        """Rows appended by this store's batches (optionally only earlier ones,
        and for tables written by event date, only dates in `dates` = (lo, hi)).

        A closed date range lists only those days' folders, so a long-running
        stream does not list every batch it ever wrote.
        """
        schema = schema or schemas.TABLES[name]
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        # Declared, not inferred: batches without rows leave no file to infer from.
        partitions = [T.StructField(BATCH, T.LongType()), T.StructField(EVENT_DATE, T.DateType())]
        declared = T.StructType([*schema.fields, *[p for p in partitions if p.name not in schema.fieldNames()]])
        reader = self.spark.read.schema(declared).option("basePath", self.path(name))
        folders = self._date_folders(name, *dates) if dates is not None else None
        if folders is not None:
            if not folders:
                return self.spark.createDataFrame([], schema)
            df = reader.parquet(*folders)
        else:
            df = reader.parquet(self.path(name))
            compacted = self._compacted(name)
            if compacted.current() is not None:
                later = df.where(F.col(BATCH) > F.lit(compacted.number()))
                df = later.unionByName(compacted.read(declared))
        if before_batch is not None:
            df = df.where(F.col(BATCH) < F.lit(before_batch))
        if dates is not None:
            lo, hi = dates
            if lo is not None:
                df = df.where(F.col(EVENT_DATE) >= F.lit(lo))
            if hi is not None:
                df = df.where(F.col(EVENT_DATE) <= F.lit(hi))
        return df.select(*[f.name for f in schema.fields])

    def _compacted(self, name: str) -> VersionedTable:
        """Rewritten batches; the version number is the last batch they hold."""
        return VersionedTable(self.spark, os.path.join(self.root, "compacted", name))

    def compact(self, name: str, through_batch: int, target_file_rows: int = 5_000_000) -> None:
        """Rewrites all batches up to `through_batch` as few large files.

        Readers then take these rows in place of the small files, which stay
        until an operator removes them. A stream may replay its last batch, so
        leave that one out while it runs.
        """
        compacted = self._compacted(name)
        if compacted.current() is not None and compacted.number() >= through_batch:
            return
        fields = schemas.TABLES[name].fields
        schema = T.StructType([*fields, T.StructField(BATCH, T.LongType())])
        rows = self.appended(name, through_batch + 1, schema)
        order = [c for c in ("created_at", "tweet_id", "id") if c in rows.columns][:1]
        compacted.publish(rows, target_file_rows, order, through_batch)

    def read(self, name: str, before_batch: int | None = None) -> DataFrame:
        """The base snapshot plus appended batches (optionally only earlier ones)."""
        added = self.appended(name, before_batch)
        if self.base_dir is None:
            return added
        base = self.spark.read.schema(schemas.TABLES[name]).parquet(table_path(self.base_dir, name))
        return base.unionByName(added)

    def write_once(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Writes one batch's rows unless that is done already. Files never change, so a stream can follow the table."""
        folder = os.path.join(self.path(name), f"{BATCH}={batch_id}")
        if not self._exists_path(os.path.join(folder, "_SUCCESS")):
            df.write.mode("overwrite").parquet(folder)

    def stream(self, name: str, schema: T.StructType) -> DataFrame:
        """Follows a table written by `write_once`."""
        path = os.path.join(self.path(name), f"{BATCH}=*")
        return self.spark.readStream.schema(schema).parquet(path)

    def write_batch(
        self, name: str, df: DataFrame, batch_id: int, by_event_date: bool = False, date_of: str = "created_at"
    ) -> None:
        """Writes one batch's rows; rewriting the same batch replaces them.

        With `by_event_date`, rows are also partitioned by the UTC date of
        `date_of`, so readers filtering on time skip whole days.
        """
        out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        parts = [BATCH]
        if by_event_date:
            out = out.withColumn(EVENT_DATE, utc_date(date_of))
            parts = [EVENT_DATE, BATCH]
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(name))
        )


class VersionedTable:
    """A table rewritten as whole numbered versions.

    A version becomes visible only once its write job has committed (Spark
    writes `_SUCCESS` last), and readers take the newest committed version,
    so they never see a partial or doubled table. Older versions stay until
    an operator removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(root) if st.isDirectory()]
        done = [
            n
            for n in names
            if n.startswith("v") and self._fs.exists(self._Path(os.path.join(self.root, n, "_SUCCESS")))
        ]
        return sorted(done, key=lambda n: int(n[1:]))

    def current(self) -> str | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def number(self) -> int:
        """The newest version's number, -1 before the first."""
        v = self.current()
        return -1 if v is None else int(v[1:])

    def read(self, schema=None) -> DataFrame | None:
        v = self.current()
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(os.path.join(self.root, v))

    def publish(
        self,
        df: DataFrame,
        max_file_rows: int | None = None,
        sort_within: list[str] | None = None,
        number: int | None = None,
    ) -> str:
        """Writes `df` as the next version (or a later `number`); it is visible once committed.

        With `max_file_rows`, small files are merged up to Spark's advisory
        partition size, so that no task takes more however large the table is.
        """
        nxt = "v%06d" % (self.number() + 1 if number is None else number)
        out = df.hint("rebalance") if max_file_rows else df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        out.write.mode("errorifexists").option("maxRecordsPerFile", max_file_rows or 0).parquet(os.path.join(self.root, nxt))
        return nxt
