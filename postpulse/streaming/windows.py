"""Event-time windows of a stream, stored once each when they can no longer change.

Spark's watermark decides when a window is closed and its state store holds the
windows that are still open. Closed ones are appended under the number of the
micro-batch that closed them, so a replayed batch writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.time import from_micros
from postpulse.sources.store import BatchStore


class ClosedWindows:
    """The table `name` of a store: the closed windows of a stream."""

    def __init__(self, store: BatchStore, name: str, schema: T.StructType, end_col: str):
        self.store, self.name, self.schema, self.end_col = store, name, schema, end_col

    def append(
        self,
        windows: DataFrame,
        checkpoint: str,
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        every: str | None = None,
    ) -> StreamingQuery:
        """Stores the windows of a streaming aggregate as Spark closes them.

        All rows of a window are closed together, so `finish` may rank them.
        Without `every`, takes what has landed and returns when that is done.
        """
        write = lambda closed, batch_id: self.store.write_batch(self.name, finish(closed), batch_id)
        writer = windows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
        if every is not None:
            return writer.trigger(processingTime=every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def read(self) -> DataFrame:
        return self.store.appended(self.name, None, self.schema)

    def with_open(self, recent: Callable[[object], DataFrame]) -> DataFrame:
        """Closed windows as stored, and those still open as they stand now.

        `recent` computes windows from the landed rows. It gets the end of the last
        closed window (None if there is none) and may leave out what lies before.
        """
        closed = self.read()
        upto = from_micros(closed.select(F.max(F.unix_micros(self.end_col))).first()[0])
        still_open = recent(upto)
        if upto is not None:
            still_open = still_open.where(F.col(self.end_col) > F.lit(upto))
        return closed.unionByName(still_open.select(*closed.columns))
