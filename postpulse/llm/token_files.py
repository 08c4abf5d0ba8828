"""Files of token ids for training, with compressed document boundaries.

A file holds the ids of its documents one after another, then the ascending
doc_ids and the document boundaries in Elias-Fano form, then a footer. A reader
maps the ids and looks up a boundary when it needs one. Files are in ascending
doc_id order, within and among each other; a manifest table lists them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.elias_fano import EliasFano, encode
from postpulse.llm.encoder import Encoder, encoder_for
from postpulse.llm.scratch import stored
from postpulse.session import new_run_dir

MAGIC = b"TOKENS01"
#: Width of an id, bytes of the doc_id and boundary sections, rows without doc_id, smallest doc_id.
_FOOTER = struct.Struct("<QQQQq8s")


class TokenFile:
    """One file: document i is `ids(i)`, without reading the others."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        self.width, doc_bytes, edge_bytes, self.nulls, self.base, magic = _FOOTER.unpack(
            self.file.read_at(_FOOTER.size, size - _FOOTER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        edges_at = size - _FOOTER.size - edge_bytes
        self.edges = EliasFano(self.file.read_at(edge_bytes, edges_at))
        self.documents = EliasFano(self.file.read_at(doc_bytes, edges_at - doc_bytes))

    def __len__(self) -> int:
        return len(self.edges)

    def start(self, i: int) -> int:
        """Ids of this file before document i."""
        return self.edges[i - 1] if i else 0

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else self.base + self.documents[i - self.nulls]

    def ids(self, first: int, after: int | None = None) -> np.ndarray:
        """The ids of document `first`, or of all from it to before `after`."""
        start, end = self.start(first), self.start(first + 1 if after is None else after)
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def _write(path: str, rows: Iterator[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Writes a file as its rows come; returns how many documents and ids it has."""
    docs, ends, nulls, total = [], [], 0, 0
    system, place = fs.FileSystem.from_uri(path)
    with system.open_output_stream(place) as out:
        for doc_id, ids in rows:
            out.write(ids.astype(f"<u{width}").tobytes())
            total += len(ids)
            ends.append(total)
            if doc_id is None:
                nulls += 1
            else:
                docs.append(doc_id)
        base = docs[0] if docs else 0
        documents = encode(np.array(docs, dtype=np.int64) - base)
        edges = encode(np.array(ends, dtype=np.int64))
        out.write(documents + edges + _FOOTER.pack(width, len(documents), len(edges), nulls, base, MAGIC))
    return len(ends), total


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str | None = None) -> DataFrame:
    """Encodes every whole text, adds `end_id` to each, and writes them in doc_id order.

    Returns the manifest: part (ascending), path, n_docs, n_tokens, start (ids
    in all files before it). Each attempt of a task writes a file of its own
    and only those of finished tasks are listed, so lost executors do no harm.

    A null or empty text has the end id alone. Rows without doc_id come first;
    rows with the same doc_id are all written, ordered by text. An empty table
    gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = path or new_run_dir(spark, "tokens")
    text = spark.sparkContext.broadcast(tokenizer_json)
    width = 2 if max(Encoder(tokenizer_json).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(text.value, names_are_tokens=True), np.array([end_id], dtype="<u4")
        first = next(batches, None)
        if first is None:
            return

        def rows():
            for batch in chain([first], batches):
                for doc_id, value in zip(batch.column(0), batch.column(1)):
                    yield doc_id.as_py(), np.concatenate([encoder.encode(value.as_py()), end])

        part = TaskContext.get().partitionId()
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        file = f"{folder}/{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        n_docs, n_tokens = _write(file, rows(), width)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": file, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("h", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h", "text").drop("h")
    manifest = stored(ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint"), "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document in the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32.

    ids_crc32 is the CRC-32 of the ids as little-endian 32-bit numbers. A task
    reads one file at a time, a few documents at once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.edges.all()
                starts = np.r_[0, ends[:-1]]
                doc_ids = [None] * file.nulls + (file.documents.all() + file.base).tolist()
                for at in range(0, len(file), 1000):
                    to = min(at + 1000, len(file))
                    ids = file.ids(at, to).astype("<u4")
                    cuts = ends[at:to] - starts[at]
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts[at:to] - starts[at], cuts)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[at:to], pa.int64()),
                            pa.array(starts[at:to] + row["start"], pa.int64()),
                            pa.array(ends[at:to] - starts[at:to], pa.int64()),
                            pa.array(crc, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
