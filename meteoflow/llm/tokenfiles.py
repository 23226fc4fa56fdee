"""Token ids as Arrow files of equal-length sequences with masks, readable in place at any sequence.

The ids of all documents, in ascending doc_id order, form one stream. Every
file holds a stretch of it in record batches of a fixed number of sequences,
so sequence ``i`` is found without reading what is before it. A second Arrow
file beside it says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.tokens import encoder

#: Sequences in a record batch.
BATCH = 128
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path on it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class Writer:
    """Writes a stream of ids as full sequences; the last one is padded and masked."""

    def __init__(self, path: str, length: int, kind: str):
        store, name = place(path)
        self.length, self.kind, self.rest = length, np.dtype(kind), np.zeros(0, kind)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def _put(self, ids: np.ndarray, n: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n)
        self.file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                                               pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(self.kind)])
        step = self.length * BATCH
        while len(self.rest) >= step:
            self._put(self.rest[:step], step)
            self.rest = self.rest[step:]

    def close(self) -> None:
        if n := len(self.rest):
            self._put(np.pad(self.rest, (0, -n % self.length)), n)
        self.file.close()
        self.sink.close()


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence; a local file is mapped, and the ids aren't copied."""
    store, name = place(path)
    file = pa.ipc.open_file(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))
    row = file.get_batch(number // BATCH)
    ids, mask = (row.column(c)[number % BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def write(docs: DataFrame, folder: str, tokenizer: Broadcast, end_id: int = 1, length: int = 2048, kind: str = "uint16") -> DataFrame:
    """Write all documents to ``folder`` and return its stored list of files (part, ids, documents, n_tokens).

    ``folder`` must be one that every executor and pyarrow reach; without a
    scheme it is on Spark's default file system. A null text
    is empty, and each document ends with ``end_id``. Rows without a doc_id
    come first, rows that share one follow each other. A task that runs again
    writes files of new names, and only those of finished tasks are listed.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        out, begins, total = None, [], 0
        for b in batches:
            if not b.num_rows:
                continue
            out = out or Writer(f"{name}.ids.arrow", length, kind)
            for doc_id, ids in zip(b.column(0).to_pylist(), encoder(tokenizer)(t or "" for t in b.column(1).to_pylist()), strict=True):
                if len(ids) and ids.max() > np.iinfo(kind).max:
                    raise ValueError(f"{kind} is too small for these ids")
                begins.append((doc_id, total, len(ids) + 1))
                total += len(ids) + 1
                out.write(np.append(ids, np.int32(end_id)))
        if out:
            out.close()
            store, path = place(f"{name}.documents.arrow")
            with store.open_output_stream(path) as sink, pa.ipc.new_file(sink, DOCUMENTS) as file:
                for i in range(0, len(begins), 1 << 16):
                    columns = zip(*begins[i: i + (1 << 16)], strict=True)
                    file.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=DOCUMENTS))
            yield pa.RecordBatch.from_pylist([{"part": part, "ids": f"{name}.ids.arrow", "documents": f"{name}.documents.arrow", "n_tokens": total}])

    context = docs.sparkSession.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(folder)
    folder = target.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(target).toString()
    store, path = place(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return kept(rows.mapInArrow(run, "part long, ids string, documents string, n_tokens long"), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document from the files: doc_id, start (ids before it in the stream), n_tokens, ids_crc32."""
    begin, rows = 0, []
    for f in files.orderBy("part").collect():  # a row for each file
        rows.append((f.ids, f.documents, begin))
        begin += f.n_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for f in b.to_pylist():
                (store, ids), (_, documents) = place(f["ids"]), place(f["documents"])
                with store.open_input_file(ids) as a, store.open_input_file(documents) as d:
                    stream, begins = pa.ipc.open_file(a), pa.ipc.open_file(d)
                    number, at, held = 0, 0, np.zeros(0, np.uint32)
                    for i in range(begins.num_record_batches):
                        docs = begins.get_batch(i)
                        sums = []
                        for n in docs.column("n_tokens").to_pylist():
                            crc = 0
                            while n:
                                if at == len(held):
                                    held, at = stream.get_batch(number).column("ids").flatten().to_numpy().astype("<u4"), 0
                                    number += 1
                                take = min(n, len(held) - at)
                                crc = zlib.crc32(held[at: at + take], crc)
                                n, at = n - take, at + take
                            sums.append(crc)
                        start = pa.array(docs.column("start").to_numpy() + f["begin"])
                        yield pa.RecordBatch.from_arrays([docs.column("doc_id"), start, docs.column("n_tokens"), pa.array(sums, pa.int64())],
                                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = files.sparkSession
    listed = spark.createDataFrame(rows, "ids string, documents string, begin long").repartition(max(1, len(rows)))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
