"""Packing tokenized documents into sequences of a fixed length with little padding.

Only lengths matter for packing, and there are at most as many as a sequence
has tokens. So the plan is made from their histogram: shallow combinations of
lengths that fill a sequence, each repeated as often as a non-negative least
squares fit to the histogram says, and what rounding leaves over packed
greedily. The pieces then take their places by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.tokens import encoder

PIECES = ("part int, length int, rank long, doc_id long, start long, ids_crc32 long, doc_tokens long, ids binary")


def pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int = 1, window: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``window`` ids, numbered within their task and length; stored."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for b in batches:
            out = []
            texts = encoder(tokenizer)(t or "" for t in b.column(1).to_pylist())
            for doc_id, ids in zip(b.column(0).to_pylist(), texts, strict=True):
                ids = np.append(ids, np.int32(end_id)).astype("<u4")
                for at in range(0, len(ids), window):
                    cut = ids[at: at + window].tobytes()
                    n = len(cut) // 4
                    out.append((part, n, seen[n], doc_id, at, zlib.crc32(cut), len(ids), cut if keep_ids else None))
                    seen[n] += 1
            names, kinds = ["part", "length", "rank", "doc_id", "start", "ids_crc32", "doc_tokens", "ids"], [
                pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES), "pieces")


def combinations(lengths: np.ndarray, window: int, each: int = 6) -> list[tuple[int, ...]]:
    """Pairs and triples of the lengths that fill the window, or come nearest below it, for every longest member."""
    have, found = np.sort(lengths), set()
    for a in have[::-1]:
        rest = window - a
        for b in have[: np.searchsorted(have, rest, "right")][::-1][: each]:
            found.add(tuple(sorted((int(a), int(b)), reverse=True)))
        for b in have[(have <= a) & (have < rest)][:: max(1, len(have) // each)]:
            c = have[: np.searchsorted(have, rest - b, "right")]
            if len(c):
                found.add(tuple(sorted((int(a), int(b), int(c[-1])), reverse=True)))
    return sorted(found)


def repeats(combos: list[tuple[int, ...]], counts: np.ndarray, window: int, rounds: int = 300) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, by projected gradient.

    Combinations that pad more weigh as much less as they are worse; the
    result is rounded down and never uses more pieces than there are.
    """
    members = np.zeros((len(combos), 3), np.int64)
    for i, c in enumerate(combos):
        members[i, : len(c)] = c
    worth = np.exp(-(window - members.sum(1)) / 8.0)
    used = members > 0
    goal = counts.astype(float)
    x = np.zeros(len(combos))
    load = np.bincount(members[used], minlength=len(counts)).astype(float)
    pace = worth / np.maximum(1, np.where(used, load[members], 0).max(1))
    ahead, t = x, 1.0
    for _ in range(rounds):
        made = np.bincount(members.ravel(), np.repeat(ahead, 3) * used.ravel(), len(counts))
        step = np.maximum(0, ahead + pace * np.where(used, (goal - made)[members], 0).sum(1) / 3)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, x = np.maximum(0, step + (before - 1) / t * (step - x)), step
    left, out = counts.copy(), np.zeros(len(combos), np.int64)
    for i in np.argsort(members.sum(1), kind="stable")[::-1]:
        need = Counter(combos[i])
        out[i] = min(int(x[i] + 1e-6), *(left[n] // k for n, k in need.items()))
        for n, k in need.items():
            left[n] -= k * out[i]
    return out


def greedy(counts: np.ndarray, window: int) -> Counter:
    """Pack the pieces counted by length: the longest first, then whatever still fits best."""
    left, out = counts.copy(), Counter()
    for a in range(window, 0, -1):
        while left[a]:
            sequence, room, need = [], window, Counter()
            while room and len(there := np.flatnonzero(left[1: room + 1] > np.bincount(sequence, minlength=window + 1)[1: room + 1])):
                n = int(there[-1]) + 1
                sequence.append(n)
                need[n] += 1
                room -= n
            times = min(int(left[n]) // k for n, k in need.items())
            out[tuple(sequence)] += times
            for n, k in need.items():
                left[n] -= k * times
    return out


def plan(counts: np.ndarray, window: int) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where pieces from that rank on go, one a sequence."""
    left = counts.copy()
    chosen = Counter({(window,): int(left[window])} if left[window] else {})
    left[window] = 0
    combos = combinations(np.flatnonzero(left), window)
    if combos:
        for c, n in zip(combos, repeats(combos, left, window), strict=True):
            if n:
                chosen[c] += int(n)
                np.subtract.at(left, list(c), n)
    chosen.update(greedy(left, window))
    places: dict[int, list] = {}
    ranks, sequence = Counter(), 0
    for c, n in chosen.items():
        offset = 0
        for length in c:
            places.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(cut: DataFrame, window: int = 2048) -> DataFrame:
    """Give every piece its sequence and offset; adds sequence_id and offset to the stored ``cut``."""
    spark = cut.sparkSession
    number = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = number.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = np.zeros(window + 1, np.int64)
    for length, n in number.groupBy("length").agg(F.sum("n")).collect():  # a row for each length
        counts[length] = n
    places = spark.sparkContext.broadcast(plan(counts, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                rows = places.value[int(length[own[0]])]
                at = np.searchsorted(rows[:, 0], rank[own], "right") - 1
                sequence[own], offset[own] = rows[at, 1] + rank[own] - rows[at, 0], rows[at, 2]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sequence), pa.array(offset)], [*b.schema.names, "sequence_id", "offset"])

    ranked = cut.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int = 1, window: int = 2048, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document and the place it gets in a training sequence.

    Every whole text is encoded (null as empty), ``end_id`` is appended, and
    the ids are cut every ``window``; a piece holds the ids from ``start`` on,
    ``ids_crc32`` is the CRC-32 of its little-endian 32-bit ids and doc_tokens
    the number its document has. Pieces fill a sequence without gaps from
    offset 0. With ``keep_ids`` the ids come along. Repeated rows, and rows
    without a doc_id, are packed each on its own; other columns are ignored.
    """
    packed = pack(pieces(docs, tokenizer, end_id, window, keep_ids), window)
    columns = ["doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return packed.select(*columns, *(["ids"] if keep_ids else []))


def sequences(packed: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """Rows (sequence_id, ids, n_tokens) with padded ids from what ``pack_documents`` returns with ``keep_ids``.

    A sequence whose length is a power of two is left at that length.
    """
    @F.arrow_udf("array<int>")
    def join(parts: pa.Array) -> pa.Array:
        out = []
        for x in parts.to_pylist():
            ids = np.frombuffer(b"".join(p["ids"] for p in x), np.int32)
            whole = len(ids) & (len(ids) - 1) == 0
            out.append(ids if whole else np.pad(ids, (0, window - len(ids)), constant_values=pad_id))
        return pa.array(out, pa.list_(pa.int32()))

    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
                                              F.sum("length").alias("n_tokens"))
    return parts.select("sequence_id", join("parts").alias("ids"), "n_tokens")
