"""Removal of passages that repeat across documents, found with an FM-index per shard.

Every window of consecutive words has an anchor, the smallest hash among its
half-length runs of words, and equal windows have equal anchors. Only windows
whose anchor is found in several documents can repeat, and they meet in the
shard that their anchor names. There an FM-index over a wavelet matrix holds
the windows, each as its two halves, and backward search tells whether a
streamed window occurs, and in which document first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.hashing import BASE, INVERSE, mixed, powers, word_hashes

SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))
#: Windows from which on those of one anchor are dealt out one by one; parts that equal windows are then
#: dealt to; windows in one index, about.
OFTEN, PARTS, INDEX = 15_000, 32, 400_000


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words."""
    up, down = powers(BASE, len(words)), powers(INVERSE, len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up, dtype=np.uint64)])
    return mixed((sums[n:] - sums[:-n]) * down[: len(words) - n + 1])


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` neighbouring values."""
    step = 1
    while 2 * step <= n:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[: len(values) - (n - step)], values[n - step:]) if n > step else values


def halves(text: bytes, window: int) -> np.ndarray:
    """Hashes of all runs of half a window of the text's words; empty if it has no whole window."""
    words = word_hashes(text.translate(SPACES))[0]
    return run_hashes(words, window // 2) if len(words) >= window else words[:0]


class Index:
    """FM-index of windows, each the two symbols of its halves and an end mark."""

    def __init__(self, windows: np.ndarray, docs: np.ndarray):
        self.symbols, text = np.unique(windows, return_inverse=True)
        text = np.concatenate([text.reshape(-1, 2) + 1, np.zeros((len(windows), 1), np.int64)], axis=1).ravel()
        owner = np.repeat(docs, 3)
        order = np.lexsort((owner, np.roll(text, -1), text))  # equal windows by document, the smallest first
        self.owner = owner[order]
        self.before = np.searchsorted(text[order], np.arange(len(self.symbols) + 2))
        last, self.levels = np.roll(text, 1)[order], []
        for bit in range(len(self.symbols).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-len(ones) % 64 + 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol stands before each end in the transformed text."""
        places = [np.zeros(len(symbol), np.int64), *ends]
        for bit, packed, counts, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            for i, p in enumerate(places):
                ones = counts[p >> 6] + np.bitwise_count(packed[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                places[i] = np.where(one, zeros + ones, p - ones)
        return [p - places[0] for p in places[1:]]

    def first_documents(self, windows: np.ndarray) -> np.ndarray:
        """Smallest document that holds each window; the largest number where none does."""
        at = np.minimum(np.searchsorted(self.symbols, windows), len(self.symbols) - 1)
        known = np.flatnonzero((self.symbols[at] == windows).all(axis=1))
        first, second = at[known, 0] + 1, at[known, 1] + 1
        low, high = self.rank(first, self.before[second], self.before[second + 1])
        out, found = np.full(len(windows), np.iinfo(np.int64).max), high > low
        out[known[found]] = self.owner[(self.before[first] + low)[found]]
        return out


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """Stored runs of windows with one anchor: (doc_id, copy, anchor, start, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, rows = [], [np.zeros((4, 0), np.int64)]
            for doc_id, text, copy in zip(*(c.to_pylist() for c in b.columns), strict=True):
                half = halves(text or b"", window)
                if doc_id is None or not len(half):
                    continue
                low = lowest(half, window - window // 2 + 1)
                starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
                rows.append(np.stack([low[starts].view(np.int64), starts, np.diff(starts, append=len(low)), np.full(len(starts), copy)]))
                ids.append(np.full(len(starts), doc_id))
            found = np.concatenate(rows, axis=1)
            ids = np.concatenate(ids) if ids else found[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(found[3]), pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2].astype(np.int32))],
                ["doc_id", "copy", "anchor", "start", "n"])

    return kept(docs.mapInArrow(run, "doc_id long, copy long, anchor long, start int, n int"), "anchors")


def shared_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows that may repeat, by shard: (shard, doc_id, copy, start, pairs, role); role 0 is both indexed and streamed."""
    runs = anchors(docs, window)
    often = runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("n").alias("windows"))
    often = often.where("low < high").select("anchor", (F.col("windows") > OFTEN).alias("often"))
    lists = runs.join(often, "anchor").groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("anchor", "start", "n", "often")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc_id, copy, text, own in zip(*(c.to_pylist() for c in b.columns), strict=True):
                half = (halves(text, window) >> np.uint64(32)).astype(np.uint32)
                for r in own:
                    at = np.arange(r["start"], r["start"] + r["n"])
                    pairs = np.stack([half[at], half[at + window - window // 2]], axis=1)
                    if r["often"]:
                        keys = mixed(pairs.astype(np.uint64) @ np.array([BASE, INVERSE], np.uint64)).view(np.int64)
                        out += [(k, doc_id, copy, s, p.tobytes(), 2) for k, s, p in zip(keys.tolist(), at.tolist(), pairs, strict=True)]
                    else:
                        out.append((r["anchor"], doc_id, copy, r["start"], pairs.tobytes(), 0))
            columns = zip(*out, strict=True) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["shard", "doc_id", "copy", "start", "pairs", "role"])

    rows = kept(docs.join(lists, ["doc_id", "copy"]).select("doc_id", "copy", "text", "runs").mapInArrow(
        run, "shard long, doc_id long, copy long, start int, pairs binary, role int"), "windows")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(PARTS)).cast("int")
    firsts = rows.where("role = 2").groupBy("shard", "pairs").agg(F.min("doc_id").alias("doc_id")).select(
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), "shard", "doc_id", F.lit(0).cast("long").alias("copy"),
        F.lit(0).alias("start"), "pairs", F.lit(1).alias("role"))
    streamed = rows.select(F.when(F.col("role") == 2, part).otherwise(0).alias("part"), *rows.columns)
    return streamed.unionByName(firsts).withColumn("shard", F.xxhash64("shard", "part")).drop("part")


def repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """Stretches of words (doc_id, copy, start, end) covered by windows that also start in a document with a smaller doc_id."""
    dealt = shared_windows(docs, window)
    dealt = dealt.repartition("shard").sortWithinPartitions("shard")

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(rows).combine_chunks()
        doc, copy, start, role = (rows.column(c).to_numpy() for c in ("doc_id", "copy", "start", "role"))
        pairs = rows.column("pairs").to_pylist()
        n = np.fromiter(map(len, pairs), np.int64, len(pairs)) // 8
        windows = np.frombuffer(b"".join(pairs), np.uint32).reshape(-1, 2)
        row = np.repeat(np.arange(len(n)), n)
        index, stream = role[row] < 2, role[row] != 1
        first = Index(windows[index], doc[row[index]]).first_documents(windows[stream])
        own = row[stream]
        at = (start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))[stream]
        hit = np.flatnonzero(first < doc[own])
        own, copy, at = doc[own[hit]], copy[own[hit]], at[hit]
        order = np.lexsort((at, copy, own))
        own, copy, at = own[order], copy[order], at[order]
        new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (copy[1:] != copy[:-1]) | (at[1:] > at[:-1] + window)])) if len(own) else own
        ends = np.append(new[1:], len(own))[: len(new)] - 1
        return pa.RecordBatch.from_arrays([pa.array(own[new]), pa.array(copy[new]), pa.array(at[new].astype(np.int32)), pa.array((at[ends] + window).astype(np.int32))],
                                          ["doc_id", "copy", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            shard = b.column("shard").to_numpy()
            cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
            if held and size > INDEX and (cut or held[-1].column("shard")[-1].as_py() != shard[0]):
                yield search([*held, b.slice(0, cut)])
                held, size, b = [], 0, b.slice(cut)
            if b.num_rows:
                held.append(b)
                size += b.column("pairs").nbytes // 8
        if held:
            yield search(held)

    return dealt.mapInArrow(run, "doc_id long, copy long, start int, end int")


def drop_repeated(docs: DataFrame, window: int = 50, keep_text: bool = True) -> DataFrame:
    """Take out every word covered by a window that also starts in a document with a smaller doc_id.

    Words are what white space parts. Returns doc_id, n_words, n_removed,
    kept_sha256 (of the words kept, joined by one space) and, with
    ``keep_text``, that text. Windows are judged on the input. Null and empty
    texts have no words; texts shorter than a window keep all. Rows that share
    a doc_id don't count as repeats of each other, whatever their texts, and a row without one keeps
    its words and takes none from others. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.xxhash64("text").alias("copy"))  # tells texts that share a doc_id apart
    gone = repeated(rows, window).groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                words, left, at = (text or b"").split(), [], 0
                for s in spans or []:
                    left += words[at: s["start"]]
                    at = max(at, s["end"])
                left += words[at:]
                kept_text = b" ".join(left)
                out.append((len(words), len(words) - len(left), hashlib.sha256(kept_text).hexdigest(), *([kept_text.decode()] if keep_text else [])))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()][: 3 + keep_text]
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "text"][: 4 + keep_text])

    return rows.join(gone, ["doc_id", "copy"], "left").select("doc_id", "text", "gone").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text)
