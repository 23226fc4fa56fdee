"""Removal of long repeated strings, found with suffix arrays and longest-previous-factor arrays.

Every window of a text has an anchor, the place of the smallest hash among its
short strings, and equal windows have equal anchors. Windows with one anchor
place are a segment. Segments that are equal as a whole repeat as a whole, so
only different segments with equal anchors are compared: they meet in one
suffix array, where the previous and next smaller positions give the longest
earlier match of every window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meteoflow.llm.collocations import heads, ordered
from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.hashing import mixed
from meteoflow.llm.passages import lowest, run_hashes

#: Bytes hashed at once; bytes in one suffix array, about.
CHUNK, INDEX = 1 << 18, 1 << 21
#: Different segments of an anchor from which on they are cut into single windows.
OFTEN = 2000


def smaller_before(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value in front of each value, -1 where there is none."""
    at = np.arange(-1, len(values) - 1)
    low = np.append(values, -1)  # at[i] == -1 ends the search
    open_ = np.flatnonzero(low[at] > values)
    while len(open_):
        at[open_] = at[at[open_]]  # everything passed over there is larger still
        open_ = open_[low[at[open_]] > values[open_]]
    return at


def ranked(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by the keys, ties by row, and every row's rank from 1, equal rows having equal ranks."""
    n = len(keys[0])
    bits, row = [int(k.max()).bit_length() for k in keys], (n - 1).bit_length()
    new = np.ones(n, bool)
    if sum(bits) + row <= 64:
        packed = np.zeros(n, np.uint64)
        for k, b in zip(keys, bits, strict=True):
            packed <<= np.uint64(b)
            packed |= k.view(np.uint64)
        packed <<= np.uint64(row)
        packed |= np.arange(n, dtype=np.uint64)
        packed.sort()
        order = (packed & np.uint64((1 << row) - 1)).view(np.int64)
        packed >>= np.uint64(row)
        np.not_equal(packed[1:], packed[:-1], out=new[1:])
    else:
        order = np.lexsort(keys[::-1])
        new[1:] = False
        new[heads(*(k[order] for k in keys))] = True
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


class Suffixes:
    """Suffix array of a text by the first ``depth`` bytes, ties by position."""

    def __init__(self, text: np.ndarray, depth: int):
        n, size = len(text), min(5, depth)
        self.text, self.depth = np.append(text, np.zeros(size, np.uint8)).astype(np.int64), depth
        key = np.zeros(n, np.int64)
        for i in range(size):
            key = key << 8 | self.text[i:n + i]
        self.order, rank = ranked(key)
        self.ranks = [(size, rank)]  # equal ranks: equal strings of that size
        while size < depth:
            step = min(size, depth - size)
            self.order, rank = ranked(rank, np.append(rank[step:], np.zeros(step, np.int64))[:n])
            size += step
            self.ranks.append((size, rank))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and at the earlier ``b``, ``depth`` at most."""
        length, n = np.zeros(len(a), np.int64), len(self.order)
        singles = [(1, self.text[:n])] * self.ranks[0][0]
        for size, rank in [*self.ranks[::-1], *self.ranks[:1], *singles]:
            same = (a + length + size <= n) & (length + size <= self.depth)
            i = np.flatnonzero(same)
            i = i[rank[a[i] + length[i]] == rank[b[i] + length[i]]]
            length[i] += size
        return length

    def previous_factors(self, positions: np.ndarray, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Longest match of each of the positions (ascending) that starts at an earlier one of them, and where.

        With ``whole``, matches shorter than ``depth`` count as none.
        """
        own = np.zeros(len(self.order), bool)
        own[positions] = True
        order = self.order[own[self.order]]
        length, source = np.zeros(len(own), np.int64), np.full(len(own), -1)
        for side in (order, order[::-1]):
            at = smaller_before(side)
            a, b = side[at >= 0], side[at[at >= 0]]
            if whole:
                same = self.ranks[-1][1][a] == self.ranks[-1][1][b]
                a, b = a[same], b[same]
            found = np.full(len(a), self.depth) if whole else self.common(a, b)
            better = found > length[a]
            length[a[better]], source[a[better]] = found[better], b[better]
        return length[positions], source[positions]


#: Rows of windows: the document and its text's hash, then the windows' first places ``start`` to ``start + n - 1``.
PLACE = ["id", "version", "start", "n"]


def segments(docs: DataFrame, window: int) -> DataFrame:
    """Stored segments (id, version, start, n, anchor, content, twice): ``n`` neighbouring windows with one anchor.

    ``content`` is a hash of all bytes that they cover. ``twice`` tells that
    the anchor is found at several places, so windows may repeat in between.
    """
    gram = window // 4 + 1
    place = np.uint64((CHUNK + window).bit_length())

    def of_text(text: bytes) -> Iterator[np.ndarray]:
        for at in range(0, len(text) - window + 1, CHUNK):
            grams = run_hashes(np.frombuffer(text[at:at + CHUNK + window - 1], np.uint8).astype(np.uint64), gram)
            low = lowest(grams >> place << place | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
            moved = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            anchor = low[moved] >> place
            new = moved[np.append(True, anchor[1:] != anchor[:-1])]
            steps = -(-np.diff(new, append=len(low)) // window)  # long ones are cut, so that their parts are equal
            start = np.repeat(new, steps) + window * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps))
            n = np.diff(start, append=len(low))
            twice = np.searchsorted(moved, start + n) - np.searchsorted(moved, start, "right") > 0
            ends = at + start + n + window - 1
            content = np.fromiter((xxh3_64_intdigest(text[i:j]) for i, j in zip((at + start).tolist(), ends.tolist(), strict=True)), np.uint64, len(n))
            yield np.stack([at + start, n, mixed(low[start] >> place).view(np.int64), content.view(np.int64), twice])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.concatenate([np.zeros((5, 0), np.int64), *of_text(text)], axis=1) for text in b.column(2).to_pylist()]
            row = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
            start, n, anchor, content, twice = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([b.column(0).take(row), b.column(1).take(row), *map(pa.array, (start, n, anchor, content, twice > 0))],
                                             [*PLACE, "anchor", "content", "twice"])

    return kept(docs.mapInArrow(run, "id long, version long, start long, n long, anchor long, content long, twice boolean"), "segments")


def to_compare(docs: DataFrame, contents: DataFrame, window: int) -> DataFrame:
    """Stored bytes (id, version, start, n, anchor, text) of different segments with one anchor.

    Segments of an anchor that has very many come as single windows, without
    text and with the window's hash as anchor.
    """
    often = contents.groupBy("anchor").agg((F.count("*") > OFTEN).alias("often"))
    lists = contents.join(often, "anchor").groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "anchor", "often")).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, version, text, own in zip(*(c.to_pylist() for c in b.columns), strict=True):
                for s in own:
                    start, n, anchor = s["start"], s["n"], s["anchor"]
                    part = text[start:start + n + window - 1]
                    if s["often"]:
                        keys = mixed(run_hashes(np.frombuffer(part, np.uint8).astype(np.uint64), window) ^ np.uint64(anchor % (1 << 64)))
                        out += [(doc, version, start + i, 1, k, None) for i, k in enumerate(keys.view(np.int64).tolist())]
                    else:
                        out.append((doc, version, start, n, anchor, part))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(columns)], [*PLACE, "anchor", "text"])

    return kept(docs.join(lists, ["id", "version"]).select("id", "version", "text", "segments").mapInArrow(
        run, "id long, version long, start long, n long, anchor long, text binary"), "segment-texts")


def matched(texts: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """Windows (id, version, start, n) of the segments that another segment, or the same one elsewhere, holds too."""
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(rows)
        start, n = rows["start"].to_numpy(), rows["n"].to_numpy()
        text = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
        size = n + window - 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        places = (np.cumsum(size) - size)[row] + offset
        length, source = Suffixes(text, window).previous_factors(places, whole=True)
        hit = np.zeros(len(text), bool)
        hit[places[length == window]] = True
        if not keep_first:
            hit[source[length == window]] = True
        hit = np.flatnonzero(hit[places])
        new = np.flatnonzero(np.append(True, (row[hit][1:] != row[hit][:-1]) | (np.diff(hit) > 1))[:len(hit)])
        i = row[hit[new]]
        return pa.RecordBatch.from_arrays([rows["id"].combine_chunks().take(i), rows["version"].combine_chunks().take(i),
                                           pa.array(start[i] + offset[hit[new]]), pa.array(np.diff(new, append=len(hit)))], PLACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            anchor = b["anchor"].to_numpy()
            cuts = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(anchor)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                part = b.slice(i, j - i)
                if held and size > INDEX // 2 and held[-1]["anchor"][0] != part["anchor"][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(part)
                size += pa.compute.sum(part["n"]).as_py() + (window - 1) * len(part)
        if held:
            yield search(held)

    dealt = texts.where("text is not null").repartition("anchor").sortWithinPartitions("anchor", "id", "version", "start")
    return dealt.mapInArrow(run, "id long, version long, start long, n long")


def copies(rows: DataFrame, key: list[str], keep_first: bool) -> DataFrame:
    """Of rows with an equal key, all if there are several, or all but the first place."""
    groups = rows.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("id", "version", "start")).alias("first")).where("copies > 1")
    found = rows.join(groups, key)
    return (found.where(F.struct("id", "version", "start") != F.col("first")) if keep_first else found).select(*PLACE)


def repeated(docs: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """First places (id, version, start, n) of all windows of ``window`` bytes that also start elsewhere, or start earlier."""
    rows = segments(docs, window)
    anchors = rows.groupBy("anchor").agg(F.count("*").alias("rows"), (F.max("twice") | (F.min("content") != F.max("content"))).alias("differ"))
    rows = kept(rows.join(anchors.where("rows > 1 or differ"), "anchor").drop("rows", "twice"), "shared-segments")
    contents = rows.where("differ").groupBy("anchor", "content").agg(F.min(F.struct(*PLACE)).alias("first")).select("anchor", "first.*")
    texts = to_compare(docs, contents, window)
    return (copies(rows, ["anchor", "content"], keep_first)
            .unionByName(copies(texts.where("text is null"), ["anchor"], keep_first))
            .unionByName(matched(texts, window, keep_first)))


def drop_repeated_strings(docs: DataFrame, window: int = 200, keep_first: bool = True, keep_text: bool = True) -> DataFrame:
    """Take out every byte covered by a string of ``window`` bytes that also starts elsewhere.

    With ``keep_first``, the first copy stays, in order of doc_id and place.
    Returns doc_id, n_bytes, n_removed, n_spans (runs taken out), kept_sha256
    and, with ``keep_text``, the bytes left as ``kept``; a cut may part a
    character. Strings are judged on the input and never reach over two texts.
    A null text is empty, and a text shorter than ``window`` keeps all. Rows
    without a doc_id come first; rows with the same doc_id are texts of their
    own, but with ``keep_first`` equal ones keep the same. Other columns are
    ignored.
    """
    small_batches(docs.sparkSession)
    lowest_id = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.select(F.coalesce("doc_id", lowest_id).alias("id"), F.xxhash64("text").alias("version"), "text", "doc_id")
    gone = repeated(rows.select("id", "version", "text"), window, keep_first).groupBy("id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts, sizes in zip(b["text"], b["starts"], b["sizes"], strict=True):
                text, left, at, spans = text.as_py(), [], 0, 0
                if starts.is_valid:
                    start, n = starts.values.to_numpy(), sizes.values.to_numpy()
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate((start + n + window - 1)[order])
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    spans = len(new)
                    for i, j in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True):
                        left.append(text[at:i])
                        at = j
                left = b"".join(left) + text[at:]
                out.append((len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:4 + keep_text]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=False))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + keep_text])

    return rows.join(gone, ["id", "version"], "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)
