"""Benchmark decontamination with a positional inverted index of the training text.

The index is split by document: each stored block holds the positions of every
term of a few megabytes of documents. A phrase lies within one document, so
each block answers every phrase on its own and nothing is shuffled to search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.hashing import word_hashes

#: Keeps digits, letters and every byte beyond ASCII; lower-cases A-Z; all else parts words.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bytes of text in a block (a longer document has one of its own), words between two documents
#: of a block, and bytes of benchmark text that one pass over the index looks for.
BLOCK_BYTES, GAP, PASS_BYTES = 4 << 20, 1 << 10, 8 << 20

INDEX = "block long, doc_ids array<long>, n_words array<int>, terms binary, counts binary, positions binary"


def _block(number: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    terms, firsts, _ = word_hashes(b" ".join(texts))
    doc = np.searchsorted(ends, firsts, "right")
    order = np.argsort(terms, kind="stable")
    distinct, counts = np.unique(terms[order], return_counts=True)
    positions = (np.arange(len(terms)) + doc * GAP)[order]
    columns = [[number], [ids], [np.bincount(doc, minlength=len(ids)).tolist()], [distinct.tobytes()],
               [counts.astype(np.uint32).tobytes()], [positions.astype(np.uint32).tobytes()]]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["block", "doc_ids", "n_words", "terms", "counts", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of every word of every text; returns the index table."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, number = [], [], 0, TaskContext.get().partitionId() << 32
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = text.as_py()
                if ids and held + len(text or b"") > BLOCK_BYTES:
                    yield _block(number, ids, texts)
                    ids, texts, held, number = [], [], 0, number + 1
                ids.append(doc_id)
                texts.append((text or b"").translate(WORDS))
                held += len(text or b"") + 64
        if ids:
            yield _block(number, ids, texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return kept(rows.mapInArrow(run, INDEX), "postings")


class Phrases:
    """Windows of the benchmark items, by length, as numbers of their distinct terms."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        found: dict[int, list] = defaultdict(list)
        for item, text in items:
            terms = word_hashes(text.translate(WORDS))[0]
            if len(terms):
                windows = np.lib.stride_tricks.sliding_window_view(terms, min(window, len(terms)))
                found[windows.shape[1]].append((np.repeat(np.array([item], object), len(windows)), windows))
        both = {n: (np.concatenate([x[0] for x in w]).tolist(), np.concatenate([x[1] for x in w])) for n, w in found.items()}
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.ravel() for _, w in both.values())]))
        self.windows = {n: (items, np.searchsorted(self.terms, w)) for n, (items, w) in both.items()}


def _exact(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the phrase whose words have these position lists, from the rarest word on."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[order[0]].astype(np.int64) - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        at = np.searchsorted(lists[i], starts + i)
        starts = starts[(at < len(lists[i])) & (lists[i][np.minimum(at, len(lists[i]) - 1)] == starts + i)]
    return starts, starts + len(lists)


def _near(lists: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Shortest spans that hold the words in order with at most ``slop`` other words between them."""
    rare = min(range(len(lists)), key=lambda i: len(lists[i]))
    reach = len(lists) + slop
    first = lists[0].astype(np.int64)
    at = np.searchsorted(lists[rare], first)
    first = first[(at < len(lists[rare])) & (lists[rare][np.minimum(at, len(lists[rare]) - 1)] - first < reach)]
    last, alive = first.copy(), np.ones(len(first), bool)
    for positions in lists[1:]:
        at = np.searchsorted(positions, last, "right")
        alive &= at < len(positions)
        last = positions[np.minimum(at, len(positions) - 1)].astype(np.int64)
    alive &= last - first < reach
    return first[alive], last[alive] + 1


def search_block(row: dict, phrases: Phrases, slop: int = 0) -> Iterator[tuple[int, str, int, int]]:
    """Matches in one block of the index: (document's place in the block, item, first word, end)."""
    terms = np.frombuffer(row["terms"], np.uint64)
    if not len(terms):
        return
    here = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    here = np.where(terms[here] == phrases.terms, here, -1)
    counts = np.frombuffer(row["counts"], np.uint32)
    ends = np.cumsum(counts, dtype=np.int64)
    positions = np.frombuffer(row["positions"], np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.array(row["n_words"], np.int64) + GAP)])
    for items, windows in phrases.windows.values():
        at = here[windows]
        for i in np.flatnonzero((at >= 0).all(axis=1)):
            lists = [positions[ends[t] - counts[t]: ends[t]] for t in at[i]]
            found = _near(lists, slop) if slop else _exact(lists)
            docs = np.searchsorted(starts, found[0], "right") - 1
            for doc, a, b in zip(docs.tolist(), *((x - starts[docs]).tolist() for x in found), strict=True):
                yield doc, items[i], a, b


def search(index: DataFrame, items: DataFrame, window: int = 13, slop: int = 0,
           id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Passages of the items found in the indexed documents.

    Looks for every run of ``window`` consecutive words of an item (an item of
    fewer words is one run). With ``slop`` other words may stand between them,
    as many in all. Returns (block, doc, item_id, start, end) with overlapping
    passages of one item joined. Items are looked for in passes of bounded
    size, so the searched text can be as long as it likes.
    """
    if slop >= GAP - 1:
        raise ValueError(f"slop must be under {GAP - 1}")
    spark, parts, batch, held = index.sparkSession, [], [], 0
    schema = "block long, doc int, item_id string, start int, end int"

    def one(batch: list) -> DataFrame:
        phrases = spark.sparkContext.broadcast(Phrases(batch, window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for row in (b.slice(i, 1).to_pylist()[0] for i in range(b.num_rows)):
                    out: list[list] = []
                    for doc, item, a, e in sorted(search_block(row, phrases.value, slop), key=lambda m: (m[0], m[1] is None, m[1] or "", m[2:])):
                        if out and out[-1][1:3] == [doc, item] and a <= out[-1][4]:
                            out[-1][4] = max(e, out[-1][4])
                        else:
                            out.append([row["block"], doc, item, a, e])
                    columns = zip(*out, strict=True) if out else [[]] * 5
                    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                     ["block", "doc", "item_id", "start", "end"])

        return index.mapInArrow(run, schema)

    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        batch.append((item, bytes(text or b"")))
        held += len(text or b"")
        if held > PASS_BYTES:
            parts.append(one(batch))
            batch, held = [], 0
    parts.append(one(batch))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, share: float = 0.05) -> DataFrame:
    """One row per document: how much of it repeats passages of the items.

    n_words counts its words, n_hit those inside a match, n_items the items
    matched, items_sha256 is the SHA-256 of their sorted ids joined by commas,
    and contaminated tells whether ``share`` of the words or more are hit. A
    null or blank text has no words and is clean. Repeated rows and rows
    without a doc_id are judged each on its own. An item without an id marks
    words like any other, but n_items and items_sha256 can't name it; one
    without words matches nothing. Other columns are ignored.
    """
    index = build_index(docs)
    found = search(index, items, window, slop)
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["to"]))).alias("n"),
        F.greatest(s["to"], x["end"]).alias("to")))["n"]
    hits = found.groupBy("block", "doc").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")).select(
        "block", "doc", covered.alias("n_hit"), "items")
    rows = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row")).select(
        "block", "doc", F.col("row.doc_ids").alias("doc_id"), F.col("row.n_words").cast("long").alias("n_words"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, ["block", "doc"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.lit(Decimal(str(share))) * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated ones; rows without a doc_id stay."""
    found = contamination(docs, items, window, share=share).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
