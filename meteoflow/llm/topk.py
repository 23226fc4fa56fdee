"""Exact nearest vectors by integer inner product, in tiles of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.common import kept

#: Vectors in a tile at most, and groups at most that the tiles meeting one block of queries are dealt to.
TILE, GROUPS = 2048, 512


def tiles(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Stored blocks of up to TILE vectors of one length, as whole numbers floor(scale * x) in doubles."""
    def block(number: int, width: int, rows: list) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([width]), pa.array([np.array([r[0] for r in rows], np.int64).tobytes()]),
             pa.array([np.array([r[1] for r in rows]).tobytes()])], ["tile", "width", "ids", "matrix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held = TaskContext.get().partitionId() << 32, {}
        for b in batches:
            for i, v in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                x = v.values
                if i is None or x is None or x.null_count:
                    continue
                x = np.floor(x.to_numpy().astype(float) * scale)
                if not np.isfinite(x).all():
                    continue
                rows = held.setdefault(len(x), [])
                rows.append((i, x))
                if len(rows) == TILE:
                    yield block(number, len(x), held.pop(len(x)))
                    number += 1
        for width, rows in held.items():
            yield block(number, width, rows)
            number += 1

    rows = vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    return kept(rows.mapInArrow(run, "tile long, width long, ids binary, matrix binary"), "vectors")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact; those beyond a long are held at its limits."""
    if not a.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in r] for r in m], object) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each row's k highest scores with their ids, ties to the smaller id; ``ids`` ascend."""
    out = []
    floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -(2**63))
    for row, low in zip(scores, floor, strict=True):
        more = np.flatnonzero(row > low)
        at = np.concatenate([more, np.flatnonzero(row == low)[: max(0, k - len(more))]])
        out.append((row[at], ids[at]))
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query row the ``k`` other rows with the highest inner product.

    Components count as floor(scale * x). Returns (query_id, rank, vec_id,
    score), ranks from 1, ties to the smaller vec_id; fewer rows where there
    are fewer candidates. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id. Vectors of different
    lengths aren't compared. A repeated id is one more candidate, but never
    its own query's.
    """
    queries = tiles(vectors.where(is_query), id_col, vector_col, scale)
    stored = tiles(vectors, id_col, vector_col, scale)
    groups = max(1, min(GROUPS, stored.count()))
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    left = queries.select("width", F.col("tile").alias("block"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q"), every)
    right = stored.withColumn("group", F.expr(f"pmod(xxhash64(tile), {groups})").cast("int"))
    # Every group gets its own copy of the queries: far more than Spark expects, so they must not be broadcast.
    met = left.join(right.hint("merge"), ["width", "group"]).select("width", "block", "group", "q_ids", "q", "ids", "matrix")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(ids: np.ndarray, tops: list) -> pa.RecordBatch:
            n = [len(t[0]) for t in tops]
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, n)), pa.array(np.concatenate([t[1] for t in tops])),
                                               pa.array(np.concatenate([t[0] for t in tops]))], ["query_id", "vec_id", "score"])

        at, own, tops = None, None, []
        for b in batches:
            for r in range(b.num_rows):
                width, block, group, q_ids, q, ids, matrix = (c[r].as_py() for c in b.columns)
                if (width, block, group) != at:
                    if at:
                        yield done(own, tops)
                    at, own, tops = (width, block, group), np.frombuffer(q_ids, np.int64), None
                ids = np.frombuffer(ids, np.int64)
                scores = products(np.frombuffer(q).reshape(len(own), width), np.frombuffer(matrix).reshape(len(ids), width))
                new = best(scores, ids, k + int(np.unique(ids, return_counts=True)[1].max()))
                new = [(s[i != o], i[i != o]) for (s, i), o in zip(new, own, strict=True)]
                merged = new if tops is None else [tuple(map(np.concatenate, zip(x, y, strict=True))) for x, y in zip(tops, new, strict=True)]
                tops = [(s[o], i[o]) for s, i in merged for o in [np.lexsort((i, -s))[:k]]]
        if at:
            yield done(own, tops)

    lists = met.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
