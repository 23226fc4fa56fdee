"""Near-duplicate documents by SimHash, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import components, kept, roots, small_batches

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fingerprints in one tile at most (about; tiles are dealt by hash), and pairs compared at once.
TILE, AT_ONCE = 16_384, 1 << 18


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of the text's lower-cased word shingles, as a signed number; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, k = np.concatenate([[0], ends[:-1]]), min(shingle, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, map(slice, starts, ends)), repeat(42)),
                         np.uint64, len(starts))
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i: i + (1 << 16)]
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def sketch(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fp) with the fingerprint of every whole text."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t, shingle) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def tile_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles (or of one, b None) within ``radius`` bits of each other.

    Every pair is compared. What is returned spans the components of the links
    found, so a large group of near copies gives one link for each member.
    """
    nodes = a if b is None else np.concatenate([a, b])
    right, shift = (a, 0) if b is None else (b, len(a))
    step, found, held = max(1, AT_ONCE // max(1, len(right))), [], 0
    for i in range(0, len(a), step):
        x, y = np.nonzero(np.bitwise_count(a[i: i + step, None] ^ right[None, :]) <= radius)
        if len(x):
            found.append(np.stack([x + i, y + shift]))
            held += len(x)
        if held > 4 * AT_ONCE:
            label = roots(len(nodes), *np.concatenate(found, axis=1))
            found, held = [np.stack([np.arange(len(nodes)), label])], 0
    if not found:
        return nodes[:0], nodes[:0]
    label = roots(len(nodes), *np.concatenate(found, axis=1))
    off = np.nonzero(label != np.arange(len(nodes)))[0]
    return nodes[off], nodes[label[off]]


def links(fps: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` lying within ``radius`` bits.

    Fingerprints are put into tiles by the bit counts of their two halves.
    Tiles whose counts differ by more than the radius can't hold a link, so
    such pairs of tiles are skipped; all others are compared in full.
    """
    halves = fps.select("fp", F.bit_count(F.shiftrightunsigned("fp", 32)).alias("hi"),
                        F.bit_count(F.col("fp").bitwiseAND(0xFFFFFFFF)).alias("lo"))
    parts = halves.groupBy("hi", "lo").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    tiles = (halves.join(F.broadcast(parts), ["hi", "lo"])  # 33 x 33 rows at most
             .groupBy("hi", "lo", F.expr("pmod(xxhash64(fp), parts)").cast("int").alias("part"))
             .agg(F.collect_list("fp").alias("fps")).withColumn("tile", F.struct("hi", "lo", "part")))
    tiles = kept(tiles.select("tile", "fps"), "tiles")
    near = [(x, y) for x in range(-radius, radius + 1) for y in range(-radius, radius + 1) if abs(x) + abs(y) <= radius]
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in near])
    one = tiles.select("tile", F.explode(steps).alias("s")).select(
        F.col("tile").alias("one"), (F.col("tile.hi") + F.col("s.x")).alias("hi"), (F.col("tile.lo") + F.col("s.y")).alias("lo"))
    two = tiles.select(F.col("tile").alias("two"), "tile.hi", "tile.lo")
    pairs = one.join(two, ["hi", "lo"]).where("one <= two").select(F.struct("one", "two").alias("pair"))
    sides = pairs.select("pair", F.explode(F.array_distinct(F.array("pair.one", "pair.two"))).alias("tile"))
    met = sides.join(tiles, "tile").groupBy("pair").agg(F.collect_list("fps").alias("fps"))  # one or two tiles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                both = [x.values.to_numpy().view(np.uint64) for x in row]
                a, b = tile_links(both[0], both[1] if len(both) > 1 else None, radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.select("fps").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links reach, the document's own
    included. Documents without words (null or blank text) have fingerprint
    zero and are linked like any other. Repeated rows come back as often as
    they went in. A row without a doc_id is returned with its component, whose
    id it never names; a component of such rows alone has none. Other columns
    are ignored.
    """
    rows = kept(sketch(docs, shingle, id_col, text_col), "fingerprints")
    fps = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = components(links(fps, radius)).withColumnsRenamed({"node": "fp"})
    root = fps.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    first = root.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = root.join(first, "root").select("fp", "component_id")
    return rows.join(ids, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of each component; rows without a doc_id stay."""
    found = near_duplicates(docs, shingle, radius)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
