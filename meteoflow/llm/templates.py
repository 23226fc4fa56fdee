"""Removal of lines that recur across documents, found with a log-template tree.

The tree has a fixed depth: a line's place is its number of words and its
leading words, in which all words with digits count as one. At that place, lines
that agree in the same fields, and these are most of their fields, are one
template; a place may have many. The other fields are variable. Two different
numbers are different fields, so rows of a table aren't a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.hashing import BASE, mixed, word_hashes

SPACES = bytes(32 if c in b"\t\r\x0b\x0c\n" else c for c in range(256))
#: Fields compared in a line; a longer line has as many runs of words.
FIELDS = 16
VARIABLE = np.uint64(1)
LINES = "doc_id long, holder long, line int, leaf long, form long, new int, fields binary"


def parse(texts: list[bytes], leading: int) -> tuple[np.ndarray, ...]:
    """Of each line with words: text, line number, place in the tree, hash of all words, their fields' hashes."""
    text = b"\n".join(texts)
    raw = np.frombuffer(text, np.uint8)
    hashes, firsts, _ = word_hashes(text.translate(SPACES))
    if not len(hashes):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), np.zeros((0, FIELDS), np.uint32)
    digits = np.add.reduceat((raw >= 48) & (raw <= 57), firsts, dtype=np.int64)
    breaks = np.flatnonzero(raw == 10)
    lines, begins, sizes = np.unique(np.searchsorted(breaks, firsts), return_index=True, return_counts=True)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    doc = np.searchsorted(ends, firsts[begins], "right")
    first_line = np.searchsorted(breaks, np.concatenate([[0], ends[:-1]]))
    at = np.arange(len(hashes)) - np.repeat(begins, sizes)
    size = np.repeat(sizes, sizes)
    placed = mixed(hashes + at.astype(np.uint64) * np.uint64(BASE))
    form = mixed(np.add.reduceat(placed, begins) + sizes.astype(np.uint64))
    led = np.where(digits > 0, mixed(VARIABLE + at.astype(np.uint64) * np.uint64(BASE)), placed)
    leaf = mixed(np.add.reduceat(np.where(at < leading, led, 0), begins) + sizes.astype(np.uint64))
    field = np.where(size > FIELDS, at * FIELDS // size, at)
    fields = np.zeros(len(lines) * FIELDS, np.uint64)
    runs = np.flatnonzero(np.diff(field, prepend=-1) != 0) if len(field) else field
    runs = np.union1d(runs, begins)
    row = np.repeat(np.arange(len(lines)), sizes)
    fields[row[runs] * FIELDS + field[runs]] = np.add.reduceat(placed, runs)
    return doc, lines - first_line[doc], leaf, form, (fields >> np.uint64(32)).astype(np.uint32).reshape(-1, FIELDS)


def parsed_lines(docs: DataFrame, leading: int = 3) -> DataFrame:
    """One stored row per line with words; ``new`` is 1 where its document has no earlier line in that leaf.

    ``holder`` is the doc_id, or a number of its own for a row without one.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            doc, line, leaf, form, fields = parse([t or b"" for t in b.column(2).to_pylist()], leading)
            new = np.zeros(len(doc), np.int32)
            new[np.unique(np.stack([doc.astype(np.uint64), leaf]), axis=1, return_index=True)[1]] = 1
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * FIELDS), len(doc), [None, pa.py_buffer(fields.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(doc)), b.column(1).take(pa.array(doc)), pa.array(line.astype(np.int32)), pa.array(leaf.view(np.int64)),
                 pa.array(form.view(np.int64)), pa.array(new), rows.cast(pa.binary())],
                ["doc_id", "holder", "line", "leaf", "form", "new", "fields"])

    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.monotonically_increasing_id() + F.lit(-2**63)).alias("holder"),
                       F.col("text").cast("binary").alias("text"))
    return kept(rows.mapInArrow(run, LINES), "lines")


@lru_cache(64)
def choices(n: int, k: int) -> np.ndarray:
    """All ways to take ``k`` of ``n`` places, one per row."""
    return np.array(list(combinations(range(n), k)), np.int64)


def patterns(leaf: int, fields: np.ndarray, same: int, rare: int, alike: float) -> np.ndarray:
    """Hashes of a form's fields with as many left out as may differ, for every choice of these.

    ``same`` and ``rare`` have a bit per field. A field that is the same in the
    whole leaf is never left out, since that would add no line; one too rare to
    be part of a template always is.
    """
    at = np.arange(FIELDS)
    n = np.count_nonzero(fields)
    out = (rare >> at & 1).astype(bool)
    free = np.flatnonzero(~out & (same >> at & 1 == 0))
    left = sum((n - k) / n >= alike for k in range(1, n + 1)) - out.sum()
    if left < 0:
        return np.zeros(0, np.int64)
    placed = mixed(fields + (at.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    whole = placed[~out].sum(dtype=np.uint64) + np.array([leaf]).view(np.uint64)
    return mixed(whole - placed[free[choices(len(free), min(left, len(free)))]].sum(1, dtype=np.uint64)).view(np.int64)


def form_patterns(lines: DataFrame, min_docs: int, alike: float) -> DataFrame:
    """Patterns of every form that may belong to a template: (form, first, pattern), first the form's smallest doc_id."""
    forms = kept(lines.groupBy("leaf", "form").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.min("fields").alias("fields"),
                                                   F.min("leaf_lines").alias("leaf_lines")), "forms")
    each = forms.select("*", F.explode(F.sequence(F.lit(0), F.lit(FIELDS - 1))).alias("at")).withColumn(
        "value", F.expr("substring(fields, 4 * at + 1, 4)"))
    values = each.groupBy("leaf", "at", "value").agg(F.sum("n").alias("with_value"))
    bit = F.expr("shiftleft(1, at)")
    marked = each.join(values, ["leaf", "at", "value"]).groupBy("leaf", "form").agg(
        F.min("first").alias("first"), F.min("fields").alias("fields"),
        F.sum(F.when(F.col("with_value") == F.col("leaf_lines"), bit).otherwise(0)).alias("same"),
        F.sum(F.when(F.col("with_value") < min_docs, bit).otherwise(0)).alias("rare"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            leaf, fields, same, rare = (b.column(c).to_pylist() for c in ("leaf", "fields", "same", "rare"))
            found = [patterns(x, np.frombuffer(f, np.uint32).astype(np.uint64), s, r, alike) for x, f, s, r in zip(leaf, fields, same, rare)]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([b.column("form").take(rows), b.column("first").take(rows), pa.array(np.concatenate(found))],
                                             ["form", "first", "pattern"])

    return kept(marked.mapInArrow(run, "form long, first long, pattern long"), "patterns")


def recurring(lines: DataFrame, min_docs: int = 10, alike: float = 0.7) -> DataFrame:
    """Forms of the templates found in ``min_docs`` documents or more: (form, first), first the smallest doc_id.

    Every set of fields that enough documents share is a template; a form
    belongs to the one found in the most documents.
    """
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("leaf_lines"), F.sum("new").alias("n")).where(F.col("n") >= min_docs)
    lines = lines.join(leaves.drop("n"), "leaf")
    found = form_patterns(lines, min_docs, alike)
    # Documents with the same forms in a leaf are counted together, once for each pattern however many of the forms have it.
    held = (lines.groupBy("leaf", "holder").agg(F.array_sort(F.collect_set("form")).alias("forms"))
            .groupBy("forms").agg(F.count("*").alias("n")).select(F.explode("forms").alias("form"), F.xxhash64("forms").alias("held"), "n"))
    often = (found.join(held, "form").groupBy("pattern", "held").agg(F.max("n").alias("n"))
             .groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs))
    best = kept(found.join(often, "pattern").groupBy("form").agg(
        F.min("first").alias("first"), F.max(F.struct("n", "pattern")).alias("template")), "templates")
    return best.select("form", "template").join(best.groupBy("template").agg(F.min("first").alias("first")), "template").select("form", "first")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, leading: int = 3, alike: float = 0.7) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and the column n_dropped added.

    A line goes if its template is found in ``min_docs`` documents or more;
    only the document with the smallest doc_id among them keeps it, so no text
    is lost from the corpus. Lines without words stay. A null text stays
    null; a document may end up with an empty text. A row without
    a doc_id counts towards templates but keeps its lines. Rows that share a
    doc_id lose the same lines. An earlier column n_dropped is replaced.
    """
    docs = docs.drop("n_dropped")
    lines = parsed_lines(docs, leading)
    gone = (lines.select("doc_id", "line", "form").join(recurring(lines, min_docs, alike), "form").where("doc_id <> first")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    lost = gone["lines"]  # by table, since docs may have a column of that name
    stay = F.array_join(F.filter(F.split(docs["text"], "\n", -1), lambda x, i: ~F.array_contains(lost, i)), "\n")
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left").select(
        *[F.when(lost.isNull(), docs[c]).otherwise(stay).alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size(lost), F.lit(0)).alias("n_dropped"))
