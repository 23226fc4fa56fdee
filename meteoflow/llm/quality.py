"""Text quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches

#: Characters counted apart, each group as a share of the text.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|",
          b"#$%&*@^~", b"<>{}[]()=\\/_", b"\"'`-:;+", bytes(range(128, 256))]
IN_GROUP = np.array([[c in g for g in GROUPS] for c in range(256)], float)
STATISTICS = len(GROUPS) + 9
#: Bytes counted at once.
CHUNK = 1 << 16
#: Rows of partial sums that meet in one task on the way to the sum over all partitions.
FAN_IN = 16


def statistics(text: bytes | None) -> np.ndarray:
    """Shares of character groups, word lengths, and repetition of words and lines in the whole text."""
    text = text or b""
    chars = np.zeros(256)
    for i in range(0, len(text), CHUNK):
        chars += np.bincount(np.frombuffer(text, np.uint8, min(CHUNK, len(text) - i), i), minlength=256)
    n, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    k = max(1, len(words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    mean = lengths.sum() / k
    spread = np.sqrt(max(0.0, lengths @ lengths / k - mean * mean))
    again = sum(map(bytes.__eq__, words, words[1:])) / k
    ends = chars[[46, 33, 63]].sum() / k
    return np.array([*(chars @ IN_GROUP / n), np.log1p(len(text)), np.log1p(len(words)), np.log1p(mean), np.log1p(spread),
                     np.log1p(lengths.max()), len(set(words)) / k, again, len(set(lines)) / len(lines), ends])


def with_statistics(docs: DataFrame, text_col: str = "text") -> Column:
    """Column with the statistics of a text column."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return run(F.col(text_col).cast("binary"))


@dataclass
class Kernel:
    """A fitted model; ``score`` maps statistics to the calibrated chance of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    phases: np.ndarray
    ridge: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None
    prior: float = 0.5

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(z @ self.weights + self.phases) * np.sqrt(2 / len(self.phases)), z, np.ones((len(z), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.ridge is None or self.steps is None:
            return np.full(len(x), self.prior)
        return np.interp(self.features(x) @ self.ridge, *self.steps)


def _summed(rows: DataFrame, sums, width: int) -> np.ndarray:
    """Sum ``sums(x, y)`` over all rows (x, y): in each partition first, then up a tree of tasks."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for b in batches:
            if b.num_rows:
                total += sums(np.array(b.column(0).to_pylist(), float), b.column(1).to_numpy(zero_copy_only=False).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def then(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for b in batches:
            for x in b.column(0).to_pylist():
                total += np.frombuffer(x)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts, n = rows.mapInArrow(first, "total binary"), rows.rdd.getNumPartitions()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        parts = parts.repartition(n).mapInArrow(then, "total binary")
    return sum((np.frombuffer(r[0]) for r in parts.toLocalIterator()), np.zeros(width))


def _isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing least-squares fit to the means of neighbouring bins."""
    blocks: list[list[float]] = []
    for s, n in zip(sums, counts, strict=True):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), s / n) for s, n, k in blocks])


def fit(rows: DataFrame, features: int = 256, width: float = 5.0, penalty: float = 1e-3, bins: int = 2000, seed: int = 7) -> Kernel:
    """Fit on all rows (x: statistics, y: label 0 or 1).

    ``features`` random cosines stand for a Gaussian kernel of ``width``
    standard deviations. The driver gets sums whose size depends on the number
    of features and bins alone. Without rows, or with one label only, every
    score is the share of label 1 (0.5 without rows).
    """
    moments = _summed(rows, lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(0), (x * x).sum(0)]), 2 + 2 * STATISTICS)
    n, ones, total, squares = moments[0], moments[1], moments[2: 2 + STATISTICS], moments[2 + STATISTICS:]
    mean = total / max(1, n)
    scale = np.sqrt(np.maximum(squares / max(1, n) - mean**2, 0))
    draw = np.random.default_rng(seed)
    model = Kernel(mean, np.where(scale > 1e-9, scale, 1), draw.normal(0, 1 / width, (STATISTICS, features)),
                   draw.uniform(0, 2 * np.pi, features), prior=ones / n if n else 0.5)
    if not 0 < ones < n:
        return model
    k = features + STATISTICS + 1

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = _summed(rows, normal, k * k + k)
    model.ridge = np.linalg.solve(sums[: k * k].reshape(k, k) + penalty * n * np.eye(k) / 10, sums[k * k:])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.features(x) @ model.ridge + 0.5) * bins / 2, 0, bins - 1).astype(int)
        return np.concatenate([np.bincount(at, y, bins), np.bincount(at, minlength=bins)])

    sums = _summed(rows, histogram, 2 * bins)
    there = np.nonzero(sums[bins:])[0]
    model.steps = ((there + 0.5) * 2 / bins - 0.5, _isotonic(sums[there], sums[bins + there]))
    return model


def labelled(stats: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Rows (x, y) to fit on: statistics of the documents that have a label."""
    return stats.join(labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("y")),
                      "doc_id").select("x", "y")


def score_column(model: Kernel, statistics: Column) -> Column:
    @F.arrow_udf("double")
    def run(x: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(x.to_pylist(), float).reshape(-1, STATISTICS)), pa.float64())

    return run(statistics)


def held_out(parts: int, part: int) -> Column:
    """Whether a row's doc_id belongs to the part of the documents that is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher: better text) and predicted (0 or 1).

    A fifth of the documents, by the CRC-32 of doc_id, is held out of the
    training. Null and empty texts are scored like any other. A row without a
    doc_id is scored and counts as held out. Repeated rows come back as often
    as they went in. Other columns are never read.
    """
    stats = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), with_statistics(docs).alias("x")), "statistics")
    model = fit(labelled(stats.where(~held_out(5, 0)), labels, "quality"))
    scored = stats.select("doc_id", held_out(5, 0).alias("held_out"), score_column(model, F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those scored under the threshold, whatever their id; trains as :func:`quality_scores`."""
    stats = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), with_statistics(docs).alias("x")), "statistics")
    model = fit(labelled(stats.where(~held_out(5, 0)), labels, "quality"))
    return docs.where(score_column(model, with_statistics(docs)) >= threshold)
