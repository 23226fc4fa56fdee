"""Toxicity scores from a subsequence string kernel with Nyström landmarks and a linear support vector machine.

Two words are alike by the three-letter subsequences they share, gaps allowed
at a cost, so an insult is still known with letters put in or marks between
them. A sentence is described by how alike its words come to each of a few
landmark words; the most telling sentence speaks for its document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches
from meteoflow.llm.hashing import word_hashes
from meteoflow.llm.quality import held_out

#: Cost of each letter that a subsequence leaves out, letters of a word compared at once, likeness that
#: counts, and letters that a subsequence spans at most.
DECAY, REACH, LEAST, SPAN = 0.6, 16, 0.3, 7
#: Standard deviations by which a landmark is commoner in documents with label 1.
SURE = 5
#: Labelled documents that the landmarks and the machine are fitted on at most, and landmarks.
SAMPLE, LANDMARKS = 20_000, 64
LETTERS = np.zeros(256, np.int64)  # 0: a mark that is left out
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[128:] = 27 + np.arange(128) % 36
for digit, letter in zip(b"013457@$", b"oieastas", strict=True):  # common stand-ins for letters
    LETTERS[digit] = letter - 96
SIZE = 63
MARKS = b".,;:!?|*#$%&\"'()[]{}<>-_/"
#: White space as spaces and capitals as small letters; what parts two texts; what ends a sentence.
SPACES = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
PARTING, STOPS = b" \x01\x01 ", np.frombuffer(b".!?\x01", np.uint8)
#: Places for the hashes of words near no landmark that a Python process remembers; a newer word takes an older one's.
CLEAN_PLACES = 1 << 21


@cache
def triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the three-letter subsequences of ``n`` letters that span SPAN letters at most, and their weights."""
    at = np.array([t for t in combinations(range(n), 3) if t[2] - t[0] < SPAN], np.int64).reshape(-1, 3)
    return at, DECAY ** (at[:, 2] - at[:, 0] - 2.0)


def subsequences(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the subsequences of rows of letters; weight 0 where a row is shorter."""
    at, weights = triples(letters.shape[1])
    a, b, c = (letters[:, at[:, i]] for i in range(3))
    return (a * SIZE + b) * SIZE + c, np.where(c > 0, weights, 0)


def letters_of(text: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Letters of the words at these places, marks left out, as rows padded with zeros."""
    size = ends - firsts
    at = np.arange(max(3, size.max(initial=0)))
    there = at < size[:, None]
    letters = np.where(there, LETTERS[text[np.where(there, firsts[:, None] + at, 0)]], 0)
    return np.take_along_axis(letters, np.argsort(letters == 0, axis=1, kind="stable"), 1)


def letter_rows(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(w) for w in words])
    return letters_of(np.frombuffer(b"".join(words) or b" ", np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Length of each row's vector of subsequences, equal ones added up first."""
    order = np.argsort(codes, axis=1)
    codes, weights = np.take_along_axis(codes, order, 1), np.take_along_axis(weights, order, 1)
    start = np.ones(codes.shape, bool)
    start[:, 1:] = codes[:, 1:] != codes[:, :-1]
    sums = np.bincount(np.cumsum(start.ravel()) - 1, weights.ravel())
    return np.sqrt(np.bincount(np.nonzero(start)[0], sums**2, len(codes)))


class Likeness:
    """Normalised kernel values between words and the landmarks."""

    def __init__(self, landmarks: list[bytes]):
        self.landmarks = landmarks
        codes, weights = subsequences(letter_rows([w[:REACH] for w in landmarks]))
        norm = norms(codes, weights)
        known = np.unique(codes[weights > 0])
        self.place = np.zeros(SIZE**3, np.int32)
        self.place[known] = np.arange(1, len(known) + 1)
        self.table = np.zeros((len(known) + 1, len(landmarks)))
        row, _ = np.nonzero(weights)
        np.add.at(self.table, (self.place[codes[weights > 0]], row), weights[weights > 0] / norm[row])
        self.most = self.table.max(axis=1)[self.place].astype(np.float32)
        self.clean: np.ndarray | None = None  # hashes of words that come near no landmark

    def close(self, letters: np.ndarray) -> np.ndarray:
        """Rows whose likeness to some landmark may count, by a bound that is quick to compute."""
        columns = np.ascontiguousarray(letters.T, np.int32)
        highest, middle, bound = columns * SIZE**2, columns * SIZE, np.zeros(len(letters), np.float32)
        at, weights = triples(len(columns))
        for (a, b, c), weight in zip(at.tolist(), weights.tolist(), strict=True):
            bound += weight * self.most[highest[a] + middle[b] + columns[c]]
        return np.flatnonzero(bound >= 0.999 * LEAST * np.sqrt((weights**2).sum()))

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """Likeness of rows of letters; rows longer than REACH are compared piece by piece."""
        out = np.zeros((len(words), len(self.landmarks)))
        size = (words > 0).sum(1)
        for n in np.unique(np.minimum(size, REACH)):
            own = np.flatnonzero(np.minimum(size, REACH) == n)
            if n < 3:
                continue
            for i in range(0, words.shape[1] if n == REACH else 1, REACH // 2):
                there = own[size[own] > i + REACH // 2] if i else own
                for at in np.array_split(there, len(there) // 4096 + 1):
                    letters = words[at, i: i + n]
                    close = self.close(letters)
                    if len(close):
                        codes, weights = subsequences(letters[close])
                        value = np.einsum("rc,rcl->rl", weights, self.table[self.place[codes]]) / norms(codes, weights)[:, None]
                        out[at[close]] = np.maximum(out[at[close]], np.where(value >= LEAST, value, 0))
        return out


def telling_sentences(texts: list[bytes | None], like: Likeness) -> np.ndarray:
    """For each text the landmark values of the sentence that comes nearest to landmarks in all.

    Four and more single letters in a row are read as one word.
    """
    text = PARTING.join([*(t or b"" for t in texts), b""]).translate(SPACES)
    raw = np.frombuffer(text, np.uint8)
    hashes, firsts, ends = word_hashes(text)
    doc = np.searchsorted(np.cumsum([len(t or b"") + len(PARTING) for t in texts]), firsts, "right")
    stop = np.isin(raw[ends - 1], STOPS)
    sentence = np.cumsum(stop) - stop

    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    if like.clean is None:
        like.clean = np.zeros(CLEAN_PLACES, np.uint64)
    place = (distinct & np.uint64(CLEAN_PLACES - 1)).astype(np.int64)
    new = np.flatnonzero(like.clean[place] != distinct)
    new = new[np.argsort((ends - firsts)[first[new]], kind="stable")]
    near, values, i = np.full(len(distinct), -1), [np.zeros((0, len(like.landmarks)))], 0
    while i < len(new):
        step = max(1, min(4096, (1 << 18) // int((ends - firsts)[first[new[min(i + 4095, len(new) - 1)]]])))
        part = new[i: i + step]
        found = like(letters_of(raw, firsts[first[part]], ends[first[part]]))
        hit = np.flatnonzero(found.any(axis=1))
        near[part[hit]] = sum(map(len, values)) + np.arange(len(hit))
        values.append(found[hit])
        i += step
    harmless = new[near[new] < 0]
    like.clean[place[harmless]] = distinct[harmless]
    value, hits = near[which], np.flatnonzero(near[which] >= 0)
    value = value[hits]

    edges = np.flatnonzero(np.diff(np.concatenate([[False], ends - firsts == 1, [False]]).astype(np.int8)))
    runs = [(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a > 3]
    if runs:
        found = like(letter_rows([raw[firsts[a:b]].tobytes() for a, b in runs]))
        value = np.concatenate([value, sum(map(len, values)) + np.arange(len(runs))])
        hits = np.concatenate([hits, [a for a, _ in runs]])
        values.append(found)
        order = np.argsort(hits, kind="stable")
        value, hits = value[order], hits[order]

    out = np.zeros((len(texts), len(like.landmarks)))
    if len(hits):
        begins = np.flatnonzero(np.diff(sentence[hits], prepend=-1))
        found = np.maximum.reduceat(np.concatenate(values)[value], begins)
        order = np.argsort(found.sum(1), kind="stable")  # the nearest sentence of a text is written last
        for i in order:
            out[doc[hits[begins[i]]]] = found[i]
    return out


def piece_counts(rows: DataFrame) -> DataFrame:
    """In how many texts with label y = 1, and with 0, each word and each five-letter beginning occurs.

    Words of under four letters are left out: they hold one subsequence at
    most, which many harmless words share.
    """
    def run(batches):
        for b in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words = {w.strip(MARKS) for w in (text or b"").lower().split()}
                counts[int(y)].update({p for w in words for p in (w[:REACH], w[:5]) if len(p) > 3})
            pieces = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), *(pa.array([counts[y][p] for p in pieces], pa.int64()) for y in (1, 0))],
                                             ["piece", "ones", "zeros"])

    return rows.mapInArrow(run, "piece binary, ones long, zeros long").groupBy("piece").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))


@dataclass
class Machine:
    """A fitted model; ``score`` gives the chance of label 1 for landmark values."""

    like: Likeness | None
    whiten: np.ndarray | None = None
    weights: np.ndarray | None = None
    slope: tuple[float, float] = (0.0, 0.0)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x @ self.whiten, np.ones((len(x), 1))]) @ self.weights

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        margin = self.margin(telling_sentences(texts, self.like)) if self.like else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope[0] * margin + self.slope[1], -30, 30)))


def support_vectors(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 1500) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, both labels counting alike, by accelerated gradient."""
    sign, share = 2 * y - 1, np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    pace = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        step = ahead + pace * (2 * x.T @ (share * sign * slack) - penalty * ahead)
        ahead, w = step + i / (i + 3) * (step - w), step
    return w


def calibrated(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into chances, by Newton's method on the logistic loss."""
    goal = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    x, w = np.stack([margin, np.ones(len(y))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - goal) + 1e-3 * (w - [1, 0]))
    return float(w[0]), float(w[1])


def fit(rows: DataFrame) -> Machine:
    """Fit on at most SAMPLE rows (text: binary, y: 0 or 1). With one label only, every score is that label's chance."""
    total = {int(r.y): r["count"] for r in rows.groupBy("y").count().collect()}
    ones, zeros = total.get(1, 0), total.get(0, 0)
    if not ones or not zeros:
        return Machine(None, slope=(0.0, float(np.log((ones + 0.5) / (zeros + 0.5)))))
    in_ones, in_zeros, in_all = F.col("ones") / ones, F.col("zeros") / zeros, (F.col("ones") + F.col("zeros")) / (ones + zeros)
    worth = in_ones * F.log((F.col("ones") + 0.5) / ones / ((F.col("zeros") + 0.5) / zeros))
    sure = (in_ones - in_zeros) / F.sqrt(F.greatest(in_all * (1 - in_all), F.lit(1e-9)) * (1 / ones + 1 / zeros))
    pieces = piece_counts(rows).where((F.col("ones") > 1) & (in_ones > 4 * in_zeros) & (sure > SURE))
    ranked = [bytes(r.piece) for r in pieces.orderBy(worth.desc(), "piece").limit(8 * LANDMARKS).collect()]
    chosen: list[bytes] = []
    for word in ranked:
        if len(chosen) < LANDMARKS and letter_rows([word])[0, 2] and (not chosen or Likeness(chosen)(letter_rows([word])).max() < 0.8):
            chosen.append(word)
    if not chosen:
        return Machine(None, slope=(0.0, float(np.log(ones / zeros))))
    machine = Machine(Likeness(chosen))
    kernel = machine.like(letter_rows(chosen))
    value, vector = np.linalg.eigh((kernel + kernel.T) / 2)
    machine.whiten = vector / np.sqrt(np.maximum(value, 1e-2))

    def run(batches):
        for b in batches:
            x = telling_sentences(b.column(0).to_pylist(), machine.like)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), b.column(1)], ["x", "y"])

    found = rows.mapInArrow(run, "x array<double>, y double").toPandas()  # SAMPLE rows at most
    x, y = np.stack(found.x), found.y.to_numpy()
    machine.weights = support_vectors(np.hstack([x @ machine.whiten, np.ones((len(x), 1))]), y)
    machine.slope = calibrated(machine.margin(x), y)
    return machine


def score_column(docs: DataFrame, machine: Machine, text_col: str = "text") -> Column:
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return run(F.col(text_col).cast("binary"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher: more likely toxic) and predicted (0 or 1).

    Learns from ``sample`` labelled documents at most, chosen by a hash of
    their id, and never from the third that is held out by the CRC-32 of
    doc_id. Null and empty texts are scored like any text without a known
    insult. A row without a doc_id is scored and counts as held out. Repeated
    rows come back as often as they went in; other columns are never read.
    """
    small_batches(docs.sparkSession)
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out(3, 1)).select("doc_id", F.col("toxic").cast("double").alias("y"))
             .orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = kept(docs.join(F.broadcast(known), "doc_id").select(F.col("text").cast("binary").alias("text"), "y"), "labelled")
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(3, 1).alias("held_out"),
                         score_column(docs, fit(rows)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
