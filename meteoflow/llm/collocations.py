"""Phrases whose words occur together more often than chance, found with an FM-index per shard.

Documents of one language are gathered into shards, each a sequence of word
numbers. An FM-index of a shard, sorted from both ends, extends the intervals
of all its phrases at once, to the right or to the left, and so lists every
phrase up to a length with its count. The counts are summed across shards;
phrases that stay rare overall go before anything else is computed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.common import kept, small_batches

#: Word characters by byte: A-Z in lower case, marks that end a piece as line feeds.
BYTES = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Stands between pieces; no UTF-8 text holds this byte.
END = b"\xff"
#: Words of a shard, about; phrases that one merging task gets, about.
SHARD, MERGED = 1 << 21, 1 << 21


def ordered(*keys: np.ndarray) -> np.ndarray:
    """Stable order of rows by the keys, the first one leading; keys are not negative."""
    n = len(keys[0])
    bits = [int(k.max()).bit_length() if n else 0 for k in keys]
    row = max(n - 1, 0).bit_length()
    if sum(bits) + row > 64:
        return np.lexsort(keys[::-1])
    packed = np.zeros(n, np.uint64)
    for k, b in zip(keys, bits, strict=True):
        packed = packed << np.uint64(b) | k.astype(np.uint64)
    packed = np.sort(packed << np.uint64(row) | np.arange(n, dtype=np.uint64))
    return (packed & np.uint64((1 << row) - 1)).astype(np.int64)


def heads(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows start a new combination of the keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


#: A million times a*a / (l*r), exact and rounded down.
SCORE = """cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))
    div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"""


class PhraseIndex:
    """FM-index of a sequence of word numbers in both directions; 0 parts pieces.

    A phrase has an interval in either direction's order: ``starts[0]`` among
    the contexts read to the right from its first word, ``starts[1]`` among
    those read to the left from its last.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.sides = []
        text = np.concatenate([np.zeros(1, np.int64), text, np.zeros(1, np.int64)])
        for t in (text, text[::-1]):
            padded = np.concatenate([t, np.zeros(depth, np.int64)])
            order = ordered(*(padded[d:d + len(t)] for d in range(depth)))
            before = t[order - 1]  # the transformed text: the word in front of every context
            jump = np.empty(len(t), np.int64)
            jump[ordered(before)] = np.arange(len(t))
            self.sides.append((before, jump))
        counts = np.bincount(text)
        self.words = np.flatnonzero(counts[1:])[:, None] + 1
        first = (np.cumsum(counts) - counts)[self.words[:, 0]]
        self.starts, self.counts = [first, first], counts[self.words[:, 0]]

    def extend(self, right: bool) -> None:
        """Replace every phrase by those that have one more word on one side."""
        (before, jump), other = self.sides[right], 1 - right
        own = np.repeat(np.arange(len(self.counts)), self.counts)
        offset = np.cumsum(self.counts) - self.counts
        rows = np.arange(len(own)) + (self.starts[right] - offset)[own]
        word = before[rows]
        order = ordered(own, word)
        own, word, rows = own[order], word[order], rows[order]
        new = heads(own, word)
        counts, own, word = np.diff(new, append=len(rows)), own[new], word[new]
        starts = [None, None]
        starts[right] = jump[rows[new]]
        starts[other] = self.starts[other][own] + new - offset[own]  # after the extensions by smaller words
        inside = word > 0
        self.starts = [s[inside] for s in starts]
        parts = [self.words[own[inside]], word[inside, None]]
        self.words, self.counts = np.concatenate(parts if right else parts[::-1], axis=1), counts[inside]


def shards(docs: DataFrame) -> DataFrame:
    """Stored word sequences (shard, lang, words, counts, text), ``text`` numbering ``words`` from 1 as 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId() << 32, 0
        held: dict[str, list] = {}

        def shard(lang: str) -> pa.RecordBatch:
            numbers, texts, _ = held.pop(lang)
            text = np.concatenate(texts)
            counts = np.bincount(text, minlength=len(numbers))[1:]
            return pa.RecordBatch.from_arrays(
                [pa.array([task + made]), pa.array([lang]), pa.array([[w.decode() for w in list(numbers)[1:]]], pa.list_(pa.string())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([text.tobytes()], pa.binary())],
                ["shard", "lang", "words", "counts", "text"])

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words = text.translate(BYTES).replace(b"\n", b" \xff ").split()
                if lang not in held:
                    numbers: dict[bytes, int] = defaultdict()
                    numbers.default_factory = numbers.__len__
                    numbers[END]  # the first number, 0
                    held[lang] = [numbers, [], 0]
                words.append(END)
                held[lang][1].append(np.fromiter(map(held[lang][0].__getitem__, words), np.int32, len(words)))
                held[lang][2] += len(words)
                if held[lang][2] >= SHARD:
                    yield shard(lang)
                    made += 1
            if sum(h[2] for h in held.values()) >= 2 * SHARD:
                for lang in list(held):
                    yield shard(lang)
                    made += 1
        for lang in list(held):
            yield shard(lang)
            made += 1

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return kept(rows.mapInArrow(run, "shard long, lang string, words array<string>, counts array<long>, text binary"), "word-shards")


def vocabulary(parts: DataFrame, min_count: int) -> DataFrame:
    """Stored words (id, lang, word, n, places) found ``min_count`` times or more in a language.

    ``id`` counts from 1 without gaps; ``places`` says where each shard lists the word.
    """
    words = parts.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    words = words.groupBy("lang", F.col("w.words").alias("word")).agg(
        F.sum("w.counts").alias("n"), F.collect_list(F.struct("shard", "at")).alias("places")).where(F.col("n") >= min_count)
    words = kept(words.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "vocabulary")
    tasks = words.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()  # one row for each task
    ends = np.cumsum([t["n"] for t in tasks]).tolist()
    shift = [(t["task"], end - t["n"] + 1) for t, end in zip(tasks, ends, strict=True)]
    first = words.sparkSession.createDataFrame(shift, "task int, first long")
    in_task = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return words.join(F.broadcast(first), "task").select((F.col("first") + in_task).cast("int").alias("id"), "lang", "word", "n", "places")


def phrase_counts(parts: DataFrame, words: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words found ``min_count`` times or more: (phrase, n), ``phrase`` a list of word ids."""
    ids = words.select("id", F.explode("places").alias("p")).groupBy("p.shard").agg(
        F.collect_list("id").alias("ids"), F.collect_list("p.at").alias("places"))
    total = parts.select(F.sum(F.octet_length("text") / 4)).first()[0] or 0
    n_parts = int(total * (longest - 1) // MERGED) + 1

    def enumerate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, n_words, own, places in zip(*b.columns, strict=True):
                # Words that are rare overall can't be part of a result, so they end a piece.
                own, places = own.values.to_numpy(), places.values.to_numpy()
                order = np.argsort(own)
                local = np.zeros(n_words.as_py() + 1, np.int64)
                local[places[order] + 1] = np.arange(1, len(own) + 1)
                own = own[order]
                index = PhraseIndex(local[np.frombuffer(text.as_buffer(), np.int32)], longest)
                for size in range(2, longest + 1):
                    index.extend(right=size % 2 == 0)
                    found = own[index.words - 1].astype(np.int32)
                    part = np.zeros(len(found), np.uint64)
                    for w in found.T:
                        part = (part ^ w.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                        part ^= part >> np.uint64(32)
                    part = (part % np.uint64(n_parts)).astype(np.int64)
                    order = ordered(part)
                    part = part[order]
                    cuts = np.append(heads(part), len(part))
                    found, counts = found[order], index.counts[order].astype(np.int32)
                    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[cuts[:-1]]), pa.array([size] * len(spans), pa.int32()),
                         pa.array([found[i:j].T.tobytes() for i, j in spans], pa.binary()),
                         pa.array([counts[i:j].tobytes() for i, j in spans], pa.binary())], ["part", "size", "phrases", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        phrases, sums = [], []
        for size in range(2, longest + 1):
            rows = group.filter(pa.compute.equal(group["size"], size))
            blocks = [np.frombuffer(p, np.int32).reshape(size, -1) for p in rows["phrases"].to_pylist()]
            if not blocks:
                continue
            found = np.concatenate(blocks, axis=1)
            counts = np.concatenate([np.frombuffer(c, np.int32) for c in rows["counts"].to_pylist()]).astype(np.int64)
            order = ordered(*found)
            found = found[:, order]
            new = heads(*found)
            total = np.add.reduceat(counts[order], new)
            often = total >= min_count
            phrases += found[:, new[often]].T.tolist()
            sums.append(total[often])
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int32())),
                         "n": pa.array(np.concatenate(sums) if sums else np.zeros(0, np.int64))})

    blocks = parts.join(ids, "shard").select("text", F.size("words"), "ids", "places").mapInArrow(
        enumerate_phrases, "part long, size int, phrases binary, counts binary")
    return kept(blocks.groupBy("part").applyInArrow(merge, "phrase array<int>, n long"), "phrases")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of every language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and parted by spaces and tabs; phrases don't
    reach over ``. , ; : ! ?`` or a line's end. ``a`` counts the phrase, ``l``
    and ``r`` the two parts of its weakest cut, ``n`` all words of the language,
    and ``score`` is a million times a*a / (l*r), rounded down. Phrases found
    fewer than ``min_count`` times don't take part, nor do those that lie inside
    a longer one with ``covered`` percent of their count or more. Ties go to the
    more frequent, then to the smaller phrase; repeated rows count each time.
    A null ``lang`` is ``und``, a null text is empty, other columns are ignored.
    """
    small_batches(docs.sparkSession)
    parts = shards(docs)
    words = vocabulary(parts, min_count)
    found = phrase_counts(parts, words, longest, min_count)
    counted = found.unionByName(words.select(F.array("id").alias("phrase"), "n"))

    size = F.size("phrase")
    part = F.slice("phrase", F.col("at"), F.col("size"))
    inside = (found.where(size > 2).select("phrase", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
              .select("phrase", "n", "size", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)).alias("at"))
              .groupBy(part.alias("phrase")).agg(F.max("n").alias("longer")))
    own = found.join(inside, "phrase", "left").where(F.expr(f"longer is null or 100 * longer < {int(covered)} * n"))

    cuts = own.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(counted.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
            .join(counted.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"))
    scored = cuts.withColumn("score", F.expr(SCORE)).groupBy("phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("s")).select(F.monotonically_increasing_id().alias("row"), "phrase", "s.*")
    lang = words.select(F.col("id").alias("first"), "lang")
    scored = scored.withColumn("first", F.col("phrase")[0]).join(lang, "first")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = kept(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("first", "place"), "best-phrases")

    text = scored.select("row", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    totals = parts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    return (scored.join(text, "row").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "text")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
