"""Helpers shared by the corpus operators: tables, kept intermediate results, components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import fresh_work_dir

#: Rows per Arrow batch that Python tasks get. Texts may be long, so batches stay short.
BATCH_ROWS = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir``, or to ``path``, and return the stored table.

    Executors that are lost later take nothing with them, and the work before
    this point runs once however often the result is read.
    """
    spark = df.sparkSession
    path = path or fresh_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python tasks that get whole texts."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component in a graph of ``n`` nodes and edges a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (a, b): rows (node, root), root the smallest node.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to its smallest neighbour, then every smaller one. Both are an
    aggregation and a join on the node, so a hub is combined before the shuffle
    and a skewed join can be split. Nodes without an edge don't appear.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, seen = now.checkpoint(), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        now = (small.select("a", F.col("low").alias("b"))
               .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
               .distinct().checkpoint())
