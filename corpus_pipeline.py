"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, lines that recur across documents go, one document
of each group of near duplicates stays, documents that repeat the benchmark go,
and what is left is packed into sequences. ``run`` applies the stages; each
result is stored as Parquet and is the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import packing, phrases, quality, simhash, templates, tokens
from meteoflow.llm.common import kept, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, table(spark, folder, "labels"))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents; ``n_chars`` follows the text."""
    cleaned = templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that don't repeat the benchmark."""
    return phrases.drop_contaminated(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens with their place in training sequences; ``packing.sequences`` joins them."""
    return packing.pack_documents(docs, tokens.tokenizer(spark, "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
