"""The corpus operators bound to the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (
    collocations,
    licences,
    packing,
    passages,
    phrases,
    quality,
    repeats,
    simhash,
    templates,
    tokenfiles,
    tokens,
    topk,
    toxicity,
)
from meteoflow.llm.common import table
from meteoflow.session import fresh_work_dir


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word passages of the benchmark."""
    return phrases.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from its labels."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(table(spark, folder, "documents"), tokens.tokenizer(spark, "byte_bpe_50k.json"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return templates.drop_recurring_lines(table(spark, folder, "documents")).select("doc_id", "n_dropped", "text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word windows that earlier documents hold."""
    return passages.drop_repeated(table(spark, folder, "documents"), keep_text=False)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as Arrow token files and read back, one row each."""
    files = tokenfiles.write(table(spark, folder, "documents"), fresh_work_dir(spark, "token-files"),
                             tokens.tokenizer(spark, "word_bpe_49k.json"))
    return tokenfiles.read_documents(files)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, among all."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from its labels."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return licences.scan(table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any copy of a string of 200 bytes that occurs twice."""
    return repeats.drop_repeated_strings(table(spark, folder, "documents"), keep_first=False, keep_text=False)
