"""The jobs of this package over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoweave.llm import (
    byte_bpe,
    nearest_vectors,
    packing,
    passages,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from phenoweave.llm.labelled import labelled_sample


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return byte_bpe.encoded_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.packed_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), capacity=2048)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat, nearly or exactly, across documents."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by address rules and link graph."""
    return url_filter.judged_pages(_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), every=100, k=10)


def _held_out() -> Column:
    """True for the third of all documents that never teaches a score."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never teaches the scores."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    examples = labelled_sample(documents, labels.where(~_held_out()), "toxic", most=5_000)
    scores = toxicity.toxicity(documents, examples, threshold=0.7)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "evidence")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a third of the documents never teaches the scores."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    examples = labelled_sample(documents, labels.where(~_held_out()), "quality", most=20_000)
    scores = quality_classifier.quality(documents, examples, threshold=0.5)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
