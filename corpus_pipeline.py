"""From raw documents to packed training sequences, one stage after the other.

Every stage takes and returns the columns of ``documents``; the last returns where each piece of
each document lies in the training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoweave.llm import packing, passages, personal_data, quality_rules, simhash
from phenoweave.session import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    return passages.without_repeats(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    redacted = docs.withColumn("text", personal_data.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        redacted = redacted.withColumn("n_chars", F.length("text").cast(kind))
    return redacted.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each result is written and read again."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
