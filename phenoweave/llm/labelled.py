"""A bounded sample of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int = 20_000) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents, or of all if there are fewer.

    ``label`` names the column of ``labels``. A hash of the id chooses, so the same documents are
    taken in every run. Rows without an id or a label are left out; of several labels of one id
    the smallest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
