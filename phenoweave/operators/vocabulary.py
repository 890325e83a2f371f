"""Resolve concept ids to ontology terms.

A full vocabulary holds millions of concepts, but a fact table references only a small
share of them. :func:`terms_for` first semi-joins the vocabulary to the ids the facts use
(a distinct over a few id columns, combined on the map side) and writes the result once, so
Spark knows its true size when it plans the lookups: under
``spark.sql.autoBroadcastJoinThreshold`` the terms are broadcast and the facts stay where they
are; above it the lookup is a sort-merge join, where adaptive execution splits hot keys such as
``0`` or a common unit.

Every lookup of one fact table joins the same projected term table, so Spark builds and
broadcasts it once and reuses the exchange for the assay, unit and value lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.functions.curie import curie, nullable_curie
from phenoweave.session import written

UNMATCHED_ID = ":"


def concept_terms(concept: DataFrame) -> DataFrame:
    """``concept_id`` with its compact id (never NULL), nullable id and label."""
    return concept.select(
        "concept_id",
        curie(F.col("vocabulary_id"), F.col("concept_code")).alias("term_id"),
        nullable_curie(F.col("vocabulary_id"), F.col("concept_code")).alias("term_code_id"),
        F.col("concept_name").alias("term_label"),
    )


def terms_for(concept: DataFrame, facts: DataFrame, *id_columns: str) -> DataFrame:
    """Terms of only the concepts that ``facts`` references in ``id_columns``, written once."""
    used = (
        facts.select(F.explode(F.array(*[F.col(c) for c in id_columns])).alias("concept_id"))
        .where(F.col("concept_id").isNotNull())
        .distinct()
    )
    return written(concept_terms(concept.join(used, "concept_id", "left_semi")))


def attach_term(facts: DataFrame, terms: DataFrame, key: str, prefix: str, keep_concept_id: bool = False) -> DataFrame:
    """Left-join ``terms`` on ``facts[key]`` and add ``<prefix>_id`` and ``<prefix>_label``.

    An unmatched key (NULL included) gives id ``':'`` and a NULL label. With
    ``keep_concept_id`` the matched concept's id is added as ``<prefix>_matched_concept_id``.
    """
    t = terms.alias(f"_{prefix}")
    joined = facts.join(t, facts[key] == F.col(f"_{prefix}.concept_id"), "left")
    extra: list[Column] = [
        F.coalesce(F.col(f"_{prefix}.term_id"), F.lit(UNMATCHED_ID)).alias(f"{prefix}_id"),
        F.col(f"_{prefix}.term_label").alias(f"{prefix}_label"),
    ]
    if keep_concept_id:
        extra.append(F.col(f"_{prefix}.concept_id").alias(f"{prefix}_matched_concept_id"))
    return joined.select(*[facts[c] for c in facts.columns], *extra)


def concept_curies(concept: DataFrame) -> DataFrame:
    """Every concept's compact id, NULL parts as empty text."""
    return concept.select("concept_id", curie(F.col("vocabulary_id"), F.col("concept_code")).alias("curie"))


def concept_nullable_curies(concept: DataFrame) -> DataFrame:
    """Every concept's compact id, NULL when it has no code."""
    return concept.select(
        "concept_id", nullable_curie(F.col("vocabulary_id"), F.col("concept_code")).alias("curie")
    )


CONCEPT_CURIE_SQL = """
SELECT concept_id, concat(coalesce(vocabulary_id, ''), ':', coalesce(concept_code, '')) AS curie
FROM concept
"""

NULLABLE_CURIE_SQL = """
SELECT concept_id,
       CASE WHEN concept_code IS NOT NULL
            THEN concat(coalesce(vocabulary_id, ''), ':', concept_code) END AS curie
FROM concept
"""
