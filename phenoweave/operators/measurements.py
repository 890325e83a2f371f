"""Measurement rows as the converter reads them: projection, term lookups, row numbers.

The three concept lookups (assay, unit, value) share one term table restricted to the
concepts the measurements use; see :mod:`phenoweave.operators.vocabulary`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoweave.operators.ordering import numbered_within
from phenoweave.operators.vocabulary import attach_term, terms_for

ROW_GROUP = ("person_id", "measurement_datetime", "visit_occurrence_id")


def measurement_projection(m: DataFrame) -> DataFrame:
    """Source columns under the converter's names; the source text becomes ``value_label``."""
    return m.select(
        "measurement_id",
        "person_id",
        "measurement_concept_id",
        "value_as_number",
        "value_as_concept_id",
        F.col("value_source_value").alias("value_label"),
        "range_low",
        "range_high",
        "measurement_datetime",
        "unit_concept_id",
        "unit_source_value",
        "visit_occurrence_id",
    )


def has_value():
    """Rows with a number or any source text (empty text and 0 count as present)."""
    return F.col("value_as_number").isNotNull() | F.col("value_source_value").isNotNull()


def measurement_value_filter(m: DataFrame) -> DataFrame:
    return m.where(has_value())


def measurement_row_number(m: DataFrame) -> DataFrame:
    """``row_number`` within (person, time, visit) by ascending id, and the group's size.

    Partitioning on all three keys spreads a person with a long history over many tasks; a
    single group of very many rows is numbered in id ranges instead.
    """
    slim = m.select("measurement_id", *ROW_GROUP)
    numbered = numbered_within(
        slim, list(ROW_GROUP), "measurement_id", "row_number", "group_size", lead_rows=m.select("person_id")
    )
    return numbered.select("measurement_id", "person_id", "row_number", "group_size")


def resolve_terms(m: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds ``assay_id/label``, ``unit_id/label``, ``unit_concept_id`` match and ``value_id/label``.

    ``value_label`` is the concept's name here; documents label coded values with the
    source text instead.
    """
    out = attach_term(m, terms, "measurement_concept_id", "assay")
    out = attach_term(out, terms, "unit_concept_id", "unit", keep_concept_id=True)
    out = attach_term(out, terms, "value_as_concept_id", "value")
    return out.withColumnRenamed("value_label", "value_concept_label")


def assay_lookup(m: DataFrame, concept: DataFrame) -> DataFrame:
    terms = terms_for(concept, m, "measurement_concept_id")
    return attach_term(m.select("measurement_id", "measurement_concept_id"), terms, "measurement_concept_id", "assay")


def unit_lookup(m: DataFrame, concept: DataFrame) -> DataFrame:
    terms = terms_for(concept, m, "unit_concept_id")
    out = attach_term(m.select("measurement_id", "unit_concept_id"), terms, "unit_concept_id", "unit", keep_concept_id=True)
    return out.select("measurement_id", "unit_id", "unit_label", F.col("unit_matched_concept_id").alias("concept_id"))


def value_lookup(m: DataFrame, concept: DataFrame) -> DataFrame:
    terms = terms_for(concept, m, "value_as_concept_id")
    out = attach_term(m.select("measurement_id", "value_as_concept_id"), terms, "value_as_concept_id", "value")
    return out.select("measurement_id", "value_as_concept_id", "value_id")


def measurements(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Every measurement with its terms resolved and its row number; none dropped.

    Rows are numbered first, so that the shuffle does not carry the terms.
    """
    terms = terms_for(concept, m, "measurement_concept_id", "unit_concept_id", "value_as_concept_id")
    numbered = numbered_within(m, list(ROW_GROUP), "measurement_id", lead_rows=m.select("person_id"))
    resolved = resolve_terms(numbered, terms)
    return resolved.select(
        "measurement_id",
        "person_id",
        "measurement_concept_id",
        "assay_id",
        "assay_label",
        "value_as_number",
        "value_id",
        F.col("value_source_value").alias("value_label"),
        "range_low",
        "range_high",
        "measurement_datetime",
        "unit_id",
        "unit_label",
        F.col("unit_matched_concept_id").alias("concept_id"),
        "unit_source_value",
        "visit_occurrence_id",
        "row_number",
    )


def cohort_members(cohort: DataFrame, cohort_definition_id: int) -> DataFrame:
    """Distinct subject ids of one cohort definition; dates and repeats do not matter."""
    return (
        cohort.where(F.col("cohort_definition_id") == F.lit(int(cohort_definition_id)))
        .select(F.col("subject_id").alias("person_id"))
        .distinct()
    )


def cohort_filter(m: DataFrame, cohort: DataFrame, cohort_definition_id: int) -> DataFrame:
    """Measurement rows of cohort members, unchanged; repeated memberships never multiply rows."""
    return m.join(cohort_members(cohort, cohort_definition_id), "person_id", "left_semi")


_TERMS = """
terms AS (SELECT concept_id, concat(coalesce(vocabulary_id, ''), ':', coalesce(concept_code, '')) AS term_id,
                 concept_name AS term_label FROM concept)
"""

MEASUREMENTS_SQL = "WITH " + _TERMS + """
SELECT m.measurement_id, m.person_id, m.measurement_concept_id,
       coalesce(a.term_id, ':') AS assay_id, a.term_label AS assay_label,
       m.value_as_number, coalesce(v.term_id, ':') AS value_id, m.value_source_value AS value_label,
       m.range_low, m.range_high, m.measurement_datetime,
       coalesce(u.term_id, ':') AS unit_id, u.term_label AS unit_label, u.concept_id AS concept_id,
       m.unit_source_value, m.visit_occurrence_id,
       CAST(row_number() OVER (PARTITION BY m.person_id, m.measurement_datetime, m.visit_occurrence_id
                               ORDER BY m.measurement_id) AS INTEGER) AS row_number
FROM measurement m
LEFT JOIN terms a ON a.concept_id = m.measurement_concept_id
LEFT JOIN terms u ON u.concept_id = m.unit_concept_id
LEFT JOIN terms v ON v.concept_id = m.value_as_concept_id
"""

ASSAY_LOOKUP_SQL = "WITH " + _TERMS + """
SELECT m.measurement_id, m.measurement_concept_id, coalesce(a.term_id, ':') AS assay_id, a.term_label AS assay_label
FROM measurement m LEFT JOIN terms a ON a.concept_id = m.measurement_concept_id
"""

UNIT_LOOKUP_SQL = "WITH " + _TERMS + """
SELECT m.measurement_id, coalesce(u.term_id, ':') AS unit_id, u.term_label AS unit_label, u.concept_id AS concept_id
FROM measurement m LEFT JOIN terms u ON u.concept_id = m.unit_concept_id
"""

VALUE_LOOKUP_SQL = "WITH " + _TERMS + """
SELECT m.measurement_id, m.value_as_concept_id, coalesce(v.term_id, ':') AS value_id
FROM measurement m LEFT JOIN terms v ON v.concept_id = m.value_as_concept_id
"""

MEASUREMENT_ROW_NUMBER_SQL = """
SELECT measurement_id, person_id,
       CAST(row_number() OVER (PARTITION BY person_id, measurement_datetime, visit_occurrence_id
                               ORDER BY measurement_id) AS INTEGER) AS row_number,
       CAST(count(*) OVER (PARTITION BY person_id, measurement_datetime, visit_occurrence_id) AS INTEGER) AS group_size
FROM measurement
"""

MEASUREMENT_PROJECTION_SQL = """
SELECT measurement_id, person_id, measurement_concept_id, value_as_number, value_as_concept_id,
       value_source_value AS value_label, range_low, range_high, measurement_datetime,
       unit_concept_id, unit_source_value, visit_occurrence_id
FROM measurement
"""

MEASUREMENT_VALUE_FILTER_SQL = """
SELECT measurement_id, person_id, value_as_number, value_as_concept_id, value_source_value
FROM measurement WHERE value_as_number IS NOT NULL OR value_source_value IS NOT NULL
"""

COHORT_FILTER_SQL = """
SELECT measurement_id, person_id, measurement_concept_id, measurement_datetime, value_as_number, value_source_value
FROM measurement
WHERE person_id IN (
  SELECT subject_id FROM cohort WHERE cohort_definition_id = (
    SELECT cohort_definition_id FROM cohort GROUP BY cohort_definition_id
    ORDER BY count(*) DESC, cohort_definition_id ASC LIMIT 1))
"""
