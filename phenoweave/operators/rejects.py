"""Rules that decide which source rows a document can use, and the rejected-rows table.

A measurement is judged by the first rule that applies, in this order:

1. ``no_value``             neither a number nor source text
2. ``unmapped_assay``       the assay concept is missing or has no name
3. ``missing_source_value`` a number, but no source text to report it from
4. ``bad_number``           a number whose source text does not parse
5. ``unmapped_unit``        a number whose unit concept is missing or has no name

A death is judged on the fact a document keeps: ``unlabelled_cause`` when its cause has an
id but no label (the cause is then left out). With a cohort, each member absent from
``person`` gives ``unknown_person``. The rules are one ``when`` chain over joined columns,
so classification is a narrow, codegen-friendly projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.functions.numbers import parse_number
from phenoweave.operators.deaths import distinct_deaths, first_record_per_person
from phenoweave.operators.vocabulary import attach_term, terms_for

REASONS = ("no_value", "unmapped_assay", "missing_source_value", "bad_number", "unmapped_unit")

REJECTED_SCHEMA_COLUMNS = ("person_id", "source_table", "measurement_id", "reason")


def measurement_reason(number: Column, text: Column, parsed: Column, assay_label: Column, unit_label: Column) -> Column:
    """The first rule a measurement breaks, or NULL when it is kept."""
    return (
        F.when(number.isNull() & text.isNull(), F.lit("no_value"))
        .when(assay_label.isNull(), F.lit("unmapped_assay"))
        .when(number.isNotNull() & text.isNull(), F.lit("missing_source_value"))
        .when(number.isNotNull() & parsed.isNull(), F.lit("bad_number"))
        .when(number.isNotNull() & unit_label.isNull(), F.lit("unmapped_unit"))
    )


def classify(
    m: DataFrame, concept: DataFrame, with_value_terms: bool = True, terms: DataFrame | None = None
) -> DataFrame:
    """Measurements with resolved terms, the reported ``value`` and the rejection ``reason``.

    ``value`` is the source text parsed as a number (the text wins over the stored number);
    ``reason`` is NULL for rows a document keeps. ``terms`` may supply a prepared term table
    (as :func:`phenoweave.operators.vocabulary.concept_terms` builds), which a streaming
    ``m`` needs: the vocabulary is then a static side of a stream-static join.
    """
    ids = ["measurement_concept_id", "unit_concept_id"] + (["value_as_concept_id"] if with_value_terms else [])
    if terms is None:
        terms = terms_for(concept, m, *ids)
    out = attach_term(m, terms, "measurement_concept_id", "assay")
    out = attach_term(out, terms, "unit_concept_id", "unit")
    if with_value_terms:
        out = attach_term(out, terms, "value_as_concept_id", "value").drop("value_label")
    parsed = parse_number(F.col("value_source_value"))
    out = out.withColumn("value", F.when(F.col("value_as_number").isNotNull(), parsed))
    return out.withColumn(
        "reason",
        measurement_reason(
            F.col("value_as_number"), F.col("value_source_value"), F.col("value"), F.col("assay_label"), F.col("unit_label")
        ),
    )


def kept(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def measurement_rejections(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "person_id", F.lit("measurement").alias("source_table"), "measurement_id", "reason"
    )


def death_rejections(first_facts: DataFrame) -> DataFrame:
    """``unlabelled_cause`` for each person whose kept fact has a cause id but no label."""
    return first_facts.where(
        F.col("cause_of_death_id").isNotNull() & F.col("cause_of_death_label").isNull()
    ).select(
        "person_id",
        F.lit("death").alias("source_table"),
        F.lit(None).cast("bigint").alias("measurement_id"),
        F.lit("unlabelled_cause").alias("reason"),
    )


def unknown_person_rejections(person: DataFrame, members: DataFrame) -> DataFrame:
    """``unknown_person`` for each cohort member (``person_id`` column) absent from ``person``."""
    return members.select("person_id").distinct().join(person.select("person_id"), "person_id", "left_anti").select(
        "person_id",
        F.lit("person").alias("source_table"),
        F.lit(None).cast("bigint").alias("measurement_id"),
        F.lit("unknown_person").alias("reason"),
    )


def rejected_rows(
    person: DataFrame,
    death: DataFrame,
    concept: DataFrame,
    measurement: DataFrame,
    members: DataFrame | None = None,
) -> DataFrame:
    """Every source row the conversion cannot use, with the first reason that applies.

    ``members`` (a frame with ``person_id``) restricts persons to a cohort: only its
    members' rows are judged, and members absent from ``person`` are reported.
    """
    m = measurement
    d = death
    if members is not None:
        ids = members.select("person_id").distinct()
        m = m.join(ids, "person_id", "left_semi")
        d = d.join(ids, "person_id", "left_semi")
    out = measurement_rejections(classify(m, concept, with_value_terms=False))
    out = out.unionByName(death_rejections(first_record_per_person(distinct_deaths(person, d, concept))))
    if members is not None:
        out = out.unionByName(unknown_person_rejections(person, members))
    return out


def rejection_summary(person: DataFrame, death: DataFrame, concept: DataFrame, measurement: DataFrame) -> DataFrame:
    """Rejected rows counted by table and reason, with affected persons and share of the table."""
    rejected = rejected_rows(person, death, concept, measurement)
    counts = rejected.groupBy("source_table", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("person_id").alias("n_persons")
    )
    sizes = measurement.agg(F.count(F.lit(1)).alias("n")).select(F.lit("measurement").alias("source_table"), "n")
    sizes = sizes.unionByName(person.agg(F.count(F.lit(1)).alias("n")).select(F.lit("death").alias("source_table"), "n"))
    return counts.join(F.broadcast(sizes), "source_table", "left").select(
        "source_table",
        "reason",
        "n_rows",
        "n_persons",
        (F.col("n_rows") / F.col("n")).alias("share"),
    )


# Reference SQL: the same rules over DuckDB views of the tables.
NUMBER_SQL = (
    r"CASE WHEN regexp_matches(value_source_value, '^\s*([+-]?(?:[0-9]+|(?:[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))\s*$') "
    r"AND isfinite(TRY_CAST(trim(value_source_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) "
    r"THEN TRY_CAST(trim(value_source_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END"
)

CLASSIFIED_CTE = f"""
terms AS (SELECT concept_id, concat(coalesce(vocabulary_id, ''), ':', coalesce(concept_code, '')) AS term_id,
                 concept_name AS term_label FROM concept),
parsed AS (SELECT m.*, CASE WHEN value_as_number IS NOT NULL THEN {NUMBER_SQL} END AS value FROM measurement m),
classified AS (
  SELECT m.*, coalesce(a.term_id, ':') AS assay_id, a.term_label AS assay_label,
         coalesce(u.term_id, ':') AS unit_id, u.term_label AS unit_label,
         coalesce(v.term_id, ':') AS value_id,
         CASE WHEN m.value_as_number IS NULL AND m.value_source_value IS NULL THEN 'no_value'
              WHEN a.term_label IS NULL THEN 'unmapped_assay'
              WHEN m.value_as_number IS NOT NULL AND m.value_source_value IS NULL THEN 'missing_source_value'
              WHEN m.value_as_number IS NOT NULL AND m.value IS NULL THEN 'bad_number'
              WHEN m.value_as_number IS NOT NULL AND u.term_label IS NULL THEN 'unmapped_unit' END AS reason
  FROM parsed m
  LEFT JOIN terms a ON a.concept_id = m.measurement_concept_id
  LEFT JOIN terms u ON u.concept_id = m.unit_concept_id
  LEFT JOIN terms v ON v.concept_id = m.value_as_concept_id)
"""

FIRST_FACTS_CTE = """
known_deaths AS (SELECT d.* FROM death d WHERE d.person_id IN (SELECT person_id FROM person)),
distinct_deaths AS (
  SELECT DISTINCT d.person_id, d.death_datetime AS time_of_death,
         CASE WHEN c.concept_code IS NOT NULL
              THEN concat(coalesce(c.vocabulary_id, ''), ':', c.concept_code) END AS cause_of_death_id,
         c.concept_name AS cause_of_death_label
  FROM known_deaths d LEFT JOIN concept c ON c.concept_id = d.cause_concept_id),
first_facts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY time_of_death ASC NULLS LAST,
                                 cause_of_death_id ASC NULLS LAST, cause_of_death_label ASC NULLS LAST) AS rn
    FROM distinct_deaths) WHERE rn = 1)
"""

REJECTED_ROWS_SQL = "WITH " + CLASSIFIED_CTE + "," + FIRST_FACTS_CTE + """
SELECT person_id, 'measurement' AS source_table, measurement_id, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT person_id, 'death', CAST(NULL AS BIGINT), 'unlabelled_cause' FROM first_facts
WHERE cause_of_death_id IS NOT NULL AND cause_of_death_label IS NULL
"""

REJECTION_SUMMARY_SQL = "WITH rejected AS (" + REJECTED_ROWS_SQL + """)
SELECT source_table, reason, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
       count(*) / CASE WHEN source_table = 'measurement' THEN (SELECT count(*) FROM measurement)
                       ELSE (SELECT count(*) FROM person) END AS share
FROM rejected GROUP BY source_table, reason
"""

SOURCE_VALUE_NUMBER_SQL = f"""
SELECT measurement_id, value_as_number, value_source_value, {NUMBER_SQL} AS parsed,
       CASE WHEN ({NUMBER_SQL}) IS NOT NULL THEN ({NUMBER_SQL}) = value_as_number END AS agrees
FROM measurement WHERE value_as_number IS NOT NULL
"""
