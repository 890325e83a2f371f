"""Death facts: known persons' death rows, their resolved causes, and the fact a document keeps.

Death rows of persons absent from ``person`` are removed with a semi-join (never an outer
join, which would keep them when there is no cohort filter). Rows that resolve to the same
person, time, cause id and label are one fact, whatever cause concept id they carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoweave.operators.persons import DECEASED
from phenoweave.operators.vocabulary import terms_for


def deceased_person_join(person: DataFrame, death: DataFrame) -> DataFrame:
    """Death rows whose person exists in ``person``, unchanged and as often as they occur."""
    return death.join(person.select("person_id"), "person_id", "left_semi")


def death_cause_lookup(death: DataFrame, concept: DataFrame) -> DataFrame:
    """Each death row with its cause's compact id (NULL without a match or code) and label."""
    terms = terms_for(concept, death, "cause_concept_id")
    t = terms.alias("_cause")
    joined = death.join(t, death["cause_concept_id"] == F.col("_cause.concept_id"), "left")
    return joined.select(
        death["person_id"],
        death["death_date"],
        death["death_datetime"],
        death["cause_concept_id"],
        F.col("_cause.term_code_id").alias("cause_of_death_id"),
        F.col("_cause.term_label").alias("cause_of_death_label"),
    )


def distinct_deaths(person: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    """Distinct death facts of known persons with their resolved cause; vital status 2."""
    resolved = death_cause_lookup(deceased_person_join(person, death), concept)
    return resolved.select(
        "person_id",
        F.lit(DECEASED).alias("vital_status"),
        F.col("death_datetime").alias("time_of_death"),
        "cause_of_death_id",
        "cause_of_death_label",
    ).distinct()


def first_record_per_person(facts: DataFrame) -> DataFrame:
    """One fact per person: least time, then cause id, then label, NULLs last in each.

    A struct minimum is an ordinary aggregate, combined on the map side, so a person with
    many conflicting rows is reduced without sorting their rows in one task.
    """
    key = F.struct(
        F.col("time_of_death").isNull().alias("k1"),
        F.col("time_of_death").alias("k2"),
        F.col("cause_of_death_id").isNull().alias("k3"),
        F.col("cause_of_death_id").alias("k4"),
        F.col("cause_of_death_label").isNull().alias("k5"),
        F.col("cause_of_death_label").alias("k6"),
    )
    chosen = facts.groupBy("person_id").agg(
        F.min(key).alias("_k"), F.count(F.lit(1)).cast("int").alias("n_facts")
    )
    return chosen.select(
        "person_id",
        F.col("_k.k2").alias("time_of_death"),
        F.col("_k.k4").alias("cause_of_death_id"),
        F.col("_k.k6").alias("cause_of_death_label"),
        "n_facts",
    )


def vital_statuses(person: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    """Distinct death facts of known persons; the condition table never changes them."""
    return distinct_deaths(person, death, concept)


def death_condition_join(person: DataFrame, death: DataFrame, conditions: DataFrame) -> DataFrame:
    """Known persons' death rows matched to their conditions of the cause's concept.

    Only conditions whose concept is some cause of death can match; the distinct cause ids
    are few, so the (large) condition table is cut down by a semi-join on them before it is
    shuffled to meet the deaths.
    """
    d = deceased_person_join(person, death).select("person_id", "death_datetime", "cause_concept_id")
    causes = d.select(F.col("cause_concept_id").alias("condition_concept_id")).where(F.col("condition_concept_id").isNotNull()).distinct()
    c = conditions.join(causes, "condition_concept_id", "left_semi").select(
        F.col("person_id").alias("_c_person_id"),
        F.col("condition_concept_id").alias("_c_concept_id"),
        "condition_occurrence_id",
        "condition_start_date",
    )
    joined = d.join(
        c,
        (d["person_id"] == c["_c_person_id"]) & (d["cause_concept_id"] == c["_c_concept_id"]),
        "left",
    )
    return joined.select(
        "person_id", "death_datetime", "cause_concept_id", "condition_occurrence_id", "condition_start_date"
    )


def conflicting_death_records(person: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    """Known persons with two or more distinct death facts, and the fact a document keeps."""
    facts = distinct_deaths(person, death, concept)
    spread = facts.groupBy("person_id").agg(
        F.min("time_of_death").alias("first_time"), F.max("time_of_death").alias("last_time")
    )
    chosen = first_record_per_person(facts).where(F.col("n_facts") >= 2)
    return chosen.join(spread, "person_id").select(
        "person_id",
        "n_facts",
        "first_time",
        "last_time",
        F.col("time_of_death").alias("chosen_time"),
        F.col("cause_of_death_id").alias("chosen_cause_id"),
    )


_DISTINCT_DEATHS_CTE = """
known_deaths AS (
  SELECT d.* FROM death d WHERE d.person_id IN (SELECT person_id FROM person)),
distinct_deaths AS (
  SELECT DISTINCT d.person_id, 2 AS vital_status, d.death_datetime AS time_of_death,
         CASE WHEN c.concept_code IS NOT NULL
              THEN concat(coalesce(c.vocabulary_id, ''), ':', c.concept_code) END AS cause_of_death_id,
         c.concept_name AS cause_of_death_label
  FROM known_deaths d LEFT JOIN concept c ON c.concept_id = d.cause_concept_id),
first_facts AS (
  SELECT person_id, time_of_death, cause_of_death_id, cause_of_death_label, n_facts FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY time_of_death ASC NULLS LAST,
                                 cause_of_death_id ASC NULLS LAST, cause_of_death_label ASC NULLS LAST) AS rn,
              count(*) OVER (PARTITION BY person_id) AS n_facts
    FROM distinct_deaths) WHERE rn = 1)
"""

DISTINCT_DEATHS_SQL = "WITH " + _DISTINCT_DEATHS_CTE + "SELECT * FROM distinct_deaths"

FIRST_RECORD_PER_PERSON_SQL = "WITH " + _DISTINCT_DEATHS_CTE + "SELECT * FROM first_facts"

DECEASED_PERSON_JOIN_SQL = """
SELECT person_id, death_date, death_datetime, cause_concept_id
FROM death WHERE person_id IN (SELECT person_id FROM person)
"""

DEATH_CAUSE_LOOKUP_SQL = """
SELECT d.person_id, d.death_datetime, d.cause_concept_id,
       CASE WHEN c.concept_code IS NOT NULL
            THEN concat(coalesce(c.vocabulary_id, ''), ':', c.concept_code) END AS cause_of_death_id,
       c.concept_name AS cause_of_death_label
FROM death d LEFT JOIN concept c ON c.concept_id = d.cause_concept_id
"""

DEATH_CONDITION_JOIN_SQL = """
SELECT d.person_id, d.death_datetime, d.cause_concept_id, co.condition_occurrence_id, co.condition_start_date
FROM (SELECT * FROM death WHERE person_id IN (SELECT person_id FROM person)) d
LEFT JOIN condition_occurrence co
  ON co.person_id = d.person_id AND co.condition_concept_id = d.cause_concept_id
"""

CONFLICTING_DEATH_RECORDS_SQL = "WITH " + _DISTINCT_DEATHS_CTE + """
SELECT f.person_id, CAST(f.n_facts AS INTEGER) AS n_facts, s.first_time, s.last_time,
       f.time_of_death AS chosen_time, f.cause_of_death_id AS chosen_cause_id
FROM first_facts f
JOIN (SELECT person_id, min(time_of_death) AS first_time, max(time_of_death) AS last_time
      FROM distinct_deaths GROUP BY person_id) s ON s.person_id = f.person_id
WHERE f.n_facts >= 2
"""
