"""Person-level recodes and joins: projection, sex, vital status, last encounter.

Visits and death rows are reduced to one row per person *before* they meet ``person``
(partial aggregation on the map side), so repeated visits or deaths never multiply persons
and the join to ``person`` moves one small row per person rather than every visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Constant subject taxonomy: NCBI Taxonomy id and label of Homo sapiens.
TAXONOMY_ID = "NCBITaxon:9606"
TAXONOMY_LABEL = "human"

# OMOP gender concepts with a fixed meaning.
FEMALE_CONCEPT = 8532
MALE_CONCEPT = 8507

# Phenopacket Sex enum: code and name.
SEX_NAMES = {0: "UNKNOWN_SEX", 1: "FEMALE", 2: "MALE", 3: "OTHER_SEX"}

# Phenopacket VitalStatus.Status enum: code and name. ALIVE is never inferred.
VITAL_STATUS_NAMES = {0: "UNKNOWN_STATUS", 1: "ALIVE", 2: "DECEASED"}
DECEASED = 2


def _name_of(code: Column, names: dict[int, str]) -> Column:
    expr = None
    for k, v in names.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr


def sex_code(gender_concept_id: Column) -> Column:
    """NULL -> 0, 8532 -> 1, 8507 -> 2, anything else (0 and unknown ids too) -> 3."""
    return (
        F.when(gender_concept_id.isNull(), F.lit(0))
        .when(gender_concept_id == FEMALE_CONCEPT, F.lit(1))
        .when(gender_concept_id == MALE_CONCEPT, F.lit(2))
        .otherwise(F.lit(3))
    )


def sex_name(code: Column) -> Column:
    return _name_of(code, SEX_NAMES)


def vital_status_name(code: Column) -> Column:
    return _name_of(code, VITAL_STATUS_NAMES)


def person_id_text(person_id: Column) -> Column:
    return person_id.cast("string")


def person_projection(person: DataFrame) -> DataFrame:
    """The subject's plain fields: text id, birth time, constant taxonomy, unmapped NULLs."""
    return person.select(
        "person_id",
        person_id_text(F.col("person_id")).alias("id"),
        F.lit(None).cast(ArrayType(StringType())).alias("alternate_ids"),
        F.col("birth_datetime").alias("date_of_birth"),
        F.lit(None).cast("string").alias("karyotypic_sex"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(TAXONOMY_ID).alias("taxonomy_id"),
        F.lit(TAXONOMY_LABEL).alias("taxonomy_label"),
    )


def sex_recode(person: DataFrame) -> DataFrame:
    code = sex_code(F.col("gender_concept_id"))
    return person.select("person_id", code.alias("sex"), sex_name(code).alias("sex_name"))


def deceased_ids(death: DataFrame) -> DataFrame:
    """Distinct ``person_id`` of death rows: one row per person named by any death row."""
    return death.select("person_id").where(F.col("person_id").isNotNull()).distinct()


def vital_status_recode(person: DataFrame, death: DataFrame) -> DataFrame:
    """2 / DECEASED when any death row names the person, else 0 / UNKNOWN_STATUS."""
    flagged = deceased_ids(death).withColumn("_deceased", F.lit(True))
    code = F.when(F.col("_deceased"), F.lit(DECEASED)).otherwise(F.lit(0))
    return person.select("person_id").join(flagged, "person_id", "left").select(
        "person_id", code.alias("vital_status"), vital_status_name(code).alias("vital_status_name")
    )


def latest_visits(visits: DataFrame) -> DataFrame:
    """Latest ``visit_start_date`` per person, aggregated before any join."""
    return visits.groupBy("person_id").agg(F.max("visit_start_date").alias("time_at_last_encounter"))


def last_encounter(person: DataFrame, visits: DataFrame) -> DataFrame:
    """Every person with the latest visit start date, NULL without visits."""
    return person.select("person_id").join(latest_visits(visits), "person_id", "left")


def person_visit_join(person: DataFrame, visits: DataFrame) -> DataFrame:
    """Each person paired with each of their visits; persons without visits kept once."""
    v = visits.select("person_id", "visit_occurrence_id", "visit_start_date")
    return person.select("person_id").join(v, "person_id", "left")


def person_death_join(person: DataFrame, death: DataFrame) -> DataFrame:
    """Each person paired with each of their death rows; persons without deaths kept once."""
    d = death.select("person_id", "death_datetime", "cause_concept_id")
    return person.select("person_id").join(d, "person_id", "left")


def individuals(person: DataFrame, visits: DataFrame, death: DataFrame) -> DataFrame:
    """One flat row per person: birth, last encounter, vital status and sex codes."""
    flagged = deceased_ids(death).withColumn("_deceased", F.lit(True))
    joined = (
        person.select("person_id", "birth_datetime", "gender_concept_id")
        .join(latest_visits(visits), "person_id", "left")
        .join(flagged, "person_id", "left")
    )
    return joined.select(
        "person_id",
        person_id_text(F.col("person_id")).alias("id"),
        F.lit(None).cast(ArrayType(StringType())).alias("alternate_ids"),
        F.col("birth_datetime").alias("date_of_birth"),
        "time_at_last_encounter",
        F.when(F.col("_deceased"), F.lit(DECEASED)).otherwise(F.lit(0)).alias("vital_status"),
        sex_code(F.col("gender_concept_id")).alias("sex"),
        F.lit(None).cast("string").alias("karyotypic_sex"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(TAXONOMY_ID).alias("taxonomy_id"),
        F.lit(TAXONOMY_LABEL).alias("taxonomy_label"),
    )


def sex_vital_crosstab(person: DataFrame, death: DataFrame) -> DataFrame:
    """Persons counted by sex name and vital status name."""
    status = vital_status_recode(person, death)
    sexes = sex_recode(person)
    return (
        sexes.join(status, "person_id")
        .groupBy("sex_name", "vital_status_name")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )


INDIVIDUALS_SQL = """
WITH last_visit AS (
  SELECT person_id, max(visit_start_date) AS time_at_last_encounter
  FROM visit_occurrence GROUP BY person_id),
deceased AS (SELECT DISTINCT person_id FROM death)
SELECT p.person_id,
       CAST(p.person_id AS VARCHAR) AS id,
       CAST(NULL AS VARCHAR[]) AS alternate_ids,
       p.birth_datetime AS date_of_birth,
       lv.time_at_last_encounter,
       CASE WHEN d.person_id IS NULL THEN 0 ELSE 2 END AS vital_status,
       CASE WHEN p.gender_concept_id IS NULL THEN 0
            WHEN p.gender_concept_id = 8532 THEN 1
            WHEN p.gender_concept_id = 8507 THEN 2
            ELSE 3 END AS sex,
       CAST(NULL AS VARCHAR) AS karyotypic_sex,
       CAST(NULL AS VARCHAR) AS gender,
       'NCBITaxon:9606' AS taxonomy_id,
       'human' AS taxonomy_label
FROM person p
LEFT JOIN last_visit lv ON lv.person_id = p.person_id
LEFT JOIN deceased d ON d.person_id = p.person_id
"""

SEX_RECODE_SQL = """
SELECT person_id,
       CASE WHEN gender_concept_id IS NULL THEN 0 WHEN gender_concept_id = 8532 THEN 1
            WHEN gender_concept_id = 8507 THEN 2 ELSE 3 END AS sex,
       CASE WHEN gender_concept_id IS NULL THEN 'UNKNOWN_SEX' WHEN gender_concept_id = 8532 THEN 'FEMALE'
            WHEN gender_concept_id = 8507 THEN 'MALE' ELSE 'OTHER_SEX' END AS sex_name
FROM person
"""

VITAL_STATUS_RECODE_SQL = """
SELECT p.person_id,
       CASE WHEN d.person_id IS NULL THEN 0 ELSE 2 END AS vital_status,
       CASE WHEN d.person_id IS NULL THEN 'UNKNOWN_STATUS' ELSE 'DECEASED' END AS vital_status_name
FROM person p LEFT JOIN (SELECT DISTINCT person_id FROM death) d ON d.person_id = p.person_id
"""

LAST_ENCOUNTER_SQL = """
SELECT p.person_id, v.time_at_last_encounter
FROM person p
LEFT JOIN (SELECT person_id, max(visit_start_date) AS time_at_last_encounter
           FROM visit_occurrence GROUP BY person_id) v ON v.person_id = p.person_id
"""

PERSON_VISIT_JOIN_SQL = """
SELECT p.person_id, v.visit_occurrence_id, v.visit_start_date
FROM person p LEFT JOIN visit_occurrence v ON v.person_id = p.person_id
"""

PERSON_DEATH_JOIN_SQL = """
SELECT p.person_id, d.death_datetime, d.cause_concept_id
FROM person p LEFT JOIN death d ON d.person_id = p.person_id
"""

PERSON_PROJECTION_SQL = """
SELECT person_id, CAST(person_id AS VARCHAR) AS id, CAST(NULL AS VARCHAR[]) AS alternate_ids,
       birth_datetime AS date_of_birth, CAST(NULL AS VARCHAR) AS karyotypic_sex,
       CAST(NULL AS VARCHAR) AS gender, 'NCBITaxon:9606' AS taxonomy_id, 'human' AS taxonomy_label
FROM person
"""

SEX_VITAL_CROSSTAB_SQL = """
SELECT CASE WHEN p.gender_concept_id IS NULL THEN 'UNKNOWN_SEX' WHEN p.gender_concept_id = 8532 THEN 'FEMALE'
            WHEN p.gender_concept_id = 8507 THEN 'MALE' ELSE 'OTHER_SEX' END AS sex_name,
       CASE WHEN d.person_id IS NULL THEN 'UNKNOWN_STATUS' ELSE 'DECEASED' END AS vital_status_name,
       count(*) AS n_persons
FROM person p LEFT JOIN (SELECT DISTINCT person_id FROM death) d ON d.person_id = p.person_id
GROUP BY ALL
"""
