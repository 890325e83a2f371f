"""Data-quality checks over the clinical tables: broken references, resends, visit links.

Checks against a large table are shaped to avoid its hot keys: NULL references are split
off before a join (a quarter of measurements carry no visit, and NULL keys would all land
in one task), and reference counts are combined per id before they meet the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoweave.operators.ordering import split_hot_groups
from phenoweave.operators.packets import ordered_lists
from phenoweave.operators.repeats import possible_repeats
from phenoweave.sources.cdm import CdmTables

MEASUREMENT_CONCEPT_COLUMNS = ("measurement_concept_id", "unit_concept_id", "value_as_concept_id")

QUARANTINE_COLUMNS = ("source_table", "row_id", "person_id", "problem", "column_name")


def _problem_rows(df: DataFrame, table: str, row_id, problem: str, column_name: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("source_table"),
        (F.col(row_id) if row_id else F.lit(None)).cast("bigint").alias("row_id"),
        "person_id",
        F.lit(problem).alias("problem"),
        F.lit(column_name).alias("column_name"),
    )


def unknown_persons(tables: CdmTables) -> DataFrame:
    """Rows of visits, deaths, conditions and measurements naming a person not in ``person``.

    Only distinct ids are shuffled against ``person``; the full tables meet just the small
    set of unknown ids, so a person with a large share of rows never lands in one task.
    """
    known = tables.person.select("person_id")
    parts = [
        ("visit_occurrence", "visit_occurrence_id"),
        ("death", None),
        ("condition_occurrence", "condition_occurrence_id"),
        ("measurement", "measurement_id"),
    ]
    out = None
    for table, row_id in parts:
        cols = ["person_id"] + ([row_id] if row_id else [])
        rows = tables.table(table).select(*cols)
        # Few ids are unknown: find them among the distinct ids, then pick out their rows.
        unknown = rows.select("person_id").distinct().join(known, "person_id", "left_anti")
        found = _problem_rows(rows.join(unknown, "person_id", "left_semi"), table, row_id, "unknown_person", "person_id")
        out = found if out is None else out.unionByName(found)
    return out


def concept_references(m: DataFrame) -> DataFrame:
    """(measurement_id, person_id, column_name, concept_id) for each non-NULL concept reference."""
    refs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("concept_id")) for c in MEASUREMENT_CONCEPT_COLUMNS])
    return (
        m.select("measurement_id", "person_id", F.explode(refs).alias("r"))
        .select("measurement_id", "person_id", "r.column_name", "r.concept_id")
        .where(F.col("concept_id").isNotNull())
    )


def unknown_concepts(tables: CdmTables) -> DataFrame:
    """Measurement concept references missing from the vocabulary, one row per column.

    The missing ids are found first, among the distinct ids in use; only references to
    them are then joined back, so the full table meets a small set of ids.
    """
    refs = concept_references(tables.measurement)
    missing = refs.select("concept_id").distinct().join(tables.concept.select("concept_id"), "concept_id", "left_anti")
    bad = refs.join(missing, "concept_id", "left_semi")
    return bad.select(
        F.lit("measurement").alias("source_table"),
        F.col("measurement_id").cast("bigint").alias("row_id"),
        "person_id",
        F.lit("unknown_concept").alias("problem"),
        "column_name",
    )


def visit_problems(tables: CdmTables) -> DataFrame:
    """Measurement visits that do not exist, or that belong to another person."""
    linked = tables.measurement.where(F.col("visit_occurrence_id").isNotNull()).select(
        "measurement_id", "person_id", "visit_occurrence_id"
    )
    visits = tables.visit_occurrence.select("visit_occurrence_id", F.col("person_id").alias("_visit_person_id"))
    joined = linked.join(visits, "visit_occurrence_id", "left")
    problem = F.when(F.col("_visit_person_id").isNull(), F.lit("unknown_visit")).when(
        F.col("_visit_person_id") != F.col("person_id"), F.lit("foreign_visit")
    )
    return (
        joined.select(
            F.lit("measurement").alias("source_table"),
            F.col("measurement_id").cast("bigint").alias("row_id"),
            "person_id",
            problem.alias("problem"),
            F.lit("visit_occurrence_id").alias("column_name"),
        ).where(F.col("problem").isNotNull())
    )


def validate_cdm_inputs(tables: CdmTables) -> DataFrame:
    """One row per offending source row and problem; the sources are only read."""
    return unknown_persons(tables).unionByName(unknown_concepts(tables)).unionByName(visit_problems(tables))


def write_quarantine(problems: DataFrame, folder: str) -> None:
    """Write offending rows to a quarantine table, replacing an earlier one in ``folder``."""
    problems.write.mode("overwrite").parquet(folder)


def unmapped_concept_usage(tables: CdmTables) -> DataFrame:
    """References to concepts the vocabulary lacks ('missing'), cannot name ('nameless'), or 0."""
    sources = [
        ("person", "gender_concept_id"),
        ("death", "cause_concept_id"),
        ("condition_occurrence", "condition_concept_id"),
        ("measurement", "measurement_concept_id"),
        ("measurement", "unit_concept_id"),
        ("measurement", "value_as_concept_id"),
    ]
    counts = None
    for table, column in sources:
        part = (
            tables.table(table)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("concept_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(f"{table}.{column}").alias("column_name"), "concept_id", "n_rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    vocab = tables.concept.select("concept_id", F.lit(True).alias("_known"), F.col("concept_name").isNull().alias("_nameless"))
    joined = counts.join(vocab, "concept_id", "left")
    problems = F.array(
        F.when(F.col("_known").isNull(), F.lit("missing")),
        F.when(F.col("_nameless"), F.lit("nameless")),
        F.when(F.col("concept_id") == 0, F.lit("zero")),
    )
    return (
        joined.select("column_name", "concept_id", F.explode(problems).alias("problem"), "n_rows")
        .where(F.col("problem").isNotNull())
        .select("column_name", "concept_id", "problem", F.col("n_rows").cast("bigint"))
    )


def visit_link_check(m: DataFrame, visits: DataFrame) -> DataFrame:
    """Each measurement's visit link: 'none', 'missing', 'foreign' or 'valid'.

    ``within_visit`` is true for a valid link whose measurement date lies in the visit (an open
    end taken as the start day), otherwise NULL. Rows without a visit are
    answered without a join.
    """
    absent = m.where(F.col("visit_occurrence_id").isNull()).select(
        "measurement_id", F.lit("none").alias("link"), F.lit(None).cast("boolean").alias("within_visit")
    )
    v = visits.select(
        "visit_occurrence_id",
        F.col("person_id").alias("_vp"),
        F.col("visit_start_date").alias("_vs"),
        F.col("visit_end_date").alias("_ve"),
    )
    linked = m.where(F.col("visit_occurrence_id").isNotNull()).select(
        "measurement_id", "person_id", "visit_occurrence_id", "measurement_date"
    ).join(v, "visit_occurrence_id", "left")
    link = (
        F.when(F.col("_vp").isNull(), F.lit("missing"))
        .when(F.col("_vp") != F.col("person_id"), F.lit("foreign"))
        .otherwise(F.lit("valid"))
    )
    last_day = F.coalesce("_ve", "_vs")
    within = F.when((link == "valid") & F.col("measurement_date").between(F.col("_vs"), last_day), F.lit(True))
    return absent.unionByName(linked.select("measurement_id", link.alias("link"), within.alias("within_visit")))


def events_after_death(death: DataFrame, visits: DataFrame, m: DataFrame) -> DataFrame:
    """Measurements and visits dated after the person's earliest recorded death date."""
    death_day = death.groupBy("person_id").agg(F.min("death_date").alias("death_day"))
    meas = m.select("measurement_id", "person_id", "measurement_date").join(death_day, "person_id").where(
        F.col("measurement_date") > F.col("death_day")
    )
    vis = visits.select("visit_occurrence_id", "person_id", "visit_start_date").join(death_day, "person_id").where(
        F.col("visit_start_date") > F.col("death_day")
    )

    def shape(df: DataFrame, table: str, row_id: str, date: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("source_table"),
            F.col(row_id).alias("row_id"),
            "person_id",
            F.col(date).alias("event_date"),
            "death_day",
            F.datediff(F.col(date), F.col("death_day")).alias("days_after"),
        )

    return shape(meas, "measurement", "measurement_id", "measurement_date").unionByName(
        shape(vis, "visit_occurrence", "visit_occurrence_id", "visit_start_date")
    )


def duplicate_measurement_resends(m: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but ``measurement_id``.

    Only hashes of the content are shuffled, and then the rows that may have a copy, which are
    grouped on their exact content.
    """
    content = [c for c in m.columns if c != "measurement_id"]
    rows = possible_repeats(m, content).select(
        F.struct(*[F.col(c) for c in content]).alias("_content"),
        "person_id",
        "measurement_id",
        F.lit(None).cast("timestamp_ntz").alias("_untimed"),
    )
    # A group of copies may be very large: its ids are gathered in id blocks when it is hot.
    # Copies share a person, so hot persons (a cheap count over one column) are checked first.
    cold, hot = split_hot_groups(rows, "_content", "person_id", lead_rows=m.select("person_id"))
    lists = ordered_lists(
        cold, F.col("measurement_id"), "ids", group="_content", time_col="_untimed", id_col="measurement_id", hot_rows=hot
    )
    return lists.where(F.size("ids") >= 2).select(
        F.col("ids")[0].alias("first_id"),
        F.col("_content.person_id").alias("person_id"),
        F.size("ids").cast("int").alias("n_copies"),
        "ids",
    )


VALIDATE_CDM_INPUTS_SQL = """
SELECT 'visit_occurrence' AS source_table, visit_occurrence_id AS row_id, person_id, 'unknown_person' AS problem,
       'person_id' AS column_name
FROM visit_occurrence WHERE person_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'death', NULL, person_id, 'unknown_person', 'person_id'
FROM death WHERE person_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'condition_occurrence', condition_occurrence_id, person_id, 'unknown_person', 'person_id'
FROM condition_occurrence WHERE person_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'measurement', measurement_id, person_id, 'unknown_person', 'person_id'
FROM measurement WHERE person_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'measurement', measurement_id, person_id, 'unknown_concept', 'measurement_concept_id'
FROM measurement WHERE measurement_concept_id IS NOT NULL
  AND measurement_concept_id NOT IN (SELECT concept_id FROM concept)
UNION ALL
SELECT 'measurement', measurement_id, person_id, 'unknown_concept', 'unit_concept_id'
FROM measurement WHERE unit_concept_id IS NOT NULL AND unit_concept_id NOT IN (SELECT concept_id FROM concept)
UNION ALL
SELECT 'measurement', measurement_id, person_id, 'unknown_concept', 'value_as_concept_id'
FROM measurement WHERE value_as_concept_id IS NOT NULL
  AND value_as_concept_id NOT IN (SELECT concept_id FROM concept)
UNION ALL
SELECT 'measurement', m.measurement_id, m.person_id,
       CASE WHEN v.visit_occurrence_id IS NULL THEN 'unknown_visit' ELSE 'foreign_visit' END,
       'visit_occurrence_id'
FROM measurement m LEFT JOIN visit_occurrence v ON v.visit_occurrence_id = m.visit_occurrence_id
WHERE m.visit_occurrence_id IS NOT NULL AND (v.visit_occurrence_id IS NULL OR v.person_id <> m.person_id)
"""

UNMAPPED_CONCEPT_USAGE_SQL = """
WITH refs AS (
  SELECT 'person.gender_concept_id' AS column_name, gender_concept_id AS concept_id FROM person
  UNION ALL SELECT 'death.cause_concept_id', cause_concept_id FROM death
  UNION ALL SELECT 'condition_occurrence.condition_concept_id', condition_concept_id FROM condition_occurrence
  UNION ALL SELECT 'measurement.measurement_concept_id', measurement_concept_id FROM measurement
  UNION ALL SELECT 'measurement.unit_concept_id', unit_concept_id FROM measurement
  UNION ALL SELECT 'measurement.value_as_concept_id', value_as_concept_id FROM measurement),
counted AS (SELECT column_name, concept_id, count(*) AS n_rows FROM refs WHERE concept_id IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT r.*, c.concept_id IS NOT NULL AS known, c.concept_id IS NOT NULL AND c.concept_name IS NULL AS nameless
  FROM counted r LEFT JOIN concept c ON c.concept_id = r.concept_id)
SELECT column_name, concept_id, 'missing' AS problem, n_rows FROM flagged WHERE NOT known
UNION ALL SELECT column_name, concept_id, 'nameless', n_rows FROM flagged WHERE nameless
UNION ALL SELECT column_name, concept_id, 'zero', n_rows FROM flagged WHERE concept_id = 0
"""

VISIT_LINK_CHECK_SQL = """
SELECT m.measurement_id,
       CASE WHEN m.visit_occurrence_id IS NULL THEN 'none' WHEN v.visit_occurrence_id IS NULL THEN 'missing'
            WHEN v.person_id <> m.person_id THEN 'foreign' ELSE 'valid' END AS link,
       CASE WHEN m.visit_occurrence_id IS NOT NULL AND v.visit_occurrence_id IS NOT NULL AND v.person_id = m.person_id
                 AND m.measurement_date BETWEEN v.visit_start_date AND coalesce(v.visit_end_date, v.visit_start_date)
            THEN true END AS within_visit
FROM measurement m LEFT JOIN visit_occurrence v ON v.visit_occurrence_id = m.visit_occurrence_id
"""

EVENTS_AFTER_DEATH_SQL = """
WITH dd AS (SELECT person_id, min(death_date) AS death_day FROM death GROUP BY person_id)
SELECT 'measurement' AS source_table, m.measurement_id AS row_id, m.person_id, m.measurement_date AS event_date,
       dd.death_day, CAST(m.measurement_date - dd.death_day AS INTEGER) AS days_after
FROM measurement m JOIN dd ON dd.person_id = m.person_id WHERE m.measurement_date > dd.death_day
UNION ALL
SELECT 'visit_occurrence', v.visit_occurrence_id, v.person_id, v.visit_start_date, dd.death_day,
       CAST(v.visit_start_date - dd.death_day AS INTEGER)
FROM visit_occurrence v JOIN dd ON dd.person_id = v.person_id WHERE v.visit_start_date > dd.death_day
"""

DUPLICATE_MEASUREMENT_RESENDS_SQL = """
SELECT min(measurement_id) AS first_id, person_id, CAST(count(*) AS INTEGER) AS n_copies,
       list_sort(list(measurement_id)) AS ids
FROM measurement
GROUP BY person_id, measurement_concept_id, measurement_date, measurement_datetime, measurement_type_concept_id,
         value_as_number, value_as_concept_id, unit_concept_id, range_low, range_high, visit_occurrence_id,
         measurement_source_value, unit_source_value, value_source_value
HAVING count(*) >= 2
"""
