"""Current results and the visits they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoweave.operators.rejects import CLASSIFIED_CTE, classify, kept
from phenoweave.plans.quality import VISIT_LINK_CHECK_SQL, visit_link_check


def latest_results(m: DataFrame, concept: DataFrame) -> DataFrame:
    """The most recent usable measurement of every person and assay.

    Untimed measurements are older than any timed one, and of equal times the greatest id is
    latest. Rows are reduced on the map side, so a person with very many of them is no burden.
    """
    numeric = F.col("value_as_number").isNotNull()
    result = F.struct(
        "measurement_datetime",
        "measurement_id",
        "assay_label",
        "value",
        F.when(numeric, F.col("unit_id")).alias("unit_id"),
        F.when(~numeric, F.col("value_source_value")).alias("value_label"),
    )
    usable = kept(classify(m, concept, with_value_terms=False))
    latest = usable.groupBy("person_id", "measurement_concept_id").agg(F.max(result).alias("r"))
    names = ("measurement_id", "measurement_datetime", "assay_label", "value", "unit_id", "value_label")
    return latest.select("person_id", "measurement_concept_id", *(F.col(f"r.{name}") for name in names))


def assign_missing_visits(m: DataFrame, visits: DataFrame) -> DataFrame:
    """For every measurement without a valid visit link, the person's latest visit so far.

    Visits and measurements are first reduced to one row per person and day, and the days of both are
    sorted together, each measurement day taking the visit carried up to it. No group grows
    beyond the days on record, and measurements meet their day's visit by person and day.
    """
    links = visit_link_check(m, visits).where("link <> 'valid'").select("measurement_id", "link")
    loose = m.select("measurement_id", "person_id", "measurement_date").join(links, "measurement_id")
    visit = F.struct("visit_occurrence_id", "visit_start_date", "visit_end_date")
    starts = visits.groupBy("person_id", F.col("visit_start_date").alias("day")).agg(F.max(visit).alias("visit"))
    asked = loose.select("person_id", F.col("measurement_date").alias("day")).distinct()
    both = starts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    carried = F.last("visit", ignorenulls=True).over(Window.partitionBy("person_id").orderBy("day", "asked"))
    proposed = both.withColumn("visit", carried).where("asked").select("person_id", F.col("day").alias("measurement_date"), "visit")
    start, end = F.col("visit.visit_start_date"), F.col("visit.visit_end_date")
    return loose.join(proposed, ["person_id", "measurement_date"]).select(
        "measurement_id",
        "person_id",
        "link",
        "visit.visit_occurrence_id",
        F.date_diff("measurement_date", start).alias("days_after_start"),
        (F.col("measurement_date") <= F.coalesce(end, start)).alias("within_visit"),
    )


LATEST_RESULTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT person_id, measurement_concept_id, measurement_id, measurement_datetime, assay_label, value,
       CASE WHEN value_as_number IS NOT NULL THEN unit_id END AS unit_id,
       CASE WHEN value_as_number IS NULL THEN value_source_value END AS value_label
FROM classified WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY person_id, measurement_concept_id
                           ORDER BY measurement_datetime DESC NULLS LAST, measurement_id DESC) = 1
"""

ASSIGN_MISSING_VISITS_SQL = "WITH links AS (" + VISIT_LINK_CHECK_SQL + """)
SELECT m.measurement_id, m.person_id, l.link, v.visit_occurrence_id,
       CAST(m.measurement_date - v.visit_start_date AS INTEGER) AS days_after_start,
       m.measurement_date <= coalesce(v.visit_end_date, v.visit_start_date) AS within_visit
FROM measurement m JOIN links l ON l.measurement_id = m.measurement_id AND l.link <> 'valid'
LEFT JOIN visit_occurrence v ON v.person_id = m.person_id AND v.visit_start_date <= m.measurement_date
QUALIFY row_number() OVER (PARTITION BY m.measurement_id
                           ORDER BY v.visit_start_date DESC NULLS LAST, v.visit_occurrence_id DESC) = 1
"""
