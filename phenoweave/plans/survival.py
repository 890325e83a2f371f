"""Survival after the first visit, by sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoweave.operators.persons import sex_code, sex_name


def survival_by_sex(person: DataFrame, visits: DataFrame, death: DataFrame) -> DataFrame:
    """Product-limit estimate of survival, with a row per sex and day on which someone's follow-up ends.

    Persons with a visit are followed from their first one to their earliest recorded death, or else to
    their latest visit. Who died before the first visit is left out. Persons are counted by
    day before anything is ordered, so the sorted part has a row per day, however many there are.
    """
    seen = visits.groupBy("person_id").agg(F.min("visit_start_date").alias("first"), F.max("visit_start_date").alias("last"))
    died = death.groupBy("person_id").agg(F.min("death_date").alias("death"))
    followed = person.select("person_id", sex_name(sex_code(F.col("gender_concept_id"))).alias("sex")).join(seen, "person_id")
    followed = followed.join(died, "person_id", "left").where("death is null or death >= first")
    day = F.date_diff(F.coalesce("death", "last"), F.col("first"))
    ends = followed.groupBy("sex", day.alias("day")).agg(F.count("death").alias("n_deaths"), F.count_if(F.col("death").isNull()).alias("n_censored"))
    by_day = Window.partitionBy("sex").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = ends.withColumn("n_at_risk", F.sum(F.col("n_deaths") + F.col("n_censored")).over(later))
    alive = F.product(1 - F.col("n_deaths") / F.col("n_at_risk")).over(by_day)
    return ends.select("sex", "day", "n_at_risk", "n_deaths", "n_censored", alive.alias("survival"))


SURVIVAL_BY_SEX_SQL = """
WITH seen AS (SELECT person_id, min(visit_start_date) AS f, max(visit_start_date) AS l FROM visit_occurrence GROUP BY 1),
died AS (SELECT person_id, min(death_date) AS d FROM death GROUP BY 1),
followed AS (
  SELECT CASE WHEN gender_concept_id IS NULL THEN 'UNKNOWN_SEX' WHEN gender_concept_id = 8532 THEN 'FEMALE'
              WHEN gender_concept_id = 8507 THEN 'MALE' ELSE 'OTHER_SEX' END AS sex,
         CAST(coalesce(d, l) - f AS INTEGER) AS day, d IS NOT NULL AS dead
  FROM person JOIN seen USING (person_id) LEFT JOIN died USING (person_id) WHERE d IS NULL OR d >= f),
ends AS (SELECT sex, day, count(*) FILTER (dead) AS n_deaths, count(*) FILTER (NOT dead) AS n_censored FROM followed GROUP BY 1, 2),
risk AS (SELECT *, (SELECT count(*) FROM followed o WHERE o.sex = e.sex AND o.day >= e.day) AS n_at_risk FROM ends e)
SELECT sex, day, n_at_risk, n_deaths, n_censored,
       (SELECT product(1 - o.n_deaths / o.n_at_risk) FROM risk o WHERE o.sex = r.sex AND o.day <= r.day) AS survival
FROM risk r
"""
