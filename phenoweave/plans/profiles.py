"""Profiles of the measurement and person tables, to plan and check a conversion.

Every report is an aggregation combined on the map side; windows run only over results
already reduced to one row per assay, unit or bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoweave.operators.ordering import running_max_before
from phenoweave.operators.rejects import CLASSIFIED_CTE, classify
from phenoweave.operators.vocabulary import attach_term, terms_for

_DAY_SECONDS = 86_400


def assay_value_profile(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Per assay id: numeric rows, kept rows and, over kept rows, the spread of parsed values."""
    c = classify(m.where(F.col("value_as_number").isNotNull()), concept, with_value_terms=False)
    ok = F.col("reason").isNull()
    kept_value = F.when(ok, F.col("value"))
    return c.groupBy("assay_id").agg(
        F.count(F.lit(1)).alias("n_numeric"),
        F.count(F.when(ok, 1)).alias("n_kept"),
        F.min(kept_value).alias("min_value"),
        F.max(kept_value).alias("max_value"),
        F.avg(kept_value).alias("mean_value"),
        F.count_distinct(F.when(ok, F.col("person_id"))).alias("n_persons"),
        F.count(F.when(ok & (F.col("value") != F.col("value_as_number")), 1)).alias("n_disagree"),
    )


def unit_variants_by_assay(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Units reported per assay among numeric rows, ranked by frequency."""
    numeric = m.where(F.col("value_as_number").isNotNull()).select("measurement_concept_id", "unit_concept_id")
    by_unit_concept = numeric.groupBy("measurement_concept_id", "unit_concept_id").agg(F.count(F.lit(1)).alias("n"))
    terms = terms_for(concept, by_unit_concept, "unit_concept_id")
    resolved = attach_term(by_unit_concept, terms, "unit_concept_id", "unit")
    counts = resolved.groupBy("measurement_concept_id", "unit_id").agg(F.sum("n").alias("n_rows"))
    per_assay = Window.partitionBy("measurement_concept_id")
    ranked = Window.partitionBy("measurement_concept_id").orderBy(F.desc("n_rows"), F.asc("unit_id"))
    return counts.select(
        "measurement_concept_id",
        "unit_id",
        F.col("n_rows").cast("bigint"),
        F.count(F.lit(1)).over(per_assay).cast("int").alias("n_units"),
        F.row_number().over(ranked).alias("unit_rank"),
    )


def out_of_range_measurements(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Kept numeric rows whose parsed value is below ``range_low`` or above ``range_high``."""
    c = classify(m.where(F.col("value_as_number").isNotNull()), concept, with_value_terms=False)
    flag = F.when(F.col("value") < F.col("range_low"), F.lit("low")).when(F.col("value") > F.col("range_high"), F.lit("high"))
    return (
        c.where(F.col("reason").isNull())
        .select("measurement_id", "person_id", "value", "range_low", "range_high", flag.alias("flag"))
        .where(F.col("flag").isNotNull())
    )


def person_measurement_load(m: DataFrame, k: int = 100) -> DataFrame:
    """The persons with the most measurement rows; everyone tied with the k-th is kept.

    Counts are combined per person, the k-th largest count comes from a top-k (each task
    keeps only its k best), and only persons at or above it are kept. Ranks come from the
    number of persons per distinct count, a table of at most k rows, so ties never gather
    in one task.
    """
    counts = m.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_rows"))
    threshold = counts.orderBy(F.desc("n_rows")).limit(int(k)).agg(F.min("n_rows")).scalar()
    heavy = counts.where(F.col("n_rows") >= threshold)
    per_count = heavy.groupBy("n_rows").agg(F.count(F.lit(1)).alias("_persons"))
    above = Window.orderBy(F.desc("n_rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select("n_rows", (F.coalesce(F.sum("_persons").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return heavy.join(F.broadcast(ranks), "n_rows").select("person_id", "n_rows", "rank")


def _size_bucket(n):
    return (
        F.when(n == 0, F.lit("0"))
        .when(n < 10, F.lit("1-9"))
        .when(n < 100, F.lit("10-99"))
        .when(n < 1000, F.lit("100-999"))
        .when(n < 10000, F.lit("1000-9999"))
        .otherwise(F.lit("10000+"))
    )


def packet_size_distribution(person: DataFrame, concept: DataFrame, m: DataFrame) -> DataFrame:
    """How many kept measurements documents hold, in size buckets."""
    c = classify(m, concept, with_value_terms=False)
    per_person = c.where(F.col("reason").isNull()).groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    sized = person.select("person_id").join(per_person, "person_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    return sized.groupBy(_size_bucket(F.col("n")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.max("n").cast("bigint").alias("max_n")
    )


def measurement_time_span(m: DataFrame) -> DataFrame:
    """Per person with a timed row: first and last observation, days between, timed rows."""
    timed = m.where(F.col("measurement_datetime").isNotNull())
    return timed.groupBy("person_id").agg(
        F.min("measurement_datetime").alias("first_time"),
        F.max("measurement_datetime").alias("last_time"),
        F.count(F.lit(1)).alias("n_timed"),
    ).select(
        "person_id",
        "first_time",
        "last_time",
        F.datediff(F.to_date("last_time"), F.to_date("first_time")).alias("span_days"),
        "n_timed",
    )


def lag_bucket(days):
    return (
        F.when(days <= 0, F.lit("0"))
        .when(days <= 2, F.lit("1-2"))
        .when(days <= 30, F.lit("3-30"))
        .when(days <= 365, F.lit("31-365"))
        .otherwise(F.lit("366+"))
    )


def late_arrival_report(m: DataFrame) -> DataFrame:
    """Rows counted by how many whole days they precede the latest earlier-arrived time."""
    timed = m.where(F.col("measurement_datetime").isNotNull()).select("measurement_id", "measurement_datetime")
    with_max = running_max_before(timed, "measurement_id", "measurement_datetime", "_prev_max")
    micros = F.unix_micros(F.col("_prev_max").cast("timestamp")) - F.unix_micros(F.col("measurement_datetime").cast("timestamp"))
    days = F.when(micros > 0, F.floor(micros / F.lit(_DAY_SECONDS * 1_000_000))).otherwise(F.lit(0))
    return with_max.groupBy(lag_bucket(F.coalesce(days, F.lit(0))).alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


def completed_years(birth_date, on_date):
    """Whole years from ``birth_date`` to ``on_date``; a 29 February birthday completes on 1 March."""
    before_birthday = (F.month(on_date) < F.month(birth_date)) | (
        (F.month(on_date) == F.month(birth_date)) & (F.dayofmonth(on_date) < F.dayofmonth(birth_date))
    )
    return (F.year(on_date) - F.year(birth_date) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_at_events(person: DataFrame, visits: DataFrame, death: DataFrame) -> DataFrame:
    last_visit = visits.groupBy("person_id").agg(F.max("visit_start_date").alias("_last"))
    first_death = death.groupBy("person_id").agg(F.min("death_date").alias("_death"))
    joined = person.select("person_id", F.to_date("birth_datetime").alias("_birth")).join(last_visit, "person_id", "left").join(
        first_death, "person_id", "left"
    )
    return joined.select(
        "person_id",
        completed_years(F.col("_birth"), F.col("_last")).alias("age_at_last_encounter"),
        completed_years(F.col("_birth"), F.col("_death")).alias("age_at_death"),
    )


def cohort_membership_summary(cohort: DataFrame, person: DataFrame, m: DataFrame) -> DataFrame:
    """Per cohort definition: rows, subjects, unknown subjects, repeats, measured subjects."""
    known = person.select(F.col("person_id").alias("subject_id"), F.lit(True).alias("_known"))
    measured = m.select(F.col("person_id").alias("subject_id")).distinct().withColumn("_measured", F.lit(True))
    subjects = cohort.groupBy("cohort_definition_id", "subject_id").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = subjects.join(known, "subject_id", "left").join(measured, "subject_id", "left")
    return flagged.groupBy("cohort_definition_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unknown"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count(F.when(F.col("_known") & F.col("_measured"), 1)).alias("n_measured"),
    )


def approx_distinct_persons_per_assay(m: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per assay, with exact row counts."""
    return m.groupBy("measurement_concept_id").agg(
        F.approx_count_distinct("person_id", rsd).cast("bigint").alias("approx_persons"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_counts(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    return m.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("person_id", rsd).cast("bigint").alias("approx_persons"),
        F.approx_count_distinct("measurement_concept_id", rsd).cast("bigint").alias("approx_assays"),
        F.approx_count_distinct("unit_concept_id", rsd).cast("bigint").alias("approx_units"),
    )


def approx_top_assays(m: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent assays. Counts per assay combine on the map side into one small
    row per assay, so they are exact at the cost of an approximate method."""
    counts = m.groupBy("measurement_concept_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc("measurement_concept_id")).limit(int(k))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_value_quantiles_per_assay(m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mergeable quantile sketches of ``value_as_number`` per assay (rank error 1/accuracy)."""
    numeric = m.where(F.col("value_as_number").isNotNull())
    agg = numeric.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value_as_number", list(QUANTILES), accuracy).alias("_q"),
    )
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("measurement_concept_id", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


ASSAY_VALUE_PROFILE_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT assay_id, count(*) AS n_numeric, count(*) FILTER (WHERE reason IS NULL) AS n_kept,
       min(value) FILTER (WHERE reason IS NULL) AS min_value, max(value) FILTER (WHERE reason IS NULL) AS max_value,
       avg(value) FILTER (WHERE reason IS NULL) AS mean_value,
       count(DISTINCT person_id) FILTER (WHERE reason IS NULL) AS n_persons,
       count(*) FILTER (WHERE reason IS NULL AND value <> value_as_number) AS n_disagree
FROM classified WHERE value_as_number IS NOT NULL GROUP BY assay_id
"""

UNIT_VARIANTS_BY_ASSAY_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT measurement_concept_id, unit_id, n_rows,
       CAST(count(*) OVER (PARTITION BY measurement_concept_id) AS INTEGER) AS n_units,
       CAST(row_number() OVER (PARTITION BY measurement_concept_id ORDER BY n_rows DESC, unit_id ASC) AS INTEGER) AS unit_rank
FROM (SELECT measurement_concept_id, unit_id, count(*) AS n_rows FROM classified
      WHERE value_as_number IS NOT NULL GROUP BY ALL)
"""

OUT_OF_RANGE_MEASUREMENTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT measurement_id, person_id, value, range_low, range_high,
       CASE WHEN value < range_low THEN 'low' ELSE 'high' END AS flag
FROM classified
WHERE reason IS NULL AND value_as_number IS NOT NULL AND (value < range_low OR value > range_high)
"""

PACKET_SIZE_DISTRIBUTION_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT CASE WHEN n = 0 THEN '0' WHEN n < 10 THEN '1-9' WHEN n < 100 THEN '10-99' WHEN n < 1000 THEN '100-999'
            WHEN n < 10000 THEN '1000-9999' ELSE '10000+' END AS bucket,
       count(*) AS n_persons, max(n) AS max_n
FROM (SELECT p.person_id, coalesce(k.n, 0) AS n FROM person p
      LEFT JOIN (SELECT person_id, count(*) AS n FROM classified WHERE reason IS NULL GROUP BY person_id) k
      ON k.person_id = p.person_id)
GROUP BY bucket
"""

PERSON_MEASUREMENT_LOAD_SQL = """
WITH c AS (SELECT person_id, count(*) AS n_rows FROM measurement GROUP BY person_id),
r AS (SELECT person_id, n_rows, CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE n_rows >= (SELECT min(n_rows) FROM (SELECT n_rows FROM c ORDER BY n_rows DESC LIMIT 100))
"""

MEASUREMENT_TIME_SPAN_SQL = """
SELECT person_id, min(measurement_datetime) AS first_time, max(measurement_datetime) AS last_time,
       CAST(CAST(max(measurement_datetime) AS DATE) - CAST(min(measurement_datetime) AS DATE) AS INTEGER) AS span_days,
       count(*) AS n_timed
FROM measurement WHERE measurement_datetime IS NOT NULL GROUP BY person_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
  SELECT measurement_id, measurement_datetime,
         max(measurement_datetime) OVER (ORDER BY measurement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM measurement WHERE measurement_datetime IS NOT NULL),
d AS (SELECT CASE WHEN prev_max > measurement_datetime
                  THEN (epoch_us(prev_max) - epoch_us(measurement_datetime)) // 86400000000 ELSE 0 END AS days FROM t)
SELECT CASE WHEN days <= 0 THEN '0' WHEN days <= 2 THEN '1-2' WHEN days <= 30 THEN '3-30'
            WHEN days <= 365 THEN '31-365' ELSE '366+' END AS bucket, count(*) AS n_rows
FROM d GROUP BY bucket
"""

AGE_AT_EVENTS_SQL = """
WITH lv AS (SELECT person_id, max(visit_start_date) AS d FROM visit_occurrence GROUP BY person_id),
fd AS (SELECT person_id, min(death_date) AS d FROM death GROUP BY person_id),
b AS (SELECT person_id, CAST(birth_datetime AS DATE) AS birth FROM person)
SELECT b.person_id,
       CAST(year(lv.d) - year(b.birth) - CASE WHEN month(lv.d) < month(b.birth)
            OR (month(lv.d) = month(b.birth) AND day(lv.d) < day(b.birth)) THEN 1 ELSE 0 END AS INTEGER) AS age_at_last_encounter,
       CAST(year(fd.d) - year(b.birth) - CASE WHEN month(fd.d) < month(b.birth)
            OR (month(fd.d) = month(b.birth) AND day(fd.d) < day(b.birth)) THEN 1 ELSE 0 END AS INTEGER) AS age_at_death
FROM b LEFT JOIN lv ON lv.person_id = b.person_id LEFT JOIN fd ON fd.person_id = b.person_id
"""

COHORT_MEMBERSHIP_SUMMARY_SQL = """
WITH s AS (SELECT cohort_definition_id, subject_id, count(*) AS n FROM cohort GROUP BY ALL)
SELECT cohort_definition_id, sum(n) AS n_rows, count(*) AS n_subjects,
       count(*) FILTER (WHERE subject_id NOT IN (SELECT person_id FROM person)) AS n_unknown,
       sum(n) - count(*) AS n_repeated,
       count(*) FILTER (WHERE subject_id IN (SELECT person_id FROM person)
                          AND subject_id IN (SELECT person_id FROM measurement)) AS n_measured
FROM s GROUP BY cohort_definition_id
"""
