"""Jobs over the clinical tables stored in one folder (``<folder>/<table>.parquet``).

Each function takes a session and the folder, reads what it needs with the fixed schemas,
and returns the job's result as a DataFrame with the columns listed in its docstring.
Jobs pin the session time zone to UTC, since clinical times are naive and are read as UTC.
Jobs that write (exports, quarantine) write under ``<spark.checkpoint.dir>/phenoweave``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoweave.functions.json import sparse_record
from phenoweave.functions.numbers import parse_number
from phenoweave.functions.times import epoch_seconds, iso_text, whole_second
from phenoweave.operators import conditions, deaths, measurements, ordering, packets, persons, rejects, sections, vocabulary
from phenoweave.plans import export, profiles, quality, results, survival
from phenoweave.plans.documents import DOCUMENT_SCHEMA
from phenoweave.session import checkpoint_root
from phenoweave.sources.cdm import CdmTables, load_cdm, scan_report


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC for the job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _tables(spark: SparkSession, folder: str) -> CdmTables:
    use_utc(spark)
    return load_cdm(spark, folder)


def run_started(spark: SparkSession) -> _dt.datetime:
    """The application's start time, truncated to the second: the default ``created``."""
    millis = spark.sparkContext.startTime
    return _dt.datetime.fromtimestamp(millis // 1000, tz=_dt.timezone.utc)


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/phenoweave/{job}/{uuid.uuid4().hex}"


def largest_cohort(tables: CdmTables) -> int:
    """The cohort definition with the most membership rows (ties: smallest id)."""
    row = (
        tables.cohort.groupBy("cohort_definition_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("cohort_definition_id"))
        .select("cohort_definition_id")
        .first()
    )
    if row is None:
        raise ValueError("the cohort table is empty")
    return int(row[0])


# ----------------------------------------------------------------------------------------
# Sources


def cdm_scan(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, rows_read, null_first, distinct_first, repeated_rows."""
    return scan_report(_tables(spark, folder))


# ----------------------------------------------------------------------------------------
# Persons


def person_projection(spark: SparkSession, folder: str) -> DataFrame:
    return persons.person_projection(_tables(spark, folder).person)


def sex_recode(spark: SparkSession, folder: str) -> DataFrame:
    return persons.sex_recode(_tables(spark, folder).person)


def vital_status_recode(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.vital_status_recode(t.person, t.death)


def last_encounter(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.last_encounter(t.person, t.visit_occurrence)


def person_visit_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.person_visit_join(t.person, t.visit_occurrence)


def person_death_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.person_death_join(t.person, t.death)


def individuals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.individuals(t.person, t.visit_occurrence, t.death)


def order_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """person_id, id, position (1-based rank in numeric order)."""
    p = _tables(spark, folder).person.select("person_id", persons.person_id_text(F.col("person_id")).alias("id"))
    return ordering.global_position(p, "person_id", "position").select("person_id", "id", "position")


def sex_vital_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return persons.sex_vital_crosstab(t.person, t.death)


def epoch_seconds_of_birth(spark: SparkSession, folder: str) -> DataFrame:
    """person_id, seconds, whole_second: birth times as whole seconds toward zero."""
    p = _tables(spark, folder).person
    return p.select(
        "person_id",
        epoch_seconds(F.col("birth_datetime")).alias("seconds"),
        whole_second(F.col("birth_datetime")).alias("whole_second"),
    )


def age_at_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.age_at_events(t.person, t.visit_occurrence, t.death)


# ----------------------------------------------------------------------------------------
# Deaths


def deceased_person_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.deceased_person_join(t.person, t.death).select(
        "person_id", "death_date", "death_datetime", "cause_concept_id"
    )


def death_cause_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.death_cause_lookup(t.death, t.concept).select(
        "person_id", "death_datetime", "cause_concept_id", "cause_of_death_id", "cause_of_death_label"
    )


def distinct_deaths(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.distinct_deaths(t.person, t.death, t.concept)


def vital_statuses(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.vital_statuses(t.person, t.death, t.concept)


def first_record_per_person(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.first_record_per_person(deaths.distinct_deaths(t.person, t.death, t.concept))


def death_condition_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.death_condition_join(t.person, t.death, t.condition_occurrence)


def conflicting_death_records(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return deaths.conflicting_death_records(t.person, t.death, t.concept)


def vital_status_struct(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.vital_status_struct(t.person, t.death, t.concept)


def subjects(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.subjects(t.person, t.visit_occurrence, t.death, t.concept)


# ----------------------------------------------------------------------------------------
# Vocabulary and measurements


def concept_curie(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.concept_curies(_tables(spark, folder).concept)


def nullable_curie(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.concept_nullable_curies(_tables(spark, folder).concept)


def assay_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return measurements.assay_lookup(t.measurement, t.concept)


def unit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return measurements.unit_lookup(t.measurement, t.concept)


def value_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return measurements.value_lookup(t.measurement, t.concept)


def measurement_projection(spark: SparkSession, folder: str) -> DataFrame:
    return measurements.measurement_projection(_tables(spark, folder).measurement)


def measurement_value_filter(spark: SparkSession, folder: str) -> DataFrame:
    m = _tables(spark, folder).measurement
    return measurements.measurement_value_filter(m).select(
        "measurement_id", "person_id", "value_as_number", "value_as_concept_id", "value_source_value"
    )


def measurement_row_number(spark: SparkSession, folder: str) -> DataFrame:
    return measurements.measurement_row_number(_tables(spark, folder).measurement)


def measurements_resolved(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return measurements.measurements(t.measurement, t.concept)


def cohort_filter(spark: SparkSession, folder: str, cohort_definition_id: int | None = None) -> DataFrame:
    """Measurement rows of one cohort's members (default: the largest cohort)."""
    t = _tables(spark, folder)
    cid = largest_cohort(t) if cohort_definition_id is None else cohort_definition_id
    return measurements.cohort_filter(t.measurement, t.cohort, cid).select(
        "measurement_id", "person_id", "measurement_concept_id", "measurement_datetime", "value_as_number", "value_source_value"
    )


def source_value_number(spark: SparkSession, folder: str) -> DataFrame:
    """measurement_id, value_as_number, value_source_value, parsed, agrees."""
    m = _tables(spark, folder).measurement.where(F.col("value_as_number").isNotNull())
    parsed = parse_number(F.col("value_source_value"))
    return m.select(
        "measurement_id",
        "value_as_number",
        "value_source_value",
        parsed.alias("parsed"),
        F.when(parsed.isNotNull(), parsed == F.col("value_as_number")).alias("agrees"),
    )


def iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    m = _tables(spark, folder).measurement
    return m.select(
        "measurement_id",
        iso_text(F.col("measurement_datetime")).alias("time_text"),
        iso_text(F.col("measurement_date")).alias("date_text"),
    )


def time_elements(spark: SparkSession, folder: str) -> DataFrame:
    return sections.time_elements(_tables(spark, folder).measurement)


def sparse_records(spark: SparkSession, folder: str) -> DataFrame:
    """measurement_id, record: the projected row as JSON with NULL fields left out."""
    projected = measurements.measurement_projection(_tables(spark, folder).measurement)
    return projected.select("measurement_id", sparse_record(*[F.col(c) for c in projected.columns]).alias("record"))


def ontology_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.ontology_terms(t.measurement, t.concept)


def quantity_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.quantity_values(t.measurement, t.concept)


def reference_ranges(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.reference_ranges(t.measurement, t.concept)


def coded_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.coded_values(t.measurement, t.concept)


def measurement_structs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sections.measurement_structs(t.measurement, t.concept)


def collect_measurements(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return packets.collect_measurements(t.measurement, t.concept)


# ----------------------------------------------------------------------------------------
# Rejections


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rejects.rejected_rows(t.person, t.death, t.concept, t.measurement)


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rejects.rejection_summary(t.person, t.death, t.concept, t.measurement)


# ----------------------------------------------------------------------------------------
# Documents


def packet_metadata(spark: SparkSession, folder: str, created: _dt.datetime | None = None, created_by: str = sections.DEFAULT_CREATOR) -> DataFrame:
    t = _tables(spark, folder)
    return sections.packet_metadata(t.person, created or run_started(spark), created_by)


def packet_assembly(spark: SparkSession, folder: str, created: _dt.datetime | None = None) -> DataFrame:
    """person_id, id, subject (id, sex, date_of_birth), n_measurements, has_meta_data, n_sections."""
    t = _tables(spark, folder)
    packed = packets.phenopackets(
        t.person, t.visit_occurrence, t.death, t.concept, t.measurement, created or run_started(spark)
    )
    p = F.col("packet")
    return packed.select(
        "person_id",
        p["id"].alias("id"),
        F.struct(p["subject"]["id"].alias("id"), p["subject"]["sex"].alias("sex"), p["subject"]["date_of_birth"].alias("date_of_birth")).alias("subject"),
        F.when(p["measurements"].isNull(), F.lit(0)).otherwise(F.size(p["measurements"])).cast("int").alias("n_measurements"),
        p["meta_data"].isNotNull().alias("has_meta_data"),
        "n_sections",
    )


def phenopackets(spark: SparkSession, folder: str, created: _dt.datetime | None = None) -> DataFrame:
    """person_id, packet: the nested document before rendering, plus n_sections."""
    t = _tables(spark, folder)
    return packets.phenopackets(t.person, t.visit_occurrence, t.death, t.concept, t.measurement, created or run_started(spark))


def packet_json(spark: SparkSession, folder: str, created: _dt.datetime | None = None) -> DataFrame:
    """person_id, id, document: each person's packet rendered as proto3-style JSON."""
    t = _tables(spark, folder)
    docs = export.documents(t, created or run_started(spark)).select("person_id", "id", "document")
    return export.write_documents(docs, output_folder(spark, "packet_json"))


def export_phenopackets(spark: SparkSession, folder: str, created: _dt.datetime | None = None, created_by: str = sections.DEFAULT_CREATOR) -> DataFrame:
    t = _tables(spark, folder)
    out = output_folder(spark, "export_phenopackets")
    return export.export_phenopackets(spark, t, out, created or run_started(spark), created_by)


SNOMED = {
    "id": "snomed",
    "name": "SNOMED Clinical Terms",
    "url": "http://snomed.info/sct",
    "version": None,
    "namespace_prefix": "SNOMED",
    "iri_prefix": "http://snomed.info/id/",
}


def export_phenopackets_with_sections(
    spark: SparkSession, folder: str, created: _dt.datetime | None = None, created_by: str = sections.DEFAULT_CREATOR
) -> DataFrame:
    """person_id, disease_ids, resource_ids, document: documents that list diseases and the ontology these come from."""
    t = _tables(spark, folder)
    diseases = conditions.disease_lists(conditions.disease_sections(t.person, t.condition_occurrence, t.concept))
    out = output_folder(spark, "export_phenopackets_with_sections")
    resources = (*sections.DEFAULT_RESOURCES, SNOMED)
    written = export.export_phenopackets(
        spark, t, out, created or run_started(spark), created_by, resources, {"diseases": diseases}
    )
    d, none = F.from_json("document", DOCUMENT_SCHEMA), F.array().cast("array<string>")
    return written.select(
        "person_id",
        F.coalesce(F.transform(d["diseases"], lambda disease: disease["term"]["id"]), none).alias("disease_ids"),
        F.coalesce(F.transform(d["metaData"]["resources"], lambda resource: resource["id"]), none).alias("resource_ids"),
        "document",
    )


def export_cohort_phenopackets(
    spark: SparkSession,
    folder: str,
    cohort_definition_id: int | None = None,
    created: _dt.datetime | None = None,
    created_by: str = sections.DEFAULT_CREATOR,
) -> DataFrame:
    t = _tables(spark, folder)
    cid = largest_cohort(t) if cohort_definition_id is None else cohort_definition_id
    out = output_folder(spark, "export_cohort_phenopackets")
    return export.export_cohort_phenopackets(spark, t, cid, out, created or run_started(spark), created_by)


def export_single_patient(
    spark: SparkSession,
    folder: str,
    person_id: int | None = None,
    created: _dt.datetime | None = None,
    created_by: str = sections.DEFAULT_CREATOR,
) -> DataFrame:
    """One person's document (default: the smallest person id)."""
    t = _tables(spark, folder)
    pid = person_id if person_id is not None else int(t.person.agg(F.min("person_id")).first()[0])
    out = output_folder(spark, "export_single_patient")
    return export.export_single_patient(spark, t, pid, out, created or run_started(spark), created_by)


def packet_json_sink(spark: SparkSession, folder: str, created: _dt.datetime | None = None) -> DataFrame:
    """id, document: the JSON Lines written to a fresh export folder, read back."""
    t = _tables(spark, folder)
    out = output_folder(spark, "packet_json_sink")
    return export.packet_json_sink(spark, export.documents(t, created or run_started(spark)), out)


# ----------------------------------------------------------------------------------------
# Conditions, results and survival


def disease_sections(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return conditions.disease_sections(t.person, t.condition_occurrence, t.concept)


def condition_eras(spark: SparkSession, folder: str) -> DataFrame:
    return conditions.condition_eras(_tables(spark, folder).condition_occurrence)


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return results.latest_results(t.measurement, t.concept)


def assign_missing_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return results.assign_missing_visits(t.measurement, t.visit_occurrence)


def survival_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return survival.survival_by_sex(t.person, t.visit_occurrence, t.death)


# ----------------------------------------------------------------------------------------
# Data quality


def validate_cdm_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Offending rows, also written to a quarantine table; returns the written table."""
    t = _tables(spark, folder)
    out = output_folder(spark, "quarantine")
    quality.write_quarantine(quality.validate_cdm_inputs(t), out)
    return spark.read.parquet(out).select(*quality.QUARANTINE_COLUMNS)


def unmapped_concept_usage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_concept_usage(_tables(spark, folder))


def visit_link_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.visit_link_check(t.measurement, t.visit_occurrence)


def events_after_death(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.events_after_death(t.death, t.visit_occurrence, t.measurement)


def duplicate_measurement_resends(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_measurement_resends(_tables(spark, folder).measurement)


# ----------------------------------------------------------------------------------------
# Profiles


def assay_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.assay_value_profile(t.measurement, t.concept)


def unit_variants_by_assay(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.unit_variants_by_assay(t.measurement, t.concept)


def out_of_range_measurements(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.out_of_range_measurements(t.measurement, t.concept)


def person_measurement_load(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return profiles.person_measurement_load(_tables(spark, folder).measurement, k)


def packet_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.packet_size_distribution(t.person, t.concept, t.measurement)


def measurement_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.measurement_time_span(_tables(spark, folder).measurement)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.late_arrival_report(_tables(spark, folder).measurement)


def cohort_membership_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiles.cohort_membership_summary(t.cohort, t.person, t.measurement)


def approx_distinct_persons_per_assay(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_persons_per_assay(_tables(spark, folder).measurement)


def approx_value_quantiles_per_assay(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_value_quantiles_per_assay(_tables(spark, folder).measurement)


def approx_top_assays(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return profiles.approx_top_assays(_tables(spark, folder).measurement, k)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_counts(_tables(spark, folder).measurement)



ORDER_BY_PERSON_SQL = """
SELECT person_id, CAST(person_id AS VARCHAR) AS id, row_number() OVER (ORDER BY person_id) AS position FROM person
"""

EPOCH_SECONDS_SQL = """
SELECT person_id, epoch_us(birth_datetime) // 1000000 AS seconds,
       make_timestamp((epoch_us(birth_datetime) // 1000000) * 1000000) AS whole_second
FROM person
"""

ISO_TIMESTAMPS_SQL = """
SELECT measurement_id, strftime(measurement_datetime, '%Y-%m-%dT%H:%M:%S.%fZ') AS time_text,
       strftime(CAST(measurement_date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%fZ') AS date_text
FROM measurement
"""
