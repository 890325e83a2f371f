"""Nested sections of a phenopacket, built as structs with Spark expressions.

Each optional struct is guarded with ``when`` so that a missing part is NULL rather than a
struct of NULLs (which would render as ``{}``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from phenoweave.functions.times import time_element, whole_second
from phenoweave.operators.deaths import distinct_deaths, first_record_per_person
from phenoweave.operators.persons import (
    DECEASED,
    TAXONOMY_ID,
    TAXONOMY_LABEL,
    latest_visits,
    person_id_text,
    sex_code,
    sex_name,
    vital_status_name,
)
from phenoweave.operators.rejects import CLASSIFIED_CTE, FIRST_FACTS_CTE, classify, kept
from phenoweave.operators.vocabulary import attach_term, terms_for

# The one ontology resource every document lists, and the schema version it follows.
DEFAULT_RESOURCES = (
    {
        "id": "hp",
        "name": "human phenotype ontology",
        "url": "http://purl.obolibrary.org/obo/hp.owl",
        "version": "2018-03-08",
        "namespace_prefix": "HP",
        "iri_prefix": "hp",
    },
)
SCHEMA_VERSION = "2.0"
DEFAULT_CREATOR = "creator"

RESOURCE_FIELDS = ("id", "name", "url", "version", "namespace_prefix", "iri_prefix")


def term(term_id: Column, label: Column) -> Column:
    return F.struct(term_id.alias("id"), label.alias("label"))


def taxonomy() -> Column:
    return term(F.lit(TAXONOMY_ID), F.lit(TAXONOMY_LABEL))


def unit_term() -> Column:
    return term(F.col("unit_id"), F.col("unit_label"))


def reference_range() -> Column:
    """Unit, low and high, present when either bound is; bounds copied even if low > high."""
    either = F.col("range_low").isNotNull() | F.col("range_high").isNotNull()
    return F.when(
        either,
        F.struct(unit_term().alias("unit"), F.col("range_low").alias("low"), F.col("range_high").alias("high")),
    )


def quantity() -> Column:
    """Unit, the number parsed from the text, and the optional range; numeric rows only."""
    return F.when(
        F.col("value_as_number").isNotNull(),
        F.struct(unit_term().alias("unit"), F.col("value").alias("value"), reference_range().alias("reference_range")),
    )


def ontology_class() -> Column:
    """The value concept's compact id labelled with the source text; coded rows only."""
    return F.when(F.col("value_as_number").isNull(), term(F.col("value_id"), F.col("value_source_value")))


def entry_columns() -> list[Column]:
    return [
        "measurement_id",
        "person_id",
        term(F.col("assay_id"), F.col("assay_label")).alias("assay"),
        quantity().alias("quantity"),
        ontology_class().alias("ontology_class"),
        time_element(F.col("measurement_datetime")).alias("time_observed"),
    ]


def measurement_entries(m: DataFrame, concept: DataFrame) -> DataFrame:
    """The document entry of every kept measurement, with the columns needed to order it."""
    return kept(classify(m, concept)).select(*entry_columns(), "measurement_datetime")


def measurement_structs(m: DataFrame, concept: DataFrame) -> DataFrame:
    return measurement_entries(m, concept).drop("measurement_datetime")


def quantity_values(m: DataFrame, concept: DataFrame) -> DataFrame:
    c = kept(classify(m, concept, with_value_terms=False)).where(F.col("value_as_number").isNotNull())
    return c.select("measurement_id", quantity().alias("quantity"))


def reference_ranges(m: DataFrame, concept: DataFrame) -> DataFrame:
    c = kept(classify(m, concept, with_value_terms=False)).where(F.col("value_as_number").isNotNull())
    return c.select("measurement_id", reference_range().alias("reference_range"))


def coded_values(m: DataFrame, concept: DataFrame) -> DataFrame:
    c = kept(classify(m, concept)).where(F.col("value_as_number").isNull())
    return c.select("measurement_id", ontology_class().alias("ontology_class"))


def ontology_terms(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Assay, unit and value terms of every measurement, plus the constant taxonomy."""
    terms = terms_for(concept, m, "measurement_concept_id", "unit_concept_id", "value_as_concept_id")
    out = attach_term(m, terms, "measurement_concept_id", "assay")
    out = attach_term(out, terms, "unit_concept_id", "unit")
    out = attach_term(out, terms, "value_as_concept_id", "value")
    return out.select(
        "measurement_id",
        term(F.col("assay_id"), F.col("assay_label")).alias("assay"),
        term(F.col("unit_id"), F.col("unit_label")).alias("unit"),
        term(F.col("value_id"), F.col("value_source_value")).alias("value"),
        taxonomy().alias("taxonomy"),
    )


def time_elements(m: DataFrame) -> DataFrame:
    return m.select("measurement_id", time_element(F.col("measurement_datetime")).alias("time_observed"))


def vital_status_column(prefix: str = "") -> Column:
    """Status DECEASED with the kept fact's optional time and cause; NULL without a fact."""
    t = F.col(f"{prefix}time_of_death")
    cid = F.col(f"{prefix}cause_of_death_id")
    label = F.col(f"{prefix}cause_of_death_label")
    return F.when(
        F.col(f"{prefix}n_facts").isNotNull(),
        F.struct(
            vital_status_name(F.lit(DECEASED)).alias("status"),
            time_element(t).alias("time_of_death"),
            F.when(cid.isNotNull() & label.isNotNull(), term(cid, label)).alias("cause_of_death"),
        ),
    )


def first_facts(person: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    return first_record_per_person(distinct_deaths(person, death, concept))


def vital_status_struct(person: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    facts = first_facts(person, death, concept)
    return person.select("person_id").join(facts, "person_id", "left").select(
        "person_id", vital_status_column().alias("vital_status")
    )


def person_facts(person: DataFrame, visits: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    """Per person: birth, gender, latest visit and the kept death fact (one row per person)."""
    return (
        person.select("person_id", "birth_datetime", "gender_concept_id")
        .join(latest_visits(visits), "person_id", "left")
        .join(first_facts(person, death, concept), "person_id", "left")
    )


def subject_columns() -> list[Column]:
    """The fields of the subject section, from the columns of :func:`person_facts`."""
    return [
        person_id_text(F.col("person_id")).alias("id"),
        F.lit(None).cast(ArrayType(StringType())).alias("alternate_ids"),
        whole_second(F.col("birth_datetime")).alias("date_of_birth"),
        time_element(F.col("time_at_last_encounter")).alias("time_at_last_encounter"),
        vital_status_column().alias("vital_status"),
        sex_name(sex_code(F.col("gender_concept_id"))).alias("sex"),
        taxonomy().alias("taxonomy"),
    ]


def subjects(person: DataFrame, visits: DataFrame, death: DataFrame, concept: DataFrame) -> DataFrame:
    """Each person's subject section: id, birth, last encounter, vital status, sex, taxonomy."""
    facts = person_facts(person, visits, death, concept)
    return facts.select("person_id", *subject_columns()).withColumnRenamed("id", "subject_id")


def default_created() -> _dt.datetime:
    """Now, truncated to the second, as a UTC instant."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def metadata_column(created: _dt.datetime, created_by: str = DEFAULT_CREATOR, resources=DEFAULT_RESOURCES) -> Column:
    """The provenance block: creation time, creator, resources and schema version."""
    if created.tzinfo is None:
        created = created.replace(tzinfo=_dt.timezone.utc)
    seconds = int(created.timestamp())
    resource_structs = [F.struct(*[F.lit(r[f]).cast("string").alias(f) for f in RESOURCE_FIELDS]) for r in resources]
    return F.struct(
        F.timestamp_seconds(F.lit(seconds)).alias("created"),
        F.lit(created_by).alias("created_by"),
        F.array(*resource_structs).alias("resources"),
        F.lit(SCHEMA_VERSION).alias("phenopacket_schema_version"),
    )


def packet_metadata(person: DataFrame, created: _dt.datetime | None = None, created_by: str = DEFAULT_CREATOR) -> DataFrame:
    meta = metadata_column(created or default_created(), created_by)
    return person.select("person_id", meta.alias("_m")).select("person_id", "_m.*")


ONTOLOGY_TERMS_SQL = """
WITH terms AS (SELECT concept_id, concat(coalesce(vocabulary_id, ''), ':', coalesce(concept_code, '')) AS term_id,
                      concept_name AS term_label FROM concept)
SELECT m.measurement_id,
       {'id': coalesce(a.term_id, ':'), 'label': a.term_label} AS assay,
       {'id': coalesce(u.term_id, ':'), 'label': u.term_label} AS unit,
       {'id': coalesce(v.term_id, ':'), 'label': m.value_source_value} AS value,
       {'id': 'NCBITaxon:9606', 'label': 'human'} AS taxonomy
FROM measurement m
LEFT JOIN terms a ON a.concept_id = m.measurement_concept_id
LEFT JOIN terms u ON u.concept_id = m.unit_concept_id
LEFT JOIN terms v ON v.concept_id = m.value_as_concept_id
"""

_RANGE = """CASE WHEN range_low IS NOT NULL OR range_high IS NOT NULL
  THEN {'unit': {'id': unit_id, 'label': unit_label}, 'low': range_low, 'high': range_high} END"""
_QUANTITY = "{'unit': {'id': unit_id, 'label': unit_label}, 'value': value, 'reference_range': " + _RANGE + "}"
_CODED = "{'id': value_id, 'label': value_source_value}"


def _time(column: str) -> str:
    """A time element in DuckDB: whole seconds toward zero, or NULL."""
    return (
        f"CASE WHEN {column} IS NOT NULL THEN {{'timestamp': "
        f"make_timestamp((epoch_us(CAST({column} AS TIMESTAMP)) // 1000000) * 1000000)}} END"
    )


QUANTITY_VALUES_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT measurement_id, {_QUANTITY} AS quantity FROM classified WHERE reason IS NULL AND value_as_number IS NOT NULL
"""

REFERENCE_RANGES_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT measurement_id, {_RANGE} AS reference_range FROM classified WHERE reason IS NULL AND value_as_number IS NOT NULL
"""

CODED_VALUES_SQL = f"""
WITH {CLASSIFIED_CTE} SELECT measurement_id, {_CODED} AS ontology_class FROM classified WHERE reason IS NULL AND value_as_number IS NULL
"""

MEASUREMENT_STRUCTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT measurement_id, person_id, {{'id': assay_id, 'label': assay_label}} AS assay,
       CASE WHEN value_as_number IS NOT NULL THEN {_QUANTITY} END AS quantity,
       CASE WHEN value_as_number IS NULL THEN {_CODED} END AS ontology_class,
       {_time("measurement_datetime")} AS time_observed
FROM classified WHERE reason IS NULL
"""

TIME_ELEMENTS_SQL = f"SELECT measurement_id, {_time('measurement_datetime')} AS time_observed FROM measurement"

_VITAL_STATUS = f"""CASE WHEN f.person_id IS NOT NULL THEN {{
  'status': 'DECEASED', 'time_of_death': {_time("time_of_death")},
  'cause_of_death': CASE WHEN cause_of_death_id IS NOT NULL AND cause_of_death_label IS NOT NULL
                         THEN {{'id': cause_of_death_id, 'label': cause_of_death_label}} END}} END"""

VITAL_STATUS_STRUCT_SQL = f"""
WITH {FIRST_FACTS_CTE}
SELECT p.person_id, {_VITAL_STATUS} AS vital_status FROM person p LEFT JOIN first_facts f USING (person_id)
"""

SUBJECTS_SQL = f"""
WITH {FIRST_FACTS_CTE},
latest AS (SELECT person_id, max(visit_start_date) AS day FROM visit_occurrence GROUP BY 1)
SELECT p.person_id, CAST(p.person_id AS VARCHAR) AS subject_id, CAST(NULL AS VARCHAR[]) AS alternate_ids,
       make_timestamp((epoch_us(birth_datetime) // 1000000) * 1000000) AS date_of_birth,
       {_time("day")} AS time_at_last_encounter, {_VITAL_STATUS} AS vital_status,
       CASE WHEN gender_concept_id IS NULL THEN 'UNKNOWN_SEX' WHEN gender_concept_id = 8532 THEN 'FEMALE'
            WHEN gender_concept_id = 8507 THEN 'MALE' ELSE 'OTHER_SEX' END AS sex,
       {{'id': 'NCBITaxon:9606', 'label': 'human'}} AS taxonomy
FROM person p LEFT JOIN first_facts f USING (person_id) LEFT JOIN latest USING (person_id)
"""
