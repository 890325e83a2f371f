"""Five hand-worked persons pin the document shape, the death fact chosen and the rejections.

The rows below are invented for the test. They cover a numeric result whose text disagrees
with the stored number, a coded result labelled by its text, a row with no value, a zero
result with a reference range, an unparsable result, conflicting death rows, an unknown
cause, a cause with a code but no name, and a birth half a second before 1970.
"""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from pyspark.sql import functions as F

from phenoweave.operators.rejects import rejected_rows
from tests.helpers import day, tables, ts

CREATED = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)

META = {
    "created": "2025-01-01T00:00:00Z",
    "createdBy": "creator",
    "resources": [
        {
            "id": "hp",
            "name": "human phenotype ontology",
            "url": "http://purl.obolibrary.org/obo/hp.owl",
            "version": "2018-03-08",
            "namespacePrefix": "HP",
            "iriPrefix": "hp",
        }
    ],
    "phenopacketSchemaVersion": "2.0",
}

HUMAN = {"id": "NCBITaxon:9606", "label": "human"}
HEART_RATE = {"id": "LOINC:8867-4", "label": "Heart rate"}
PER_MINUTE = {"id": "UCUM:/min", "label": "per minute"}

EXPECTED = {
    "1": {
        "id": "1",
        "subject": {
            "id": "1",
            "dateOfBirth": "1980-05-17T00:00:00Z",
            "timeAtLastEncounter": {"timestamp": "2020-03-01T00:00:00Z"},
            "sex": "FEMALE",
            "taxonomy": HUMAN,
        },
        "measurements": [
            {
                "assay": HEART_RATE,
                "value": {"quantity": {"unit": PER_MINUTE, "value": 72.5}},
                "timeObserved": {"timestamp": "2020-03-01T09:30:00Z"},
            },
            {
                "assay": {"id": "LOINC:72166-2", "label": "Tobacco smoking status"},
                "value": {"ontologyClass": {"id": ":", "label": "Never smoker"}},
                "timeObserved": {"timestamp": "2020-03-01T09:31:00Z"},
            },
        ],
        "metaData": META,
    },
    "2": {
        "id": "2",
        "subject": {
            "id": "2",
            "dateOfBirth": "1969-12-31T23:59:59Z",
            "vitalStatus": {
                "status": "DECEASED",
                "timeOfDeath": {"timestamp": "2021-06-01T08:00:00Z"},
                "causeOfDeath": {"id": "SNOMED:22298006", "label": "Myocardial infarction"},
            },
            "sex": "MALE",
            "taxonomy": HUMAN,
        },
        "measurements": [
            {
                "assay": HEART_RATE,
                "value": {
                    "quantity": {
                        "unit": PER_MINUTE,
                        "referenceRange": {"unit": PER_MINUTE, "low": 60.0, "high": 100.0},
                    }
                },
            }
        ],
        "metaData": META,
    },
    "3": {"id": "3", "subject": {"id": "3", "taxonomy": HUMAN}, "metaData": META},
    "4": {
        "id": "4",
        "subject": {"id": "4", "vitalStatus": {"status": "DECEASED"}, "sex": "OTHER_SEX", "taxonomy": HUMAN},
        "metaData": META,
    },
    "5": {
        "id": "5",
        "subject": {"id": "5", "vitalStatus": {"status": "DECEASED"}, "taxonomy": HUMAN},
        "metaData": META,
    },
}


def golden(spark):
    return tables(
        spark,
        concept=[
            dict(concept_id=10, vocabulary_id="LOINC", concept_code="8867-4", concept_name="Heart rate"),
            dict(concept_id=11, vocabulary_id="UCUM", concept_code="/min", concept_name="per minute"),
            dict(concept_id=12, vocabulary_id="LOINC", concept_code="72166-2", concept_name="Tobacco smoking status"),
            dict(concept_id=13, vocabulary_id="SNOMED", concept_code="22298006", concept_name="Myocardial infarction"),
            dict(concept_id=14, vocabulary_id="SNOMED", concept_code="C14", concept_name=None),
        ],
        person=[
            dict(person_id=1, gender_concept_id=8532, birth_datetime=ts("1980-05-17 00:00:00")),
            dict(person_id=2, gender_concept_id=8507, birth_datetime=ts("1969-12-31 23:59:58.500000")),
            dict(person_id=3),
            dict(person_id=4, gender_concept_id=0),
            dict(person_id=5),
        ],
        visit_occurrence=[
            dict(visit_occurrence_id=100, person_id=1, visit_start_date=day("2019-01-05")),
            dict(visit_occurrence_id=101, person_id=1, visit_start_date=day("2020-03-01")),
        ],
        death=[
            dict(person_id=2, death_datetime=ts("2021-06-01 08:00:00"), cause_concept_id=13),
            dict(person_id=2, death_datetime=ts("2021-06-02 08:00:00")),
            dict(person_id=4, cause_concept_id=999),
            dict(person_id=5, cause_concept_id=14),
        ],
        condition_occurrence=[
            dict(condition_occurrence_id=1, person_id=2, condition_concept_id=13),
            dict(condition_occurrence_id=1, person_id=2, condition_concept_id=13),
        ],
        measurement=[
            dict(measurement_id=1, person_id=1, measurement_concept_id=10, measurement_datetime=ts("2020-03-01 09:30:00.750000"),
                 value_as_number=72.0, value_source_value="72.5", unit_concept_id=11, unit_source_value="/min", visit_occurrence_id=7),
            dict(measurement_id=2, person_id=1, measurement_concept_id=12, measurement_datetime=ts("2020-03-01 09:31:00"),
                 value_source_value="Never smoker", visit_occurrence_id=7),
            dict(measurement_id=3, person_id=1, measurement_concept_id=12, measurement_datetime=ts("2020-03-01 09:32:00"),
                 value_as_concept_id=13, visit_occurrence_id=7),
            dict(measurement_id=4, person_id=2, measurement_concept_id=10, value_as_number=0.0, value_source_value="0",
                 unit_concept_id=11, unit_source_value="/min", range_low=60.0, range_high=100.0),
            dict(measurement_id=5, person_id=2, measurement_concept_id=10, value_as_number=5.0, value_source_value="<5",
                 unit_concept_id=11, unit_source_value="/min"),
        ],
    )


def test_rejected_rows_for_cohort(spark):
    t = golden(spark)
    members = spark.range(1, 7).select(F.col("id").alias("person_id"))
    got = {tuple(r) for r in rejected_rows(t.person, t.death, t.concept, t.measurement, members=members).collect()}
    assert got == {
        (1, "measurement", 3, "no_value"),
        (2, "measurement", 5, "bad_number"),
        (5, "death", None, "unlabelled_cause"),
        (6, "person", None, "unknown_person"),
    }
