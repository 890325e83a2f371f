"""Documents with optional sections, shared, read back and validated."""

from __future__ import annotations

import datetime as _dt
import hashlib
import hmac
import json
import re
import subprocess
import sys

import pytest

from phenoweave.operators import sections
from phenoweave.plans import folder_jobs as jobs
from phenoweave.sources.cdm import load_cdm

CREATED = _dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=_dt.timezone.utc)
SECRET = "made up for this test"


def test_diseases_are_listed_in_order(spark, data_dir):
    rows = jobs.export_phenopackets_with_sections(spark, f"{data_dir}/odd", CREATED).collect()
    diseases = jobs.disease_sections(spark, f"{data_dir}/odd").orderBy("person_id", "position").collect()
    expected = {}
    for row in diseases:
        expected.setdefault(row.person_id, []).append(row.disease.term.id)
    assert {row.person_id: row.disease_ids for row in rows if row.disease_ids} == expected
    assert all(row.resource_ids == ["hp", "snomed"] for row in rows)


def moved(value, days: int):
    """A parsed document with all its times moved."""
    if isinstance(value, dict):
        return {k: moved(v, days) if k != "metaData" else v for k, v in value.items()}
    if isinstance(value, list):
        return [moved(v, days) for v in value]
    try:
        time = _dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ") if isinstance(value, str) else None
    except ValueError:
        return value
    return (time + _dt.timedelta(days=days)).strftime("%Y-%m-%dT%H:%M:%SZ") if time else value


JOB = """
import sys
from pyspark.sql import SparkSession
from phenoweave.plans import sharing
from phenoweave.sources.cdm import load_cdm
folder, scratch, secret = sys.argv[1:]
settings = {
    "spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC", "spark.sql.shuffle.partitions": "2",
    "spark.checkpoint.dir": scratch + "/checkpoint", "spark.eventLog.enabled": "true", "spark.eventLog.dir": scratch + "/log",
}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
sharing.export_deidentified_phenopackets(spark, load_cdm(spark, folder), secret, scratch + "/out", scratch + "/link")
spark.stop()
"""
