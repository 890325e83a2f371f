"""Repeated rows are found without moving the whole table."""

from __future__ import annotations

import pytest

from phenoweave.operators.repeats import possible_repeats
from phenoweave.plans.quality import duplicate_measurement_resends
from phenoweave.sources.cdm import repeated_rows
from tests.helpers import table


@pytest.fixture
def no_broadcasts(spark):
    """Plans as for tables whose candidates are too many for Spark to broadcast on its own."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_repeat_stays_and_few_others(spark):
    rows = [(i % 3000, None if i % 2 else "é", float(i % 3000)) for i in range(6000)] + [(i, "once", None) for i in range(5000, 9000)]
    frame = spark.createDataFrame(rows, "a long, b string, c double")
    found = [tuple(row) for row in possible_repeats(frame, frame.columns).collect()]
    assert sorted(row[0] for row in found if row[1] != "once") == sorted(row[0] for row in rows[:6000])
    assert len(found) < 6050


def test_resends_are_found_without_sorting_all_rows(spark, no_broadcasts):
    same = {"person_id": 1, "measurement_concept_id": 2, "value_source_value": "7"}
    rows = [{"measurement_id": i, **same} for i in (4, 3)] + [{"measurement_id": 5, **same, "value_source_value": "8"}]
    found = duplicate_measurement_resends(table(spark, "measurement", rows))
    assert [tuple(row) for row in found.collect()] == [(3, 1, 2, [3, 4])]
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()


def test_repeated_rows_are_counted_without_sorting_all_rows(spark, no_broadcasts):
    deaths = table(spark, "death", [{"person_id": i, "cause_source_value": text} for i, text in ((1, "a"), (1, "a"), (1, None), (1, None), (1, "A"), (2, "a"))])
    found = repeated_rows(deaths)
    assert found.first()[0] == 2
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
