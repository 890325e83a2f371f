"""Streams stopped and restarted midway end with exactly the batch results, each row once."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from phenoweave.operators.ordering import with_blocks
from phenoweave.operators.rejects import classify, measurement_rejections
from phenoweave.operators.sections import measurement_structs
from phenoweave.sources.cdm import load_cdm
from phenoweave.streaming import jobs
from tests.helpers import day, spark_rows, table


def _feed(rows, order: str, folder: str, blocks: range, n_files: int = 6) -> None:
    """Write the given order-ranges of ``rows`` as files, one after another."""
    keyed = with_blocks(rows, order, n_files)
    present = sorted(r[0] for r in keyed.select("_blk").distinct().collect())
    for b in [present[i] for i in blocks if i < len(present)]:
        keyed.where(F.col("_blk") == b).drop("_blk").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_phases(spark, rows, order, table, root, start):
    _feed(rows, order, f"{root}/in", range(0, 3))
    for phase in range(2):
        if phase == 1:
            _feed(rows, order, f"{root}/in", range(3, 6))
        q = start(jobs.table_stream(spark, f"{root}/in", table), f"{root}/out", f"{root}/ckpt")
        q.awaitTermination()
        assert q.exception() is None


def test_measurement_packets_survive_restart(spark, data_dir, scratch):
    t = load_cdm(spark, f"{data_dir}/odd")
    _run_in_two_phases(
        spark, t.measurement, "measurement_id", "measurement", scratch,
        lambda s, o, c: jobs.start_measurement_packets(s, t.concept, o, c),
    )
    got = jobs.read_measurement_packets(spark, f"{scratch}/out")
    assert spark_rows(got) == spark_rows(measurement_structs(t.measurement, t.concept))
    rejected = spark.read.parquet(f"{scratch}/out/rejected_rows").drop("batch_id")
    assert spark_rows(rejected) == spark_rows(measurement_rejections(classify(t.measurement, t.concept)))


def test_rejected_rows_file_sink(spark, data_dir, scratch):
    t = load_cdm(spark, f"{data_dir}/odd")
    _run_in_two_phases(
        spark, t.measurement, "measurement_id", "measurement", scratch,
        lambda s, o, c: jobs.start_rejected_measurements(s, t.concept, o, c),
    )
    got = jobs.read_rejected_measurements(spark, f"{scratch}/out")
    assert spark_rows(got) == spark_rows(measurement_rejections(classify(t.measurement, t.concept)))


def test_person_counts_and_last_encounter(spark, data_dir, scratch):
    t = load_cdm(spark, f"{data_dir}/odd")
    _run_in_two_phases(
        spark, t.measurement, "measurement_id", "measurement", f"{scratch}/m",
        lambda s, o, c: jobs.start_person_measurement_counts(s, t.concept, o, c),
    )
    c = classify(t.measurement, t.concept)
    expected = c.groupBy("person_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )
    assert spark_rows(jobs.read_person_measurement_counts(spark, f"{scratch}/m/out")) == spark_rows(expected)

    # Visits arrive in hash order, so older visits often come after newer ones.
    visits = t.visit_occurrence.withColumn("_arrival", F.xxhash64("visit_occurrence_id"))
    visits.write.parquet(f"{scratch}/v_staged")
    staged = spark.read.parquet(f"{scratch}/v_staged")
    _feed(staged, "_arrival", f"{scratch}/v/in", range(0, 3))
    for phase in range(2):
        if phase == 1:
            _feed(staged, "_arrival", f"{scratch}/v/in", range(3, 6))
        stream = jobs.table_stream(spark, f"{scratch}/v/in", "visit_occurrence")
        q = jobs.start_last_encounter(stream, f"{scratch}/v/out", f"{scratch}/v/ckpt", snapshot_every=2)
        q.awaitTermination()
    expected = t.visit_occurrence.groupBy("person_id").agg(
        F.max("visit_start_date").alias("time_at_last_encounter"), F.count(F.lit(1)).alias("n_visits")
    )
    assert spark_rows(jobs.read_last_encounter(spark, f"{scratch}/v/out")) == spark_rows(expected)
    snapshots = {r.upto for r in spark.read.parquet(f"{scratch}/v/out/base").select("upto").distinct().collect()}
    assert len(snapshots) >= 2


@pytest.fixture(params=["UTC", "America/New_York"])
def machine_zone(request, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", request.param)
        time.tzset()
        yield
    time.tzset()


def test_daily_counts_drop_late_rows_exactly(spark, data_dir, scratch, machine_zone):
    """Late rows are told apart the same way whatever the time zone of the machine."""
    t = load_cdm(spark, f"{data_dir}/odd")
    _run_in_two_phases(
        spark, t.measurement, "measurement_id", "measurement", scratch,
        lambda s, o, c: jobs.start_assay_daily_counts(s, o, c, lateness="2 days"),
    )
    got = jobs.read_assay_daily_counts(spark, f"{scratch}/out")
    assert spark_rows(got) == spark_rows(jobs.daily_counts_batch(t.measurement, "2 days"))
    timed = t.measurement.where(F.col("measurement_datetime").isNotNull()).count()
    late = jobs.read_late_rows(spark, f"{scratch}/out").first()[0]
    assert late + sum(r.n_rows for r in got.collect()) == timed


def test_deaths_contradicted_by_events_that_came_before_or_after(spark, scratch):
    """Person 1's earlier death comes last, person 2 is seen on the day of death only, person 3's event comes first."""
    rows = {
        "death": [[(1, "2020-01-05"), (2, "2020-01-01"), (1, "2020-01-05")], [(3, "2020-01-01"), (1, "2020-01-02")]],
        "visit_occurrence": [[(1, "2020-01-04"), (3, "2020-02-01"), (4, "2020-01-01")], [(2, "2020-01-01")]],
        "measurement": [[(1, "2020-01-06")], [(1, "2020-01-03"), (3, "2020-01-02")]],
    }
    dates = {"death": "death_date", "visit_occurrence": "visit_start_date", "measurement": "measurement_date"}
    for part in range(2):
        for name, parts in rows.items():
            data = [{"person_id": person_id, dates[name]: day(date)} for person_id, date in parts[part]]
            table(spark, name, data).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [jobs.table_stream(spark, f"{scratch}/{name}", name) for name in rows]
        jobs.start_contradicted_deaths(*streams, f"{scratch}/out", f"{scratch}/ckpt", snapshot_every=2).awaitTermination()
    found = {tuple(row) for row in jobs.read_contradicted_deaths(spark, f"{scratch}/out").collect()}
    assert found == {(1, day("2020-01-02"), day("2020-01-06"), 3), (3, day("2020-01-01"), day("2020-02-01"), 2)}
