"""Estimates stay within their stated error of exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from phenoweave.plans import profiles
from phenoweave.sources.cdm import load_cdm


def test_distinct_counts(spark, data_dir):
    m = load_cdm(spark, f"{data_dir}/sf0.1").measurement
    found = profiles.approx_distinct_counts(m).first()
    exact = m.agg(F.count("*"), *(F.count_distinct(c) for c in ("person_id", "measurement_concept_id", "unit_concept_id"))).first()
    assert found.n_rows == exact[0]
    for estimate, value in zip(found[1:], exact[1:]):
        assert abs(estimate - value) <= max(2, 4 * 0.01 * value)


def test_distinct_persons_per_assay(spark, data_dir):
    m = load_cdm(spark, f"{data_dir}/sf0.1").measurement
    exact = m.groupBy("measurement_concept_id").agg(F.count_distinct("person_id").alias("n"), F.count("*").alias("rows"))
    rows = profiles.approx_distinct_persons_per_assay(m).join(exact, "measurement_concept_id").collect()
    assert len(rows) == exact.count()
    assert all(row.n_rows == row.rows and abs(row.approx_persons - row.n) <= max(2, 5 * 0.02 * row.n) for row in rows)


def test_top_assays_are_exact(spark, data_dir):
    m = load_cdm(spark, f"{data_dir}/sf0.01").measurement
    counts = sorted((-row["count"], row.measurement_concept_id) for row in m.groupBy("measurement_concept_id").count().collect())
    assert [(-row.approx_rows, row.measurement_concept_id) for row in profiles.approx_top_assays(m, 20).collect()] == counts[:20]


def test_quantiles_are_near_their_rank(spark, data_dir):
    m = load_cdm(spark, f"{data_dir}/sf0.01").measurement.where("value_as_number is not null")
    values = {row[0]: sorted(row[1]) for row in m.groupBy("measurement_concept_id").agg(F.collect_list("value_as_number")).collect()}
    rows = profiles.approx_value_quantiles_per_assay(m).collect()
    assert {row.measurement_concept_id: row.n_values for row in rows} == {assay: len(own) for assay, own in values.items()}
    for row in rows:
        own = values[row.measurement_concept_id]
        for share, found in zip(profiles.QUANTILES, row[2:]):
            below, upto = sum(v < found for v in own), sum(v <= found for v in own)
            assert found in own and below - 1 - len(own) / 10_000 <= share * len(own) <= upto + 1 + len(own) / 10_000
