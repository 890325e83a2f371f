"""The quality classifier on held-out documents, its optimiser against a plain one, and odd rows."""

from __future__ import annotations

import numpy as np

from phenoweave.llm import quality_classifier, queries


def test_quality_of_held_out_documents(spark, data_dir):
    scores = queries.document_quality_scores(spark, f"{data_dir}/sf0.1")
    rows = scores.where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").collect()
    bad = [row for row in rows if not row.quality]
    assert len(bad) > 100
    assert sum(not row.predicted for row in bad) >= 0.95 * len(bad)
    assert sum(not row.predicted for row in rows if row.quality) <= 0.01 * len(rows)


def test_coordinate_descent_finds_the_least_loss():
    """No small change of the weights lowers the loss."""
    rnd = np.random.default_rng(2)
    rows = [np.unique(rnd.integers(0, 40, 12)).astype(np.int32) for _ in range(80)]
    labels = np.array([int((row < 15).sum() > 4) for row in rows])
    sizes = [len(row) for row in rows]
    examples = quality_classifier.Examples(np.cumsum(sizes), np.concatenate(rows), np.repeat(1 / np.sqrt(sizes), sizes), labels)
    ratios = quality_classifier.log_count_ratios(examples)
    found = quality_classifier.fitted_weights(examples, most_passes=2000, tolerance=1e-6)
    table = np.zeros((80, 41))
    for i, row in enumerate(rows):
        table[i, row], table[i, 40] = ratios[row] / np.sqrt(len(row)), 1
    known = np.flatnonzero(ratios[:40])
    weights = np.zeros(41)
    weights[known], weights[40] = found[known] / ratios[known], found[-1]
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - (2 * labels - 1) * (table @ w)).sum()
    for _ in range(300):
        assert loss(weights) <= loss(weights + rnd.normal(scale=0.01, size=41)) + 1e-6


def test_odd_documents_and_few_examples(spark):
    rows = [(None, "x", 1), (2, None, 1), (3, "", 1), (3, "", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score int")
    none = spark.createDataFrame([], "text string, label int")
    found = quality_classifier.quality(frame, none).collect()
    assert [(r.doc_id, r.score, r.predicted) for r in found] == [(None, 0.5, 1), (2, 0.5, 1), (3, 0.5, 1), (3, 0.5, 1)]
    one_kind = spark.createDataFrame([("a", 0), (None, 0)], "text string, label int")
    assert all(r.score < 0.5 and not r.predicted for r in quality_classifier.quality(frame, one_kind).collect())
    assert quality_classifier.quality(frame.where("false"), none).count() == 0
