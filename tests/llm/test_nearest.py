"""Nearest vectors and nearest examples against brute force, and toxicity on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from phenoweave.llm import nearest_vectors, queries, toxicity


def test_nearest_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 6))
    data = (centres[rnd.integers(0, 12, 1500)] + rnd.normal(scale=0.1, size=(1500, 6))).round(2)
    data[700:900] = data[700]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows[20] = (20, None)
    rows[30] = (30, [float("nan")] * 6)
    rows[40] = (40, [None, *[1.0] * 5])
    rows[50] = (50, [float("inf")] * 6)
    rows[60] = (60, [0.5])
    rows += [(None, [9.0] * 6), rows[100]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, shard string")
    whole = {
        i: np.floor(1024 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))).astype(int)
        for i, v in rows
        if i not in (None, 20, 30, 40, 50)
    }
    expected = set()
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = nearest_vectors.nearest_vectors(frame, shard_rows=600, block_queries=7)
    assert {tuple(r) for r in found.collect()} == expected
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert nearest_vectors.nearest_vectors(frame.where("false")).count() == 0


def made_up_examples(rnd: random.Random, n: int) -> list[tuple[int, str, int]]:
    """Texts made up for the test in four languages that share few words; ``bad`` words mark toxic ones."""
    rows = []
    for i in range(n):
        toxic = int(i % 6 == 0)
        words = [f"l{i % 4}w{int(rnd.expovariate(0.1))}" for _ in range(rnd.randint(3, 30))]
        rows.append((i, " ".join(words + [f"bad{rnd.randrange(9)}"] * toxic + ["the"]), toxic))
    return rows


def test_nearest_examples_equal_comparing_all():
    """Cosines are worked out anew from texts; several blocks hold examples, and some are never opened."""
    rnd = random.Random(6)
    examples = made_up_examples(rnd, 900)
    counts = [Counter(text.split()) for _, text, _ in examples]
    index = toxicity.built_index([(i, label, *toxicity.counted_words(text)) for i, text, label in examples], 7)
    found_in = Counter(word for own in counts for word in own)
    toxic_in = Counter(word for own, (_, _, label) in zip(counts, examples) if label for word in own)
    n, n_toxic = len(examples), sum(label for *_, label in examples)

    def weight(word: str) -> float:
        a, b = toxic_in[word], found_in[word] - toxic_in[word]
        c, d = n_toxic - a, n - n_toxic - b
        chi2 = n * (a * d - b * c) ** 2 / ((a + b) * max(c + d, 1) * (a + c) * (b + d))
        return math.log(1 + n / found_in[word]) * (1 + math.sqrt(chi2))

    def vector(own: Counter) -> dict[str, float]:
        weights = {word: (1 + math.log(k)) * weight(word) for word, k in own.items() if word in found_in}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    vectors = [vector(own) for own in counts]
    index.opened = 0
    queries = made_up_examples(rnd, 60)
    for _, text, _ in queries:
        query = vector(Counter((text + " unknown").split()))
        expected = sorted((sum(w * v.get(word, 0) for word, w in query.items()) for v in vectors), reverse=True)[:7]
        rows, cosines = index.nearest(*index.vector(*toxicity.counted_words(text + " unknown")), 7)
        assert np.allclose(cosines, expected, atol=1e-5)
        assert np.allclose([sum(w * vectors[i].get(word, 0) for word, w in query.items()) for i in index.ids[rows]], expected, atol=1e-5)
    n_blocks = -(-len(examples) // toxicity.BLOCK)
    assert n_blocks > 10 and index.opened < 0.8 * n_blocks * len(queries)


def test_common_words_are_not_looked_up_in_lists():
    examples = made_up_examples(random.Random(7), 600)
    index = toxicity.built_index([(i, label, *toxicity.counted_words(text)) for i, text, label in examples], 7)
    listed = np.diff(index.list_starts)
    assert 0 < listed.max() <= 0.05 * len(examples)
    assert index.common_weights.astype(bool).sum() + len(index.rows) == sum(len(set(text.split())) for _, text, _ in examples)


def test_toxicity_of_held_out_documents(spark, data_dir):
    scores = queries.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert len(toxic) > 20
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_copy_of_an_example_in_rare_words_is_compared_with_it(spark):
    """The texts are made up for the test; no word is in more than one example."""
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(9)), int(i % 4 == 0)) for i in range(12)]
    examples = spark.createDataFrame(texts, "doc_id long, text string, label int")
    found = toxicity.toxicity(examples.select("doc_id", "text"), examples).collect()
    assert all(r.evidence == [r.doc_id] and (r.score > 0.5) == (r.doc_id % 4 == 0) for r in found)


def test_odd_documents_and_no_examples(spark):
    rows = [(None, "x", 1), (2, None, 1), (3, "", 1), (3, "", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    found = toxicity.toxicity(frame, none).collect()
    assert [(r.doc_id, r.score, r.predicted) for r in found] == [(None, 0.0, 0), (2, 0.0, 0), (3, 0.0, 0), (3, 0.0, 0)]
    assert toxicity.toxicity(frame.where("false"), none).count() == 0
