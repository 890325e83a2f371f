"""Ranked search against scores worked out query by query and document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from phenoweave.llm.ranked_search import query_scores, ranked_documents, sharing_plan


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(documents: list[tuple], items: dict[int, str], k: int) -> set[tuple]:
    found = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(counts) for _, counts in found), sum(counts.total() for _, counts in found)
    rows = set()
    for item_id, text in items.items():
        scored = []
        for doc_id, counts in found:
            score = 0
            for term in terms(text):
                if (tf := counts[term]) and doc_id is not None:
                    holding = sum(term in other for _, other in found)
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
                    length = 100 - 25 + 25 * counts.total() * n_documents // n_terms
                    score += weight * (1000000000 * tf // (1000 * tf + 12 * length))
            if score:
                scored.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_ranking_equals_brute_force(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "über", "İX", "ſ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    prose = lambda n: rnd.choice([" ", "-", "\n"]).join(rnd.choices([*words, "W1"], [*weights, 1], k=n))
    documents = [(i, prose(rnd.randint(1, 60))) for i in range(300)] + [(900, None), (901, ""), (None, prose(9)), (902, "?!")]
    documents += [(1000 + i, "w3 w3 w4") for i in range(40)]
    items = {i: prose(rnd.randint(1, 25)) for i in range(23)} | {50: "w3 w4", 51: "absent", 52: ""}
    frame = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, n long").repartition(5)
    asked = spark.createDataFrame([*items.items(), (60, None), (None, "w1"), (50, "w3 w4")], "item_id long, text string")
    found = ranked_documents(frame, asked, k=20, items_at_once=10, block=32)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == brute_force(documents, items, 20)
    assert ranked_documents(frame.where("false"), asked).count() == 0
    assert ranked_documents(frame, asked.where("false")).count() == 0


def test_shared_sets_are_summed_once():
    rnd = random.Random(1)
    common = list(range(40))
    queries = [Counter(common[: rnd.randint(20, 40)] + rnd.choices(range(40, 90), k=20)) for _ in range(50)]
    plan = sharing_plan(queries)
    table = np.random.default_rng(0).integers(0, 1000, (90, 7))
    for query, scores in zip(queries, query_scores(plan, table)):
        assert scores.tolist() == sum(n * table[term] for term, n in query.items()).tolist()
    additions = len(plan.sums) + sum(len(nodes) - 1 for nodes in plan.queries)
    assert additions < 0.6 * sum(len(query) - 1 for query in queries)
