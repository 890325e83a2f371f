"""Repeated passages: windows against brute force, planted passages found, clean texts left alone."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoweave.llm import passages


def test_compact_windows_equal_brute_force():
    rnd = np.random.default_rng(1)
    for length in (2, 5, 9):
        values = rnd.integers(1, 60, 200).astype(np.uint64)
        values[[0, 50, 51, 120, 199]] = 0
        expected = set()
        for centre, value in enumerate(values.tolist()):
            first = last = centre
            while value and values[first - 1] > value:
                first -= 1
            while value and values[last + 1] >= value:
                last += 1
            if value and last - first + 1 >= length:
                expected.add((first, centre, last))
        assert set(zip(*(x.tolist() for x in passages.compact_windows(values, length)))) == expected


def prose(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choices("aeionrstlé", k=rnd.randint(1, 6))) for _ in range(n)]


def corpus() -> tuple[list[tuple[int | None, str | None, int, str]], set[int], str]:
    """Clean documents, and some that share a passage of 60 words, exactly or with one word changed."""
    rnd = random.Random(8)
    shared = prose(rnd, 60)
    rows, planted = [(900, None), (901, ""), (902, "short text"), (None, " ".join(prose(rnd, 200)))], set()
    for doc_id in range(120):
        words = prose(rnd, rnd.randint(60, 500))
        if doc_id % 4 == 0:
            passage = list(shared)
            if doc_id % 8 == 0 and doc_id:
                passage[30] = "changed"
            at = rnd.randrange(len(words))
            words[at:at] = passage
            planted.add(doc_id)
        rows.append((doc_id, " ".join(words)))
    rows += [rows[10], (500, rows[11][1])]
    planted |= {500, rows[11][0]}
    return [(i, text, len(text or ""), "x") for i, text in rows], planted, " ".join(shared[:30])


def test_planted_passages_are_found_and_cut_once(spark):
    rows, planted, start_of_shared = corpus()
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, start_word string").repartition(5)
    found = passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == planted
    assert {r.doc_id for r in found} == planted - {0, rows[11][0]} | ({rows[11][0]} if rows[11][0] % 4 == 0 else set())
    texts = {r[0]: r[1].lower().split() for r in rows if r[1]}
    for r in found:
        assert r.n_words >= 50 and r.similarity >= 0.8
        a, b = texts[r.doc_id][r.start_word :][: r.n_words], texts[r.other_doc_id][r.other_start_word :][: r.n_words]
        assert sum(x == y for x, y in zip(a, b)) >= 0.8 * len(a)

    cut = passages.without_repeats(documents)
    assert cut.schema.names == documents.schema.names
    after = cut.collect()
    assert len(after) == len(rows)
    assert sum(start_of_shared in (r.text or "") for r in after) == 1
    before = {r[0]: r[1] for r in rows}
    assert all(r.text == before[r.doc_id] for r in after if r.doc_id not in planted)
    assert all(r.n_chars == len(r.text or "") for r in after)


@pytest.mark.parametrize("original", [0, 17, 40])
def test_copies_that_each_change_another_word_are_found(spark, original):
    """Each is like the original, wherever that comes, but hardly any two copies are like each other."""
    rnd = random.Random(3)
    shared = prose(rnd, 55)
    rows = [(original, " ".join(shared))]
    for doc_id in set(range(41)) - {original}:
        words = list(shared)
        words[7 + doc_id] = f"changed{doc_id}"
        rows.append((doc_id, " ".join(prose(rnd, 80) + words + prose(rnd, 80))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {doc_id for r in found.collect() for doc_id in (r.doc_id, r.other_doc_id)} == set(range(41))


def test_regions_find_any_other_one_alike():
    """The first and third are like the second only, the fourth is like none."""
    second = np.arange(46, dtype=np.uint64)
    first, third, other = second.copy(), second.copy(), second + np.uint64(1000)
    first[:5] += np.uint64(500)
    third[40:45] += np.uint64(700)
    regions = [(20, values) for values in (first, second, third, other)]
    assert dict(passages.alike_partners(regions, [0, 2, 3], 46, 0.8)) == {0: 1, 2: 1}


def test_chains_of_regions_stay_connected():
    """Each is like its neighbours in the chain only; a partner for each would leave the chain in pieces."""
    values = np.arange(1000, 1064, dtype=np.uint64)
    chain = [values[4 * i : 4 * i + 46] for i in range(4)]
    for order in ([0, 1, 2, 3], [1, 0, 3, 2], [3, 0, 2, 1]):
        links = list(passages.alike_partners([(22, chain[i]) for i in order], [0, 1, 2, 3], 46, 0.8))
        assert {tuple(sorted((order[i], order[j]))) for i, j in links} == {(0, 1), (1, 2), (2, 3)}


def test_regions_are_linked_as_comparing_all_of_them_would():
    """Alike regions are connected, and each is linked to an earlier one if it is like any."""
    rnd = np.random.default_rng(4)
    original, regions = rnd.integers(1, 1 << 60, 91).astype(np.uint64), []
    for _ in range(60):
        changed = original.copy()
        for at in rnd.integers(0, 91, rnd.integers(1, 5)):
            changed[at : at + 5] = rnd.integers(1, 1 << 60, len(changed[at : at + 5]))
        regions.append((45, changed))
    alike = {(i, j) for j in range(60) for i in range(j) if any(passages.similar_runs(regions[i][1], regions[j][1], 46, 0.8))}
    links = {tuple(sorted(link)) for link in passages.alike_partners(regions, list(range(60)), 46, 0.8)}

    def groups(edges):
        root = list(range(60))
        for i, j in edges:
            root = [root[i] if r == root[j] else r for r in root]
        return {frozenset(k for k in range(60) if root[k] == r) for r in root}

    assert links <= alike and len(links) < len(alike)
    assert groups(links) == groups(alike)
    assert {j for _, j in links} == {j for _, j in alike}


def test_similar_parts_of_an_unlike_run_are_found():
    """Three alike parts with unlike shingles between them, which are too many for the whole run."""
    a = np.arange(1, 159, dtype=np.uint64)
    b = a.copy()
    b[46:56] += np.uint64(1000)
    b[102:112] += np.uint64(1000)
    assert [(start, end) for start, end, _ in passages.similar_runs(a, b, 46, 0.8)] == [(0, 46), (56, 158)]


def test_documents_connected_by_passages_form_a_group(spark):
    """The first and third document share nothing, but both share a passage with the second."""
    rnd = random.Random(9)
    one, two = prose(rnd, 60), prose(rnd, 60)
    texts = [one + prose(rnd, 60), two + prose(rnd, 60) + one, prose(rnd, 60) + two, prose(rnd, 90)]
    found = passages.repeated_passages(spark.createDataFrame([(5 + i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {(r.doc_id, r.other_doc_id, r.group_id) for r in found.collect()} == {(6, 5, 5), (7, 6, 5)}


def test_unlike_windows_of_one_key_take_time_in_proportion():
    """Regions that share a short common line only; each is compared with few others."""
    rnd = np.random.default_rng(5)
    line = rnd.integers(1, 1 << 60, 15).astype(np.uint64)
    seconds = []
    for n in (1000, 4000):
        texts = rnd.integers(1, 1 << 60, (n, 91)).astype(np.uint64)
        texts[:, 40:55] = line
        start = time.process_time()
        assert not list(passages.alike_partners([(45, text) for text in texts], list(range(n)), 46, 0.8))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0] + 0.5


def test_regions_without_a_partner_are_left_out_at_once(monkeypatch):
    """Of many regions around a common line only two are alike; none is compared one by one."""
    rnd = np.random.default_rng(6)
    words = rnd.integers(1, 1 << 16, (500, 95)).astype(np.uint16)
    words[:, 40:55] = words[0, 40:55]
    words[321] = words[123]
    words[321, 3] += 1
    monkeypatch.setattr(passages, "alike_partners", None)
    number = np.arange(500)
    left, right = passages.region_links(number * 0, number * 0, number * 0, number * 0 + (45 << 32), [w.tobytes() for w in words], 46, 0.8)
    assert (left.tolist(), right.tolist()) == ([321], [123])


def test_empty_table(spark):
    none = spark.range(1).select(F.lit(1).cast("long").alias("doc_id"), F.lit("x").alias("text")).where("false")
    assert passages.repeated_passages(none).count() == 0
    assert passages.without_repeats(none).count() == 0


def test_cutting_keeps_everything_else():
    assert passages.without_words("a  b\nc é d", [(3, 1), (1, 1), (1, 2)]) == "a    d"


def test_columns_with_clashing_names_stay(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "a", 1, 2), (2, text, "b", 3, 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, text_hash int, row int")
    cut = passages.without_repeats(frame)
    assert cut.columns == frame.columns
    assert sorted(tuple(row) for row in cut.collect()) == [(1, text, "a", 1, 2), (2, "", "b", 3, 4)]
