"""Fingerprints and components against a brute-force search."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from phenoweave.llm import components, simhash


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(numbers: list[int], radius: int) -> dict[int, int]:
    root = {n: n for n in numbers}
    changed = True
    while changed:
        changed = False
        for a in numbers:
            for b in numbers:
                if (a ^ b).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def documents() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(2)
    long = [" ".join(rnd.choices(["cat", "Dog", "É", "the", "rain", "spain", "x　y"], k=300)) for _ in range(20)]
    edited = [text.replace("cat", "cow", 1) for text in long for _ in range(2)] + [text + " end" for text in long]
    texts = [None, "", " \n", "one", "One", "two words", *long, *edited, *long[:3]]
    return [(i if i != 9 else None, text) for i, text in enumerate(texts)] + [(30, long[4]), (30, long[4])]


def test_components_equal_brute_force(spark):
    rows = documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string").repartition(3)
    bits = [plain_fingerprint(text or "") for _, text in rows]
    roots, smallest = plain_roots(sorted(set(bits)), 2), {}
    for (doc_id, _), number in zip(rows, bits):
        if doc_id is not None:
            smallest[roots[number]] = min(doc_id, smallest.get(roots[number], doc_id))
    expected = sorted(
        (str(doc_id), f"{number:016x}", smallest[roots[number]]) for (doc_id, _), number in zip(rows, bits)
    )
    found = [(str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame).collect()]
    assert sorted(found) == expected
    kept = simhash.one_per_group(frame)
    assert kept.schema == frame.schema
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(set(smallest.values()))
    assert simhash.near_duplicates(frame.where("false")).count() == 0


@pytest.mark.parametrize("most", [4096, 5])
def test_trees_and_halfway_links_connect_the_same(spark, most):
    rnd = random.Random(4)
    numbers = {rnd.getrandbits(64) for _ in range(20)}
    for _ in range(3):
        numbers |= {n ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for n in numbers for _ in range(3)}
    numbers = sorted(numbers)[:700]
    signed = [(n - (1 << 64) if n >> 63 else n,) for n in numbers]
    found = simhash.links(spark.createDataFrame(signed, "bits long"), 2, most)
    labels = {r.node % (1 << 64): r.root for r in components.components(found).collect()}
    groups, expected = {}, {}
    for number, root in plain_roots(numbers, 2).items():
        groups.setdefault(labels.get(number, number - (1 << 64) if number >> 63 else number), set()).add(number)
        expected.setdefault(root, set()).add(number)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_path_and_a_star(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 2000).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    rows = components.components(path.union(star)).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 301)}, **{i: 1000 for i in range(1001, 2000)}}


def test_an_id_on_two_texts_is_judged_text_by_text(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(3, a), (5, a), (5, b), (5, b), (7, c), (7, c + " "), (None, a), (8, None), (9, "")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, text_hash int")
    kept = simhash.one_per_group(frame)
    assert kept.columns == frame.columns
    found = [(row.doc_id, (row.text or "").strip()) for row in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, a), (5, b), (7, c), (None, a), (8, "")], key=str)
