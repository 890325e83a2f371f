"""The tree of conversation beginnings against one built from all sequences in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from phenoweave.llm.prefix_tree import conversation_steps, prefix_tree


@pytest.fixture(autouse=True)
def many_shards(spark):
    """Small tables would otherwise be sorted into one shard."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv_id)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        children = sum(len(other) == len(node) + 1 for other in below)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(own), len(node), parent, len(own), children, sum(other not in parents for other in below), saved, digest))
    return rows


def made_up(rnd: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    """Turns made up for the test; many conversations begin alike and a third are the same."""
    say = lambda: (rnd.choice(["user", ""]), rnd.choice(["é", "yes", "no", ""]))
    same = [say() for _ in range(6)]
    return {i: same if i % 3 == 0 else [say() for _ in range(rnd.randint(1, 7))] for i in range(n)}


def test_tree_equals_brute_force(spark):
    conversations = made_up(random.Random(4), 400)
    rows = [(i, turn, *said, "x") for i, turns in conversations.items() for turn, said in enumerate(turns)]
    rows = [(i, turn or None, role or None, text or None, x) for i, turn, role, text, x in rows]
    rows += [(None, 0, "user", "lost", "x")]
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(6)
    steps = conversation_steps(frame)
    found = [tuple(row) for row in prefix_tree(steps, most_ends=3).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)

    silent = steps.withColumn("steps", F.when(F.col("conv_id") % 7 > 0, F.col("steps")))
    expected = brute_force({i: turns if i % 7 else [] for i, turns in conversations.items()})
    assert {tuple(row) for row in prefix_tree(silent).collect()} == expected


def test_long_conversation_and_copies_across_shards(spark):
    long = [(i, turn, "user", str(turn)) for i in range(40) for turn in range(300 + i % 2)]
    frame = spark.createDataFrame(long, "conv_id long, turn long, role string, text string")
    found = prefix_tree(conversation_steps(frame)).collect()
    assert {tuple(row) for row in found} == brute_force({i: [("user", str(t)) for t in range(300 + i % 2)] for i in range(40)})


def test_repeated_and_no_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = brute_force({1: [("user", "a"), ("user", "a")], 2: [("user", "a"), ("user", "b")]})
    assert {tuple(row) for row in prefix_tree(conversation_steps(frame)).collect()} == expected
    assert prefix_tree(conversation_steps(frame.where("false"))).count() == 0
