"""The tree of conversation beginnings: who shares which first turns, and what sharing them saves.

Conversations are sorted by their turns into shards, so that what begins alike lies side by side.
Most beginnings lie in one shard and are finished there while it is read once. Only beginnings of a
shard's first conversation can reach into an earlier shard; the tree of these, the skeleton, is
sent to all tasks. Each shard adds up its own part of every skeleton node, and these parts are
combined into whole ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 24  # bytes of a turn in a path: 16 that tell it apart, 8 for the size of its text

TREE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_PART = "node int, conv_id long, n_convs long, n_children long, n_leaves long, saved long, first_end long, ends binary"


def conversation_steps(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``steps``, its turns in order, each as 48 hexadecimal digits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is empty. Turns without
    a number come first; equal numbers are ordered by role and the start of the text. Rows without
    a ``conv_id`` are left out. Texts stay where they are read.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    told_apart = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(told_apart, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    placed = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"), step.alias("step"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), placed.alias("placed"))
    ordered = F.array_sort(F.collect_list("placed"))
    return known.groupBy("conv_id").agg(ordered.alias("placed")).select("conv_id", F.col("placed.step").alias("steps"))


@dataclass
class Skeleton:
    """Nodes that may lie in several shards, each after its parent; node 0 is the root."""

    below: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [-1])
    sizes: list[int] = field(default_factory=lambda: [0])
    conv_ids: list[int] = field(default_factory=list)

    def add(self, path: bytes) -> None:
        node = 0
        for at in range(0, len(path), STEP):
            step = path[at : at + STEP]
            if step not in self.below[node]:
                self.below[node][step] = len(self.below)
                self.below.append({})
                self.parents.append(node)
                self.sizes.append(_text_size(step))
            node = self.below[node][step]


def _text_size(step: bytes) -> int:
    return int.from_bytes(step[-8:], "big")


class _Node:
    """A beginning that is being read: ``number`` is its place in the skeleton, -1 outside."""

    __slots__ = ("number", "above", "depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "first_end", "digest", "below")

    def __init__(self, number: int, above: _Node | None, size: int):
        self.number, self.above, self.size = number, above, size
        self.depth = above.depth + 1 if above else 0
        self.conv_id = self.first_end = self.digest = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends: list[str] = []
        self.below: list[tuple] = []  # finished rows that wait for this node's conv_id

    def meet(self, conv_id: int, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.conv_id is None or conv_id < self.conv_id:
            self.conv_id = conv_id

    def close(self) -> None:
        """Add what is known of this node to the one above."""
        if self.number < 0:
            self.n_leaves += not self.n_children
            self.saved += (self.n_convs - 1) * self.size
        if above := self.above:
            above.meet(self.conv_id, self.n_convs)
            if self.number < 0:
                above.n_children += 1
                above.n_leaves += self.n_leaves
                above.saved += self.saved

    def hash_ends(self) -> None:
        if self.digest is None:
            self.digest = hashlib.sha256()
        elif self.ends:
            self.digest.update(b",")
        self.digest.update(",".join(self.ends).encode())


def _read_shard(rows: Iterator[tuple[int, bytes]], skeleton: Skeleton, most_ends: int) -> Iterator[tuple[_Node, bool]]:
    """Read sorted paths and give each node, with True, when nothing more begins with it.

    A node in which ``most_ends`` conversations have ended is given before, with False; its ``ends`` are then emptied.
    """
    open_nodes = [_Node(0, None, 0)]
    before = b""

    def closing(depth: int) -> Iterator[tuple[_Node, bool]]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node.close()
            yield node, True

    for conv_id, path in rows:
        if path != before:
            yield from closing(_shared_steps(before, path) + 1)
            for at in range(STEP * (len(open_nodes) - 1), len(path), STEP):
                step, above = path[at : at + STEP], open_nodes[-1]
                number = skeleton.below[above.number].get(step, -1) if above.number >= 0 else -1
                open_nodes.append(_Node(number, above, _text_size(step)))
            before = path
        node = open_nodes[-1]
        node.meet(conv_id, 1)
        if not node.ends:
            node.first_end = conv_id
        node.ends.append(str(conv_id))
        if len(node.ends) == most_ends:
            yield node, False
            node.ends = []
    if open_nodes[0].n_convs or len(open_nodes) > 1:
        yield from closing(0)


def _shared_steps(a: bytes, b: bytes) -> int:
    """Number of first steps that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[STEP * low : STEP * middle] == b[STEP * low : STEP * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(found: list[tuple], ddl: str, least: int = 0) -> Iterator[pa.RecordBatch]:
    """``found`` as one batch, emptied, if it holds more than ``least`` rows."""
    if len(found) > least:
        kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        names, types = zip(*(column.split() for column in ddl.split(", ")))
        columns = [pa.array(column, kinds[kind]) for column, kind in zip(zip(*found), types)]
        found.clear()
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _combined(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Whole skeleton nodes from the parts of all shards, as rows of the tree."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    rows = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums).collect()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for node, ends in groupby(_rows(batches), key=itemgetter(0)):
            hashed, mark = hashlib.sha256(), b""
            for _, _, text in ends:
                hashed.update(mark + text)
                mark = b","
            found.append((node, hashed.hexdigest()))
        yield from _batches(found, "node int, ends string")

    ends = parts.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    digests = {row.node: row.ends for row in ends.mapInArrow(digest, "node int, ends string").collect()}
    nodes = {row.node: [row.conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved] for row in rows}
    depths = []
    for number, parent in enumerate(skeleton.parents):
        depths.append(depths[parent] + 1 if number else 0)
    for number in reversed(range(len(depths))):
        node = nodes[number]
        node[3] += not node[2]
        node[4] += (node[1] - 1) * skeleton.sizes[number]
        if number:
            above = nodes[skeleton.parents[number]]
            above[2] += 1
            above[3] += node[3]
            above[4] += node[4]
    skeleton.conv_ids = [nodes[number][0] for number in range(len(depths))]
    none = hashlib.sha256().hexdigest()
    return [
        (conv_id, depths[n], skeleton.conv_ids[skeleton.parents[n]] if n else None, *counts, digests.get(n, none))
        for n, (conv_id, *counts) in sorted(nodes.items())
    ]


def prefix_tree(conversations: DataFrame, most_ends: int = 1 << 14) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id``, ``steps``; see :func:`conversation_steps`).

    A beginning of ``depth`` turns, 0 for the root, is named by ``conv_id``, the smallest conversation that starts with
    it, and ``parent_conv_id`` names the one with a turn less. ``n_convs`` conversations start with
    it, ``n_children`` beginnings are a turn longer and ``n_leaves`` of those below, itself included, go no further.
    ``saved_tokens`` adds up, from here down, the bytes of each last turn for every conversation but one that
    shares it. ``ends_sha256`` is the SHA-256 of the comma-joined ids that end here. Without conversations
    there are no rows. Ids must be distinct; conversations without turns end at the root.

    The digests of one conversation must fit a task, 24 bytes for each turn. The skeleton holds at most the beginnings of one
    conversation per shard.
    """
    spark = conversations.sparkSession
    path = F.coalesce(F.unhex(F.array_join("steps", "")), F.lit(b"")).alias("path")
    paths = conversations.select("conv_id", path).checkpoint()
    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()

    splitters = [bytes(row.path) for row in shards.groupBy(F.spark_partition_id()).agg(F.min("path").alias("path")).collect()]
    if not splitters:
        return spark.createDataFrame([], TREE)
    skeleton = Skeleton()
    for splitter in sorted(splitters)[1:]:
        skeleton.add(splitter)
    sent = spark.sparkContext.broadcast(skeleton)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for node, closed in _read_shard(_rows(batches), sent.value, most_ends):
            if node.number >= 0:
                counts = (node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved) if closed else (None, 0, 0, 0, 0)
                ends = ",".join(node.ends).encode() if node.ends else None
                found.append((node.number, *counts, node.first_end if ends else None, ends))
                yield from _batches(found, _PART, least=100)
        yield from _batches(found, _PART)

    whole = _combined(shards.mapInArrow(parts, _PART).checkpoint(), skeleton)
    named = spark.sparkContext.broadcast(skeleton)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton, found = named.value, []
        for node, closed in _read_shard(_rows(batches), skeleton, most_ends):
            if node.number >= 0:
                continue
            node.hash_ends()
            if closed:
                found += [(conv_id, depth, node.conv_id, *rest) for conv_id, depth, *rest in node.below]
                own = (node.n_convs, node.n_children, node.n_leaves, node.saved, node.digest.hexdigest())
                if node.above.number >= 0:
                    found.append((node.conv_id, node.depth, skeleton.conv_ids[node.above.number], *own))
                else:
                    node.above.below.append((node.conv_id, node.depth, *own))
                yield from _batches(found, TREE, least=10_000)
        yield from _batches(found, TREE)

    return spark.createDataFrame(whole, TREE).union(shards.mapInArrow(finished, TREE))
