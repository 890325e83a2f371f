"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are sorted into shards by runs of their bits: cut into one run more than
bits may differ, two close fingerprints share at least one run. Each shard is searched with a
BK-tree, whose children hang at their Hamming distance to the parent, so that only edges within
the radius are followed. Shards travel by shuffle, since they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.llm.components import components

_BITS = 64


def fingerprint(text: str, shingle_words: int = 3, block: int = 1 << 15) -> int:
    """A bit is set if it is set in the hashes of over half of the shingles; 0 without words."""
    words = text.encode().lower().split()
    n = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(_BITS, np.int64)
    for start in range(0, n, block):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(start, min(start + block, n)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every row."""
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("bits", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(hashed, schema)


class BKTree:
    """Numbers by Hamming distance. A node is ``[number, children by distance]``."""

    def __init__(self, root: int):
        self.root = [root, {}]

    def add(self, number: int) -> None:
        node = self.root
        while (child := node[1].get(distance := (node[0] ^ number).bit_count())) is not None:
            node = child
        node[1][distance] = [number, {}]

    def within(self, number: int, radius: int) -> Iterator[int]:
        nodes = [self.root]
        while nodes:
            found, children = nodes.pop()
            distance = (found ^ number).bit_count()
            if distance <= radius:
                yield found
            nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]


def _shard_links(shard: Iterator[int], radius: int, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected in a shard, one fewer than it has members at most.

    A shard of more than ``most`` members is linked through the numbers in reach of half the
    radius instead, which takes no search: two numbers are close if they reach a common one.
    """
    members, tree = {}, None

    def top(number: int) -> int:
        while members[number] != number:
            members[number] = number = members[members[number]]
        return number

    links = []
    for number in shard:
        if len(members) == most:
            for member in chain(members, [number], shard):
                yield from _halfway_links(member, radius)
            return
        members[number] = number
        if tree is None:
            tree = BKTree(number)
            continue
        for near in tree.within(number, radius):
            if (other := top(near)) != (own := top(number)):
                members[own] = other
                links.append((number, near))
        tree.add(number)
    yield from links


def _halfway_links(number: int, radius: int) -> Iterator[tuple[int, int]]:
    reached = {number}
    for _ in range(radius // 2):
        reached |= {near ^ (1 << bit) for near in reached for bit in range(_BITS)}
    return ((number, near) for near in reached - {number})


def _runs(bits: Column, count: int) -> Column:
    """The ``count`` runs of bits, each with its number, to sort fingerprints into shards."""
    edges = [_BITS * i // count for i in range(count + 1)]
    return F.array(
        *(
            F.struct(F.lit(i).alias("run"), F.shiftrightunsigned(F.shiftleft(bits, _BITS - end), _BITS - end + start).alias("value"))
            for i, (start, end) in enumerate(zip(edges, edges[1:]))
        )
    )


def links(distinct_bits: DataFrame, radius: int = 2, most: int = 4096) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints differing in at most ``radius`` bits.

    ``most`` bounds how many fingerprints a tree holds; ``radius`` must then be even.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    signed = lambda number: number - (1 << _BITS) if number >> (_BITS - 1) else number

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for _, shard in groupby(rows, key=itemgetter(0, 1)):
            for pair in _shard_links((row[2] % (1 << _BITS) for row in shard), radius, most):
                found.append(pair)
                if len(found) == 1 << 16:
                    yield _pairs(found)
                    found = []
        yield _pairs(found)

    def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: pa.array([signed(p[i]) for p in found], pa.int64()) for i, name in enumerate("ab")})

    shards = distinct_bits.select(F.explode(_runs(F.col("bits"), radius + 1)).alias("s"), "bits").select("s.*", "bits")
    return shards.repartition("run", "value").sortWithinPartitions("run", "value").mapInArrow(search, "a long, b long")


def _groups(rows: DataFrame, radius: int) -> DataFrame:
    """``bits``, ``root`` (the same for all fingerprints of a group) and ``first_id``, the smallest ``doc_id`` with these bits."""
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("bits"), radius))
    found = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    return found.select("bits", "first_id", F.coalesce("root", "bits").alias("root"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``documents``.

    Fingerprints of ``shingle_words``-word shingles link if they differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that a document reaches over links, itself
    included. Null and empty texts have fingerprint 0 and link like others. Rows without a
    ``doc_id`` link documents but never name a component. Other columns are not read.
    """
    rows = fingerprints(documents, shingle_words).checkpoint()
    grouped = _groups(rows, radius)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "root").select("bits", "component_id")
    return rows.join(found, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``documents`` for each group of near duplicates: one with its smallest ``doc_id``.

    If that id stands on several texts of the group, one of these stays; an id's texts in other groups are
    judged there. Rows without an id cannot be named and stay.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    told_apart = F.struct("doc_id", text_hash.alias("text_hash"))
    rows = fingerprints(documents.select(told_apart.alias("doc_id"), "text"), shingle_words).checkpoint()
    rows = rows.where("doc_id.doc_id is not null")
    grouped = _groups(rows, radius)
    chosen = grouped.groupBy("root").agg(F.min("first_id").alias("chosen")).select("chosen.*")
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", text_hash.alias("text_hash"))
    kept = keyed.where("doc_id is not null").join(chosen, ["doc_id", "text_hash"], "left_semi")
    copies = rows.groupBy("doc_id").count().where("count > 1").select("doc_id.*")
    once = kept.join(copies, ["doc_id", "text_hash"], "left_anti")
    again = kept.join(copies, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    parts = [part.select("row.*") for part in (once, again, keyed.where("doc_id is null"))]
    return parts[0].union(parts[1]).union(parts[2])
