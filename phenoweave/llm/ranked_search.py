"""Ranked lexical search for many queries at once, sharing what the queries have in common.

Documents are read once and leave only the words that some query asks for. Sets of terms that
several queries share are mined pair by pair; for a block of documents, the scores of each shared
set are summed once, and every query is put together from these sums along the graph of sets.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.session import written

_TERM_BYTES = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharingPlan:
    """How to sum the scores of queries over shared sets of terms.

    Nodes 0 to ``n_leaves`` - 1 are terms with a number of repeats; every further node is the sum
    of two earlier ones (``sums``). ``queries`` lists the nodes that make up each query.
    """

    leaves: list[tuple[int, int]]
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def sharing_plan(queries: Sequence[Counter[int]], window: int = 64) -> SharingPlan:
    """Mine sets of terms that queries share: join the pair that most of them hold, again and again.

    Pairs are looked for among ``window`` nodes at a time, the most common ones first, which bounds
    the work for long queries. It never changes a score, only how often sums are reused.
    """
    numbers: dict[tuple[int, int], int] = {}
    nodes = [{numbers.setdefault(item, len(numbers)) for item in query.items()} for query in queries]
    common = Counter(node for query in nodes for node in query)
    groups, group_query = [], []
    for number, query in enumerate(nodes):
        ranked = sorted(query, key=lambda node: (-common[node], node))
        for start in range(0, len(ranked), window):
            groups.append(set(ranked[start : start + window]))
            group_query.append(number)
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for number, group in enumerate(groups):
        for pair in combinations(sorted(group), 2):
            holders[pair].add(number)
    waiting = [(-len(held), pair) for pair, held in holders.items() if len(held) > 1]
    heapq.heapify(waiting)
    sums = []
    while waiting:
        count, pair = heapq.heappop(waiting)
        held = holders.get(pair, set())
        if len(held) != -count:
            if len(held) > 1:
                heapq.heappush(waiting, (-len(held), pair))
            continue
        new = len(numbers) + len(sums)
        sums.append(pair)
        for number in list(held):
            groups[number] -= set(pair)
            for other in groups[number]:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(number)
                holders[other, new].add(number)
            groups[number].add(new)
        del holders[pair]
        for other in {node for number in held for node in groups[number]} - {new}:
            if len(holders[other, new]) > 1:
                heapq.heappush(waiting, (-len(holders[other, new]), (other, new)))
    made_of: list[list[int]] = [[] for _ in queries]
    for number, group in zip(group_query, groups):
        made_of[number] += sorted(group)
    return SharingPlan(list(numbers), sums, made_of)


def query_scores(plan: SharingPlan, term_scores: np.ndarray) -> Iterator[np.ndarray]:
    """Scores of a block of documents for each query; ``term_scores`` has a row per term."""
    sums = np.empty((len(plan.leaves) + len(plan.sums), term_scores.shape[1]), np.int64)
    for node, (term, repeats) in enumerate(plan.leaves):
        np.multiply(term_scores[term], repeats, out=sums[node])
    for node, (a, b) in enumerate(plan.sums, len(plan.leaves)):
        np.add(sums[a], sums[b], out=sums[node])
    for nodes in plan.queries:
        yield sums[nodes].sum(0)


def _postings(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number ``n`` of terms, and ``terms`` with their ``counts`` where queries ask for them."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), *T.StructType.fromDDL("n long, terms array<int>, counts array<long>")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                counts = Counter(map(number, words))
                counts.pop(None, None)
                found.append(counts)
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array([list(counts) for counts in found], pa.list_(pa.int32())),
                pa.array([list(counts.values()) for counts in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, schema)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, equal ones by ascending id."""
    hit = np.flatnonzero(scores > 0)
    if len(hit) > k:
        hit = hit[scores[hit] >= np.partition(scores[hit], -k)[-k]]
    return hit[np.lexsort((ids[hit], -scores[hit]))[:k]]


def _ranked(documents: DataFrame, items: list[tuple[int, Counter[bytes]]], k: int, block: int) -> DataFrame:
    """The ``k`` best documents of each of some ``items`` (id and terms)."""
    spark = documents.sparkSession
    terms = {term: number for number, term in enumerate(sorted({term for _, query in items for term in query}))}
    postings = written(_postings(documents, terms))
    n_documents, n_terms = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = {row.term: row.n for row in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(term, 0) + 1))) for term in range(len(terms))], np.int64
    )
    plan = sharing_plan([Counter({terms[term]: n for term, n in query.items()}) for _, query in items])
    shared = spark.sparkContext.broadcast((plan, weights, np.array([item_id for item_id, _ in items], np.int64)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, item_ids = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in item_ids]
        for batch in (batch.slice(start, block) for batch in batches for start in range(0, batch.num_rows, block)):
            ids, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            held, counts = batch.column(2), batch.column(3).flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))
            length = 100 - 25 + (25 * sizes * n_documents) // n_terms
            term = held.flatten().to_numpy()
            table = np.zeros((len(weights), batch.num_rows), np.int64)
            table[term, row] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 12 * length[row]))
            for number, scores in enumerate(query_scores(plan, table)):
                old_ids, old_scores = best[number]
                if len(old_ids) == k and scores.max() < old_scores[-1]:
                    continue
                own = _best(scores, ids, k)
                all_ids, all_scores = np.append(old_ids, ids[own]), np.append(old_scores, scores[own])
                chosen = _best(all_scores, all_ids, k)
                best[number] = all_ids[chosen], all_scores[chosen]
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(item_ids, sizes), *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["item_id", "doc_id", "score"])

    candidates = postings.where("doc_id is not null and size(terms) > 0")
    candidates = candidates.select(F.col("doc_id").cast("long"), "n", "terms", "counts")
    found = candidates.mapInArrow(rank, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


RANKED = "item_id long, rank int, doc_id long, score long"


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 20, items_at_once: int = 1000, block: int = 512) -> DataFrame:
    """The ``k`` documents that score highest for the text of each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, always above 0; equal scores
    rank by ascending ``doc_id``. Rare terms weigh more, and repeats of a term in a document count less and
    less, the more so the longer it is; all arithmetic is in whole numbers. Documents are read once for
    every ``items_at_once`` items. Texts that are null have no terms. Documents without an id count
    for the statistics but are not ranked, repeated ones are ranked each; items without an id are
    left out, and the texts of one id are searched together. Both ids must be whole numbers.
    """
    queries = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    known = queries.orderBy("item_id", "text").toLocalIterator()
    results, waiting = documents.sparkSession.createDataFrame([], RANKED), {}
    for row in known:
        if row.item_id not in waiting and len(waiting) == items_at_once:
            results, waiting = results.union(_ranked(documents, list(waiting.items()), k, block)), {}
        waiting.setdefault(row.item_id, Counter()).update(terms_of(row.text))
    if waiting:
        results = results.union(_ranked(documents, list(waiting.items()), k, block))
    return results
