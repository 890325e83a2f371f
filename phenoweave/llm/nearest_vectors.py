"""Exact search for the vectors with the highest inner product, by metric trees.

Vectors are dealt into shards of bounded size and queries into blocks. Each task builds an M-tree
over one shard: pages of vectors around a centre, with a covering radius and every member's
distance to the centre. One more coordinate gives all vectors of a shard the same length, which
turns the highest inner product into the smallest distance. The search opens the most promising
page first, and the stored distances rule out pages and vectors before theirs is computed.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE, FANOUT = 256, 16


class MTree:
    """``vectors`` are whole numbers, one row each; ``ids`` break ties, the smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        self.length2 = squares.max(initial=0.0)
        self.points = np.column_stack([vectors, np.sqrt(self.length2 - squares)])
        self.root = self._page(np.arange(len(ids)), self.points[:1].mean(0) if len(ids) else None)

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> dict:
        """A page over ``rows``: a leaf, or up to ``FANOUT`` pages around spread-out members."""
        away = np.linalg.norm(self.points[rows] - centre, axis=1)
        page = {"centre": centre, "radius": away.max(initial=0.0), "rows": rows, "away": away}
        if len(rows) > PAGE:
            centres = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
            nearest = np.argmin((centres**2).sum(1) - 2 * self.points[rows] @ centres.T, axis=1)
            if np.bincount(nearest).max() > 0.9 * len(rows):
                nearest = np.arange(len(rows)) * FANOUT // len(rows)
            pages = [self._page(rows[nearest == i], centres[i]) for i in np.unique(nearest)]
            page |= {
                "pages": pages,
                "centres": np.array([p["centre"] for p in pages]),
                "radii": np.array([p["radius"] for p in pages]),
                "away": np.array([np.linalg.norm(p["centre"] - centre) for p in pages]),
            }
        return page

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors other than ``query_id``."""
        point = np.append(query.astype(np.float64), 0.0)
        length2 = float(point @ point) + self.length2
        slack = 1e-6 * (1.0 + np.sqrt(length2))  # more than distances lose to rounding
        ids, scores, worst = np.array([], np.int64), np.array([], np.int64), np.inf
        order = count()
        distance = float(np.linalg.norm(point - self.root["centre"])) if len(self.ids) else 0.0
        pages = [(0.0, next(order), distance, self.root)] if len(self.ids) else []
        while pages and pages[0][0] <= worst + slack:
            _, _, distance, page = heappop(pages)
            apart = np.abs(distance - page["away"])
            if "pages" in page:
                near = np.flatnonzero(apart - page["radii"] <= worst + slack)
                distances = np.linalg.norm(page["centres"][near] - point, axis=1)
                for i, away in zip(near.tolist(), distances.tolist()):
                    if (least := max(0.0, away - page["radii"][i])) <= worst + slack:
                        heappush(pages, (least, next(order), away, page["pages"][i]))
                continue
            rows = page["rows"][apart <= worst + slack]
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = np.sqrt(max(0.0, length2 - 2.0 * float(scores[-1])))
        return ids, scores


def nearest_vectors(
    vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024, shard_rows: int = 1 << 15, block_queries: int = 1 << 12
) -> DataFrame:
    """The ``k`` vectors with the highest score for each query, itself left out.

    Queries are the rows whose ``vec_id`` is divisible by ``every``. Components are multiplied by
    ``scale`` and rounded down; the score is the inner product of these whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``, and
    fewer rows where there are fewer candidates. Rows without an id, and vectors that are null or
    hold a null, infinite or undefined component, take no part. Rows that repeat an id count once,
    with the smallest vector. A shorter vector counts as filled up with zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)))
    rows = good.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(whole.alias("v"))).alias("s"))
    rows = rows.toDF("vec_id", "s").select("vec_id", F.col("s.v").alias("v")).checkpoint()
    queries = rows.where(F.col("vec_id") % every == 0)
    n_shards, n_blocks = -(-rows.count() // shard_rows) or 1, -(-queries.count() // block_queries) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = rows.select(dealt(n_shards).alias("shard"), all_of(n_blocks).alias("block"), "vec_id", "v")
    blocks = queries.select(all_of(n_shards).alias("shard"), dealt(n_blocks).alias("block"), "vec_id", "v")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, [*shard["v"], *block["v"]]), default=0)
        table = lambda part: np.array([np.pad(v, (0, width - len(v))) for v in part["v"]], np.int64).reshape(-1, width)
        tree = MTree(shard["vec_id"].to_numpy(np.int64), table(shard))
        found = []
        for query_id, query in zip(block["vec_id"].tolist(), table(block)):
            ids, scores = tree.search(query_id, query, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
