"""Toxicity of texts, judged by the labelled examples most like them.

Texts are compared by the cosine of their TF-IDF vectors over all words of the examples, in which
words weigh more the better they tell toxic examples from others. An inverted index finds the nearest
examples exactly: rare words list the examples that hold them. Common words, which would make up most of such
lists, keep their weights by blocks of examples, and the highest weight in each block. These bound what any
example of a block can score, and blocks that cannot matter are never opened. Neighbours vote by similarity, and
how well such votes foretell the examples' own labels turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.llm.quality_classifier import fitted_sigmoid

BLOCK = 64
#: Words in more than this share of the examples are common.
COMMON = 0.05
_TO_SPACE = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def counted_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the lower-cased runs of letters and digits; characters beyond ASCII count as letters."""
    words = text.lower().encode().translate(_TO_SPACE).split()
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), return_counts=True)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, one after the other, and how many there are of each."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class ExampleIndex:
    """Labelled examples for exact search by cosine, as plain arrays."""

    words: np.ndarray  # sorted hashes
    word_weights: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    list_starts: np.ndarray  # of each word, and after the last, in the two arrays below; common words have none
    rows: np.ndarray
    weights: np.ndarray
    common: np.ndarray  # row of each common word in the array below, -1 for words with lists
    common_weights: np.ndarray  # of every example, block by block
    sigmoid: np.ndarray  # slope and shift, and the score of a text without known words

    def __post_init__(self) -> None:
        self.opened = 0  # blocks so far
        self.common_weights = self.common_weights.reshape(np.count_nonzero(self.common >= 0), -(-len(self.labels) // BLOCK), BLOCK)
        self.common_highest = self.common_weights.max(axis=2)

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights of the words that examples hold too, to length 1."""
        columns = np.searchsorted(self.words, words)
        known = columns < len(self.words)
        known[known] = self.words[columns[known]] == words[known]
        columns, weights = columns[known], (1 + np.log(counts[known])) * self.word_weights[columns[known]]
        return columns, (weights / max(np.sqrt(weights @ weights), 1e-30)).astype(np.float32)

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples, the nearest first and equals by place; ``but`` is left out."""
        common = self.common[columns]
        common, common_weights = common[common >= 0], weights[common >= 0]
        places, sizes = _ranges(self.list_starts[columns], self.list_starts[columns + 1])
        n_places = self.common_highest.shape[1] * BLOCK
        rare = np.bincount(self.rows[places], self.weights[places] * np.repeat(weights, sizes), n_places).reshape(-1, BLOCK)
        bounds = rare.max(axis=1) + np.einsum("w,wb->b", common_weights, self.common_highest[common])

        def opened(chosen: np.ndarray) -> np.ndarray:
            """Cosines of the examples in the chosen blocks."""
            self.opened += int(chosen.sum())
            chosen, found = np.flatnonzero(chosen), np.zeros(rare.shape)
            found[chosen] = rare[chosen] + np.einsum("w,wbe->be", common_weights, self.common_weights[common[:, None], chosen])
            return found.ravel()[: len(self.labels)]

        likely = np.zeros(len(bounds), bool)
        likely[np.argsort(-bounds, kind="stable")[: 1 + k // 16]] = True
        cosines = opened(likely)
        if but >= 0:
            cosines[but] = 0
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
        if (others := ~likely & (bounds > 0) & (bounds >= least - 1e-5)).any():
            cosines += opened(others)
            if but >= 0:
                cosines[but] = 0
        rows = np.flatnonzero(cosines)
        if len(rows) > k:
            rows = rows[cosines[rows] >= np.partition(cosines[rows], -k)[-k] - 1e-5]
        # Single precision has found the candidates; sums in double precision put them in order.
        products = common_weights[:, None] * self.common_weights[common[:, None], rows // BLOCK, rows % BLOCK]
        cosines = rare.ravel()[rows] + products.sum(axis=0, dtype=float)
        first = np.lexsort((rows, -cosines))[:k]
        return rows[first], cosines[first]

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of toxic votes, weighted by similarity and drawn to the rate of toxic examples by one vote."""
        toxic, rate = cosines @ self.labels[rows], np.clip(self.labels.mean(), 1e-3, 1 - 1e-3)
        return float(np.log((toxic + rate) / (cosines.sum() - toxic + 1 - rate)))

    def judge(self, text: str, k: int) -> tuple[float, list[int]]:
        """The score of ``text`` and the ids of its three nearest examples."""
        columns, weights = self.vector(*counted_words(text))
        if not len(columns):
            return float(self.sigmoid[2]), []
        rows, cosines = self.nearest(columns, weights, k)
        return float(_logistic(self.sigmoid[0] * self.vote(rows, cosines) + self.sigmoid[1])), self.ids[rows[:3]].tolist()


def _logistic(value: float) -> float:
    return 1 / (1 + np.exp(-np.clip(value, -700, 700)))


def telling(found_in: np.ndarray, toxic_in: np.ndarray, n: int, rate: float) -> np.ndarray:
    """Weight of words by their chi-square against the label; at least 1, so that every word counts."""
    if not 0 < rate < 1:
        return np.ones(len(found_in))
    expected = found_in * rate
    return 1 + np.sqrt((toxic_in - expected) ** 2 / (expected * (1 - rate)) * n / np.maximum(n - found_in, 1))


def built_index(examples: list[tuple[int, int, np.ndarray, np.ndarray]], k: int) -> ExampleIndex:
    """The index of ``examples``: id, label, word hashes and their counts. Those without words set rates only."""
    rate = sum(e[1] for e in examples) / max(1, len(examples))
    blank = [e[1] for e in examples if not len(e[2])]
    named = [e for e in examples if len(e[2])]
    words, columns, found_in = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *(e[2] for e in named)]), return_inverse=True, return_counts=True
    )
    sizes, labels = np.array([len(e[2]) for e in named], np.int64), np.array([e[1] for e in named], np.float32)
    # Examples of one label and with the same commonest words, so mostly of one language, share blocks.
    commonest = [c[np.lexsort((c, -found_in[c]))[:3]].tolist() for c in np.split(columns, np.cumsum(sizes)[:-1])] if named else []
    order = np.array(sorted(range(len(named)), key=lambda i: (labels[i], commonest[i], named[i][0])), np.int64)
    starts = (np.cumsum(sizes) - sizes)[order]
    places, sizes = _ranges(starts, starts + sizes[order])
    columns, labels = columns[places], labels[order]
    counts = np.concatenate([np.zeros(0), *(e[3] for e in named)])[places]
    row = np.repeat(np.arange(len(order)), sizes)
    toxic_in = np.bincount(columns, labels[row], len(words))
    word_weights = np.log(1 + len(examples) / found_in) * telling(found_in, toxic_in, len(examples), rate)
    weights = (1 + np.log(counts)) * word_weights[columns]
    weights = (weights / np.sqrt(np.bincount(row, weights**2, len(order)))[row]).astype(np.float32)
    often = found_in > COMMON * len(order)
    common = np.where(often, np.cumsum(often) - 1, -1)
    common_weights = np.zeros((np.count_nonzero(often), -(-len(order) // BLOCK) * BLOCK), np.float32)
    common_weights[common[columns[often[columns]]], row[often[columns]]] = weights[often[columns]]
    by_word = np.lexsort((row, columns))
    by_word = by_word[~often[columns[by_word]]]
    index = ExampleIndex(
        words, word_weights, np.array([named[i][0] for i in order], np.int64), labels,
        np.searchsorted(columns[by_word], np.arange(len(words) + 1)), row[by_word], weights[by_word],
        common, common_weights.ravel(), np.zeros(3),
    )
    index.sigmoid[2] = (sum(blank) + rate) / (len(blank) + 1)
    if len(set(labels.tolist())) == 2:
        ends = np.cumsum(sizes).tolist()
        own = [(columns[s:e], weights[s:e]) for s, e in zip([0, *ends], ends)]
        votes = np.array([index.vote(*index.nearest(*example, k, but=i)) for i, example in enumerate(own)])
        index.sigmoid[:2] = fitted_sigmoid(votes, labels, hold=0.1)
    else:
        index.sigmoid[:2] = 0, np.log((rate * len(examples) + 0.01) / ((1 - rate) * len(examples) + 1))
    return index


def example_index(examples: DataFrame, k: int = 25) -> ExampleIndex:
    """The index of ``examples`` (``doc_id``, ``text``, ``label``), built by one task: their number must be bounded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counted_words(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([part[i].tobytes() for part in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names=["doc_id", "label", "words", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        index = built_index([(i, label, np.frombuffer(w, np.uint64), np.frombuffer(n, np.int64)) for i, label, w, n in rows], k)
        arrays = [getattr(index, field.name) for field in fields(index)]
        yield pa.RecordBatch.from_arrays([pa.array([a.dtype.str for a in arrays]), pa.array([a.tobytes() for a in arrays])], names=["kind", "data"])

    texts = examples.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"))
    counted = texts.mapInArrow(count, "doc_id long, label int, words binary, counts binary").repartition(1)
    arrays = [np.frombuffer(row.data, row.kind) for row in counted.mapInArrow(build, "kind string, data binary").collect()]
    return ExampleIndex(*arrays) if arrays else built_index([], k)


def toxicity(documents: DataFrame, examples: DataFrame, threshold: float = 0.7, k: int = 25) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``evidence`` of every row of ``documents``.

    ``examples`` (``doc_id``, ``text``, ``label``) are a bounded set of labelled texts, 1 for toxic; ``evidence``
    names the nearest ones, equals in the order of the index. A text without words of the examples, a null one too, gets the rate
    among such examples; without any examples the score is 0. ``predicted`` is 1 from ``threshold`` on. A null ``doc_id`` is
    passed on, repeated rows each get a row, and other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(example_index(examples, k))
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("score", T.DoubleType()),
            T.StructField("evidence", T.ArrayType(T.LongType())),
        ]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = [index.judge(text.as_py(), k) for text in batch.column(1)]
            scores, evidence = pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, evidence], names=schema.names)

    judged = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(judge, schema)
    return judged.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
