"""A quality classifier: a linear support vector machine over n-grams weighted by naive Bayes.

A text is the set of its n-grams, of words and of word shapes; shapes tell apart ``word``, ``WORD!!``
and a word that repeats the one before. Each n-gram counts as much as the log of how much more often good
examples hold it than bad ones, and a hinge loss is minimised over these by dual coordinate
descent. Margins on folds that a model has not seen turn its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 18
_SHAPES = bytes(
    ord("a") if chr(i).islower() or i >= 128 else ord("A") if chr(i).isupper() else ord("0") if chr(i).isdigit() else i for i in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shape(word: bytes) -> bytes:
    """Case, digits and marks of a word, with runs of one kind cut to two."""
    kinds, short = word.translate(_SHAPES), bytearray()
    for kind in kinds[:64]:
        if short[-2:] != bytes([kind, kind]):
            short.append(kind)
    return bytes(short)


class NGrams:
    """Hashed n-grams of texts; what is known of up to ``size`` words is kept."""

    def __init__(self, size: int = 200_000):
        self.size = size
        self.known: dict[bytes, tuple[int, int]] = {}

    def _hashes(self, word: bytes) -> tuple[int, int]:
        if len(self.known) >= self.size:
            self.known.clear()
        found = self.known[word] = xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest(shape(word), 1)
        return found

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the word n-grams (one and two words) and of the shape n-grams (one to three)."""
        words = text.encode().split()
        known = self.known.get
        pairs = np.array([known(word) or self._hashes(word) for word in words], np.uint64).reshape(-1, 2)
        word, form = pairs[:, 0], pairs[:, 1].copy()
        form[1:][word[1:] == word[:-1]] = 0
        return _buckets(word, 2, 0), _buckets(form, 3, 1)


def _buckets(hashes: np.ndarray, longest: int, half: int) -> np.ndarray:
    """Distinct buckets of all runs of up to ``longest`` hashes, in one half of all buckets."""
    rolled, found = hashes, []
    for n in range(1, longest + 1):
        mixed = (rolled ^ (rolled >> np.uint64(31))) * _MIX + np.uint64(n)
        found.append(mixed >> np.uint64(47))
        rolled = mixed[:-1] ^ hashes[n:]
    return np.unique(np.concatenate(found)).astype(np.int32) + half * (BUCKETS // 2)


@dataclass
class Examples:
    """Sparse rows: the buckets of each, one after the other, and their common weight."""

    ends: np.ndarray
    buckets: np.ndarray
    scales: np.ndarray
    labels: np.ndarray

    def rows(self, chosen: np.ndarray) -> Examples:
        starts = np.concatenate([[0], self.ends[:-1]])
        inside = np.repeat(chosen, np.diff(self.ends, prepend=0))
        return Examples(np.cumsum((self.ends - starts)[chosen]), self.buckets[inside], self.scales[inside], self.labels[chosen])


def log_count_ratios(examples: Examples, smoothing: float = 1.0) -> np.ndarray:
    """Log of how much likelier each bucket is in examples of label 1 than in those of label 0."""
    label = np.repeat(examples.labels, np.diff(examples.ends, prepend=0))
    counts = [np.bincount(examples.buckets[label == side], minlength=BUCKETS) + smoothing for side in (1, 0)]
    return np.log(counts[0] / (examples.labels.sum() + 2 * smoothing)) - np.log(
        counts[1] / (len(examples.labels) - examples.labels.sum() + 2 * smoothing)
    )


def fitted_weights(examples: Examples, cost: float = 1.0, most_passes: int = 30, tolerance: float = 0.01) -> np.ndarray:
    """Weight of each bucket, the log-count ratio included, and last the constant.

    Dual coordinate descent for the hinge loss: one dual variable at a time is set to its best
    value in [0, ``cost``], until none would move by more than ``tolerance`` of the gradient.
    """
    ratios = log_count_ratios(examples)
    values = (ratios[examples.buckets] * examples.scales).astype(np.float32)
    starts, signs = np.concatenate([[0], examples.ends[:-1]]), 2.0 * examples.labels - 1
    squares = np.array([values[s:e] @ values[s:e] for s, e in zip(starts, examples.ends)]) + 1.0
    weights, constant, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(signs))
    order = np.random.default_rng(0)
    for _ in range(most_passes):
        largest = 0.0
        for i in order.permutation(len(signs)).tolist():
            s, e, sign = starts[i], examples.ends[i], signs[i]
            own, value = examples.buckets[s:e], values[s:e]
            gradient = sign * (float(weights[own] @ value) + constant) - 1
            moved = min(max(dual[i] - gradient / squares[i], 0.0), cost) - dual[i]
            if moved:
                largest = max(largest, abs(moved) * squares[i])
                dual[i] += moved
                weights[own] += moved * sign * value
                constant += moved * sign
        if largest < tolerance:
            break
    return np.append(weights * ratios, constant)


def margins(weights: np.ndarray, examples: Examples) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[examples.buckets] * examples.scales)])
    return np.diff(sums[np.concatenate([[0], examples.ends])]) + weights[-1]


def fitted_sigmoid(margin: np.ndarray, labels: np.ndarray, hold: float = 0.0) -> tuple[float, float]:
    """Slope and shift that make the logistic function of margins the probability of label 1.

    Targets are drawn in from 0 and 1 by the usual correction for few examples, and Newton's method fits.
    ``hold`` draws slope and shift to 1 and 0, which is right if margins are log-odds already.
    """
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs, start = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    found = start
    loss = lambda f: np.logaddexp(0, inputs @ f).sum() - target @ (inputs @ f) + hold / 2 * ((f - start) ** 2).sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ found))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + max(hold, 1e-9) * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (chance - target) + hold * (found - start))
        while np.abs(step).max() > 1e-9 and loss(found - step) > loss(found):
            step /= 2
        found = found - step
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, word_buckets: np.ndarray, shape_buckets: np.ndarray) -> float:
        margin = self.weights[-1] + sum(
            float(self.weights[own].sum(dtype=float)) * _scale(own) for own in (word_buckets, shape_buckets)
        )
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -700, 700))))


def _scale(buckets: np.ndarray) -> float:
    return 1 / np.sqrt(max(1, len(buckets)))


def fitted_model(examples: Examples, folds: int = 3) -> Model:
    """A model for ``examples``; with one label only, its score is the share of label 1."""
    labels = examples.labels
    if len(set(labels.tolist())) < 2:
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(BUCKETS + 1, np.float32), 0.0, float(np.log(rate / (1 - rate))))
    fold = np.random.default_rng(1).permutation(len(labels)) % folds
    margin = np.zeros(len(labels))
    for number in range(folds):
        if (fold == number).any():
            seen = examples.rows(fold != number)
            margin[fold == number] = margins(fitted_weights(seen), examples.rows(fold == number))
    return Model(fitted_weights(examples).astype(np.float32), *fitted_sigmoid(margin, labels))


def fit(examples: DataFrame) -> Model:
    """The model for ``examples`` (``text``, ``label`` 0 or 1), which one task fits: their number must be bounded.

    Null texts count as empty. No examples at all give every text the score 0.5.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NGrams()
        for batch in batches:
            found = [grams.of(text.as_py()) for text in batch.column(0)]
            columns = [pa.array([f[side].tobytes() for f in found], pa.binary()) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["words", "shapes", "label"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        parts = [np.frombuffer(part, np.int32) for words, shapes, _ in rows for part in (words, shapes)]
        sizes = np.array([len(part) for part in parts], np.int64)
        model = fitted_model(
            Examples(
                np.cumsum(sizes.reshape(-1, 2).sum(1)),
                np.concatenate([np.zeros(0, np.int32), *parts]),
                np.repeat([_scale(part) for part in parts], sizes),
                np.array([row[2] for row in rows], np.int64),
            )
        )
        columns = [[model.weights.tobytes()], [model.slope], [model.shift]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["weights", "slope", "shift"])

    texts = examples.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    grams = texts.mapInArrow(featured, "words binary, shapes binary, label int")
    row = grams.repartition(1).mapInArrow(fitted, "weights binary, slope double, shift double").first()
    if row is None:
        return Model(np.zeros(BUCKETS + 1, np.float32), 0.0, 0.0)
    return Model(np.frombuffer(row.weights, np.float32), row.slope, row.shift)


def quality(documents: DataFrame, examples: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (the probability of label 1) and ``predicted`` of every row of ``documents``.

    ``examples`` (``text``, ``label``) are a bounded set of labelled texts. ``predicted`` is 1 from
    ``threshold`` on, equality included. Null and empty texts get the score of a text without n-grams, a null ``doc_id`` is
    passed on, repeated rows each get a row, and other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(examples))
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, model = NGrams(), shared.value
        for batch in batches:
            scores = [model.score(*grams.of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    judged = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(judge, schema)
    return judged.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
