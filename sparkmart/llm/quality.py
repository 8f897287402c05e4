"""Document quality by Bradley-Terry ranking.

Each document has a strength that is linear in features of its text, and a
good document is preferred to a poor one with probability
``sigmoid(strength difference)``.  The weights are learned by the logistic
loss over all pairs of a good and a poor labelled document.  Strengths are then cut at
a quantile, the one at which labelled documents are told apart best, and
scaled to a score of 0 to 1 that is ``CUT`` there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUT = 0.3
# Most steps of training, and how strongly it holds weights back.
STEPS = 12
PENALTY = 1e-3
# Ranges of strength whose documents are compared together, and among which the cut is looked for.
RANGES = 200
FINE_RANGES = 5000
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_HIGH = bytes(range(128, 256))
# What prose has little of.
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def features(text: bytes | None) -> list[float]:
    """What a UTF-8 text looks like, whatever its language and length: repetition, case, symbols.

    Shares start from a few typical characters and words, so that a very short
    text counts as ordinary unless it shows otherwise.
    """
    data = text or b""
    words = data.split()
    n = len(words)

    def count(kinds: bytes) -> int:
        return len(data) - len(data.translate(None, kinds))

    upper, letters, symbols = count(_UPPER), count(_UPPER + _LOWER + _HIGH), count(_SYMBOLS)
    cased, marked = upper / (letters + 20), symbols / (len(data) + 20)
    repeated = sum(map(eq, words, words[1:])) / (n + 4)
    return [
        (len(set(words)) + 10) / (n + 10), repeated, float(repeated > 0.2), cased, float(cased > 0.4),
        min(marked * 10, 3.0), float(marked > 0.03), count(_DIGITS) / (len(data) + 20),
        (letters + 40) / (len(data) + 50), min((len(data) + 60) / (n + 10), 20.0),
    ]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.spread @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * (self.strength(rows) - self.cut) + np.log(CUT / (1 - CUT)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _tally(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, edges: np.ndarray, products: bool) -> np.ndarray:
    """Per class (poor, good) and range of strength: the number of documents, the sums of their features and, if wanted, of all products of two."""
    parts = [np.ones((len(rows), 1)), rows]
    if products:
        parts.append((rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1))
    values = np.hstack(parts)
    sums = np.zeros((2, len(edges) + 1, values.shape[1]))
    np.add.at(sums, ((labels == 1).astype(int), np.searchsorted(edges, rows @ weights)), values)
    return sums


def _slopes(sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean log-likelihood over all pairs of a good and a poor document.

    Documents in one range of strength count with its mean strength.
    """
    size = len(weights)
    (n_poor, poor, poor_products), (n_good, good, good_products) = (
        (c[:, 0], c[:, 1:size + 1], c[:, size + 1:]) for c in sums)
    at_good, at_poor = (x @ weights / np.maximum(n, 1) for x, n in ((good, n_good), (poor, n_poor)))
    doubt = 1 - _sigmoid(at_good[:, None] - at_poor)
    slope, pairs = doubt * (1 - doubt), n_good.sum() * n_poor.sum()
    mixed = good.T @ slope @ poor
    own = (slope @ n_poor @ good_products + n_good @ slope @ poor_products).reshape(size, size)
    return (doubt @ n_poor @ good - n_good @ doubt @ poor) / pairs, (own - mixed - mixed.T) / pairs


def _learn(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], size: int) -> QualityModel:
    """Fits strengths by Newton's method; ``total`` adds up what a function of features and labels returns for each part of the documents.

    Results are rounded, so that the order of adding does not show in them.
    """
    nothing = np.zeros(size)
    sums = total(lambda rows, labels: _tally(rows, labels, nothing, nothing[:0], True))[:, 0]
    n_poor, n_good = sums[:, 0]
    n, *moments = sums.sum(axis=0)
    mean = np.array(moments[:size]) / n
    covariance = np.array(moments[size:]).reshape(size, size) / n - np.outer(mean, mean)
    # A feature that is the same everywhere tells nothing.
    spread = np.sqrt(np.where(np.diag(covariance) > 1e-9, np.diag(covariance), np.inf))
    mean, spread = mean.round(9), spread.round(9)
    covariance = covariance / np.outer(spread, spread)

    def edges(weights: np.ndarray, ranges: int) -> np.ndarray:
        return np.linspace(-6, 6, ranges) * np.sqrt(max(weights @ covariance @ weights, 0))

    def compared(weights: np.ndarray) -> np.ndarray:
        bounds = edges(weights, RANGES)
        return total(lambda rows, labels: _tally((rows - mean) / spread, labels, weights, bounds, True))

    weights = nothing
    for _ in range(STEPS if n_poor and n_good else 0):
        gradient, curvature = _slopes(compared(weights), weights)
        step = np.linalg.solve(curvature + PENALTY * np.eye(size), gradient - PENALTY * weights)
        length = np.sqrt(max(step @ covariance @ step, 0))
        weights = weights + step / max(1, length / 2)
        if length < 1e-3:
            break
    weights = weights.round(6)

    # The quantile with the best mean of both classes' hit rates, in the
    # middle of the gap between the documents on either side of it.
    bounds = edges(weights, FINE_RANGES)
    sums = total(lambda rows, labels: _tally(
        ((rows - mean) / spread @ weights)[:, None], labels, np.ones(1), bounds, False))
    poor, good = sums[:, sums[:, :, 0].sum(axis=0) > 0, 0]
    both = sums.sum(axis=0)
    both = both[both[:, 0] > 0]
    strength = both[:, 1] / both[:, 0]
    ahead = np.cumsum(poor) / max(n_poor, 1) - np.cumsum(good) / max(n_good, 1)
    at = int(np.argmax(np.concatenate([[0], ahead.round(12)])))
    edges = np.concatenate([[strength.min() - 1], strength, [strength.max() + 1]])
    cut = float(edges[at:at + 2].mean().round(9))

    def loss(scale: float) -> float:
        chance = _sigmoid(scale * (strength - cut) + np.log(CUT / (1 - CUT)))
        return -(good @ np.log(np.maximum(chance, 1e-12)) + poor @ np.log(np.maximum(1 - chance, 1e-12)))

    return QualityModel(mean, spread, weights, cut, float(min(np.geomspace(0.1, 50, 40), key=loss)))


def train(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fits strengths to documents given by their features; labels are 1 (good) and 0 (poor)."""
    return _learn(lambda part: part(rows, labels), rows.shape[1])


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"features": [np.array(batch["features"].tolist()).tobytes()],
                                "labels": [batch["label"].to_numpy(np.int32).tobytes()]})


def fit(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_col: str,
        learn_from: Column) -> QualityModel | None:
    """Trains on all labelled documents; only sums over them leave the tasks.

    ``learn_from`` filters ``labels``, of which 1 and 0 count.  An id that repeats counts once for each
    pair of a document and a label; rows without an id count for nothing.  None if no labelled document is found.
    """
    @F.pandas_udf("array<double>")
    def featured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    marks = labels.filter(learn_from).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    # Features are narrow, so texts need not move to meet their labels.
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), featured(F.col(text_col).cast("binary")).alias("features"))
    joined = rows.join(marks.filter(F.col("label").isin(0, 1)), F.col("doc_id") == F.col("_id"))
    blocks = joined.select("features", "label").mapInPandas(_packed, "features binary, labels binary").cache()
    try:
        if blocks.isEmpty():
            return None
        size = len(features(None))
        parts = blocks.rdd.map(lambda b: (np.frombuffer(b["features"]).reshape(-1, size), np.frombuffer(b["labels"], np.int32)))
        return _learn(lambda part: parts.map(lambda p: part(*p)).treeReduce(np.add), size)
    finally:
        blocks.unpersist()


def score_column(text: Column, model: QualityModel | None) -> Column:
    """The score of each text, 0 to 1; a null text scores as an empty one, and all score 1 without a model."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(len(texts), -1)))

    return score(text.cast("binary"))
