"""Language identification from averaged subword embeddings.

Every run of two to four characters within a text's words is hashed to one of
``BUCKETS`` embeddings.  A text is the mean of its embeddings, and a linear
softmax over that mean gives its language.  Embeddings and weights are trained
together by stochastic gradient descent in numpy on a bounded sample of
labelled texts.  A fifth of the sample is kept aside to calibrate the model: a
temperature makes its confidence match how often it is right, and predictions
below the confidence where accepted ones reach the wanted accuracy are rejected.

Because the softmax is linear in the mean, embeddings and weights collapse
into one row of language scores per bucket, which is all that tasks receive.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORDS = (2, 3, 4)
# Most labelled texts taken for training, per language and in all.
SAMPLE_PER_LANGUAGE, SAMPLE = 1000, 20_000
UNKNOWN = "und"
# Characters that count as part of words but are no letters, such as fractions and Roman numerals.
_NO_LETTERS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalnum() and not chr(c).isalpha())
_WORD, _LETTERS = re.compile(r"[^\W\d_]+"), re.compile(rf"[^\W_{_NO_LETTERS}]+")


def subwords(text: str | None) -> np.ndarray:
    """Bucket of every subword of the lower-cased text; empty if it has no letter."""
    words = []
    for word in _WORD.findall((text or "").lower()):
        # The exact pattern is slow, and few words need it.
        words += [word] if word.isalpha() else _LETTERS.findall(word)
    if not words:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
    found, value = [], codes.copy()
    for n in range(1, max(SUBWORDS)):
        value = value[:-1] * np.uint32(0x01000193) ^ codes[n:] * np.uint32(0x9E3779B1)
        if n + 1 in SUBWORDS:
            found.append((value ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(17))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        return _softmax((self.scores[buckets].mean(axis=0) + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 4, rate: float = 8.0,
          accuracy: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fits the model to labelled texts, each given as its distinct buckets and how often each occurs."""
    languages = sorted(set(labels))
    rows = [(ids, (n / n.sum(dtype=np.int64)).astype(np.float32)[:, None], languages.index(y)) for (ids, n), y in zip(texts, labels, strict=True)]
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    aside, kept = order[:len(rows) // 5], order[len(rows) // 5:]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(kept):
            ids, share, label = rows[i]
            mean = (embeddings[ids] * share).sum(axis=0)
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= 0.1 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            embeddings[ids] -= step * share * back
    return _calibrated(LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias),
                       [rows[i] for i in aside], accuracy)


def _calibrated(model: LanguageModel, aside: list[tuple[np.ndarray, np.ndarray, int]], accuracy: float) -> LanguageModel:
    if not aside:
        return model
    logits = np.array([(model.scores[ids] * share).sum(axis=0) + model.bias for ids, share, _ in aside])
    labels = np.array([y for *_, y in aside])

    def confidence(temperature: float) -> np.ndarray:
        return np.array([_softmax(x / temperature) for x in logits])

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(confidence(temperature)[np.arange(len(labels)), labels], 1e-12)).mean()

    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = confidence(temperature)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels
    order = np.argsort(-best)
    accepted = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= accuracy
    floor = best[order][np.flatnonzero(accepted)[-1]] if accepted.any() else 1.0
    return LanguageModel(model.languages, model.scores, model.bias, float(temperature), float(floor))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.unique(subwords(t), return_counts=True) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array([c[0].astype(np.uint16).tobytes() for c in counts], pa.binary()),
             pa.array([c[1].astype(np.uint32).tobytes() for c in counts], pa.binary())],
            ["id", "label", "buckets", "n"])


def fit(docs: DataFrame, id_col: str, text_col: str, label_col: str, learn_from: Column) -> LanguageModel | None:
    """Trains on about ``SAMPLE_PER_LANGUAGE`` texts per language and ``SAMPLE`` in all at most, drawn by a hash of their ids.

    Only rows with ``learn_from``, a label and letters count; None if there are
    none.  Texts are counted where they are, so what reaches the Spark driver is
    bounded by the number of buckets, however long they are.
    """
    labelled = docs.filter(learn_from & F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()
    if not counts:
        return None
    place = F.pmod(F.xxhash64(id_col, F.lit("language")), F.lit(1 << 30))
    drawn = F.lit(False)
    most = min(SAMPLE_PER_LANGUAGE, SAMPLE / len(counts))
    for label, n in counts:
        drawn |= (F.col(label_col) == label) & (place < int(min(1.0, most / n) * (1 << 30)))
    sample = labelled.filter(drawn).select(
        F.col(id_col).cast("string").alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    rows = sample.mapInArrow(_counted, "id string, label string, buckets binary, n binary").collect()
    rows = sorted((r for r in rows if r.buckets), key=lambda r: (r.id or "", r.label, r.buckets))
    texts = [(np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.n, np.uint32)) for r in rows]
    return train(texts, [r.label for r in rows]) if rows else None


def identify(docs: DataFrame, id_col: str, text_col: str, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row of ``docs``, from its whole text.

    ``score`` is the calibrated confidence; ``accepted`` is false where it is
    too low to rely on.  A null text or one without a letter is ``und``, with
    score 0, as is every text if there is no model.
    """
    # Plain values, since executors may lack this package and its classes.
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(vars(model).values()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value and LanguageModel(*shared.value)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                buckets = subwords(text) if known else ()
                if len(buckets):
                    chances = known.probabilities(buckets)
                    best = int(chances.argmax())
                    found.append((known.languages[best], float(chances[best]), bool(chances[best] >= known.reject_below)))
                else:
                    found.append((UNKNOWN, 0.0, False))
            names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, lang_pred string, score double, accepted boolean")
