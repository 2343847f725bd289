"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: each coordinate has a learning rate of its own, and an L1 penalty
leaves most of them at exactly zero, so the model is a short list of bucket numbers and weights that every
task receives with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.llm.text_bytes import blocks, byte_view, mixed, word_hashes

BUCKET_BITS = 20
_SECOND = np.uint64(0xA0761D6478BD642F)
_SKIPPED = np.uint64(0xE7037ED1A0B428DB)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of each word, pair of neighbouring words, and pair with one word skipped."""
    words, rows = word_hashes(data, starts)
    found, owners = [words], [rows]
    for gap, factor in ((1, _SECOND), (2, _SKIPPED)):
        same = rows[gap:] == rows[:-gap]
        found.append(mixed(words[:-gap] * factor + words[gap:])[same])
        owners.append(rows[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 5.0, smoothing: float = 1.0,
             l1: float = 3.5, l2: float = 0.0, seed: int = 7) -> ToxicityModel:
    """Fit the model on texts and their 0/1 labels; without both labels it gives every text the same score."""
    size = 1 << BUCKET_BITS
    pulls, squares = np.zeros(size), np.zeros(size)  # FTRL's z and n
    present = []
    for data, starts in blocks(*byte_view(texts)):
        buckets, rows = features(data, starts)
        order = np.argsort(rows, kind="stable")
        present += [np.unique(x) for x in np.split(buckets[order], np.searchsorted(rows[order], range(1, len(starts) - 1)))]
    labels = np.asarray(labels, float)
    share = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
    bias = bias_start = float(np.log(share / (1 - share)))
    bias_squares = 0.0
    draw = np.random.default_rng(seed)
    for _ in range(epochs if 0 < labels.sum() < len(labels) else 0):
        for i in draw.permutation(len(labels)):
            at = present[i]
            weights = _weights(pulls[at], squares[at], rate, smoothing, l1, l2)
            error = _logistic(bias + weights.sum()) - labels[i]
            grown = squares[at] + error * error
            pulls[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
            bias_squares += error * error
            bias -= 0.1 * error / (1 + np.sqrt(bias_squares))
    weights = _weights(pulls, squares, rate, smoothing, l1, l2)
    buckets = np.flatnonzero(weights)
    return ToxicityModel(buckets.astype(np.int32), weights[buckets].astype(np.float32), bias if len(buckets) else bias_start)


def _weights(pulls, squares, rate, smoothing, l1, l2):
    shrunk = np.sign(pulls) * np.maximum(np.abs(pulls) - l1, 0)
    return -shrunk / ((smoothing + np.sqrt(squares)) / rate + l2)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of each text being toxic; repeats of a feature in a text count once."""
    return next(_scores(iter([texts]), model)).to_numpy(zero_copy_only=False)


def _scores(batches: Iterator[pa.Array], model: ToxicityModel) -> Iterator[pa.Array]:
    slot = np.zeros(1 << BUCKET_BITS, np.int32)  # 0: no weight; else the position in the model, from 1
    slot[model.buckets] = np.arange(1, len(model.buckets) + 1)
    for texts in batches:
        sums = []
        for data, starts in blocks(*byte_view(texts)):
            buckets, rows = features(data, starts)
            hit = slot[buckets]
            held = np.flatnonzero(hit)
            once = np.unique(rows[held] * (len(model.buckets) + 1) + hit[held])
            row, place = np.divmod(once, len(model.buckets) + 1)
            sums.append(np.bincount(row, model.weights[place - 1], len(starts) - 1))
        total = np.concatenate(sums) if sums else np.zeros(0)
        yield pa.array(_logistic(model.bias + total), pa.float64())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic.  A null or empty text gets the score of having no words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _scores(batches, model)

    return score(text)


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the model on a bounded frame of ``text`` and 0/1 ``label``, which is brought to the driver."""
    table = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return fit_ftrl(table["text"].combine_chunks(), table["label"].to_numpy())
