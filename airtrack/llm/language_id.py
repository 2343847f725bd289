"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of fixed length; each filter's largest response in a
window goes into a softmax over the languages.  The network is trained in numpy.  For prediction its filters are
compiled into tables of their responses to every pair and triple of symbols, so a window costs look-ups only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.llm.text_bytes import blocks, byte_view

WINDOW = 128
WIDTHS = (2, 3, 4)
SYMBOLS = 64
UNKNOWN = "und"

# Bytes as symbols: 0 for what isn't a letter, 1-26 for a-z in either case, the rest for bytes beyond ASCII.
_SYMBOL = np.array(
    [27 + b % 37 if b >= 0x80 else (b | 32) - 96 if chr(b).isalpha() else 0 for b in range(256)], np.int32
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, filters by width (offset, symbol, filter), their biases, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all windows of the texts, one row each, and the text that each belongs to.

    Windows follow each other without gaps; the last of a text is filled up with symbol 0.
    """
    lengths = np.diff(starts)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    out = np.zeros(int(counts.sum()) * WINDOW, np.int32)
    shift = np.concatenate([[0], np.cumsum(counts)[:-1]]) * WINDOW - starts[:-1]
    out[np.arange(len(data)) + np.repeat(shift, lengths)] = _SYMBOL[data]
    return out.reshape(-1, WINDOW), owner


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_network(texts: pa.Array, languages: list[str], filters: int = 4, epochs: int = 6, rate: float = 0.02,
                windows_per_text: int = 4, batch: int = 64, seed: int = 3) -> LanguageModel:
    """Train on up to ``windows_per_text`` windows of each text, spread over its length, with Adam."""
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    rows, owner = windows(*byte_view(texts))
    turn = draw.permutation(len(rows))
    turn = turn[np.argsort(owner[turn], kind="stable")]
    place = np.arange(len(turn)) - np.searchsorted(owner[turn], owner[turn])
    turn = turn[(place < windows_per_text) & ((rows[turn] > 0).sum(1) > WINDOW // 4)]
    rows, target = rows[turn], np.searchsorted(names, np.array(languages, object)[owner[turn]].astype(str))
    weights = [draw.normal(0, 0.3, (width, SYMBOLS, filters)) for width in WIDTHS]
    weights += [np.zeros(len(WIDTHS) * filters), draw.normal(0, 0.3, (len(WIDTHS) * filters, len(names))), np.zeros(len(names))]
    means, squares, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs if len(names) > 1 else 0):
        order = draw.permutation(len(rows))
        for begin in range(0, len(order), batch):
            x, y = rows[order[begin : begin + batch]], target[order[begin : begin + batch]]
            pooled, best = [], []
            for k, width in enumerate(WIDTHS):
                span = WINDOW - width + 1
                response = sum(weights[k][i][x[:, i : i + span]] for i in range(width))
                best.append(response.argmax(1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(pooled, 1) + weights[-3]
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ weights[-2] + weights[-1])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights[-2].T) * (pooled > 0)
            slopes = [np.zeros_like(w) for w in weights[: len(WIDTHS)]]
            for k, width in enumerate(WIDTHS):
                own = back[:, k * filters : (k + 1) * filters]
                for i in range(width):
                    symbols = np.take_along_axis(x, best[k] + i, 1)
                    np.add.at(slopes[k][i], (symbols, np.arange(filters)[None, :]), own)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            steps += 1
            for w, m, s, slope in zip(weights, means, squares, slopes):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return LanguageModel(names, [w.astype(np.float32) for w in weights[: len(WIDTHS)]], *(w.astype(np.float32) for w in weights[-3:]))


class _Compiled:
    """For each filter its responses to all pairs or triples of symbols; four symbols are two pairs."""

    def __init__(self, model: LanguageModel):
        two, three, four = (list(np.moveaxis(filters, 2, 0)) for filters in model.filters)
        self.model = model
        self.two = [np.add.outer(*f).ravel() for f in two]
        self.three = [np.add.outer(np.add.outer(f[0], f[1]), f[2]).ravel() for f in three]
        self.four = [(np.add.outer(f[0], f[1]).ravel(), np.add.outer(f[2], f[3]).ravel()) for f in four]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.intp)
        pairs = rows[:, :-1] * SYMBOLS + rows[:, 1:]
        triples = pairs[:, :-1] * SYMBOLS + rows[:, 2:]
        pooled = [responses.take(pairs).max(1) for responses in self.two]
        pooled += [responses.take(triples).max(1) for responses in self.three]
        pooled += [(first.take(pairs[:, :-2]) + last.take(pairs[:, 2:])).max(1) for first, last in self.four]
        hidden = np.maximum(np.stack(pooled, 1) + self.model.biases, 0)
        return _softmax(hidden @ self.model.output + self.model.output_bias)


def predict_texts(texts: pa.Array, compiled: _Compiled) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its likeliest language, and the mean probability that its windows give it."""
    means = []
    for data, starts in blocks(*byte_view(texts), 1 << 17):
        rows, owner = windows(data, starts)
        found = np.concatenate([compiled.probabilities(rows[k : k + 256]) for k in range(0, len(rows), 256)] or
                               [np.zeros((0, len(compiled.model.languages)))])
        letters = (rows > 0).sum(1) + 1e-3  # a window counts by its letters
        sums = [np.bincount(owner, column * letters, len(starts) - 1) for column in found.T]
        means.append(np.stack(sums, 1) / np.maximum(np.bincount(owner, letters, len(starts) - 1), 1e-9)[:, None])
    mean = np.concatenate(means) if means else np.zeros((0, len(compiled.model.languages)))
    return mean.argmax(1), mean.max(1, initial=0.0)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text, over all of its windows.

    ``und`` with score 0 for a text that is null or has no letter, and for all texts if no language was learned.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = _Compiled(model)
        for texts in batches:
            best, score = predict_texts(texts, compiled)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(np.clip(score, 0, 1), pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)


def learn_languages(sample: DataFrame) -> LanguageModel:
    """Train on a bounded frame of ``text`` and ``label`` (a language), which is brought to the driver."""
    table = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return fit_network(table["text"].combine_chunks(), table["label"].to_pylist())
