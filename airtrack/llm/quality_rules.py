"""Document quality from a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled statistics; every path from a root becomes a rule, a conjunction of
comparisons.  A logistic regression with an L1 penalty gives most rules no weight, and the others are compiled
into one Spark column expression, which can be read, explained and pushed around like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.llm.text_bytes import blocks, byte_view, word_hashes

# Statistics of a text: its size, the shares of kinds of bytes, and how words repeat.
STATISTICS = ("log_bytes", "upper", "digit", "space", "line_end", "stop", "mark", "bar", "beyond_ascii", "word_bytes",
              "new_words", "repeated_next", "top_word")
_KINDS = np.full(256, 5, np.int64)
for _k, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-?", b"", b"|",
                             bytes(range(128, 256)), b"abcdefghijklmnopqrstuvwxyz")):
    _KINDS[list(_bytes)] = _k


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold, as (statistic, whether it must be above, value), and the rule's weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float


@dataclass(frozen=True)
class RuleModel:
    rules: list[Rule]
    bias: float


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all zero for a null or empty one."""
    out = []
    for data, starts in blocks(*byte_view(texts)):
        rows = len(starts) - 1
        length = np.diff(starts)
        owner = np.repeat(np.arange(rows), length)
        kinds = np.bincount(owner * 9 + _KINDS[data], minlength=rows * 9).reshape(rows, 9)
        share = kinds / np.maximum(length, 1)[:, None]
        words, row = word_hashes(data, starts)
        count = np.bincount(row, minlength=rows)
        safe = np.maximum(count, 1)
        order = np.lexsort((words, row))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])
        runs = np.diff(np.append(np.flatnonzero(new), len(words)))
        top = np.zeros(rows)
        np.maximum.at(top, row[order][new], runs)
        again = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        out.append(np.column_stack([
            np.log1p(length), share[:, :8],
            (kinds[:, [0, 1, 7, 8]].sum(1)) / safe,
            np.bincount(row[order][new], minlength=rows) / safe,
            np.bincount(row[1:][again], minlength=rows) / safe,
            top / safe,
        ]))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def _paths(x: np.ndarray, y: np.ndarray, columns: np.ndarray, depth: int, least: int, terms=()) -> list[tuple]:
    """Grow a tree on the columns by squared error and list the path to each node below its root."""
    best = (1e-9, None)
    for column in columns if depth and len(y) >= 2 * least else ():
        order = np.argsort(x[:, column], kind="stable")
        value, total = x[order, column], np.cumsum(y[order])
        n = np.arange(1, len(y))
        gain = total[:-1] ** 2 / n + (total[-1] - total[:-1]) ** 2 / (len(y) - n) - total[-1] ** 2 / len(y)
        gain[(value[1:] <= value[:-1]) | (n < least) | (len(y) - n < least)] = 0
        if len(gain) and gain.max() > best[0]:
            at = int(gain.argmax())
            best = (gain[at], (column, float((value[at] + value[at + 1]) / 2)))
    if best[1] is None:
        return [terms] if terms else []
    column, cut = best[1]
    above = x[:, column] > cut
    out = [terms] if terms else []
    for side in (False, True):
        rows = above == side
        out += _paths(x[rows], y[rows], columns, depth - 1, least, (*terms, (STATISTICS[column], side, cut)))
    return out


def _holds(x: np.ndarray, terms: tuple) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, STATISTICS.index(name)] > cut) == above for name, above, cut in terms])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, l1: float = 0.002, steps: int = 600,
              seed: int = 5) -> RuleModel:
    """Grow the trees on half of the rows and columns each, then weigh their rules.

    With labels of one kind only there are no rules, and every text gets the same score.
    """
    draw = np.random.default_rng(seed)
    y = np.asarray(y, float)
    found: dict[tuple, None] = {}
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        rows = draw.permutation(len(y))[: max(20, len(y) // 2)]
        columns = draw.permutation(len(STATISTICS))[: len(STATISTICS) // 2 + 1]
        found |= dict.fromkeys(_paths(x[rows], y[rows] - y.mean(), columns, depth, max(2, len(rows) // 200)))
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    bias, terms = float(np.log(share / (1 - share))), list(found)
    if not terms:
        return RuleModel([], bias)
    z = np.column_stack([_holds(x, t) for t in terms]).astype(float)
    centre = z.mean(0)
    z -= centre
    pace = 4 * len(y) / np.linalg.norm(z, 2) ** 2  # accelerated proximal gradient steps
    weights = ahead = np.zeros(len(terms))
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(bias + z @ ahead, -40, 40))) - y
        moved = ahead - pace * (z.T @ error) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace * l1, 0)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
        bias -= error.mean()
    rules = [Rule(t, float(w)) for t, w in zip(terms, weights) if w]
    return RuleModel(rules, float(bias - centre @ weights))


def statistics(text: Column) -> Column:
    """Struct of STATISTICS of each text."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:double" for name in STATISTICS) + ">")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = text_statistics(texts)
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in found.T], list(STATISTICS))

    return counted(text)


def rule_score(stats: str, model: RuleModel) -> Column:
    """The ensemble as a column expression over the struct column ``stats``: probability of label 1."""
    total = F.lit(model.bias)
    for rule in model.rules:
        terms = [F.col(f"{stats}.{name}") > cut if above else F.col(f"{stats}.{name}") <= cut for name, above, cut in rule.terms]
        total = total + F.when(reduce(lambda a, b: a & b, terms), F.lit(rule.weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def learn_quality(sample: DataFrame) -> RuleModel:
    """Fit the ensemble on a bounded frame of ``text`` and 0/1 ``label``; only the statistics reach the driver."""
    table = sample.select(statistics(F.col("text")).alias("stats"), "label").select("stats.*", "label").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    x = np.column_stack([table[name].to_numpy() for name in STATISTICS]) if len(table) else np.zeros((0, len(STATISTICS)))
    return fit_rules(x, table["label"].to_numpy())
