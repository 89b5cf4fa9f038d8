"""Rate text quality with a generalised additive model and pairwise interactions.

Each text is described by a few measurements. The model keeps one lookup table
for each measurement, and one for each chosen pair of them, over bins of their
values. Shallow trees, boosted in turn for one table after the other, fill the
tables; a score is then the sum of the entries that a text's bins point to, so
every part of it can be read off and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerlens.llm.batches import in_short_batches, values

MEASUREMENTS = ["log_bytes", "upper", "digits", "symbols", "marks", "stops", "spaces", "breaks", "beyond_ascii",
                "word_length", "distinct_words", "repeated_next", "distinct_lines", "line_words"]
BINS = 64
PAIR_BINS = 16


def _bytes_of(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


UPPER, DIGITS, SYMBOLS, MARKS, STOPS = map(_bytes_of, (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]\\/_=+~^@", "!?", ".,;:"))


def measure(text: str) -> list[float]:
    """The ``MEASUREMENTS`` of a whole text; shares are of its bytes, words or lines."""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = int(counts.sum())
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    shares = [int(counts[kind].sum()) / max(size, 1) for kind in (UPPER, DIGITS, SYMBOLS, MARKS, STOPS, 32, 10, slice(128, None))]
    return [float(np.log2(size + 1)), *shares, size / n_words, len(set(words)) / n_words,
            sum(map(str.__eq__, words, words[1:])) / n_words, len(set(lines)) / n_lines, len(words) / n_lines]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` names the two measurements of each pair table."""

    bias: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measurements."""
        total = np.full(len(rows), self.bias)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], rows[:, k], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.pair_edges[a], rows[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], rows[:, b], "right")]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -35.0, 35.0)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(gradient, weight, l2: float):
    return gradient * gradient / (weight + l2)


def _best_cut(gradient: np.ndarray, weight: np.ndarray, l2: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two; no cut has place 0."""
    if len(gradient) < 2:
        return 0.0, 0
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    gains = _gain(left_g, left_w, l2) + _gain(all_g - left_g, all_w - left_w, l2) - _gain(all_g, all_w, l2)
    at = int(np.argmax(gains))
    return float(gains[at]), (at + 1 if gains[at] > 1e-9 else 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, l2: float, depth: int = 2) -> np.ndarray:
    """Values of a shallow tree over the bins of one measurement."""
    _, cut = _best_cut(gradient, weight, l2) if depth else (0.0, 0)
    if not cut:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + l2))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], l2, depth - 1), _tree(gradient[cut:], weight[cut:], l2, depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one measurement and then, on either side, the other."""
    best, values_of_best = -1.0, np.zeros_like(gradient)
    for flip in (False, True):
        sums = [np.cumsum(np.cumsum(one.T if flip else one, axis=0), axis=1) for one in (gradient, weight)]
        # For a cut below row i and one right of column j: the leaves above, then those below.
        above = [(one, one[:, -1:] - one) for one in sums]
        below = [(one[-1:] - one, one[-1, -1] - one[-1:] - one[:, -1:] + one) for one in sums]
        gains = [sum(_gain(g, w, l2) for g, w in zip(*side, strict=True)) for side in (above, below)]
        row = int(np.argmax(gains[0].max(axis=1) + gains[1].max(axis=1)))
        found = np.zeros_like(gradient)
        for rows, gain, (g, w) in zip((slice(0, row + 1), slice(row + 1, None)), gains, (above, below), strict=True):
            column = int(np.argmax(gain[row]))
            for columns, one, weights in zip((slice(0, column + 1), slice(column + 1, None)), g, w, strict=True):
                found[rows, columns] = one[row, column] / (weights[row, column] + l2)
        total = float(gains[0][row].max() + gains[1][row].max())
        if total > best:
            best, values_of_best = total, found.T if flip else found
    return best, values_of_best


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 120, pair_rounds: int = 40, n_pairs: int = 6,
          rate: float = 0.15, l2: float = 5.0) -> AdditiveModel:
    """Boost the tables of all measurements in turn, then those of the ``n_pairs`` pairs that explain most of the rest.

    Without rows, or with one label only, the constant term alone decides.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    bias, width = float(np.log(share / (1.0 - share))), len(MEASUREMENTS)
    tables, pair_tables, pairs = np.zeros((width, BINS)), np.zeros((0, PAIR_BINS, PAIR_BINS)), []
    if not 0 < labels.sum() < len(labels):
        none = [np.zeros(0)] * width
        return AdditiveModel(bias, none, tables, none, pairs, pair_tables)
    edges, pair_edges = ([_edges(column, bins) for column in rows.T] for bins in (BINS, PAIR_BINS))
    single = [np.searchsorted(edge, column, "right") for edge, column in zip(edges, rows.T, strict=True)]
    coarse = [np.searchsorted(edge, column, "right") for edge, column in zip(pair_edges, rows.T, strict=True)]
    total = np.full(len(rows), bias)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1.0 / (1.0 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1.0 - chance), size)

    for _ in range(rounds):
        for k, cells in enumerate(single):
            step = rate * _tree(*sums(cells, BINS), l2)
            tables[k] += step
            total += step[cells]
    shape = (PAIR_BINS, PAIR_BINS)

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        return _pair_tree(*(one.reshape(shape) for one in sums(coarse[a] * PAIR_BINS + coarse[b], PAIR_BINS ** 2)), l2)

    pairs = sorted(combinations(range(width), 2), key=lambda pair: -pair_tree(*pair)[0])[:n_pairs]
    pair_tables = np.zeros((len(pairs), *shape))
    for _ in range(pair_rounds):
        for table, (a, b) in zip(pair_tables, pairs, strict=True):
            step = rate * pair_tree(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(bias, edges, tables, pair_edges, pairs, pair_tables)


@F.arrow_udf(ArrayType(DoubleType()))
def text_measurements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([measure(one or "") for one in values(batch)], pa.list_(pa.float64()))


def learn_model(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, key: str = "doc_id",
                text: str = "text", label: str = "quality") -> AdditiveModel:
    """Train on at most ``max_examples`` labelled rows, chosen by a hash of the key.

    Only their measurements reach the Spark driver, which bounds its memory at
    any corpus size. Rows without a label or key are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key, "_label").limit(max_examples))
    found = (in_short_batches(docs).select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
             .select("_label", text_measurements("_text").alias("_rows")).toArrow())
    rows = np.array(found["_rows"].to_pylist(), float).reshape(-1, len(MEASUREMENTS))
    # The same examples in another order would round differently.
    order = np.lexsort((*rows.T, found["_label"].to_numpy()))
    return train(rows[order], found["_label"].to_numpy()[order])


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability from 0 to 1 that ``text`` is good; null texts score as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([measure(one or "") for one in values(batch)], float).reshape(-1, len(MEASUREMENTS))
            yield pa.array(model.score(rows), pa.float64())

    return score(text)


def with_quality_score(docs: DataFrame, model: AdditiveModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` up) to every row.

    Repeated texts get equal scores. Columns of these names that ``docs``
    already has are replaced.
    """
    return (in_short_batches(docs).withColumn("score", quality_score(F.col(text), model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
