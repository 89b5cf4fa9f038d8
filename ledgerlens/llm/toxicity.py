"""Score texts for toxicity with a sparse logistic regression on hashed words.

Features are single words, pairs of neighbours and pairs with one word between
them, each hashed into ``2**BITS`` slots and counted once per text. Weights are
learned with FTRL-proximal updates: every slot has its own learning rate, and
the L1 term leaves most slots at exactly 0, so the model is small enough to go
with the scoring function to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerlens.llm.batches import distinct, in_short_batches, values

BITS = 20
WORD = regex.compile(r"[\p{L}\p{N}']+")


def features(text: str) -> np.ndarray:
    """Distinct slots of a whole text's words, neighbour pairs and skip pairs."""
    words = WORD.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    left = hashes * np.uint64(0x9E3779B97F4A7C15)
    grams = np.concatenate([
        hashes * np.uint64(0xD6E8FEB86659FD93),
        (left[:-1] ^ hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F),
        (left[:-2] ^ hashes[2:]) * np.uint64(0x165667B19E3779F9)])
    return distinct(grams >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class SparseWeights:
    """Slots with a weight other than 0, in order, and the constant term."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        full = np.zeros(1 << BITS, np.float32)
        full[self.slots] = self.weights
        return full


def train(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 12, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 10.0, l2: float = 1.0, positive_weight: float = 3.0) -> SparseWeights:
    """FTRL-proximal passes over the examples in the order given.

    Errors on examples labelled 1, the rarer class, count ``positive_weight`` times.

    Without examples, or with one class only, the constant term alone decides.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = (float(np.sum(labels)) + 0.5) / (len(labels) + 1.0)
    bias = float(np.log(share / (1.0 - share)))
    if 0 < np.sum(labels) < len(labels):
        for _ in range(epochs):
            for slots, label in zip(examples, labels, strict=True):
                zs, ns = z[slots], n[slots]
                w = np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))
                gradient = 1.0 / (1.0 + np.exp(-np.clip(bias + w.sum(), -35.0, 35.0))) - label
                gradient *= positive_weight if label else 1.0
                squared = gradient * gradient
                z[slots] = zs + gradient - (np.sqrt(ns + squared) - np.sqrt(ns)) / alpha * w
                n[slots] = ns + squared
                bias -= 0.02 * gradient
    used = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[used]) * l1 - z[used]) / ((beta + np.sqrt(n[used])) / alpha + l2)
    return SparseWeights(used.astype(np.int32), weights.astype(np.float32), bias)


@F.arrow_udf(ArrayType(IntegerType()))
def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([features(one or "") for one in values(batch)], pa.list_(pa.int32()))


def learn_weights(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, key: str = "doc_id",
                  text: str = "text", label: str = "toxic") -> SparseWeights:
    """Train on at most ``max_examples`` labelled rows, chosen by a hash of the key.

    Only the chosen rows' feature slots reach the Spark driver, which bounds
    its memory at any corpus size. Rows without a label or key are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key, "_label").limit(max_examples))
    rows = (docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
            .select(F.xxhash64(key).alias("_order"), "_label", text_features("_text").alias("_slots")).toArrow())
    rows = rows.sort_by([("_order", "ascending"), ("_label", "ascending")])
    examples = [np.asarray(one.values) for one in rows["_slots"]]
    return train(examples, rows["_label"].to_numpy())


def toxicity_score(text: Column, model: SparseWeights) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null texts score as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.dense()
        for batch in batches:
            sums = [float(weights[features(one or "")].sum()) for one in values(batch)]
            yield pa.array(1.0 / (1.0 + np.exp(-np.clip(np.array(sums) + model.bias, -35.0, 35.0))), pa.float64())

    return score(text)


def with_toxicity(docs: DataFrame, model: SparseWeights, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` up) to every row.

    Repeated texts get equal scores. Columns of these names that ``docs``
    already has are replaced.
    """
    return (in_short_batches(docs).withColumn("score", toxicity_score(F.col(text), model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
