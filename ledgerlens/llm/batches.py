"""Helpers for Arrow functions that work through a column of long texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after telling its session to hand texts to Python a few
    hundred rows at a time: texts can be long, and a batch is held whole."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return docs


def values(column: pa.Array, rows: int = 64) -> Iterator[Any]:
    """The column's values as Python objects, a few rows at a time, so that a
    batch of long texts is never held twice."""
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers; several times as fast as ``numpy.unique`` on short arrays."""
    ordered = np.sort(numbers)
    keep = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


class PieceCache(dict):
    """Results of a function of one text piece, computed on first use.

    Two generations of at most ``limit`` entries each bound the memory: when
    the young one is full it becomes the old one, and pieces still in use move
    back on their next lookup.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.old: dict = {}

    def __missing__(self, piece):
        result = self.old.get(piece)
        if result is None:
            result = self.compute(piece)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[piece] = result
        return result
