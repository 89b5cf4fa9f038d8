"""Small building blocks for text work with built-in column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces are the six ASCII ones; everything else belongs to a word.
SPACE = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a whole text in order; an empty array for null texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def number_table(numbers: list[float]) -> Column:
    """A constant array column. The numbers travel as one text, not one literal each."""
    return F.split(F.lit(",".join(f"{x:.6g}" for x in numbers)), ",").cast("array<double>")
