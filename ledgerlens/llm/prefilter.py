"""Drop most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 million bits: at ten million keys about half of the other rows are still dropped.
CELLS = 1 << 18


def _cell_and_bit(key: Column) -> tuple[Column, Column]:
    spread = F.xxhash64(key, F.lit("prefilter"))
    place = F.shiftrightunsigned(spread, 32).bitwiseAND(63).cast("int")
    return spread.bitwiseAND(CELLS - 1).cast("int"), F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _bitmap(keys: DataFrame, key: str) -> DataFrame:
    """At most ``CELLS`` rows of 64 bits, whatever the number of keys."""
    cell, bit = _cell_and_bit(F.col(key))
    return keys.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may occur in ``keys``, and all that do.

    A bitmap of bounded size goes to every executor. An exact join has to
    follow: other rows slip through, the more so the more keys there are.
    """
    cell, bit = _cell_and_bit(F.col(key))
    return (rows.withColumn("_cell", cell).join(F.broadcast(_bitmap(keys, key)), "_cell")
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_cell", "_bits"))


def surely_not_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that ``likely_in`` leaves out; none of them has a key in ``keys``."""
    cell, bit = _cell_and_bit(F.col(key))
    return (rows.withColumn("_cell", cell).join(F.broadcast(_bitmap(keys, key)), "_cell", "left")
            .where(F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(bit) == 0).drop("_cell", "_bits"))


def left_join(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` left joined with ``found`` on ``key``; rows without a partner are mostly not shuffled.

    The join sorts both sides at every size, so that its cost grows evenly with the data.
    """
    added = [F.lit(None).cast(kind).alias(name) for name, kind in found.dtypes if name != key]
    near = likely_in(rows, found, key).join(found.hint("merge"), key, "left")
    return near.unionByName(surely_not_in(rows, found, key).select("*", *added))
