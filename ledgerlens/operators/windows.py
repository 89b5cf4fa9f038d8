"""Window shapes shared by the reports: previous rows, rolling means, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series(keys: Sequence[str], order: str | Column):
    """Ordered window over one series (e.g. a household's months)."""
    return Window.partitionBy(*keys).orderBy(order)


def mean_last_rows(col: str, keys: Sequence[str], order, n: int = 3) -> Column:
    """Mean over this row and the ``n - 1`` previous rows (absent periods are
    not filled: rows, not calendar months)."""
    return F.avg(F.col(col).cast("double")).over(series(keys, order).rowsBetween(-(n - 1), 0))


def mean_prior_rows(col: str, keys: Sequence[str], order, n: int = 3) -> Column:
    """Mean over the ``n`` previous rows, without the current one."""
    return F.avg(F.col(col).cast("double")).over(series(keys, order).rowsBetween(-n, -1))


def previous(col: str, keys: Sequence[str], order, offset: int = 1) -> Column:
    return F.lag(col, offset).over(series(keys, order))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``keys`` under a total ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which trims each
    group to ``k`` rows inside every task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def month_index(col: str) -> Column:
    """Months since year 0 of a month column: consecutive months differ by 1."""
    return F.year(col) * 12 + F.month(col)


def calendar_shift(df: DataFrame, keys: Sequence[str], month: str, cols: Sequence[str], months: int,
                   names: Sequence[str]) -> DataFrame:
    """Attach each of ``cols`` from the row of the same ``keys`` exactly
    ``months`` calendar months earlier (null when that month is absent).

    ``df`` holds one row per ``keys`` and ``month``. A range frame of width
    zero on the month index picks that row, so the shift is one window over
    the already-aggregated rows rather than a self join that would evaluate
    ``df`` twice; null keys match each other.
    """
    w = Window.partitionBy(*keys).orderBy(month_index(month)).rangeBetween(-months, -months)
    return df.withColumns({name: F.first(c).over(w) for c, name in zip(cols, names)})
