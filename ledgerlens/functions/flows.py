"""The four money-flow filters the reports use, and small numeric helpers.

The reports deliberately use four different definitions; they are not merged.
Each filter takes fact columns and returns a Column that is the row's value
under the filter, or null when the row is outside it.

- INCOME: not property, and (income-flagged, or amount > 0 and not internal);
  the value is the signed amount.
- OUTFLOW: amount < 0, not internal, not property; the value is ``abs(amount)``.
- SPEND: amount < 0, not income, not internal, not financial service; ``abs``.
- VENDOR: OUTFLOW and not a financial service; ``abs``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "transaction_amount"
MONEY = "decimal(18,2)"


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def is_income_row() -> Column:
    amount = F.col(AMOUNT)
    return ~_flag("is_property_transaction") & (
        _flag("is_income_transaction") | ((amount > 0) & ~_flag("is_internal_transfer")))


def is_outflow_row() -> Column:
    return (F.col(AMOUNT) < 0) & ~_flag("is_internal_transfer") & ~_flag("is_property_transaction")


def is_spend_row() -> Column:
    return ((F.col(AMOUNT) < 0) & ~_flag("is_income_transaction")
            & ~_flag("is_internal_transfer") & ~_flag("is_financial_service"))


def is_vendor_row() -> Column:
    return is_outflow_row() & ~_flag("is_financial_service")


def income_value() -> Column:
    return F.when(is_income_row(), F.col(AMOUNT))


def outflow_value() -> Column:
    return F.when(is_outflow_row(), F.abs(F.col(AMOUNT)))


def spend_value() -> Column:
    return F.when(is_spend_row(), F.abs(F.col(AMOUNT)))


def vendor_value() -> Column:
    return F.when(is_vendor_row(), F.abs(F.col(AMOUNT)))


def money(col: Column) -> Column:
    """Cast a sum of cents back to the ledger's money type."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum that is 0, not null, for a group without qualifying rows."""
    return money(F.coalesce(F.sum(col), F.lit(0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double precision; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den``; null when ``den`` is 0 or null."""
    return F.lit(100.0) * safe_ratio(num, den)


def pct_or_zero_unless_positive(num: Column, den: Column) -> Column:
    """``100 * num / den`` when ``den > 0``, else 0."""
    return F.when(den > 0, F.lit(100.0) * num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))
