"""Bring differently shaped transaction sources into one layout.

Each source states in ``SOURCES`` how its columns fill the common ones. A common
column that a source does not mention is null there. Another source is added by
another entry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.ledger import patch_date

LAYOUT = {
    "household_id": "bigint", "bank_name": "string", "account_name": "string", "primary_key": "string",
    "line_number": "bigint", "transaction_date": "date", "transaction_amount": "decimal(18,2)", "memo": "string",
    "transaction_description": "string", "transaction_type": "string", "sender": "string", "recipient": "string",
    "location": "string",
}


def _patch_date() -> Column:
    return patch_date(F.col("date"))


def _patch_key() -> Column:
    """Digest of a manual row's date, amount and memo; missing ones count as empty text."""
    parts = (_patch_date(), F.col("amount").cast("decimal(18,2)"), F.col("memo"))
    return F.md5(F.concat_ws("-", *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)))


# A common column is filled by the named column or by what the function returns.
SOURCES: dict[str, dict[str, str | Callable[[], Column]]] = {
    "ledger": {name: name for name in LAYOUT},
    "patch": {name: name for name in ("household_id", "bank_name", "account_name", "line_number", "memo")} | {
        "transaction_description": "memo", "transaction_amount": "amount", "transaction_date": _patch_date,
        "primary_key": _patch_key},
    "statement": {name: name for name in ("household_id", "bank_name", "account_name", "line_number", "transaction_date", "memo")} | {
        "transaction_description": "payee", "transaction_amount": "amount", "primary_key": "transaction_key"},
}


def conform(source: str, rows: DataFrame) -> DataFrame:
    """``rows`` of one source in the common layout; every row is kept and no value is cleaned.

    Fails if the source lacks a column that its mapping names.
    """
    mapping = SOURCES[source]
    absent = sorted({name for name in mapping.values() if isinstance(name, str)} - set(rows.columns))
    if absent:
        raise ValueError(f"{source} rows lack {', '.join(absent)}")
    columns = {name: F.col(found) if isinstance(found, str) else found() for name, found in mapping.items()}
    return rows.select(F.lit(source).alias("source"),
                       *(columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in LAYOUT.items()))


def conform_transactions(sources: dict[str, DataFrame]) -> DataFrame:
    """All rows of the named sources, one below the other."""
    return reduce(DataFrame.unionByName, (conform(source, rows) for source, rows in sources.items()))
