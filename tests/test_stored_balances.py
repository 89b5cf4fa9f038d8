"""Updating stored daily balances equals a full rebuild and leaves other parts alone.

Accounts and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import balances

FACT = ("household_id bigint, bank_name string, account_name string, extract_date string, line_number bigint, primary_key string, "
        "transaction_date date, transaction_amount decimal(18,2), account_balance decimal(18,2)")
END = dt.date(2024, 3, 10)


def fact(spark, rows: dict[tuple[str, str], int]):
    """Rows from ``(account, ISO date): amount`` with their running balance."""
    totals: dict[str, int] = {}
    out = []
    for (account, day), amount in sorted(rows.items(), key=lambda one: one[0]):
        totals[account] = totals.get(account, 0) + amount
        out.append((1, "Bank", account, "20240310", 1, f"{account}{day}", dt.date.fromisoformat(day), Decimal(amount), Decimal(totals[account])))
    return spark.createDataFrame(out, FACT)


BASE = {("A", "2022-05-01"): 10, ("A", "2024-01-05"): 5, ("B", "2023-11-30"): 7, ("B", "2024-03-09"): -2, ("C", "2023-01-01"): 1}
CASES = {
    "late row": (BASE | {("A", "2023-12-31"): 3}, END, {"A"}),
    "removed first row": ({key: value for key, value in BASE.items() if key != ("B", "2023-11-30")}, END, {"B"}),
    "removed account": ({key: value for key, value in BASE.items() if key[0] != "C"}, END, {"C"}),
    "new account and later end": (BASE | {("D", "2024-03-12"): 4}, dt.date(2024, 3, 15), {"D"}),
    "row that was not due before": (BASE | {("B", "2024-03-11"): 9}, dt.date(2024, 3, 12), set()),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("hinted", [True, False])
def test_update_equals_rebuild(spark, tmp_path, case, hinted):
    rows, as_of, accounts = CASES[case]
    stored = balances.open_daily_balances(spark, f"{tmp_path}/daily", buckets=5)
    start = BASE | {("B", "2024-03-11"): 9} if not accounts else BASE
    balances.update_daily_balances(stored, fact(spark, start), END)
    before = stored.files_of_parts()
    touched = spark.createDataFrame([(1, "Bank", one) for one in accounts], ", ".join(FACT.split(", ")[:3])) if hinted else None
    changed = balances.update_daily_balances(stored, fact(spark, rows), as_of, touched)
    found, expected = stored.read(), balances.daily_balances(fact(spark, rows), as_of)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    kept = {part for part, folder in stored.files_of_parts().items() if before.get(part) == folder}
    assert kept and not kept & set(changed)
    if case == "late row":
        assert {part[:4] for part in changed} == {"2023", "2024"}
        assert balances.update_daily_balances(stored, fact(spark, rows), as_of, touched) == []
