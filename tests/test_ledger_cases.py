"""Hand-computed ledger cases: anchoring, rule choice, complete months and
ratios of a month without income.

Accounts, keys, memos and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import budget, ledger

LEDGER = ("household_id bigint, bank_name string, account_name string, extract_date string, line_number bigint, "
          "transaction_date date, transaction_amount decimal(18,2), memo string, transaction_description string, "
          "transaction_type string, sender string, recipient string, qif_category string, primary_key string, "
          "loaded_at timestamp")
RULES = ("rule_id bigint, household_id bigint, transaction_description string, transaction_type string, "
         "sender string, recipient string, account_name string, category string, subcategory string, store string, "
         "internal_indicator string, payment_frequency string")
ANCHORS = ("anchor_id bigint, household_id bigint, bank_name string, account_name string, specific_date date, "
           "account_balance decimal(18,2), is_asset boolean, is_liquid_asset boolean, is_loan boolean, "
           "is_homeloan boolean, is_debt boolean")
PATCHES = ("patch_id bigint, household_id bigint, date string, amount decimal(18,2), line_number bigint, memo string, "
           "bank_name string, account_name string")
T = dt.datetime(2024, 3, 1)


def row(key, day, amount, memo="SHOP", line=1, kind="DEBIT"):
    return (1, "Bank", "Everyday", "20240301", line, day, Decimal(str(amount)), memo, None, kind, None, None, None,
            key, T)


def build(spark, rows, rules=(), anchors=()):
    return ledger.build_fact(spark.createDataFrame(rows, LEDGER), spark.createDataFrame([], PATCHES),
                             spark.createDataFrame(list(anchors), ANCHORS), spark.createDataFrame(list(rules), RULES))


def test_anchor_shifts_the_whole_series(spark):
    d1, d2 = dt.date(2024, 2, 1), dt.date(2024, 2, 5)
    anchor = [(1, 1, "Bank", "everyday", d2, Decimal("1000.00"), True, True, False, False, False)]
    fact = build(spark, [row("k1", d1, 100, line=1), row("k2", d2, -30, line=2), row("k3", d2, -20, line=3)],
                 anchors=anchor).fact
    got = {r["primary_key"]: r["account_balance"] for r in fact.collect()}
    assert got == {"k1": Decimal("1050.00"), "k2": Decimal("1020.00"), "k3": Decimal("1000.00")}


def test_more_specific_rule_wins(spark):
    rules = [(1, None, "SHOP", None, None, None, None, "Shopping", "General", None, None, None),
             (2, None, "SHOP ONLINE", None, None, None, None, "Shopping", "Online", None, None, None),
             (3, None, "SHOP", "debit", None, None, None, "Food & Drink", "Groceries", None, None, None)]
    fact = build(spark, [row("k1", dt.date(2024, 2, 1), -10, memo="shop online order")], rules=rules).fact
    r = fact.collect()[0]
    assert (r["rule_id"], r["category"], r["subcategory"]) == (3, "Food & Drink", "Groceries")


def test_complete_month_and_zero_income_ratios(spark):
    leap = build(spark, [row("a", dt.date(2024, 2, 29), -10)]).fact
    assert ledger.latest_complete_month(leap).collect()[0]["complete_month"] == dt.date(2024, 2, 1)
    short = build(spark, [row("a", dt.date(2024, 2, 28), -10), row("b", dt.date(2024, 1, 10), -5)]).fact
    complete = ledger.latest_complete_month(short)
    assert complete.collect()[0]["complete_month"] == dt.date(2024, 1, 1)
    s = budget.monthly_budget_summary(short, complete).collect()
    assert len(s) == 1 and s[0]["savings_rate_pct"] == 0.0 and s[0]["expense_ratio_pct"] == 0.0
    assert s[0]["total_expenses"] == Decimal("5.00")


def test_quarantine_is_read_from_the_written_rows(spark):
    made = build(spark, [row("good", dt.date(2024, 1, 9), 100), row("bad", None, 1)])
    assert [one["primary_key"] for one in made.quarantine.collect()] == ["bad"] and [one["primary_key"] for one in made.fact.collect()] == ["good"]
    assert "Window" not in made.quarantine._jdf.queryExecution().toString()
