"""Anomalies, duplicate charges and reversals on small hand-made ledgers.

Households, merchants and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans.review import duplicate_charges, reversals, review_workflow, transaction_anomalies

FACT = ("household_id bigint, bank_name string, account_name string, primary_key string, transaction_date date, "
        "transaction_amount decimal(18,2), memo string, transaction_description string, category string, "
        "is_internal_transfer boolean, is_income_transaction boolean, is_property_transaction boolean, "
        "is_financial_service boolean")


def fact(spark, rows):
    full = [(1, "B", "A", key, day, Decimal(str(amount)), memo, None, "Shopping", False, False, False, False)
            for key, day, amount, memo in rows]
    return spark.createDataFrame(full, FACT)


def test_third_charge_is_anomalous(spark):
    d = dt.date(2024, 6, 1)
    df = fact(spark, [("k1", d, -10, "SHOP"), ("k2", d + dt.timedelta(days=1), -10, "SHOP"),
                      ("k3", d + dt.timedelta(days=2), -40, "SHOP")])
    out = {r["primary_key"]: r for r in transaction_anomalies(df, dt.date(2024, 6, 30)).collect()}
    assert out["k3"]["is_anomaly"] and out["k3"]["window_n"] == 3
    assert abs(out["k3"]["window_mean"] - 20.0) < 1e-9
    assert not out["k1"]["is_anomaly"] and not out["k2"]["is_anomaly"]
    assert out["k3"]["severity"] == "high"


def test_reversal_window_is_30_days(spark):
    d = dt.date(2024, 3, 1)
    df = fact(spark, [("a1", d, -50, "SHOP"), ("a2", d + dt.timedelta(days=30), 50, "SHOP"),
                      ("b1", d, -70, "OTHER"), ("b2", d + dt.timedelta(days=31), 70, "OTHER")])
    out = {r["primary_key"]: r["kind"] for r in reversals(df, dt.date(2024, 6, 30)).collect()}
    assert out == {"a1": "REVERSAL", "a2": "CHARGEBACK"}


def test_duplicates_same_or_previous_day(spark):
    d = dt.date(2024, 5, 10)
    df = fact(spark, [("x1", d, -20, "CAFE"), ("x2", d + dt.timedelta(days=1), -20, "CAFE"),
                      ("x3", d + dt.timedelta(days=3), -20, "CAFE"), ("n1", d, -20, None), ("n2", d, -20, None)])
    out = {r["primary_key"]: r["duplicate_count"] for r in duplicate_charges(df, dt.date(2024, 6, 30)).collect()}
    # Each row looks back: x2 sees x1 the day before, x1 sees nothing earlier.
    assert out == {"x1": 0, "x2": 1, "x3": 0, "n1": 0, "n2": 0}


def test_review_status_belongs_to_one_account(spark):
    """Two accounts use the same keys; only one of them was charged twice."""
    d = dt.date(2024, 5, 10)
    rows = [("A", "k1", d, "-20", "CAFE"), ("A", "k2", d, "-20", "CAFE"), ("B", "k1", d, "-600", "SHOP"), ("B", "k2", d, "-30", "SHOP"),
            ("B", "k3", d, "-45", "BIKES"), ("B", "k4", d + dt.timedelta(days=3), "45", "BIKES")]
    full = [(1, "Bank", account, key, day, Decimal(amount), memo, None, "Shopping", False, False, False, False)
            for account, key, day, amount, memo in rows]
    found = review_workflow(spark.createDataFrame(full, FACT), dt.date(2024, 6, 30)).collect()
    assert {(row["account_name"], row["primary_key"]): row["status"] for row in found} == {
        ("A", "k1"): "duplicate", ("A", "k2"): "duplicate", ("B", "k1"): "large", ("B", "k3"): "reversal", ("B", "k4"): "reversal"}
    assert len(found) == 5
