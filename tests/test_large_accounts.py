"""Accounts too large for one task get the same ledger as others. Accounts and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from test_ledger_cases import ANCHORS, LEDGER, PATCHES, RULES, row

from ledgerlens.operators.balances import gather_accounts
from ledgerlens.plans import integrity, ledger

SMALL = [(1, "Bank", "Card", *row(f"c{n}", dt.date(2024, 2, 1 + n % 3), n, line=n)[3:]) for n in range(4)]
ROWS = [*SMALL, row("bad", None, 7), row("none", dt.date(2024, 1, 2), 1)[:6] + (None,) + row("none", None, 1)[7:],
        *(row(f"k{n}", dt.date(2024, 1, 1 + n % 9), n - 11, memo=f"SHOP {n % 2}", line=n) for n in range(40)),
        row("k3", dt.date(2024, 1, 4), -8, memo="SHOP 1", line=2)]
ANCHOR = [(1, 1, "Bank", "everyday", dt.date(2024, 1, 5), Decimal("1000.00"), True, True, False, False, False)]
RULE = [(1, None, "SHOP 1", None, None, None, None, "Shopping", "General", None, None, None)]


def tables(spark):
    return (spark.createDataFrame(ROWS, LEDGER), spark.createDataFrame([], PATCHES), spark.createDataFrame(ANCHOR, ANCHORS),
            spark.createDataFrame(RULE, RULES))


def test_size_of_an_account_changes_no_row(spark):
    whole, split = (ledger.build_fact(*tables(spark), task_rows=size) for size in (500, 10))
    names = whole.fact.columns
    assert whole.fact.count() == 44 and whole.fact.exceptAll(split.fact.select(names)).isEmpty() and split.fact.count() == 44
    for build in (whole, split):
        assert sorted(one["primary_key"] for one in build.quarantine.collect()) == ["bad", "none"]
        assert build.fact.filter("category = 'Shopping'").count() == 20
    last = whole.fact.filter("transaction_date <= '2024-01-05' and account_name = 'Everyday'").orderBy(
        F.desc("transaction_date"), F.desc("line_number")).first()
    assert last["account_balance"] == Decimal("1000.00")


def test_breaks_are_found_in_accounts_of_any_size(spark):
    fact = ledger.build_fact(*tables(spark)).fact
    broken = fact.withColumn("account_balance", F.col("account_balance") + F.when(F.col("primary_key").isin("k9", "k20", "c1"), 5).otherwise(0))
    whole, split = (integrity.balance_continuity(broken, task_rows=size) for size in (500, 10))
    assert integrity.balance_continuity(fact).isEmpty() and whole.count() == 6
    assert whole.exceptAll(split).isEmpty() and split.count() == 6


def test_rows_of_an_account_are_moved_once(spark):
    rows = spark.createDataFrame(ROWS, LEDGER)
    accounts = gather_accounts(rows)
    plan = ledger.merge_extracts(accounts.whole)._jdf.queryExecution().executedPlan().toString()
    assert accounts.split is None and plan.count("Exchange hashpartitioning") == 1
    assert gather_accounts(rows, task_rows=10).split.count() == 43


def test_repeated_and_orphan_keys(spark):
    fact = ledger.build_fact(*tables(spark)).fact
    twice = fact.unionByName(fact.filter("primary_key = 'k1'"))
    assert [(one["primary_key"], one["count"]) for one in integrity.repeated_keys(twice).collect()] == [("k1", 2)]
    accounts = ledger.account_dimension(fact, tables(spark)[2]).filter("account_name = 'Card'")
    members = ledger.category_dimension(tables(spark)[3]).filter("category = 'Uncategorized'")
    found = integrity.orphan_keys(fact.withColumn("subcategory", F.when(F.col("primary_key") != "k2", F.col("subcategory"))), accounts, members)
    assert {one["dimension"]: one["count"] for one in found.groupBy("dimension").count().collect()} == {"account": 40, "category": 21}
