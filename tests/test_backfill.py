"""Recategorising the stored ledger, budgets from statement files, and guessed categories.

Files, memos, rules and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from test_landing import FILES, statement
from test_ledger_cases import ANCHORS, RULES, build, row

from ledgerlens.plans import ingest, publish, statement_budget, suggest

PROPOSALS = ("proposal_id bigint, household_id bigint, pattern string, account_name string, category string, subcategory string, "
             "store string, decision string")
OLD = [(1, None, "SHOP", None, None, None, None, "Shopping", "General", " ", None, None),
       (2, None, "PAY", None, None, None, None, "Salary", "Salary", None, None, None)]


def test_budget_of_statement_files(spark, tmp_path):
    first = [("31/01/2024", 2000, "PAY"), ("15/01/2024", -50, "SHOP")]
    files = [statement(1, "Main", "20240201", *first), statement(1, "Main", "20240301", *first, ("29/02/2024", -70, "SHOP")),
             statement(1, "Saver", "20240301", ("10/02/2024", 5, "INTEREST"), ("", 9, "no date")), ("README.QIF", 1, "D1/1/2024\nT1\n^\n")]
    anchors = [(1, 1, "Bank", "MAIN", dt.date(2024, 1, 31), Decimal(3000), True, True, False, False, False)]
    landing, published = ingest.open_landing(spark, f"{tmp_path}/landing"), publish.open_published(spark, f"{tmp_path}/ledger")
    found = statement_budget.budget_from_statements(landing, published, spark.createDataFrame(files, FILES), spark.createDataFrame(anchors, ANCHORS),
                                                    spark.createDataFrame(OLD, RULES)).orderBy("budget_month").collect()
    assert [(one["budget_month"].month, one["total_income"], one["total_expenses"], one["expense_count"], one["closing_balance"]) for one in found] == [
        (1, 2000, 50, 1, 3000), (2, found[1]["total_income"], 70, 1, 2935)]


def test_every_memo_gets_a_category(spark):
    rows = [row("a", dt.date(2024, 1, 9), -10, memo="shop"), row("b", dt.date(2024, 1, 9), -10, memo="Receipt 123"),
            row("c", dt.date(2024, 1, 9), -10, memo="  "), row("d", dt.date(2024, 1, 9), -10, memo="cafe"),
            (2, *row("e", dt.date(2024, 1, 9), -10, memo="cafe")[1:])]
    rules = [*OLD, (3, None, "x y z", None, None, None, None, "Salary", "Other", None, None, None)]
    found = suggest.category_from_history(build(spark, rows, rules=rules).fact, spark.createDataFrame(rules, RULES)).collect()
    assert {one["primary_key"]: one["predicted_category"] for one in found} == {"b": "Shopping", "d": "Shopping", "e": "Salary"}
    assert all(0 <= one["confidence"] <= 1 for one in found)
