"""Financial checks fail for exactly the report that is wrong, and hand-computed
cases of the cash-flow and yearly reports.

Amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_ledger_cases import build, row

from ledgerlens import jobs
from ledgerlens.plans import budget, cashflow, ledger, reconciliation
from ledgerlens.session import stage

MONTH = dt.date(2024, 3, 1)
# A figure of one report that is raised by 50 in one month, and the checks that must notice.
CORRUPTED = {
    ("cash", "month", "inflow"): {"report_vs_fact cash_inflow"},
    ("cash", "month", "investing_flow"): {"components cash_flow_parts"},
    ("flows", "month", "income"): {"components income_less_expense", "reports_agree income"},
    ("daily", "month", "credit_total"): {"balances daily_amounts"},
    ("worth", "month", "net_worth"): {"balances assets_less_liabilities"},
    ("worth", "month", "property_value"): {"property in_net_worth"},
    ("budget", "budget_month", "savings_rate_pct"): {"ratios savings_rate"},
    ("budget", "budget_month", "food_expenses"): {"categories food", "components buckets_within_expenses"},
    ("trends", "month", "amount"): {"categories spend_by_category"},
}


@pytest.fixture(scope="module")
def reports(spark, tiny_root):
    found = jobs.reconciled_reports(jobs.Ledger(spark, tiny_root))
    return {name: stage(rows, name) for name, rows in found.items()}


def failures(reports) -> set[str]:
    rows = reconciliation.reconcile_financials(reports).where(~F.col("pass") & (F.col("month") == MONTH)).collect()
    return {f"{one['domain']} {one['check_name']}" for one in rows}


def test_every_check_runs(reports):
    rows = reconciliation.reconcile_financials(reports).groupBy("domain", "check_name").agg(F.count("pass").alias("decided")).collect()
    assert len(rows) == len(reconciliation.CHECKS) == 33 and all(one["decided"] for one in rows)


@pytest.mark.parametrize("place", CORRUPTED, ids="-".join)
def test_one_wrong_report_fails_its_own_checks(reports, place):
    name, month, column = place
    wrong = reports[name].withColumn(column, F.col(column) + F.when(F.col(month) == MONTH, 50).otherwise(0))
    assert failures(reports | {name: wrong}) - failures(reports) == CORRUPTED[place]


def pay(key: str, month: dt.date, income: int, spent: int) -> list[tuple]:
    return [row(f"{key}+", month, income, memo="PAY", kind="CREDIT"), row(f"{key}-", month, -spent, line=2)]


SALARY = [(1, None, "PAY", None, None, None, None, "Salary", "Salary", None, None, None),
          (2, None, "SHOP", None, None, None, None, "Food & Drink", "Groceries", None, None, None)]


def test_a_steady_deficit_is_stable(spark):
    rows = [one for month in range(1, 6) for one in pay(str(month), dt.date(2024, month, 28), 2000, 3000)]
    found = cashflow.cash_flow_analysis(build(spark, rows, rules=SALARY).fact).orderBy("month").collect()
    assert [(one["net_flow"], one["trend"], one["forecast_next_net"], one["score_percentile"]) for one in found] == [
        (Decimal(-1000), "stable", -1000.0, 0.0)] * 5
    better = rows + pay("6", dt.date(2024, 6, 28), 2000, 2500)
    last = cashflow.cash_flow_analysis(build(spark, better, rules=SALARY).fact).orderBy(F.desc("month")).first()
    assert (last["trend"], last["operating_flow"]) == ("improving", Decimal(-500))
    assert last["forecast_next_net"] == pytest.approx(-2500 / 3 * 0.95)
