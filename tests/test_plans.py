"""Plan checks: every report stays inside the JVM (no Python UDF) and none
builds a cartesian product."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs

# One or more reports of every module, including every one that matches
# text, joins rules or uses a sketch.
NAMES = [
    "build_transaction_fact", "categorize_transactions", "daily_balances", "balance_continuity",
    "monthly_budget_summary", "category_pivot", "filter_facets", "outflows_breakdown", "top_outflow_drivers",
    "vendor_spending", "recurring_transactions", "marketplace_orders", "household_merchant_distinct_approx",
    "net_worth", "mortgage_payoff", "interest_payments", "historical_trends", "financial_projections",
    "fuzzy_memo_matches", "suggest_rules", "category_from_history", "uncategorized_merchants",
    "transaction_anomalies", "reversals", "review_workflow", "reconcile_financials", "report_health",
    "ingest_statements", "executive_summary", "kpi_panel",
]


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, f"{name} plan holds {bad}"
