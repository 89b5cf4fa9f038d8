"""Financial reconciliation: checks between reports, declared as data.

``REPORTS`` says which figures each report gives for a household and month, and
``CHECKS`` which of them must agree. Every report is aggregated once, whatever
the number of checks, and all checks of a month are evaluated on one row. Add a
check by adding a line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.functions.flows import income_value, outflow_value, spend_value
from ledgerlens.operators.windows import calendar_shift

KEY = ["household_id", "month"]


def with_flows(fact: DataFrame) -> DataFrame:
    """The fact with the income, outflow and spending of each row, as the reports count them."""
    return fact.select("household_id", month_of("transaction_date").alias("month"), "category", "transaction_amount",
                       income_value().alias("income"), outflow_value().alias("outflow"), spend_value().alias("spend"))


# Month column and figures of each report, as aggregates over its rows of a household and month.
REPORTS: dict[str, tuple[str, dict[str, str]]] = {
    "fact": ("month", {
        "income": "coalesce(sum(income), 0)", "outflow": "coalesce(sum(outflow), 0)", "outflow_rows": "count(outflow)",
        "spend": "coalesce(sum(spend), 0)", "food": "coalesce(sum(outflow) filter (where category = 'Food & Drink'), 0)",
        "unknown_outflow": "coalesce(sum(outflow) filter (where category = 'Uncategorized'), 0)",
        "unknown_income": "coalesce(sum(income) filter (where category = 'Uncategorized'), 0)",
        "amount": "sum(transaction_amount)", "rows": "count(*)"}),
    "breakdown": ("month", {
        "total": "sum(amount)", "unknown": "coalesce(sum(amount) filter (where category = 'Uncategorized'), 0)"}),
    "budget": ("budget_month", {
        "income": "sum(total_income)", "expenses": "sum(total_expenses)", "net": "sum(net_cash_flow)", "expense_rows": "sum(expense_count)",
        "savings_rate": "max(savings_rate_pct)", "expense_ratio": "max(expense_ratio_pct)", "food": "sum(food_expenses)",
        "buckets": "sum(mortgage_expenses + household_expenses + food_expenses + family_expenses)"}),
    "flows": ("month", {"income": "sum(income)", "expense": "sum(expense)", "net": "sum(net)"}),
    "cash": ("month", {
        "inflow": "sum(inflow)", "outflow": "sum(outflow)", "net": "sum(net_flow)",
        "parts": "sum(operating_flow + financing_flow + investing_flow + property_flow)"}),
    "trends": ("month", {"spend": "sum(amount)"}),
    "daily": ("month", {"amount": "sum(debit_total + credit_total)", "rows": "sum(transaction_count)"}),
    "worth": ("month", {
        "assets": "sum(total_assets)", "liabilities": "sum(total_liabilities)", "net": "sum(net_worth)", "liquid": "sum(liquid_assets)",
        "property": "sum(property_value)", "debt_to_assets": "max(debt_to_assets)", "liquidity": "max(liquidity_ratio)"}),
    "property": ("month", {"value": "sum(value_mid)", "lowest": "min(value_mid)", "low": "sum(value_low)", "high": "sum(value_high)"}),
}
# Figures of an earlier month, by the report and the number of months.
EARLIER = {"last_year": ("budget", 12)}


@dataclass(frozen=True)
class Check:
    """``left`` must equal ``right``, or be at most ``right`` when ``at_most`` is set.

    Either may differ by ``tolerance`` or by ``share`` of ``right``. A check whose
    side is missing neither passes nor fails.
    """

    domain: str
    name: str
    left: str
    right: str
    at_most: bool = False
    tolerance: float = 0.01
    share: float = 0.0


CHECKS = [
    Check("outflows", "total", "budget.expenses", "fact.outflow", share=0.02),
    Check("outflows", "category_coverage", "breakdown.total", "fact.outflow", share=0.02),
    Check("outflows", "uncategorised", "breakdown.unknown", "fact.unknown_outflow", share=0.02),
    Check("outflows", "row_count", "budget.expense_rows", "fact.outflow_rows", share=0.02),
    Check("ratios", "savings_rate", "budget.savings_rate", "if(budget.income > 0, 100D * budget.net / budget.income, 0D)"),
    Check("ratios", "expense_ratio", "budget.expense_ratio", "if(budget.income > 0, 100D * budget.expenses / budget.income, 0D)"),
    Check("ratios", "debt_to_assets", "worth.debt_to_assets", "if(worth.assets > 0, double(worth.liabilities) / worth.assets, null)"),
    Check("ratios", "liquidity_ratio", "worth.liquidity", "if(worth.assets > 0, double(worth.liquid) / worth.assets, null)"),
    Check("components", "net_equals_components", "budget.net", "budget.income - budget.expenses"),
    Check("components", "buckets_within_expenses", "budget.buckets", "budget.expenses", at_most=True),
    Check("components", "cash_flow_parts", "cash.parts", "cash.net"),
    Check("components", "income_less_expense", "flows.net", "flows.income - flows.expense"),
    Check("report_vs_fact", "income", "budget.income", "fact.income"),
    Check("report_vs_fact", "expenses", "budget.expenses", "fact.outflow"),
    Check("report_vs_fact", "cash_inflow", "cash.inflow", "fact.income"),
    Check("report_vs_fact", "cash_outflow", "cash.outflow", "fact.outflow"),
    Check("reports_agree", "income", "flows.income", "budget.income"),
    Check("reports_agree", "expenses", "flows.expense", "budget.expenses"),
    Check("reports_agree", "net", "cash.net", "budget.net"),
    Check("categories", "spend_by_category", "trends.spend", "fact.spend"),
    Check("categories", "food", "budget.food", "fact.food"),
    Check("categories", "uncategorised_outflow_pct", "if(fact.outflow > 0, 100D * fact.unknown_outflow / fact.outflow, null)", "20", at_most=True),
    Check("categories", "uncategorised_income_pct", "if(fact.income > 0, 100D * fact.unknown_income / fact.income, null)", "5", at_most=True),
    Check("balances", "assets_less_liabilities", "worth.net", "worth.assets - worth.liabilities"),
    Check("balances", "daily_amounts", "daily.amount", "fact.amount"),
    Check("balances", "daily_rows", "daily.rows", "fact.rows", tolerance=0.0),
    Check("property", "in_net_worth", "worth.property", "property.value", tolerance=1.0),
    Check("property", "worth_something", "1", "property.lowest", at_most=True),
    Check("property", "low_within_high", "property.low", "property.high", at_most=True),
    Check("yoy", "expenses_yoy_pct", "if(last_year.expenses > 0, 100D * abs(budget.expenses / last_year.expenses - 1), null)", "100", at_most=True),
    Check("yoy", "income_yoy_pct", "if(last_year.income > 0, 100D * abs(budget.income / last_year.income - 1), null)", "150", at_most=True),
    Check("ratio_bounds", "savings_rate_at_most_100", "budget.savings_rate", "100", at_most=True),
    Check("ratio_bounds", "expense_ratio_non_negative", "0", "budget.expense_ratio", at_most=True),
]


def figures(reports: Mapping[str, DataFrame]) -> DataFrame:
    """One row per household and month with a column per report that holds its figures."""
    sides = []
    for name, (month, measures) in REPORTS.items():
        per_month = reports[name].groupBy("household_id", F.col(month).alias("month")).agg(
            *(F.expr(measure).alias(figure) for figure, measure in measures.items()))
        sides.append(per_month.select(*KEY, F.struct(*measures).alias(name)))
    wide = reduce(lambda left, right: left.join(right, KEY, "full"), sides)
    for name, (report, months) in EARLIER.items():
        wide = calendar_shift(wide, KEY[:1], "month", [report], months, [name])
    return wide


def reconcile_financials(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Every check for every household and month up to the latest one with a budget report.

    ``reports`` holds a DataFrame for each name in ``REPORTS``; ``fact`` comes
    from ``with_flows``.
    """
    reported = F.max(F.when(F.col("budget").isNotNull(), F.col("month"))).over(Window.partitionBy("household_id"))
    rows = figures(reports).withColumn("_reported", reported).filter("month <= _reported and (fact is not null or budget is not null)")
    results = []
    for check in CHECKS:
        left, right = (F.expr(side).cast("double") for side in (check.left, check.right))
        allowed = F.greatest(F.lit(check.tolerance), F.lit(check.share) * F.abs(right))
        delta = left - right
        results.append(F.struct(F.lit(check.domain).alias("domain"), F.lit(check.name).alias("check_name"), left.alias("left_value"),
                                right.alias("right_value"), delta.alias("delta"),
                                ((delta if check.at_most else F.abs(delta)) <= allowed + 1e-9).alias("pass")))
    return rows.select(*KEY, F.inline(F.array(*results)))
