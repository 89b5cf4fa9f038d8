"""Budget and cash-flow reports over the transaction fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, closed_month_cutoff, month_of, year_month
from ledgerlens.functions.flows import (income_value, is_income_row, is_outflow_row, money, money_sum,
                                        outflow_value, pct_or_zero_unless_positive, safe_ratio)
from ledgerlens.operators.windows import mean_last_rows, mean_prior_rows, series

HH = ["household_id"]

# Category names of the four spending buckets of the budget summary.
BUCKETS = {
    "mortgage_expenses": "Mortgage",
    "household_expenses": "Household & Services",
    "food_expenses": "Food & Drink",
    "family_expenses": "Family & Kids",
}


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Per household and month with fact rows: INCOME, OUTFLOW, counts, buckets."""
    inc = income_value()
    out = outflow_value()
    aggs = [
        money_sum(inc).alias("total_income"),
        money_sum(out).alias("total_expenses"),
        F.count_if(inc > 0).cast("bigint").alias("income_count"),
        F.count_if(out > 0).cast("bigint").alias("expense_count"),
    ] + [money_sum(F.when(F.col("category") == cat, out)).alias(name) for name, cat in BUCKETS.items()]
    return fact.groupBy("household_id", month_of("transaction_date").alias("budget_month")).agg(*aggs)


def monthly_budget_summary(fact: DataFrame, complete: DataFrame) -> DataFrame:
    """Income, expenses, net, buckets, ratios and trailing figures per
    household and complete month.

    Windows run over all months first and the complete-month cut-off is
    applied after, so the trailing figures of the last kept month see the
    same history as the rest.
    """
    m = monthly_totals(fact)
    w = series(HH, "budget_month")
    ytd = Window.partitionBy("household_id", F.year("budget_month")).orderBy("budget_month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumns({
        "net_cash_flow": money(F.col("total_income") - F.col("total_expenses")),
        "prev_total_expenses": F.lag("total_expenses").over(w),
        "avg3_expenses": mean_last_rows("total_expenses", HH, "budget_month"),
        "ytd_income": money(F.sum("total_income").over(ytd)),
        "ytd_expenses": money(F.sum("total_expenses").over(ytd)),
    })
    m = m.withColumns({
        "savings_rate_pct": pct_or_zero_unless_positive(F.col("net_cash_flow"), F.col("total_income")),
        "expense_ratio_pct": pct_or_zero_unless_positive(F.col("total_expenses"), F.col("total_income")),
        "budget_year_month": year_month("budget_month"),
    })
    kept = m.join(complete.select("household_id", "complete_month"), HH, "inner") \
        .filter(F.col("budget_month") <= F.col("complete_month"))
    return kept.select(
        "household_id", "budget_month", "budget_year_month", "total_income", "total_expenses",
        "net_cash_flow", "income_count", "expense_count", *BUCKETS.keys(), "savings_rate_pct",
        "expense_ratio_pct", "prev_total_expenses", "avg3_expenses", "ytd_income", "ytd_expenses")


def income_vs_expense(fact: DataFrame, complete: DataFrame) -> DataFrame:
    """INCOME and OUTFLOW per household and complete month, computed on their
    own so they can be reconciled against the budget summary."""
    m = fact.groupBy("household_id", month_of("transaction_date").alias("month")).agg(
        money_sum(income_value()).alias("income"), money_sum(outflow_value()).alias("expense"))
    m = m.join(complete.select("household_id", "complete_month"), HH, "inner") \
        .filter(F.col("month") <= F.col("complete_month"))
    return m.select("household_id", "month", "income", "expense",
                    money(F.col("income") - F.col("expense")).alias("net"))


VARIANCE_METRICS = {
    "income": "total_income",
    "expenses": "total_expenses",
    "mortgage": "mortgage_expenses",
    "household": "household_expenses",
    "food": "food_expenses",
    "family": "family_expenses",
}


def budget_variance(summary: DataFrame, as_of) -> DataFrame:
    """Each closed month's income, expenses and buckets against the mean of
    the 3 previous rows; status at +/-10%."""
    targets = summary.withColumns({
        f"_t_{metric}": mean_prior_rows(col, HH, "budget_month") for metric, col in VARIANCE_METRICS.items()})
    cols = [F.struct(F.lit(metric).alias("metric"), F.col(col).alias("actual"),
                     F.col(f"_t_{metric}").alias("target"))
            for metric, col in VARIANCE_METRICS.items()]
    long = targets.select("household_id", "budget_month", F.explode(F.array(*cols)).alias("v")) \
        .select("household_id", "budget_month", "v.*")
    long = long.filter(F.col("budget_month") < closed_month_cutoff(as_of))
    delta = F.col("actual").cast("double") - F.col("target")
    var = F.when(F.col("target") > 0, F.lit(100.0) * delta / F.col("target")).otherwise(F.lit(0.0))
    long = long.withColumns({"delta": delta, "variance_pct": var})
    status = F.when(F.col("variance_pct") > 10, "over").when(F.col("variance_pct") < -10, "under") \
        .otherwise("on_track")
    return long.select("household_id", "budget_month", "metric", "actual", "target", "delta",
                       "variance_pct", status.alias("status"))


def budget_adjustment(summary: DataFrame, variance: DataFrame) -> DataFrame:
    """Priority and potential saving for each household's latest closed month."""
    target = variance.filter(F.col("metric") == "expenses").select(
        "household_id", "budget_month", F.col("target").alias("target_expenses"))
    latest = target.groupBy("household_id").agg(F.max("budget_month").alias("budget_month"))
    j = latest.join(target, ["household_id", "budget_month"]).join(
        summary.select("household_id", "budget_month", "total_expenses", "net_cash_flow", "savings_rate_pct"),
        ["household_id", "budget_month"])
    prio = F.when(F.col("net_cash_flow") < 0, "Critical").when(F.col("savings_rate_pct") < 5, "High") \
        .otherwise("Medium")
    exp = F.col("total_expenses").cast("double")
    t = F.col("target_expenses")
    saving = (F.when(t.isNull(), F.lit(0.0))
              .when(exp > 1.10 * t, 0.5 * (exp - t))
              .when(exp > 1.05 * t, 0.75 * (exp - t))
              .otherwise(F.lit(0.0)))
    return j.select("household_id", "budget_month", "total_expenses", "target_expenses", "net_cash_flow",
                    "savings_rate_pct", prio.alias("priority"), saving.alias("potential_saving"))
