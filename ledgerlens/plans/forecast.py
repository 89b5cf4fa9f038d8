"""Historical trends, scenario income and twelve-month projections.

Projections are small (households x scenarios x 12 months); they are built
with ``sequence``/``explode`` per scenario row, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import money_sum

HH = ["household_id"]
MONEY = "decimal(18,2)"
SCENARIO_KEY = ["household_id", "scenario"]


def historical_trends(fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Monthly gross money in and out (transfers included), income from the
    household's named income streams, and yearly means with growth."""
    streams = settings.select(
        "household_id", F.filter(F.transform("income_streams", lambda w: F.upper(F.trim(w))),
                                 lambda w: w != "").alias("_streams"))
    rows = fact.join(streams, HH, "left").withColumn("month", month_of("transaction_date"))
    amt = F.col("transaction_amount")
    memo = F.upper(F.coalesce(F.col("memo"), F.lit("")))
    named = F.coalesce(F.exists("_streams", lambda w: memo.contains(w)), F.lit(False))
    m = rows.groupBy("household_id", "month").agg(
        money_sum(F.when(amt > 0, amt)).alias("gross_in"),
        money_sum(F.when(amt < 0, F.abs(amt))).alias("gross_out"),
        money_sum(F.when((amt > 0) & named, amt)).alias("stream_income"))
    yearly = m.groupBy("household_id", F.year("month").alias("_year")).agg(
        F.avg(F.col("gross_in").cast("double")).alias("yearly_mean_in"))
    yearly = yearly.withColumn("_prev", F.lag("yearly_mean_in").over(
        Window.partitionBy("household_id").orderBy("_year")))
    yearly = yearly.withColumn("growth_pct", F.when(
        F.col("_prev") != 0, 100.0 * (F.col("yearly_mean_in") / F.col("_prev") - 1.0)))
    j = m.join(yearly, (m.household_id == yearly.household_id) & (F.year(m.month) == yearly._year)) \
        .drop(yearly.household_id)
    return j.select("household_id", "month", "gross_in", "gross_out", "stream_income", "yearly_mean_in",
                    "growth_pct")


def scenarios(table: DataFrame) -> DataFrame:
    """One row per household and scenario (recorded copies collapse)."""
    return table.dropDuplicates(SCENARIO_KEY)


def _months_ahead(df: DataFrame, as_of, n: int) -> DataFrame:
    start = F.trunc(as_of_lit(as_of), "month")
    return df.withColumn("month_index", F.explode(F.sequence(F.lit(1), F.lit(n)))) \
        .withColumn("month", F.add_months(start, F.col("month_index")))


def _growth(rate: Column, m: Column) -> Column:
    return F.pow(F.lit(1.0) + rate / 12.0, m.cast("double"))


def scenario_income(scenario_table: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Projected monthly income per scenario over the next ``months``."""
    s = _months_ahead(scenarios(scenario_table), as_of, months)
    base = (F.col("primary_base") * F.col("work_factor") + 0.3 * F.col("secondary_base") + F.col("other_base"))
    income = base * _growth(F.col("income_growth_rate"), F.col("month_index")) \
        + (F.col("annual_bonus") + F.col("annual_tax_refund")) / 12.0
    return s.select("household_id", "scenario", F.col("month_index").cast("int"), "month",
                    base.alias("base_income"), income.alias("income"))


def expense_baseline(summary: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Mean and sample sd of total expenses over each household's last
    ``months`` closed summary months."""
    closed = summary.filter(F.col("budget_month") < F.trunc(as_of_lit(as_of), "month"))
    back = F.row_number().over(Window.partitionBy("household_id").orderBy(F.col("budget_month").desc()))
    last = closed.withColumn("_back", back).filter(F.col("_back") <= months)
    return last.groupBy("household_id").agg(
        F.avg(F.col("total_expenses").cast("double")).alias("base_expense"),
        F.stddev_samp(F.col("total_expenses").cast("double")).alias("expense_sd"))


def financial_projections(scenario_table: DataFrame, summary: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Twelve-month projection per scenario: income, grown expenses with
    +/-10% and +/-1 sd bands, net, cumulative net and savings rate.

    Keeps the projected ``month`` so later reports can compare it with the
    same calendar month a year earlier.
    """
    inc = scenario_income(scenario_table, as_of, months)
    growth = scenarios(scenario_table).select(*SCENARIO_KEY, "expense_growth_rate")
    base = expense_baseline(summary, as_of)
    j = inc.join(growth, SCENARIO_KEY).join(base, HH)
    exp = F.col("base_expense") * _growth(F.col("expense_growth_rate"), F.col("month_index"))
    j = j.withColumn("expenses", exp)
    j = j.withColumn("net", F.col("income") - F.col("expenses"))
    w = Window.partitionBy(*SCENARIO_KEY).orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    sd = F.coalesce(F.col("expense_sd"), F.lit(0.0))
    return j.select(
        "household_id", "scenario", "month_index", "month", "income", "expenses",
        (F.col("expenses") * 0.9).alias("expenses_low"), (F.col("expenses") * 1.1).alias("expenses_high"),
        (F.col("expenses") - sd).alias("expenses_sd_low"), (F.col("expenses") + sd).alias("expenses_sd_high"),
        "net", F.sum("net").over(w).alias("cumulative_net"),
        F.when(F.col("income") != 0, 100.0 * F.col("net") / F.col("income")).otherwise(F.lit(0.0))
        .alias("savings_rate_pct"))


def projection_sensitivity(projections: DataFrame, summary: DataFrame) -> DataFrame:
    """Income and expense shocks of 10% per projected month, and the gap to
    the same calendar month last year."""
    ly = summary.select("household_id", F.add_months("budget_month", 12).alias("month"),
                        F.col("net_cash_flow").alias("last_year_net"))
    j = projections.join(ly, ["household_id", "month"], "left")
    return j.select("household_id", "scenario", "month_index",
                    (1.1 * F.col("income") - 0.9 * F.col("expenses")).alias("best_case"),
                    (0.9 * F.col("income") - 1.1 * F.col("expenses")).alias("worst_case"),
                    "last_year_net", (F.col("net") - F.col("last_year_net").cast("double")).alias("gap_to_last_year"))


def projection_comparison(projections: DataFrame, summary: DataFrame, base_scenario: str = "baseline") -> DataFrame:
    """Projection against last year's actuals per month, with quarterly
    totals of both and each scenario's difference from the base scenario
    (``base_scenario``, else the household's first scenario by name)."""
    ly = summary.select("household_id", F.add_months("budget_month", 12).alias("month"),
                        F.col("total_income").cast("double").alias("actual_income_last_year"),
                        F.col("total_expenses").cast("double").alias("actual_expenses_last_year"),
                        F.col("net_cash_flow").cast("double").alias("actual_net_last_year"))
    j = projections.join(ly, ["household_id", "month"], "left")
    q = Window.partitionBy("household_id", "scenario", F.year("month"), F.quarter("month"))
    is_base = F.col("scenario") == base_scenario
    pick = Window.partitionBy("household_id", "month_index")
    base_net = F.coalesce(F.max(F.when(is_base, F.col("net"))).over(pick),
                          F.min_by("net", "scenario").over(pick))
    return j.select(
        "household_id", "scenario", "month_index", "month", "income", "expenses", "net",
        "actual_income_last_year", "actual_expenses_last_year", "actual_net_last_year",
        (F.col("net") - F.col("actual_net_last_year")).alias("net_vs_last_year"),
        F.sum("net").over(q).alias("quarter_projected_net"),
        F.sum("actual_net_last_year").over(q).alias("quarter_actual_net_last_year"),
        (F.col("net") - base_net).alias("net_vs_base_scenario"))
