"""Balances, wealth, property and debt reports.

Month-end views are taken from the dense daily balance table, which is
already grouped by account; per-account windows therefore partition by the
account and per-household sums aggregate at most one row per account and
month.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import income_value, money, money_sum, outflow_value, safe_ratio
from ledgerlens.operators.balances import ACCOUNT
from ledgerlens.operators.windows import calendar_shift

HH = ["household_id"]
MONEY = "decimal(18,2)"


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


# ---------------------------------------------------------------- property

def _grown(price: Column, rate: Column, months: Column) -> Column:
    """``price * (1 + rate)^(months / 12)``; a rate <= 0 keeps the price flat."""
    p = price.cast("double")
    return F.when(rate > 0, p * F.pow(F.lit(1.0) + rate, months / F.lit(12.0))).otherwise(p)


def property_valuations(assets: DataFrame, overrides: DataFrame, as_of) -> DataFrame:
    """Each asset's monthly value from its purchase month to the month before
    as_of's month, at the low, mid and high growth rates; the latest override
    on or before a month's last day replaces the mid value."""
    end = F.add_months(F.trunc(as_of_lit(as_of), "month"), -1)
    a = assets.withColumn("_start", F.trunc("purchase_date", "month")).filter(F.col("_start") <= end)
    months = a.select("asset_id", "household_id", "purchase_date", "purchase_price", "appreciation_rate_low",
                      "appreciation_rate_high",
                      F.explode(F.sequence("_start", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    pd = F.col("purchase_date")
    whole = ((F.year("month") - F.year(pd)) * 12 + F.month("month") - F.month(pd)
             - F.when(F.dayofmonth(pd) > 1, 1).otherwise(0))
    months = months.withColumn("_m", F.greatest(F.lit(0), whole).cast("double"))
    ov = overrides.select(F.col("asset_id").alias("_oid"), "valuation_date", "market_value")
    hits = months.select("asset_id", "month").join(
        ov, (F.col("asset_id") == F.col("_oid")) & (F.col("valuation_date") <= F.last_day("month")), "inner")
    latest = hits.groupBy("asset_id", "month").agg(
        F.max_by("market_value", F.struct("valuation_date", "market_value")).alias("_override"))
    j = months.join(latest, ["asset_id", "month"], "left")
    low, high = F.col("appreciation_rate_low"), F.col("appreciation_rate_high")
    mid = (low + high) / 2.0
    price = F.col("purchase_price")
    return j.select(
        "asset_id", "household_id", "month",
        _grown(price, low, F.col("_m")).alias("value_low"),
        F.coalesce(F.col("_override").cast("double"), _grown(price, mid, F.col("_m"))).alias("value_mid"),
        _grown(price, high, F.col("_m")).alias("value_high"),
        F.when(F.col("_override").isNotNull(), "override").otherwise("model").alias("source"))


# ---------------------------------------------------------------- month-end balances

def month_end_balances(daily: DataFrame) -> DataFrame:
    """Per account and month: the closing balance of the month's last
    available day, with the month's minimum, maximum and day count."""
    return daily.groupBy(*ACCOUNT, month_of("balance_date").alias("month")).agg(
        F.max_by("closing_balance", "balance_date").alias("balance"),
        F.max("balance_date").alias("last_day"),
        F.min("closing_balance").alias("min_balance"),
        F.max("closing_balance").alias("max_balance"),
        F.stddev_pop(F.col("closing_balance").cast("double")).alias("balance_sd"))


def month_ends(as_of, n: int = 24) -> list[dt.date]:
    """The ``n`` calendar month ends up to the last one on or before as_of."""
    d = _date(as_of)
    last = d if d.day == calendar.monthrange(d.year, d.month)[1] else d.replace(day=1) - dt.timedelta(days=1)
    out = []
    y, m = last.year, last.month
    for _ in range(n):
        out.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return out


def balance_trends(daily: DataFrame, accounts: DataFrame, as_of, n: int = 24) -> DataFrame:
    """Month-end balances over ``n`` months, per account and as assets,
    liabilities and net worth totals (rows with a null bank)."""
    ends = month_ends(as_of, n)
    rows = daily.filter(F.col("balance_date").isin(*ends)).join(
        accounts.select(*ACCOUNT, "is_liability"), ACCOUNT, "left")
    per = rows.select("household_id", F.col("balance_date").alias("month_end"), "bank_name", "account_name",
                      F.col("closing_balance").alias("balance"))
    liab = _flag("is_liability")
    tot = rows.groupBy("household_id", F.col("balance_date").alias("month_end")).agg(
        money_sum(F.when(~liab, F.col("closing_balance"))).alias("a"),
        money_sum(F.when(liab, F.abs("closing_balance"))).alias("l"))
    totals = tot.select("household_id", "month_end", F.explode(F.array(
        F.struct(F.lit("__assets__").alias("account_name"), F.col("a").alias("balance")),
        F.struct(F.lit("__liabilities__").alias("account_name"), F.col("l").alias("balance")),
        F.struct(F.lit("__net_worth__").alias("account_name"), money(F.col("a") - F.col("l")).alias("balance")),
    )).alias("t")).select("household_id", "month_end", F.lit(None).cast("string").alias("bank_name"),
                          "t.account_name", "t.balance")
    return per.unionByName(totals)


def balance_mom_differences(daily: DataFrame) -> DataFrame:
    """Month-end balance per account and calendar month, minus the previous
    month's (0 in the account's first month). The daily table is dense, so
    every month between the account's first and as_of's month is present."""
    me = month_end_balances(daily)
    w = Window.partitionBy(*ACCOUNT).orderBy("month")
    return me.select(*ACCOUNT, "month", F.col("balance").cast(MONEY).alias("balance"),
                     money(F.coalesce(F.col("balance") - F.lag("balance").over(w), F.lit(0))).alias("diff"))


def balance_pivot(daily: DataFrame) -> DataFrame:
    """Month-end balance per household month with one entry per account
    (a map keyed by ``bank/account``, since accounts differ by household);
    months where every balance is zero are dropped."""
    me = month_end_balances(daily)
    per = me.groupBy("household_id", "month").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.concat_ws("/", "bank_name", "account_name"), F.col("balance").cast(MONEY))))).alias("balances"),
        F.count_if(F.col("balance") != 0).alias("_nonzero"),
        money_sum(F.col("balance")).alias("total"))
    return per.filter(F.col("_nonzero") > 0).drop("_nonzero")


def net_position(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly sum of the last home-loan and offset balances per household."""
    acc = accounts.filter(F.col("account_type").isin("Mortgage", "Offset")).select(*ACCOUNT, "account_type")
    me = month_end_balances(daily.join(acc.select(*ACCOUNT), ACCOUNT, "left_semi")).join(acc, ACCOUNT)
    return me.groupBy("household_id", "month").agg(
        money_sum(F.when(F.col("account_type") == "Mortgage", F.col("balance"))).alias("loan_balance"),
        money_sum(F.when(F.col("account_type") == "Offset", F.col("balance"))).alias("offset_balance"),
        money_sum(F.col("balance")).alias("net_position"))


def emergency_fund(daily: DataFrame, accounts: DataFrame, summary: DataFrame, as_of) -> DataFrame:
    """Months of essential and total expenses that liquid balances cover at
    the end of each household's latest closed month.

    The divisor is that one month's expenses, not a longer mean, so one
    unusual month moves the coverage.
    """
    cutoff = F.trunc(as_of_lit(as_of), "month")
    closed = summary.filter(F.col("budget_month") < cutoff)
    latest = closed.groupBy("household_id").agg(F.max("budget_month").alias("budget_month"))
    m = closed.join(latest, ["household_id", "budget_month"])
    liquid_acc = accounts.filter(_flag("is_liquid") & _flag("is_asset")).select(*ACCOUNT)
    bal = daily.join(liquid_acc, ACCOUNT, "left_semi").join(
        latest.select("household_id", F.last_day("budget_month").alias("balance_date")),
        ["household_id", "balance_date"]).groupBy("household_id").agg(
        money_sum(F.col("closing_balance")).alias("liquid"))
    j = m.join(bal, HH, "left")
    liquid = F.coalesce(F.col("liquid"), F.lit(0).cast(MONEY))
    essential = money(F.col("mortgage_expenses") + F.col("household_expenses") + F.col("food_expenses")
                      + F.col("family_expenses"))
    j = j.select("household_id", F.col("budget_month").alias("month"), liquid.alias("liquid"),
                 essential.alias("essential_expenses"), "total_expenses")
    mt = safe_ratio(F.col("liquid"), F.col("total_expenses"))
    j = j.withColumns({
        "months_essential": safe_ratio(F.col("liquid"), F.col("essential_expenses")),
        "months_total": mt,
        "gap_to_6": F.greatest(F.lit(0.0), 6.0 * F.col("total_expenses").cast("double") - F.col("liquid").cast("double")),
    })
    tier = (F.when(F.col("months_total") < 1, "critical").when(F.col("months_total") < 3, "low")
            .when(F.col("months_total") < 6, "building").otherwise("funded"))
    return j.withColumn("tier", tier)


# ---------------------------------------------------------------- mortgage

def mortgage_monthly(unanchored: DataFrame, as_of) -> DataFrame:
    """Unanchored month-end home-loan and offset balances per household.

    Each account's closing running balance is carried through months without
    rows, from its first month to the household's last month.
    """
    rows = unanchored.filter(F.col("account_type").isin("Mortgage", "Offset")) \
        .withColumn("month", month_of("transaction_date"))
    order = F.struct("transaction_date", F.col("extract_date").isNotNull(), "extract_date", "line_number",
                     "primary_key")
    closing = rows.groupBy(*ACCOUNT, "account_type", "month").agg(
        F.max_by("running_balance", order).alias("closing"))
    span = rows.groupBy("household_id").agg(F.max("month").alias("_last"),
                                             F.max("transaction_date").alias("_last_row"))
    first = closing.groupBy(*ACCOUNT, "account_type").agg(F.min("month").alias("_first")).join(span, HH)
    grid = first.select(*ACCOUNT, "account_type", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.partitionBy(*ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.join(closing.drop("account_type"), [*ACCOUNT, "month"], "left") \
        .withColumn("closing", F.last("closing", ignorenulls=True).over(w))
    m = carried.groupBy("household_id", "month").agg(
        F.abs(F.coalesce(F.sum(F.when(F.col("account_type") == "Mortgage", F.col("closing"))), F.lit(0)))
        .cast(MONEY).alias("loan_balance"),
        money_sum(F.when(F.col("account_type") == "Offset", F.col("closing"))).alias("offset_balance"))
    m = m.join(span.select("household_id", "_last_row"), HH)
    return m.select("household_id", "month", "loan_balance", "offset_balance",
                    money(F.col("loan_balance") - F.col("offset_balance")).alias("net_exposure"),
                    F.datediff(as_of_lit(as_of), F.col("_last_row")).cast("int").alias("days_since_last_row"))


def mortgage_payoff(monthly: DataFrame, as_of) -> DataFrame:
    """Years to pay off the loan at the recent pace: the mean positive
    monthly reduction over the last 12 rows (1 if none), linear."""
    w = Window.partitionBy("household_id").orderBy("month")
    r = monthly.withColumns({
        "_reduction": F.lag("loan_balance").over(w) - F.col("loan_balance"),
        "_back": F.row_number().over(Window.partitionBy("household_id").orderBy(F.col("month").desc()))})
    agg = r.groupBy("household_id").agg(
        F.avg(F.when((F.col("_back") <= 12) & (F.col("_reduction") > 0), F.col("_reduction").cast("double")))
        .alias("_avg"),
        F.max_by("loan_balance", "month").alias("current_balance"))
    avg = F.coalesce(F.col("_avg"), F.lit(1.0))
    months = F.ceil(F.col("current_balance").cast("double") / avg).cast("bigint")
    return agg.select("household_id", "current_balance", avg.alias("avg_reduction"),
                      months.alias("months_to_payoff"), (months / 12.0).alias("years_to_payoff"),
                      (F.year(as_of_lit(as_of)) + F.ceil(months / 12.0)).cast("int").alias("payoff_year"))


PAYOFF_EXTRAS = (0, 100, 250, 500, 1000)


def payoff_sensitivity(payoff: DataFrame, extras=PAYOFF_EXTRAS) -> DataFrame:
    """Years to pay off with each extra monthly payment."""
    e = payoff.select("household_id", "current_balance", "avg_reduction",
                      F.explode(F.array(*[F.lit(int(x)) for x in extras])).alias("extra_per_month"))
    months = F.ceil(F.col("current_balance").cast("double")
                    / (F.col("avg_reduction") + F.col("extra_per_month"))).cast("bigint")
    base = F.ceil(F.col("current_balance").cast("double") / F.col("avg_reduction")).cast("bigint")
    return e.select("household_id", F.col("extra_per_month").cast("int"), months.alias("months_to_payoff"),
                    (months / 12.0).alias("years_to_payoff"), ((base - months) / 12.0).alias("years_saved"))


def interest_rows(fact: DataFrame) -> Column:
    return (F.col("transaction_amount") < 0) & (
        F.coalesce(F.upper("memo").contains("INTEREST"), F.lit(False))
        | F.coalesce(F.col("subcategory") == "Interest", F.lit(False)))


def interest_payments(fact: DataFrame, as_of, top: int = 50) -> DataFrame:
    """Monthly interest from January of last year to as_of, by the ``top``
    most frequent memos per household (the rest as ``OTHER``)."""
    d = as_of_lit(as_of)
    start = F.make_date(F.year(d) - 1, F.lit(1), F.lit(1))
    rows = fact.filter(interest_rows(fact) & (F.col("transaction_date") >= start)
                       & (F.col("transaction_date") <= d)).withColumns({
        "memo_key": F.upper(F.trim("memo")), "value": F.abs("transaction_amount"),
        "month": month_of("transaction_date")})
    counts = rows.groupBy("household_id", "memo_key").agg(F.count(F.lit(1)).alias("_n"))
    keep = counts.withColumn("_rk", F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("_n").desc(), F.col("memo_key").asc_nulls_last()))).filter(F.col("_rk") <= top) \
        .select("household_id", "memo_key", F.lit(True).alias("_keep"))
    j = rows.alias("r").join(keep.alias("k"), (F.col("r.household_id") == F.col("k.household_id"))
                             & F.col("r.memo_key").eqNullSafe(F.col("k.memo_key")), "left").select("r.*", "k._keep")
    key = F.when(F.col("_keep"), F.col("memo_key")).otherwise(F.lit("OTHER"))
    return j.groupBy("household_id", "month", key.alias("memo_key")).agg(
        money_sum(F.col("value")).alias("interest"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def principal_vs_interest(fact: DataFrame) -> DataFrame:
    """Monthly mortgage paid, interest and implied principal."""
    rows = fact.filter(F.col("category") == "Mortgage").withColumn("month", month_of("transaction_date"))
    is_int = F.coalesce(F.col("subcategory") == "Interest", F.lit(False))
    agg = rows.groupBy("household_id", "month").agg(
        money_sum(F.when((F.col("transaction_amount") < 0) & ~is_int, F.abs("transaction_amount"))).alias("paid"),
        money_sum(F.when(is_int, F.abs("transaction_amount"))).alias("interest"))
    return agg.withColumn("principal", money(F.col("paid") - F.col("interest")))


# ---------------------------------------------------------------- net worth and debt

def net_worth(daily: DataFrame, accounts: DataFrame, valuations: DataFrame, complete: DataFrame) -> DataFrame:
    """Per household and complete month: assets (account balances of
    non-liability accounts plus property at its mid value) minus liabilities.

    Balances are each account's closing balance at the month's end, carried
    through idle days by the dense daily table, so idle accounts do not drop
    out. Adds liquid, property and mortgage totals, calendar MoM, YoY and
    year-to-date change, debt and liquidity ratios, drift from a 60/35/5
    property/liquid/other allocation and a clamped 0-100 score.
    """
    me = month_end_balances(daily).join(
        accounts.select(*ACCOUNT, "account_type", "is_liability", "is_liquid"), ACCOUNT, "left")
    liab = _flag("is_liability")
    m = me.groupBy("household_id", "month").agg(
        money_sum(F.when(~liab, F.col("balance"))).alias("account_assets"),
        money_sum(F.when(liab, F.abs("balance"))).alias("liabilities"),
        money_sum(F.when(_flag("is_liquid") & ~liab, F.col("balance"))).alias("liquid_assets"),
        money_sum(F.when(F.col("account_type") == "Mortgage", F.abs("balance"))).alias("mortgage_balance"))
    prop = valuations.groupBy("household_id", "month").agg(F.sum("value_mid").alias("property_value"))
    by_month = Window.partitionBy("household_id").orderBy("month")
    # The last valuation holds until there is a later one.
    m = m.join(prop, ["household_id", "month"], "left").withColumn(
        "property_value", F.coalesce(F.last("property_value", ignorenulls=True).over(by_month), F.lit(0.0)))
    m = m.join(complete.select("household_id", "complete_month"), HH) \
        .filter(F.col("month") <= F.col("complete_month")).drop("complete_month")
    assets = F.col("account_assets").cast("double") + F.col("property_value")
    m = m.withColumns({"total_assets": assets})
    m = m.withColumn("net_worth", F.col("total_assets") - F.col("liabilities").cast("double"))
    m = calendar_shift(calendar_shift(m, HH, "month", ["net_worth"], 1, ["_prev"]), HH, "month", ["net_worth"], 12, ["_ly"])
    december = F.when(F.month("month") == 12, F.struct(F.year("month").alias("year"), "net_worth"))
    last = F.last(december, ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("_last", last).withColumn(
        "_dec", F.when(F.col("_last.year") == F.year("month") - 1, F.col("_last.net_worth"))).drop("_last")
    ta = F.col("total_assets")
    dta = F.when(ta > 0, F.col("liabilities").cast("double") / ta)
    liq = F.try_divide(F.col("liquid_assets").cast("double"), ta)
    prop_pct = F.try_divide(100.0 * F.col("property_value"), ta)
    liq_pct = 100.0 * liq
    other_pct = 100.0 - prop_pct - liq_pct
    score = (F.lit(50) + F.when(F.col("net_worth") > 0, 20).otherwise(-20)
             + F.when(F.coalesce(dta < 0.5, F.lit(False)), 15).otherwise(-10)
             + F.when(F.coalesce(F.col("net_worth") > F.col("_prev"), F.lit(False)), 10).otherwise(0)
             + F.when(F.coalesce(liq > 0.2, F.lit(False)), 5).otherwise(0))
    return m.select(
        "household_id", "month", "total_assets", F.col("liabilities").alias("total_liabilities"), "net_worth",
        "liquid_assets", "property_value", "mortgage_balance",
        (F.col("net_worth") - F.col("_prev")).alias("mom_change"),
        (F.col("net_worth") - F.col("_ly")).alias("yoy_change"),
        (F.col("net_worth") - F.col("_dec")).alias("ytd_change"),
        dta.alias("debt_to_assets"), liq.alias("liquidity_ratio"),
        prop_pct.alias("property_pct"), liq_pct.alias("liquid_pct"), other_pct.alias("other_pct"),
        (F.abs(prop_pct - 60) + F.abs(liq_pct - 35) + F.abs(other_pct - 5)).alias("allocation_drift"),
        F.greatest(F.lit(0), F.least(F.lit(100), score)).cast("int").alias("score"))


def debt_reduction(fact: DataFrame, daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per liability account and month: payments (money in), interest and
    fees (text match on money out), principal, cumulative totals, 3- and
    12-row means of principal, implied annual rate and months to payoff at
    the 3-month pace; the trend compares the size of the debt, so a shrinking
    balance reads as decreasing."""
    liab = accounts.filter(_flag("is_liability")).select(*ACCOUNT)
    rows = fact.join(liab, ACCOUNT, "left_semi").withColumn("month", month_of("transaction_date"))
    memo = F.upper(F.coalesce(F.col("memo"), F.lit("")))
    out = F.col("transaction_amount") < 0
    is_interest = out & (memo.contains("INTEREST") | F.coalesce(F.col("subcategory") == "Interest", F.lit(False)))
    is_fee = out & ~is_interest & memo.rlike(r"\bFEES?\b")
    flows = rows.groupBy(*ACCOUNT, "month").agg(
        money_sum(F.when(F.col("transaction_amount") > 0, F.col("transaction_amount"))).alias("payments"),
        money_sum(F.when(is_interest, F.abs("transaction_amount"))).alias("interest"),
        money_sum(F.when(is_fee, F.abs("transaction_amount"))).alias("fees"))
    me = month_end_balances(daily.join(liab, ACCOUNT, "left_semi")).select(*ACCOUNT, "month", "balance")
    j = me.join(flows, [*ACCOUNT, "month"], "left")
    zero = F.lit(0).cast(MONEY)
    j = j.select(*ACCOUNT, "month", "balance", *[F.coalesce(c, zero).alias(c) for c in ("payments", "interest", "fees")])
    j = j.withColumn("principal", money(F.col("payments") - F.col("interest") - F.col("fees")))
    w = Window.partitionBy(*ACCOUNT).orderBy("month")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    avg3 = F.avg(F.col("principal").cast("double")).over(w.rowsBetween(-2, 0))
    prev_bal = F.lag("balance").over(w)
    debt = F.abs("balance")
    j = j.withColumns({
        "cumulative_payments": money(F.sum("payments").over(cum)),
        "cumulative_interest": money(F.sum("interest").over(cum)),
        "cumulative_principal": money(F.sum("principal").over(cum)),
        "avg3_principal": avg3,
        "avg12_principal": F.avg(F.col("principal").cast("double")).over(w.rowsBetween(-11, 0)),
        "_prev_debt": F.abs(prev_bal),
    })
    rate = F.when(debt > 0, 100.0 * 12.0 * F.col("interest").cast("double") / debt.cast("double"))
    payoff = F.when(F.col("avg3_principal") > 0, F.ceil(debt.cast("double") / F.col("avg3_principal"))).cast("bigint")
    trend = (F.when(F.col("_prev_debt").isNull(), "new").when(debt < F.col("_prev_debt"), "decreasing")
             .when(debt > F.col("_prev_debt"), "increasing").otherwise("flat"))
    return j.select(*ACCOUNT, "month", "balance", "payments", "interest", "fees", "principal",
                    "cumulative_payments", "cumulative_interest", "cumulative_principal", "avg3_principal",
                    "avg12_principal", rate.alias("implied_annual_rate_pct"), payoff.alias("months_to_payoff"),
                    trend.alias("trend"))


def account_performance(fact: DataFrame, daily: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Per closed month and account: credits (money in), debits (money out),
    balance range and volatility, net change with month-on-month change,
    3-row mean, quarter and year-to-date net, utilisation of card accounts,
    a health score by account class, activity band and an attention flag."""
    cutoff = F.trunc(as_of_lit(as_of), "month")
    flows = fact.withColumn("month", month_of("transaction_date")).groupBy(*ACCOUNT, "month").agg(
        money_sum(F.when(F.col("transaction_amount") > 0, F.col("transaction_amount"))).alias("credits"),
        money_sum(F.when(F.col("transaction_amount") < 0, F.abs("transaction_amount"))).alias("debits"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"))
    me = month_end_balances(daily)
    j = me.join(flows, [*ACCOUNT, "month"], "left").join(
        accounts.select(*ACCOUNT, "account_type", "is_liability"), ACCOUNT, "left")
    zero = F.lit(0).cast(MONEY)
    j = j.withColumns({"credits": F.coalesce("credits", zero), "debits": F.coalesce("debits", zero),
                       "txn_count": F.coalesce("txn_count", F.lit(0).cast("bigint"))})
    j = j.withColumn("net_change", money(F.col("credits") - F.col("debits")))
    w = Window.partitionBy(*ACCOUNT).orderBy("month")
    q = Window.partitionBy(*ACCOUNT, F.year("month"), F.quarter("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    y = Window.partitionBy(*ACCOUNT, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.abs("balance")).over(Window.partitionBy(*ACCOUNT).orderBy("month")
                                        .rowsBetween(Window.unboundedPreceding, 0))
    prev_bal = F.lag("balance").over(w)
    j = j.withColumns({
        "mom_change": money(F.col("net_change") - F.lag("net_change").over(w)),
        "avg3_net": F.avg(F.col("net_change").cast("double")).over(w.rowsBetween(-2, 0)),
        "quarter_net": money(F.sum("net_change").over(q)),
        "ytd_net": money(F.sum("net_change").over(y)),
        "utilisation_pct": F.when(F.col("account_type") == "Credit Card",
                                  F.try_divide(100.0 * F.abs("balance").cast("double"), peak.cast("double"))),
        "_prev_bal": prev_bal,
    })
    debt_shrank = F.abs("balance") <= F.abs("_prev_bal")
    health = (F.when(F.col("account_type") == "Mortgage", F.when(debt_shrank, 90).otherwise(60))
              .when(_flag("is_liability"), F.when(debt_shrank, 80).otherwise(50))
              .otherwise(F.when(F.col("balance") < 0, 30).when(F.col("net_change") >= 0, 90).otherwise(70)))
    health = F.when(F.col("_prev_bal").isNull(), F.lit(75)).otherwise(health)
    band = (F.when(F.col("txn_count") >= 50, "very_high").when(F.col("txn_count") >= 20, "high")
            .when(F.col("txn_count") >= 5, "moderate").otherwise("low"))
    j = j.withColumn("health_score", health.cast("int"))
    return j.filter(F.col("month") < cutoff).select(
        *ACCOUNT, "month", "account_type", "credits", "debits", "txn_count", "net_change",
        F.col("min_balance").cast(MONEY).alias("min_balance"), F.col("max_balance").cast(MONEY).alias("max_balance"),
        F.col("balance").cast(MONEY).alias("closing_balance"), F.col("balance_sd").alias("volatility"),
        "mom_change", "avg3_net", "quarter_net", "ytd_net", "utilisation_pct", "health_score",
        band.alias("activity_band"),
        ((F.col("health_score") < 60) | (~_flag("is_liability") & (F.col("balance") < 0))).alias("needs_attention"))


SAVING_CLASSES = ["offset_deposit", "cash_saving", "income", "mortgage", "investment", "expense", "other"]


def savings_analysis(fact: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Per household and closed month: each row is classed by first match
    (offset deposit, cash saving, income, mortgage payment, investment,
    expense); total, traditional, liquid and investment savings rates,
    principal as 80% of mortgage payments, a 20-95 score by rate with +5
    when improving on the 3 previous months and +5 when steady, and the gaps
    to 15/20/25% goals."""
    cutoff = F.trunc(as_of_lit(as_of), "month")
    rows = fact.join(accounts.select(*ACCOUNT, "account_type"), ACCOUNT, "left").withColumn(
        "month", month_of("transaction_date"))
    amt = F.col("transaction_amount")
    internal = _flag("is_internal_transfer")
    cls = (F.when((amt > 0) & internal & (F.col("account_type") == "Offset"), "offset_deposit")
           .when((amt > 0) & internal & (F.col("account_type") == "Savings"), "cash_saving")
           .when(income_value().isNotNull(), "income")
           .when((amt < 0) & (F.col("category") == "Mortgage"), "mortgage")
           .when((amt < 0) & F.lower(F.coalesce("category", F.lit(""))).contains("invest"), "investment")
           .when(outflow_value().isNotNull(), "expense")
           .otherwise("other"))
    rows = rows.withColumn("saving_class", cls)
    a = F.abs(amt)
    m = rows.groupBy("household_id", "month").agg(
        money_sum(F.when(F.col("saving_class") == "income", amt)).alias("income"),
        money_sum(F.when(F.col("saving_class") == "expense", a)).alias("expenses"),
        money_sum(F.when(F.col("saving_class") == "offset_deposit", a)).alias("offset_deposits"),
        money_sum(F.when(F.col("saving_class") == "cash_saving", a)).alias("cash_savings"),
        money_sum(F.when(F.col("saving_class") == "mortgage", a)).alias("mortgage_payments"),
        money_sum(F.when(F.col("saving_class") == "investment", a)).alias("investments"))
    inc = F.col("income").cast("double")

    def rate(num: Column) -> Column:
        return F.when(inc > 0, 100.0 * num / inc).otherwise(F.lit(0.0))

    principal = 0.8 * F.col("mortgage_payments").cast("double")
    m = m.withColumns({
        "principal": principal,
        "traditional_rate_pct": rate(inc - F.col("expenses").cast("double") - F.col("mortgage_payments").cast("double")
                                     - F.col("investments").cast("double")),
        "liquid_rate_pct": rate(F.col("offset_deposits").cast("double") + F.col("cash_savings").cast("double")),
        "investment_rate_pct": rate(F.col("investments").cast("double")),
    })
    m = m.withColumn("total_rate_pct", F.col("traditional_rate_pct") + rate(principal)
                     + F.col("investment_rate_pct"))
    w = Window.partitionBy("household_id").orderBy("month")
    prior = F.avg("total_rate_pct").over(w.rowsBetween(-3, -1))
    steady = F.stddev_samp("total_rate_pct").over(w.rowsBetween(-5, 0))
    t = F.col("total_rate_pct")
    base = (F.when(t >= 25, 85).when(t >= 20, 75).when(t >= 15, 65).when(t >= 10, 50).when(t >= 5, 35)
            .otherwise(20))
    score = base + F.when(F.coalesce(t > prior, F.lit(False)), 5).otherwise(0) \
        + F.when(F.coalesce(steady < 5, F.lit(False)), 5).otherwise(0)
    m = m.withColumn("score", F.least(F.lit(95), score).cast("int"))

    def gap(goal: float) -> Column:
        return F.greatest(F.lit(0.0), (goal - t) / 100.0 * inc)

    return m.filter(F.col("month") < cutoff).select(
        "household_id", "month", "income", "expenses", "offset_deposits", "cash_savings", "mortgage_payments",
        "investments", "principal", "total_rate_pct", "traditional_rate_pct", "liquid_rate_pct",
        "investment_rate_pct", "score", gap(15.0).alias("gap_to_15"), gap(20.0).alias("gap_to_20"),
        gap(25.0).alias("gap_to_25"))
