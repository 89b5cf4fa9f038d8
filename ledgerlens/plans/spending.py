"""Spending breakdowns: trends, comparisons, pivots, top items and facets."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, closed_month_cutoff, month_of
from ledgerlens.functions.flows import money, money_sum, outflow_value, pct, safe_ratio, spend_value
from ledgerlens.functions.text import blank_to_null
from ledgerlens.operators.windows import calendar_shift, mean_last_rows, month_index, top_k

HH = ["household_id"]


def shift_months(df: DataFrame, keys: list[str], month: str, value: str, months: int, out: str) -> DataFrame:
    """Attach ``value`` of the same keys ``months`` calendar months earlier
    (null when that month is absent)."""
    return calendar_shift(df, keys, month, [value], months, [out])


def latest_closed_month(fact: DataFrame, as_of) -> DataFrame:
    """Per household, the latest month before as_of's month with fact rows."""
    return fact.filter(F.col("transaction_date") < closed_month_cutoff(as_of)) \
        .groupBy("household_id").agg(F.max(month_of("transaction_date")).alias("closed_month"))


def category_spending_trends(fact: DataFrame) -> DataFrame:
    """SPEND per household, month, category, subcategory and store with
    month-on-month, 3-row mean, year-on-year, share, rank, volatility, trend."""
    grain = ["household_id", "category", "subcategory", "store"]
    m = fact.filter(spend_value().isNotNull()).groupBy(
        "household_id", month_of("transaction_date").alias("month"), "category", "subcategory", "store") \
        .agg(money_sum(spend_value()).alias("amount"))
    w = Window.partitionBy(*grain).orderBy("month")
    whole = Window.partitionBy(*grain)
    hm = Window.partitionBy("household_id", "month")
    prev = F.lag("amount").over(w)
    m = m.withColumns({
        "mom_pct": pct(F.col("amount") - prev, prev),
        "avg3": mean_last_rows("amount", grain, "month"),
        "share_pct": pct(F.col("amount"), F.sum("amount").over(hm)),
        "rank": F.rank().over(Window.partitionBy("household_id", "month").orderBy(F.col("amount").desc())),
        "volatility": safe_ratio(F.stddev_samp("amount").over(whole), F.avg("amount").over(whole)),
    })
    m = shift_months(m, grain, "month", "amount", 12, "yoy_amount")
    band = F.when(F.col("volatility").isNull(), F.lit(None).cast("string")) \
        .when(F.col("volatility") < 0.25, "low").when(F.col("volatility") < 0.5, "medium").otherwise("high")
    mom = F.col("mom_pct")
    trend = (F.when(mom > 20, "surging").when(mom > 5, "rising").when(mom < -20, "falling")
             .when(mom < -5, "easing").otherwise("stable"))
    return m.select("household_id", "month", "category", "subcategory", "store", "amount", "mom_pct", "avg3",
                    "yoy_amount", "share_pct", F.col("rank").cast("int").alias("rank"), "volatility",
                    band.alias("volatility_band"), trend.alias("trend"))


def month_outflow_analysis(fact: DataFrame, as_of) -> DataFrame:
    """The latest closed month's OUTFLOW by subcategory against the previous
    six months: total, largest item and memo, share, history, risk flag."""
    rows = fact.filter(outflow_value().isNotNull()).withColumns({
        "month": month_of("transaction_date"), "value": outflow_value()})
    rows = rows.join(latest_closed_month(fact, as_of), HH)
    cur = rows.filter(F.col("month") == F.col("closed_month"))
    top = cur.groupBy("household_id", "closed_month", "category", "subcategory").agg(
        money_sum(F.col("value")).alias("total"),
        F.max("value").alias("largest_amount"),
        F.min_by("memo", F.struct((-F.col("value")).alias("v"), F.col("primary_key"))).alias("largest_memo"))
    hist = rows.filter((F.col("month") >= F.add_months("closed_month", -6)) & (F.col("month") < F.col("closed_month"))) \
        .groupBy("household_id", "category", "subcategory", "month").agg(F.sum("value").alias("mt")) \
        .groupBy("household_id", "category", "subcategory").agg(
            F.avg(F.col("mt").cast("double")).alias("_avg"), F.count(F.lit(1)).alias("_n"))
    j = top.join(hist, ["household_id", "category", "subcategory"], "left")
    hist_avg = F.when(F.col("_n") >= 2, F.col("_avg"))
    j = j.withColumn("hist_avg", hist_avg)
    var = pct(F.col("total") - F.col("hist_avg"), F.col("hist_avg"))
    month_total = F.sum("total").over(Window.partitionBy("household_id"))
    return j.select("household_id", F.col("closed_month").alias("month"), "category", "subcategory", "total",
                    money(F.col("largest_amount")).alias("largest_amount"), "largest_memo",
                    pct(F.col("total"), month_total).alias("share_pct"), "hist_avg",
                    var.alias("variance_pct"), F.coalesce(var > 25, F.lit(False)).alias("at_risk"))


def allowed_list(allowed: DataFrame, limit: int = 1000) -> list[tuple[str, int]]:
    """The allowed categories and display orders, a fixed lookup read once."""
    rows = allowed.select("category", "display_order").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("allowed_categories is a fixed lookup and must stay small")
    return sorted(((r["category"], r["display_order"]) for r in rows), key=lambda r: (r[1], r[0]))


def column_name(category: str) -> str:
    """Category as a column name: lower case, runs of non-letters become '_'."""
    return re.sub(r"[^a-z]+", "_", category.lower()).strip("_")


def category_period_comparison(fact: DataFrame, allowed: DataFrame, as_of) -> DataFrame:
    """Per allowed category: last closed month against the one before, and
    the last three months' mean against the three before (absent months 0)."""
    cats = allowed_list(allowed)
    closed = latest_closed_month(fact, as_of)
    rows = fact.filter(spend_value().isNotNull()).join(closed, HH) \
        .withColumns({"month": month_of("transaction_date"), "value": spend_value()})
    lag = F.lit(12) * (F.year("closed_month") - F.year("month")) + F.month("closed_month") - F.month("month")
    rows = rows.withColumn("lag", lag).filter((F.col("lag") >= 0) & (F.col("lag") <= 5))
    agg = rows.groupBy("household_id", "category").agg(
        money_sum(F.when(F.col("lag") == 0, F.col("value"))).alias("last_month"),
        money_sum(F.when(F.col("lag") == 1, F.col("value"))).alias("prev_month"),
        (F.coalesce(F.sum(F.when(F.col("lag") <= 2, F.col("value"))), F.lit(0)).cast("double") / 3).alias("last3_avg"),
        (F.coalesce(F.sum(F.when(F.col("lag") >= 3, F.col("value"))), F.lit(0)).cast("double") / 3).alias("prev3_avg"))
    grid = closed.select("household_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.lit(o).alias("display_order")) for c, o in cats])).alias("c")) \
        .select("household_id", "c.*")
    j = grid.join(agg, ["household_id", "category"], "left")
    zero = F.lit(0).cast("decimal(18,2)")
    j = j.select("household_id", "category", "display_order",
                 F.coalesce("last_month", zero).alias("last_month"),
                 F.coalesce("prev_month", zero).alias("prev_month"),
                 F.coalesce("last3_avg", F.lit(0.0)).alias("last3_avg"),
                 F.coalesce("prev3_avg", F.lit(0.0)).alias("prev3_avg"))
    hw = Window.partitionBy("household_id")
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("last_month").desc(), F.col("display_order")))
    return j.select("household_id", "category", "last_month", "prev_month", "last3_avg", "prev3_avg",
                    pct(F.col("last_month") - F.col("prev_month"), F.col("prev_month")).alias("change_pct"),
                    pct(F.col("last_month"), F.sum("last_month").over(hw)).alias("share_pct"),
                    rank.cast("int").alias("rank"))


def expenses_over_time(fact: DataFrame) -> DataFrame:
    """Monthly SPEND per account and category against a year earlier, with
    rolling 12-row sums of both."""
    grain = ["household_id", "bank_name", "account_name", "category"]
    m = fact.filter(spend_value().isNotNull()).groupBy(*grain, month_of("transaction_date").alias("month")) \
        .agg(money_sum(spend_value()).alias("amount"))
    m = shift_months(m, grain, "month", "amount", 12, "last_year_amount")
    m = m.withColumn("last_year_amount", F.coalesce("last_year_amount", F.lit(0).cast("decimal(18,2)")))
    w = Window.partitionBy(*grain).orderBy("month").rowsBetween(-11, 0)
    return m.select(*grain, "month", "amount", "last_year_amount",
                    money(F.sum("amount").over(w)).alias("rolling_12"),
                    money(F.sum("last_year_amount").over(w)).alias("rolling_12_last_year"))


def trailing_year(as_of) -> Column:
    """Rows dated after as_of minus 12 months and up to as_of."""
    d = as_of_lit(as_of)
    return (F.col("transaction_date") > F.add_months(d, -12)) & (F.col("transaction_date") <= d)


def top_expenses(fact: DataFrame, as_of, k: int = 20) -> DataFrame:
    """The ``k`` largest single SPEND items per household in the last year."""
    rows = fact.filter(spend_value().isNotNull() & trailing_year(as_of)).withColumn("amount", spend_value())
    ranked = top_k(rows, HH, [F.col("amount").desc(), F.col("transaction_date").desc(),
                              F.col("primary_key").asc()], k)
    return ranked.select("household_id", F.col("rank").cast("int").alias("rank"), "primary_key",
                         "transaction_date", money(F.col("amount")).alias("amount"), "memo", "category",
                         "subcategory", "account_name")


def top_subcategories(fact: DataFrame, as_of) -> DataFrame:
    """Trailing-year SPEND per household and subcategory, ranked."""
    rows = fact.filter(spend_value().isNotNull() & trailing_year(as_of))
    agg = rows.groupBy("household_id", "category", "subcategory").agg(
        money_sum(spend_value()).alias("total"), F.count(F.lit(1)).cast("bigint").alias("transaction_count"))
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("total").desc(), F.col("subcategory"), F.col("category")))
    return agg.withColumn("rank", rank.cast("int"))


def category_pivot(fact: DataFrame, allowed: DataFrame, as_of) -> DataFrame:
    """Monthly SPEND with one zero-filled column per allowed category over the
    24 months ending with as_of's month.

    Written as conditional sums in one aggregation rather than a pivot, so
    the column list is fixed and no extra pass is needed to find values.
    """
    cats = allowed_list(allowed)
    end = F.trunc(as_of_lit(as_of), "month")
    rows = fact.withColumn("month", month_of("transaction_date")).filter(
        (F.col("month") > F.add_months(end, -24)) & (F.col("month") <= end))
    v = spend_value()
    aggs = [money_sum(F.when(F.col("category") == c, v)).alias(column_name(c)) for c, _ in cats]
    return rows.groupBy("household_id", "month").agg(*aggs, money_sum(v).alias("total"))


def expense_heatmap(fact: DataFrame) -> DataFrame:
    """Year x month SPEND with columns m01..m12 (null when no spend)."""
    rows = fact.filter(spend_value().isNotNull()).withColumns({
        "year": F.year("transaction_date").cast("int"), "mo": F.month("transaction_date"), "v": spend_value()})
    aggs = [money(F.sum(F.when(F.col("mo") == i, F.col("v")))).alias(f"m{i:02d}") for i in range(1, 13)]
    return rows.groupBy("household_id", "year").agg(*aggs, money_sum(F.col("v")).alias("year_total"))


def account_activity_pivot(fact: DataFrame) -> DataFrame:
    """Transaction count per household and month, one column per account.

    Accounts differ by household, so the wide form is one map column
    (account -> count) plus the total; ``map_entries`` or a pivot on a known
    account list gives fixed columns for one household's panel.
    """
    per = fact.groupBy("household_id", month_of("transaction_date").alias("month"),
                       F.concat_ws("/", "bank_name", "account_name").alias("account")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return per.groupBy("household_id", "month").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("account", "n")))).alias("counts_by_account"),
        F.sum("n").cast("bigint").alias("total_count"))


def transaction_detail(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every fact row with its account type, liability flag and category."""
    acc = accounts.select("household_id", "bank_name", "account_name", "account_type", "is_liability")
    return fact.join(acc, ["household_id", "bank_name", "account_name"], "left").select(
        "household_id", "bank_name", "account_name", "primary_key", "transaction_date", "transaction_amount",
        "memo", "account_type", "is_liability", "category", "subcategory", "store", "category_type")


def filter_facets(fact: DataFrame) -> DataFrame:
    """Account, merchant and category facet values over non-internal debits."""
    rows = fact.filter((F.col("transaction_amount") < 0) & ~F.coalesce(F.col("is_internal_transfer"), F.lit(False)))
    merchant = F.coalesce(blank_to_null("transaction_description"), blank_to_null("memo"))
    facets = F.array(F.struct(F.lit("account").alias("facet"), F.col("account_name").alias("value")),
                     F.struct(F.lit("merchant").alias("facet"), merchant.alias("value")),
                     F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")))
    long = rows.select("household_id", F.abs("transaction_amount").alias("a"), F.explode(facets).alias("f")) \
        .select("household_id", "a", "f.facet", "f.value")
    agg = long.groupBy("household_id", "facet", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"), money_sum(F.col("a")).alias("total"))
    rank = F.row_number().over(Window.partitionBy("household_id", "facet").orderBy(
        F.col("transaction_count").desc(), F.col("value").asc_nulls_last()))
    return agg.withColumn("rank", rank.cast("int"))


def outflow_rows(fact: DataFrame, as_of, months: int) -> DataFrame:
    """OUTFLOW rows of the ``months`` calendar months ending with as_of's
    month, with ``month`` and ``value``."""
    d = as_of_lit(as_of)
    end = F.trunc(d, "month")
    return fact.filter(outflow_value().isNotNull() & (F.col("transaction_date") <= d)
                       & (F.col("transaction_date") >= F.add_months(end, -(months - 1)))).withColumns({
        "month": month_of("transaction_date"), "value": outflow_value()})


# A household's outflow is shown in this many groups, the last of which holds the rest.
OUTFLOW_GROUPS = 15
# Upper limits of the size bands of single payments.
SIZE_BANDS = [100, 1000, 5000]


def outflows_breakdown(fact: DataFrame, as_of, months: int = 24) -> DataFrame:
    """OUTFLOW per household, month and group over ``months`` months.

    A household's groups are its 14 largest categories of the period and
    ``Other``. Each row has the total, the number of payments and their median,
    the amounts in the size bands up to 100, up to 1,000, up to 5,000 and above,
    the group's share of the month, and the recurring part: payments of the
    same subcategory and amount as one on another day of the 60 days before.
    """
    rows = outflow_rows(fact, as_of, months).withColumns({
        "category": F.coalesce("category", F.lit("Uncategorized")), "_day": F.unix_date("transaction_date")})
    largest = top_k(rows.groupBy("household_id", "category").agg(F.sum("value").alias("_sum")),
                    HH, [F.col("_sum").desc(), F.col("category")], OUTFLOW_GROUPS - 1).select("household_id", "category", "rank")
    rows = rows.join(largest, ["household_id", "category"], "left").withColumn(
        "outflow_group", F.when(F.col("rank").isNotNull(), F.col("category")).otherwise("Other"))
    # One row per day first: a payment repeated many times a day stays one row of the window.
    daily = rows.groupBy("household_id", "month", "outflow_group", "subcategory", "value", "_day").agg(F.count("*").alias("_n"))
    before = F.lag("_day").over(Window.partitionBy("household_id", "subcategory", "value").orderBy("_day", "outflow_group"))
    value, n = F.col("value"), F.col("_n")
    daily = daily.withColumns({"_amount": value * n, "_recurs": F.coalesce(F.col("_day") - before <= 60, F.lit(False))})
    low, middle, high = SIZE_BANDS
    groups = daily.groupBy("household_id", "month", "outflow_group").agg(
        money_sum(F.col("_amount")).alias("total"), F.sum("_n").alias("payments"),
        F.percentile(value.cast("double"), 0.5, n).alias("median_payment"),
        money_sum(F.when(value <= low, F.col("_amount"))).alias("up_to_100"),
        money_sum(F.when((value > low) & (value <= middle), F.col("_amount"))).alias("up_to_1000"),
        money_sum(F.when((value > middle) & (value <= high), F.col("_amount"))).alias("up_to_5000"),
        money_sum(F.when(value > high, F.col("_amount"))).alias("above_5000"),
        money_sum(F.when(F.col("_recurs"), F.col("_amount"))).alias("recurring"))
    month = Window.partitionBy("household_id", "month")
    return groups.withColumn("share_pct", pct(F.col("total"), F.sum("total").over(month)))


def top_outflow_drivers(fact: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Per household month over ``months`` months, in long form: the 10
    largest items, the 10 largest repeated subcategories (2+ rows), the 8
    largest categories and the 5 largest spikes (items above their
    category's mean + 2 sample sd over the period), each with its share of
    the month's outflow, its impact over the typical amount and an action."""
    rows = outflow_rows(fact, as_of, months)
    hm = ["household_id", "month"]
    month_total = rows.groupBy(*hm).agg(F.sum("value").alias("_month_total"))
    stats = rows.groupBy("household_id", "category").agg(
        F.avg(F.col("value").cast("double")).alias("_cat_mean"), F.stddev_samp(F.col("value").cast("double")).alias("_cat_sd"))
    r = rows.join(stats, ["household_id", "category"])
    label = F.coalesce(F.col("memo"), F.col("transaction_description"))
    items = r.select(*hm, F.lit("item").alias("driver_type"), label.alias("label"), "category",
                     F.col("value").alias("amount"), (F.col("value") - F.col("_cat_mean")).alias("impact"),
                     F.col("primary_key").alias("_tie"))
    spikes = r.filter(F.col("value") > F.col("_cat_mean") + 2 * F.coalesce(F.col("_cat_sd"), F.lit(0.0))).select(
        *hm, F.lit("spike").alias("driver_type"), label.alias("label"), "category", F.col("value").alias("amount"),
        (F.col("value") - F.col("_cat_mean")).alias("impact"), F.col("primary_key").alias("_tie"))
    subs = r.groupBy(*hm, "category", "subcategory").agg(
        F.sum("value").alias("amount"), F.count(F.lit(1)).alias("_n"), F.avg("_cat_mean").alias("_m")) \
        .filter(F.col("_n") >= 2).select(*hm, F.lit("repeated_subcategory").alias("driver_type"),
                                         F.col("subcategory").alias("label"), "category", "amount",
                                         (F.col("amount") - F.col("_n") * F.col("_m")).alias("impact"),
                                         F.col("subcategory").alias("_tie"))
    cats = r.groupBy(*hm, "category").agg(F.sum("value").alias("amount")).select(
        *hm, F.lit("category").alias("driver_type"), F.col("category").alias("label"), "category", "amount",
        F.lit(None).cast("double").alias("impact"), F.col("category").alias("_tie"))
    limits = {"item": 10, "repeated_subcategory": 10, "category": 8, "spike": 5}
    allrows = items.unionByName(spikes).unionByName(subs).unionByName(cats)
    rank = F.row_number().over(Window.partitionBy(*hm, "driver_type").orderBy(
        F.col("amount").desc(), F.col("_tie").asc_nulls_last()))
    lim = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])
    ranked = allrows.withColumn("rank", rank).filter(F.col("rank") <= lim[F.col("driver_type")])
    ranked = ranked.join(month_total, hm)
    action = (F.when(F.col("driver_type") == "spike", "Check this unusual charge")
              .when(F.col("driver_type") == "repeated_subcategory", "Review the repeat spending")
              .when(F.col("driver_type") == "category", "Set a category budget")
              .otherwise("Confirm the large item"))
    return ranked.select(*hm, "driver_type", F.col("rank").cast("int"), "label", "category",
                         money(F.col("amount")).alias("amount"),
                         pct(F.col("amount"), F.col("_month_total")).alias("share_pct"), "impact",
                         action.alias("action"))


def outflow_alerts(breakdown: DataFrame, as_of, months: int = 6) -> DataFrame:
    """The last ``months`` months of the outflow groups against their own past.

    The budget of a group is its mean month over the three months before. The
    alert level is the first that applies: ``new`` without spending in those
    months, ``high`` from twice the budget, ``raised`` from 1.25 times the budget
    or the same month a year earlier, else ``none``. ``breakdown`` has to reach
    a year further back.
    """
    keys = ["household_id", "outflow_group"]
    rows = calendar_shift(breakdown, keys, "month", ["total"], 1, ["previous_month"])
    rows = calendar_shift(rows, keys, "month", ["total"], 12, ["previous_year"])
    recent = Window.partitionBy(*keys).orderBy(month_index("month")).rangeBetween(-3, -1)
    total, budget = F.col("total").cast("double"), F.col("budget")
    rows = rows.withColumn("budget", F.sum("total").over(recent).cast("double") / 3)
    level = (F.when(budget.isNull() | (budget == 0), "new").when(total >= 2 * budget, "high")
             .when((total >= 1.25 * budget) | (total >= 1.25 * F.col("previous_year").cast("double")), "raised").otherwise("none"))
    status = F.when(total > budget, "over").when(total <= budget, "within").otherwise("no budget")

    def change(earlier: str) -> Column:
        return pct(F.col("total") - F.col(earlier), F.col(earlier))

    first = F.add_months(F.trunc(as_of_lit(as_of), "month"), 1 - months)
    return rows.where(F.col("month") >= first).select(
        *keys, "month", "total", "share_pct", "budget", change("previous_month").alias("month_change_pct"),
        change("previous_year").alias("year_change_pct"), level.alias("alert_level"), status.alias("budget_status"))
