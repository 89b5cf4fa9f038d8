"""Budget tracking and cash-flow reports: heatmaps, pace, drivers,
waterfalls, streaks and advice.

All reports first reduce the fact to one row per household and month (or
month and category), so windows and joins only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, closed_month_cutoff, month_of
from ledgerlens.functions.flows import (income_value, money, money_sum, outflow_value, pct, safe_ratio,
                                        spend_value)
from ledgerlens.plans.spending import latest_closed_month, shift_months

HH = ["household_id"]
MONEY = "decimal(18,2)"


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _change_pct(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNotNull() & (prev != 0),
                  100.0 * (cur.cast("double") - prev.cast("double")) / prev.cast("double"))


def category_budget_heatmap(fact: DataFrame, as_of, top: int = 10) -> DataFrame:
    """Month x category SPEND against the category's mean of its 3 previous
    rows, with status and intensity, keeping the ``top`` categories per
    closed household month."""
    m = fact.filter(spend_value().isNotNull()).groupBy(
        "household_id", "category", month_of("transaction_date").alias("month")).agg(
        money_sum(spend_value()).alias("amount"))
    w = Window.partitionBy("household_id", "category").orderBy("month").rowsBetween(-3, -1)
    m = m.withColumn("baseline", F.avg(F.col("amount").cast("double")).over(w))
    m = m.filter(F.col("month") < closed_month_cutoff(as_of))
    var = F.when(F.col("baseline") != 0, 100.0 * (F.col("amount").cast("double") - F.col("baseline")) / F.col("baseline"))
    m = m.withColumn("variance_pct", var)
    v = F.col("variance_pct")
    status = F.when(v > 10, "over").when(v < -10, "under").otherwise("on_track")
    intensity = (F.when(v >= 20, 3).when(v >= 10, 2).when(v <= -20, -2).when(v <= -10, -1).otherwise(0))
    rank = F.row_number().over(Window.partitionBy("household_id", "month").orderBy(
        F.col("amount").desc(), F.col("category").asc_nulls_last()))
    m = m.withColumns({"status": status, "intensity": intensity.cast("int"), "rank": rank.cast("int")})
    return m.filter(F.col("rank") <= top).select(
        "household_id", "month", "category", "amount", "baseline", "variance_pct", "status", "intensity", "rank")


def fixed_vs_discretionary(fact: DataFrame, allowed: DataFrame) -> DataFrame:
    """Monthly OUTFLOW split by the spend class of its category (unknown
    categories are Mixed; the Income class is left out), with share, 3-row
    mean, variance from the 3 previous rows, band and top category."""
    classes = allowed.select("category", "spend_class")
    rows = fact.filter(outflow_value().isNotNull()).join(classes, "category", "left").withColumns({
        "spend_class": F.coalesce(F.col("spend_class"), F.lit("Mixed")),
        "month": month_of("transaction_date"), "value": outflow_value()})
    rows = rows.filter(F.col("spend_class") != "Income")
    per_cat = rows.groupBy("household_id", "month", "spend_class", "category").agg(
        F.sum("value").alias("_cat"))
    m = per_cat.groupBy("household_id", "month", "spend_class").agg(
        money_sum(F.col("_cat")).alias("amount"),
        F.min_by("category", F.struct((-F.col("_cat")).alias("neg"), F.col("category"))).alias("top_category"))
    w = Window.partitionBy("household_id", "spend_class").orderBy("month")
    m = m.withColumns({
        "share_pct": pct(F.col("amount"), F.sum("amount").over(Window.partitionBy("household_id", "month"))),
        "avg3": F.avg(F.col("amount").cast("double")).over(w.rowsBetween(-2, 0)),
        "_prior": F.avg(F.col("amount").cast("double")).over(w.rowsBetween(-3, -1)),
    })
    a = F.col("amount").cast("double")
    band = (F.when(a > F.col("avg3") * 1.15, "high").when(a > F.col("avg3") * 1.05, "elevated")
            .when(a < F.col("avg3") * 0.95, "low").otherwise("normal"))
    return m.select("household_id", "month", "spend_class", "amount", "share_pct", "avg3",
                    _change_pct(F.col("amount"), F.col("_prior")).alias("variance_pct"), band.alias("band"),
                    "top_category")


def _households(fact: DataFrame) -> DataFrame:
    return fact.select("household_id").distinct()


def monthly_pace(fact: DataFrame, as_of) -> DataFrame:
    """Month-to-date daily burn of non-internal money out against the mean
    daily spend of the 6 full months before as_of's month, with a linear
    month-end projection and a warning level."""
    d = as_of_lit(as_of)
    start = F.trunc(d, "month")
    base_start = F.add_months(start, -6)
    rows = fact.filter((F.col("transaction_amount") < 0) & ~_flag("is_internal_transfer")
                       & (F.col("transaction_date") >= base_start) & (F.col("transaction_date") <= d))
    v = F.abs("transaction_amount")
    agg = rows.groupBy("household_id").agg(
        money_sum(F.when(F.col("transaction_date") >= start, v)).alias("mtd_spend"),
        F.sum(F.when(F.col("transaction_date") < start, v)).alias("_base"))
    j = _households(fact).join(agg, HH, "left")
    burn = F.coalesce(F.col("mtd_spend"), F.lit(0)).cast("double") / F.dayofmonth(d)
    base = F.coalesce(F.col("_base"), F.lit(0)).cast("double") / F.datediff(start, base_start)
    j = j.select("household_id", d.alias("as_of"),
                 F.coalesce(F.col("mtd_spend"), F.lit(0).cast(MONEY)).alias("mtd_spend"),
                 burn.alias("daily_burn"), base.alias("baseline_daily"),
                 (burn * F.dayofmonth(F.last_day(d))).alias("projected_month_spend"))
    status = (F.when(F.col("daily_burn") > 1.25 * F.col("baseline_daily"), "critical")
              .when(F.col("daily_burn") > 1.10 * F.col("baseline_daily"), "warning").otherwise("ok"))
    return j.withColumn("status", status)


def weekly_pace(fact: DataFrame, summary: DataFrame, as_of) -> DataFrame:
    """Week-to-date and month-to-date OUTFLOW against a budget from the
    latest closed summary row's 3-month mean expenses."""
    d = as_of_lit(as_of)
    start = F.trunc(d, "month")
    before = summary.filter(F.col("budget_month") < start).groupBy("household_id").agg(
        F.max_by("avg3_expenses", "budget_month").alias("monthly_budget"))
    rows = fact.filter(outflow_value().isNotNull() & (F.col("transaction_date") >= F.least(start, F.trunc(d, "week")))
                       & (F.col("transaction_date") <= d))
    agg = rows.groupBy("household_id").agg(
        money_sum(F.when(F.col("transaction_date") >= F.trunc(d, "week"), outflow_value())).alias("wtd_outflow"),
        money_sum(F.when(F.col("transaction_date") >= start, outflow_value())).alias("mtd_outflow"))
    j = _households(fact).join(before, HH, "left").join(agg, HH, "left")
    zero = F.lit(0).cast(MONEY)
    j = j.select("household_id", "monthly_budget", (F.col("monthly_budget") / 4.33).alias("weekly_budget"),
                 (F.col("monthly_budget") / F.dayofmonth(F.last_day(d))).alias("daily_budget"),
                 F.coalesce("wtd_outflow", zero).alias("wtd_outflow"),
                 F.coalesce("mtd_outflow", zero).alias("mtd_outflow"))
    ratio = F.try_divide(F.col("mtd_outflow").cast("double"), F.col("daily_budget") * F.dayofmonth(d))
    j = j.withColumn("pace_ratio", ratio)
    status = F.when(F.col("pace_ratio") > 1.1, "over").when(F.col("pace_ratio") < 0.9, "under").otherwise("on_track")
    return j.select("household_id", "monthly_budget", "weekly_budget", "daily_budget", "wtd_outflow",
                    "mtd_outflow", "pace_ratio", status.alias("status"),
                    (F.col("monthly_budget") - F.col("mtd_outflow").cast("double")).alias("allowance_left"))


def cash_flow_drivers(fact: DataFrame) -> DataFrame:
    """Month x subcategory OUTFLOW against the previous row, the 3-row mean
    and the same month a year earlier, flagging spikes, doublings and large
    uncategorised spend."""
    grain = ["household_id", "category", "subcategory"]
    m = fact.filter(outflow_value().isNotNull()).groupBy(*grain, month_of("transaction_date").alias("month")).agg(
        money_sum(outflow_value()).alias("amount"))
    w = Window.partitionBy(*grain).orderBy("month")
    m = m.withColumns({"prev_amount": F.lag("amount").over(w),
                       "avg3": F.avg(F.col("amount").cast("double")).over(w.rowsBetween(-2, 0))})
    m = shift_months(m, grain, "month", "amount", 12, "yoy_amount")
    a = F.col("amount")
    flag = (F.when(a.cast("double") > 1.5 * F.col("avg3"), "spike")
            .when(a > 2 * F.col("prev_amount"), "doubled")
            .when((F.col("category") == "Uncategorized") & (a > 1000), "uncategorised"))
    return m.select("household_id", "month", "category", "subcategory", "amount", "prev_amount", "avg3",
                    "yoy_amount", flag.alias("flag"))


def monthly_flows(fact: DataFrame) -> DataFrame:
    """Per household and month with rows: INCOME, OUTFLOW, internal transfers."""
    return fact.groupBy("household_id", month_of("transaction_date").alias("month")).agg(
        money_sum(income_value()).alias("income"),
        money_sum(outflow_value()).alias("expenses"),
        money_sum(F.when(_flag("is_internal_transfer"), F.abs("transaction_amount"))).alias("transfers"))


WATERFALL_STEPS = [("income", 1), ("expenses", 2), ("transfers", 3), ("net", 4)]


def cash_flow_waterfall(fact: DataFrame, as_of) -> DataFrame:
    """Four rows per closed month: change in income, negated change in
    expenses, change in transfers and change in net, against the household's
    previous month with rows (zeros when there is none)."""
    m = monthly_flows(fact).filter(F.col("month") < closed_month_cutoff(as_of))
    m = m.withColumn("net", money(F.col("income") - F.col("expenses")))
    w = Window.partitionBy("household_id").orderBy("month")
    zero = F.lit(0).cast(MONEY)

    def delta(c: str) -> Column:
        return money(F.col(c) - F.coalesce(F.lag(c).over(w), zero))

    m = m.select("household_id", "month", delta("income").alias("d_income"),
                 money(-delta("expenses")).alias("d_expenses"), delta("transfers").alias("d_transfers"),
                 delta("net").alias("d_net"))
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(o).alias("step_order"),
                               F.col(f"d_{s}").alias("amount")) for s, o in WATERFALL_STEPS])
    return m.select("household_id", "month", F.inline(steps))


def recommendation_outcomes(outcomes: DataFrame) -> DataFrame:
    """Recorded advice outcomes with an achieved flag, gap and days taken."""
    status = F.lower(F.trim("status"))
    return outcomes.select(
        "outcome_id", "household_id", status.alias("status_clean"), (status == "achieved").alias("achieved"),
        (F.col("actual_value") - F.col("target_value")).cast(MONEY).alias("gap"),
        F.datediff("outcome_date", "recommendation_date").cast("int").alias("days_to_outcome"))


ESSENTIAL_CATEGORIES = ["Food & Drink", "Family & Kids", "Health & Beauty", "Household & Services"]


def family_essentials(fact: DataFrame, settings: DataFrame, as_of) -> DataFrame:
    """Latest closed month's essential spend per category, with the previous
    calendar month, a 3-calendar-month mean (absent months 0), variance and
    cost per child."""
    closed = latest_closed_month(fact, as_of)
    rows = fact.filter((F.col("transaction_amount") < 0) & ~_flag("is_internal_transfer")
                       & F.col("category").isin(*ESSENTIAL_CATEGORIES)).join(closed, HH)
    lag = (F.lit(12) * (F.year("closed_month") - F.year("transaction_date"))
           + F.month("closed_month") - F.month("transaction_date"))
    rows = rows.withColumn("_lag", lag).filter((F.col("_lag") >= 0) & (F.col("_lag") <= 2))
    v = F.abs("transaction_amount")
    agg = rows.groupBy("household_id", "category").agg(
        F.sum(F.when(F.col("_lag") == 0, v)).alias("_m0"), F.sum(F.when(F.col("_lag") == 1, v)).alias("_m1"),
        F.sum(F.when(F.col("_lag") == 2, v)).alias("_m2"))
    grid = closed.select("household_id", "closed_month",
                         F.explode(F.array(*[F.lit(c) for c in ESSENTIAL_CATEGORIES])).alias("category"))
    kids = settings.select("household_id", "children")
    j = grid.join(agg, ["household_id", "category"], "left").join(kids, HH, "left")
    zero = F.lit(0)
    m0, m1, m2 = (F.coalesce(F.col(c), zero) for c in ("_m0", "_m1", "_m2"))
    avg3 = (m0 + m1 + m2).cast("double") / 3.0
    return j.select(
        "household_id", F.col("closed_month").alias("month"), "category", m0.cast(MONEY).alias("amount"),
        m1.cast(MONEY).alias("prev_amount"), avg3.alias("avg3"),
        F.when(avg3 != 0, 100.0 * (m0.cast("double") - avg3) / avg3).alias("variance_pct"),
        F.when(F.col("children") > 0, m0.cast("double") / F.col("children")).alias("per_child"))


def cash_flow_analysis(fact: DataFrame) -> DataFrame:
    """Monthly inflow, outflow and transfers; the net flow split into financing
    (financial services), property, investing (investment categories) and
    operating flow; month-on-month change, 3-row mean, year to date and the
    mean of the same calendar month; trend, next-month forecast, a clamped
    0-100 score and its percentile within the household's months.

    A month improves or declines if it differs from the mean by more than a
    tenth of the mean's size, whatever its sign."""
    amt = F.col("transaction_amount")
    fin = _flag("is_financial_service")
    prop = _flag("is_property_transaction")
    inv = F.lower(F.coalesce("category", F.lit(""))).contains("invest")
    flow = F.coalesce(income_value(), F.lit(0)) - F.coalesce(outflow_value(), F.lit(0))
    base = fact.withColumn("month", month_of("transaction_date"))
    m = base.groupBy("household_id", "month").agg(
        money_sum(income_value()).alias("inflow"),
        money_sum(outflow_value()).alias("outflow"),
        money_sum(F.when(_flag("is_internal_transfer"), F.abs(amt))).alias("transfers"),
        money_sum(F.when(~fin & ~prop & ~inv, flow)).alias("operating_flow"),
        money_sum(F.when(fin, flow)).alias("financing_flow"),
        money_sum(F.when(inv & ~fin & ~prop, flow)).alias("investing_flow"),
        money_sum(F.when(prop & ~fin, flow)).alias("property_flow"))
    m = m.withColumn("net_flow", money(F.col("inflow") - F.col("outflow")))
    w = Window.partitionBy("household_id").orderBy("month")
    ytd = Window.partitionBy("household_id", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    seasonal = Window.partitionBy("household_id", F.month("month"))
    m = m.withColumns({
        "mom_net_change": money(F.col("net_flow") - F.lag("net_flow").over(w)),
        "avg3_net": F.avg(F.col("net_flow").cast("double")).over(w.rowsBetween(-2, 0)),
        "ytd_net": money(F.sum("net_flow").over(ytd)),
        "seasonal_mean_net": F.avg(F.col("net_flow").cast("double")).over(seasonal),
    })
    net = F.col("net_flow").cast("double")
    mean, size = F.col("avg3_net"), F.abs("avg3_net")
    trend = (F.when(net - mean > 0.1 * size, "improving").when(mean - net > 0.1 * size, "declining").otherwise("stable"))
    forecast = mean + 0.05 * size * F.when(F.col("_trend") == "improving", 1).when(F.col("_trend") == "declining", -1).otherwise(0)
    margin = safe_ratio(F.col("net_flow"), F.col("inflow"))
    out_in = safe_ratio(F.col("outflow"), F.col("inflow"))
    score = (F.lit(50) + F.when(net > 0, 30).otherwise(-20)
             + F.when(F.coalesce(margin > 0.1, F.lit(False)), 20).otherwise(0)
             + F.when(F.coalesce(out_in < 0.8, F.lit(False)), 10).otherwise(-10))
    m = m.withColumn("_trend", trend).withColumns({
        "trend": F.col("_trend"), "forecast_next_net": forecast,
        "score": F.greatest(F.lit(0), F.least(F.lit(100), score)).cast("int")})
    m = m.withColumn("score_percentile", F.percent_rank().over(
        Window.partitionBy("household_id").orderBy("score")))
    return m.drop("_trend")


def mom_cash_flow_summary(analysis: DataFrame, as_of, threshold: float = 1000.0) -> DataFrame:
    """Latest closed month against the one before: deltas of inflow,
    outflow and net, percent changes (as percentages), the trend of each
    month, and a narrative for large net moves, spend up 10% or income down
    5%."""
    closed = analysis.filter(F.col("month") < closed_month_cutoff(as_of))
    w = Window.partitionBy("household_id").orderBy("month")
    c = closed.withColumns({
        "prev_month": F.lag("month").over(w), "prev_inflow": F.lag("inflow").over(w),
        "prev_outflow": F.lag("outflow").over(w), "prev_net": F.lag("net_flow").over(w),
        "prev_trend": F.lag("trend").over(w),
        "_back": F.row_number().over(Window.partitionBy("household_id").orderBy(F.col("month").desc()))})
    c = c.filter(F.col("_back") == 1)
    d_net = F.col("net_flow") - F.col("prev_net")
    spend_pct = _change_pct(F.col("outflow"), F.col("prev_outflow"))
    income_pct = _change_pct(F.col("inflow"), F.col("prev_inflow"))
    narrative = (F.when(F.col("prev_month").isNull(), "first month on record")
                 .when(d_net >= threshold, "net cash flow improved markedly")
                 .when(d_net <= -threshold, "net cash flow fell markedly")
                 .when(spend_pct > 10, "spending rose by more than 10%")
                 .when(income_pct < -5, "income fell by more than 5%")
                 .otherwise("steady month"))
    return c.select("household_id", "month", "prev_month", "inflow", "outflow", "net_flow",
                    money(F.col("inflow") - F.col("prev_inflow")).alias("inflow_change"),
                    money(F.col("outflow") - F.col("prev_outflow")).alias("outflow_change"),
                    money(d_net).alias("net_change"), income_pct.alias("inflow_change_pct"),
                    spend_pct.alias("outflow_change_pct"), F.col("prev_trend").alias("previous_status"),
                    F.col("trend").alias("current_status"),
                    (F.col("trend") != F.col("prev_trend")).alias("status_changed"), narrative.alias("narrative"))


def overspend_streaks(fact: DataFrame, as_of, top: int = 5) -> DataFrame:
    """Expense categories whose monthly SPEND exceeded their historical
    monthly mean in a run of 2 or more of their latest 3 rows.

    Runs are found per (household, category) with gaps and islands: a
    running count of non-overspend rows labels each run. Priority 1 (most
    urgent) to 4 by run length and excess at 500/250/100; top ``top`` per
    household.
    """
    rows = fact.filter(spend_value().isNotNull() & (F.col("category_type") == "Expense")
                       & (F.col("transaction_date") < closed_month_cutoff(as_of)))
    m = rows.groupBy("household_id", "category", month_of("transaction_date").alias("month")).agg(
        F.sum(spend_value()).alias("amount"))
    grain = ["household_id", "category"]
    m = m.withColumn("hist_mean", F.avg(F.col("amount").cast("double")).over(Window.partitionBy(*grain)))
    w = Window.partitionBy(*grain).orderBy("month")
    m = m.withColumns({
        "_over": F.col("amount").cast("double") > F.col("hist_mean"),
        "_back": F.row_number().over(Window.partitionBy(*grain).orderBy(F.col("month").desc()))})
    m = m.withColumn("_island", F.sum(F.when(F.col("_over"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    last3 = m.filter((F.col("_back") <= 3) & F.col("_over"))
    runs = last3.groupBy(*grain, "_island").agg(
        F.count(F.lit(1)).alias("run_length"), F.max("month").alias("last_month"),
        F.min("month").alias("first_month"),
        F.sum(F.col("amount").cast("double") - F.col("hist_mean")).alias("excess"),
        F.first("hist_mean").alias("hist_mean")).filter(F.col("run_length") >= 2)
    best = runs.withColumn("_r", F.row_number().over(Window.partitionBy(*grain).orderBy(
        F.col("last_month").desc()))).filter(F.col("_r") == 1)
    x = F.col("excess")
    prio = (F.when((F.col("run_length") >= 3) & (x >= 500), 1)
            .when((F.col("run_length") >= 3) | (x >= 250), 2)
            .when(x >= 100, 3).otherwise(4))
    best = best.withColumn("priority", prio.cast("int"))
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("priority"), F.col("excess").desc(), F.col("category")))
    out = best.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
    return out.select("household_id", "rank", "category", "first_month", "last_month",
                      F.col("run_length").cast("int").alias("run_length"), "hist_mean", "excess", "priority")


def recommendation_drivers(fact: DataFrame, analysis: DataFrame, as_of, min_outflow: float = 100.0) -> DataFrame:
    """For each household's latest closed month: an advice line from its
    cash-flow trend, the top outflow category (above ``min_outflow``) and
    the top income source (largest memo of income rows)."""
    closed = latest_closed_month(fact, as_of)
    rows = fact.join(closed, HH).filter(month_of("transaction_date") == F.col("closed_month"))
    cats = rows.filter(outflow_value().isNotNull()).groupBy("household_id", "category").agg(
        F.sum(outflow_value()).alias("_v")).filter(F.col("_v") > min_outflow)
    top_cat = cats.groupBy("household_id").agg(
        F.min_by(F.struct("category", "_v"), F.struct((-F.col("_v")).alias("n"), F.col("category"))).alias("c"))
    src = rows.filter(income_value().isNotNull()).groupBy(
        "household_id", F.upper(F.trim("memo")).alias("source")).agg(F.sum(income_value()).alias("_v"))
    top_src = src.groupBy("household_id").agg(
        F.min_by(F.struct("source", "_v"), F.struct((-F.col("_v")).alias("n"), F.col("source"))).alias("s"))
    a = analysis.join(closed, HH).filter(F.col("month") == F.col("closed_month"))
    j = a.join(top_cat, HH, "left").join(top_src, HH, "left")
    advice = (F.when(F.col("net_flow") < 0, F.concat(F.lit("Spending exceeded income; review "),
                                                       F.coalesce(F.col("c.category"), F.lit("largest costs"))))
              .when(F.col("trend") == "declining", F.concat(F.lit("Net cash flow is declining; watch "),
                                                            F.coalesce(F.col("c.category"), F.lit("spending"))))
              .otherwise(F.lit("Cash flow healthy; keep saving the surplus")))
    return j.select("household_id", "month", "net_flow", "trend", advice.alias("recommendation"),
                    F.col("c.category").alias("top_outflow_category"),
                    F.col("c._v").cast(MONEY).alias("top_outflow_amount"),
                    F.col("s.source").alias("top_income_source"),
                    F.col("s._v").cast(MONEY).alias("top_income_amount"))
