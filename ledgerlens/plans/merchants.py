"""Merchant, subscription, grocery and marketplace reports.

Every report aggregates the fact by household first, so a merchant that
carries a large share of all rows is reduced by map-side partial aggregation
before any shuffle; windows only ever run over the aggregated rows of one
household.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import money, money_sum, outflow_value, pct, safe_ratio, vendor_value
from ledgerlens.functions.text import merchant
from ledgerlens.operators.windows import calendar_shift

HH = ["household_id"]


def vendor_rows(fact: DataFrame, as_of=None) -> DataFrame:
    """VENDOR rows with ``merchant``, ``value`` (abs amount) and ``month``."""
    rows = fact.filter(vendor_value().isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("transaction_date") <= as_of_lit(as_of))
    return rows.withColumns({"merchant": merchant(), "value": vendor_value(),
                             "month": month_of("transaction_date")})


def vendor_spending(fact: DataFrame, as_of) -> DataFrame:
    """Per household, merchant and category: lifetime, 90- and 365-day spend,
    exact median, consistency, months active, rank, share and a
    subscription-like flag."""
    d = as_of_lit(as_of)
    rows = vendor_rows(fact, as_of)
    v = F.col("value")
    agg = rows.groupBy("household_id", "merchant", "category").agg(
        money_sum(v).alias("lifetime"),
        money_sum(F.when(F.col("transaction_date") >= F.date_sub(d, 90), v)).alias("spend_90d"),
        money_sum(F.when(F.col("transaction_date") >= F.date_sub(d, 365), v)).alias("spend_365d"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.percentile(v.cast("double"), 0.5).alias("median_amount"),
        F.stddev_samp(v.cast("double")).alias("_sd"),
        F.avg(v.cast("double")).alias("_mean"),
        F.count_distinct("month").cast("bigint").alias("months_active"),
        F.max("transaction_date").alias("last_date"),
    )
    consistency = F.when(F.col("_sd").isNull(), F.lit(1.0)).otherwise(
        1.0 - F.least(F.lit(1.0), F.coalesce(safe_ratio(F.col("_sd"), F.col("_mean")), F.lit(1.0))))
    hh = Window.partitionBy("household_id")
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("lifetime").desc(), F.col("merchant").asc_nulls_last(), F.col("category").asc_nulls_last()))
    agg = agg.withColumn("consistency", consistency)
    sub = ((F.col("txn_count") * 5 >= F.col("months_active") * 4) & (F.col("consistency") > 0.85)
           & (F.col("last_date") >= F.date_sub(d, 90)))
    return agg.select(
        "household_id", "merchant", "category", "lifetime", "spend_90d", "spend_365d", "txn_count",
        "median_amount", "consistency", "months_active", "last_date", rank.cast("int").alias("rank"),
        pct(F.col("lifetime"), F.sum("lifetime").over(hh)).alias("share_pct"), sub.alias("subscription_like"))


RECURRING_GRAIN = ["household_id", "merchant_key", "category", "subcategory", "account_name"]
CADENCE_MONTHS = {"Monthly": 1, "Quarterly": 3, "Semi-Annual": 6, "Annual": 12}


def merchant_letters_key() -> Column:
    """Upper-cased description (else memo) keeping only A-Z and spaces."""
    d = F.col("transaction_description")
    text = F.when(F.trim(d) != "", d).otherwise(F.col("memo"))
    return F.regexp_replace(F.upper(text), "[^A-Z ]", "")


def recurrence_type(rows: Column, months: Column) -> Column:
    """First-match recurrence class from charge count and distinct months,
    compared in integers so no rounding can move a boundary."""
    return (F.when((rows * 10 >= months * 9) & (months >= 3), "Monthly")
            .when((rows * 30 >= months * 8) & (months >= 6), "Quarterly")
            .when((rows * 60 >= months * 8) & (months >= 12), "Semi-Annual")
            .when((rows * 120 >= months * 8) & (months >= 24), "Annual")
            .when(months >= 6, "Irregular Recurring")
            .otherwise("One-time/Rare"))


def cadence_from_gap(gap: Column) -> Column:
    """Cadence label from the median number of days between charges."""
    return (F.when(gap.isNull(), F.lit(None).cast("string"))
            .when(gap <= 10, "weekly").when(gap <= 20, "fortnightly").when(gap <= 45, "monthly")
            .when(gap <= 120, "quarterly").when(gap <= 240, "semi-annual").otherwise("annual"))


def recurring_transactions(fact: DataFrame, as_of) -> DataFrame:
    """Recurring charges: OUTFLOW grouped by letters-only merchant, category,
    subcategory and account, with recurrence type, consistency, costs,
    activity and a possibly-cancelled flag. ``cadence`` comes from the
    median gap between charge days, which also reaches the cadences the
    count-based type cannot."""
    d = as_of_lit(as_of)
    rows = fact.filter(outflow_value().isNotNull() & (F.col("transaction_date") <= d)).withColumns({
        "merchant_key": merchant_letters_key(), "value": outflow_value(),
        "month": month_of("transaction_date")})
    rows = rows.filter(F.length("merchant_key") > 3)
    agg = rows.groupBy(*RECURRING_GRAIN).agg(
        F.count(F.lit(1)).cast("bigint").alias("charge_count"),
        F.count_distinct("month").cast("bigint").alias("months_appeared"),
        F.sum("value").alias("_total"),
        F.stddev_samp(F.col("value").cast("double")).alias("_sd"),
        F.avg(F.col("value").cast("double")).alias("_mean"),
        F.max("transaction_date").alias("last_date"),
    ).filter(F.col("charge_count") >= 3)
    # Median gap between distinct charge days, per group (only groups kept
    # above, so the window sees bounded per-household groups).
    days = rows.select(*RECURRING_GRAIN, "transaction_date").distinct() \
        .join(agg.select(*RECURRING_GRAIN), RECURRING_GRAIN, "left_semi")
    w = Window.partitionBy(*RECURRING_GRAIN).orderBy("transaction_date")
    gaps = days.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w))) \
        .groupBy(*RECURRING_GRAIN).agg(F.percentile(F.col("_gap").cast("double"), 0.5).alias("_median_gap"))
    j = agg.join(gaps, RECURRING_GRAIN, "left")
    rtype = recurrence_type(F.col("charge_count"), F.col("months_appeared"))
    consistency = F.greatest(F.lit(0.0), F.least(F.lit(100.0), 100.0 - 100.0 * F.coalesce(
        safe_ratio(F.col("_sd"), F.col("_mean")), F.lit(0.0))))
    monthly = F.col("_total").cast("double") / F.col("months_appeared")
    since = F.datediff(d, F.col("last_date"))
    j = j.withColumn("recurrence_type", rtype)
    cancelled = (F.when(F.col("recurrence_type") == "Monthly", since > 60)
                 .when(F.col("recurrence_type") == "Quarterly", since > 120)
                 .when(F.col("recurrence_type") == "Semi-Annual", since > 240)
                 .when(F.col("recurrence_type") == "Annual", since > 400)
                 .otherwise(F.lit(False)))
    return j.select(*RECURRING_GRAIN, "charge_count", "months_appeared", "recurrence_type",
                    consistency.alias("consistency"), monthly.alias("monthly_cost"),
                    (12.0 * monthly).alias("annual_cost"), "last_date",
                    (F.col("last_date") >= F.date_sub(d, 60)).alias("is_active"),
                    cancelled.alias("possibly_cancelled"),
                    cadence_from_gap(F.col("_median_gap")).alias("cadence"))


def upcoming_bills(recurring: DataFrame, as_of) -> DataFrame:
    """Active recurring charges falling due in the month after as_of's month,
    on the last charge's day (the month's last day past the 28th)."""
    target = F.add_months(F.trunc(as_of_lit(as_of), "month"), 1)
    step = F.create_map(*[x for k, v in CADENCE_MONTHS.items() for x in (F.lit(k), F.lit(v))])[
        F.col("recurrence_type")]
    r = recurring.filter(F.col("is_active") & F.col("recurrence_type").isin(*CADENCE_MONTHS)) \
        .withColumn("_step", step)
    r = r.filter(F.trunc(F.add_months("last_date", F.col("_step")), "month") == target)
    day = F.dayofmonth("last_date")
    due = F.when(day > 28, F.last_day(target)).otherwise(
        F.make_date(F.year(target), F.month(target), day))
    r = r.withColumn("due_date", due)
    dd = F.dayofmonth("due_date")
    prio = F.when(dd <= 7, "high").when(dd <= 14, "medium").otherwise("low")
    return r.select(*RECURRING_GRAIN, "due_date", (F.col("monthly_cost") * F.col("_step")).alias("expected_amount"),
                    prio.alias("priority"))


def grocery_store_lookup(settings: DataFrame) -> DataFrame:
    """(household, lower-cased store key, store name) from the settings;
    case variants of one store collapse to the smallest spelling."""
    s = settings.select("household_id", F.explode("grocery_stores").alias("store_name")) \
        .withColumn("store_key", F.lower(F.trim("store_name"))).filter(F.col("store_key") != "")
    return s.groupBy("household_id", "store_key").agg(F.min(F.trim("store_name")).alias("store_name"))


def grocery_rows(fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Money-out rows at one of the household's grocery stores, with ``value``."""
    lookup = grocery_store_lookup(settings)
    rows = fact.filter(F.col("transaction_amount") < 0).withColumn("store_key", F.lower(F.trim("store")))
    return rows.join(lookup, ["household_id", "store_key"], "inner").withColumns({
        "value": F.abs("transaction_amount"), "month": month_of("transaction_date")})


def store_spending(fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Month x grocery store spend, visits, mean ticket and share."""
    g = grocery_rows(fact, settings).groupBy("household_id", "month", F.col("store_name").alias("store")).agg(
        money_sum(F.col("value")).alias("spend"), F.count(F.lit(1)).cast("bigint").alias("visits"))
    hm = Window.partitionBy("household_id", "month")
    return g.select("household_id", "month", "store", "spend", "visits",
                    (F.col("spend").cast("double") / F.col("visits")).alias("mean_ticket"),
                    pct(F.col("spend"), F.sum("spend").over(hm)).alias("share_pct"))


def _calendar_shift(df: DataFrame, keys: list[str], month: str, cols: list[str], months: int,
                    suffix: str) -> DataFrame:
    return calendar_shift(df, keys, month, cols, months, [c + suffix for c in cols])


def _change_pct(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNotNull() & (prev != 0),
                  100.0 * (cur.cast("double") - prev.cast("double")) / prev.cast("double"))


def store_insights(spending: DataFrame) -> DataFrame:
    """Primary and secondary store per household month, with calendar
    month-on-month and year-on-year change bands."""
    ranked = spending.withColumn("_rk", F.row_number().over(
        Window.partitionBy("household_id", "month").orderBy(F.col("spend").desc(), F.col("store"))))
    m = ranked.groupBy("household_id", "month").agg(
        F.max(F.when(F.col("_rk") == 1, F.col("store"))).alias("primary_store"),
        F.max(F.when(F.col("_rk") == 2, F.col("store"))).alias("secondary_store"),
        money_sum(F.col("spend")).alias("total"))
    m = _calendar_shift(m, HH, "month", ["total"], 1, "_prev")
    m = _calendar_shift(m, HH, "month", ["total"], 12, "_ly")
    m = m.withColumns({"mom_pct": _change_pct(F.col("total"), F.col("total_prev")),
                       "yoy_pct": _change_pct(F.col("total"), F.col("total_ly"))})

    def band(c: str, hi: int, lo: int) -> Column:
        a = F.abs(F.col(c))
        return F.when(a >= hi, "major").when(a >= lo, "notable").otherwise("stable")

    return m.select("household_id", "month", "primary_store", "secondary_store", "total", "mom_pct", "yoy_pct",
                    band("yoy_pct", 20, 10).alias("yoy_band"), band("mom_pct", 25, 15).alias("mom_band"))


def store_monthly_summary(spending: DataFrame) -> DataFrame:
    """One row per household month: total grocery spend with calendar
    month-on-month and year-on-year change, mean ticket, and the per-store
    column set (spend, visits, share, mean ticket) as an ordered array."""
    per = spending.groupBy("household_id", "month").agg(
        money_sum(F.col("spend")).alias("total"), F.sum("visits").cast("bigint").alias("visits"),
        F.array_sort(F.collect_list(F.struct("store", "spend", "visits", "share_pct", "mean_ticket")))
        .alias("stores"))
    per = _calendar_shift(per, HH, "month", ["total"], 1, "_prev")
    per = _calendar_shift(per, HH, "month", ["total"], 12, "_ly")
    return per.select("household_id", "month", "total", "visits",
                      (F.col("total").cast("double") / F.col("visits")).alias("mean_ticket"),
                      _change_pct(F.col("total"), F.col("total_prev")).alias("mom_pct"),
                      _change_pct(F.col("total"), F.col("total_ly")).alias("yoy_pct"), "stores")


def basket_analysis(fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Grocery orders (store-days) split into main shops (at or above the
    store's exact median order) and top-ups, per household month."""
    orders = grocery_rows(fact, settings).groupBy("household_id", "store_key", "transaction_date").agg(
        F.sum("value").alias("order_value"))
    med = orders.groupBy("household_id", "store_key").agg(
        F.percentile(F.col("order_value").cast("double"), 0.5).alias("_median"))
    o = orders.join(med, ["household_id", "store_key"]).withColumns({
        "_main": F.col("order_value").cast("double") >= F.col("_median"),
        "month": month_of("transaction_date")})
    agg = o.groupBy("household_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("_main")).cast("bigint").alias("main_orders"),
        F.count_if(~F.col("_main")).cast("bigint").alias("topup_orders"),
        money_sum(F.when(F.col("_main"), F.col("order_value"))).alias("main_value"),
        money_sum(F.when(~F.col("_main"), F.col("order_value"))).alias("topup_value"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"))
    return agg


SUBSCRIPTION_WORDS = r"(?i)(prime|subscription|membership)"


def marketplace_orders(fact: DataFrame, settings: DataFrame) -> DataFrame:
    """Monthly orders at the household's online retailer (matched by its
    pattern on store, description or memo), split into subscriptions and
    one-off purchases; an order is one day and type."""
    pat = settings.filter(F.col("marketplace_pattern").isNotNull() & (F.trim("marketplace_pattern") != "")).select(
        "household_id", F.concat(F.lit("(?i)"), F.col("marketplace_pattern")).alias("_pat"))
    rows = fact.filter(F.col("transaction_amount") < 0).join(pat, HH, "inner")
    hit = (F.coalesce(F.regexp(F.col("store"), F.col("_pat")), F.lit(False))
           | F.coalesce(F.regexp(F.col("transaction_description"), F.col("_pat")), F.lit(False))
           | F.coalesce(F.regexp(F.col("memo"), F.col("_pat")), F.lit(False)))
    rows = rows.filter(hit).withColumns({
        "_sub": F.coalesce(F.col("memo").rlike(SUBSCRIPTION_WORDS), F.lit(False)),
        "value": F.abs("transaction_amount"), "month": month_of("transaction_date")})
    agg = rows.groupBy("household_id", "month").agg(
        F.count_distinct("transaction_date", "_sub").cast("bigint").alias("orders"),
        money_sum(F.when(F.col("_sub"), F.col("value"))).alias("subscription_value"),
        money_sum(F.when(~F.col("_sub"), F.col("value"))).alias("oneoff_value"),
        money_sum(F.col("value")).alias("total"))
    agg = _calendar_shift(agg, HH, "month", ["total"], 1, "_prev")
    return agg.select("household_id", "month", "orders", "subscription_value", "oneoff_value", "total",
                      _change_pct(F.col("total"), F.col("total_prev")).alias("mom_pct"))


def merchant_insights(fact: DataFrame, as_of, k: int = 20) -> DataFrame:
    """Top ``k`` active merchants per household by spend in the last 90 days:
    spend this and last calendar month with the change, subscription status
    by days since the last charge (active within 30, lapsing within 90,
    else cancelled), and the change of the mean charge between the last 90
    days and the 90 before, flagged above 5."""
    d = as_of_lit(as_of)
    rows = vendor_rows(fact, as_of)
    cur = F.trunc(d, "month")
    v = F.col("value")
    recent = F.col("transaction_date") > F.date_sub(d, 90)
    before = (F.col("transaction_date") > F.date_sub(d, 180)) & ~recent
    agg = rows.groupBy("household_id", "merchant").agg(
        money_sum(F.when(recent, v)).alias("spend_90d"),
        money_sum(F.when(F.col("month") == cur, v)).alias("this_month"),
        money_sum(F.when(F.col("month") == F.add_months(cur, -1), v)).alias("last_month"),
        F.avg(F.when(recent, v.cast("double"))).alias("avg_charge_90d"),
        F.avg(F.when(before, v.cast("double"))).alias("avg_charge_prev_90d"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"))
    agg = agg.filter(F.col("spend_90d") > 0)
    since = F.datediff(d, F.col("last_date"))
    change = F.col("avg_charge_90d") - F.col("avg_charge_prev_90d")
    top = agg.withColumn("rank", F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("spend_90d").desc(), F.col("merchant").asc_nulls_last()))).filter(F.col("rank") <= k)
    return top.select(
        "household_id", F.col("rank").cast("int").alias("rank"), "merchant", "spend_90d", "this_month",
        "last_month", _change_pct(F.col("this_month"), F.col("last_month")).alias("mom_pct"),
        F.when(since <= 30, "active").when(since <= 90, "lapsing").otherwise("cancelled").alias("subscription_status"),
        "avg_charge_90d", "avg_charge_prev_90d", change.alias("avg_charge_change"),
        F.coalesce(F.abs(change) > 5, F.lit(False)).alias("charge_changed"), "last_date", "txn_count")


def vendor_spend_quantiles_approx(fact: DataFrame, min_rows: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile charge per merchant across all
    households, for merchants with at least ``min_rows`` charges.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    merchant holding a large share of all rows is summarised inside every
    task before the shuffle; rank error is at most ``n / accuracy``.
    """
    rows = vendor_rows(fact)
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    agg = rows.groupBy("merchant").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.filter(F.col("n") >= min_rows).select(
        "merchant", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def household_merchant_distinct_approx(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct merchants per household and month.

    An HLL sketch per group (mergeable, so partial aggregation applies);
    small counts stay in the sketch's exact list and set modes, and
    ``lg_k = 14`` keeps the relative standard error under 1%. A month without
    any named merchant counts 0.
    """
    agg = vendor_rows(fact).groupBy("household_id", "month").agg(F.hll_sketch_agg("merchant", lg_k).alias("_s"))
    return agg.select("household_id", "month", F.hll_sketch_estimate("_s").cast("bigint").alias("approx_merchants"))
