"""Anomalies, duplicate charges, reversals and review queues.

Sliding comparisons are never self joins. Rows are first reduced to one
row per match key and day (counts, sums, sums of squares); range windows
run over those day rows, so a frame is at most a year of days long however
often a charge repeats, and the day figures are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import money_sum, vendor_value
from ledgerlens.functions.text import merchant

HH = ["household_id"]


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _last_months(as_of, months: int) -> Column:
    d = as_of_lit(as_of)
    return (F.col("transaction_date") > F.add_months(d, -months)) & (F.col("transaction_date") <= d)


def transaction_anomalies(fact: DataFrame, as_of) -> DataFrame:
    """Merchant charges far above the merchant's trailing 12 months (own day
    included): 3+ charges and above mean + 2 population sd or 1.5x mean.
    Returns the anomalies plus every scored row of the last 3 months."""
    d = as_of_lit(as_of)
    rows = fact.filter(vendor_value().isNotNull() & ~_flag("is_income_transaction")
                       & (F.col("transaction_date") <= d)).withColumns({
        "merchant": merchant(), "amount": F.abs("transaction_amount")})
    days = rows.groupBy("household_id", "merchant", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"),
        F.sum(F.col("amount") * F.col("amount")).alias("_ss"), F.min("amount").alias("_low"), F.max("amount").alias("_high"))
    frame = ("OVER (PARTITION BY household_id, merchant ORDER BY transaction_date "
             "RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND CURRENT ROW)")
    days = days.select("household_id", "merchant", "transaction_date",
                       F.expr(f"sum(_n) {frame}").alias("window_n"),
                       F.expr(f"sum(_s) {frame}").alias("_ws"),
                       F.expr(f"sum(_ss) {frame}").alias("_wss"),
                       F.expr(f"min(_low) {frame}").alias("_low"), F.expr(f"max(_high) {frame}").alias("_high"))
    n = F.col("window_n").cast("double")
    # Equal charges have exactly their own amount as mean and no deviation; sums of doubles may differ by rounding.
    equal = F.col("_low") == F.col("_high")
    mean = F.when(equal, F.col("_low").cast("double")).otherwise(F.col("_ws").cast("double") / n)
    var = F.when(equal, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (F.col("_wss").cast("double") - F.col("_ws").cast("double") * mean) / n))
    days = days.withColumns({"window_mean": mean, "window_sd": F.sqrt(var)})
    j = rows.alias("r").join(days.alias("w"), (F.col("r.household_id") == F.col("w.household_id"))
                             & F.col("r.merchant").eqNullSafe(F.col("w.merchant"))
                             & (F.col("r.transaction_date") == F.col("w.transaction_date")))
    a = F.col("r.amount").cast("double")
    wm, ws = F.col("window_mean"), F.col("window_sd")
    anomaly = (F.col("window_n") >= 3) & ((a > wm + 2.0 * ws) | (a > 1.5 * wm))
    excess = F.try_divide(100.0 * (a - wm), wm)
    severity = (F.when(excess >= 150, "critical").when(excess >= 100, "high").when(excess >= 50, "medium")
                .otherwise("low"))
    out = j.select(F.col("r.household_id").alias("household_id"), "r.primary_key",
                   F.col("r.merchant").alias("merchant"), F.col("r.transaction_date").alias("transaction_date"),
                   F.col("r.amount").alias("amount"), F.col("window_n").cast("bigint").alias("window_n"),
                   "window_mean", "window_sd",
                   F.when(ws != 0, (a - wm) / ws).alias("z_score"), anomaly.alias("is_anomaly"),
                   severity.alias("severity"))
    return out.filter(F.col("is_anomaly") | _last_months(as_of, 3))


MATCH_KEY = ["household_id", "bank_name", "account_name", "merchant", "_abs"]


def _day_counts(rows: DataFrame, before: int, after: int) -> DataFrame:
    """Per match key and day: rows, money-in rows and money-out rows within
    ``before`` days before to ``after`` days after, from a day-level table
    (one row per key and day), so a charge repeated very often is counted
    by aggregation, not by a window over its rows."""
    days = rows.groupBy(*MATCH_KEY, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("transaction_amount") > 0).alias("_pos"),
        F.count_if(F.col("transaction_amount") < 0).alias("_neg"))
    w = Window.partitionBy(*MATCH_KEY).orderBy("_day").rangeBetween(-before, after)
    return days.select(*MATCH_KEY, "_day", F.sum("_n").over(w).alias("_win_n"),
                       F.sum("_pos").over(w).alias("_win_pos"), F.sum("_neg").over(w).alias("_win_neg"))


def _with_day_counts(rows: DataFrame, before: int, after: int) -> DataFrame:
    counts = _day_counts(rows, before, after)
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in MATCH_KEY] + [F.col("r._day") == F.col("c._day")]
    return rows.alias("r").join(counts.alias("c"), cond, "left").select(
        "r.*", "c._win_n", "c._win_pos", "c._win_neg")


def _match_rows(fact: DataFrame, as_of) -> DataFrame:
    return fact.filter(_last_months(as_of, 12)).withColumns({
        "merchant": merchant(), "_abs": F.abs("transaction_amount"), "_day": F.unix_date("transaction_date")})


def duplicate_matches(fact: DataFrame, as_of) -> DataFrame:
    """Non-internal, non-property rows of the last 12 months with
    ``duplicate_count``: how many other rows of the same account, merchant and
    absolute amount lie on the same or the previous day."""
    rows = _match_rows(fact.filter(~_flag("is_internal_transfer") & ~_flag("is_property_transaction")), as_of)
    rows = _with_day_counts(rows, 1, 0)
    cnt = F.when(F.col("merchant").isNull(), F.lit(0)).otherwise(F.col("_win_n") - 1)
    return rows.withColumn("duplicate_count", cnt.cast("bigint"))


def duplicate_charges(fact: DataFrame, as_of) -> DataFrame:
    """The rows of ``duplicate_matches``, marked as duplicates if they have another one."""
    return duplicate_matches(fact, as_of).select(
        "household_id", "primary_key", "account_name", "merchant", "transaction_date",
        F.col("transaction_amount").alias("amount"), "duplicate_count",
        (F.col("duplicate_count") > 0).alias("is_duplicate"))


def reversal_matches(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows of the last 12 months with ``_opposite``: how many rows of the
    same account, merchant and absolute amount with the opposite sign lie
    within ``days`` days either way."""
    rows = _with_day_counts(_match_rows(fact, as_of), days, days)
    amt = F.col("transaction_amount")
    opposite = (F.when(F.col("merchant").isNull(), F.lit(0)).when(amt < 0, F.col("_win_pos"))
                .when(amt > 0, F.col("_win_neg")).otherwise(F.lit(0)))
    return rows.withColumn("_opposite", opposite)


def reversals(fact: DataFrame, as_of) -> DataFrame:
    """Charges reversed within 30 days: a debit is a REVERSAL, a credit a
    CHARGEBACK."""
    m = reversal_matches(fact, as_of).filter(F.col("_opposite") > 0)
    kind = F.when(F.col("transaction_amount") < 0, "REVERSAL").otherwise("CHARGEBACK")
    return m.select("household_id", "primary_key", "account_name", "merchant", "transaction_date",
                    F.col("transaction_amount").alias("amount"), kind.alias("kind"))


def review_queue(fact: DataFrame, as_of, large: float = 500.0) -> DataFrame:
    """All VENDOR rows up to as_of that are large, uncategorised or
    from a merchant first seen within 30 days of as_of; priority 1 (large,
    uncategorised and new) to 7 (new only) and age buckets of 7 and 30
    days."""
    d = as_of_lit(as_of)
    rows = fact.filter(vendor_value().isNotNull() & (F.col("transaction_date") <= d)).withColumn("merchant", merchant())
    # First sighting per merchant as an aggregation (combined map-side), not a
    # window over all of a merchant's rows.
    first = rows.groupBy("household_id", "merchant").agg(F.min("transaction_date").alias("_first_seen"))
    rows = rows.alias("r").join(first.alias("f"), (F.col("r.household_id") == F.col("f.household_id"))
                                  & F.col("r.merchant").eqNullSafe(F.col("f.merchant")), "left") \
        .select("r.*", "f._first_seen")
    big = F.abs("transaction_amount") >= large
    unc = F.col("category") == "Uncategorized"
    new = F.col("_first_seen") > F.date_sub(d, 30)
    prio = (F.when(big & unc & new, 1).when(big & unc, 2).when(big & new, 3).when(big, 4)
            .when(unc & new, 5).when(unc, 6).when(new, 7))
    age = F.datediff(d, "transaction_date")
    bucket = F.when(age <= 7, "0-7 days").when(age <= 30, "8-30 days").otherwise("over 30 days")
    out = rows.select("household_id", "bank_name", "account_name", "primary_key", "transaction_date", "merchant",
                      F.col("transaction_amount").alias("amount"), "category", big.alias("is_large"),
                      unc.alias("is_uncategorised"), new.alias("is_new_merchant"), prio.alias("priority"),
                      bucket.alias("age_bucket"))
    return out.filter(F.col("priority").isNotNull()).withColumn("priority", F.col("priority").cast("int"))


def review_workflow(fact: DataFrame, as_of, large: float = 500.0) -> DataFrame:
    """Review status of each non-internal, non-property row of the last 12
    months by first match (duplicate, reversal, uncategorised, over
    ``large``, financial), with priority, the merchant's 12-month total and
    count (aggregated before the join), a 6-month sparkline of the
    merchant's monthly spend and action flags. Rows with no status are left
    out."""
    d = as_of_lit(as_of)
    # A bank's key can occur in two accounts.
    key = ["household_id", "bank_name", "account_name", "primary_key"]
    dup = duplicate_matches(fact, as_of).select(*key, "duplicate_count")
    rev = reversal_matches(fact, as_of).filter(F.col("_opposite") > 0).select(*key, F.lit(True).alias("_reversed"))
    rows = fact.filter(_last_months(as_of, 12) & ~_flag("is_internal_transfer") & ~_flag("is_property_transaction")) \
        .withColumn("merchant", merchant())
    totals = rows.groupBy("household_id", "merchant").agg(
        money_sum(F.abs("transaction_amount")).alias("merchant_total"),
        F.count(F.lit(1)).cast("bigint").alias("merchant_rows"))
    months = rows.filter(F.col("transaction_date") > F.add_months(F.trunc(d, "month"), -6)).groupBy(
        "household_id", "merchant", month_of("transaction_date").alias("_m")).agg(
        F.sum(F.abs("transaction_amount")).alias("_v"))
    spark_line = months.groupBy("household_id", "merchant").agg(F.concat_ws(",", F.transform(
        F.array_sort(F.collect_list(F.struct("_m", "_v"))), lambda s: s["_v"].cast("string"))).alias("sparkline"))
    j = rows.join(dup, key, "left").join(rev, key, "left")
    j = j.alias("r").join(totals.alias("t"), (F.col("r.household_id") == F.col("t.household_id"))
                          & F.col("r.merchant").eqNullSafe(F.col("t.merchant")), "left") \
        .join(spark_line.alias("s"), (F.col("r.household_id") == F.col("s.household_id"))
              & F.col("r.merchant").eqNullSafe(F.col("s.merchant")), "left") \
        .select("r.*", "t.merchant_total", "t.merchant_rows", "s.sparkline")
    status = (F.when(F.coalesce(F.col("duplicate_count"), F.lit(0)) > 0, "duplicate")
              .when(F.coalesce(F.col("_reversed"), F.lit(False)), "reversal")
              .when(F.col("category") == "Uncategorized", "uncategorised")
              .when(F.abs("transaction_amount") >= large, "large")
              .when(_flag("is_financial_service"), "financial"))
    prio = F.create_map(*[x for k, v in {"duplicate": 1, "reversal": 2, "uncategorised": 3, "large": 4,
                                         "financial": 5}.items() for x in (F.lit(k), F.lit(v))])
    j = j.withColumn("status", status).filter(F.col("status").isNotNull())
    return j.select("household_id", "bank_name", "account_name", "primary_key", "transaction_date", "merchant",
                    F.col("transaction_amount").alias("amount"), "category", "status",
                    prio[F.col("status")].cast("int").alias("priority"), "merchant_total", "merchant_rows",
                    "sparkline", (F.col("status") == "duplicate").alias("flag_refund_request"),
                    (F.col("status") == "uncategorised").alias("flag_categorise"),
                    F.col("status").isin("large", "financial").alias("flag_verify"))
