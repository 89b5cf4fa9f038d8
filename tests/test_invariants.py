"""Reports without a fixed statement, checked against brute-force
recomputation or the invariants they must keep."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions.dates import month_of
from ledgerlens.functions.flows import outflow_value
from ledgerlens.functions.text import merchant
from ledgerlens.plans import merchants, quality, spending, wealth


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return jobs.Ledger(spark, os.path.join(data_dir, "sf0.01"))


def test_outflow_breakdown_totals_equal_fact(ledger):
    b = spending.outflows_breakdown(ledger.fact, ledger.as_of)
    bands = F.col("up_to_100") + F.col("up_to_1000") + F.col("up_to_5000") + F.col("above_5000")
    assert b.filter(F.col("total") != bands).count() == 0
    got = b.groupBy("household_id", "month").agg(F.sum("total").alias("t"))
    want = ledger.fact.filter(outflow_value().isNotNull()).groupBy(
        "household_id", month_of("transaction_date").alias("month")).agg(F.sum(outflow_value()).alias("t"))
    j = got.withColumnRenamed("t", "got").join(want, ["household_id", "month"], "left")
    assert j.filter(F.col("t").isNull() | (F.abs(F.col("got") - F.col("t")) > 0.001)).count() == 0
    assert j.count() > 0


def test_net_worth_is_assets_minus_liabilities(ledger):
    nw = wealth.net_worth(ledger.daily, ledger.accounts, ledger.valuations, ledger.complete)
    bad = nw.filter(F.abs(F.col("total_assets") - F.col("total_liabilities").cast("double") - F.col("net_worth")) > 1e-6)
    assert nw.count() > 0 and bad.count() == 0
    assert nw.filter((F.col("score") < 0) | (F.col("score") > 100)).count() == 0


def test_outflow_checks_pass_on_a_correct_build(ledger):
    checks = quality.reconcile_outflows(ledger.summary, ledger.fact)
    assert checks.filter(F.col("pass") == F.lit(False)).count() == 0


def test_distinct_merchants_within_five_percent(ledger):
    approx = merchants.household_merchant_distinct_approx(ledger.fact).toPandas()
    rows = merchants.vendor_rows(ledger.fact).filter(F.col("merchant").isNotNull())
    exact = rows.groupBy("household_id", "month").agg(F.count_distinct("merchant").alias("exact")).toPandas()
    j = approx.merge(exact, on=["household_id", "month"])
    assert len(j) == len(exact)
    small = j[j.exact < 50]
    assert (small.approx_merchants == small.exact).all()
    assert (np.abs(j.approx_merchants - j.exact) <= 0.05 * j.exact).all()


def test_merchant_quantiles_within_one_percent_of_rank(ledger):
    out = merchants.vendor_spend_quantiles_approx(ledger.fact, min_rows=100).toPandas()
    rows = merchants.vendor_rows(ledger.fact).select("merchant", F.col("value").cast("double").alias("v")).toPandas()
    assert len(out) > 0
    for r in out.itertuples():
        values = np.sort(rows[rows.merchant == r.merchant].v.to_numpy())
        n = len(values)
        assert n == r.n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, got, side="left")
            hi = np.searchsorted(values, got, side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_one_summary_row_per_household(ledger, spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for name in ("executive_summary", "health_scorecard", "mortgage_payoff", "monthly_pace", "weekly_pace"):
        df = getattr(jobs, name)(spark, root)
        assert df.count() == df.select("household_id").distinct().count() > 0, name


def test_waterfall_steps_add_up(ledger):
    from ledgerlens.plans import cashflow
    w = cashflow.cash_flow_waterfall(ledger.fact, ledger.as_of).groupBy("household_id", "month").pivot(
        "step", ["income", "expenses", "net"]).agg(F.first("amount"))
    assert w.filter(F.col("income") + F.col("expenses") != F.col("net")).count() == 0


def test_vendor_merchant_is_description_else_memo(spark):
    df = spark.createDataFrame([(" Shop ", "memo"), (None, " cafe "), ("  ", "bus")],
                               "transaction_description string, memo string")
    assert [r[0] for r in df.select(merchant()).collect()] == ["SHOP", "CAFE", "BUS"]
