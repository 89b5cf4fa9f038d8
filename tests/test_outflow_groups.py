"""Outflow groups, size bands and alerts on small hand-made facts.

Households, amounts and categories are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import review, spending, wealth

FACT = ("household_id bigint, transaction_date date, transaction_amount decimal(18,2), category string, subcategory string, "
        "memo string, primary_key string, transaction_description string, is_income_transaction boolean, "
        "is_internal_transfer boolean, is_property_transaction boolean, is_financial_service boolean")


def fact(spark, rows):
    return spark.createDataFrame([(1, day, Decimal(str(-amount)), category, category, "SHOP", f"k{k}", "SHOP", False, False, False, False)
                                  for k, (day, amount, category) in enumerate(rows)], FACT)


def test_bands_median_and_recurring_part(spark):
    rows = [(dt.date(2024, 5, 2), 100, "Food"), (dt.date(2024, 6, 1), 100, "Food"), (dt.date(2024, 6, 3), 1000, "Food"),
            (dt.date(2024, 6, 4), 4000, "Food"), (dt.date(2024, 6, 5), 6000, "Food"), (dt.date(2024, 6, 5), 20, None)]
    found = {(one["outflow_group"], one["month"].month): one for one in
             spending.outflows_breakdown(fact(spark, rows), dt.date(2024, 6, 30)).collect()}
    june = found["Food", 6]
    assert [june[c] for c in ("up_to_100", "up_to_1000", "up_to_5000", "above_5000", "recurring")] == [100, 1000, 4000, 6000, 100]
    assert (june["payments"], june["median_payment"]) == (4, 2500.0)
    assert found["Food", 5]["recurring"] == 0 and found["Uncategorized", 6]["total"] == 20


def test_small_categories_are_one_group(spark):
    rows = [(dt.date(2024, 6, 1), 100 + k, f"C{k:02}") for k in range(17)]
    found = {one["outflow_group"]: one["total"] for one in spending.outflows_breakdown(fact(spark, rows), dt.date(2024, 6, 30)).collect()}
    assert len(found) == spending.OUTFLOW_GROUPS and found["Other"] == 100 + 101 + 102


def test_alerts_compare_a_group_with_its_past(spark):
    rows = [(dt.date(2024, month, 1), 300, "Food") for month in (2, 3, 4)] + [
        (dt.date(2024, 5, 1), 600, "Food"), (dt.date(2024, 6, 1), 200, "Food"), (dt.date(2024, 6, 1), 50, "Travel")]
    breakdown = spending.outflows_breakdown(fact(spark, rows), dt.date(2024, 6, 30))
    found = {(one["outflow_group"], one["month"].month): one for one in spending.outflow_alerts(breakdown, dt.date(2024, 6, 30)).collect()}
    assert (found["Food", 5]["alert_level"], found["Food", 5]["budget_status"], found["Food", 5]["month_change_pct"]) == ("high", "over", 100.0)
    assert (found["Food", 6]["alert_level"], found["Food", 6]["budget_status"]) == ("none", "within")
    assert (found["Travel", 6]["alert_level"], found["Travel", 6]["budget_status"]) == ("new", "no budget")


def test_equal_charges_are_no_anomaly(spark):
    rows = [(dt.date(2024, 6, day), 3.24, "Food") for day in range(1, 8)]
    assert not [one for one in review.transaction_anomalies(fact(spark, rows), dt.date(2024, 6, 30)).collect()
                if one["is_anomaly"] or one["z_score"] is not None]


def test_old_uncategorised_charges_stay_in_the_review_queue(spark):
    rows = fact(spark, [(dt.date(2023, 12, 1), 40, "Uncategorized")]).selectExpr("*", "'Bank' bank_name", "'Everyday' account_name")
    found = review.review_queue(rows, dt.date(2024, 6, 30)).collect()
    assert [(one["priority"], one["age_bucket"]) for one in found] == [(6, "over 30 days")]


def test_property_keeps_its_last_value(spark):
    day, month = dt.date(2024, 6, 30), dt.date(2024, 6, 1)
    daily = spark.createDataFrame(
        [(1, "Bank", "Everyday", one, Decimal("10.00")) for one in (dt.date(2024, 5, 31), day)],
        "household_id bigint, bank_name string, account_name string, balance_date date, closing_balance decimal(18,2)")
    accounts = spark.createDataFrame([(1, "Bank", "Everyday", "Savings", False, True)], "household_id bigint, bank_name string, "
                                     "account_name string, account_type string, is_liability boolean, is_liquid boolean")
    valuations = spark.createDataFrame([(1, dt.date(2024, 5, 1), 500.0)], "household_id bigint, month date, value_mid double")
    complete = spark.createDataFrame([(1, month)], "household_id bigint, complete_month date")
    found = wealth.net_worth(daily, accounts, valuations, complete).collect()
    assert {one["month"]: one["net_worth"] for one in found} == {dt.date(2024, 5, 1): 510.0, month: 510.0}
