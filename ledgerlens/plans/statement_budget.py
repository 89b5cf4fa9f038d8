"""From raw statement files to each household's monthly budget in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.plans import budget, ledger
from ledgerlens.plans.conform import conform
from ledgerlens.plans.ingest import LANDING_COLUMNS, Landing, load_statements
from ledgerlens.plans.publish import PublishedLedger, publish_build

NO_PATCHES = ("patch_id bigint, household_id bigint, date string, amount decimal(18,2), line_number bigint, memo string, "
              "bank_name string, account_name string")
BUDGET = ["total_income", "total_expenses", "net_cash_flow", "income_count", "expense_count"]


def ledger_rows(landing: DataFrame) -> DataFrame:
    """Landing rows of statements in the shape of loaded ledger rows."""
    extracts = landing.select(F.col("transaction_key").alias("primary_key"), F.date_format("extract_date", "yyyyMMdd").alias("extract_date"))
    return conform("statement", landing.select(*LANDING_COLUMNS)).join(extracts, "primary_key").withColumn(
        "loaded_at", F.lit(None).cast("timestamp"))


def budget_from_statements(landing: Landing, published: PublishedLedger, files: DataFrame, anchors: DataFrame,
                           rules: DataFrame) -> DataFrame:
    """Load the files, build and publish their ledger, and return the budget of every complete month.

    ``closing_balance`` adds up the household's accounts at the end of the month,
    each with its last balance. A repeated transaction key, a broken balance or a
    missing dimension stops the job before the ledger is published.
    """
    load_statements(landing, files)
    patches = files.sparkSession.createDataFrame([], NO_PATCHES)
    publish_build(published, ledger.build_fact(ledger_rows(landing.read()), patches, anchors, rules), anchors, rules)
    fact = published.fact.read()
    summary = budget.monthly_budget_summary(fact, ledger.latest_complete_month(fact))
    end = fact.agg(F.last_day(F.max("transaction_date"))).first()[0]
    closing = daily_balances(fact, end).filter("is_month_end").groupBy("household_id", F.trunc("balance_date", "month").alias("budget_month")).agg(
        F.sum("closing_balance").cast("decimal(18,2)").alias("closing_balance"))
    return summary.select("household_id", "budget_month", *BUDGET).join(closing, ["household_id", "budget_month"], "left")
