"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder of the ledger's Parquet tables, or a ``Ledger`` that is
already open, whose fact is then used as it is. Reports read the published
transaction fact of the folder; the first job to need it builds and publishes
it, and so does any later one after the folder's files have changed. ``as_of``
defaults to the latest transaction date in the ledger.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.operators import balances
from ledgerlens.plans import (budget, cashflow, conform, forecast, history, ingest, integrity, ledger, merchants, publish, quality, rebuild, reconciliation,
                              review, scorecards, spending, statement_budget, suggest, wealth)
from ledgerlens.session import checkpoint_dir, new_folder
from ledgerlens.sources import qif
from ledgerlens.sources.tables import LedgerTables


class Ledger:
    """The inputs and the derived fact of one folder of tables."""

    def __init__(self, spark: SparkSession, root: str, as_of=None, build: ledger.LedgerBuild | None = None):
        self.spark = spark
        self.tables = LedgerTables(spark, root)
        self._as_of = as_of
        if build is not None:
            self.__dict__["build"] = build

    @cached_property
    def as_of(self) -> dt.date:
        if self._as_of is not None:
            v = self._as_of
            return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))
        return self.tables.ledger_rows.agg(F.max("transaction_date")).first()[0]

    @cached_property
    def published(self) -> publish.PublishedLedger:
        """The folder's ledger tables, kept in the shared checkpoint folder."""
        name = hashlib.sha256(self.tables.root.rstrip("/").encode()).hexdigest()[:16]
        return publish.open_published(self.spark, f"{checkpoint_dir(self.spark).rstrip('/')}/ledgers/{name}")

    @cached_property
    def build(self) -> ledger.LedgerBuild:
        state = publish.input_state(self.spark, self.tables.root)
        if self.published.fact.last_batch != state:
            publish.publish_ledger(self.published, self.tables, state)
        return self.published.build()

    @property
    def fact(self) -> DataFrame:
        return self.build.fact

    @cached_property
    def complete(self) -> DataFrame:
        return ledger.latest_complete_month(self.fact)

    @cached_property
    def summary(self) -> DataFrame:
        return budget.monthly_budget_summary(self.fact, self.complete)

    @cached_property
    def accounts(self) -> DataFrame:
        return ledger.account_dimension(self.fact, self.tables.balance_anchors)

    @cached_property
    def daily(self) -> DataFrame:
        return balances.daily_balances(self.fact, self.as_of)

    @cached_property
    def categories(self) -> DataFrame:
        return ledger.category_dimension(self.tables.category_rules)

    @cached_property
    def valuations(self) -> DataFrame:
        t = self.tables
        return wealth.property_valuations(t.property_assets, t.valuation_overrides, self.as_of)

    @cached_property
    def flows(self) -> DataFrame:
        return budget.income_vs_expense(self.fact, self.complete)

    @cached_property
    def cash(self) -> DataFrame:
        return cashflow.cash_flow_analysis(self.fact)

    @cached_property
    def worth(self) -> DataFrame:
        return wealth.net_worth(self.daily, self.accounts, self.valuations, self.complete)

    @cached_property
    def performance(self) -> DataFrame:
        return wealth.account_performance(self.fact, self.daily, self.accounts, self.as_of)

    @cached_property
    def mortgage(self) -> DataFrame:
        t = self.tables
        return wealth.mortgage_monthly(ledger.unanchored_ledger(t.ledger_rows, t.ledger_patches), self.as_of)

    @cached_property
    def recurring(self) -> DataFrame:
        return merchants.recurring_transactions(self.fact, self.as_of)

    @cached_property
    def stores(self) -> DataFrame:
        return merchants.store_spending(self.fact, self.tables.household_settings)

    @cached_property
    def votes(self) -> DataFrame:
        return suggest.memo_category_votes(self.fact)

    @cached_property
    def fuzzy(self) -> DataFrame:
        return suggest.fuzzy_memo_matches(suggest.unknown_memos(self.fact), self.votes)

    @cached_property
    def high_value(self) -> DataFrame:
        return suggest.high_value_uncategorized(self.fact, self.votes, self.fuzzy)

    @cached_property
    def financial_checks(self) -> DataFrame:
        return reconciliation.reconcile_financials(reconciled_reports(self))


def open_ledger(spark: SparkSession, root: str | Ledger) -> Ledger:
    return root if isinstance(root, Ledger) else Ledger(spark, root)


# ---------------------------------------------------------------- ledger build

def merge_extracts(spark, root):
    t = open_ledger(spark, root).tables
    return ledger.merge_extracts(t.ledger_rows).select(
        "household_id", "bank_name", "account_name", "primary_key", "extract_date", "line_number",
        "transaction_date", "transaction_amount", "memo", "loaded_at")


def duplicate_keys(spark, root):
    return ledger.duplicate_keys(open_ledger(spark, root).tables.ledger_rows)


def build_transaction_fact(spark, root):
    """Build, check and publish the folder's ledger anew, whether or not its files have changed."""
    lg = open_ledger(spark, root)
    publish.publish_ledger(lg.published, lg.tables, publish.input_state(spark, lg.tables.root))
    return ledger.transaction_fact(lg.published.build())


def categorize_transactions(spark, root):
    t = open_ledger(spark, root).tables
    return ledger.categorize_transactions(t.ledger_rows, t.category_rules)


def account_dimension(spark, root):
    return open_ledger(spark, root).accounts


def account_history(spark, root):
    return history.account_history(open_ledger(spark, root).tables.balance_anchors)


def category_dimension(spark, root):
    return open_ledger(spark, root).categories


def latest_complete_month(spark, root):
    return open_ledger(spark, root).complete


# ---------------------------------------------------------------- budget

def monthly_budget_summary(spark, root):
    return open_ledger(spark, root).summary


def income_vs_expense(spark, root):
    lg = open_ledger(spark, root)
    return lg.flows


def budget_variance(spark, root):
    lg = open_ledger(spark, root)
    return budget.budget_variance(lg.summary, lg.as_of)


def budget_adjustment(spark, root):
    lg = open_ledger(spark, root)
    return budget.budget_adjustment(lg.summary, budget.budget_variance(lg.summary, lg.as_of))


# ---------------------------------------------------------------- ledger checks

def daily_balances(spark, root):
    return open_ledger(spark, root).daily


def constraint_violations(spark, root):
    lg = open_ledger(spark, root)
    return integrity.constraint_violations(lg.fact, lg.accounts, lg.as_of)


def orphan_keys(spark, root):
    lg = open_ledger(spark, root)
    return integrity.orphan_keys(lg.fact, lg.accounts, ledger.category_dimension(lg.tables.category_rules))


def balance_continuity(spark, root):
    return integrity.balance_continuity(open_ledger(spark, root).fact)


def periodic_snapshot(spark, root):
    lg = open_ledger(spark, root)
    first = lg.tables.ledger_rows.agg(F.min("transaction_date")).first()[0]
    return integrity.periodic_snapshot(lg.fact, first, lg.as_of)


def compat_views(spark, root):
    lg = open_ledger(spark, root)
    return integrity.compat_views(lg.fact, lg.accounts)


# ---------------------------------------------------------------- spending

def category_spending_trends(spark, root):
    return spending.category_spending_trends(open_ledger(spark, root).fact)


def month_outflow_analysis(spark, root):
    lg = open_ledger(spark, root)
    return spending.month_outflow_analysis(lg.fact, lg.as_of)


def category_period_comparison(spark, root):
    lg = open_ledger(spark, root)
    return spending.category_period_comparison(lg.fact, lg.tables.allowed_categories, lg.as_of)


def expenses_over_time(spark, root):
    return spending.expenses_over_time(open_ledger(spark, root).fact)


def top_expenses(spark, root):
    lg = open_ledger(spark, root)
    return spending.top_expenses(lg.fact, lg.as_of)


def top_subcategories(spark, root):
    lg = open_ledger(spark, root)
    return spending.top_subcategories(lg.fact, lg.as_of)


def category_pivot(spark, root):
    lg = open_ledger(spark, root)
    return spending.category_pivot(lg.fact, lg.tables.allowed_categories, lg.as_of)


def expense_heatmap(spark, root):
    return spending.expense_heatmap(open_ledger(spark, root).fact)


def account_activity_pivot(spark, root):
    return spending.account_activity_pivot(open_ledger(spark, root).fact)


def transaction_detail(spark, root):
    lg = open_ledger(spark, root)
    return spending.transaction_detail(lg.fact, lg.accounts)


def filter_facets(spark, root):
    return spending.filter_facets(open_ledger(spark, root).fact)


# ---------------------------------------------------------------- merchants

def vendor_spending(spark, root):
    lg = open_ledger(spark, root)
    return merchants.vendor_spending(lg.fact, lg.as_of)


def recurring_transactions(spark, root):
    lg = open_ledger(spark, root)
    return lg.recurring


def upcoming_bills(spark, root):
    lg = open_ledger(spark, root)
    return merchants.upcoming_bills(lg.recurring, lg.as_of)


def store_spending(spark, root):
    lg = open_ledger(spark, root)
    return lg.stores


def store_monthly_summary(spark, root):
    lg = open_ledger(spark, root)
    return merchants.store_monthly_summary(lg.stores)


def store_insights(spark, root):
    lg = open_ledger(spark, root)
    return merchants.store_insights(lg.stores)


def basket_analysis(spark, root):
    lg = open_ledger(spark, root)
    return merchants.basket_analysis(lg.fact, lg.tables.household_settings)


def marketplace_orders(spark, root):
    lg = open_ledger(spark, root)
    return merchants.marketplace_orders(lg.fact, lg.tables.household_settings)


def merchant_insights(spark, root):
    lg = open_ledger(spark, root)
    return merchants.merchant_insights(lg.fact, lg.as_of)


def vendor_spend_quantiles_approx(spark, root):
    return merchants.vendor_spend_quantiles_approx(open_ledger(spark, root).fact)


def household_merchant_distinct_approx(spark, root):
    return merchants.household_merchant_distinct_approx(open_ledger(spark, root).fact)


# ---------------------------------------------------------------- wealth

def property_valuations(spark, root):
    return open_ledger(spark, root).valuations


def emergency_fund(spark, root):
    lg = open_ledger(spark, root)
    return wealth.emergency_fund(lg.daily, lg.accounts, lg.summary, lg.as_of)


def balance_trends(spark, root):
    lg = open_ledger(spark, root)
    return wealth.balance_trends(lg.daily, lg.accounts, lg.as_of)


def balance_mom_differences(spark, root):
    return wealth.balance_mom_differences(open_ledger(spark, root).daily)


def balance_pivot(spark, root):
    return wealth.balance_pivot(open_ledger(spark, root).daily)


def net_position(spark, root):
    lg = open_ledger(spark, root)
    return wealth.net_position(lg.daily, lg.accounts)


def mortgage_monthly(spark, root):
    return open_ledger(spark, root).mortgage


def mortgage_payoff(spark, root):
    lg = open_ledger(spark, root)
    return wealth.mortgage_payoff(lg.mortgage, lg.as_of)


def payoff_sensitivity(spark, root):
    lg = open_ledger(spark, root)
    return wealth.payoff_sensitivity(wealth.mortgage_payoff(lg.mortgage, lg.as_of))


def interest_payments(spark, root):
    lg = open_ledger(spark, root)
    return wealth.interest_payments(lg.fact, lg.as_of)


def principal_vs_interest(spark, root):
    return wealth.principal_vs_interest(open_ledger(spark, root).fact)


def net_worth(spark, root):
    lg = open_ledger(spark, root)
    return lg.worth


def debt_reduction(spark, root):
    lg = open_ledger(spark, root)
    return wealth.debt_reduction(lg.fact, lg.daily, lg.accounts)


def account_performance(spark, root):
    lg = open_ledger(spark, root)
    return lg.performance


def savings_analysis(spark, root):
    lg = open_ledger(spark, root)
    return wealth.savings_analysis(lg.fact, lg.accounts, lg.as_of)


# ---------------------------------------------------------------- budget tracking and cash flow

def category_budget_heatmap(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.category_budget_heatmap(lg.fact, lg.as_of)


def fixed_vs_discretionary(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.fixed_vs_discretionary(lg.fact, lg.tables.allowed_categories)


def monthly_pace(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.monthly_pace(lg.fact, lg.as_of)


def weekly_pace(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.weekly_pace(lg.fact, lg.summary, lg.as_of)


def cash_flow_drivers(spark, root):
    return cashflow.cash_flow_drivers(open_ledger(spark, root).fact)


def cash_flow_waterfall(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.cash_flow_waterfall(lg.fact, lg.as_of)


def recommendation_outcomes(spark, root):
    return cashflow.recommendation_outcomes(open_ledger(spark, root).tables.advice_outcomes)


def family_essentials(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.family_essentials(lg.fact, lg.tables.household_settings, lg.as_of)


def cash_flow_analysis(spark, root):
    return open_ledger(spark, root).cash


def mom_cash_flow_summary(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.mom_cash_flow_summary(lg.cash, lg.as_of)


def overspend_streaks(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.overspend_streaks(lg.fact, lg.as_of)


def recommendation_drivers(spark, root):
    lg = open_ledger(spark, root)
    return cashflow.recommendation_drivers(lg.fact, lg.cash, lg.as_of)


# ---------------------------------------------------------------- projections

def historical_trends(spark, root):
    lg = open_ledger(spark, root)
    return forecast.historical_trends(lg.fact, lg.tables.household_settings)


def scenario_income(spark, root):
    lg = open_ledger(spark, root)
    return forecast.scenario_income(lg.tables.budget_scenarios, lg.as_of)


def _projections(lg: Ledger) -> DataFrame:
    return forecast.financial_projections(lg.tables.budget_scenarios, lg.summary, lg.as_of)


def financial_projections(spark, root):
    return _projections(open_ledger(spark, root)).drop("month")


def projection_sensitivity(spark, root):
    lg = open_ledger(spark, root)
    return forecast.projection_sensitivity(_projections(lg), lg.summary)


def projection_comparison(spark, root):
    lg = open_ledger(spark, root)
    return forecast.projection_comparison(_projections(lg), lg.summary)


# ---------------------------------------------------------------- suggestions

def normalize_memos(spark, root):
    return suggest.normalize_memos(open_ledger(spark, root).fact)


def memo_category_votes(spark, root):
    return open_ledger(spark, root).votes


def fuzzy_memo_matches(spark, root):
    return open_ledger(spark, root).fuzzy.drop("store")


def suggest_rules(spark, root):
    lg = open_ledger(spark, root)
    return suggest.suggest_rules(suggest.unknown_memos(lg.fact), lg.votes, lg.fuzzy)


def high_value_uncategorized(spark, root):
    return open_ledger(spark, root).high_value


def triage_suggestions(spark, root):
    lg = open_ledger(spark, root)
    return suggest.triage_suggestions(lg.high_value, lg.votes)


def uncategorized_merchants(spark, root):
    return suggest.uncategorized_merchants(open_ledger(spark, root).fact)


def recent_uncategorized(spark, root):
    lg = open_ledger(spark, root)
    return suggest.recent_uncategorized(lg.fact, lg.as_of)


def labeling_queue(spark, root):
    lg = open_ledger(spark, root)
    return suggest.labeling_queue(lg.fact, lg.votes)


def merge_rules(spark, root):
    t = open_ledger(spark, root).tables
    return suggest.merge_rules(t.category_rules, t.rule_proposals)


def category_from_history(spark, root):
    lg = open_ledger(spark, root)
    return suggest.category_from_history(lg.fact, lg.tables.category_rules)


# ---------------------------------------------------------------- review

def transaction_anomalies(spark, root):
    lg = open_ledger(spark, root)
    return review.transaction_anomalies(lg.fact, lg.as_of)


def duplicate_charges(spark, root):
    lg = open_ledger(spark, root)
    return review.duplicate_charges(lg.fact, lg.as_of)


def reversals(spark, root):
    lg = open_ledger(spark, root)
    return review.reversals(lg.fact, lg.as_of)


def review_queue(spark, root):
    lg = open_ledger(spark, root)
    return review.review_queue(lg.fact, lg.as_of)


def review_workflow(spark, root):
    lg = open_ledger(spark, root)
    return review.review_workflow(lg.fact, lg.as_of)


# ---------------------------------------------------------------- reconciliation and quality

def reconcile_outflows(spark, root):
    lg = open_ledger(spark, root)
    return quality.reconcile_outflows(lg.summary, lg.fact)


def reconciliation_summary(spark, root):
    lg = open_ledger(spark, root)
    return quality.reconciliation_summary(quality.reconcile_outflows(lg.summary, lg.fact))


def reconciled_reports(lg: Ledger) -> dict[str, DataFrame]:
    """The reports that the financial checks compare."""
    return {
        "fact": reconciliation.with_flows(lg.fact), "breakdown": quality.outflow_by_category(lg.fact), "budget": lg.summary,
        "flows": lg.flows, "cash": lg.cash,
        "trends": spending.category_spending_trends(lg.fact), "daily": lg.daily.withColumn("month", month_of("balance_date")),
        "worth": lg.worth, "property": lg.valuations}


def reconcile_financials(spark, root):
    return open_ledger(spark, root).financial_checks


def fix_order(spark, root):
    return quality.fix_order(open_ledger(spark, root).financial_checks)


def quality_blockers(spark, root):
    return quality.quality_blockers(open_ledger(spark, root).financial_checks)


def check_details(spark, root):
    return quality.check_details(open_ledger(spark, root).financial_checks)


def metric_drift(spark, root):
    lg = open_ledger(spark, root)
    return quality.metric_drift(lg.summary.withColumnRenamed("budget_month", "month"), lg.flows,
                                ["household_id", "month"], [("total_income", "income"), ("total_expenses", "expense")])


def health_reports(lg: Ledger) -> dict:
    """The reports the post-build health check looks at, with the date and
    value column checked, the minimum number of periods and the severity."""
    return {
        "transaction_fact": (lg.fact, "transaction_date", "transaction_amount", 30, "high"),
        "monthly_budget_summary": (lg.summary, "budget_month", "total_expenses", 3, "high"),
        "daily_balances": (lg.daily, "balance_date", "closing_balance", 30, "high"),
        "account_dimension": (lg.accounts, "last_date", "transaction_count", 1, "high"),
        "cash_flow_analysis": (lg.cash, "month", "net_flow", 3, "medium"),
        "net_worth": (lg.worth, "month", "net_worth", 3, "medium"),
        "vendor_spending": (merchants.vendor_spending(lg.fact, lg.as_of), "last_date", "lifetime", 1, "low"),
    }


def report_health(spark, root):
    lg = open_ledger(spark, root)
    households = lg.tables.ledger_rows.select("household_id").distinct()
    return quality.report_health(health_reports(lg), households, lg.as_of)


# ---------------------------------------------------------------- statement ingestion

def statement_manifest(spark, root):
    return qif.statement_manifest(open_ledger(spark, root).tables.statement_files)


def qif_record_parse(spark, root):
    return ingest.qif_record_parse(open_ledger(spark, root).tables.statement_files)


def budget_from_statements(spark, root):
    """Take the folder's statement files to each household's monthly budget, in new tables."""
    t = open_ledger(spark, root).tables
    folder = new_folder(spark, "statement-budget")
    landing, published = ingest.open_landing(spark, f"{folder}/landing", buckets=8), publish.open_published(spark, f"{folder}/ledger")
    return statement_budget.budget_from_statements(landing, published, t.statement_files, t.balance_anchors, t.category_rules)


def month_sequence(spark, root):
    return ingest.month_sequence(qif_record_parse(spark, root))


def ingest_statements(spark, root):
    """Load all statement files into new landing tables in the shared checkpoint folder."""
    landing = ingest.open_landing(spark, new_folder(spark, "landing"), buckets=8)
    ingest.load_statements(landing, open_ledger(spark, root).tables.statement_files)
    return landing.read()


def conform_transactions(spark, root):
    t = open_ledger(spark, root).tables
    return conform.conform_transactions({"ledger": t.ledger_rows, "patch": t.ledger_patches,
                                         "statement": ingest.ingest_statements(t.statement_files)})


# ---------------------------------------------------------------- outflow breakdowns

def outflows_breakdown(spark, root):
    lg = open_ledger(spark, root)
    return spending.outflows_breakdown(lg.fact, lg.as_of)


def top_outflow_drivers(spark, root):
    lg = open_ledger(spark, root)
    return spending.top_outflow_drivers(lg.fact, lg.as_of)


def outflow_alerts(spark, root):
    lg = open_ledger(spark, root)
    return spending.outflow_alerts(spending.outflows_breakdown(lg.fact, lg.as_of, months=18), lg.as_of)


# ---------------------------------------------------------------- scorecards

def executive_summary(spark, root):
    lg = open_ledger(spark, root)
    return scorecards.executive_summary(
        lg.summary, lg.cash, lg.performance, lg.worth, lg.fact, lg.as_of)


def health_scorecard(spark, root):
    lg = open_ledger(spark, root)
    return scorecards.health_scorecard(
        lg.summary, lg.cash, lg.worth,
        wealth.emergency_fund(lg.daily, lg.accounts, lg.summary, lg.as_of), lg.as_of)


def year_over_year(spark, root):
    lg = open_ledger(spark, root)
    return scorecards.year_over_year(lg.summary, lg.worth, lg.fact)


BUDGET_KPIS = [("total_income", True), ("total_expenses", False), ("net_cash_flow", True),
               ("savings_rate_pct", True)]


def kpi_panel(spark, root):
    lg = open_ledger(spark, root)
    start = dt.date(lg.as_of.year - 1, lg.as_of.month, 1)
    households = lg.tables.ledger_rows.select("household_id").distinct()
    return scorecards.kpi_panel(lg.summary, "budget_month", BUDGET_KPIS, start, lg.as_of, households)


def nightly_rebuild(spark, root):
    out = f"{checkpoint_dir(spark).rstrip('/')}/nightly-rebuild"
    return rebuild.nightly_rebuild(spark, root, out)


# Jobs that turn landing rows and files into the fact; all others report on it.
BUILD_JOBS = {"merge_extracts", "build_transaction_fact", "categorize_transactions", "statement_manifest",
              "qif_record_parse", "month_sequence", "ingest_statements", "conform_transactions",
              "budget_from_statements", "nightly_rebuild"}


def reports() -> dict[str, Callable[[SparkSession, str | Ledger], DataFrame]]:
    """Every report of this module by name."""
    return {name: job for name, job in globals().items()
            if inspect.isfunction(job) and job.__module__ == __name__ and name not in BUILD_JOBS | {"open_ledger"}
            and not name.startswith("_") and list(inspect.signature(job).parameters) == ["spark", "root"]}
