"""The nightly rebuild: landing rows to the published star schema and reports.

The fact is built once and written (partitioned by month) to a staging
folder; every later table reads that written copy, so the lineage is cut
after the expensive build and a lost executor only re-reads Parquet. The
tables that many reports share come next and are read back as well, then
every report of ``ledgerlens.jobs``. The run publishes — writes a ``current``
pointer naming the staging folder — only when no high-severity check failed:
no orphan keys, no balance breaks, no repeated fact keys, no violated
constraint, no reports that disagree, no critical reconciliation failure and
no blocking report-health check. A report without rows is a medium failure,
since a ledger may lack what it is about.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import as_of_lit
from ledgerlens.session import FREE_SHUFFLES, OPEN_FILES, setting, stage

# Steps of ``jobs.Ledger`` that several reports read, in the order in which they build on each other, and
# the report that shows each; None if no report shows it as it is.
SHARED = {"accounts": "account_dimension", "categories": "category_dimension", "complete": "latest_complete_month",
          "daily": "daily_balances", "summary": "monthly_budget_summary", "valuations": "property_valuations",
          "flows": "income_vs_expense", "cash": "cash_flow_analysis", "worth": "net_worth", "performance": "account_performance",
          "mortgage": "mortgage_monthly", "recurring": "recurring_transactions", "stores": "store_spending",
          "votes": "memo_category_votes", "fuzzy": None, "high_value": "high_value_uncategorized",
          "financial_checks": "reconcile_financials"}
# Reports that list failures, and which of their rows block publishing.
GATES = {"orphan_keys": "true", "balance_continuity": "true", "constraint_violations": "not passed",
         "metric_drift": "true", "quality_blockers": "severity = 'CRITICAL'", "report_health": "blocks_publish"}
# Reports that are empty when nothing is wrong.
MAY_BE_EMPTY = {*GATES, "duplicate_keys", "fix_order", "check_details"}
# Reports written at the same time; most are too small to fill a cluster.
WRITERS = 6


def nightly_rebuild(spark: SparkSession, root: str, out_dir: str, as_of=None) -> DataFrame:
    """Run the rebuild over the tables in ``root`` into ``out_dir`` and
    return one row per staged table (rows written) and per gate check, with
    the publish decision."""
    from ledgerlens import jobs
    from ledgerlens.plans import integrity, ledger

    run = f"{out_dir.rstrip('/')}/runs/{uuid.uuid4().hex}"
    lg = jobs.Ledger(spark, root, as_of)
    t = lg.tables
    build = ledger.build_fact(t.ledger_rows, t.ledger_patches, t.balance_anchors, t.category_rules)
    with setting(spark, OPEN_FILES, "64"):
        build.fact.write.mode("overwrite").partitionBy("month").parquet(f"{run}/transaction_fact")
    build.quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    fact = spark.read.parquet(f"{run}/transaction_fact")
    staged = jobs.Ledger(spark, root, lg.as_of,
                         build=ledger.LedgerBuild(fact=fact, quarantine=spark.read.parquet(f"{run}/quarantine")))
    asof = staged.as_of

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    read = {}
    for attribute, name in SHARED.items():
        rows = getattr(staged, attribute)
        if name is None:
            setattr(staged, attribute, stage(rows, attribute))
        else:
            read[name] = write(name, rows)
            setattr(staged, attribute, read[name])
    others = {name: report for name, report in jobs.reports().items() if name not in read}
    # Set once for all writers, since some reports write steps of their own.
    with setting(spark, FREE_SHUFFLES, "true"), ThreadPoolExecutor(WRITERS) as writers:
        written = writers.map(lambda name: write(name, others[name](spark, staged)), others)
        read.update(zip(others, written, strict=True))

    counts = []
    for name, df in read.items():
        n = df.count()
        counts.append((name, "table", n, n > 0 or name in MAY_BE_EMPTY, "medium"))
    checks = {name: read[name].where(failed) for name, failed in GATES.items()}
    checks["duplicate_fact_keys"] = integrity.repeated_keys(fact)
    for name, df in checks.items():
        n = df.count()
        counts.append((name, "check", n, n == 0, "high"))
    publish = all(ok for _, kind, _, ok, sev in counts if sev == "high")
    if publish:
        spark.createDataFrame([(run, str(asof))], "run string, as_of string") \
            .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/current")
    rows = [(name, kind, int(n), bool(ok), sev, publish) for name, kind, n, ok, sev in counts]
    return spark.createDataFrame(rows, "step string, kind string, rows bigint, passed boolean, severity string, "
                                       "published boolean").withColumn("as_of", as_of_lit(asof))
