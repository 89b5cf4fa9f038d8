"""The nightly rebuild stages and checks every report."""

from __future__ import annotations

from ledgerlens import jobs
from ledgerlens.plans.rebuild import GATES, SHARED, nightly_rebuild


def test_every_report_is_staged_and_published(spark, tiny_root, tmp_path):
    steps = nightly_rebuild(spark, tiny_root, str(tmp_path)).collect()
    tables = {row["step"]: row["rows"] for row in steps if row["kind"] == "table"}
    assert set(tables) == set(jobs.reports()) >= {"financial_projections", "health_scorecard", "net_worth", "review_queue"}
    assert {row["step"] for row in steps if row["kind"] == "check"} == {*GATES, "duplicate_fact_keys"}
    assert all(row["published"] and row["passed"] for row in steps)
    run = spark.read.parquet(f"{tmp_path}/current").first()["run"]
    for name in ("financial_projections", "store_spending", "category_pivot"):
        report = jobs.reports()[name](spark, tiny_root)
        staged = spark.read.parquet(f"{run}/{name}").select(report.columns)
        assert tables[name] == report.count() > 0 and staged.exceptAll(report).isEmpty()


def test_shared_steps_are_the_reports_they_are_written_as(spark, tiny_root):
    ledger = jobs.Ledger(spark, tiny_root)
    marked = {attribute: spark.range(1) for attribute, name in SHARED.items() if name is not None}
    for attribute, rows in marked.items():
        setattr(ledger, attribute, rows)
    assert all(jobs.reports()[SHARED[attribute]](spark, ledger) is rows for attribute, rows in marked.items())
