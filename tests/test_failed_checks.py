"""Hand-computed cases of the reports on failed checks. All figures are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import quality

MAY, JUNE, JULY = (dt.date(2024, month, 1) for month in (5, 6, 7))
COLUMNS = ("household_id bigint, month date, domain string, check_name string, left_value double, right_value double, "
           "delta double, pass boolean")


@pytest.fixture(scope="module")
def checks(spark):
    """July has no report yet, so none of its checks has a result; June is the latest month to look at."""
    rows = [
        (1, MAY, "outflows", "old", 900.0, 0.0, 900.0, False),
        (1, JUNE, "yoy", "jump", 10.0, 40.0, -30.0, False),
        (1, JUNE, "outflows", "total", 130.0, 100.0, 30.0, False),
        (1, JUNE, "report_vs_fact", "income", 25_000.0, 1_000.0, 24_000.0, False),
        (1, JUNE, "ratios", "share", 1.0, 1.0, 0.0, True),
        (1, JULY, "outflows", "total", None, 80.0, None, None),
        (2, MAY, "ratios", "share", 0.5, 0.5, 0.0, True),
        (2, MAY, "property", "value", None, None, None, None),
        (3, MAY, "property", "value", None, None, None, None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_largest_difference_comes_first(checks):
    found = quality.fix_order(checks).orderBy("fix_rank").collect()
    # Two differences of 30 tie; outflows weigh more than a yearly jump.
    assert [(row["household_id"], row["month"], row["fix_rank"], row["check_name"]) for row in found] == [
        (1, JUNE, 1, "income"), (1, JUNE, 2, "total"), (1, JUNE, 3, "jump")]


def test_failures_are_listed_under_what_to_inspect(checks):
    found = {(row["entity_type"], row["check_name"]) for row in quality.check_details(checks).collect()}
    assert found == {("account", "income"), ("cross_domain", "income"), ("category", "total"), ("cross_domain", "jump")}


def test_blockers_rank_by_severity_and_impact(checks):
    found = quality.quality_blockers(checks).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [
        (1, "report_vs_fact", 1, 24_000.0, "HIGH", 1), (1, "outflows", 1, 30.0, "MEDIUM", 2), (1, "yoy", 1, 30.0, "MEDIUM", 3)]


def test_no_checks(checks):
    for report in (quality.fix_order, quality.check_details, quality.quality_blockers):
        assert report(checks.limit(0)).count() == 0
