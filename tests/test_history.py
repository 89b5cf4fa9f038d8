"""Stored account versions: late statements, reruns and untouched parts.

Accounts, dates and balances are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from ledgerlens.plans import history
from ledgerlens.sources.tables import read_table

ANCHORS = ("anchor_id bigint, household_id bigint, bank_name string, account_name string, specific_date date, "
           "account_balance decimal(18,2), is_asset boolean, is_liquid_asset boolean, is_loan boolean, is_homeloan boolean, is_debt boolean")


def anchor(number: int, day: int, asset: bool | None, name: str = "Saver", household: int = 1) -> tuple:
    return number, household, "Bank", name, dt.date(2024, 1, day), Decimal("5.00"), asset, asset, False, False, False


def table(spark, rows):
    return spark.createDataFrame(rows, ANCHORS)


def spans(frame) -> list[tuple]:
    return sorted((row["household_id"], row["valid_from"].day, row["valid_to"] and row["valid_to"].day, row["is_asset"]) for row in frame.collect())


def test_late_statement_splits_a_version(spark, tmp_path):
    stored = history.open_history(spark, f"{tmp_path}/history")
    first = [anchor(1, 1, True), anchor(2, 9, True, "SAVER"), anchor(3, 20, False), anchor(4, 3, None, household=2)]
    assert history.update_history(stored, table(spark, first))
    assert spans(history.versions(stored.read())) == [(1, 1, 20, True), (1, 20, None, False), (2, 3, None, None)]
    before = stored.files_of_parts()

    # Day 5 disagrees with days 1 and 9, which was not a version of its own before.
    changed = history.update_history(stored, table(spark, [anchor(5, 5, False)]))
    assert spans(history.versions(stored.read())) == [
        (1, 1, 5, True), (1, 5, 9, False), (1, 9, 20, True), (1, 20, None, False), (2, 3, None, None)]
    after = stored.files_of_parts()
    assert len(changed) == 1 and [part for part in after if after[part] != before[part]] == changed


def test_rerun_and_overruled_anchor_write_nothing(spark, tmp_path):
    stored = history.open_history(spark, f"{tmp_path}/history")
    rows = [anchor(7, 1, True), anchor(8, 2, False)]
    history.update_history(stored, table(spark, rows))
    assert history.update_history(stored, table(spark, [*rows, *rows, anchor(3, 1, False)])) == []
    assert stored.version == 1
    history.update_history(stored, table(spark, [anchor(9, 1, False)]))
    assert spans(history.versions(stored.read())) == [(1, 1, None, False)]


def test_any_order_of_arrival_gives_the_full_history(spark, data_dir, tmp_path):
    anchors = read_table(spark, os.path.join(data_dir, "odd"), "balance_anchors")
    days = [anchor(100 + k, 1 + k * 7 % 28, random.Random(k).choice([True, False, None]), household=k % 3) for k in range(60)]
    anchors = anchors.unionByName(table(spark, days))
    stored = history.open_history(spark, f"{tmp_path}/history", buckets=4)
    for turn in range(3):
        history.update_history(stored, anchors.where(f"xxhash64(anchor_id, specific_date) % 3 = {turn} - 1"))
    history.update_history(stored, anchors)
    found, expected = history.versions(stored.read()), history.account_history(anchors)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and expected.count() > 30
