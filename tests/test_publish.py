"""A ledger is published only if it passes its checks. Accounts and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_ledger_cases import ANCHORS, RULES, build, row

from ledgerlens import jobs
from ledgerlens.plans import publish


def test_broken_balance_leaves_the_old_fact(spark, tmp_path):
    published = publish.open_published(spark, f"{tmp_path}/ledger")
    anchors, rules = spark.createDataFrame([], ANCHORS), spark.createDataFrame([], RULES)
    rows = [row("k1", dt.date(2024, 1, 9), 100), row("k2", dt.date(2024, 2, 5), -30), row("bad", None, 1)]
    publish.publish_build(published, build(spark, rows), anchors, rules, "first")
    assert published.quarantine.read().count() == 1 and set(published.fact.files_of_parts()) == {"2024-01", "2024-02"}

    later = build(spark, [*rows, row("k3", dt.date(2024, 2, 6), -5)])
    for wrong, words in ((later.fact.withColumn("account_balance", F.col("account_balance") + F.col("line_number") * (F.col("primary_key") == "k2").cast("int")),
                          "broken balances"),
                         (later.fact.withColumn("category", F.lit("Unheard of")), "3 orphan keys")):
        with pytest.raises(publish.LedgerCheckError, match=words):
            publish.publish_build(published, publish.ledger.LedgerBuild(wrong, later.quarantine), anchors, rules, "second")
        assert published.fact.last_batch == "first" and published.fact.read().count() == 2

    publish.publish_build(published, later, anchors, rules, "second")
    balances = {one["primary_key"]: one["account_balance"] for one in published.fact.read().collect()}
    assert balances == {"k1": Decimal(100), "k2": Decimal(70), "k3": Decimal(65)} and published.accounts.read().count() == 1


def test_reports_share_the_fact_until_files_change(spark, tiny_root, tmp_path):
    root = f"{tmp_path}/tables"
    shutil.copytree(tiny_root, root)
    for folder, _, _ in os.walk(root):
        os.chmod(folder, 0o755)  # the copied tables may be read-only
    first = jobs.Ledger(spark, root)
    rows, version = first.fact.count(), first.published.fact.version
    assert jobs.Ledger(spark, root).fact.count() == rows and first.published.fact.version == version == 1
    patches = spark.read.parquet(f"{root}/ledger_patches.parquet").limit(1).select(
        F.lit(-1).cast("bigint").alias("patch_id"), *[name for name in first.tables.ledger_patches.columns if name != "patch_id"])
    more = f"{tmp_path}/more"
    patches.unionByName(first.tables.ledger_patches).coalesce(1).write.parquet(more)
    shutil.copytree(more, f"{root}/ledger_patches.parquet.new")
    shutil.move(f"{root}/ledger_patches.parquet", f"{tmp_path}/old")
    shutil.move(f"{root}/ledger_patches.parquet.new", f"{root}/ledger_patches.parquet")
    second = jobs.Ledger(spark, root)
    assert second.fact.count() == rows + 1 and second.published.fact.version == 2
