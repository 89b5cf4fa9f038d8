"""Memo normalisation, fuzzy matching, rule merging and the memo classifier.

Memos, patterns and categories below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import suggest


def test_jaccard_of_shared_words(spark):
    unknown = spark.createDataFrame([(1, "ALPHA BETA GAMMA")], "household_id bigint, normalized string")
    votes = spark.createDataFrame([(1, "ALPHA BETA DELTA", "Shopping", "Gifts", None)],
                                  "household_id bigint, normalized string, category string, subcategory string, "
                                  "store string")
    row = suggest.fuzzy_memo_matches(unknown, votes).collect()[0]
    assert row["known"] == "ALPHA BETA DELTA" and row["overlap"] == 2 and abs(row["jaccard"] - 0.5) < 1e-12


def test_normalised_memos_ignore_case_spacing_and_receipts(spark):
    df = spark.createDataFrame([(1, "  Corner Market Receipt 123 "), (1, "CORNER   market receipt 98765"),
                                (1, "Café Card 4444 Date 03 Mar 2024")], "household_id bigint, memo string")
    out = {r["memo"]: r["normalized"] for r in suggest.normalize_memos(df).collect()}
    assert out["  Corner Market Receipt 123 "] == out["CORNER   market receipt 98765"] == "CORNER MARKET"
    assert out["Café Card 4444 Date 03 Mar 2024"] == "CAFÉ"


def test_merge_rules_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = jobs.LedgerTables(spark, root)
    once = suggest.merge_rules(t.category_rules, t.rule_proposals)
    assert once.select("rule_id").distinct().count() == once.count()
    again = suggest.merge_rules(once.drop("is_new"), t.rule_proposals)
    assert again.filter("is_new").count() == 0
    assert once.filter(~F.col("is_new")).count() == t.category_rules.count()


def test_classifier_holdout_accuracy(spark, data_dir):
    fact = jobs.Ledger(spark, os.path.join(data_dir, "sf0.01")).fact
    row = suggest.holdout_accuracy(fact).collect()[0]
    assert row["rows"] > 100
    assert row["accuracy"] >= 0.9


def test_predictions_cover_uncategorised_rows(spark, data_dir):
    lg = jobs.Ledger(spark, os.path.join(data_dir, "sf0.01"))
    pred = suggest.category_from_history(lg.fact, lg.tables.category_rules)
    targets = lg.fact.filter((F.col("category") == "Uncategorized") & (F.trim("memo") != ""))
    assert pred.count() == targets.count()
    assert pred.filter(F.col("predicted_category").isNull()).count() == 0
    assert pred.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
