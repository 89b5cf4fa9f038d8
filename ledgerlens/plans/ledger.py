"""Ledger build: merge extracts, quarantine, patches, categorise, balance.

The build shuffles the ledger once, by account. Deduplication (one row per
bank key, latest extract winning), rule matching on distinct match tuples,
the running balance and the anchor shift all run inside those account
partitions. Only accounts too large for one task are spread further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of, year_month
from ledgerlens.functions.text import blank_to_null
from ledgerlens.operators.balances import (ACCOUNT, TASK_ROWS, anchored_balance, balances_of_whole_accounts, gather_accounts, latest_anchor,
                                           running_balance)
from ledgerlens.operators.dedupe import latest_per_key
from ledgerlens.operators.rules import apply_rules, category_type, type_flags
from ledgerlens.session import stage

LEDGER_KEY = ["household_id", "bank_name", "account_name", "primary_key"]

FACT_COLUMNS = [
    "household_id", "bank_name", "account_name", "primary_key", "transaction_date", "line_number",
    "transaction_amount", "account_balance", "memo", "transaction_description", "transaction_type",
    "sender", "recipient", "category", "subcategory", "store", "category_type",
    "is_internal_transfer", "is_income_transaction", "is_property_transaction",
    "is_financial_service", "transaction_direction", "rule_id",
]

LEDGER_COLUMNS = [
    "household_id", "bank_name", "account_name", "extract_date", "line_number", "transaction_date",
    "transaction_amount", "memo", "transaction_description", "transaction_type", "sender",
    "recipient", "primary_key", "loaded_at",
]


def latest_extract_order() -> list[Column]:
    """Winner first: latest extract, then highest line number, then latest load.

    Copies that tie on all three (a re-delivered line) are ordered further so
    the choice never depends on task order: the copy that lacks fewest of date,
    amount and memo wins, then the smallest values, nulls last.
    """
    lacking = [F.col(c).isNull().cast("int") for c in ("transaction_date", "transaction_amount", "memo")]
    return [F.col("extract_date").desc_nulls_last(), F.col("line_number").desc_nulls_last(),
            F.col("loaded_at").desc_nulls_last(), (lacking[0] + lacking[1] + lacking[2]).asc(),
            F.col("transaction_date").asc_nulls_last(), F.col("transaction_amount").asc_nulls_last(),
            F.col("memo").asc_nulls_last(), F.col("transaction_description").asc_nulls_last(),
            F.col("transaction_type").asc_nulls_last(), F.col("sender").asc_nulls_last(),
            F.col("recipient").asc_nulls_last()]


def account_rows(rows: DataFrame) -> DataFrame:
    """Rows with a full account key (the key columns are never null; stating
    it once keeps every consumer's plan below its shuffle the same)."""
    ok = F.col("household_id").isNotNull() & F.col("bank_name").isNotNull() & F.col("account_name").isNotNull()
    return rows.filter(ok)


def merge_extracts(ledger: DataFrame) -> DataFrame:
    """One row per bank transaction key, taken from its latest extract.

    Keys are compared exactly. Rows with a null date or amount are kept.
    """
    return latest_per_key(ledger, LEDGER_KEY, latest_extract_order())


def duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Bank keys that one extract of a household holds more than once.

    Looks at the rows as they landed: after merging extracts no key could
    repeat. The same key in several extracts is an overlap and counts as none.
    Every household gets a row; ``passed`` is false when any key repeats, which
    fails the load.
    """
    key = ["household_id", "bank_name", "account_name", "primary_key"]
    repeated = ledger.groupBy(*key, "extract_date").count().filter("count > 1").groupBy(*key).agg(F.sum("count").alias("rows"))
    counts = repeated.groupBy("household_id").agg(F.count("*").alias("duplicate_keys"), F.sum("rows").alias("duplicate_rows"))
    smallest = F.row_number().over(Window.partitionBy("household_id").orderBy("primary_key"))
    samples = repeated.select("household_id", "primary_key").distinct().withColumn("rank", smallest).filter("rank <= 5") \
        .groupBy("household_id").agg(F.array_sort(F.collect_list("primary_key")).alias("sample_keys"))
    out = ledger.select("household_id").distinct().join(counts, "household_id", "left").join(samples, "household_id", "left")
    return out.select(
        "household_id", F.coalesce("duplicate_keys", F.lit(0)).alias("duplicate_keys"),
        F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"),
        F.coalesce("sample_keys", F.array().cast("array<string>")).alias("sample_keys"),
        F.col("duplicate_keys").isNull().alias("passed"))


def patch_date(text: Column) -> Column:
    """The date of a manual row: ``YYYYMMDD`` or ISO text, else null."""
    d = F.trim(text)
    return F.when(d.rlike(r"^\d{8}$"), F.try_to_date(d, "yyyyMMdd")).otherwise(F.try_to_date(d, "yyyy-MM-dd"))


def patch_rows(patches: DataFrame) -> DataFrame:
    """Manual loan rows shaped like ledger rows.

    The date is ``YYYYMMDD`` or ISO text; the memo doubles as description; the
    key is derived from ``patch_id`` and sorts in its order.
    """
    return patches.select(
        "household_id", "bank_name", "account_name",
        F.lit(None).cast("string").alias("extract_date"),
        "line_number",
        patch_date(F.col("date")).alias("transaction_date"),
        F.col("amount").cast("decimal(18,2)").alias("transaction_amount"),
        "memo",
        F.col("memo").alias("transaction_description"),
        F.lit(None).cast("string").alias("transaction_type"),
        F.lit(None).cast("string").alias("sender"),
        F.lit(None).cast("string").alias("recipient"),
        F.format_string("patch-%019d", F.col("patch_id")).alias("primary_key"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


@dataclass
class LedgerBuild:
    """Outputs of one ledger build."""

    fact: DataFrame
    quarantine: DataFrame


def build_fact(ledger: DataFrame, patches: DataFrame, anchors: DataFrame, rules: DataFrame,
               anchored: bool = True, materialize: bool = True, task_rows: int = TASK_ROWS) -> LedgerBuild:
    """Build the transaction fact.

    Per bank key the latest extract wins; rows without a date or amount go to
    quarantine; patches join their account; every row is categorised; the
    running balance is cumulated in fact order and shifted to the account's
    latest anchor. The fact keeps ``extract_date`` and ``running_balance`` for
    downstream ordering and unanchored views, and ``month`` for partitioning.

    Plan shape. The rows are shuffled once, by account: merging extracts,
    finding each row's rule and running balances all happen where the account
    is. Accounts with more than ``task_rows`` rows would not fit one task; each
    step shuffles theirs on its own key instead — the bank key, the match tuple,
    the account day. With ``materialize`` the result is written as Parquet to the
    session's checkpoint folder, and fact and quarantine are both read from it,
    so neither repeats the build.
    """
    raw = account_rows(ledger.select(*LEDGER_COLUMNS).unionByName(patch_rows(patches)))
    accounts = gather_accounts(raw, task_rows)
    known = latest_anchor(anchors if anchored else anchors.limit(0)).select("household_id", "bank_name", "a_account", "anchor_date", "anchor_balance")
    anchor_of = raw.select(*ACCOUNT).distinct().withColumn("a_account", F.lower(F.trim("account_name"))) \
        .join(known, ["household_id", "bank_name", "a_account"]).select(*ACCOUNT, "anchor_date", "anchor_balance")
    categorised = apply_rules(merge_extracts(accounts.whole), rules, tuple_source=raw, beside=accounts.beside)
    rows = balances_of_whole_accounts(categorised, accounts.beside(anchor_of))
    if accounts.split is not None:
        rows = rows.unionByName(_split_accounts(accounts.split, anchors, rules, anchored, materialize))
    if materialize:
        rows = stage(rows, "ledger")
    bad = F.col("transaction_date").isNull() | F.col("transaction_amount").isNull()
    fact = rows.filter(~bad).withColumns({
        "transaction_direction": F.when(F.col("transaction_amount") > 0, "Debit").otherwise("Credit"),
        "month": month_of("transaction_date"),
    })
    return LedgerBuild(fact=fact, quarantine=rows.filter(bad).select(*LEDGER_COLUMNS))


def _split_accounts(raw: DataFrame, anchors: DataFrame, rules: DataFrame, anchored: bool, materialize: bool) -> DataFrame:
    """The rows of large accounts, merged, categorised and with balances; no step holds a whole account in one task."""
    categorised = apply_rules(merge_extracts(raw), rules, tuple_source=raw)
    if materialize:
        # Balances read the rows several times.
        categorised = stage(categorised, "large-accounts")
    bad = F.col("transaction_date").isNull() | F.col("transaction_amount").isNull()
    good = categorised.filter(~bad)
    balanced = anchored_balance(good, anchors) if anchored else \
        running_balance(good).withColumn("account_balance", F.col("running_balance"))
    return balanced.unionByName(categorised.filter(bad), allowMissingColumns=True)


def transaction_fact(build: LedgerBuild) -> DataFrame:
    """The published fact columns."""
    return build.fact.select(*FACT_COLUMNS)


def categorize_transactions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Best rule for every ledger row, duplicates included (count kept)."""
    rows = account_rows(ledger)
    out = apply_rules(rows, rules, tuple_source=ledger)
    return out.select("household_id", "primary_key", "extract_date", "line_number", "rule_id",
                      "category", "subcategory", "store", "category_type", "is_internal_transfer",
                      "is_income_transaction", "is_property_transaction", "is_financial_service")


def account_type(name: Column) -> Column:
    """Account type from its name, first match, ignoring case."""
    n = F.lower(name)
    return (F.when(n.contains("homeloan") | n.contains("home_loan") | n.contains("mortgage"), "Mortgage")
            .when(n.contains("offset"), "Offset")
            .when(n.contains("card"), "Credit Card")
            .when(n.contains("saver") | n.contains("savings"), "Savings")
            .otherwise("Transaction"))


def account_dimension(fact: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row per account with type, asset/liability class, activity span.

    Mortgage and Credit Card accounts are liabilities unless the latest
    anchor's flags say otherwise; the anchor's flags then decide the class.
    """
    acc = fact.groupBy(*ACCOUNT).agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"))
    acc = acc.withColumn("account_type", account_type(F.col("account_name")))
    anchor = latest_anchor(anchors).select("household_id", "bank_name", "a_account", "is_asset",
                                           "is_liquid_asset", "is_loan", "is_debt",
                                           F.lit(True).alias("_has_anchor"))
    j = acc.withColumn("a_account", F.lower(F.trim("account_name"))).join(
        anchor, ["household_id", "bank_name", "a_account"], "left")
    derived_liab = F.col("account_type").isin("Mortgage", "Credit Card")
    has = F.coalesce(F.col("_has_anchor"), F.lit(False))
    liab = F.when(has, F.coalesce(F.col("is_loan"), F.lit(False)) | F.coalesce(F.col("is_debt"), F.lit(False))) \
        .otherwise(derived_liab)
    asset = F.when(has, F.coalesce(F.col("is_asset"), F.lit(False))).otherwise(~derived_liab)
    liquid = F.when(has, F.coalesce(F.col("is_liquid_asset"), F.lit(False))) \
        .otherwise(F.col("account_type").isin("Transaction", "Offset", "Savings"))
    return j.select(*ACCOUNT, "account_type", asset.alias("is_asset"), liab.alias("is_liability"),
                    liquid.alias("is_liquid"), "first_date", "last_date", "transaction_count")


def category_dimension(rules: DataFrame) -> DataFrame:
    """Distinct category tuples of the rules plus an ``Uncategorized`` member."""
    tuples = rules.select(
        "household_id", F.trim("category").alias("category"), F.trim("subcategory").alias("subcategory"),
        blank_to_null("store").alias("store"),
        blank_to_null("internal_indicator").alias("internal_indicator"),
    ).distinct()
    member = tuples.sparkSession.createDataFrame(
        [(None, "Uncategorized", "Uncategorized", None, None)],
        "household_id bigint, category string, subcategory string, store string, internal_indicator string")
    both = tuples.unionByName(member)
    key = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                   for c in ("household_id", "category", "subcategory", "store",
                                             "internal_indicator")]))
    out = both.withColumn("category_key", key) \
        .withColumn("category_type", category_type(F.col("category"), F.col("internal_indicator")))
    out = out.withColumns(type_flags())
    return out.select("household_id", "category_key", "category", "subcategory", "store",
                      "internal_indicator", "category_type", "is_internal_transfer",
                      "is_income_transaction", "is_property_transaction", "is_financial_service")


def latest_complete_month(fact: DataFrame) -> DataFrame:
    """Per household, the last month whose data is complete.

    That is the month of the latest date if that date is a month end, else
    the month before.
    """
    m = fact.groupBy("household_id").agg(F.max("transaction_date").alias("max_date"))
    start = F.trunc("max_date", "month")
    complete = F.when(F.last_day("max_date") == F.col("max_date"), start).otherwise(F.add_months(start, -1))
    return m.select("household_id", "max_date", complete.alias("complete_month"),
                    year_month(complete).alias("complete_year_month"))


def unanchored_ledger(ledger: DataFrame, patches: DataFrame) -> DataFrame:
    """Merged ledger rows and patches with their plain running balance per
    account (no categorisation, no anchor shift), plus ``account_type``."""
    from ledgerlens.operators.balances import running_balance
    rows = account_rows(ledger.select(*LEDGER_COLUMNS).unionByName(patch_rows(patches)))
    merged = merge_extracts(rows)
    good = merged.filter(F.col("transaction_date").isNotNull() & F.col("transaction_amount").isNotNull())
    return running_balance(good).withColumn("account_type", account_type(F.col("account_name")))
