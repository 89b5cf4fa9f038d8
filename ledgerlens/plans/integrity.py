"""Integrity checks on the published fact and dimensions, and activity
snapshots: constraint counts, orphan keys, balance continuity."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit
from ledgerlens.operators.balances import ACCOUNT, DAY, TASK_ROWS, fact_order, gather_accounts, within_day_order
from ledgerlens.session import stage

DIRECTIONS = ["Debit", "Credit"]
CATEGORY_TYPES = ["Internal", "Capital", "Income", "Financial", "Unclassified", "Expense"]
FACT_NOT_NULL = ["household_id", "account_name", "transaction_date", "transaction_amount", "category"]
FACT_KEY = ["household_id", "bank_name", "account_name", "primary_key"]
EARLIEST_DATE = "2000-01-01"


def constraint_violations(fact: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """One row per declared constraint with its violation count.

    Every row-level constraint of the fact is counted in a single aggregation
    pass; unique keys are counted from one grouped pass per key. Each
    constraint yields a row even when it passes.
    """
    asof = as_of_lit(as_of)
    checks = []  # (table, constraint, column, count expression)
    for c in FACT_NOT_NULL:
        checks.append(("fact", "not_null", c, F.count_if(F.col(c).isNull())))
    checks.append(("fact", "accepted_values", "transaction_direction",
                   F.count_if(~F.coalesce(F.col("transaction_direction").isin(DIRECTIONS), F.lit(False)))))
    checks.append(("fact", "accepted_values", "category_type",
                   F.count_if(~F.coalesce(F.col("category_type").isin(CATEGORY_TYPES), F.lit(False)))))
    in_range = (F.col("transaction_date") >= F.lit(EARLIEST_DATE).cast("date")) & (F.col("transaction_date") <= asof)
    checks.append(("fact", "date_range", "transaction_date", F.count_if(~F.coalesce(in_range, F.lit(False)))))
    row_level = fact.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (*_, expr) in enumerate(checks)])
    long = row_level.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(k).alias("constraint_name"), F.lit(c).alias("column_name"),
                 F.col(f"c{i}").alias("violations"))
        for i, (t, k, c, _) in enumerate(checks)])).alias("v")).select("v.*")

    def unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                           .alias("violations")).select(
            F.lit(table).alias("table_name"),
            F.lit("unique" if len(keys) == 1 else "composite_unique").alias("constraint_name"),
            F.lit(",".join(keys)).alias("column_name"), "violations")

    out = long.unionByName(unique(fact, "fact", FACT_KEY)).unionByName(unique(accounts, "account_dimension", ACCOUNT))
    return out.withColumn("passed", F.col("violations") == 0)


def orphan_keys(fact: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact rows without an account-dimension row or a category member.

    A row needs its account key, and its category tuple under its own household
    or the shared (null) household. The distinct keys are looked up first; only
    rows whose key is missing are fetched.
    """
    members = categories.select(F.col("household_id").alias("c_household_id"), F.col("category").alias("c_category"),
                                F.col("subcategory").alias("c_subcategory"), F.col("store").alias("c_store"))
    own = members.filter(F.col("c_household_id").isNotNull())
    shared = members.filter(F.col("c_household_id").isNull()).drop("c_household_id").distinct()
    tuple_eq = ((F.col("category") == F.col("c_category")) & (F.col("subcategory") == F.col("c_subcategory"))
                & F.col("store").eqNullSafe(F.col("c_store")))
    category = ["household_id", "category", "subcategory", "store"]
    no_account = fact.select(*ACCOUNT).distinct().join(accounts.select(*ACCOUNT), ACCOUNT, "left_anti")
    no_category = fact.select(*category).distinct().join(own, (F.col("household_id") == F.col("c_household_id")) & tuple_eq, "left_anti") \
        .join(shared, tuple_eq, "left_anti")
    return _rows_with(fact, no_account, ACCOUNT).select(*FACT_KEY, F.lit("account").alias("dimension")).unionByName(
        _rows_with(fact, no_category, category).select(*FACT_KEY, F.lit("category").alias("dimension")))


def _rows_with(fact: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows with one of the ``keys``, nulls included. The keys are written first, so that few of them move no fact row."""
    found = stage(keys.toDF(*(f"_k_{name}" for name in columns)), "missing-keys")
    return fact.join(found, reduce(and_, (F.col(name).eqNullSafe(F.col(f"_k_{name}")) for name in columns)), "left_semi")


def repeated_keys(fact: DataFrame) -> DataFrame:
    """Fact keys that occur more than once, with their ``count``.

    Hashes of the keys are counted first; only rows whose hash repeats are compared in full.
    """
    hashed = F.xxhash64(*FACT_KEY)
    repeated = stage(fact.groupBy(hashed.alias("_hash")).count().filter("count > 1").select("_hash"), "repeated-hashes")
    return fact.select(*FACT_KEY, hashed.alias("_hash")).join(repeated, "_hash", "left_semi").groupBy(*FACT_KEY).count().filter("count > 1")


def balance_continuity(fact: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows whose previous balance plus amount misses the balance by more
    than a cent, within each account in fact order.

    Rows are gathered by account. For accounts with more than ``task_rows``
    rows the previous balance is looked up per account day instead, so no task
    holds such an account.
    """
    accounts = gather_accounts(fact.select(*FACT_KEY, "transaction_date", "extract_date", "line_number", "transaction_amount",
                                           "account_balance"), task_rows)
    rows = accounts.whole.withColumn(
        "previous_balance", F.lag("account_balance").over(Window.partitionBy(*ACCOUNT).orderBy(*fact_order())))
    if accounts.split is not None:
        rows = rows.unionByName(_previous_by_day(accounts.split))
    diff = (F.col("previous_balance") + F.col("transaction_amount") - F.col("account_balance")).cast("decimal(18,2)")
    return rows.filter(F.col("previous_balance").isNotNull() & (F.abs(diff) > F.lit(0.01))).select(
        *FACT_KEY, "transaction_date", "previous_balance", "transaction_amount", "account_balance",
        diff.alias("difference"))


def _previous_by_day(fact: DataFrame) -> DataFrame:
    """Add ``previous_balance``: inside a day the previous row's balance, for a
    day's first row the closing balance of the account's previous active day,
    taken from a day-level table."""
    within = Window.partitionBy(*DAY).orderBy(*within_day_order())
    rows = fact.withColumn("_prev_in_day", F.lag("account_balance").over(within))
    order_key = F.struct(F.col("extract_date").isNotNull(), F.col("extract_date"), F.col("line_number"),
                         F.col("primary_key"))
    days = fact.groupBy(*DAY).agg(F.max_by("account_balance", order_key).alias("_close"))
    days = days.select(*DAY, F.lag("_close").over(Window.partitionBy(*ACCOUNT).orderBy("transaction_date"))
                       .alias("_prev_day_close"))
    return rows.join(days, DAY, "left").withColumn(
        "previous_balance", F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_close"))).drop("_prev_in_day", "_prev_day_close")


def periodic_snapshot(fact: DataFrame, start, end) -> DataFrame:
    """Account x day x category activity in ``[start, end]``, plus one zero
    row (category null) for each idle account day from the account's first
    date.

    Active days are aggregated directly; idle days come from exploding the gap
    after each active day up to the next one (or ``end``), so no calendar is
    joined and nothing leaves the account partition.
    """
    lo, hi = as_of_lit(start), as_of_lit(end)
    active = fact.filter((F.col("transaction_date") >= lo) & (F.col("transaction_date") <= hi)) \
        .groupBy(*ACCOUNT, F.col("transaction_date").alias("snapshot_date"), "category").agg(
            F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
            F.sum("transaction_amount").cast("decimal(18,2)").alias("amount_sum"),
            F.avg("transaction_amount").cast("decimal(18,2)").alias("amount_mean"),
            F.max("account_balance").cast("decimal(18,2)").alias("max_balance"),
            F.count_if(F.col("transaction_amount") < 0).cast("bigint").alias("debit_count"),
            F.count_if(F.col("transaction_amount") > 0).cast("bigint").alias("credit_count"))
    days = fact.filter(F.col("transaction_date") <= hi).select(*ACCOUNT, "transaction_date").distinct()
    w = Window.partitionBy(*ACCOUNT).orderBy("transaction_date")
    gaps = days.withColumns({
        "_from": F.greatest(F.date_add("transaction_date", 1), lo),
        "_to": F.coalesce(F.date_sub(F.lead("transaction_date").over(w), 1), hi),
    }).filter(F.col("_from") <= F.col("_to"))
    idle = gaps.select(*ACCOUNT, F.explode(F.sequence("_from", "_to")).alias("snapshot_date")).select(
        *ACCOUNT, "snapshot_date", F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("bigint").alias("transaction_count"), F.lit(0).cast("decimal(18,2)").alias("amount_sum"),
        F.lit(None).cast("decimal(18,2)").alias("amount_mean"), F.lit(None).cast("decimal(18,2)").alias("max_balance"),
        F.lit(0).cast("bigint").alias("debit_count"), F.lit(0).cast("bigint").alias("credit_count"))
    return active.unionByName(idle)


def compat_views(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """The fact with the account type, under the short names older
    dashboards read (account and bank as ``acct`` and ``bank``, signed
    ``amt`` and ``bal``, month text)."""
    acc = accounts.select(*ACCOUNT, "account_type", "is_liability")
    j = fact.join(acc, ACCOUNT, "left")
    return j.select(
        "household_id", F.col("bank_name").alias("bank"), F.col("account_name").alias("acct"),
        F.col("primary_key").alias("txn_id"), F.col("transaction_date").alias("txn_date"),
        F.date_format("transaction_date", "yyyy-MM").alias("txn_month"),
        F.col("transaction_amount").alias("amt"), F.col("account_balance").alias("bal"),
        F.col("memo").alias("description"), F.col("category").alias("cat"), F.col("subcategory").alias("subcat"),
        "store", F.col("category_type").alias("cat_type"), F.col("account_type").alias("acct_type"),
        F.col("is_liability").alias("is_liab"))
