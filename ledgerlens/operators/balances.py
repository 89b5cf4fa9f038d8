"""Running and anchored account balances, and dense daily balance series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit
from ledgerlens.operators.dedupe import latest_per_key
from ledgerlens.session import stage
from ledgerlens.sources.stored import StoredTable, bucket_of

ACCOUNT = ["household_id", "bank_name", "account_name"]
# Ledger rows that one task takes at a time.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class AccountRows:
    """Rows of a ledger, told apart by the size of their accounts.

    ``whole`` holds every account in one of ``partitions`` partitions, so that steps by
    account need no further shuffle. ``split`` holds the rows of accounts that are
    too large for one task, in no order, or is None if there are none.
    """

    whole: DataFrame
    split: DataFrame | None
    partitions: int

    def beside(self, accounts: DataFrame, columns: Sequence[str] = ACCOUNT) -> DataFrame:
        """``accounts`` brought to the partitions in which ``whole`` has the same accounts."""
        return accounts.repartition(self.partitions, *columns)


def gather_accounts(rows: DataFrame, task_rows: int = TASK_ROWS) -> AccountRows:
    """Shuffle ``rows`` once, by account, except those of accounts with more than ``task_rows`` rows."""
    sizes = rows.groupBy(*ACCOUNT).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, (total or 0) // task_rows + 1)
    split = None
    if (largest or 0) > task_rows:
        large = F.broadcast(sizes.filter(F.col("count") > task_rows).select(*ACCOUNT))
        rows, split = (rows.join(large, ACCOUNT, how) for how in ("left_anti", "left_semi"))
    return AccountRows(rows.repartition(partitions, *ACCOUNT), split, partitions)


def fact_order() -> list[Column]:
    """Order of rows inside an account: date, extract, line, key."""
    return [F.col("transaction_date").asc(), F.col("extract_date").asc_nulls_first(),
            F.col("line_number").asc(), F.col("primary_key").asc()]


def latest_anchor(anchors: DataFrame) -> DataFrame:
    """Each account's latest known balance (account name compared without case;
    ties on the date go to the highest ``anchor_id``)."""
    keyed = anchors.withColumn("a_account", F.lower(F.trim("account_name")))
    best = latest_per_key(keyed, ["household_id", "bank_name", "a_account"],
                          [F.col("specific_date").desc(), F.col("anchor_id").desc()])
    return best.select("household_id", "bank_name", "a_account",
                       F.col("specific_date").alias("anchor_date"),
                       F.col("account_balance").alias("anchor_balance"),
                       "anchor_id", "is_asset", "is_liquid_asset", "is_loan", "is_homeloan", "is_debt")


DAY = [*ACCOUNT, "transaction_date"]


def within_day_order() -> list[Column]:
    """Order of rows inside one account day (the rest of the fact order)."""
    return [F.col("extract_date").asc_nulls_first(), F.col("line_number").asc(), F.col("primary_key").asc()]


def running_balance(df: DataFrame) -> DataFrame:
    """Add ``running_balance``: cumulative amount per account in fact order.

    Computed as a segmented prefix sum so no task ever holds a whole
    account: rows are summed within their account day, each day gets the
    total of the account's earlier days from a day-level window (one row per
    account day), and the two are added. An account with a very large share
    of all rows is spread over as many tasks as it has days.
    """
    local_w = Window.partitionBy(*DAY).orderBy(*within_day_order()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum("transaction_amount").over(local_w))
    days = df.groupBy(*DAY).agg(F.sum("transaction_amount").alias("_day_sum"))
    before_w = Window.partitionBy(*ACCOUNT).orderBy("transaction_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*DAY, F.coalesce(F.sum("_day_sum").over(before_w), F.lit(0)).alias("_before"))
    out = local.join(offsets, DAY, "left")
    return out.withColumn("running_balance", (F.col("_before") + F.col("_local")).cast("decimal(18,2)")) \
        .drop("_before", "_local")


def anchored_balance(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``running_balance`` and ``account_balance``.

    The whole series of an account is shifted so that its balance at the last
    row on or before the latest anchor's date equals the anchor balance (a
    running total of 0 when no row precedes it); an account without an anchor
    is not shifted. The running total at the anchor is the plain sum of the
    account's amounts dated on or before the anchor date, so it is an
    aggregation, not a window over the account.
    """
    a_side = latest_anchor(anchors).select("household_id", "bank_name", "a_account", "anchor_date", "anchor_balance")
    with_anchor = df.withColumn("a_account", F.lower(F.trim("account_name"))).join(
        a_side, on=["household_id", "bank_name", "a_account"], how="left").drop("a_account")
    at_anchor = with_anchor.filter(F.col("transaction_date") <= F.col("anchor_date")).groupBy(*ACCOUNT).agg(
        F.sum("transaction_amount").alias("_at_anchor"))
    ran = running_balance(with_anchor).join(at_anchor, ACCOUNT, "left")
    shift = F.when(F.col("anchor_balance").isNull(), F.lit(0)) \
        .otherwise(F.col("anchor_balance") - F.coalesce(F.col("_at_anchor"), F.lit(0)))
    return ran.withColumn("account_balance", (F.col("running_balance") + shift).cast("decimal(18,2)")) \
        .drop("anchor_date", "anchor_balance", "_at_anchor")


def balances_of_whole_accounts(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """The columns of ``anchored_balance`` for rows that are gathered by account.

    ``anchors`` has ``anchor_date`` and ``anchor_balance`` for each account that has
    an anchor. Rows without a date or amount count for nothing and get no balance.
    """
    counted = F.when(F.col("transaction_date").isNotNull(), F.col("transaction_amount"))
    account = Window.partitionBy(*ACCOUNT).orderBy(*fact_order())
    up_to_row = account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_rows = account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ran = rows.join(anchors, ACCOUNT, "left").withColumns({
        "running_balance": F.when(counted.isNotNull(), F.sum(counted).over(up_to_row)).cast("decimal(18,2)"),
        "_at_anchor": F.sum(F.when(F.col("transaction_date") <= F.col("anchor_date"), counted)).over(all_rows)})
    shift = F.when(F.col("anchor_balance").isNull(), F.lit(0)) \
        .otherwise(F.col("anchor_balance") - F.coalesce(F.col("_at_anchor"), F.lit(0)))
    return ran.withColumn("account_balance", (F.col("running_balance") + shift).cast("decimal(18,2)")) \
        .drop("anchor_date", "anchor_balance", "_at_anchor")


def day_summary(fact: DataFrame, as_of) -> DataFrame:
    """One row per account and active day up to ``as_of``: closing balance
    of the day's last row in fact order, count, debit and credit totals, and
    ``_change`` against the previous active day's closing (0 on the first)."""
    asof = as_of_lit(as_of)
    rows = fact.filter(F.col("transaction_date") <= asof)
    order_key = F.struct(F.col("extract_date").isNotNull(), F.col("extract_date"),
                         F.col("line_number"), F.col("primary_key"))
    day = rows.groupBy(*ACCOUNT, "transaction_date").agg(
        F.max_by("account_balance", order_key).alias("closing_balance"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        F.coalesce(F.sum(F.when(F.col("transaction_amount") < 0, F.col("transaction_amount"))), F.lit(0))
         .cast("decimal(18,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("transaction_amount") > 0, F.col("transaction_amount"))), F.lit(0))
         .cast("decimal(18,2)").alias("credit_total"),
    )
    w = Window.partitionBy(*ACCOUNT).orderBy("transaction_date")
    prev_close = F.lag("closing_balance").over(w)
    return day.withColumns({
        "_next": F.lead("transaction_date").over(w),
        "_change": F.coalesce(F.col("closing_balance") - prev_close, F.lit(0)).cast("decimal(18,2)"),
    })


def densify(days: DataFrame, as_of) -> DataFrame:
    """Dense account x day rows from day summaries: each active day covers
    itself and the idle days up to the next active day (or ``as_of``) by
    exploding a short date sequence, so no calendar is joined and nothing
    leaves the account partition. Idle days carry the closing balance with
    zero activity."""
    asof = as_of_lit(as_of)
    spread = days.withColumn("_until", F.coalesce(F.date_sub("_next", 1), asof)) \
        .withColumn("balance_date", F.explode(F.sequence("transaction_date", "_until")))
    active = F.col("balance_date") == F.col("transaction_date")
    zero = F.lit(0).cast("decimal(18,2)")
    return spread.select(
        *ACCOUNT, "balance_date", "closing_balance",
        F.when(active, F.col("_change")).otherwise(zero).alias("daily_change"),
        F.when(active, F.col("transaction_count")).otherwise(F.lit(0).cast("bigint")).alias("transaction_count"),
        F.when(active, F.col("debit_total")).otherwise(zero).alias("debit_total"),
        F.when(active, F.col("credit_total")).otherwise(zero).alias("credit_total"),
        (F.dayofweek("balance_date").isin(1, 7)).alias("is_weekend"),
        (F.last_day("balance_date") == F.col("balance_date")).alias("is_month_end"),
    )


def daily_balances(fact: DataFrame, as_of) -> DataFrame:
    """Dense account x day balances from each account's first row to ``as_of``.

    Rows are first reduced to one per account-day (closing balance of the
    day's last row in fact order, count, debit and credit totals), then
    spread over the idle days that follow. With ``fact`` partitioned by
    account, neither step shuffles.
    """
    return densify(day_summary(fact, as_of), as_of)


DAY_VALUES = ["closing_balance", "transaction_count", "debit_total", "credit_total"]
DAILY_BALANCES = ("household_id bigint, bank_name string, account_name string, balance_date date, "
                  "closing_balance decimal(18,2), daily_change decimal(18,2), transaction_count bigint, "
                  "debit_total decimal(18,2), credit_total decimal(18,2), is_weekend boolean, is_month_end boolean")


def balance_changes(stored: DataFrame, days: DataFrame, as_of) -> DataFrame:
    """Accounts whose stored balances are out of date, and ``_from``, the first
    date to replace.

    That is the first active day whose closing balance, count or totals differ
    from the stored table (new, late, removed or re-anchored rows all show
    there), else the day after or before which the stored rows and ``as_of``
    part ways.
    """
    asof = as_of_lit(as_of)
    stored_active = stored.filter(F.col("transaction_count") > 0).select(
        *ACCOUNT, F.col("balance_date").alias("transaction_date"), *[F.col(c).alias(f"_s_{c}") for c in DAY_VALUES])
    cmp = days.select(*ACCOUNT, "transaction_date", *DAY_VALUES).join(
        stored_active, [*ACCOUNT, "transaction_date"], "full")
    same = F.struct(*DAY_VALUES).eqNullSafe(F.struct(*[F.col(f"_s_{c}").alias(c) for c in DAY_VALUES]))
    first_diff = cmp.filter(~same).groupBy(*ACCOUNT).agg(F.min("transaction_date").alias("_diff_from"))
    stored_end = stored.groupBy(*ACCOUNT).agg(F.max("balance_date").alias("_stored_end"))
    return stored_end.join(first_diff, ACCOUNT, "full").select(
        *ACCOUNT, F.least(F.col("_diff_from"),
                          F.when(F.col("_stored_end") != asof, F.date_add(F.least("_stored_end", asof), 1))).alias("_from")
    ).filter(F.col("_from").isNotNull())


def recomputed_days(days: DataFrame, changed: DataFrame, as_of) -> DataFrame:
    """Dense rows of the changed accounts from their change date on, starting
    at the active day that covers it."""
    until = F.coalesce(F.date_sub("_next", 1), as_of_lit(as_of))
    redo = densify(days.join(changed, ACCOUNT).filter(until >= F.col("_from")).drop("_from"), as_of)
    return redo.join(changed, ACCOUNT).filter(F.col("balance_date") >= F.col("_from")).drop("_from")


def without_changed(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows that stay as they are."""
    return stored.join(changed, ACCOUNT, "left").filter(
        F.col("_from").isNull() | (F.col("balance_date") < F.col("_from"))).drop("_from")


def refresh_daily_balances(stored: DataFrame, fact: DataFrame, as_of) -> DataFrame:
    """The daily balance table after new or late fact rows, equal to a full
    rebuild, recomputing each changed account only from its earliest changed
    date.

    Accounts without changes keep all their stored rows; accounts no longer in
    the fact are dropped. The caller writes the result to a new location, never
    over the table it read.
    """
    days = day_summary(fact, as_of)
    changed = balance_changes(stored, days, as_of)
    redone = recomputed_days(days, changed, as_of)
    return without_changed(stored, changed).select(*redone.columns).unionByName(redone)


def open_daily_balances(spark: SparkSession, path: str, buckets: int = 32) -> StoredTable:
    """The stored daily balances under ``path``, split by account and year;
    always open them with the same number of buckets."""
    part = F.concat_ws("-", F.year("balance_date").cast("string"), bucket_of(ACCOUNT, buckets))
    return StoredTable(spark, path, DAILY_BALANCES, part)


def update_daily_balances(table: StoredTable, fact: DataFrame, as_of, touched: DataFrame | None = None) -> list[str]:
    """Bring the stored daily balances up to date with ``fact`` and ``as_of``
    and return the parts that were written anew.

    ``touched`` names the accounts with new, replaced or removed rows or a new
    anchor since the last update; only their rows are summarised. Without it all
    accounts are compared. Other accounts are at most carried on to a later
    ``as_of``, along with rows dated after the previous one. Parts in which no
    day changes keep their files.
    """
    asof, stored = as_of_lit(as_of), table.read()
    last = stored.agg(F.max("balance_date")).first()[0]
    idle = None
    if touched is not None and last is not None:
        now_due = fact.filter((F.col("transaction_date") > F.lit(last)) & (F.col("transaction_date") <= asof))
        touched = stage(touched.select(*ACCOUNT).union(now_due.select(*ACCOUNT)).distinct(), "touched-accounts")
        others = stored.join(touched, ACCOUNT, "left_anti")
        stored, fact = (rows.join(touched, ACCOUNT, "left_semi") for rows in (stored, fact))
        idle = others.filter(F.col("balance_date") == F.lit(last)).select(
            *ACCOUNT, F.col("balance_date").alias("transaction_date"), "closing_balance", F.lit(None).cast("date").alias("_next"),
            F.lit(0).cast("decimal(18,2)").alias("_change"), "transaction_count", "debit_total", "credit_total")
    days = stage(day_summary(fact, as_of), "day-summary")
    changed = stage(balance_changes(stored, days, as_of), "changed-accounts")
    new = recomputed_days(days, changed, as_of)
    if idle is not None:
        new = new.unionByName(densify(idle, as_of).filter(F.col("balance_date") > F.lit(last)))
    new = stage(new, "changed-days")
    replaced = stored.join(changed, ACCOUNT).filter(F.col("balance_date") >= F.col("_from"))
    parts = sorted({*table.parts_of(new), *table.parts_of(replaced)})
    if parts:
        table.replace(without_changed(table.read(parts), changed).unionByName(new), parts)
    return parts
