"""Build the ledger once, check it, and publish it for every report.

The transaction fact is written by month, next to the rows in quarantine and the
account and category dimensions. Only when no fact row lacks its dimensions, no
key repeats and every balance continues from the one before do readers get to
see the new tables; otherwise the ones published before stay in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import integrity, ledger
from ledgerlens.sources.stored import StoredTable
from ledgerlens.sources.tables import LedgerTables

INPUTS = ("ledger_rows", "ledger_patches", "balance_anchors", "category_rules")
MERGED = ("household_id bigint, bank_name string, account_name string, extract_date string, line_number bigint, transaction_date date, "
          "transaction_amount decimal(18,2), memo string, transaction_description string, transaction_type string, sender string, "
          "recipient string, primary_key string, loaded_at timestamp")
TYPE_FLAGS = ("category_type string, is_internal_transfer boolean, is_income_transaction boolean, is_property_transaction boolean, "
              "is_financial_service boolean")
FACT = (f"{MERGED}, rule_id bigint, category string, subcategory string, store string, internal_indicator string, {TYPE_FLAGS}, "
        "running_balance decimal(18,2), account_balance decimal(18,2), transaction_direction string, month date")
ACCOUNTS = ("household_id bigint, bank_name string, account_name string, account_type string, is_asset boolean, is_liability boolean, "
            "is_liquid boolean, first_date date, last_date date, transaction_count bigint")
CATEGORIES = ("household_id bigint, category_key string, category string, subcategory string, store string, internal_indicator string, "
              f"{TYPE_FLAGS}")


class LedgerCheckError(RuntimeError):
    """Raised when a new ledger fails its checks and is not published."""


@dataclass(frozen=True)
class PublishedLedger:
    """The stored tables of one ledger. The fact comes last, so its ``last_batch`` stands for all."""

    quarantine: StoredTable
    accounts: StoredTable
    categories: StoredTable
    fact: StoredTable

    def build(self) -> ledger.LedgerBuild:
        return ledger.LedgerBuild(fact=self.fact.read(), quarantine=self.quarantine.read())


def open_published(spark: SparkSession, path: str) -> PublishedLedger:
    whole = F.lit("all")
    return PublishedLedger(StoredTable(spark, f"{path}/quarantine", MERGED, whole), StoredTable(spark, f"{path}/accounts", ACCOUNTS, whole),
                           StoredTable(spark, f"{path}/categories", CATEGORIES, whole),
                           StoredTable(spark, f"{path}/fact", FACT, F.date_format("month", "yyyy-MM"), gather=False))


def failed_checks(fact: DataFrame, accounts: DataFrame, categories: DataFrame) -> dict[str, int]:
    """Rows that each failed check complains about; empty when the ledger is sound."""
    checks = {"orphan keys": integrity.orphan_keys(fact, accounts, categories),
              "repeated keys": integrity.repeated_keys(fact),
              "broken balances": integrity.balance_continuity(fact)}
    found = {name: rows.count() for name, rows in checks.items()}
    return {name: count for name, count in found.items() if count}


def publish_build(published: PublishedLedger, build: ledger.LedgerBuild, anchors: DataFrame, rules: DataFrame,
                  batch: str | None = None) -> None:
    """Write a build, check what was written, and publish it."""
    fact = published.fact.write(build.fact)
    others = {published.quarantine: build.quarantine, published.accounts: ledger.account_dimension(fact.rows, anchors),
              published.categories: ledger.category_dimension(rules)}
    pending = {table: table.write(rows) for table, rows in others.items()}
    failed = failed_checks(fact.rows, pending[published.accounts].rows, pending[published.categories].rows)
    if failed:
        raise LedgerCheckError(f"not published: {', '.join(f'{count} {name}' for name, count in failed.items())}")
    for table, rows in pending.items():
        table.publish(rows, batch)
    published.fact.publish(fact, batch)


def input_state(spark: SparkSession, root: str) -> str:
    """A digest of the names, sizes and times of all files that the ledger is built from."""
    folders = [f"{root.rstrip('/')}/{name}.parquet" for name in INPUTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    return str(files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0])


def publish_ledger(published: PublishedLedger, tables: LedgerTables, batch: str | None = None) -> None:
    """Build the ledger from the landing rows and publish it."""
    t = tables
    build = ledger.build_fact(t.ledger_rows, t.ledger_patches, t.balance_anchors, t.category_rules)
    publish_build(published, build, t.balance_anchors, t.category_rules, batch)
