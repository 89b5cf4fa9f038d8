"""Read the ledger's Parquet tables by name from a folder.

Every table is read lazily, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever a report actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ledger_rows", "statement_files", "category_rules", "balance_anchors",
    "ledger_patches", "property_assets", "valuation_overrides", "advice_outcomes",
    "budget_scenarios", "household_settings", "rule_proposals", "allowed_categories",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class LedgerTables:
    """Lazy handles on the input tables under one folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
