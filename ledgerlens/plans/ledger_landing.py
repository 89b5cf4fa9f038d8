"""Stored landing rows of the ledger, rebuilt account by account as batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.balances import ACCOUNT
from ledgerlens.plans.ledger import LEDGER_KEY, merge_extracts
from ledgerlens.session import stage
from ledgerlens.sources.stored import StoredTable, bucket_of


def open_ledger_landing(spark: SparkSession, path: str, schema: StructType, buckets: int = 32) -> StoredTable:
    """Merged ledger rows under ``path``, split by account; always open them with the same number of buckets.

    Merging has already dealt the rows out evenly, so they are written where they are.
    """
    return StoredTable(spark, path, schema, bucket_of(ACCOUNT, buckets), gather=False)


def replace_accounts(landing: StoredTable, ledger: DataFrame, since) -> DataFrame:
    """Load the ledger rows that arrived at ``since`` or later and report what changed in their accounts.

    Each account with such a row is rebuilt from all its rows in ``ledger``; the
    stored rows of all other accounts stay as they are. ``added`` counts keys
    that were not stored before, ``changed`` those whose date, amount or memo now
    differs. Parts without any difference keep their files, so loading a batch
    twice writes nothing the second time.
    """
    accounts = stage(ledger.filter(F.col("loaded_at") >= F.lit(since).cast("timestamp")).select(*ACCOUNT).distinct(), "accounts")
    rebuilt = stage(merge_extracts(ledger.join(accounts, ACCOUNT, "left_semi")).select(*landing.schema.names), "rebuilt")
    before = landing.read(landing.parts_of(accounts)).select(
        *LEDGER_KEY, F.struct(*landing.schema.names).alias("_row")).join(accounts, ACCOUNT, "left_semi")
    seen = ["transaction_date", "transaction_amount", "memo"]
    known = F.col("_row").isNotNull()
    both = rebuilt.join(before, LEDGER_KEY, "left").select(
        *ACCOUNT, known.alias("known"),
        (known & ~F.struct(*seen).eqNullSafe(F.struct(*(F.col(f"_row.{name}").alias(name) for name in seen)))).alias("changed"),
        (~F.struct(*landing.schema.names).eqNullSafe(F.col("_row"))).alias("differs"))
    report = stage(both.groupBy(*ACCOUNT).agg(
        F.count_if("known").alias("rows_before"), F.count("*").alias("rows_after"), F.count_if(~F.col("known")).alias("added"),
        F.count_if("changed").alias("changed"), F.count_if("differs").alias("differ")), "replaced-accounts")
    parts = landing.parts_of(report.filter("differ > 0"))
    if parts:
        in_parts = landing.part.isin(parts)
        landing.replace(landing.read(parts).join(accounts, ACCOUNT, "left_anti").unionByName(rebuilt.filter(in_parts)), parts)
    return report.drop("differ")
