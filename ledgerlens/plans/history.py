"""Versions of account attributes over time.

Every known balance also states what kind of account it belongs to. A version
holds from the date that first states its flags until a later date states other
ones. The stored history keeps each statement with the version it belongs to, so
that one which arrives late can split a version exactly as if it had always been
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.stored import StoredTable, bucket_of

ACCOUNT = ["household_id", "bank_name", "account_name"]
FLAGS = ["is_asset", "is_liquid_asset", "is_loan", "is_homeloan", "is_debt"]
STATEMENTS = ("household_id bigint, bank_name string, account_name string, stated_on date, anchor_id bigint, "
              + ", ".join(f"{flag} boolean" for flag in FLAGS))
HISTORY = STATEMENTS + ", opens_version boolean, valid_to date"


def statements(anchors: DataFrame) -> DataFrame:
    """What each account's anchors say on each date; the highest ``anchor_id`` of a date counts."""
    named = anchors.withColumn("account_name", F.lower("account_name"))
    return _last_word(named.withColumnRenamed("specific_date", "stated_on"))


def _last_word(rows: DataFrame) -> DataFrame:
    found = rows.groupBy(*ACCOUNT, "stated_on").agg(F.max_by(F.struct("anchor_id", *FLAGS), "anchor_id").alias("_last"))
    return found.select(*ACCOUNT, "stated_on", "_last.*")


def with_versions(stated: DataFrame) -> DataFrame:
    """Mark the statements that open a version and where that version ends."""
    by_date = Window.partitionBy(*ACCOUNT).orderBy("stated_on")
    flags = F.struct(*FLAGS)
    marked = stated.withColumn("opens_version", (F.row_number().over(by_date) == 1) | ~flags.eqNullSafe(F.lag(flags).over(by_date)))
    later = Window.partitionBy(*ACCOUNT).orderBy(F.col("stated_on").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumn("valid_to", F.last(F.when(F.col("opens_version"), F.col("stated_on")), ignorenulls=True).over(later))


def versions(history: DataFrame) -> DataFrame:
    """One row per version of an account."""
    return history.where("opens_version").select(
        *ACCOUNT, F.col("stated_on").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *FLAGS)


def account_history(anchors: DataFrame) -> DataFrame:
    """All versions that ``anchors`` tell of."""
    return versions(with_versions(statements(anchors)))


def open_history(spark: SparkSession, path: str, buckets: int = 32) -> StoredTable:
    """The stored history under ``path``; always open it with the same number of buckets."""
    return StoredTable(spark, path, HISTORY, bucket_of(ACCOUNT, buckets))


def update_history(history: StoredTable, anchors: DataFrame) -> list[str]:
    """Add ``anchors``, of any age, to the stored history and return the parts that changed.

    Anchors that the history already has, and those that a higher ``anchor_id``
    of the same date overrules, change nothing.
    """
    known = history.read().select(*ACCOUNT, "stated_on", F.col("anchor_id").alias("_known"))
    news = statements(anchors).join(known, [*ACCOUNT, "stated_on"], "left").where("_known is null or anchor_id > _known").drop("_known")
    parts = history.parts_of(news)
    if parts:
        stated = history.read(parts).drop("opens_version", "valid_to").unionByName(news)
        history.replace(with_versions(_last_word(stated)), parts)
    return parts
