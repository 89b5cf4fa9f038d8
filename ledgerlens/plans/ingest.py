"""Statement ingestion: accepted files to deduplicated landing rows.

One bank transaction can appear in several overlapping extracts. Records
are keyed by household, bank, account, date, amount, payee, memo, number
and an occurrence number that tells identical records of one file apart;
across files the latest extract wins. The key never depends on where an
extract starts or ends, so overlapping extracts always merge.

The landing rows are a stored table, split by household, which every batch of
files updates in place: only parts with rows of the batch are written anew, and
a batch that was taken before is left out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import stage
from ledgerlens.sources.qif import qif_records, statement_manifest
from ledgerlens.sources.stored import StoredTable, bucket_of

ACCOUNT = ["household_id", "bank_name", "account_name"]
RECORD_FIELDS = ["transaction_date", "amount", "payee", "memo", "check_number"]
LANDING_KEY = [*ACCOUNT, *RECORD_FIELDS, "occurrence"]
LANDING_COLUMNS = ["household_id", "bank_name", "account_name", "extract_date", "line_number", "transaction_date",
                   "amount", "payee", "memo", "check_number", "cleared", "category", "splits", "occurrence",
                   "transaction_key"]


def qif_record_parse(files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Every record of every accepted statement file, bad ones flagged."""
    manifest = manifest if manifest is not None else statement_manifest(files)
    accepted = files.join(manifest.filter("accepted").select("file_path"), "file_path", "left_semi")
    return qif_records(accepted.select("file_path", "body"))


def keyed_records(files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Parsed records of accepted files with their file's household, bank,
    account and extract date, and the occurrence number of identical
    records within the file (1, 2, ... in line order)."""
    manifest = manifest if manifest is not None else statement_manifest(files)
    recs = qif_record_parse(files, manifest)
    m = manifest.filter("accepted").select("file_path", *ACCOUNT, "extract_date")
    recs = recs.join(m, "file_path")
    w = Window.partitionBy("file_path", *RECORD_FIELDS).orderBy("line_number")
    return recs.withColumn("occurrence", F.row_number().over(w).cast("bigint"))


def quarantine(keyed: DataFrame) -> DataFrame:
    """Records without a parseable date or amount."""
    return keyed.filter(~F.col("valid"))


def latest_extract(keyed: DataFrame, keep_path: bool = False) -> DataFrame:
    """One row per landing key: the valid record from the latest extract
    (ties between files of one extract date go to the greater path).
    ``keep_path`` keeps ``file_path`` so the rule can be applied again
    over several partial results."""
    valid = keyed.filter(F.col("valid"))
    w = Window.partitionBy(*LANDING_KEY).orderBy(F.col("extract_date").desc(), F.col("file_path").desc())
    best = valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    key = F.sha2(F.to_json(F.struct(*LANDING_KEY), {"ignoreNullFields": "false"}), 256)
    cols = [*LANDING_COLUMNS, "file_path"] if keep_path else LANDING_COLUMNS
    return best.withColumn("transaction_key", key).select(*cols)


def ingest_statements(files: DataFrame) -> DataFrame:
    """Deduplicated landing rows of all statement files."""
    return latest_extract(keyed_records(files))


def duplicate_transaction_keys(landing: DataFrame) -> DataFrame:
    """Landing keys that occur more than once (the load fails on any)."""
    return landing.groupBy("transaction_key").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


class DuplicateKeyError(RuntimeError):
    """Raised when a load would write a transaction key twice."""


MANIFEST = ("file_path string, household_id bigint, bank_name string, account_name string, extract_date date, "
            "accepted boolean, reason string")
FIELDS = ("line_number bigint, transaction_date date, amount decimal(18,2), payee string, memo string, check_number string, "
          "cleared string, category string, splits array<struct<category: string, memo: string, amount: decimal(18,2)>>")
KEYED = f"file_path string, household_id bigint, bank_name string, account_name string, extract_date date, {FIELDS}, occurrence bigint"


@dataclass(frozen=True)
class Landing:
    """Stored landing rows, with the manifest of all files and the records in quarantine."""

    rows: StoredTable
    manifest: StoredTable
    quarantine: StoredTable

    def read(self) -> DataFrame:
        """The present landing rows, one per transaction."""
        return self.rows.read().select(*LANDING_COLUMNS)


def open_landing(spark: SparkSession, path: str, buckets: int = 32) -> Landing:
    """The landing tables under ``path``; always open them with the same number of buckets."""
    by_household, by_file = bucket_of(["household_id"], buckets), bucket_of(["file_path"], buckets)
    return Landing(StoredTable(spark, f"{path}/rows", f"{KEYED}, transaction_key string", by_household),
                   StoredTable(spark, f"{path}/manifest", MANIFEST, by_file),
                   StoredTable(spark, f"{path}/quarantine", KEYED, by_file))


def load_statements(landing: Landing, files: DataFrame, batch: str | None = None) -> list[str]:
    """Add a batch of statement files to the landing tables and return the parts of the landing rows that changed.

    Accounts in the batch are rebuilt from their stored and new records, latest
    extract first; all other accounts keep their rows. A batch whose name equals
    that of the last one changes nothing. Nothing is published if a transaction
    key would repeat.
    """
    if batch is not None and landing.rows.last_batch == batch:
        return []
    manifest = stage(statement_manifest(files), "manifest")
    keyed = stage(keyed_records(files, manifest), "records")
    parts = landing.rows.parts_of(keyed.filter("valid"))
    # The three tables do not depend on each other. The landing rows are published last: they tell that the batch is done.
    with ThreadPoolExecutor(2) as others:
        updates = [others.submit(landing.manifest.upsert, manifest.drop("sort_order"), ["file_path"]),
                   others.submit(landing.quarantine.upsert, quarantine(keyed).drop("valid"), ["file_path", "line_number"])]
        if parts:
            stored = landing.rows.read(parts).drop("transaction_key").withColumn("valid", F.lit(True))
            merged = landing.rows.write(latest_extract(stored.unionByName(keyed), keep_path=True), parts)
            repeated = duplicate_transaction_keys(merged.rows).limit(5).collect()
            if repeated:
                raise DuplicateKeyError(f"repeated transaction keys, e.g. {[row['transaction_key'] for row in repeated]}")
        for update in updates:
            update.result()
    if parts:
        landing.rows.publish(merged, batch)
    return parts


def month_sequence(records: DataFrame) -> DataFrame:
    """Number every dated record within its file and month.

    Later extracts of an account add days at the end of its last month and may
    start later in the first one. In the earliest month that a file holds of a
    year, numbers therefore count down from the latest record, in all others up
    from the earliest, so that a record keeps its number as long as possible.
    """
    dated = records.filter("transaction_date is not null")
    year, month = F.year("transaction_date"), F.month("transaction_date")
    first = month == F.min(month).over(Window.partitionBy("file_path", year))
    turn = F.when(first, -1).otherwise(1)
    order = Window.partitionBy("file_path", year, month).orderBy(F.dayofmonth("transaction_date") * F.col("_turn"),
                                                               F.col("line_number") * F.col("_turn"))
    return dated.withColumn("_turn", turn).select("file_path", "line_number", "transaction_date",
                                                  F.row_number().over(order).cast("bigint").alias("month_order"))
