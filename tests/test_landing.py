"""Landing tables that batches update in place, repeated keys, merged copies,
conformed sources and positions within a month.

Files, accounts, keys and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans import conform, ingest, ledger, ledger_landing
from ledgerlens.sources.qif import qif_records
from ledgerlens.sources.stored import StoredTable, bucket_of
from ledgerlens.sources.tables import read_table

FILES = "file_path string, household_id bigint, body string"
ROWS = ("household_id bigint, bank_name string, account_name string, primary_key string, extract_date string, line_number bigint, "
        "transaction_date date, transaction_amount decimal(18,2), memo string, transaction_description string, "
        "transaction_type string, sender string, recipient string, location string, loaded_at timestamp")


def statement(household: int, account: str, extract: str, *records: tuple[str, int, str]) -> tuple[str, int, str]:
    body = "".join(f"D{day}\nT{amount}\nM{memo}\n^\n" for day, amount, memo in records)
    return f"household_id={household}/Bank_{account}_Transactions_{extract}.qif", household, body


def row(key: str, extract: str = "20240301", line: int = 1, day: int | None = 1, amount: int | None = 5, memo: str | None = "m",
        account: str = "A", loaded: int = 1) -> tuple:
    return (1, "Bank", account, key, extract, line, day and dt.date(2024, 2, day), None if amount is None else Decimal(amount), memo,
            None, None, None, None, None, dt.datetime(2024, 3, loaded))


def same(found, expected) -> bool:
    return found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_batches_update_the_landing_rows(spark, tmp_path):
    first = [statement(1, "A", "20240301", ("01/02/2024", 5, "old"), ("02/02/2024", 6, "both")),
             statement(2, "A", "20240301", ("01/02/2024", 7, "other household"), ("", 7, "no date")), ("notes.txt", 1, "")]
    late = [statement(1, "A", "20240201", ("02/02/2024", 6, "both"), ("03/01/2024", 8, "late"))]
    landing = ingest.open_landing(spark, f"{tmp_path}/landing", buckets=16)
    ingest.load_statements(landing, spark.createDataFrame(first, FILES), "one")
    before, version = landing.rows.files_of_parts(), landing.rows.version
    assert ingest.load_statements(landing, spark.createDataFrame(first, FILES), "one") == []
    assert landing.rows.version == version

    changed = ingest.load_statements(landing, spark.createDataFrame(late, FILES), "two")
    after = landing.rows.files_of_parts()
    assert len(changed) == 1 and [part for part in after if after[part] != before.get(part)] == changed
    files = spark.createDataFrame(first + late, FILES)
    assert same(landing.read(), ingest.ingest_statements(files)) and landing.read().count() == 4
    assert {one["extract_date"].day for one in landing.read().filter("memo = 'both'").collect()} == {1}
    assert landing.read().filter("memo = 'both'").first()["extract_date"] == dt.date(2024, 3, 1)
    assert landing.manifest.read().count() == 4 and landing.quarantine.read().select("memo").collect() == [("no date",)]


def test_split_memo_and_amount_come_in_any_order(spark):
    body = "D1/2/2024\nT9\nSfood\n$4\nEfirst\nSrent\nEsecond\n$5\nSrest\n^\n"
    splits = qif_records(spark.createDataFrame([("a", body)], "file_path string, body string")).first()["splits"]
    assert [tuple(one) for one in splits] == [("food", "first", Decimal(4)), ("rent", "second", Decimal(5)), ("rest", None, None)]


def test_copies_that_tie_are_merged_to_the_fullest(spark):
    rows = [row("a", day=None, amount=1, memo="x"), row("a", day=9, amount=None, memo=None), row("a", day=8, amount=7, memo=None),
            row("b", day=None, memo="x"), row("b", day=3, memo=None), row("b", day=2, memo=None)]
    merged = {one["primary_key"]: one for one in ledger.merge_extracts(spark.createDataFrame(rows, ROWS)).collect()}
    # Two copies of "a" lack one value each; the one with a date comes first.
    assert (merged["a"]["transaction_date"], merged["a"]["memo"]) == (dt.date(2024, 2, 8), None)
    assert merged["b"]["transaction_date"] == dt.date(2024, 2, 2)


def test_repeated_keys_count_within_an_extract(spark, data_dir):
    rows = [row("a"), row("a"), row("a", extract="20240302"), row("b", extract="20240302"), row("b"), row("c", account="B"), row("c")]
    rows += [(2, *row(f"k{one}")[1:]) for one in range(7) for _ in range(3)]
    found = {one["household_id"]: tuple(one)[1:] for one in ledger.duplicate_keys(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {1: (1, 2, ["a"], False), 2: (7, 21, [f"k{one}" for one in range(5)], False)}
    landed = jobs.duplicate_keys(spark, os.path.join(data_dir, "sf0.001"))
    assert landed.groupBy().sum("duplicate_keys").first()[0] == 17


def test_accounts_of_a_batch_are_replaced(spark, tmp_path):
    old = [row("a"), row("b"), row("c", account="B"), row("d", account="C")]
    new = [row("b", extract="20240401", memo="now", loaded=9), row("e", loaded=9), row("f", account="D", loaded=9), row("c", account="B", loaded=9)]
    everything = spark.createDataFrame(old + new, ROWS)
    landing = ledger_landing.open_ledger_landing(spark, f"{tmp_path}/ledger", everything.schema, buckets=16)
    landing.replace(ledger.merge_extracts(spark.createDataFrame(old, ROWS)))
    before = landing.files_of_parts()
    report = {one["account_name"]: tuple(one)[3:] for one in ledger_landing.replace_accounts(landing, everything, "2024-03-05").collect()}
    assert report == {"A": (2, 3, 1, 1), "B": (1, 1, 0, 0), "D": (0, 1, 1, 0)}
    assert same(landing.read(), ledger.merge_extracts(everything))
    assert sum(before.get(part) == folder for part, folder in landing.files_of_parts().items()) >= 1
    version = landing.version
    again = ledger_landing.replace_accounts(landing, everything, "2024-03-05").groupBy().sum("added", "changed").first()
    assert tuple(again) == (0, 0) and landing.version == version


def test_merged_rows_are_written_without_another_shuffle(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("|").split("|") if "/shuffle_" in name}

    rows = spark.createDataFrame([row(f"k{one}", account=f"A{one}") for one in range(40)], ROWS)
    landing, before = ledger_landing.open_ledger_landing(spark, f"{tmp_path}/ledger", rows.schema, buckets=4), shuffles()
    written = landing.write(rows)
    assert shuffles() <= before and written.parts == ["0", "1", "2", "3"] and same(written.rows.drop("part"), rows)


def test_positions_within_a_month(spark):
    days = ["2022-11-05", "2022-11-05", "2022-11-20", "2022-12-01", "2022-12-31", "2023-01-02", "2023-01-09", "2023-02-03", "2023-02-03"]
    rows = [("f", line, dt.date.fromisoformat(day)) for line, day in enumerate(days, 1)] + [("f", 99, None), ("g", 1, dt.date(2022, 12, 5))]
    found = ingest.month_sequence(spark.createDataFrame(rows, "file_path string, line_number bigint, transaction_date date")).collect()
    assert {one["line_number"]: one["month_order"] for one in found if one["file_path"] == "f"} == {
        1: 3, 2: 2, 3: 1, 4: 1, 5: 2, 6: 2, 7: 1, 8: 1, 9: 2}
    assert [one["month_order"] for one in found if one["file_path"] == "g"] == [1]


def test_sources_share_one_layout(spark, data_dir):
    patches = spark.createDataFrame([(1, 4, " 20240105", Decimal("7.5"), 3, "Top up", "Bank", "Loan"), (2, 4, "5 May", None, None, None, "Bank", "Loan")],
                                    "patch_id bigint, household_id bigint, date string, amount decimal(18,2), line_number bigint, memo string, "
                                    "bank_name string, account_name string")
    found = conform.conform("patch", patches).orderBy("line_number").collect()
    # Digests of "--" and of "2024-01-05-7.50-Top up".
    assert [one["primary_key"] for one in found] == ["cfab1ba8c67c7c838db98d666f02a132", "4be7854e9a91322c5259f2d6f8a39f7e"]
    assert found[1]["transaction_date"] == dt.date(2024, 1, 5) and found[1]["transaction_description"] == "Top up" and found[1]["sender"] is None
    with pytest.raises(ValueError, match="amount, bank_name"):
        conform.conform("patch", patches.drop("amount", "bank_name"))

    root = os.path.join(data_dir, "odd")
    rows = jobs.conform_transactions(spark, root)
    counts = {one["source"]: one["count"] for one in rows.groupBy("source").count().collect()}
    statements = ingest.ingest_statements(read_table(spark, root, "statement_files"))
    assert counts == {"ledger": read_table(spark, root, "ledger_rows").count(), "patch": read_table(spark, root, "ledger_patches").count(),
                      "statement": statements.count()}


def test_an_update_takes_few_jobs(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table", "id bigint", bucket_of(["id"], 4))
    table.replace(spark.range(10))
    spark.sparkContext.setJobGroup("few-jobs", "one update of a stored table")
    try:
        table.replace(spark.range(20))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")) <= 5
    assert table.version == 2 and table.read().count() == 20
