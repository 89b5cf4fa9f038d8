"""Statement manifest, QIF record parsing and ingestion.

File names, bodies and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.plans.ingest import ingest_statements, qif_record_parse
from ledgerlens.sources.qif import qif_records, statement_manifest

FILE_SCHEMA = "file_path string, household_id bigint, body string, received_at timestamp"
T0 = dt.datetime(2026, 4, 22, 8, 0)


def files(spark, rows):
    return spark.createDataFrame([(p, h, b, T0) for p, h, b in rows], FILE_SCHEMA)


def test_manifest_names(spark):
    df = files(spark, [
        ("household_id=7/Bank_My_New_Account_Transactions_20260422.qif", 7, ""),
        ("household_id=7/Bank_Everyday_Transactions_20260230.qif", 7, ""),
        ("household_id=7/README.QIF", 7, ""),
        ("household_id=7/notes.txt", 7, ""),
        ("household_id=7/Bank_Everyday_Transactions_20260101.qIf", 7, ""),
    ])
    got = {r["file_path"].split("/")[-1]: r for r in statement_manifest(df).collect()}
    first = got["Bank_My_New_Account_Transactions_20260422.qif"]
    assert (first["bank_name"], first["account_name"], first["extract_date"]) == \
        ("Bank", "My_New_Account", dt.date(2026, 4, 22))
    assert got["Bank_Everyday_Transactions_20260230.qif"]["reason"] == "bad_date"
    assert got["README.QIF"]["reason"] == "bad_name"
    assert got["notes.txt"]["reason"] == "bad_name"
    mixed = got["Bank_Everyday_Transactions_20260101.qIf"]
    assert mixed["accepted"] and mixed["sort_order"] == 1 and first["sort_order"] == 2
    assert got["notes.txt"]["sort_order"] is None


BODY = ("!Type:Bank\r\nD07/03/2024\r\nT-1,220.00\r\nPCorner Market\r\nMCORNER MARKET Receipt 1234\r\n"
        "LFood:Groceries\r\n^\r\nT5.00\r\nMNO DATE\r\n^\r\nD27/03/2024\r\nU5,000.00\r\nMPAYROLL\r\nN42\r\nCX\r\n^\r\n"
        "D28/03/2024\r\nT-95.16\r\nSFood:Groceries\r\nEfood\r\n$-47.58\r\nSHousehold:Cleaning\r\n$-47.58\r\n^\r\n"
        "D29/03/2024\r\nT-1.00\r\nMLAST NO CARET")


def test_record_fields(spark):
    df = files(spark, [("household_id=1/Bank_Acc_Transactions_20240331.QIF", 1, BODY)])
    rows = {r["line_number"]: r for r in qif_record_parse(df).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["transaction_date"] == dt.date(2024, 3, 7) and rows[1]["amount"] == Decimal("-1220.00")
    assert rows[1]["payee"] == "Corner Market" and rows[1]["category"] == "Food:Groceries"
    assert rows[1]["splits"] == []
    assert not rows[2]["valid"] and rows[2]["memo"] == "NO DATE" and rows[2]["amount"] == Decimal("5.00")
    assert rows[3]["amount"] == Decimal("5000.00") and rows[3]["check_number"] == "42" and rows[3]["cleared"] == "X"
    s = rows[4]["splits"]
    assert [(x["category"], x["memo"], x["amount"]) for x in s] == [
        ("Food:Groceries", "food", Decimal("-47.58")), ("Household:Cleaning", None, Decimal("-47.58"))]
    assert rows[5]["memo"] == "LAST NO CARET" and rows[5]["valid"]


def test_line_endings_do_not_matter(spark):
    lf = BODY.replace("\r\n", "\n")
    a = qif_record_parse(files(spark, [("h/B_A_Transactions_20240331.qif", 1, BODY)])).drop("file_path")
    b = qif_record_parse(files(spark, [("h/B_A_Transactions_20240331.qif", 1, lf)])).drop("file_path")
    assert sorted(a.collect()) == sorted(b.collect())


def test_overlapping_extracts_keep_identical_same_day_rows(spark):
    rec = "D01/02/2024\nT-10.00\nMCOFFEE\n^\n"
    older = rec + rec + "D02/02/2024\nT-3.00\nMBUS\n^\n"
    newer = rec + rec + "D03/02/2024\nT-4.00\nMBUS\n^\n"
    df = files(spark, [("h/B_A_Transactions_20240202.qif", 1, older), ("h/B_A_Transactions_20240203.qif", 1, newer)])
    out = ingest_statements(df).collect()
    coffee = [r for r in out if r["memo"] == "COFFEE"]
    assert len(out) == 4 and len(coffee) == 2
    assert {r["occurrence"] for r in coffee} == {1, 2}
    assert all(r["extract_date"] == dt.date(2024, 2, 3) for r in coffee)
    assert len({r["transaction_key"] for r in out}) == 4


def _python_records(body: str) -> list[dict]:
    """Plain-Python reading of the QIF records, to check the Spark parser."""
    out, cur = [], []
    for line in body.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
        line = line.strip()
        if line.startswith("^"):
            if cur:
                out.append(cur)
            cur = []
        elif line and not line.startswith("!"):
            cur.append(line)
    if cur:
        out.append(cur)
    recs = []
    for lines in out:
        first = {}
        for line in lines:
            first.setdefault(line[0], line[1:].strip() or None)
        amount = first.get("T") or first.get("U")
        recs.append({"date": first.get("D"), "amount": Decimal(amount.replace(",", "")) if amount else None,
                     "memo": first.get("M"), "payee": first.get("P")})
    return recs


def test_parser_matches_plain_python(spark, data_dir):
    sf = spark.read.parquet(os.path.join(data_dir, "sf0.001", "statement_files.parquet"))
    accepted = {r["file_path"] for r in statement_manifest(sf).filter("accepted").collect()}
    got = {}
    for r in qif_record_parse(sf).collect():
        got[(r["file_path"], r["line_number"])] = r
    expected = 0
    for row in sf.collect():
        if row["file_path"] not in accepted:
            continue
        for i, rec in enumerate(_python_records(row["body"]), start=1):
            expected += 1
            g = got[(row["file_path"], i)]
            assert g["amount"] == rec["amount"] and g["memo"] == rec["memo"] and g["payee"] == rec["payee"]
            if rec["date"]:
                d, m, y = rec["date"].split("/")
                assert g["transaction_date"] == dt.date(int(y), int(m), int(d))
    assert expected == len(got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_keys_unique_and_latest(spark, data_dir, folder):
    sf = spark.read.parquet(os.path.join(data_dir, folder, "statement_files.parquet"))
    out = ingest_statements(sf)
    n = out.count()
    assert out.select("transaction_key").distinct().count() == n
    valid = qif_record_parse(sf).filter("valid").count()
    assert 0 < n <= valid


def test_long_memo_is_kept_whole(spark):
    memo = "m" * ((1 << 20) + 5)
    files = spark.createDataFrame([("a.qif", f"D1/2/2024\nT5.00\nM{memo}\n^\n")], "file_path string, body string")
    assert qif_records(files).first()["memo"] == memo
