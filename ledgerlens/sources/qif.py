"""QIF statement files: name manifest and record parsing as Spark columns.

A statement file arrives as one row holding its whole text. Parsing never
leaves the JVM: the text is split into records at ``^`` lines with
``split``, records are numbered with ``posexplode`` and their fields are
read with higher-order array functions, so one file's work stays inside the
task that holds it and no Python runs per record.

QIF record lines (public format): ``D`` date (day first), ``T`` or ``U``
amount, ``P`` payee, ``M`` memo, ``N`` number, ``C`` cleared, ``L``
category, and per split ``S`` category, ``E`` memo, ``$`` amount; ``^`` ends
a record and ``!`` starts a header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = "decimal(18,2)"
SPLIT_TYPE = ArrayType(StructType([StructField("category", StringType()), StructField("memo", StringType()),
                                   StructField("amount", DecimalType(18, 2))]))

# The schema of statement files as they arrive.
STATEMENT_FILE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("household_id", LongType()),
    StructField("body", StringType()), StructField("received_at", TimestampType())])

# <bank>_<account>_Transactions_<YYYYMMDD>.qif: the bank has no underscore,
# the account may hold underscores, the extension is any case.
STATEMENT_NAME = r"^([^_]+)_(.+)_Transactions_([0-9]{8})\.[qQ][iI][fF]$"
DAY_FIRST_FORMATS = ["d/M/yyyy", "d/M/yy", "d-M-yyyy", "d.M.yyyy"]


def statement_manifest(files: DataFrame) -> DataFrame:
    """One row per file: bank, account and extract date parsed from its
    name, whether it is accepted, the reason when not, and its order among
    the household's accepted files (by extract date, then lower-case name)."""
    name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    f = files.select("file_path", "household_id", name.alias("_name"))
    ok_name = F.col("_name").rlike(STATEMENT_NAME)
    date = F.try_to_date(F.regexp_extract("_name", STATEMENT_NAME, 3), "yyyyMMdd")
    f = f.withColumns({"_ok_name": ok_name, "_date": F.when(ok_name, date)})
    accepted = F.col("_ok_name") & F.col("_date").isNotNull()
    f = f.withColumn("accepted", accepted)
    order = F.row_number().over(Window.partitionBy("household_id", "accepted").orderBy(
        "_date", F.lower("_name"), "file_path"))
    return f.select(
        "file_path", "household_id",
        F.when(accepted, F.regexp_extract("_name", STATEMENT_NAME, 1)).alias("bank_name"),
        F.when(accepted, F.regexp_extract("_name", STATEMENT_NAME, 2)).alias("account_name"),
        F.when(accepted, F.col("_date")).alias("extract_date"), "accepted",
        F.when(~F.col("_ok_name"), "bad_name").when(~accepted, "bad_date").alias("reason"),
        F.when(accepted, order).cast("bigint").alias("sort_order"))


def _value(line: Column) -> Column:
    """The text after a line's one-letter code, trimmed; null when empty."""
    v = F.trim(F.substring(line, F.lit(2), F.length(line)))
    return F.when(v != "", v)


def _first(lines: Column, code: str) -> Column:
    """Value of the first line with this code, or null."""
    hit = F.filter(lines, lambda l: F.substring(l, 1, 1) == code)
    return _value(F.try_element_at(hit, F.lit(1)))


def parse_amount(text: Column) -> Column:
    """Amount text with thousands separators removed, as money; null if bad."""
    return F.regexp_replace(text, ",", "").try_cast(MONEY)


def parse_day_first(text: Column) -> Column:
    return F.coalesce(*[F.try_to_date(text, f) for f in DAY_FIRST_FORMATS])


def _splits(lines: Column) -> Column:
    """One struct per ``S`` line with the ``E`` memo and ``$`` amount that
    follow it, in any order, before the next ``S``."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(lines), F.lit(1))),
                      lambda i: F.substring(F.try_element_at(lines, i), 1, 1) == "S")

    def split_of(i: Column) -> Column:
        stop = F.coalesce(F.array_min(F.filter(starts, lambda j: j > i)), F.size(lines) + 1)
        rest = F.slice(lines, i + 1, stop - i - 1)
        return F.struct(_value(F.try_element_at(lines, i)).alias("category"), _first(rest, "E").alias("memo"),
                        parse_amount(_first(rest, "$")).alias("amount"))

    return F.transform(starts, split_of)


def qif_records(files: DataFrame) -> DataFrame:
    """Every record of every file in ``files`` (``file_path`` and ``body``),
    numbered 1.. in file order, with its parsed fields and ``valid`` (date
    and amount both parsed). Line endings do not matter; header lines and
    blank lines are skipped; a last record without ``^`` counts."""
    text = F.regexp_replace("body", "\r\n?", "\n")
    chunks = F.split(text, r"(?m)^[ \t]*\^[^\n]*$")
    records = F.transform(chunks, lambda c: F.filter(
        F.transform(F.split(c, "\n"), lambda l: F.trim(l)),
        lambda l: (l != "") & (F.substring(l, 1, 1) != "!")))
    records = F.filter(records, lambda r: F.size(r) > 0)
    rec = files.select("file_path", F.posexplode(records).alias("_pos", "_lines"))
    ls = F.col("_lines")
    amount_text = F.coalesce(_first(ls, "T"), _first(ls, "U"))
    return rec.select(
        "file_path", (F.col("_pos") + 1).cast("bigint").alias("line_number"),
        parse_day_first(_first(ls, "D")).alias("transaction_date"),
        parse_amount(amount_text).alias("amount"),
        _first(ls, "P").alias("payee"), _first(ls, "M").alias("memo"), _first(ls, "N").alias("check_number"),
        _first(ls, "C").alias("cleared"), _first(ls, "L").alias("category"),
        _splits(ls).cast(SPLIT_TYPE).alias("splits"),
    ).withColumn("valid", F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
