"""Text clean-up for memos, merchants and rule patterns.

All of it is built from Spark's regular-expression functions, so it runs in
the JVM inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Memo noise that varies between otherwise identical charges: receipt numbers,
# "Date dd Mon yyyy" stamps and card numbers.
RECEIPT_PATTERN = r"(?i)receipt\s*\d+"
DATE_STAMP_PATTERN = r"(?i)date\s+\d{1,2}\s+[a-z]{3}\s+\d{4}"
CARD_PATTERN = r"(?i)card\s*\d+"
NON_LETTER_RUN = r"[^\p{L}]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col) -> Column:
    """Trimmed text, or null when empty."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed != "", trimmed)


def normalize_memo(col) -> Column:
    """Memo without receipt, date-stamp and card noise, letters only, upper case.

    Non-ASCII letters count as letters. Returns null for a null memo and an
    empty string when nothing is left.
    """
    text = _c(col)
    for pattern in (RECEIPT_PATTERN, DATE_STAMP_PATTERN, CARD_PATTERN):
        text = F.regexp_replace(text, pattern, " ")
    text = F.regexp_replace(text, NON_LETTER_RUN, " ")
    return F.trim(F.upper(text))


def merchant(description="transaction_description", memo="memo") -> Column:
    """Merchant name: upper-cased trimmed description, else the memo."""
    return F.coalesce(F.upper(blank_to_null(description)), F.upper(blank_to_null(memo)))


def letters_key(col) -> Column:
    """Upper-cased text keeping only A-Z and spaces (not trimmed)."""
    return F.regexp_replace(F.upper(_c(col)), "[^A-Z ]", "")


def letters_only_key(col) -> Column:
    """Upper-cased text keeping only A-Z."""
    return F.regexp_replace(F.upper(_c(col)), "[^A-Z]", "")


def csv_quote(col) -> Column:
    """Text in double quotes with inner quotes doubled; null becomes ``""``."""
    return F.concat(F.lit('"'), F.regexp_replace(F.coalesce(_c(col), F.lit("")), '"', '""'), F.lit('"'))
