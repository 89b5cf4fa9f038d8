"""Rule-based categorisation: a theta join of transactions against rules.

A rule has up to five optional conditions: account name, sender, recipient
and transaction type (equal after trimming and case-folding) and a text
pattern matched anywhere in the description, else the memo, ignoring case,
with ``%`` for any run and ``_`` for one character. Blank means "any"; a rule
with no condition matches nothing. The winner has the most conditions, then
the longest pattern, then the lowest ``rule_id``.

Plan shape. Nothing is tested against every row, nor every rule against
everything. Distinct patterns first meet distinct texts through an index: each
pattern is filed under one three-letter piece that every match must hold, the
one that fewest patterns share, and a text looks up the pieces it holds. The
distinct match tuples of the ledger then join their rules on the patterns found
in their text, or, for rules without a pattern, on one of the other conditions,
within their household and among the shared rules. The same joins serve any
number of rules; the planner broadcasts the small sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_to_null

TUPLE_KEYS = ["household_id", "bank_name", "account_name",
              "m_sender", "m_recipient", "m_type", "m_text"]
WINNER_COLS = ["r_rule_id", "r_category", "r_subcategory", "r_store", "r_internal_indicator"]


def match_columns(df: DataFrame, mask_digits: bool = False) -> DataFrame:
    """Add the normalised row columns a rule is tested against.

    With ``mask_digits`` every digit of the text becomes ``#``. When no rule
    pattern holds a digit or ``#`` this changes no match — a pattern cannot
    match inside a digit, ``_`` still meets exactly one character — but
    memos that differ only in receipt or card numbers collapse into one
    match tuple, so far fewer tuples meet the rules.
    """
    text = F.lower(F.coalesce(blank_to_null("transaction_description"), blank_to_null("memo")))
    if mask_digits:
        text = F.translate(text, "0123456789", "##########")
    return df.withColumns({
        "m_sender": F.upper(blank_to_null("sender")),
        "m_recipient": F.upper(blank_to_null("recipient")),
        "m_type": F.upper(blank_to_null("transaction_type")),
        "m_text": text,
    })


def patterns_hold_digits(rules: DataFrame) -> bool:
    """True when any rule's description pattern holds a digit or ``#``."""
    return rules.filter(F.col("transaction_description").rlike("[0-9#]")).limit(1).count() > 0


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalise rule conditions and compute each rule's rank inputs."""
    r = rules.select(
        F.col("rule_id").alias("r_rule_id"),
        F.col("household_id").alias("r_household_id"),
        F.lower(blank_to_null("account_name")).alias("r_account"),
        F.upper(blank_to_null("sender")).alias("r_sender"),
        F.upper(blank_to_null("recipient")).alias("r_recipient"),
        F.upper(blank_to_null("transaction_type")).alias("r_type"),
        blank_to_null("transaction_description").alias("r_pattern"),
        F.trim("category").alias("r_category"),
        F.trim("subcategory").alias("r_subcategory"),
        blank_to_null("store").alias("r_store"),
        blank_to_null("internal_indicator").alias("r_internal_indicator"),
    )
    present = [F.col(c).isNotNull().cast("int") for c in
               ("r_account", "r_sender", "r_recipient", "r_type", "r_pattern")]
    spec = present[0] + present[1] + present[2] + present[3] + present[4]
    return (r.withColumns({
        "r_specificity": spec,
        "r_pattern_len": F.coalesce(F.length("r_pattern"), F.lit(0)),
        "r_pattern_lower": F.lower("r_pattern"),
        "r_like": F.lower(F.concat(F.lit("%"), F.replace("r_pattern", F.lit("\\"), F.lit("\\\\")), F.lit("%"))),
        "r_literal": ~F.col("r_pattern").contains("%") & ~F.col("r_pattern").contains("_"),
    }).filter(F.col("r_specificity") > 0))


def rule_condition() -> Column:
    """True when the rule columns (``r_*``) accept the tuple columns (``m_*``), the text pattern aside."""
    def eq(tx: Column, rule: str) -> Column:
        return F.col(rule).isNull() | (tx == F.col(rule))

    household_ok = F.col("r_household_id").isNull() | (F.col("household_id") == F.col("r_household_id"))
    return (household_ok & eq(F.lower(F.trim("account_name")), "r_account")
            & eq(F.col("m_sender"), "r_sender") & eq(F.col("m_recipient"), "r_recipient")
            & eq(F.col("m_type"), "r_type"))


def _pieces(text: Column, size: int) -> Column:
    """All distinct pieces of ``size`` characters, found in one pass; an empty array for shorter texts."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def index_patterns(prepared: DataFrame) -> DataFrame:
    """Distinct patterns with ``r_piece``, the piece of text under which each is filed.

    Shorter pieces serve patterns without three letters in a row, and the empty
    one serves patterns of wildcards only.
    """
    patterns = prepared.filter("r_pattern is not null").select("r_pattern_lower", "r_like", "r_literal").distinct()
    runs = F.filter(F.split("r_pattern_lower", "[%_]+"), lambda run: run != "")
    longest = F.least(F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)), F.lit(3))
    pieces = F.when(longest == 3, F.array_distinct(F.flatten(F.transform(runs, lambda run: _pieces(run, 3))))) \
        .when(longest > 0, F.filter(runs, lambda run: F.length(run) == longest)).otherwise(F.array(F.lit("")))
    filed = patterns.withColumn("r_piece", F.explode(pieces))
    shared_by = filed.groupBy("r_piece").count()
    return filed.join(shared_by, "r_piece").groupBy("r_pattern_lower", "r_like", "r_literal").agg(
        F.min_by("r_piece", F.struct("count", "r_piece")).alias("r_piece"))


def matching_patterns(texts: DataFrame, prepared: DataFrame) -> DataFrame:
    """``m_text, r_pattern_lower`` for every distinct text and each pattern that it matches."""
    patterns = index_patterns(prepared)
    sizes = sorted(row[0] for row in patterns.select(F.length("r_piece")).distinct().collect())
    held = [_pieces(F.col("m_text"), size) if size else F.array(F.lit("")) for size in sizes]
    pieces = F.concat(*held) if held else F.array().cast("array<string>")
    met = texts.withColumn("r_piece", F.explode(pieces)).join(patterns, "r_piece")
    matches = F.when(F.col("r_literal"), F.contains("m_text", "r_pattern_lower")).otherwise(F.expr("m_text LIKE r_like"))
    return met.filter(matches).select("m_text", "r_pattern_lower")


def best_rules(tuples: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct match tuple with at least one matching rule, the
    winning rule's ``r_*`` columns."""
    prepared = prepare_rules(rules)
    found_by = F.coalesce(*(F.when(F.col(f"r_{name}").isNotNull(), F.struct(F.lit(name).alias("by"), F.col(f"r_{name}").alias("value")))
                            for name in ("pattern_lower", "sender", "recipient", "account", "type")))
    filed = prepared.withColumns({"r_found_by": found_by, "r_scope": F.coalesce(F.col("r_household_id").cast("string"), F.lit("shared"))})
    texts = tuples.select("m_text").filter("m_text is not null").distinct()
    by_text = tuples.join(matching_patterns(texts, prepared), "m_text").select(
        *TUPLE_KEYS, F.struct(F.lit("pattern_lower").alias("by"), F.col("r_pattern_lower").alias("value")).alias("r_found_by"))
    looked_up = {"sender": F.col("m_sender"), "recipient": F.col("m_recipient"), "account": F.lower(F.trim("account_name")), "type": F.col("m_type")}
    by_condition = tuples.select(*TUPLE_KEYS, F.explode(F.array(*(
        F.struct(F.lit(name).alias("by"), value.alias("value")) for name, value in looked_up.items()))).alias("r_found_by"))
    scopes = F.explode(F.array(F.col("household_id").cast("string"), F.lit("shared")))
    met = by_text.unionByName(by_condition).withColumn("r_scope", scopes).join(filed, ["r_scope", "r_found_by"])
    rank = F.struct(F.col("r_specificity"), F.col("r_pattern_len"), (-F.col("r_rule_id")).alias("neg_id"))
    best = met.filter(rule_condition()).groupBy(*TUPLE_KEYS).agg(F.max_by(F.struct(*WINNER_COLS), rank).alias("w"))
    return best.select(*TUPLE_KEYS, *[F.col("w." + c).alias(c) for c in WINNER_COLS])


def category_type(category: Column, internal_indicator: Column) -> Column:
    """Category type by first match: Internal, Capital (Property), Income
    (Salary), Financial (Mortgage, Bank Transaction), Unclassified
    (Uncategorized), else Expense."""
    internal = (F.lower(F.trim(internal_indicator)) == "internal") | (category == "Internal")
    return (F.when(F.coalesce(internal, F.lit(False)), "Internal")
            .when(category == "Property", "Capital")
            .when(category == "Salary", "Income")
            .when(category.isin("Mortgage", "Bank Transaction"), "Financial")
            .when(category == "Uncategorized", "Unclassified")
            .otherwise("Expense"))


def type_flags(type_col: str = "category_type") -> dict[str, Column]:
    """The four boolean flags that follow from the category type."""
    t = F.col(type_col)
    return {
        "is_internal_transfer": t == "Internal",
        "is_income_transaction": t == "Income",
        "is_property_transaction": t == "Capital",
        "is_financial_service": t == "Financial",
    }


def apply_rules(df: DataFrame, rules: DataFrame, tuple_source: DataFrame | None = None,
                beside: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None) -> DataFrame:
    """Add ``rule_id, category, subcategory, store, internal_indicator,
    category_type`` and the four type flags to every row of ``df``.

    The row count is kept; unmatched rows get category and subcategory
    ``Uncategorized`` and a null store and rule. ``tuple_source`` (rows with
    the same columns, e.g. the rows before deduplication) supplies the
    distinct match tuples when given: any superset of ``df``'s tuples gives
    the same result, and reading it straight from the source spares the
    rule matching a second run of whatever produced ``df``. When ``df`` is
    gathered by account, ``beside`` brings other rows to the same partitions,
    given their account columns, so that the rows of ``df`` stay where they are.
    """
    mask = not patterns_hold_digits(rules)
    keyed = match_columns(df, mask)
    source = match_columns(tuple_source, mask) if tuple_source is not None else keyed
    tuples = source.select(*TUPLE_KEYS).distinct()
    winners = best_rules(tuples, rules).select(
        *[F.col(c).alias("w_" + c) for c in TUPLE_KEYS], *WINNER_COLS)
    if beside is not None:
        winners = beside(winners, ["w_" + c for c in TUPLE_KEYS[:3]])
    # household, bank and account are never null: plain equality keeps the
    # account partitioning usable for the join; the rest may be null.
    cond = [F.col(c) == F.col("w_" + c) for c in TUPLE_KEYS[:3]] + \
        [F.col(c).eqNullSafe(F.col("w_" + c)) for c in TUPLE_KEYS[3:]]
    matched = F.col("r_rule_id").isNotNull()
    out = keyed.join(winners, on=cond, how="left").select(
        *df.columns,
        F.col("r_rule_id").alias("rule_id"),
        F.when(matched, F.col("r_category")).otherwise(F.lit("Uncategorized")).alias("category"),
        F.when(matched, F.col("r_subcategory")).otherwise(F.lit("Uncategorized")).alias("subcategory"),
        F.col("r_store").alias("store"),
        F.col("r_internal_indicator").alias("internal_indicator"),
    )
    out = out.withColumn("category_type", category_type(F.col("category"), F.col("internal_indicator")))
    return out.withColumns(type_flags())
