"""Category suggestions for uncategorised rows.

Memos are normalised once per distinct (household, memo); every later step
works on distinct normalised memos, not on rows. The fuzzy matcher is an
inverted index: tokens of unknown and known memos are equi-joined on
(household, token), so a memo only meets memos it shares a word with; the
pair overlap is counted by aggregation and the best partner kept by a
``max_by`` reduction. Adaptive execution splits a hot (household, token)
partition if one token is very common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import money_sum
from ledgerlens.functions.text import csv_quote, normalize_memo

HH = ["household_id"]
UNCATEGORIZED = "Uncategorized"

# Words too common in bank memos to say anything about the merchant.
STOP_WORDS = [
    "THE", "AND", "FOR", "WITH", "FROM", "PAY", "PAYMENT", "CARD", "PURCHASE", "ONLINE", "TRANSFER", "DEBIT",
    "CREDIT", "POS", "EFTPOS", "VISA", "REF", "RECEIPT", "DATE", "VALUE", "BANK", "ACCOUNT", "AUS", "PTY", "LTD",
    "INC", "COM", "WWW", "NET", "THANK",
]


def _uncategorised() -> Column:
    return F.col("category") == UNCATEGORIZED


def normalize_memos(fact: DataFrame) -> DataFrame:
    """One row per household and distinct non-null memo with its cleaned text."""
    return fact.filter(F.col("memo").isNotNull()).select("household_id", "memo").distinct() \
        .withColumn("normalized", normalize_memo("memo"))


def with_normalized(fact: DataFrame) -> DataFrame:
    """Fact rows with ``normalized`` memo text."""
    return fact.withColumn("normalized", normalize_memo("memo"))


def memo_category_votes(fact: DataFrame) -> DataFrame:
    """Majority category per household and normalised memo over categorised
    rows, with support, total and confidence."""
    rows = with_normalized(fact).filter(~_uncategorised() & F.col("normalized").isNotNull()
                                        & (F.col("normalized") != ""))
    counts = rows.groupBy("household_id", "normalized", "category", "subcategory", "store").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("household_id", "normalized")
    ranked = counts.withColumns({
        "total": F.sum("_n").over(w),
        "_rk": F.row_number().over(w.orderBy(F.col("_n").desc(), F.col("category").asc_nulls_first(),
                                             F.col("subcategory").asc_nulls_first(),
                                             F.col("store").asc_nulls_first()))})
    best = ranked.filter(F.col("_rk") == 1)
    return best.select("household_id", "normalized", "category", "subcategory", "store",
                       F.col("_n").cast("bigint").alias("support"), F.col("total").cast("bigint"),
                       (F.col("_n") / F.col("total")).alias("confidence"))


def memo_tokens(df: DataFrame, text: str = "normalized") -> DataFrame:
    """Distinct tokens (3+ letters, not stop words) of each row's text, as
    ``token`` rows next to the input columns, with ``n_tokens``."""
    words = F.array_distinct(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), " "),
                                      lambda w: (F.length(w) >= 3) & ~w.isin(*STOP_WORDS)))
    return df.withColumn("_tokens", words).withColumn("n_tokens", F.size("_tokens")) \
        .select("*", F.explode("_tokens").alias("token")).drop("_tokens")


def unknown_memos(fact: DataFrame) -> DataFrame:
    """Distinct normalised memos of uncategorised rows per household."""
    return with_normalized(fact).filter(_uncategorised() & F.col("normalized").isNotNull()
                                        & (F.col("normalized") != "")) \
        .select("household_id", "normalized").distinct()


def fuzzy_memo_matches(unknown: DataFrame, votes: DataFrame) -> DataFrame:
    """For each unknown memo, the known (voted) memo of the same household
    with the highest token Jaccard similarity, then overlap, then text."""
    u = memo_tokens(unknown.select("household_id", F.col("normalized").alias("unknown")), "unknown") \
        .withColumnRenamed("n_tokens", "_nu")
    k = memo_tokens(votes.select("household_id", F.col("normalized").alias("known"), "category", "subcategory",
                                 "store"), "known").withColumnRenamed("n_tokens", "_nk")
    pairs = u.join(k, ["household_id", "token"]).groupBy("household_id", "unknown", "known").agg(
        F.count(F.lit(1)).cast("bigint").alias("overlap"), F.first("_nu").alias("_nu"), F.first("_nk").alias("_nk"),
        F.first("category").alias("category"), F.first("subcategory").alias("subcategory"),
        F.first("store").alias("store"))
    pairs = pairs.withColumn("jaccard", F.col("overlap") / (F.col("_nu") + F.col("_nk") - F.col("overlap")))
    best = pairs.withColumn("_rk", F.row_number().over(Window.partitionBy("household_id", "unknown").orderBy(
        F.col("jaccard").desc(), F.col("overlap").desc(), F.col("known").asc())))
    return best.filter(F.col("_rk") == 1).select("household_id", "unknown", "known", "overlap", "jaccard",
                                                 "category", "subcategory", "store")


def suggest_rules(unknown: DataFrame, votes: DataFrame, fuzzy: DataFrame, min_jaccard: float = 0.2) -> DataFrame:
    """A suggested rule per uncategorised memo: an exact vote for the same
    text first, else a fuzzy match with Jaccard of at least ``min_jaccard``."""
    exact = unknown.join(votes, ["household_id", "normalized"]).select(
        "household_id", F.col("normalized").alias("pattern"), "category", "subcategory", "store",
        F.lit("exact").alias("method"), F.col("confidence").alias("score"))
    fz = fuzzy.filter(F.col("jaccard") >= min_jaccard).select(
        "household_id", F.col("unknown").alias("pattern"), "category", "subcategory", "store",
        F.lit("fuzzy").alias("method"), F.col("jaccard").alias("score"))
    fz = fz.join(exact.select("household_id", "pattern"), ["household_id", "pattern"], "left_anti")
    out = exact.unionByName(fz)
    line = F.concat_ws(",", csv_quote("pattern"), csv_quote("category"), csv_quote("subcategory"),
                       csv_quote("store"))
    return out.withColumn("csv_line", line)


PERIODS = [("month", "month"), ("quarter", "quarter"), ("year", "year")]


def high_value_uncategorized(fact: DataFrame, votes: DataFrame, fuzzy: DataFrame,
                             threshold: float = 200.0) -> DataFrame:
    """Uncategorised money out per month, quarter and year by account and
    memo, above ``threshold``, with the best suggestion (fuzzy preferred,
    any similarity; else the exact vote)."""
    rows = with_normalized(fact).filter(_uncategorised() & (F.col("transaction_amount") < 0))
    grains = F.array(*[F.struct(F.lit(name).alias("period_type"),
                                F.trunc("transaction_date", unit).alias("period_start")) for name, unit in PERIODS])
    long = rows.select("household_id", "account_name", "normalized", F.abs("transaction_amount").alias("v"),
                       F.inline(grains))
    agg = long.groupBy("household_id", "period_type", "period_start", "account_name", "normalized").agg(
        money_sum(F.col("v")).alias("total"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    agg = agg.filter(F.col("total") > threshold)
    fz = fuzzy.select("household_id", F.col("unknown").alias("normalized"), F.col("category").alias("_fc"),
                      F.col("subcategory").alias("_fs"))
    ex = votes.select("household_id", "normalized", F.col("category").alias("_ec"),
                      F.col("subcategory").alias("_es"))
    j = agg.join(fz, ["household_id", "normalized"], "left").join(ex, ["household_id", "normalized"], "left")
    use_fuzzy = F.col("_fc").isNotNull()
    return j.select("household_id", "period_type", "period_start", "account_name", "normalized", "total", "rows",
                    F.when(use_fuzzy, F.col("_fc")).otherwise(F.col("_ec")).alias("suggested_category"),
                    F.when(use_fuzzy, F.col("_fs")).otherwise(F.col("_es")).alias("suggested_subcategory"))


def triage_suggestions(high_value: DataFrame, votes: DataFrame, min_confidence: float = 0.4) -> DataFrame:
    """Cuts of the high-value list: rows with a suggestion, rows with a
    confident vote, and rows without a suggestion."""
    keys = ["household_id", "period_type", "period_start", "account_name", "normalized", "total"]
    confident = votes.filter((F.col("support") >= 1) & (F.col("confidence") >= min_confidence)) \
        .select("household_id", "normalized")
    suggested = high_value.filter(F.col("suggested_category").isNotNull()).select(F.lit("suggested").alias("cut"), *keys)
    conf = high_value.join(confident, ["household_id", "normalized"], "left_semi").select(
        F.lit("confident").alias("cut"), *keys)
    none = high_value.filter(F.col("suggested_category").isNull()).select(F.lit("unsuggested").alias("cut"), *keys)
    return suggested.unionByName(conf).unionByName(none)


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def uncategorized_merchants(fact: DataFrame) -> DataFrame:
    """Uncategorised money out grouped by a letters-only memo key, with a
    masked display name (most frequent memo), share and priority."""
    rows = fact.filter(_uncategorised() & (F.col("transaction_amount") < 0)).withColumns({
        "merchant_key": F.regexp_replace(F.upper("memo"), r"[^\p{L}]", ""), "v": F.abs("transaction_amount")})
    per_memo = rows.groupBy("household_id", "merchant_key", "memo").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("v").alias("_v"))
    g = per_memo.groupBy("household_id", "merchant_key").agg(
        F.sum("_n").cast("bigint").alias("rows"), money_sum(F.col("_v")).alias("total"),
        F.min_by("memo", F.struct((-F.col("_n")).alias("n"), F.col("memo"))).alias("_display"))
    hh_total = rows.groupBy("household_id").agg(F.sum("v").alias("_hh"))
    g = g.join(hh_total, HH).filter((F.col("rows") >= 2) | (F.col("total") >= 100))
    display = F.regexp_replace(F.regexp_replace("_display", EMAIL, "[email]"), r"\d{4,}", "####")
    t = F.col("total")
    prio = F.when(t >= 1000, "high").when(t >= 500, "medium").when(t >= 100, "low").otherwise("minimal")
    return g.select("household_id", "merchant_key", display.alias("display_name"), "rows", "total",
                    F.try_divide(100.0 * t.cast("double"), F.col("_hh").cast("double")).alias("share_pct"),
                    prio.alias("priority"))


def recent_uncategorized(fact: DataFrame, as_of) -> DataFrame:
    """Uncategorised money out of the 3 months up to as_of, by priority."""
    d = as_of_lit(as_of)
    rows = fact.filter(_uncategorised() & (F.col("transaction_amount") < 0)
                       & (F.col("transaction_date") > F.add_months(d, -3)) & (F.col("transaction_date") <= d))
    a = F.abs("transaction_amount")
    prio = (F.when(a >= 1000, "urgent").when(a >= 500, "high").when(a >= 200, "medium").when(a >= 100, "low")
            .otherwise("minimal"))
    return rows.select("household_id", "bank_name", "account_name", "primary_key", "transaction_date",
                       F.col("transaction_amount").alias("amount"), "memo", prio.alias("priority"))


def labeling_queue(fact: DataFrame, votes: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` uncategorised memo groups per household by rows x spend,
    with the accounts seen, a rule pattern and an exact-match suggestion."""
    rows = with_normalized(fact).filter(_uncategorised())
    g = rows.groupBy("household_id", "normalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), money_sum(F.abs("transaction_amount")).alias("total"),
        F.array_sort(F.collect_set("account_name")).alias("accounts"))
    g = g.withColumn("score", F.col("rows") * F.col("total").cast("double"))
    g = g.withColumn("rank", F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.col("score").desc(), F.col("normalized").asc_nulls_last()))).filter(F.col("rank") <= k)
    ex = votes.select("household_id", "normalized", F.col("category").alias("suggested_category"))
    j = g.join(ex, ["household_id", "normalized"], "left")
    return j.select("household_id", F.col("rank").cast("int"), "normalized", "rows", "total", "accounts", "score",
                    F.col("normalized").alias("pattern"), "suggested_category")


def merge_rules(rules: DataFrame, proposals: DataFrame) -> DataFrame:
    """All rules plus one new household rule per accepted proposal pattern
    and account that no rule of the household already has.

    New rule ids are the current maximum (one scalar read) plus the group's
    lowest proposal id, which is unique per group and needs no global
    numbering.
    """
    def cmp_key(c: str) -> Column:
        return F.coalesce(F.lower(F.trim(F.col(c))), F.lit(""))

    accepted = proposals.filter(F.lower(F.trim("decision")) == "accepted").withColumn(
        "_pattern", F.upper(F.trim("pattern")))
    groups = accepted.groupBy("household_id", "_pattern", "account_name").agg(
        F.min_by(F.struct("category", "subcategory", "store"), "proposal_id").alias("_p"),
        F.min("proposal_id").alias("_pid"))
    have = rules.filter(F.col("household_id").isNotNull()).select(
        "household_id", cmp_key("transaction_description").alias("_d"), cmp_key("account_name").alias("_a")).distinct()
    new = groups.withColumns({"_d": cmp_key("_pattern"), "_a": cmp_key("account_name")}) \
        .join(have, ["household_id", "_d", "_a"], "left_anti")
    top = rules.agg(F.max("rule_id")).first()[0] or 0
    added = new.select((F.lit(top) + F.col("_pid")).cast("bigint").alias("rule_id"), "household_id",
                       F.col("_pattern").alias("transaction_description"), "account_name",
                       F.col("_p.category").alias("category"), F.col("_p.subcategory").alias("subcategory"),
                       F.col("_p.store").alias("store"), F.lit(True).alias("is_new"))
    old = rules.select("rule_id", "household_id", "transaction_description", "account_name", "category",
                       "subcategory", "store", F.lit(False).alias("is_new"))
    return old.unionByName(added)


def _labelled(fact: DataFrame) -> DataFrame:
    """Categorised rows usable as training labels (Internal left out)."""
    return with_normalized(fact).filter(~_uncategorised() & (F.col("category") != "Internal")
                                        & F.col("normalized").isNotNull() & (F.col("normalized") != ""))


def train_memo_classifier(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-household multinomial naive Bayes over memo words.

    ``labelled`` has ``household_id, normalized, category``. Returns the
    word statistics ``(household_id, token, category, log_count)``, the
    category statistics ``(household_id, category, log_prior, log_norm)``
    and exact-text votes ``(household_id, normalized, category, confidence)``.
    Words here are the memo's distinct words of 2+ letters minus stop words.
    """
    words = F.array_distinct(F.filter(F.split("normalized", " "),
                                      lambda w: (F.length(w) >= 2) & ~w.isin(*STOP_WORDS)))
    docs = labelled.select("household_id", "normalized", "category").withColumn("_w", words)
    tok = docs.select("household_id", "category", F.explode("_w").alias("token"))
    tc = tok.groupBy("household_id", "token", "category").agg(F.count(F.lit(1)).alias("_n"))
    vocab = tok.groupBy("household_id").agg(F.count_distinct("token").alias("_v"))
    per_cat = docs.groupBy("household_id", "category").agg(
        F.count(F.lit(1)).alias("_docs"), F.sum(F.size("_w")).alias("_tokens"))
    per_cat = per_cat.join(vocab, HH, "left").withColumn("_hh_docs", F.sum("_docs").over(Window.partitionBy("household_id")))
    cats = per_cat.select("household_id", "category",
                          F.log(F.col("_docs") / F.col("_hh_docs")).alias("log_prior"),
                          F.log(F.col("_tokens") + F.coalesce(F.col("_v"), F.lit(0)) + F.lit(1)).alias("log_norm"))
    words_stats = tc.select("household_id", "token", "category", F.log(F.col("_n") + 1.0).alias("log_count"))
    votes = docs.groupBy("household_id", "normalized", "category").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("household_id", "normalized")
    votes = votes.withColumns({"_t": F.sum("_n").over(w), "_rk": F.row_number().over(
        w.orderBy(F.col("_n").desc(), F.col("category")))}).filter(F.col("_rk") == 1) \
        .select("household_id", "normalized", "category", (F.col("_n") / F.col("_t")).alias("confidence"))
    return words_stats, cats, votes


def predict_memo_categories(texts: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Predict a category per distinct ``(household_id, normalized)``.

    An exact-text vote wins; otherwise the naive Bayes score is taken over
    the categories that share at least one word with the text (a word a
    category never saw contributes only the smoothing term); texts with no
    known word get the household's most common category. ``confidence`` is
    the winner's posterior among the scored categories.
    """
    words_stats, cats, votes = model
    distinct = texts.select("household_id", "normalized").distinct()
    words = F.array_distinct(F.filter(F.split("normalized", " "),
                                      lambda w: (F.length(w) >= 2) & ~w.isin(*STOP_WORDS)))
    d = distinct.withColumn("_len", F.size(words)).select("*", F.explode_outer(words).alias("token"))
    hits = d.join(words_stats, ["household_id", "token"]).groupBy(
        "household_id", "normalized", "category", "_len").agg(F.sum("log_count").alias("_lc"))
    scored = hits.join(cats, ["household_id", "category"]).withColumn(
        "_score", F.col("log_prior") + F.col("_lc") - F.col("_len") * F.col("log_norm"))
    w = Window.partitionBy("household_id", "normalized")
    scored = scored.withColumn("_p", F.exp(F.col("_score") - F.max("_score").over(w)))
    scored = scored.withColumn("_post", F.col("_p") / F.sum("_p").over(w))
    nb = scored.groupBy("household_id", "normalized").agg(
        F.max_by(F.struct("category", "_post"), F.struct("_score", F.col("category"))).alias("_b"))
    top = cats.groupBy("household_id").agg(
        F.max_by(F.struct("category", F.exp("log_prior").alias("_post")),
                 F.struct("log_prior", "category")).alias("_f"))
    j = distinct.join(votes.withColumnRenamed("category", "_vc"), ["household_id", "normalized"], "left") \
        .join(nb, ["household_id", "normalized"], "left").join(top, HH, "left")
    pred = F.coalesce(F.col("_vc"), F.col("_b.category"), F.col("_f.category"))
    conf = F.when(F.col("_vc").isNotNull(), F.col("confidence")).when(
        F.col("_b.category").isNotNull(), F.col("_b._post")).otherwise(F.col("_f._post"))
    return j.select("household_id", "normalized", pred.alias("predicted_category"), conf.alias("confidence"))


def category_from_history(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Predicted category and confidence for every uncategorised row with a
    non-empty memo, learned from the household's categorised rows.

    A memo that holds nothing but numbers or dates gets the household's most
    common category; a household without categorised rows gets the one that most
    shared rules name."""
    model = train_memo_classifier(_labelled(fact))
    targets = with_normalized(fact).filter(_uncategorised() & (F.trim("memo") != "")).withColumn(
        "normalized", F.coalesce("normalized", F.lit("")))
    pred = predict_memo_categories(targets, model)
    shared = rules.filter(F.col("household_id").isNull() & ~F.trim("category").isin("Internal", UNCATEGORIZED)) \
        .groupBy(F.trim("category").alias("_shared")).count()
    common = shared.agg(F.max_by("_shared", F.struct("count", "_shared")).alias("_shared"),
                        (F.max("count") / F.sum("count")).alias("_share"))
    known = F.col("predicted_category").isNotNull()
    return targets.join(pred, ["household_id", "normalized"], "left").join(common).select(
        "household_id", "primary_key", F.coalesce("predicted_category", "_shared").alias("predicted_category"),
        F.when(known, F.col("confidence")).otherwise(F.col("_share")).alias("confidence"))


def holdout_accuracy(fact: DataFrame, buckets: int = 5) -> DataFrame:
    """Accuracy of the memo classifier on labelled rows held out by a hash
    of ``primary_key`` (one bucket of ``buckets``), trained on the rest."""
    rows = _labelled(fact).withColumn("_test", F.pmod(F.xxhash64("primary_key"), F.lit(buckets)) == 0)
    model = train_memo_classifier(rows.filter(~F.col("_test")))
    test = rows.filter(F.col("_test"))
    pred = predict_memo_categories(test, model)
    j = test.join(pred, ["household_id", "normalized"], "left")
    return j.agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("accuracy"))
