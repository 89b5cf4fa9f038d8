"""Reconciliation checks, quality gates and report health.

Checks are produced as one long table ``(household_id, month, domain,
check_name, left_value, right_value, delta, pass)``: each domain builds one
wide row per household month in a single pass and unpivots it with
``inline``, instead of scanning its inputs once per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import as_of_lit, month_of
from ledgerlens.functions.flows import income_value, outflow_value, spend_value

HH = ["household_id"]
KEY = ["household_id", "month"]


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _check_structs(domain: str, specs: list[tuple], tol: float, tol_pct: float) -> list[Column]:
    """One struct per ``(check_name, left, right[, kind])`` spec.

    ``kind`` 'equal' (default) passes when ``abs(delta) <= max(tol,
    tol_pct * abs(right))``; 'at_most' passes when ``left <= right + tol``.
    A missing side leaves ``pass`` null.
    """
    structs = []
    for spec in specs:
        name, left, right = spec[:3]
        kind = spec[3] if len(spec) > 3 else "equal"
        delta = left - right
        if kind == "equal":
            ok = F.abs(delta) <= F.greatest(F.lit(tol), F.lit(tol_pct) * F.abs(right))
        else:
            ok = left <= right + F.lit(tol)
        ok = F.when(left.isNotNull() & right.isNotNull(), ok)
        structs.append(F.struct(F.lit(domain).alias("domain"), F.lit(name).alias("check_name"),
                                left.alias("left_value"), right.alias("right_value"), delta.alias("delta"),
                                ok.alias("pass")))
    return structs


def _unpivot(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(*KEY, F.inline(F.array(*structs)))


def outflow_by_category(fact: DataFrame) -> DataFrame:
    """The outflow breakdown report: OUTFLOW per household, month, category."""
    return fact.filter(outflow_value().isNotNull()).groupBy(
        "household_id", month_of("transaction_date").alias("month"), "category").agg(
        F.sum(outflow_value()).alias("amount"))


def _fact_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("household_id", month_of("transaction_date").alias("month")).agg(
        F.sum(outflow_value()).alias("f_outflow"),
        F.count(outflow_value()).alias("f_outflow_rows"),
        F.sum(F.when(F.col("category") == "Uncategorized", outflow_value())).alias("f_uncat"),
        F.sum(income_value()).alias("f_income"),
        F.sum(spend_value()).alias("f_spend"),
        F.sum(F.when(F.col("category") == "Uncategorized", income_value())).alias("f_uncat_income"))


def reconcile_outflows(summary: DataFrame, fact: DataFrame, tol: float = 0.01, tol_pct: float = 0.02) -> DataFrame:
    """Four checks per household month between the budget summary, the
    outflow breakdown and the fact: total, category coverage, uncategorised
    amount and row count."""
    return _outflow_checks(summary, fact, tol, tol_pct).drop("domain")


def _outflow_wide(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Budget summary, outflow breakdown and fact totals side by side per
    household month (full outer, so a month missing on one side stays)."""
    rep = summary.select("household_id", F.col("budget_month").alias("month"), "total_income", "total_expenses",
                         "net_cash_flow", "savings_rate_pct", "expense_ratio_pct", "mortgage_expenses",
                         "household_expenses", "food_expenses", "family_expenses", "expense_count")
    brk = outflow_by_category(fact).groupBy(*KEY).agg(
        F.sum("amount").alias("b_total"),
        F.coalesce(F.sum(F.when(F.col("category") == "Uncategorized", F.col("amount"))), F.lit(0)).alias("b_uncat"))
    return rep.join(brk, KEY, "full").join(_fact_month(fact), KEY, "full")


def _outflow_structs(tol: float, tol_pct: float) -> list[Column]:
    zero = F.lit(0.0)
    has_fact = F.col("f_outflow_rows").isNotNull()
    f_out = F.coalesce(_d("f_outflow"), zero)
    specs = [
        ("total", _d("total_expenses"), F.when(has_fact, f_out)),
        ("category_coverage", _d("b_total"), F.when(has_fact, f_out)),
        ("uncategorised", _d("b_uncat"), F.when(has_fact, F.coalesce(_d("f_uncat"), zero))),
        ("row_count", _d("expense_count"), _d("f_outflow_rows")),
    ]
    return _check_structs("outflows", specs, tol, tol_pct)


def _outflow_checks(summary: DataFrame, fact: DataFrame, tol: float, tol_pct: float) -> DataFrame:
    return _unpivot(_outflow_wide(summary, fact), _outflow_structs(tol, tol_pct))


def reconciliation_summary(checks: DataFrame) -> DataFrame:
    """Passed, failed and total checks per household month; PASS when none
    failed (a null result counts in neither)."""
    s = checks.groupBy(*KEY).agg(
        F.count_if(F.col("pass")).cast("bigint").alias("passed"),
        F.count_if(~F.col("pass")).cast("bigint").alias("failed"),
        F.count(F.lit(1)).cast("bigint").alias("total"))
    latest = F.max("month").over(Window.partitionBy("household_id"))
    return s.select(*KEY, "passed", "failed", "total",
                    F.when(F.col("failed") == 0, "PASS").otherwise("FAIL").alias("status"),
                    (F.col("month") == latest).alias("is_latest"))


DOMAIN_WEIGHT = {"report_vs_fact": 1, "reports_agree": 2, "balances": 3, "outflows": 4, "components": 5, "ratios": 6,
                 "categories": 7, "property": 8, "yoy": 9, "ratio_bounds": 10}
DOMAIN_ACTION = {
    "report_vs_fact": "Rebuild the report from the current fact",
    "reports_agree": "Rebuild both reports from the same fact",
    "balances": "Refresh the daily balances and net worth",
    "outflows": "Recheck outflow filters and the category breakdown",
    "components": "Recompute net and bucket totals",
    "ratios": "Recompute derived ratios",
    "categories": "Add categorisation rules for the largest uncategorised memos",
    "property": "Check the valuations recorded for the month",
    "yoy": "Confirm the year-on-year jump is real or fix the source month",
    "ratio_bounds": "Inspect the month's income and expenses for bad rows",
}


def _latest_failures(checks: DataFrame) -> DataFrame:
    """Failed checks of each household's latest month in which any check had figures to compare."""
    latest = checks.where("pass is not null").groupBy("household_id").agg(F.max("month").alias("month"))
    return checks.join(latest, KEY).filter(F.col("pass") == F.lit(False))


def _lookup(mapping: dict, col: str, default) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[F.col(col)], F.lit(default))


def fix_order(checks: DataFrame) -> DataFrame:
    """Failed checks of each household's latest month, ranked by absolute
    delta, then domain weight, with an action."""
    f = _latest_failures(checks).withColumn("_w", _lookup(DOMAIN_WEIGHT, "domain", 99))
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        F.abs("delta").desc_nulls_last(), F.col("_w"), F.col("domain"), F.col("check_name")))
    return f.select("household_id", "month", rank.cast("int").alias("fix_rank"), "domain", "check_name",
                    "left_value", "right_value", "delta", _lookup(DOMAIN_ACTION, "domain", "Investigate").alias("action"))


SEVERITY_ORDER = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3}


def quality_blockers(checks: DataFrame) -> DataFrame:
    """Per household and domain with failures in the latest month: count,
    impact and severity, ranked."""
    g = _latest_failures(checks).groupBy("household_id", "domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.coalesce(F.sum(F.abs("delta")), F.lit(0.0)).alias("impact"))
    sev = (F.when((F.col("failures") >= 5) | (F.col("impact") > 50000), "CRITICAL")
           .when((F.col("failures") >= 3) | (F.col("impact") > 20000), "HIGH").otherwise("MEDIUM"))
    g = g.withColumn("severity", sev)
    rank = F.row_number().over(Window.partitionBy("household_id").orderBy(
        _lookup(SEVERITY_ORDER, "severity", 9), F.col("impact").desc(), F.col("domain")))
    return g.select("household_id", "domain", "failures", "impact", "severity", rank.cast("int").alias("rank"))


ACCOUNT_DOMAINS = ["report_vs_fact", "components", "ratio_bounds", "balances", "property"]
CATEGORY_DOMAINS = ["outflows", "categories"]
CROSS_DOMAINS = ["report_vs_fact", "reports_agree", "ratios", "components", "yoy"]


def check_details(checks: DataFrame) -> DataFrame:
    """Latest failures routed to the entities to inspect: accounts,
    categories and cross-report comparisons; a failure can appear under
    two entities."""
    f = _latest_failures(checks)
    parts = []
    for entity, domains in (("account", ACCOUNT_DOMAINS), ("category", CATEGORY_DOMAINS),
                            ("cross_domain", CROSS_DOMAINS)):
        parts.append(f.filter(F.col("domain").isin(*domains)).select(
            "household_id", "month", F.lit(entity).alias("entity_type"), "domain", "check_name", "left_value",
            "right_value", "delta"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_drift(left: DataFrame, right: DataFrame, keys: list[str], pairs: list[tuple[str, str]],
                 tol: float = 0.01, key_names: list[str] | None = None) -> DataFrame:
    """Rows where two reports disagree on shared metrics: a key present on
    one side only, or a metric differing by more than ``tol``. ``pairs``
    lists (left column, right column); the metric is named by the left
    column."""
    names = key_names or keys
    l_cols = [F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)]
    r_cols = [F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)]
    lm = left.select(*l_cols, F.lit(True).alias("_l"), *[F.col(a).cast("double").alias(f"_l_{a}") for a, _ in pairs])
    rm = right.select(*r_cols, F.lit(True).alias("_r"), *[F.col(b).cast("double").alias(f"_r_{a}") for a, b in pairs])
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_lk{i}").eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    j = lm.join(rm, cond, "full")
    metrics = F.array(*[F.struct(F.lit(a).alias("metric"), F.col(f"_l_{a}").alias("left_value"),
                                 F.col(f"_r_{a}").alias("right_value")) for a, _ in pairs])
    out = j.select(*[F.coalesce(F.col(f"_lk{i}"), F.col(f"_rk{i}")).alias(n) for i, n in enumerate(names)],
                   "_l", "_r", F.inline(metrics))
    diff = F.col("left_value") - F.col("right_value")
    one_side = F.col("_l").isNull() | F.col("_r").isNull()
    return out.filter(one_side | (F.abs(diff) > tol)).select(*names, "metric", "left_value", "right_value",
                                                             diff.alias("difference"))


def report_health(reports: dict[str, DataFrame], households: DataFrame, as_of,
                  recent_days: int = 30) -> DataFrame:
    """Post-build health checks per household over named reports.

    ``reports`` maps a report name to ``(DataFrame, date column, value
    column, minimum periods, severity)``; for each report four checks run:
    populated (rows > 0), non-zero (value not all zero), recent (latest
    date within ``recent_days`` of as_of's month start for monthly reports)
    and long enough (at least the minimum number of periods). Check ids run
    DQ001, DQ002, ... in report order. ``passed`` is false for failures;
    only ``high`` severity failures fail the run (``blocks_publish``).
    """
    d = as_of_lit(as_of)
    parts = []
    n = 0
    for name, (df, date_col, value_col, min_periods, severity) in reports.items():
        agg = df.groupBy("household_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col(value_col).cast("double") != 0).alias("_nonzero"),
            F.max(date_col).alias("_latest"),
            F.count_distinct(date_col).alias("_periods"))
        j = households.join(agg, HH, "left")
        rows = F.coalesce(F.col("_rows"), F.lit(0))
        recent = F.datediff(F.trunc(d, "month"), F.trunc(F.col("_latest"), "month")) <= recent_days + 31
        checks = [("populated", rows > 0, rows), ("non_zero", F.coalesce(F.col("_nonzero"), F.lit(0)) > 0,
                                                   F.coalesce(F.col("_nonzero"), F.lit(0))),
                  ("recent", F.coalesce(recent, F.lit(False)), F.datediff(d, F.col("_latest"))),
                  ("long_enough", F.coalesce(F.col("_periods"), F.lit(0)) >= min_periods,
                   F.coalesce(F.col("_periods"), F.lit(0)))]
        structs = []
        for kind, ok, value in checks:
            n += 1
            structs.append(F.struct(F.lit(f"DQ{n:03d}").alias("check_id"), F.lit(name).alias("report"),
                                    F.lit(kind).alias("check_kind"), F.lit(severity).alias("severity"),
                                    value.cast("double").alias("observed"), ok.alias("passed")))
        parts.append(j.select("household_id", F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("blocks_publish", (F.col("severity") == "high") & ~F.col("passed"))
