"""Find credentials in texts: a trigram index picks the texts to search.

Every rule is a regular expression. From its fixed parts follows a Boolean
query: a match needs all trigrams of at least one of a few strings. An
inverted index over those trigrams gives the texts that satisfy the query, and
only they are searched. Rules without such strings are searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.native import let
from ledgerlens.llm.prefilter import likely_in


SPANS = "array<struct<start:bigint,order:int,kind:string,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. Matches whose ``value_group`` is shorter than
    ``min_value`` characters are dropped, with the text they cover."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 0


# In order of precedence where two kinds start at the same character.
BASE_RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
]
# Published token formats of common services, and key files.
SERVICE_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

# More variants of one fixed part than this are treated as no fixed part.
MAX_VARIANTS = 64


def _variants(nodes) -> set[str] | None:
    """All strings a piece of pattern can match, in lower case; None if too many."""
    found = {""}
    for op, value in nodes:
        if op is ops.LITERAL:
            step = {chr(value).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            step = {chr(code).lower() for _, code in value}
        elif op is ops.SUBPATTERN:
            step = _variants(value[-1])
        elif op is ops.BRANCH:
            parts = [_variants(branch) for branch in value[1]]
            step = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and value[0] in (0, 1) and value[1] == 1:
            step = _variants(value[2])
            step = step if step is None or value[0] else step | {""}
        else:
            step = None
        if step is None or len(found) * len(step) > MAX_VARIANTS:
            return None
        found = {a + b for a, b in product(found, step)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which a match needs one: all its trigrams, in lower case.

    An empty list means that no trigram is mandatory.
    """
    best: list[frozenset[str]] = []
    run: list = []
    for node in [*parser.parse(pattern), None]:
        longer = None if node is None else _variants([*run, node])
        if longer is not None:
            run.append(node)
            continue
        strings = _variants(run) or {""}
        options = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
        options = sorted((o for o in options if not any(other < o for other in options)), key=sorted)
        if min(map(len, options)) > min(map(len, best), default=0):
            best = options
        run = [node] if node is not None and _variants([node]) is not None else []
    return best


def trigram_postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """Inverted index: a row for each of ``trigrams`` and each text that holds it."""
    def held(lower: Column) -> Column:
        return F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(one)), F.lit(one)) for one in trigrams)))

    return docs.select(key, F.explode(let(F.lower(F.col(text)), held)).alias("trigram"))


def find_candidates(postings: DataFrame, key: str, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect postings: for each text the kinds whose query it satisfies."""
    spark = postings.sparkSession
    terms = [(kind, k, len(option), trigram) for kind, options in queries.items()
             for k, option in enumerate(options) for trigram in sorted(option)]
    wanted = spark.createDataFrame(terms, "kind string, option int, size int, trigram string")
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy(key, "kind", "option", "size").agg(F.count_distinct("trigram").alias("found"))
            .where(F.col("found") == F.col("size"))
            .groupBy(key).agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches of one rule, leftmost first, as (start, order, kind, end) in characters."""
    none = F.array().cast(SPANS)

    def placed(matches: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.value_group) if rule.min_value else matches
        parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
        start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))

        def step(seen: Column, part: Column) -> Column:
            begin = seen["at"] + F.length(part["gap"])
            end = begin + F.length(part["match"])
            span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
            keep = F.length(part["value"]) >= rule.min_value
            return F.struct(end.alias("at"), F.when(keep, F.concat(seen["spans"], F.array(span)))
                            .otherwise(seen["spans"]).alias("spans"))

        return F.aggregate(F.slice(parts, 1, F.size(matches)), start, step)["spans"]

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0),
               lambda matches: F.when(F.size(matches) == 0, none).otherwise(placed(matches)))


def find_secrets(docs: DataFrame, rules: list[SecretRule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``: all matches as (start, order, kind, end), in text order.

    Positions count characters, the end is exclusive. Kinds may overlap each
    other; matches of one kind do not. Every row is kept, repeated keys and
    rows included; null and empty texts have no secrets. A column ``secrets``
    that ``docs`` already has is replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    searched = [rule_spans(full, rule, k) for k, rule in enumerate(rules) if rule.kind not in queries]
    # Rows are matched by a hash of key and text, as keys may be null or repeat.
    keyed = docs.drop("secrets").withColumn("_row", F.xxhash64(key, text))
    rows = keyed.withColumn("_searched", F.concat(F.array().cast(SPANS), *searched))
    if queries:
        trigrams = sorted({one for query in queries.values() for option in query for one in option})
        candidates = find_candidates(trigram_postings(keyed, "_row", text, trigrams), "_row", queries)
        verified = [F.when(F.array_contains("kinds", rule.kind), rule_spans(full, rule, k)).otherwise(F.array().cast(SPANS))
                    for k, rule in enumerate(rules) if rule.kind in queries]
        found = (likely_in(keyed.select("_row", text), candidates, "_row").join(candidates, "_row")
                 .select("_row", F.concat(*verified).alias("_verified")).where(F.size("_verified") > 0)
                 .dropDuplicates(["_row"]))
        rows = rows.join(found, "_row", "left")
    else:
        rows = rows.withColumn("_verified", F.array().cast(SPANS))
    spans = F.concat("_searched", F.coalesce("_verified", F.array().cast(SPANS)))
    return rows.withColumn("secrets", F.array_sort(spans)).drop("_row", "_searched", "_verified")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
