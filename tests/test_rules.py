"""The rule index finds the same winners as testing every rule against every row.

Rules, memos and names are made up for the tests.
"""

from __future__ import annotations

import random
import re

from ledgerlens.operators import rules as R

ROWS = ("household_id bigint, bank_name string, account_name string, number int, transaction_description string, memo string, "
        "transaction_type string, sender string, recipient string")
RULES = ("rule_id bigint, household_id bigint, transaction_description string, transaction_type string, sender string, "
         "recipient string, account_name string, category string, subcategory string, store string, internal_indicator string")
PIECES = ["shop", "a", "ab", "%", "_", "café", "x.y", "\\", " on ", "Line", "(1", "é"]


def text(draw: random.Random, most: int) -> str | None:
    return draw.choice([None, " ", *["".join(draw.choice(PIECES) for _ in range(draw.randrange(1, most))) for _ in range(5)]])


def made_up(count: int, rules: int) -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(count)
    rows = [(draw.randrange(3), "Bank", draw.choice(["Main", " Card"]), number, text(draw, 5), text(draw, 6), draw.choice([None, "debit", "CREDIT "]),
             draw.choice([None, "Ann", "bob "]), draw.choice([None, "Ann", "Cy"])) for number in range(count)]
    found = [(number, draw.choice([None, 0, 1]), text(draw, 4), draw.choice([None, None, "Debit"]), draw.choice([None, None, "ANN"]),
              draw.choice([None, None, "cy"]), draw.choice([None, None, "main", "card"]), f"c{number}", "s", None, None) for number in range(rules)]
    return rows, found


def clean(value: str | None) -> str | None:
    return (value or "").strip(" ").lower() or None


def winner(row: tuple, rules: list[tuple]) -> int | None:
    household, _, account, _, description, memo, kind, sender, recipient = row
    words, best = clean(description) or clean(memo), (0, 0, 0)
    for number, owner, pattern, *conditions, _, _, _, _ in rules:
        pattern = clean(pattern)
        wanted = list(zip(map(clean, conditions), map(clean, (kind, sender, recipient, account)), strict=True))
        regex = "".join({"%": ".*", "_": "."}.get(one, re.escape(one)) for one in pattern or "")
        if (owner in (None, household) and all(want is None or want == have for want, have in wanted)
                and (pattern is None or words is not None and re.search(regex, words, re.S))):
            count = sum(want is not None for want, _ in wanted) + (pattern is not None)
            best = max(best, (count, len(pattern or ""), -number)) if count else best
    return -best[2] if best[0] else None


def test_index_finds_the_winners_of_all_rules(spark):
    rows, rules = made_up(400, 120)
    rules = [(number + 1, *rest) for number, *rest in rules]
    found = R.apply_rules(spark.createDataFrame(rows, ROWS), spark.createDataFrame(rules, RULES)).collect()
    assert {row["number"]: row["rule_id"] for row in found} == {row[3]: winner(row, rules) for row in rows}
    assert sum(row["rule_id"] is not None for row in found) > 100


def test_each_pattern_is_filed_once_under_a_rare_piece(spark):
    rules = [(k, k % 2 or None, f"the shop {k // 2:03}", None, None, None, None, "c", "s", None, None) for k in range(600)]
    indexed = R.index_patterns(R.prepare_rules(spark.createDataFrame(rules, RULES)))
    assert indexed.count() == 300 and indexed.groupBy("r_piece").count().groupBy().max("count").first()[0] <= 10


def test_without_rules(spark):
    rows, _ = made_up(5, 1)
    found = R.apply_rules(spark.createDataFrame(rows, ROWS), spark.createDataFrame([], RULES)).collect()
    assert {row["category"] for row in found} == {"Uncategorized"} and len(found) == 5
