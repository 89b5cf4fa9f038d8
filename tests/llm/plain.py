"""Brute-force versions of the corpus operators, in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

SPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    return [word for word in re.split(f"[{SPACE}]+", text or "") if word]


def lower(text: str) -> str:
    return "".join(chr(ord(one) + 32) if "A" <= one <= "Z" else one for one in text)


def shingles(text: str | None, size: int) -> frozenset:
    found = words(lower(text or ""))
    if len(found) < size:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k:k + size]) for k in range(len(found) - size + 1))


def smallest_reachable(keys: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    parent = {key: key for key in keys}

    def root(key: int) -> int:
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {key: root(key) for key in keys}


def near_duplicates(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {key: shingles(text, size) for key, text in texts.items()}
    by_shingle: dict = {}
    for key, one in sets.items():
        for shingle in one:
            by_shingle.setdefault(shingle, []).append(key)
    pairs = {pair for keys in by_shingle.values() for pair in combinations(sorted(keys), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    component = smallest_reachable(list(texts), links)
    return {key: (len(sets[key]), component[key], component[key] == key) for key in texts}


def spans(text: str | None, rules: list[tuple[str, str, object]]) -> list[tuple[str, int, int]]:
    """Matches of ``(kind, pattern, test)`` rules that pass the test, rule by rule."""
    return [(kind, *match.span()) for kind, pattern, test in rules
            for match in re.finditer(pattern, text or "") if test(match)]


SECRETS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        total += sum(map(int, str(int(digit) * (2 if k % 2 else 1))))
    return total % 10 == 0


def count_digits(text: str) -> int:
    return sum("0" <= one <= "9" for one in text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count_digits(m[0]) <= 19 and luhn(re.sub(r"\D", "", m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count_digits(m[0]) <= 15),
]


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    found, seen, repeated = words(text), set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    often = Counter(windows)
    covered = {k + step for k, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    return len(found), sum(map(len, found)), sum(one in "#*$%&|<>" for one in text or ""), repeated, len(covered)


def repeated_lines(texts: dict[int, str | None], percent: int) -> set[tuple[int, int]]:
    """Documents and numbers of lines that resemble any earlier line; blank lines resemble none."""
    lines = [(key, k, frozenset(words(line.lower()))) for key in sorted(texts)
             for k, line in enumerate((texts[key] or "").split("\n")) if words(line)]
    return {(key, k) for at, (key, k, one) in enumerate(lines)
            if any(100 * len(one & other) >= percent * len(one | other) for _, _, other in lines[:at])}


def line_links(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """For each document, the links of its different line texts to all other line texts."""
    sets = {line: frozenset(words(lower(line))) for text in texts.values() for line in (text or "").split("\n") if words(line)}
    links = Counter()
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links.update((a, b))
    return {key: sum(links[line] for line in set((text or "").split("\n"))) for key, text in texts.items()}
