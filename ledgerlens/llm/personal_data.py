"""Find personal data in texts: fixed patterns, and a tagger that learns from them.

The patterns find e-mail addresses, IP addresses, payment card numbers and
phone numbers in their usual form. A character tagger is trained on those spans
and on rewritten forms of them, and adds what the patterns miss, such as a phone
number without its country code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_short_batches, values
from ledgerlens.llm.tagger import MARGIN, Tagger, symbols, train

KINDS = ["email", "ip", "card", "phone"]
# A run of letters or digits is entered at its start only, so that long runs take linear time.
PATTERNS = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PIECE = 96
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def digits_of(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(digit) * (1 + k % 2) for k, digit in enumerate(reversed(digits))]
    return sum(one - 9 * (one > 9) for one in doubled) % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    """Whether a match also has the numbers that its kind needs."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.split("."))
    if kind == "card":
        digits = digits_of(match)
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits_of(match)) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Valid matches of all patterns, by kind and then by start."""
    needed = {"email": "@", "ip": ".", "phone": "+"}
    return [(kind, *match.span()) for kind, pattern in PATTERNS.items() if needed.get(kind, "") in text
            for match in pattern.finditer(text) if is_valid(kind, match[0])]


def may_be(kind: str, text: str) -> bool:
    """Whether a span that the tagger proposes can be of its kind at all."""
    if kind == "email":
        return bool(regex.fullmatch(r"[\w.%+-]+\s?(?:@|[(\[]\s?at\s?[)\]])\s?[\w-]+(?:\s?\.\s?[\w-]+)+", text))
    if kind == "ip":
        return bool(regex.fullmatch(r"[0-9]{1,3}(?:[.:][0-9]{1,3}){3}", text)) and is_valid("ip", text.replace(":", "."))
    if kind == "phone":
        return bool(regex.fullmatch(r"[0-9(][0-9().\x20/-]+[0-9]", text)) and 9 <= len(digits_of(text)) <= 15 and not text.isdigit()
    return is_valid(kind, text)


def labelled_pieces(text: str, most: int = 12) -> list[tuple[str, str]]:
    """Short pieces of a text with one label digit per character.

    Pieces lie around the first ``most`` places with a digit or an ``@``; one
    more is cut from the middle of the text.
    """
    marks = np.zeros(len(text), np.uint8)
    for kind, start, end in pattern_spans(text):
        marks[start:end] = KINDS.index(kind) + 1
    pieces, reached = [], -1
    places = [match.start() for match in regex.finditer("[0-9]+|@", text)]
    for place in [*places, len(text) // 2]:
        if place >= reached and len(pieces) <= most:
            start = max(0, place - PIECE // 3)
            reached = start + PIECE
            pieces.append((text[start:reached], "".join(map(str, marks[start:reached].tolist()))))
    return pieces


# Other ways to write a span of a kind: a pattern and its replacement.
REWRITTEN = [
    ("email", "@", " [at] "), ("email", "@", "(at)"), ("ip", r"\.", ":"),
    ("card", r"^([0-9]{4})[\x20-]?([0-9]{4})[\x20-]?([0-9]{4})[\x20-]?", r"\1.\2.\3."),
    ("phone", r"^\+[0-9]+[\x20-]?", ""), ("phone", r"^\+[0-9]+\x20?\(([0-9]+)\)\x20?([0-9]+)-", r"\1.\2."),
]


def rewritten(piece: str, marks: str) -> Iterator[tuple[str, str]]:
    """Copies of a labelled piece in which one span is written differently."""
    for kind, pattern, replacement in REWRITTEN:
        number = str(KINDS.index(kind) + 1)
        start = marks.find(number)
        if start > 0:
            end = start + len(marks[start:]) - len(marks[start:].lstrip(number))
            span = regex.sub(pattern, replacement, piece[start:end])
            if span != piece[start:end]:
                yield (piece[:start] + span + piece[end:])[:PIECE], (marks[:start] + number * len(span) + marks[end:])[:PIECE]


def learn_tagger(docs: DataFrame, max_texts: int = 4_000, key: str = "doc_id", text: str = "text") -> Tagger:
    """Train on pieces of at most ``max_texts`` texts with digits or an ``@``, chosen by a hash of the key.

    At most 13 pieces of 96 characters of each text reach the Spark driver.
    """
    chosen = (docs.where(F.col(text).rlike("[0-9@]") & F.col(key).isNotNull()).select(key)
              .orderBy(F.xxhash64(key), key).limit(max_texts).distinct())

    @F.arrow_udf("array<struct<piece:string,marks:string>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("piece", pa.string()), ("marks", pa.string())]))
        for batch in batches:
            yield pa.array([[{"piece": piece, "marks": marks} for piece, marks in labelled_pieces(one or "")]
                            for one in values(batch)], kind)

    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(F.explode(cut(text)).alias("one")).select("one.*").collect()
    pieces = sorted({(piece, marks) for piece, marks in rows})
    pieces += [other for piece, marks in pieces for other in rewritten(piece, marks)]
    return train([symbols(piece) for piece, _ in pieces], [np.array([*marks], np.uint8) for _, marks in pieces], len(KINDS))


def tagged_spans(texts: list[str], tagger: Tagger) -> Iterator[list[tuple[str, int, int]]]:
    """Plausible spans that the tagger sees in each text."""
    gap = np.zeros(MARGIN, np.uint8)
    labels = tagger.label(np.concatenate([part for text in texts for part in (symbols(text), gap)]))
    at = 0
    for text in texts:
        own = labels[at:at + len(text)]
        at += len(text) + MARGIN
        edges = np.flatnonzero(np.diff(own, prepend=0, append=0)).tolist() if own.any() else []
        found = []
        for start, end in zip(edges, edges[1:], strict=False):
            if own[start]:
                kind, part = KINDS[own[start] - 1], text[start:end]
                start, end = start + len(part) - len(part.lstrip(" .,")), end - len(part) + len(part.rstrip(" .,"))
                if start < end and may_be(kind, text[start:end]):
                    found.append((kind, start, end))
        yield found


def merged_spans(base: list[tuple[str, int, int]], added: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """All of ``base`` and what ``added`` has outside it, by kind and then by start."""
    free = [one for one in added if all(one[2] <= start or end <= one[1] for _, start, end in base)]
    return sorted(base + free, key=lambda span: (KINDS.index(span[0]), span[1], span[2]))


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text", characters: int = 1 << 20) -> DataFrame:
    """Add ``base_spans`` (pattern matches) and ``spans`` (those and the tagger's), by kind and start.

    Positions count characters, the end is exclusive. The tagger reads whole
    texts, about ``characters`` at a time. Every row is kept, repeated ones
    included; null and empty texts have no spans. Columns of these names that
    ``docs`` already has are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(tagger)

    def found(texts: list[str]) -> list[dict]:
        rows = []
        for one, added in zip(texts, tagged_spans(texts, known.value), strict=True):
            base = pattern_spans(one)
            rows.append({name: [dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans]
                         for name, spans in (("base_spans", base), ("spans", merged_spans(base, added)))})
        return rows

    @F.arrow_udf("struct<base_spans:array<struct<kind:string,start:bigint,end:bigint>>,"
                 "spans:array<struct<kind:string,start:bigint,end:bigint>>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("base_spans", pa.list_(SPAN)), ("spans", pa.list_(SPAN))])
        for batch in batches:
            rows, waiting, size = [], [], 0
            for one in values(batch):
                waiting.append(one or "")
                size += len(waiting[-1])
                if size >= characters:
                    rows += found(waiting)
                    waiting, size = [], 0
            yield pa.array(rows + (found(waiting) if waiting else []), kind)

    return (in_short_batches(docs).withColumn("_found", search(F.col(text)))
            .withColumns({"base_spans": F.col("_found.base_spans"), "spans": F.col("_found.spans")}).drop("_found"))
