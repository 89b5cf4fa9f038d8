"""Count the tokens of texts under a word-level byte-pair vocabulary.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases,
drops white space and marks word ends. Only the number of tokens is wanted, so
no token ids are produced: a word starts as one symbol per byte, and every
merge of two neighbours makes it one token shorter.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import PieceCache, in_short_batches, values


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [names[b] for b in range(256)]


class WordVocabulary:
    """Merge ranks and text rules of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] is None:
            raise ValueError(f"{path} is not a lower-casing vocabulary with word ends")
        if any(token[flag] for token in spec["added_tokens"] for flag in ("lstrip", "rstrip", "single_word", "normalized")):
            raise ValueError(f"{path} has special tokens that depend on the text around them")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        special = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        ids, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = [ids[symbol] for symbol in symbols]
        self.last = [ids[symbol + end] for symbol in symbols]
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.counts = PieceCache(self.count_piece)

    def count_piece(self, piece: str) -> int:
        """Tokens of one word: its bytes minus the merges that apply."""
        raw = piece.encode()
        symbols = [self.inner[b] for b in raw]
        symbols[-1] = self.last[raw[-1]]
        return len(symbols) - self.count_merges(symbols)

    def count_merges(self, symbols: list[int | None]) -> int:
        """Pop the lowest-ranked adjacent pair, leftmost first, until none is left.

        The heap may hold pairs that an earlier merge has broken; they are
        recognised because the pair now at that place has another rank.
        """
        merges, size = self.merges, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], k) for k in range(size - 1) if (found := merges.get((symbols[k], symbols[k + 1])))]
        heapq.heapify(heap)
        done = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if symbols[left] is None or right >= size:
                continue
            found = merges.get((symbols[left], symbols[right]))
            if found is None or found[0] != rank:
                continue
            symbols[left], symbols[right] = found[1], None
            following = after[left] = after[right]
            done += 1
            if following < size:
                before[following] = left
                if new := merges.get((symbols[left], symbols[following])):
                    heapq.heappush(heap, (new[0], left))
            previous = before[left]
            if previous >= 0 and (new := merges.get((symbols[previous], symbols[left]))):
                heapq.heappush(heap, (new[0], previous))
        return done

    def count_plain(self, text: str) -> int:
        if not text.isascii():
            # Lower case goes letter by letter: a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.counts.__getitem__, self.pieces.findall(text.lower())))

    def count(self, text: str) -> int:
        if self.special is None:
            return self.count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.count_plain, parts))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of ``text``; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            yield pa.array([vocabulary.count(one) if one else 0 for one in values(batch)], pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary_path: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row is kept, repeated ones included. Null texts count as empty.
    Columns of these names that ``docs`` already has are replaced.
    ``vocabulary_path`` must be readable on every executor.
    """
    return (in_short_batches(docs).withColumn("n_tokens", token_count(F.col(text), vocabulary_path))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
