"""Align the tokens of two vocabularies over the same texts.

Both tokenizers cut the same bytes, so their tokens can be matched by byte
offset. As-of merges find, for each token's start, the token of the other side
that covers it; taken both ways they give every overlap. Where two overlapping
tokens end together, a group ends: groups are the smallest stretches of text
that both vocabularies write as whole tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.batches import in_short_batches, values
from ledgerlens.llm.byte_bpe import SPLIT_PATTERN
from ledgerlens.llm.token_counts import byte_symbols
from ledgerlens.session import stage

# A pair of token ids is one number: the first id times 2**PAIR_BITS plus the second.
PAIR_BITS = 20
# Characters of text that are aligned together, if no single text is longer.
SLICE = 1 << 19
# The fast encoder gives up on longer runs of white space.
LONGEST_SPACE = 200_000
# Pairs whose counts are sent to the executors at a time.
PAIR_BLOCK = 2_000_000

RESULT = ("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, "
          "pairs: array<bigint>, times: array<bigint>>")


class ByteVocabulary:
    """A byte-level ``tokenizers`` JSON file, encoded without special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, ids = spec["pre_tokenizer"], spec["model"]["vocab"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        merges = [one.split(" ") if isinstance(one, str) else one for one in spec["model"]["merges"]]
        ranks = [ids[left + right] for left, right in merges]
        if ranks != sorted(ranks):
            raise ValueError(f"{path} numbers its tokens in another order than its merges")
        special = {token["content"] for token in spec["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        found = {bytes(byte_of[one] for one in token): number for token, number in ids.items() if token not in special}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, number in found.items():
            self.tokens[number] = token
        if any(bytes([byte]) not in found for byte in range(256)):
            raise ValueError(f"{path} cannot write every byte")
        self.path, self.long_space = path, regex.compile(rf"\s{{{LONGEST_SPACE}}}")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=found, special_tokens={})

    def encode_one(self, text: str) -> list[int]:
        """Tokens of the text after a space; together they always give back its bytes."""
        if len(text) >= LONGEST_SPACE and self.long_space.search(text):
            library = Tokenizer.from_file(self.path)
            library.encode_special_tokens = True
            return library.encode(f" {text}", add_special_tokens=False).ids
        return self.encoding.encode_ordinary(f" {text}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encode_one(text) for text in texts]


class PieceVocabulary:
    """A ``sentencepiece`` model that puts a space before the text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(self.model.get_piece_size())
        self.tokens = [bytes([int(self.model.id_to_piece(k)[3:5], 16)]) if self.model.is_byte(k)
                       else self.model.id_to_piece(k).replace("▁", " ").encode() for k in size]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Side:
    """The tokens that one vocabulary makes of several texts, end to end."""

    def __init__(self, encoded: list[list[int]], lengths: np.ndarray):
        self.sizes = np.array([len(one) for one in encoded], np.int64)
        self.ids = np.fromiter(chain.from_iterable(encoded), np.int64, int(self.sizes.sum()))
        self.doc = np.repeat(np.arange(len(encoded)), self.sizes)
        self.end = np.cumsum(lengths[self.ids])
        self.start = self.end - lengths[self.ids]
        self.frame = pd.DataFrame({"doc": self.doc, "start": self.start, "token": np.arange(len(self.ids))})

    def covering(self, other: Side) -> np.ndarray:
        """For each token the other side's token that covers its first byte."""
        return pd.merge_asof(self.frame, other.frame, on="start", by="doc", suffixes=("", "_other"))["token_other"].to_numpy()


def _runs(numbers: np.ndarray) -> np.ndarray:
    """Where a new number starts in a sorted array."""
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def _all_pairs(a: Side, b: Side, in_a: np.ndarray, in_b: np.ndarray, group_a: np.ndarray,
               group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and numbers of all pairs in the groups of the chosen tokens. Equal ids of a group are paired once, with their product."""
    sides = []
    for side, chosen, group in ((a, in_a, group_a), (b, in_b, group_b)):
        found, times = np.unique((group[chosen] << PAIR_BITS) | side.ids[chosen], return_counts=True)
        sides.append((found >> PAIR_BITS, found & ((1 << PAIR_BITS) - 1), times))
    (groups, ids, times), (others, other_ids, other_times) = sides
    first, last = np.searchsorted(others, groups), np.searchsorted(others, groups, "right")
    partners = last - first
    at = np.repeat(np.arange(len(groups)), partners)
    other = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    doc = np.zeros(int(group_a[-1]) + 1, np.int64)
    doc[group_a] = a.doc
    return (doc[groups[at]] << 2 * PAIR_BITS) | (ids[at] << PAIR_BITS) | other_ids[other], times[at] * other_times[other]


class Aligner:
    """Both vocabularies and the tables that follow from them."""

    def __init__(self, byte_path: str, piece_path: str):
        self.vocabularies = ByteVocabulary(byte_path), PieceVocabulary(piece_path)
        if max(len(one.tokens) for one in self.vocabularies) > 1 << PAIR_BITS:
            raise ValueError(f"vocabularies of more than 2**{PAIR_BITS} tokens do not fit into pairs")
        self.lengths = [np.array([len(token) for token in one.tokens], np.int64) for one in self.vocabularies]
        # Every id as text after a comma and after the mark that starts a side of a group.
        self.texts = [np.array([f"{mark}{k}" for mark in ("," + first) for k in range(len(one.tokens))], object)
                      for one, first in zip(self.vocabularies, ";|", strict=True)]

    def encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Token ids of both sides; none for a text that the piece model does not give back byte by byte."""
        full = [text or "" for text in texts]
        sides = [one.encode(full) for one in self.vocabularies]
        pieces = self.vocabularies[1].tokens
        for k, text in enumerate(full):
            if not text or b"".join(map(pieces.__getitem__, sides[1][k])) != f" {text}".encode():
                for side in sides:
                    side[k] = []
        return sides

    def align(self, texts: list[str | None]) -> pa.StructArray:
        a, b = (Side(*one) for one in zip(self.encode(texts), self.lengths, strict=True))
        docs = np.arange(len(texts) + 1)
        b_of_a, a_of_b = a.covering(b), b.covering(a)
        # Tokens that start together are found both ways; they count once.
        later = b.start != a.start[a_of_b]
        left = np.concatenate([np.arange(len(a.ids)), a_of_b[later]])
        right = np.concatenate([b_of_a, np.flatnonzero(later)])
        together = a.end[left] == b.end[right]
        groups = []
        for side, closing in ((a, left[together]), (b, right[together])):
            closes = np.zeros(len(side.ids), np.int64)
            closes[closing] = 1
            groups.append(np.cumsum(closes) - closes)
        group_a, group_b = groups
        count_a, count_b = np.bincount(group_a), np.bincount(group_b)

        # With one token on a side, a group's links are its overlaps.
        plain = (count_a == 1) | (count_b == 1)
        simple = plain[group_a[left]]
        keys, times = np.unique((a.doc[left[simple]] << 2 * PAIR_BITS) | (a.ids[left[simple]] << PAIR_BITS) | b.ids[right[simple]],
                                return_counts=True)
        if not plain.all():
            more, more_times = _all_pairs(a, b, ~plain[group_a], ~plain[group_b], group_a, group_b)
            keys, times = np.concatenate([keys, more]), np.concatenate([times, more_times])
            order = np.argsort(keys)
            keys, times = keys[order], times[order]
            runs = _runs(keys)
            keys, times = keys[runs], np.add.reduceat(times, runs)
        pair_doc = keys >> 2 * PAIR_BITS
        offsets = np.searchsorted(pair_doc, docs).astype(np.int32)
        sums = np.concatenate([[0], np.cumsum(times)])
        n_groups = np.searchsorted(a.doc[left[together]][np.argsort(left[together])], docs)

        return pa.StructArray.from_arrays([
            pa.array(a.sizes), pa.array(b.sizes), pa.array(np.diff(n_groups), pa.int64()), pa.array(np.diff(sums[offsets]), pa.int64()),
            pa.array(self._written(a, b, group_a, group_b, count_a, count_b), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(keys & ((1 << 2 * PAIR_BITS) - 1), pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
            names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    def _written(self, a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, count_a: np.ndarray,
                 count_b: np.ndarray) -> list[str]:
        """Per text its groups, such as ``5,6|7;8|9,10``."""
        first_a, first_b = (np.diff(group, prepend=-1) != 0 for group in (group_a, group_b))
        tokens = np.empty(len(a.ids) + len(b.ids), object)
        tokens[np.arange(len(a.ids)) + (np.cumsum(count_b) - count_b)[group_a]] = self.texts[0][a.ids + first_a * len(self.lengths[0])]
        tokens[np.arange(len(b.ids)) + np.cumsum(count_a)[group_b]] = self.texts[1][b.ids + first_b * len(self.lengths[1])]
        written, start = tokens.tolist(), 0
        found = []
        for stop in np.cumsum(a.sizes + b.sizes).tolist():
            found.append("".join(written[start:stop])[1:])
            start = stop
        return found


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _slices(batch: pa.Array) -> Iterator[list[str | None]]:
    texts, size = [], 0
    for text in values(batch):
        texts.append(text)
        size += len(text or "")
        if size >= SLICE:
            yield texts
            texts, size = [], 0
    yield texts


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """Align both vocabularies' tokens of every text, a space before it included.

    Adds ``n_a`` and ``n_b`` (tokens of the byte-level vocabulary and of the piece
    model), ``n_groups``, ``n_links`` (pairs of tokens that share a group),
    ``groups`` (ids as ``a,a|b;a|b,b``), ``pairs`` (distinct id pairs, see
    ``PAIR_BITS``) and ``times`` (links of each pair). Null and empty texts, and
    texts that a vocabulary changes, have no tokens. Every row is kept, repeated
    ones included; columns of these names that ``docs`` already has are replaced.
    One text and its tokens have to fit into a task's memory. Both files must be
    readable on every executor.
    """

    @F.arrow_udf(RESULT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = load_aligner(byte_path, piece_path)
        for batch in batches:
            yield pa.concat_arrays([aligner.align(texts) for texts in _slices(batch)])

    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    return (in_short_batches(docs).withColumn("_aligned", align(F.col(text)))
            .withColumns({name: F.col(f"_aligned.{name}") for name in names}).drop("_aligned"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` (texts that link it) and ``best`` (no pair with the same first id is in more texts)."""
    counts = stage(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pair-counts")
    first = F.shiftright("pair", PAIR_BITS).alias("first")
    most = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    return counts.select("*", first).join(most, "first").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _rated(block: pa.Table):
    """A function of ``pairs`` and ``times`` that sums the links found in a block of pair counts."""
    block = block.sort_by("pair")
    pairs, n_docs, best = (block[name].to_numpy() for name in ("pair", "n_docs", "best"))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def rate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for found, times in batches:
            keys, weights = found.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            weights = np.where(pairs[at] == keys, weights, 0)
            offsets = found.offsets.to_numpy() - found.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(one)])[offsets]) for one in (weights * best[at], weights * n_docs[at])]
            yield pa.StructArray.from_arrays([pa.array(one, pa.int64()) for one in sums], names=["n_best", "count_sum"])

    return rate


def with_pair_counts(aligned: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Add how common the links of each text are in all texts.

    ``n_best`` counts links whose pair is the most common one of its first id,
    ties included; ``count_sum`` adds up, over the links, the texts that have the
    pair. ``aligned`` is read once for every ``block`` of distinct pairs, so that
    executors never hold more of the counts at a time.
    """
    counts = stage(pair_counts(aligned), "rated-pairs")
    parts = -(-counts.count() // block)
    rated = aligned.withColumns({name: F.lit(0).cast("bigint") for name in ("n_best", "count_sum")})
    for part in range(parts):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        if rows.num_rows:
            rated = rated.withColumn("_rated", _rated(rows)("pairs", "times")).withColumns(
                {name: F.col(name) + F.col(f"_rated.{name}") for name in ("n_best", "count_sum")}).drop("_rated")
            rated = stage(rated, "rated-texts") if part < parts - 1 else rated
    return rated
