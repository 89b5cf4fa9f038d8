"""Byte-level byte-pair encoding of texts into packed token ids, and back.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per text, the form in which training jobs read them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import PieceCache, in_short_batches, values

# How texts are cut into pieces before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankedVocabulary:
    """Tokens of one rank file: each line holds a token in base64 and its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.packed = PieceCache(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece: the piece itself if it is a token, else merged."""
        raw = piece.encode()
        whole = self.ranks.get(raw)
        return np.array([whole] if whole is not None else self.merge(raw), "<u4").tobytes()

    def merge(self, raw: bytes) -> list[int]:
        """Merge neighbours by lowest rank, leftmost first.

        Leaf k of the tree holds the rank of the pair that starts at byte k,
        with k in the low digits, so the root is the leftmost pair of the
        lowest rank. A merge changes at most three leaves.
        """
        rank_of, size = self.ranks.get, len(raw)
        width = 1 << max(1, (size - 1).bit_length())
        none = len(self.tokens) * width
        tree = [none] * (2 * width)
        for k in range(size - 1):
            rank = rank_of(raw[k:k + 2])
            if rank is not None:
                tree[width + k] = rank * width + k
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        end = list(range(1, size + 1))
        start = list(range(-1, size))
        while (best := tree[1]) < none:
            left = best % width
            right = end[left]
            stop = end[left] = end[right]
            start[stop] = left
            rank = rank_of(raw[left:end[stop]]) if stop < size else None
            changed = [(right, none), (left, none if rank is None else rank * width + left)]
            if left:
                previous = start[left]
                rank = rank_of(raw[previous:stop])
                changed.append((previous, none if rank is None else rank * width + previous))
            for k, key in changed:
                node = width + k
                if tree[node] == key:
                    continue
                tree[node] = key
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < key:
                        key = other
                    if tree[node] == key:
                        break
                    tree[node] = key
        ids, k = [], 0
        while k < size:
            ids.append(rank_of(raw[k:end[k]]))
            k = end[k]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.pieces.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> RankedVocabulary:
    return RankedVocabulary(path)


def encode(text: Column, ranks_path: str) -> Column:
    """Packed token ids of ``text``; an empty value for null and empty texts."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            yield pa.array([vocabulary.encode(one) if one else b"" for one in values(batch)], pa.binary())

    return run(text)


def decode(packed: Column, ranks_path: str) -> Column:
    """UTF-8 bytes of packed token ids; an empty value for null."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            yield pa.array([vocabulary.decode(one) if one else b"" for one in values(batch)], pa.binary())

    return run(packed)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed), ``n_tokens`` and ``decoded`` (bytes of the ids read back).

    Every row is kept, repeated ones included. Null texts count as empty.
    Columns of these names that ``docs`` already has are replaced.
    ``ranks_path`` must be readable on every executor.
    """
    return (in_short_batches(docs).withColumn("token_ids", encode(F.col(text), ranks_path))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))
            .withColumn("decoded", decode(F.col("token_ids"), ranks_path)))
