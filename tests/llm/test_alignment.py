"""Token alignment against brute force over the tokenizer libraries. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts() -> list[str | None]:
    draw = random.Random(6)
    parts = ["the ", "Größe", "naïve", " \n\n", "\t", "😀", "ﬁ", "12345", "don't", "</s>", "<|endoftext|>", "<0x41>", "日本語", "xxxx", "  ", "\0", "é"]
    rows = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(60)]
    return [None, "", " ", "▁", "a▁b", "x" * 5000, "ab" * 3000, *rows, rows[0], "Plain words, and more plain words."]


def brute_force(rows: list[str | None]) -> list[tuple]:
    """Per text the figures of both directions, from byte ranges alone."""
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_vocabulary = alignment.ByteVocabulary(FILES[0]).tokens

    def piece_bytes(number: int) -> bytes:
        text = pieces.id_to_piece(number)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(number) else text.replace("▁", " ").encode()

    found = []
    for text in rows:
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[(k, byte_vocabulary[k]) for k in a], [(k, piece_bytes(k)) for k in b]]
        if any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        ends = []
        for side in sides:
            place, stops = 0, []
            for _, raw in side:
                place += len(raw)
                stops.append(place)
            ends.append(stops)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, start = [], 0
        for cut in cuts:
            groups.append([[k for (k, _), end in zip(side, stops, strict=True) if start < end <= cut]
                           for side, stops in zip(sides, ends, strict=True)])
            start = cut
        found.append((len(sides[0]), len(sides[1]), groups))
    links = [Counter((one, other) for left, right in groups for one in left for other in right) for _, _, groups in found]
    docs = Counter(pair for one in links for pair in one)
    most = {first: max(n for (left, _), n in docs.items() if left == first) for first in {pair[0] for pair in docs}}
    return [(n_a, n_b, len(groups), sum(one.values()), sum(n for pair, n in one.items() if docs[pair] == most[pair[0]]),
             sum(n * docs[pair] for pair, n in one.items()),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups))
            for (n_a, n_b, groups), one in zip(found, links, strict=True)]


@pytest.mark.parametrize("block", [alignment.PAIR_BLOCK, 70])
def test_alignment_equals_brute_force(spark, block):
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").withColumn("pairs", F.lit("replaced")).repartition(3)
    found = alignment.with_pair_counts(alignment.align_tokens(docs, *FILES), block).orderBy("doc_id").collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for row, expected, text in zip(found, brute_force(rows), rows, strict=True):
        assert tuple(row[name] for name in columns) == expected, text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.with_pair_counts(alignment.align_tokens(docs, *FILES)).count() == 0


def test_long_white_space_is_encoded():
    text = "a" + " " * 1_200_000 + "b"
    vocabulary = alignment.ByteVocabulary(FILES[0])
    assert b"".join(vocabulary.tokens[k] for k in vocabulary.encode_one(text)) == f" {text}".encode()
