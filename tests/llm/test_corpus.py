"""Corpus operators against brute force on small texts.

All texts, keys, numbers and addresses are made up for the tests. They include
null and empty texts, repeated rows, ties, long words and non-ASCII letters.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe,
    decontaminate,
    line_dedup,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from ledgerlens.llm.tagger import symbols, train


def sentence(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice("abcdefgh") + draw.choice(["a", "é", "ol", "urn"]) + str(draw.randrange(40)) for _ in range(count))


def corpus() -> dict[int, str | None]:
    """Texts with copies, variants with a few changed words, and odd rows."""
    draw = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "x" * 30_000, 6: "\n\n a b c d e f\nA b c d e f"}
    lines = [sentence(draw, draw.randrange(3, 40)) for _ in range(12)]
    for key in range(10, 70):
        words = "\n".join(draw.sample(lines, 3)).split(" ")
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = sentence(draw, 1)
        texts[key] = " ".join(words)
    texts[70] = texts[11]
    texts[71] = 'token = "abcdef123456" AKIA' + "A1" * 10 + " " + "0f" * 15 + " PASSWORD:short1 password=abc"
    texts[72] = "mail a.b@c-d.example.org, 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, +1 (017) 555-7713 😀 x@y.z_q@r.s"
    return texts


TEXTS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with columns whose names the operators also use."""
    rows = [(key, text, "row", 1) for key, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_tokens int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_key(frame) -> dict:
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(found) == len(TEXTS)
    return found


def test_near_duplicates(docs, empty):
    found = by_key(near_dedup.near_duplicates(docs, shingle_words=4))
    assert {key: tuple(row)[1:] for key, row in found.items()} == plain.near_duplicates(TEXTS, 4, 80)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_copies_around_one_text(spark):
    """Every variant resembles the text it was made from; most do not resemble each other."""
    draw = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = {0: " ".join(base)}
    for key in range(1, 400):
        words = list(base)
        for _ in range(draw.randrange(1, 5)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
        texts[key] = " ".join(words)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), shingle_words=4)
    found = {row["doc_id"]: tuple(row)[1:] for row in rows.collect()}
    expected = plain.near_duplicates(texts, 4, 80)
    assert sum(found[key] != expected[key] for key in texts) <= 4


def test_one_row_of_each_group_stays(spark):
    one, other = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    rows = [(5, one), (5, other), (7, one + " end"), (7, other + " end"), (8, "short"), (8, "short"), (None, one), (None, "alone"),
            (None, "alone"), (None, None), (9, None), (9, ""), (4, " "), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("clash"))
    left = near_dedup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    expected = [(5, one), (5, other), (8, "short"), (None, "alone"), (None, None), (9, None), (9, ""), (4, " "), (4, " ")]
    assert sorted(map(repr, ((row["doc_id"], row["text"]) for row in left.collect()))) == sorted(map(repr, expected))
    assert near_dedup.without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines(docs, empty):
    found = by_key(line_dedup.with_removed_lines(docs))
    assert {(key, one["line"]) for key, row in found.items() for one in row["removed"]} == plain.repeated_lines(TEXTS, 80)
    assert line_dedup.with_removed_lines(empty).count() == 0


def test_short_lines_repeat_too(spark):
    texts = {1: "All rights reserved.\n\nYes\na b c d", 2: "all rights reserved.\n\nno\na b c d e", 3: "All rights reserved.\n \nyes yes\na b c"}
    found = line_dedup.with_removed_lines(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    repeats = {(row["doc_id"], one["line"]) for row in found for one in row["removed"]}
    assert repeats == plain.repeated_lines(texts, 80) == {(2, 0), (2, 3), (3, 0), (3, 2)}


def test_all_links_between_similar_lines_count(docs, spark, empty):
    found = by_key(line_dedup.with_line_links(docs))
    assert {key: row["n_links"] for key, row in found.items()} == plain.line_links(TEXTS, 80)
    assert {(key, one["line"]) for key, row in found.items() for one in row["removed"]} == plain.repeated_lines(TEXTS, 80)
    assert found[70]["class_id"] == found[11]["class_id"] != found[12]["class_id"]
    # Variants of one line, some in two documents: every variant is linked with every other.
    base = [f"w{k}" for k in range(20)]
    variants = {k: " ".join([*base, f"only{k % 12}"]) + "\nend" for k in range(16)}
    rows = line_dedup.with_line_links(spark.createDataFrame(list(variants.items()), "doc_id bigint, text string")).collect()
    assert {row["doc_id"]: row["n_links"] for row in rows} == plain.line_links(variants, 80) == dict.fromkeys(range(16), 11)
    assert line_dedup.with_line_links(empty).count() == 0


def test_parities_differ_in_no_more_bits_than_words(spark):
    pairs = [(list(range(start, start + 40)), list(range(start + shift, start + 40))) for start in range(0, 900, 100) for shift in (0, 1, 2, 5, 20)]
    found = spark.createDataFrame([([str(one) for one in a], [str(one) for one in b]) for a, b in pairs], "a array<string>, b array<string>").select(
        F.bit_count(line_dedup.parity(F.col("a")).bitwiseXOR(line_dedup.parity(F.col("b")))).alias("bits"),
        (F.size("a") - F.size("b")).alias("words")).collect()
    assert all(one["bits"] <= one["words"] and (one["words"] - one["bits"]) % 2 == 0 for one in found)


def test_remaining_text(spark):
    rows = spark.createDataFrame([("a\nb\nc", [1]), ("a", [0]), ("a\nb", []), (None, [])], "text string, lines array<int>")
    removed = F.transform("lines", lambda line: F.struct(line.alias("line")))
    assert [one[0] for one in rows.select(line_dedup.remaining_text(F.col("text"), removed)).collect()] == ["a\nc", None, "a\nb", None]


def test_secrets(docs, empty):
    found = by_key(secret_scan.find_secrets(docs, secret_scan.BASE_RULES))
    for key, row in found.items():
        assert sorted((one["kind"], one["start"], one["end"]) for one in row["secrets"]) == sorted(plain.spans(TEXTS[key], plain.SECRETS))
    assert secret_scan.find_secrets(empty, secret_scan.BASE_RULES).count() == 0


def test_personal_data(docs, empty):
    tagger = personal_data.learn_tagger(empty)
    for key, row in by_key(personal_data.find_personal_data(docs, tagger)).items():
        assert [tuple(one) for one in row["base_spans"]] == plain.spans(TEXTS[key], plain.PERSONAL)
        assert set(row["base_spans"]) <= set(row["spans"])


def test_tagger_finds_held_out_spans():
    draw, pieces = random.Random(3), []
    for _ in range(600):
        before, number = sentence(draw, 3), f"+{draw.randrange(1, 99)} ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"
        pieces.append((f"{before} {number} {sentence(draw, 2)}", len(before) + 1, len(before) + 1 + len(number)))
    marks = [np.array([start <= k < end for k in range(len(text))], np.uint8) for text, start, end in pieces]
    tagger = train([symbols(text) for text, _, _ in pieces[:500]], marks[:500], 1, steps=150)
    right = sum(int((tagger.label(symbols(text)) == mark).sum()) for (text, _, _), mark in zip(pieces[500:], marks[500:], strict=True))
    assert right / sum(map(len, marks[500:])) > 0.95


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for key, row in by_key(token_counts.with_token_counts(docs, path, limit=50)).items():
        count = len(library.encode(TEXTS[key] or "", add_special_tokens=False).ids)
        assert (row["n_tokens"], row["over_limit"], row["n_bytes"]) == (count, count > 50, len((TEXTS[key] or "").encode()))


def test_byte_pairs_match_the_library_and_decode(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=byte_bpe.load_vocabulary(path).ranks)
    for key, row in by_key(byte_bpe.encode_documents(docs, path)).items():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(TEXTS[key] or "")
        assert bytes(row["decoded"]) == (TEXTS[key] or "").encode()


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    slots = defaultdict(list)
    for row in by_key(sharding.assign_shards(docs, "doc_id", [1.0, 2.0, 1.0])).values():
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 3)
    assert all(sorted(one) == list(range(len(one))) for one in slots.values())


def test_quality_statistics(docs):
    ratios = quality.learn_ratios(docs, docs.where("doc_id between 10 and 30"))
    for key, row in by_key(quality.with_quality(docs, ratios)).items():
        assert tuple(row[name] for name in quality.STATISTICS) == plain.statistics(TEXTS[key])
        assert not (row["base_failed"] and row["kept"])


def test_all_trusted_documents_count(spark):
    # The same texts with a key each and with few keys: the counts are equal if no key is left out.
    texts = spark.range(60_000).select("id", F.concat(F.lit("w"), F.col("id") % 7).alias("text"))
    single, grouped = (texts.select(key.alias("doc_id"), "text") for key in (F.col("id"), F.col("id") % 600))
    assert quality.learn_ratios(single, single) == quality.learn_ratios(grouped, grouped)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(9)
    rows = [(key, sentence(draw, 30) + (" you awful fool" if key % 3 == 0 else ""), key % 3 == 0) for key in range(600)]
    rows += [(600, None, False), (601, "", False)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean")
    model = toxicity.learn_weights(table, table.where("doc_id < 450").select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    found = toxicity.with_toxicity(table, model).where("doc_id >= 450").collect()
    assert sum(row["predicted"] == row["toxic"] for row in found) / len(found) > 0.95


def test_benchmark_items(docs, spark, empty):
    draw = random.Random(1)
    items = [(k, sentence(draw, 20 + k)) for k in range(40)] + [(90, None), (91, "")]
    texts = [(k, f"{sentence(draw, 150)} {items[k][1].upper()} {sentence(draw, 90)}") for k in range(0, 40, 5)]
    texts += [(100 + k, sentence(draw, 200)) for k in range(10)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contained_items(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark).collect()
    assert {(row["doc_id"], one["item"]) for row in found for one in row["items"]} == {(k, k) for k in range(0, 40, 5)}
    assert decontaminate.contained_items(docs, benchmark.limit(0)).where(F.size("items") > 0).count() == 0


@pytest.mark.parametrize("size", [10, 14, 25, 59])
def test_items_with_changed_words_are_found(size):
    draw = random.Random(size)
    items = [decontaminate.split_item(k, sentence(draw, size)) for k in range(30)]
    indexes = decontaminate.build_indexes(items)
    for item in items:
        for changes in (1, 2):
            words = list(item.words)
            for place in draw.sample(range(1, size - 1), changes):
                words[place] = "changed"
            text = f"{sentence(draw, 80)} {' '.join(words)} {sentence(draw, 80)}"
            assert list(decontaminate.find_items(text, indexes, 0.6, 80)) == [item.key]
    assert not decontaminate.find_items(sentence(draw, 4000), indexes, 0.6, 80)


def test_bounds_lose_no_passage():
    draw = random.Random(2)
    items = [decontaminate.split_item(k, sentence(draw, 12)) for k in range(60)]
    index, words = decontaminate.PassageIndex(items, 16), sentence(draw, 400).split()
    expected = {}
    for number in range(26):
        present = {index.numbers.get(word) for word in words[max(0, number - 1) * 16:(number + 1) * 16]}
        for place, (ids, share) in enumerate(index.impacts):
            score = sum(impact for one, impact in zip(ids.tolist(), share.tolist(), strict=True) if one in present)
            if score >= 0.15:
                expected[(number - 1) * 16, index.items[place].key] = pytest.approx(score)
    assert {(start, item.key): score for start, item, score in index.candidates(words, 0.15)} == expected and expected


def test_checksum_is_unsigned(docs):
    rows = docs.select("doc_id", sharding.text_checksum(F.col("text")).alias("crc")).collect()
    assert all(row["crc"] == zlib.crc32((TEXTS[row["doc_id"]] or "").encode()) for row in rows)
