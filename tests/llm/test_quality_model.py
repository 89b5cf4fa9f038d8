"""The additive quality model on held-out rows and against a plain sum of its tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality_model
from ledgerlens.llm.jobs import document_quality_scores


def texts(count: int) -> list[tuple[int, str | None, int | None]]:
    """Plain sentences are good; shouted, repeated and symbol-laden ones are not."""
    draw, rows = random.Random(8), []
    for key in range(count):
        words = ["".join(draw.choice("aeinorst") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(20, 200))]
        kind = key % 6
        if kind == 0:
            words = [f"{word.upper()}!!" for word in words]
        elif kind == 1:
            words = [word for word in words[:9] for _ in range(15)]
        elif kind == 2:
            words = [word + "$$$" for word in words]
        rows.append((key, " ".join(words), int(kind > 2)))
    return [*rows, (count, None, 1), (count + 1, "", None), (count + 2, "x" * 100_000, None)]


def test_held_out_texts(spark):
    docs = spark.createDataFrame(texts(900), "doc_id bigint, text string, score int").withColumnRenamed("score", "quality")
    learned = quality_model.learn_model(docs.drop("quality"), docs.where("doc_id < 600").select("doc_id", "quality"))
    found = quality_model.with_quality_score(docs.withColumn("score", F.lit("old")), learned).where("doc_id >= 600").collect()
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in found)
    known = [row for row in found if row["doc_id"] < 900]
    assert sum(row["predicted"] == row["quality"] for row in known) / len(known) > 0.97


def test_scores_are_sums_of_table_entries():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(4000, len(quality_model.MEASUREMENTS)))
    rows += np.sign(rows) / 4  # a gap around 0, since a bin can lie on both sides of it
    labels = (rows[:, 0] > 0) ^ (rows[:, 1] > 0)
    model = quality_model.train(rows[:3000], labels[:3000])
    scores = model.score(rows)
    # Neither measurement tells anything alone, so only a pair table can learn this.
    assert ((scores[3000:] >= 0.5) == labels[3000:]).mean() > 0.95
    for row, score in zip(rows[:50], scores[:50], strict=True):
        total = model.bias + sum(table[sum(value >= edge for edge in edges)] for value, edges, table in zip(row, model.edges, model.tables))
        for (a, b), table in zip(model.pairs, model.pair_tables):
            total += table[sum(row[a] >= edge for edge in model.pair_edges[a]), sum(row[b] >= edge for edge in model.pair_edges[b])]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_one_label_or_none(spark):
    width = len(quality_model.MEASUREMENTS)
    assert quality_model.train(np.zeros((0, width)), np.zeros(0)).score(np.zeros((1, width)))[0] == 0.5
    assert quality_model.train(np.ones((9, width)), np.ones(9)).score(np.ones((1, width)))[0] > 0.9
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    model = quality_model.learn_model(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality_model.with_quality_score(docs, model).count() == 0


def test_held_out_documents(spark, small_root):
    """Labels of the held-out third are only used here."""
    labels = spark.read.parquet(os.path.join(small_root, "labels.parquet"))
    found = document_quality_scores(spark, small_root).join(labels, "doc_id").where("held_out").collect()
    assert sum(row["predicted"] == row["quality"] for row in found) / len(found) > 0.95
