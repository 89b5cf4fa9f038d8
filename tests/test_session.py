"""Written steps leave no shuffle files behind, and no files that nothing reads any more."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from ledgerlens.llm import line_dedup
from ledgerlens.session import Steps, checkpoint_dir, stage


def test_stage_frees_its_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("|").split("|") if "/shuffle_" in name}

    before = shuffles()
    counts = stage(spark.range(1000).selectExpr("id % 10 as digit").groupBy("digit").count(), "digits")
    assert shuffles() <= before and counts.count() == 10


def test_steps_are_deleted_when_freed(spark):
    steps = Steps()
    first, second = steps.stage(spark.range(5), "first"), steps.stage(spark.range(7), "second")
    folders = [os.path.dirname(urlparse(step.inputFiles()[0]).path) for step in (first, second)]
    steps.free(second)
    assert [os.path.exists(folder) for folder in folders] == [False, True] and second.count() == 7


def test_line_dedup_keeps_only_what_its_result_reads(spark):
    docs = spark.createDataFrame([(1, "one line of text\nanother"), (2, "one line of text")], "doc_id bigint, text string")
    before = set(os.listdir(urlparse(checkpoint_dir(spark)).path))
    found = {row["doc_id"]: len(row["removed"]) for row in line_dedup.with_removed_lines(docs).collect()}
    left = set(os.listdir(urlparse(checkpoint_dir(spark)).path)) - before
    assert found == {1: 0, 2: 1} and {name.rsplit("-", 1)[0] for name in left if name.startswith("line")} == {"line-origins"}
