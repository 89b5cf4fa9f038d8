"""Count how conversations share their beginnings, as the nodes of a prefix trie.

Every distinct beginning of a conversation is a node, from the empty one down to
whole conversations. Identical conversations are first collapsed into one
weighted sequence, so only one of them is followed through the trie, and all
figures of a node are sums over the sequences that pass through it. Texts are
read once and then stand as 128-bit keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.native import words_of
from ledgerlens.session import stage

NODE = ["depth", "key_1", "key_2"]
# Turns of one conversation that a task handles together, and conversation keys in one end list.
BLOCK = 1024
END_BLOCK = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row per node, ``ends`` lists the conversations that end at a node.

    ``depth, key_1, key_2`` identify a node in both. An end list is split into
    rows of at most ``END_BLOCK`` keys, numbered by ``part``; within and across
    them the keys ascend.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_earlier(rows: DataFrame, block: Column, order: list[Column], sums: dict[str, Column],
                  marks: dict[str, Column] | None = None) -> DataFrame:
    """Add running totals over a conversation's rows, the current one included.

    ``sums`` are added up and ``marks`` combined by exclusive or. Each block of a
    conversation is totalled on its own and then shifted by the blocks before it,
    so that a very long conversation is spread over many tasks.
    """
    marks = marks or {}
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.sum(value) for name, value in sums.items()} | {name: F.bit_xor(value) for name, value in marks.items()}
    blocks = rows.groupBy("conv_id", "_block").agg(*(total.alias(name) for name, total in totals.items())).select(
        "conv_id", "_block", *(F.coalesce((F.sum if name in sums else F.bit_xor)(name).over(before), F.lit(0)).alias(f"_{name}")
                               for name in totals))
    joined = rows.withColumns({name: total.over(inside) for name, total in totals.items()}).join(blocks, ["conv_id", "_block"])
    shifted = {name: F.col(name) + F.col(f"_{name}") for name in sums} | {
        name: F.col(name).bitwiseXOR(F.col(f"_{name}")) for name in marks}
    return joined.withColumns(shifted).drop("_block", *(f"_{name}" for name in totals))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: depth, key of the beginning up to it and of the one before, and words so far."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    hashed = stage(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.size(words_of(text)).cast("bigint").alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("text_1"), F.xxhash64(F.lit(2), role, text).alias("text_2")), "turns")
    first = F.lit(-(1 << 62))
    placed = _with_earlier(hashed, F.coalesce(F.floor(F.col("turn") / BLOCK), first),
                           [F.col("turn").asc_nulls_first(), F.col("text_1"), F.col("text_2")], {"depth": F.lit(1)})
    own = {f"own_{k}": F.xxhash64(F.lit(k), "depth", f"text_{k}") for k in (1, 2)}
    keyed = _with_earlier(placed.withColumns(own), F.floor(F.col("depth") / BLOCK), [F.col("depth")],
                          {"words_so_far": F.col("words")}, {"key_1": F.col("own_1"), "key_2": F.col("own_2")})
    return stage(keyed.select("conv_id", *NODE, "words", "words_so_far",
                              *(F.col(f"key_{k}").bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in (1, 2))), "beginnings")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of ``turns(conv_id, turn, role, text)``; other columns are ignored.

    Turns are taken in order of ``turn``, nulls first; turns that tie come in an
    order that depends on their contents only. Null roles and texts count as
    empty. Turns without a ``conv_id`` belong to no conversation and are left
    out. ``conversations`` may name further keys in ``conv_id``, whose
    conversations have no turns and end at the root. Without any conversation
    there are no nodes.

    Columns of a node: ``conv_id`` (the smallest conversation that begins so),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children at or below it) and ``saved_tokens`` (words that need not be read
    again below it if every node is read once).
    """
    beginnings = _beginnings(turns)
    nothing = F.lit(0).cast("bigint")
    last = F.max_by(F.struct("key_1", "key_2", "words_so_far"), "depth")
    whole = (beginnings.groupBy("conv_id").agg(F.max("depth").alias("depth"), last.alias("last"))
             .select("conv_id", "depth", "last.key_1", "last.key_2", F.col("last.words_so_far").alias("all_words")))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *(nothing.alias(name) for name in (*NODE, "all_words"))))
    whole = stage(whole, "conversations")

    # Identical conversations become one sequence, followed under its smallest key.
    sequences = stage(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"),
                                               F.max("all_words").alias("all_words")), "sequences")
    weights = sequences.select("conv_id", "copies", "all_words", F.col("depth").alias("length"))
    roots = weights.select("*", *(nothing.alias(name) for name in beginnings.columns if name != "conv_id"))
    steps = stage(weights.join(beginnings, "conv_id").unionByName(roots), "steps")

    # A sequence is a leaf unless another one goes on from its end.
    leaves = sequences.join(steps.where("depth < length").select(*NODE).distinct(), NODE, "left_anti")
    # The sequence with the smallest key owns a node. What it owns is the end of its own path.
    owned = (steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
             .groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.sum("words").alias("owned_words")))
    marked = steps.join(owned.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "full"), "conv_id", "left")
    words_left = F.col("all_words") - F.col("words_so_far") + F.col("words")
    owned_left = F.when(F.col("depth") >= F.col("owned_from"), words_left).otherwise(F.coalesce("owned_words", F.lit(0)))
    child = (F.col("depth") < F.col("length")) & (F.col("owned_from") <= F.col("depth") + 1)
    nodes = stage(marked.groupBy(*NODE, "parent_1", "parent_2").agg(
        F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.count("leaf").alias("n_leaves"), F.sum(F.col("copies") * words_left - owned_left).alias("saved_tokens")), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("parent_1"),
                           F.col("key_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent_1", "parent_2"], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    ends = whole.groupBy(*NODE, F.floor(F.col("conv_id") / END_BLOCK).alias("part")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
    return PrefixTrie(nodes, ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for *found, keys in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if found != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = found, hashlib.sha256(keys.encode())
            else:
                digest.update(b"," + keys.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)],
                                      names=[*NODE, "ends_sha256"])


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``: SHA-256 of the comma-joined keys that end there.

    A digest is read in order, so a node's end lists pass through one task, as
    a stream of texts that is never held whole.
    """
    texts = trie.ends.select(*NODE, "part", F.concat_ws(",", F.col("conv_ids").cast("array<string>")).alias("keys"))
    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").drop("part")
    digests = ordered.mapInArrow(_digests, "depth bigint, key_1 bigint, key_2 bigint, ends_sha256 string")
    return trie.nodes.join(digests, NODE, "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
