"""Group texts whose word shingles are nearly the same, with an LSH forest.

Each text becomes its set of word shingles and ``ORDERS * DEPTH`` minimum
hashes of that set. Every order sorts the texts by the same hashes, beginning at
another one. Texts that agree on the first ``DEPTH`` hashes of an order form a
region of it. Candidates come from two places:

- Each text is compared with the text at the head of its regions, the one that
  shares most regions with others. This links groups of copies around the text
  that they were made from, one pair for each copy.
- In regions that still hold several groups, each text is compared with its
  neighbours in the order. Those share the longest prefix with it, so the depth
  of a comparison adapts to the region: the more crowded, the deeper.

The number of candidates is therefore in proportion to the number of texts, also
in groups of any size. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import distinct, in_short_batches, values
from ledgerlens.llm.graph import components
from ledgerlens.llm.prefilter import likely_in, surely_not_in
from ledgerlens.session import stage

ORDERS, DEPTH = 20, 4
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (ORDERS * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Neighbours on each side that a text is compared with in an order. The first pass
# links most groups; the second one only meets what it leaves apart.
NEIGHBOURS = (2, 32)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    Only A to Z are lower-cased and only the six ASCII spaces separate words.
    A text with fewer than ``size`` words is one shingle; without words, none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = hashes[:count].copy()
    for k in range(1, size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[k:k + count]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return distinct(mixed)


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The signature: the 32-bit minimum of each hash function."""
    lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(lowest, (FACTORS * shingles[start:start + 512]).min(axis=1), out=lowest)
    return lowest >> np.uint64(32)


def regions_of(minima: np.ndarray) -> np.ndarray:
    """The region of each order: a hash of its number and its first ``DEPTH`` minima."""
    mixed = np.arange(ORDERS, dtype=np.uint64)
    for column in minima.reshape(ORDERS, DEPTH).T:
        mixed = (mixed ^ column) * MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def class_id(shingles: np.ndarray) -> int:
    """A number for the set itself: equal sets, and only they, share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` percent of the union."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    merged = np.concatenate([left, right])
    merged.sort()
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * common >= percent * (len(merged) - common)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``row``, ``key`` and the signature of every text: its ``regions``, and a ``sketch``
    with the last byte of each minimum."""
    @F.arrow_udf("struct<n_shingles:bigint,class:bigint,regions:array<bigint>,sketch:binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for one in values(batch):
                found = shingle_set(one, size)
                if len(found):
                    minima = minimum_hashes(found)
                    rows.append((len(found), class_id(found), regions_of(minima), minima.astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = {"n_shingles": pa.int64(), "class": pa.int64(), "regions": pa.list_(pa.int64()), "sketch": pa.binary()}
            yield pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values(), strict=True)],
                                             list(kinds))

    return in_short_batches(docs).select("row", "key", sign("text").alias("s")).select("row", "key", "s.*")


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    @F.arrow_udf("binary")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(one, size).tobytes() for one in values(batch)], pa.binary())

    return docs.select("class", cut("text").alias("shingles"))


def _alike(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches agree in so many places that the sets may overlap by
    ``percent`` percent. The margin is four standard deviations."""
    share, places = percent / 100, left.shape[1]
    fewest = share * places - 4 * (share * (1 - share) * places) ** 0.5
    return (left == right).sum(axis=1) >= fewest


def _neighbours(percent: int, reach: int):
    """Pairs of near rows of a region that belong to different groups, from rows in order.

    Each row is also paired with the head of its region.
    """
    names = ["region", "class", "group", "n_shingles", "sketch", "head_class", "head_group", "head_sketch"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = [np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(len(batch), -1)
                    if name.endswith("sketch") else batch[name].to_numpy() for name in names]
            if last is not None:
                rows = [np.concatenate(both) for both in zip(last, rows, strict=True)]
            last = [column[-reach:] for column in rows]
            region, classes, group, size, sketch, head, head_group, head_sketch = rows
            may = np.flatnonzero(group != head_group)
            may = may[_alike(sketch[may], head_sketch[may], percent)]
            left, right = [classes[may]], [head[may]]
            for back in range(1, min(reach, len(region) - 1) + 1):
                a, b = size[back:], size[:-back]
                may = np.flatnonzero((region[back:] == region[:-back]) & (group[back:] != group[:-back])
                                     & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)))
                may = may[_alike(sketch[may + back], sketch[may], percent)]
                left.append(classes[may + back])
                right.append(classes[may])
            yield pa.record_batch([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])
    return pair


def _heads(members: DataFrame) -> DataFrame:
    """The text at the head of each region: the one that shares most regions
    with others and, among equals, has most copies."""
    weights = members.groupBy("class").agg(F.sum("size").alias("weight"))
    return (members.join(weights, "class").groupBy("region")
            .agg(F.max(F.struct("weight", "copies", F.col("class").alias("of"))).alias("head")))


def _candidates(members: DataFrame, heads: DataFrame, groups: DataFrame, classes: DataFrame, percent: int,
                reach: int) -> DataFrame:
    """Pairs between the groups that share a region, from neighbours in all orders."""
    rows = (classes.select("class", "n_shingles", "sketch").join(groups.withColumnRenamed("node", "class"), "class", "left")
            .select("class", "n_shingles", "sketch", F.coalesce("component", "class").alias("group")))
    grouped = members.select("region", "order", "class").join(rows.select("class", "group"), "class")
    mixed = grouped.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    leading = (heads.join(mixed, "region").select("region", F.col("head.of").alias("class")).join(rows, "class")
               .select("region", F.col("class").alias("head_class"), F.col("group").alias("head_group"), F.col("sketch").alias("head_sketch")))

    def turned(name: str):
        return F.expr(f"concat(substring({name}, {DEPTH} * order + 1), substring({name}, 1, {DEPTH} * order))")

    ordered = (members.select("region", "order", "class").join(leading, "region").join(rows, "class")
               .select("region", "class", "group", "n_shingles", turned("sketch").alias("sketch"),
                       "head_class", "head_group", turned("head_sketch").alias("head_sketch"))
               .repartitionByRange("region", "sketch", "class").sortWithinPartitions("region", "sketch", "class"))
    return (ordered.mapInArrow(_neighbours(percent, reach), "a bigint, b bigint")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    @F.arrow_udf("boolean")
    def confirm(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                         for a, b in zip(values(left), values(right), strict=True)], pa.bool_())

    a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(a, "a").join(b, "b").where(confirm("of_a", "of_b")).select("a", "b")


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """``row``, ``key``, ``n_shingles`` and ``group`` of every row; texts without words have no group."""
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stage(_signatures(texts, shingle_words), "signatures")
    classes = stage(signed.where("class is not null").groupBy("class").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), *(F.first(name).alias(name) for name in ("n_shingles", "regions", "sketch"))), "classes")
    spread = classes.select("class", "copies", F.posexplode("regions").alias("order", "region"))
    shared = spread.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(spread.join(shared, "region"), "regions")
    heads = stage(_heads(members), "heads")

    active = classes.join(members.select("class").distinct(), "class", "left_semi").select("class", "row")
    candidates = likely_in(texts, active, "row").join(active, "row").dropDuplicates(["class"])
    sets = stage(_shingles(in_short_batches(candidates), shingle_words), "shingles")
    nearest = (members.join(heads, "region").where("head.of <> class")
               .groupBy(F.col("class").alias("a")).agg(F.max("head").alias("head")).select("a", F.col("head.of").alias("b")))
    links = stage(_confirmed(nearest, sets, percent), "near")
    groups = components(links)
    for reach in NEIGHBOURS:
        pairs = _candidates(members, heads, groups, classes, percent, reach)
        links = links.union(stage(_confirmed(pairs, sets, percent), "near"))
        groups = components(links)
    return (signed.select("row", "key", "n_shingles", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
            .select("row", "key", "n_shingles", F.coalesce("component", "class").alias("group")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when their shingle sets overlap by ``percent`` percent of
    their union. ``component_id`` is the smallest key that can be reached over
    links, and the rows with that key are kept. Null texts and texts without
    words are linked with nothing and kept. A row with a null key is never the
    kept one of a group that has keys; a group without any key has a null
    ``component_id`` and is kept. ``without_near_duplicates`` decides by row.
    """
    grouped = stage(_grouped(docs, key, text, shingle_words, percent), "groups")
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("key").alias("smallest"))
    return (grouped.join(smallest, "group", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("smallest", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    It is the row with the smallest key; rows without a key come last. Different
    texts under one key are judged each on its own, and of rows that repeat both
    key and text one stays. Null texts and texts without words all stay.
    """
    rows = stage(_grouped(docs, key, text, shingle_words, percent).where("group is not null")
                 .select("group", "row", F.struct(F.col("key").isNull().alias("keyless"), "key", "row").alias("place")), "groups")
    first = rows.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    crowded = rows.join(first, "group").select("row", (F.col("place") == F.col("first")).alias("stays"))
    touched = stage(crowded.distinct(), "touched")
    numbered = docs.withColumn("_row", F.xxhash64(key, text))
    found = touched.withColumnRenamed("row", "_row")
    near = likely_in(numbered, found, "_row").join(found, "_row", "left")
    kept = near.where("stays").dropDuplicates(["_row"]).unionByName(near.where("stays is null"))
    return surely_not_in(numbered, found, "_row").unionByName(kept.drop("stays")).drop("_row").select(docs.columns)
