"""Spread records over weighted shards by rendezvous hashing.

Each shard draws a score for each record from a hash of the record's key and
the shard's number; the record goes to the shard with the highest score. Key
and shard list alone decide, so a further shard takes records only into
itself and no record moves between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records of one shard are numbered in this many blocks at once.
BLOCKS = 4096


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard that ``key`` belongs to; a null key is a key of its own.

    A shard with twice the weight takes twice the keys; weight 0 takes none.
    """
    if not any(weight > 0 for weight in weights):
        raise ValueError("at least one shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # The upper 53 bits of the hash as a number strictly between 0 and 1.
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((F.lit(float(weight)) / -F.ln(draw)).alias("score"), F.lit(shard).alias("shard")))
    return (scores[0] if len(scores) == 1 else F.greatest(*scores))["shard"]


def numbered_within(rows: DataFrame, group: str, order: list[str], slot: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each value of ``group``.

    Rows are numbered in ``BLOCKS`` blocks per group, then shifted by the
    rows of the blocks before, so no task holds a whole group. The block sizes
    are at most ``BLOCKS`` rows per group and are broadcast.
    """
    blocked = rows.withColumn("_shard_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)))
    sizes = blocked.groupBy(group, "_shard_block").agg(F.count("*").alias("_block_rows"))
    before = Window.partitionBy(group).orderBy("_shard_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_shard_block", F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_slots_before"))
    within = Window.partitionBy(group, "_shard_block").orderBy(*order)
    return (blocked.join(F.broadcast(offsets), [group, "_shard_block"])
            .withColumn(slot, F.row_number().over(within) - 1 + F.col("_slots_before"))
            .drop("_shard_block", "_slots_before"))


def assign_shards(records: DataFrame, key: str, weights: list[float], grown_weight: float | None = None,
                  order: list[str] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard after one more of weight ``grown_weight``
    (by default the mean weight) has joined. ``order`` names further columns
    that order the rows of equal keys in a shard. Repeated rows are kept and
    numbered one by one; rows with a null key share a shard. Columns of these
    names that ``records`` already has are replaced.
    """
    grown = [*weights, sum(weights) / len(weights) if grown_weight is None else grown_weight]
    placed = records.drop("shard", "slot", "grown_shard").withColumns({
        "shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), grown)})
    return numbered_within(placed, "shard", [key, *(order or [])], "slot")


def text_size(text: Column, overhead: int = 8) -> Column:
    """Stored bytes of a record: its UTF-8 text (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + overhead


def text_checksum(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 text; a null text counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
