"""Shards by a hierarchical weighted hash tree.

Shards hang below racks and racks below regions.  For every key each shard draws a waiting time
by hash, the shorter the larger its weight, and a branch has the shortest time below it.  A key
descends region, rack and shard by the shortest time at each level.  So each branch is drawn in
proportion to the summed weight below it, whatever the shape of the tree.

A shard's draw does not depend on the others.  When a weight grows, keys move only into that
shard; when it shrinks, only keys of that shard move; all other subtrees stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import positions_within

RACK = 4  # shards of a rack
REGION = 4  # racks of a region


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The waiting time of one shard for ``key``, exponential with rate ``weight``, and its number."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / F.lit(float(1 << 53))
    return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))


def _first(draws: list[Column]) -> Column:
    return F.array_min(F.array(*draws))


def descend(key: Column, weights: list[float], rack: int = RACK, region: int = REGION) -> Column:
    """The shard (position in ``weights``) for ``key`` as ``(wait, shard)``.

    Weights are relative capacities; a shard of weight 0 takes no key.  Racks fill in order, and so
    do regions.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("give weights of 0 or more, not all 0")
    racks = [[_draw(key, i, weights[i]) for i in range(at, min(at + rack, len(weights))) if weights[i]]
             for at in range(0, len(weights), rack)]
    regions = [[_first(shards) for shards in racks[at:at + region] if shards] for at in range(0, len(racks), region)]
    return _first([_first(below) for below in regions if below])


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard (position in ``weights``) for ``key``."""
    return descend(key, weights)["shard"]


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document: ``(id_col, size, text_crc32, law, shard, slot, grown_shard)``.

    Only the id and the weights decide the shard.  ``grown_shard`` is the shard if one more is
    added.  ``size`` is the text's UTF-8 length plus 8 bytes; ``text_crc32`` is the checksum of
    those UTF-8 bytes; a NULL text has no bytes.  ``slot`` numbers the documents of a shard from
    0 without gaps; it is built from per-bucket counts, so no task sorts a whole shard.  Rows
    without an id share one shard.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col(id_col)
    found = docs.select(
        key, (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), descend(key, [1.0] * shards).alias("_found"))
    grown = _first([F.col("_found"), _draw(key, shards, 1.0)])
    placed = found.select(id_col, "size", "text_crc32", "law", F.col("_found.shard").alias("shard"),
                          grown["shard"].alias("grown_shard"))
    numbered = positions_within(placed, ["shard"], [id_col, "text_crc32", "size"], position="slot", size="_rows")
    return numbered.select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
