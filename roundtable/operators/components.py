"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir


def written(df: DataFrame, root: str) -> DataFrame:
    """``df`` cut from its lineage by a written copy in the shared folder."""
    path = f"{root}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every vertex that has an edge to the smallest vertex it can reach.

    Returns ``(id, component)``, one row per vertex with at least one edge to another
    vertex.  Edges with a NULL end and loops are ignored; repeated edges count once.

    The graph is rewritten by alternating star steps until it no longer changes: every
    vertex first links its larger neighbours, then its smaller ones, to the smallest
    vertex it knows.  Both steps keep the components, and the stars that remain name
    them.  Chains shrink by a constant factor per round, so the number of rounds grows
    with the logarithm of the longest path and needs no limit.  Each step is a grouped
    minimum (combined before the shuffle) and an equi-join, which adaptive execution can
    split when one vertex has most of the edges.
    """
    root = new_output_dir(edges.sparkSession, "components")
    u, v = F.col(a), F.col(b)
    now = written(edges.filter(u.isNotNull() & v.isNotNull() & (u != v))
                   .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), root)
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Vertices that lose their only link to a smaller vertex keep it through their minimum.
        large = large.unionByName(low.filter(F.col("m") < F.col("u")).select("u", F.col("m").alias("v"))).distinct()
        large = written(large, root)
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = written(small, root)
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = stars.select(F.col("component").alias("id"), "component").distinct()
    return stars.unionByName(roots)
