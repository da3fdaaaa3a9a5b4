"""Dense positions within a key that stay balanced when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, keys: list[str], order: list[str], buckets: int = 256,
                     position: str = "position", size: str = "size") -> DataFrame:
    """Number the rows of each key 0..n-1 and attach the key's row count ``n``.

    A plain ``row_number`` over ``partitionBy(keys)`` sorts a whole key in one task, which
    fails when one group holds a third of the rows.  Rows are first spread over
    ``buckets`` salt buckets by a hash of ``order``; each (key, bucket) is numbered on its
    own, and a small table of bucket counts supplies the offsets.  The numbering is a
    fixed bijection onto 0..n-1 that depends only on the data, not on partitioning, which
    is all a seeded uniform draw needs.  ``order`` must identify rows within a key.
    Rows whose key columns hold NULL are dropped.
    """
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    numbered = salted.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = salted.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(per_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_n").over(per_key).alias(size),
    )
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(position, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_bucket", "_rn", "_offset"))
