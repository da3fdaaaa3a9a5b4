"""Build a training corpus from raw documents: grade, deduplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before kept and returns those that it keeps, with the
columns of ``documents``.  The last stage adds each document's shard.

Stages tell rows apart by the place where they are stored, so rows that share a ``doc_id`` or have
none are judged one by one.  That needs ``docs`` as read from Parquet files, which ``run`` sees to.
No stage changes a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtable.llm.decontamination import find_contained
from roundtable.llm.mixing import mix_sources
from roundtable.llm.near_duplicates import near_duplicates
from roundtable.llm.quality import grade_documents, train_grades
from roundtable.llm.queries import graded
from roundtable.llm.sharding import shard_of
from roundtable.session import new_output_dir

SHARDS = 24


KEY = "_stored_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, from its file and its place there."""
    return docs.withColumn(KEY, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` less those whose key is in ``keys``, without the key."""
    return rows.join(keys.select(KEY).distinct(), KEY, "left_anti").select([c for c in rows.columns if c != KEY])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic and poor documents, as learned from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = _keyed(docs)
    grades = grade_documents(rows, train_grades(rows, graded(labels)), id_col=KEY)
    return _without(rows, grades.filter(~F.col("accepted")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest id."""
    rows = _keyed(docs)
    found = near_duplicates(rows, id_col=KEY).select(KEY, "component_id")
    first = (found.join(rows.select(KEY, "doc_id"), KEY).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY].alias(KEY)))
    return rows.join(first.select(KEY), KEY, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    An item of fewer than five words, such as an answer, proves nothing inside a longer document.
    """
    rows = _keyed(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(rows, find_contained(rows, items, id_col=KEY, shortest=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words.

    A document appears once for each time that the mix takes it.  The one document per source at
    which its target is reached is taken whole or not at all, whichever comes nearer to the target.
    Rows are stored in the order of the mix, so any long stretch of it has each source in its share.
    """
    # Drawn by content, so that the mix does not depend on how the rows are stored.
    drawn = _keyed(docs).withColumn("_draw", F.xxhash64("doc_id", "text"))
    takes = (mix_sources(drawn, id_col=KEY, draw_col="_draw").filter("words > 0").groupBy(KEY, "size", "pass")
             .agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot"))
             .filter(F.col("_words") * 2 >= F.col("size")).select(KEY, "_slot"))
    return (_keyed(docs).join(takes, KEY).repartitionByRange("_slot", KEY).sortWithinPartitions("_slot", KEY)
            .select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to, by its text if it has no id."""
    return docs.withColumn("shard", shard_of(F.coalesce("doc_id", F.xxhash64("text")), [1.0] * SHARDS))


STAGES = [("quality", keep_good), ("near-duplicates", drop_copies), ("decontamination", drop_leaks), ("mix", mix),
          ("shards", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
