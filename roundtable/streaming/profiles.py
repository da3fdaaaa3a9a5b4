"""Streaming profile provisioning from the signup feed.

Signups are decided in arrival order, once per id, at their first delivery.  Spark's
state store keeps the first delivery of every id (``first_copies``), so a batch sees
which ids it delivers for the first time and never scans earlier decisions; repeated
deliveries are skipped.  New signups are decided against the ids and names taken so far.  These
lie in a table of their own, split into buckets: the first batch files the accounts that existed
before the stream, every batch adds those it accepts, and a batch reads only the buckets of the
ids and names it is asked for.  Within the batch, the first signup in arrival order to ask for a free name
takes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions import email_local_part, json_username
from ..operators.onboarding import decide_signups
from ..sources.schemas import SCHEMAS
from .common import ARRIVAL, file_stream, first_copies, read_batches, start, write_batch

DECISION_SCHEMA = StructType([StructField("id", LongType()), StructField("username", StringType()),
                              StructField("created_at", TimestampType()), StructField("status", StringType())])
ADDED_SCHEMA = StructType(DECISION_SCHEMA.fields[:3])
TAKEN_SCHEMA = StructType(DECISION_SCHEMA.fields[:2])
BUCKET = StructType([StructField("bucket", IntegerType())])
BUCKETS = 256


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The first delivery of every signup id, in arrival order, kept in the state store."""
    return first_copies(stream, ["id"], [ARRIVAL], ["ts", "email", "raw_user_meta_data"])


def _filed(accounts: DataFrame) -> DataFrame:
    """Every id and every username of ``accounts`` as a row of its own, with its bucket."""
    kinds = F.array(F.struct("id", F.lit(None).cast("string").alias("username")),
                    F.struct(F.lit(None).cast("long").alias("id"), "username"))
    rows = accounts.select(F.inline(kinds)).filter("id IS NOT NULL OR username IS NOT NULL")
    return rows.withColumn("bucket", F.pmod(F.xxhash64("id", "username"), F.lit(BUCKETS)).cast("int"))


def decide_batch(batch: DataFrame, batch_id: int, profiles: DataFrame, out_dir: str) -> None:
    spark = batch.sparkSession
    asked = (batch.filter(F.col("_since") == F.col("_latest"))
             .select("id", F.coalesce(json_username("_first.raw_user_meta_data"),
                                      email_local_part("_first.email")).alias("username"),
                     F.col("_first.ts").alias("ts"), F.col(f"_first.{ARRIVAL}").alias(ARRIVAL)))
    path = os.path.join(out_dir, "taken")
    if batch_id == 0:
        taken = profiles.select("id", "username")
    else:
        buckets = [r.bucket for r in _filed(asked).select("bucket").distinct().collect()]
        taken = read_batches(spark, path, TAKEN_SCHEMA, batch_id, BUCKET).filter(F.col("bucket").isin(buckets))
    decided = decide_signups(asked, taken, [ARRIVAL]).persist()
    new = decided.filter(F.col("status") == "accepted").select("id", "username")
    write_batch(_filed(new.unionByName(taken) if batch_id == 0 else new), path, batch_id, ["bucket"], buckets=BUCKETS)
    write_batch(decided, os.path.join(out_dir, "decisions"), batch_id)
    write_batch(decided.filter(F.col("status") == "accepted").select("id", "username", "created_at"),
                os.path.join(out_dir, "profiles_added"), batch_id)
    write_batch(decided.filter(F.col("status") != "accepted")
                .select("id", "username", F.col("status").alias("reason")),
                os.path.join(out_dir, "rejected_signups"), batch_id)
    decided.unpersist()


def start_profile_stream(spark: SparkSession, source_dir: str, profiles: DataFrame, out_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Provision profiles from signup files landing in ``source_dir``.

    ``profiles`` are the accounts that existed before the stream started.
    """
    stream = file_stream(spark, source_dir, SCHEMAS["signups"], max_files_per_trigger)
    return start(first_deliveries(stream), lambda df, bid: decide_batch(df, bid, profiles, out_dir),
                 checkpoint_dir, "provision_profiles", trigger, output_mode="update")


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One decision per signup id: ``id, username, created_at, status``."""
    return read_batches(spark, os.path.join(out_dir, "decisions"), DECISION_SCHEMA).select(
        *DECISION_SCHEMA.fieldNames())


def read_profiles(spark: SparkSession, out_dir: str, profiles: DataFrame) -> DataFrame:
    """The profiles snapshot: the accounts before the stream plus every accepted signup."""
    added = read_batches(spark, os.path.join(out_dir, "profiles_added"), ADDED_SCHEMA).select(
        "id", "username", "created_at")
    return profiles.select("id", "username", "created_at").unionByName(added)
