"""Streaming group progress from completion calls, closing each day once no call can change it.

A completion call is too late when it arrives at or after 00:00 UTC of the second day
after the UTC day of its ``ts``; such calls are dropped and listed.  Every other call is
checked like the batch job (membership, then round).  Calls are identified by id and the
copy received first decides; Spark's state store keeps that copy per call id, so a
micro-batch handles only the calls it touched.  Decided calls go to a registry
partitioned by day; when a copy delivered late turns out to be received earlier than the
registered one, it is registered again and the old entry is marked superseded.  The
earliest accepted call of each group and day is that day's candidate, whatever order
calls arrive in.

The watermark is the latest arrival seen by earlier batches.  Once it reaches 00:00 UTC
two days after a day, no on-time call for that day should still come, so the day is
closed: the candidates of newly closed days are folded into the stored progress, which
is written as a new snapshot.  Days still open stay as candidates; the current progress
is the last snapshot with the open days folded in.  Should an on-time call still arrive
for a closed day (a feed delivered out of order), its group is folded again from all of
its candidates, so the result never depends on arrival order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..functions import utc_day
from ..functions.columns import utc_midnight
from ..operators import calls as C
from ..operators import progress as P
from ..sources.schemas import COMPLETE, SCHEMAS
from .common import BATCH, changed_copies, file_stream, first_copies, read_batches, start, write_batch

LATE_AFTER_DAYS = 2

REGISTRY_SCHEMA = StructType([StructField("call_id", LongType()), StructField("received_at", TimestampType()),
                              StructField("group_id", LongType()), StructField("ts", TimestampType()),
                              StructField("round_id", LongType()), StructField("round_type", StringType()),
                              StructField("status", StringType())])
DAY_PARTITION = StructType([StructField("day", DateType())])
SUPERSEDED_SCHEMA = StructType([StructField("call_id", LongType())])
CALL_ORDER = ["received_at", "fn", "actor_id", "group_id", "round_id", "ts"]
PROGRESS_SCHEMA = StructType([StructField("group_id", LongType()), StructField("words_completed", IntegerType()),
                              StructField("cycle_count", IntegerType()), StructField("review_due", BooleanType()),
                              StructField("current_streak", IntegerType()),
                              StructField("longest_streak", IntegerType()),
                              StructField("last_active_date", DateType())])
META_SCHEMA = StructType([StructField("watermark", TimestampType()), StructField("closed_through", DateType()),
                          StructField("progress_batch", LongType())])
DROPPED_SCHEMA = StructType([StructField("call_id", LongType()), StructField("group_id", LongType()),
                             StructField("round_id", LongType()), StructField("ts", TimestampType()),
                             StructField("received_at", TimestampType()), StructField("reason", StringType())])


def is_too_late(ts: str = "ts", received_at: str = "received_at", days: int = LATE_AFTER_DAYS) -> F.Column:
    """Arrival at or after 00:00 UTC of the ``days``-th day after the call's UTC day."""
    return F.col(received_at) >= utc_midnight(F.date_add(utc_day(ts), days))


def _last_meta(spark: SparkSession, out_dir: str, batch_id: int | None) -> dict:
    meta = read_batches(spark, os.path.join(out_dir, "meta"), META_SCHEMA, before=batch_id)
    row = meta.orderBy(F.col(BATCH).desc()).limit(1).collect()
    if not row:
        return {"watermark": None, "closed_through": None, "progress_batch": None}
    return row[0].asDict()


def _snapshot(spark: SparkSession, out_dir: str, progress_batch: int | None) -> DataFrame | None:
    if progress_batch is None:
        return None
    path = os.path.join(out_dir, "progress", f"{BATCH}={progress_batch}")
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)


def _day_candidates(frame: DataFrame) -> DataFrame:
    first = F.min(F.struct("ts", "call_id", "round_id", "round_type")).alias("_c")
    return (frame.groupBy("group_id", "day").agg(first)
            .select("group_id", "day", "_c.ts", "_c.call_id", "_c.round_id", "_c.round_type"))


def _current(registry: DataFrame, superseded: DataFrame) -> DataFrame:
    """Registry rows not superseded by a later batch."""
    last = superseded.groupBy("call_id").agg(F.max(BATCH).alias("_sup"))
    return (registry.join(last, "call_id", "left")
            .filter(F.col("_sup").isNull() | (F.col(BATCH) >= F.col("_sup"))).drop("_sup"))


def _registry(spark: SparkSession, out_dir: str, before: int | None) -> DataFrame:
    """Registered calls of batches before ``before``, or of all, without superseded entries."""
    rows = read_batches(spark, os.path.join(out_dir, "registry"), REGISTRY_SCHEMA, before=before,
                        partition_schema=DAY_PARTITION)
    return _current(rows, read_batches(spark, os.path.join(out_dir, "superseded"), SUPERSEDED_SCHEMA,
                                       before=before))


def _counted(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("status") == "ok")


def first_completion_copies(stream: DataFrame) -> DataFrame:
    """The copy of every completion call received first, kept in the state store."""
    return first_copies(stream.filter(F.col("fn") == COMPLETE), ["call_id"], CALL_ORDER, [])


def decide_calls(changed: DataFrame, group_members: DataFrame, rounds: DataFrame) -> DataFrame:
    """The given calls with their day and status: ``too_late`` or that of ``resolve_rounds``.

    Only a call with an id and both times can be on time.  The others pass through the same joins
    without a round to look up, so that the calls are read once.
    """
    on_time = F.col("call_id").isNotNull() & ~is_too_late()
    asked = (changed.withColumn("_on_time", on_time).withColumn("_named", F.col("round_id"))
             .withColumn("round_id", F.when(F.col("_on_time"), F.col("round_id"))))
    return (C.resolve_rounds(asked, group_members, rounds)
            .withColumn("status", F.when(F.col("_on_time"), F.col("status")).otherwise(F.lit("too_late")))
            .withColumn("round_id", F.col("_named"))
            .withColumn("day", utc_day("ts")).drop("_on_time", "_named", "fn", "actor_id"))


def progress_batch(batch: DataFrame, batch_id: int, rounds: DataFrame, group_members: DataFrame,
                   out_dir: str) -> None:
    spark = batch.sparkSession
    meta = _last_meta(spark, out_dir, batch_id)
    watermark, closed = meta["watermark"], meta["closed_through"]

    decided = decide_calls(changed_copies(batch, ["call_id"], CALL_ORDER), group_members, rounds).persist()
    # The registry carries every decided call with its status; rejected calls are read
    # from it, and too-late calls also go to their own side output.
    write_batch(decided.select(*REGISTRY_SCHEMA.fieldNames(), "day"), os.path.join(out_dir, "registry"), batch_id,
                ["day"])
    reopens = (F.col("status") == "ok") & (F.col("day") <= F.lit(closed)) if closed is not None else F.lit(False)
    seen, any_replaced, any_reopened = decided.agg(
        F.max("received_at"), F.max(F.col("_replaces").cast("int")), F.max(reopens.cast("int"))).collect()[0]
    write_batch(decided.filter(F.col("status") == "too_late").withColumn("reason", F.col("status"))
                .select(*DROPPED_SCHEMA.fieldNames()), os.path.join(out_dir, "dropped_calls"), batch_id)
    replaced = decided.filter(F.col("_replaces")).select("call_id")
    write_batch(replaced, os.path.join(out_dir, "superseded"), batch_id)

    reopened = None
    if closed is not None and (any_reopened or any_replaced):
        touched = decided.filter(reopens).select("group_id")
        if any_replaced:
            # Rare: the entries this batch supersedes, found by id in the registry.
            old = (_registry(spark, out_dir, batch_id).join(replaced, "call_id", "left_semi")
                   .filter((F.col("status") == "ok") & (F.col("day") <= F.lit(closed))).select("group_id"))
            touched = touched.unionByName(old)
        reopened = touched.distinct()

    marks = [w for w in (watermark, seen) if w is not None]
    new_watermark = max(marks) if marks else None
    progress_at = meta["progress_batch"]
    close_through = closed
    if watermark is not None:
        close_through = watermark.date() - dt.timedelta(days=LATE_AFTER_DAYS)
        if closed is not None and close_through < closed:
            close_through = closed
    if reopened is not None or close_through != closed:
        registry = read_batches(spark, os.path.join(out_dir, "registry"), REGISTRY_SCHEMA, before=batch_id + 1,
                                partition_schema=DAY_PARTITION).filter(F.col("day") <= F.lit(close_through))
        superseded = read_batches(spark, os.path.join(out_dir, "superseded"), SUPERSEDED_SCHEMA,
                                  before=batch_id + 1)
        counted = _counted(_current(registry, superseded))
        state = _snapshot(spark, out_dir, progress_at)
        if reopened is not None:
            again = P.fold_progress(_day_candidates(
                counted.filter(F.col("day") <= F.lit(closed)).join(reopened, "group_id", "left_semi")))
            state = state.join(reopened, "group_id", "left_anti").unionByName(again.select(*state.columns))
        if close_through != closed:
            window = F.col("day") <= F.lit(close_through)
            if closed is not None:
                window = window & (F.col("day") > F.lit(closed))
            state = P.fold_progress(_day_candidates(counted.filter(window)), state)
        state.select(*PROGRESS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            os.path.join(out_dir, "progress", f"{BATCH}={batch_id}"))
        closed, progress_at = close_through, batch_id
    meta_row = spark.createDataFrame([(new_watermark, closed, progress_at)], META_SCHEMA)
    write_batch(meta_row, os.path.join(out_dir, "meta"), batch_id)
    decided.unpersist()


def start_progress_stream(spark: SparkSession, source_dir: str, rounds: DataFrame, group_members: DataFrame,
                          out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep group progress current from call-log files landing in ``source_dir``."""
    stream = file_stream(spark, source_dir, SCHEMAS["api_calls"], max_files_per_trigger)
    return start(first_completion_copies(stream),
                 lambda df, bid: progress_batch(df, bid, rounds, group_members, out_dir), checkpoint_dir,
                 "stream_progress", trigger, output_mode="update")


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current progress: the last closed-day snapshot with the still open days folded in."""
    meta = _last_meta(spark, out_dir, None)
    prior = _snapshot(spark, out_dir, meta["progress_batch"])
    counted = _counted(_registry(spark, out_dir, None))
    if meta["closed_through"] is not None:
        counted = counted.filter(F.col("day") > F.lit(meta["closed_through"]))
    folded = P.fold_progress(_day_candidates(counted), prior)
    return folded.select(*PROGRESS_SCHEMA.fieldNames())


def read_dropped_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Completion calls dropped for arriving too late (the side output), without entries a
    copy received earlier has superseded since."""
    rows = read_batches(spark, os.path.join(out_dir, "dropped_calls"), DROPPED_SCHEMA)
    superseded = read_batches(spark, os.path.join(out_dir, "superseded"), SUPERSEDED_SCHEMA)
    return _current(rows, superseded).select(*DROPPED_SCHEMA.fieldNames())


def read_rejected_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Timely completion calls refused as coming from a non-member or naming an unknown round."""
    return (_registry(spark, out_dir, None).filter(~F.col("status").isin("ok", "too_late"))
            .select("call_id", "group_id", "round_id", "ts", F.col("status").alias("reason")))
