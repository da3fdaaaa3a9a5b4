"""Streaming score totals from the vote feed.

A voter's vote in a round is their earliest one (``created_at``, NULLs last, then id),
whatever order votes arrive in.  Spark's state store keeps the earliest vote per (round,
voter) pair, so a micro-batch sees only the pairs it touched and whether their counted
vote is new, replaced by an earlier one, or unchanged.  Changes are recorded in two
tables:

* ``winners`` -- the counted vote of every pair whose vote changed; a pair's counted vote is
  its row from the latest batch;
* ``totals``  -- the scores table: fools and right guesses per (group, user) as they stand.  It is
  partitioned into buckets of (group, user).  A batch reads the buckets of the players whose score
  it changes and writes their new totals; a player's total is the row from the latest batch.

A new vote adds its points and the vote it replaces takes them back; that vote is looked up only
for pairs that had one, which is rare.  The scores table can be read after every batch and then
equals the batch job over the votes delivered so far.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from ..operators.scoring import FOOL_POINTS, GUESS_POINTS, score_rows, score_votes
from ..sources.schemas import SCHEMAS
from .common import BATCH, changed_copies, file_stream, first_copies, read_batches, start, write_batch

PAIR = ["round_id", "voter_id"]
WINNER_SCHEMA = StructType([StructField("round_id", LongType()), StructField("voter_id", LongType()),
                            StructField("id", LongType()), StructField("created_at", TimestampType()),
                            StructField("submission_id", LongType())])
PLAYER = ["group_id", "user_id"]
TOTAL_SCHEMA = StructType([StructField("group_id", LongType()), StructField("user_id", LongType()),
                           StructField("fools", LongType()), StructField("correct_guesses", LongType())])
BUCKET = StructType([StructField("bucket", IntegerType())])
BUCKETS = 64


def first_votes(stream: DataFrame) -> DataFrame:
    """The earliest vote per (round, voter) pair (NULL times last, then id), kept in the state store."""
    votes = stream.filter(F.col("round_id").isNotNull() & F.col("voter_id").isNotNull())
    order = [F.col("created_at").isNull().alias("_no_time"), "created_at", "id"]
    return first_copies(votes, PAIR, order, ["submission_id"])


def _signed(votes: DataFrame, submissions: DataFrame, rounds: DataFrame, sign: int) -> DataFrame:
    rows = score_rows(score_votes(votes, submissions, rounds))
    return rows.select("group_id", "user_id", (F.col("fools") * sign).alias("fools"),
                       (F.col("correct_guesses") * sign).alias("correct_guesses"))


def latest_totals(rows: DataFrame) -> DataFrame:
    """Each player's row from the latest batch."""
    last = F.max(F.struct(BATCH, "fools", "correct_guesses")).alias("_t")
    return rows.groupBy(*PLAYER, "bucket").agg(last).select(*PLAYER, "_t.fools", "_t.correct_guesses", "bucket", f"_t.{BATCH}")


def changed_totals(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """The new totals of the players in ``ledger``: its points added to each one's latest row in ``stored``."""
    rows = stored.select(*ledger.columns, BATCH).unionByName(ledger.withColumn(BATCH, F.lit(None).cast("long")))

    def total(points: str) -> Column:
        change = F.sum(F.when(F.col(BATCH).isNull(), F.col(points)))  # NULL for players without a change
        return (F.coalesce(F.max_by(points, BATCH), F.lit(0)) + change).alias(points)
    return (rows.groupBy(*PLAYER, "bucket").agg(total("fools"), total("correct_guesses"))
            .filter(F.col("fools").isNotNull()))


def score_batch(batch: DataFrame, batch_id: int, submissions: DataFrame, rounds: DataFrame, out_dir: str) -> None:
    spark = batch.sparkSession
    changed = changed_copies(batch, PAIR, ["created_at", "id", "submission_id"]).persist()
    write_batch(changed.select(*WINNER_SCHEMA.fieldNames()), os.path.join(out_dir, "winners"), batch_id)
    ledger = _signed(changed, submissions, rounds, 1)
    replaced = changed.filter(F.col("_replaces")).select(*PAIR)
    if not replaced.isEmpty():
        earlier = (read_batches(spark, os.path.join(out_dir, "winners"), WINNER_SCHEMA, before=batch_id)
                   .join(replaced, PAIR, "left_semi"))
        last = Window.partitionBy(*PAIR)
        previous = (earlier.withColumn("_last", F.max(BATCH).over(last)).filter(F.col(BATCH) == F.col("_last"))
                    .select(*WINNER_SCHEMA.fieldNames()))
        ledger = ledger.unionByName(_signed(previous, submissions, rounds, -1))
    bucket = F.pmod(F.xxhash64(*PLAYER), F.lit(BUCKETS)).cast("int")
    ledger = (ledger.groupBy(*PLAYER).agg(F.sum("fools").alias("fools"), F.sum("correct_guesses").alias("correct_guesses"))
              .filter((F.col("fools") != 0) | (F.col("correct_guesses") != 0)).withColumn("bucket", bucket)).persist()
    touched = [r.bucket for r in ledger.select("bucket").distinct().collect()]
    path = os.path.join(out_dir, "totals")
    stored = read_batches(spark, path, TOTAL_SCHEMA, batch_id, BUCKET).filter(F.col("bucket").isin(touched))
    write_batch(changed_totals(stored, ledger), path, batch_id, ["bucket"], latest_totals, BUCKETS)
    ledger.unpersist()
    changed.unpersist()


def start_score_stream(spark: SparkSession, source_dir: str, submissions: DataFrame, rounds: DataFrame,
                       out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep score totals current from vote files landing in ``source_dir``."""
    stream = file_stream(spark, source_dir, SCHEMAS["votes"], max_files_per_trigger)
    return start(first_votes(stream), lambda df, bid: score_batch(df, bid, submissions, rounds, out_dir),
                 checkpoint_dir, "stream_score_totals", trigger, output_mode="update")


def read_score_totals(spark: SparkSession, out_dir: str, group_members: DataFrame) -> DataFrame:
    """Current totals per (group, user); members without points get zeros."""
    stored = latest_totals(read_batches(spark, os.path.join(out_dir, "totals"), TOTAL_SCHEMA, partition_schema=BUCKET))
    zero = F.lit(0).cast("long")
    members = (group_members.filter(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
               .select("group_id", "user_id", zero.alias("fools"), zero.alias("correct_guesses"),
                       F.lit(1).alias("_member")))
    totals = (stored.select(*TOTAL_SCHEMA.fieldNames(), F.lit(0).alias("_member")).unionByName(members)
              .groupBy("group_id", "user_id")
              .agg(F.sum("fools").alias("fools"), F.sum("correct_guesses").alias("correct_guesses"),
                   F.max("_member").alias("_member"))
              .filter((F.col("_member") == 1) | (F.col("fools") != 0) | (F.col("correct_guesses") != 0)))
    return totals.select("group_id", "user_id",
                         (F.col("fools") * FOOL_POINTS + F.col("correct_guesses") * GUESS_POINTS).alias("total_points"),
                         "fools", "correct_guesses")
