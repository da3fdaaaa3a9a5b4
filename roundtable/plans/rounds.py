"""Round jobs: newest round per day, recent word rounds, review sets, upkeep, truth holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rounds as R
from ..operators.scoring import advance_phases as advance
from ..sources import Tables
from .common import output_dir, write

SEED = 42


def latest_round_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest round per group and game day, with the day's round count."""
    return R.latest_round_per_day(Tables(spark, data_dir).rounds)


def recent_word_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's seven most recently created word rounds."""
    return R.recent_word_rounds(Tables(spark, data_dir).rounds)


def review_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the round ids a new review would cover, newest first."""
    t = Tables(spark, data_dir)
    return R.review_sets(t.game_groups, t.rounds)


def backfill_round_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing round dates from the creation time; writes the filled rounds and the rows still lacking one."""
    filled = R.backfill_round_date(Tables(spark, data_dir).rounds)
    out = output_dir(spark, "backfill_round_date", out_dir)
    written = write(filled, out, "rounds_filled")
    write(written.filter(F.col("round_date").isNull()).select("id", F.lit("round_date").alias("column_name")),
          out, "violations")
    write(written.filter(F.col("round_date").isNotNull()).drop("backfilled"), out, "rounds")
    return written.filter(F.col("round_date").isNotNull()).select("id", "round_date", "backfilled")


def assign_truth_holders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         seed: int = SEED) -> DataFrame:
    """Give word rounds without a truth holder one member drawn uniformly; writes the updated rounds."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "assign_truth_holders", out_dir)
    holders = write(R.assign_truth_holders(t.rounds, t.group_members, seed), out, "assigned")
    updated = (t.rounds.join(holders.select(F.col("round_id").alias("id"), F.col("truth_holder_id").alias("_h")),
                             "id", "left")
               .withColumn("truth_holder_id", F.coalesce("truth_holder_id", "_h")).drop("_h"))
    write(updated, out, "rounds")
    return holders


def review_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each review round asks: the words of the rounds it covers, with their definitions."""
    t = Tables(spark, data_dir)
    return R.review_questions(t.rounds, t.words)


def advance_phases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move word rounds on to the phase that their members' actions allow; writes the new rounds."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "advance_phases", out_dir)
    moved = write(advance(t.rounds, t.group_members, t.submissions, t.votes), out, "phases")
    write(moved.drop("old_phase"), out, "rounds")
    return moved.select(F.col("id").alias("round_id"), "old_phase", F.col("phase").alias("new_phase"))
