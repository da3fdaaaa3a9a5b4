"""Rounds: the newest round of a day, recent word rounds, review sets, routing, upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType

from ..functions import positions_within, seeded_index, utc_day
from .calls import member_pairs

REVIEW_SIZE = 7


def latest_round_per_day(rounds: DataFrame) -> DataFrame:
    """Per (group, game day): the newest round (NULL created_at oldest, ties to the larger id),
    its type, and how many rounds the day has."""
    newest = F.max(F.struct(F.col("created_at").isNotNull().alias("_has"), "created_at", "id", "round_type"))
    return (rounds.filter(F.col("group_id").isNotNull() & F.col("round_date").isNotNull())
            .groupBy("group_id", "round_date")
            .agg(newest.alias("_r"), F.count(F.lit(1)).alias("rounds_that_day"))
            .select("group_id", "round_date", F.col("_r.id").alias("round_id"),
                    F.col("_r.round_type").alias("round_type"), "rounds_that_day"))


def recent_word_rounds(rounds: DataFrame, n: int = REVIEW_SIZE) -> DataFrame:
    """Each group's ``n`` most recently created word rounds, ``recency`` 1 = newest.

    A ``row_number() <= n`` filter plans as a group limit that is applied before the
    shuffle as well, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy("group_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return (rounds.filter((F.col("round_type") == "word") & F.col("group_id").isNotNull())
            .select("group_id", "id", "created_at")
            .withColumn("recency", F.row_number().over(w))
            .filter(F.col("recency") <= n)
            .select("group_id", "recency", F.col("id").alias("round_id")))


def review_sets(groups: DataFrame, rounds: DataFrame, n: int = REVIEW_SIZE) -> DataFrame:
    """Per group, the ids a new review would cover, newest first; NULL (not empty) when none."""
    recent = recent_word_rounds(rounds, n)
    sets = recent.groupBy("group_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("recency", "round_id"))), lambda s: s["round_id"])
        .alias("review_round_ids"))
    ids = groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    return ids.join(sets, "group_id", "left")


def route_challenges(requests: DataFrame, rounds: DataFrame, progress: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Route each group's request for ``as_of``: ``existing`` round, due ``review`` or ``new_word``.

    ``round_id`` is the newest round of that day for ``existing``, else NULL.
    """
    day = F.lit(as_of).cast("date")
    today = (latest_round_per_day(rounds.filter(F.col("round_date") == day))
             .select("group_id", F.col("round_id").alias("_today")))
    due = progress.filter(F.col("review_due")).select("group_id", F.lit(True).alias("_due")).distinct()
    df = requests.join(today, "group_id", "left").join(due, "group_id", "left")
    route = (F.when(F.col("_today").isNotNull(), F.lit("existing"))
             .when(F.col("_due").isNotNull(), F.lit("review"))
             .otherwise(F.lit("new_word")))
    return df.select(*requests.columns, route.alias("route"), F.col("_today").alias("round_id"))


# Columns added to rounds by the daily-challenge change, with the values old rows get.
ADDED_ROUND_COLUMNS = (
    ("round_type", StringType(), "word"),
    ("round_date", DateType(), None),
    ("review_round_ids", ArrayType(LongType()), None),
)


def evolve_rounds_schema(rounds: DataFrame) -> DataFrame:
    """Add the daily-challenge columns to rounds that lack them; existing columns stay."""
    df = rounds
    for name, dtype, default in ADDED_ROUND_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(default).cast(dtype))
    return df


def backfill_round_date(rounds: DataFrame) -> DataFrame:
    """Fill a NULL ``round_date`` with the UTC date of ``created_at``; flag filled rows."""
    return (rounds.withColumn("backfilled", F.col("round_date").isNull() & F.col("created_at").isNotNull())
            .withColumn("round_date", F.coalesce("round_date", utc_day("created_at"))))


def assign_truth_holders(rounds: DataFrame, group_members: DataFrame, seed: int = 42) -> DataFrame:
    """For word rounds without a truth holder, one member of the group drawn uniformly with ``seed``.

    Members are numbered within their group (balanced even for a huge group) and each
    round picks a number, so no round is paired with every member of its group.
    Output: ``round_id, truth_holder_id`` (NULL when the group has no members).
    """
    numbered = positions_within(member_pairs(group_members), ["group_id"], ["user_id"],
                                position="_pos", size="_size")
    sizes = member_pairs(group_members).groupBy("group_id").agg(F.count(F.lit(1)).alias("_size"))
    todo = (rounds.filter((F.col("round_type") == "word") & F.col("truth_holder_id").isNull())
            .select(F.col("id").alias("round_id"), "group_id"))
    drawn = (todo.join(sizes, "group_id", "left")
             .withColumn("_pos", seeded_index(seed, "_size", "round_id")))
    return (drawn.join(numbered.select("group_id", "_pos", F.col("user_id").alias("truth_holder_id")),
                       ["group_id", "_pos"], "left")
            .select("round_id", "truth_holder_id"))


def review_questions(rounds: DataFrame, words: DataFrame) -> DataFrame:
    """The words that each review round asks for, in the order of its list.

    Every element of the list gives one row.  What cannot be found, because the round or its
    word is missing, is NULL.  Copies of a round or word under one id count as one.
    """
    asked = (rounds.filter(F.col("round_type") == "review")
             .select(F.col("id").alias("review_id"), "group_id",
                     F.posexplode("review_round_ids").alias("_at", "round_id")))
    covered = rounds.groupBy(F.col("id").alias("round_id")).agg(F.min("word_id").alias("word_id"))
    bank = words.groupBy(F.col("id").alias("word_id")).agg(F.min(F.struct("word", "definition")).alias("_w"))
    return (asked.join(covered, "round_id", "left").join(bank, "word_id", "left")
            .select("review_id", "group_id", (F.col("_at") + 1).alias("position"), "round_id", "word_id",
                    F.col("_w.word").alias("word"), F.col("_w.definition").alias("definition")))
