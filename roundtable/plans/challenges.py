"""Daily challenge jobs: answer a day's requests with an existing, review or new word round.

``daily_challenges`` avoids words the caller has met in any of their groups (falling back
to words unused in the group, then to any word); ``daily_challenges_by_group`` is the
earlier rule that avoids only words already used in the same group.  ``daily_challenge_replay``
goes through every day of a window, as if the game had run on these calls alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import challenges as CH
from ..operators import progress as P
from ..operators import replay as RP
from ..operators import rounds as R
from ..operators import tables as T
from ..functions import on_days
from ..session import shared_dir
from ..sources import Tables
from ..sources.schemas import COMPLETE, ENSURE
from .common import WINDOW_END, WINDOW_START, output_dir, write

SEED = 42
ANSWER_COLUMNS = ("group_id", "round_date", "actor_id", "call_id", "calls", "route", "round_id", "round_type",
                  "word_id", "tier")


def _answer_day(spark: SparkSession, data_dir: str, out: str, as_of: dt.date | str, seed: int,
                caller_history: bool, progress_path: str | None = None) -> DataFrame:
    shared_dir(spark)
    t = Tables(spark, data_dir)
    # Rounds written without a date belong to the day they were created on.
    rounds = R.backfill_round_date(t.rounds).drop("backfilled")
    calls = C.distinct_calls(t.api_calls, [ENSURE, COMPLETE],
                             ("call_id", "fn", "actor_id", "group_id", "round_id", "ts", "received_at"))
    calls = calls.persist(StorageLevel.MEMORY_AND_DISK)
    requests, rejected = CH.day_requests(calls.filter(F.col("fn") == ENSURE), t.group_members, as_of)
    write(rejected, out, "rejected_calls")
    requests = write(requests, out, "requests")

    if progress_path is None:
        # Progress as the day starts: the stored rows continued with every earlier completion.
        completions = C.resolve_rounds(calls.filter(F.col("fn") == COMPLETE), t.group_members, rounds)
        start = CH.progress_as_of(t.group_progress, P.first_completion_per_day(completions), as_of)
    else:
        start = spark.read.parquet(progress_path).select(*P.PROGRESS_COLUMNS)
    progress = write(start, out, "progress_at_start")
    calls.unpersist()

    answers, new_rows = CH.daily_challenges(requests, rounds, t.group_members, t.words, progress, as_of, seed,
                                            caller_history)
    _, inserted = T.append_with_defaults(t.rounds, new_rows, "rounds", today=as_of)
    # Only the day's new rounds are written, partitioned by game day, so extending the
    # rounds table is an append of one partition rather than a copy of the whole table.
    inserted = write(inserted, out, "inserted_rounds", partition_by=["round_date"])

    opened = CH.open_progress(progress, requests, as_of)
    write(opened.filter(F.col("change").isNotNull()), out, "progress_changes")
    write(P.upsert_by_key(progress, opened.select(*P.PROGRESS_COLUMNS), ["group_id"]), out, "group_progress")

    ids = inserted.select("group_id", F.col("id").alias("_new_id"))
    done = (answers.join(ids, "group_id", "left")
            .withColumn("round_id", F.coalesce("round_id", "_new_id"))
            .select(*ANSWER_COLUMNS))
    return write(done, out, "answers")


def daily_challenges(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.date | str = WINDOW_END, seed: int = SEED,
                     progress_path: str | None = None) -> DataFrame:
    """Answer every group that opens the game on ``as_of`` with its round for the day.

    New words avoid the caller's history in all their groups, including words picked
    earlier the same day.  Writes the answers, the inserted rounds (partitioned by game
    day, to be appended to the rounds table), the new progress snapshot, the progress rows
    the day changed, and calls refused as coming from non-members.

    ``progress_path`` names a progress snapshot current at the start of the day (as the
    progress jobs and stream write it); without it the stored progress is continued with
    every completion call before the day.
    """
    out = output_dir(spark, "daily_challenges", out_dir)
    return _answer_day(spark, data_dir, out, as_of, seed, caller_history=True, progress_path=progress_path)


def daily_challenges_by_group(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              as_of: dt.date | str = WINDOW_END, seed: int = SEED,
                              progress_path: str | None = None) -> DataFrame:
    """The earlier daily challenge: new words avoid only words already used in the group."""
    out = output_dir(spark, "daily_challenges_by_group", out_dir)
    return _answer_day(spark, data_dir, out, as_of, seed, caller_history=False, progress_path=progress_path)


def daily_challenge_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           first_day: dt.date | str = WINDOW_START, last_day: dt.date | str = WINDOW_END,
                           seed: int = SEED) -> DataFrame:
    """Replay the daily challenge over a window and compare it with the rounds that were stored.

    The replay starts from the stored progress and the rounds dated before ``first_day``.  Calls
    apply in order of time: the first to open a group's day makes its round, and completions move
    the group's streak and review cycle on, which decides between words and reviews on later days.
    Returns one row per group and day with a replayed or stored round.  Writes the replayed rounds,
    the progress of every group after ``last_day``, and the completion calls refused with a reason.
    """
    shared_dir(spark)
    out = output_dir(spark, "daily_challenge_replay", out_dir)
    t = Tables(spark, data_dir)
    rounds = R.backfill_round_date(t.rounds).drop("backfilled")
    start = F.lit(first_day).cast("date")
    history = rounds.filter(F.col("round_date") < start)
    calls = write(C.distinct_calls(t.api_calls, [ENSURE, COMPLETE],
                                   ("call_id", "fn", "actor_id", "group_id", "round_id", "ts", "received_at"))
                  .filter(on_days("ts", str(first_day), str(last_day))), out, "calls", partition_by=["fn"])

    openings = write(RP.opening_calls(calls.filter(F.col("fn") == ENSURE), t.group_members), out, "openings")
    counted, refused = RP.counted_completions(calls.filter(F.col("fn") == COMPLETE), t.group_members, rounds, openings,
                                              first_day)
    write(refused, out, "refused_completions")
    folded = write(RP.replay_progress(openings, counted, t.group_progress), out, "replayed_groups")
    write(folded.select(*P.PROGRESS_COLUMNS), out, "group_progress")

    made = folded.select("group_id", F.explode("opened").alias("o")).select("group_id", "o.*")
    drawn = RP.draw_words(made.filter("round_type = 'word'"), t.group_members, t.words, history, seed)
    made = write(made.join(drawn.select("call_id", "word_id"), "call_id", "left"), out, "made")
    _, new_rounds = T.append_with_defaults(t.rounds, made.select(
        "group_id", "word_id", F.when(F.col("round_type") == "word", "submitting").otherwise("results").alias("phase"),
        "round_type", F.col("day").alias("round_date"), F.col("ts").alias("created_at")), "rounds")
    write(RP.with_review_lists(new_rounds, history), out, "replayed_rounds", partition_by=["round_date"])

    stored = (R.latest_round_per_day(rounds.filter(F.col("round_date").between(start, F.lit(last_day).cast("date"))))
              .select("group_id", "round_date", F.col("round_type").alias("table_type")))
    replayed = made.select("group_id", F.col("day").alias("round_date"), F.col("round_type").alias("replay_type"),
                           F.col("actor_id").alias("caller_id"), F.col("ts").alias("created_at"), "word_id")
    compared = replayed.join(stored, ["group_id", "round_date"], "full")
    return write(compared.select("group_id", "round_date", "replay_type", "caller_id", "created_at", "word_id",
                                 "table_type"), out, "comparison")
