"""Jobs over completion calls: membership and round checks, streaks, review cycle, status.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet file per table,
plus an optional ``out_dir`` for the tables it writes.  Jobs that write return the written
result read back, so collecting the result does not recompute the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import progress as P
from ..sources import Tables
from ..sources.schemas import COMPLETE, ENSURE, JOIN, LEAVE
from .common import output_dir, write

STATUS_AS_OF = dt.date(2026, 12, 31)
EXPIRY_AS_OF = dt.date(2026, 10, 1)
EXPIRY_NOW = dt.datetime(2026, 10, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def _completion_calls(t: Tables) -> DataFrame:
    return C.distinct_calls(t.api_calls, [COMPLETE], ("call_id", "fn", "actor_id", "group_id", "round_id", "ts",
                                                      "received_at"))


def resolved_completion_calls(t: Tables) -> DataFrame:
    return C.resolve_rounds(_completion_calls(t), t.group_members, t.rounds)


def check_membership(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept daily-challenge and completion calls only from members of the target group."""
    t = Tables(spark, data_dir)
    calls = C.distinct_calls(t.api_calls, [ENSURE, COMPLETE], ("call_id", "fn", "actor_id", "group_id", "ts",
                                                               "received_at"))
    decided = C.check_membership(calls, t.group_members).select("call_id", "fn", "accepted").persist(
        StorageLevel.MEMORY_AND_DISK)
    out = output_dir(spark, "check_membership", out_dir)
    write(decided.filter(~F.col("accepted")).select("call_id", "fn", F.lit("not_member").alias("reason")),
          out, "rejected_calls")
    result = write(decided, out, "decisions")
    decided.unpersist()
    return result


def check_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept join and leave calls only when the caller acts on their own account."""
    t = Tables(spark, data_dir)
    calls = C.distinct_calls(t.api_calls, [JOIN, LEAVE], ("call_id", "fn", "actor_id", "target_user_id", "ts",
                                                          "received_at"))
    return C.check_ownership(calls).select("call_id", "fn", "accepted")


def resolve_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion calls with the round they name and a status: ok, not_member or round_not_found."""
    calls = resolved_completion_calls(Tables(spark, data_dir))
    return calls.select("call_id", "group_id", "round_id", "status", "round_type")


def first_completion_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one completion call that counts per group and UTC day."""
    return P.first_completion_per_day(resolved_completion_calls(Tables(spark, data_dir)))


def streak_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily streak of every group on each day it completed a challenge."""
    return P.streak_history(P.first_completion_per_day(resolved_completion_calls(Tables(spark, data_dir))))


def review_due_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count, review count and due flag of every group after each counted day."""
    return P.review_due_history(P.first_completion_per_day(resolved_completion_calls(Tables(spark, data_dir))))


def cycle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted word rounds and reviews per group."""
    return P.cycle_counters(P.first_completion_per_day(resolved_completion_calls(Tables(spark, data_dir))))


def streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current streak, longest streak and last active day per group."""
    days = P.first_completion_per_day(resolved_completion_calls(Tables(spark, data_dir)))
    return P.streak_summary(P.streak_history(days))


def _fold_calls(spark: SparkSession, t: Tables, prior: DataFrame | None, out: str) -> DataFrame:
    """Resolve completion calls, fold the counted days into ``prior``, and write the new
    progress snapshot together with every call that did not count and why."""
    resolved = resolved_completion_calls(t).persist(StorageLevel.MEMORY_AND_DISK)
    days = P.first_completion_per_day(resolved)
    write(resolved.filter(F.col("status") != "ok")
          .select("call_id", "group_id", "round_id", "ts", F.col("status").alias("reason")),
          out, "rejected_calls")
    counted = days.select("call_id", F.lit(True).alias("_counted"))
    ignored = (resolved.filter(F.col("status") == "ok").join(counted, "call_id", "left")
               .filter(F.col("_counted").isNull())
               .select("call_id", "group_id", "round_id", "ts", F.lit("not_first_of_day").alias("reason")))
    if prior is not None:
        stale = (days.join(prior.select("group_id", "last_active_date"), "group_id")
                 .filter(F.col("day") <= F.col("last_active_date"))
                 .select("call_id", "group_id", "round_id", F.lit(None).cast("timestamp").alias("ts"),
                         F.lit("before_stored_progress").alias("reason")))
        ignored = ignored.unionByName(stale)
    write(ignored, out, "ignored_calls")
    progress = write(P.fold_progress(days, prior), out, "group_progress")
    resolved.unpersist()
    return progress


def complete_challenges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold every completion call into each group's streak and review cycle, from empty progress."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "complete_challenges", out_dir)
    return _fold_calls(spark, t, None, out)


def resume_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continue the stored progress with the window's completion calls instead of replaying history."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "resume_progress", out_dir)
    return _fold_calls(spark, t, t.group_progress, out)


def group_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 as_of: dt.date = STATUS_AS_OF) -> DataFrame:
    """Each group's progress at the end of the window, lapsed streaks zeroed and flagged."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "group_status", out_dir)
    progress = _fold_calls(spark, t, None, out)
    status = P.expire_streaks(progress, as_of, keep_all=True)
    return write(status.select(*P.PROGRESS_COLUMNS, "streak_lapsed"), out, "group_status")


def expire_streaks(spark: SparkSession, data_dir: str, as_of: dt.date = EXPIRY_AS_OF,
                   now: dt.datetime = EXPIRY_NOW) -> DataFrame:
    """Change rows that zero stale positive streaks of the stored progress."""
    return P.expire_streaks(Tables(spark, data_dir).group_progress, as_of, now)


def upsert_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    as_of: dt.date = EXPIRY_AS_OF, now: dt.datetime = EXPIRY_NOW) -> DataFrame:
    """Merge the expiry changes into the stored progress and write the complete new snapshot."""
    stored = Tables(spark, data_dir).group_progress
    changes = P.expire_streaks(stored, as_of, now)
    merged = P.upsert_by_key(stored, changes, ["group_id"])
    return write(merged, output_dir(spark, "upsert_progress", out_dir), "group_progress")


def ensure_progress_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A zeroed progress row for every group lacking one; stored rows unchanged."""
    t = Tables(spark, data_dir)
    return P.ensure_progress_rows(t.game_groups, t.group_progress)
