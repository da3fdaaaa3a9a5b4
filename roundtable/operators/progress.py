"""Daily streaks and the seven-word review cycle, computed for all groups at once.

A group's progress is a fold over its counted days: the first accepted completion call of
each group and UTC day.  The fold is expressed with running window aggregates over
``partitionBy('group_id').orderBy('day')``.  A group contributes at most one row per
calendar day, so a window partition is bounded by the length of the history, not by
how many calls a large group makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_day

PROGRESS_COLUMNS = ("group_id", "words_completed", "cycle_count", "review_due", "current_streak",
                    "longest_streak", "last_active_date")
REVIEW_EVERY = 7


def first_completion_per_day(resolved: DataFrame) -> DataFrame:
    """Per group and UTC day, the accepted call with the smallest (ts, call_id).

    ``resolved`` is the output of ``resolve_rounds``.  The choice is a grouped minimum of
    a struct, which Spark pre-aggregates on the map side, so a group that sends
    thousands of calls a day shuffles one row per day and partition.
    """
    ok = resolved.filter(F.col("status") == "ok").withColumn("day", utc_day("ts"))
    first = F.min(F.struct("ts", "call_id", "round_id", "round_type")).alias("_c")
    return (ok.groupBy("group_id", "day").agg(first)
            .select("group_id", "day", "_c.call_id", "_c.round_id", "_c.round_type"))


def _with_base(days: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Attach each group's stored starting point; drop days already covered by it."""
    zero = F.lit(0)
    if prior is None:
        return days.select("group_id", "day", "round_type",
                           zero.alias("_words0"), zero.alias("_cycles0"), F.lit(False).alias("_due0"),
                           zero.alias("_streak0"), zero.alias("_longest0"),
                           F.lit(None).cast("date").alias("_last0"))
    base = prior.select(
        "group_id",
        F.coalesce("words_completed", zero).alias("_words0"),
        F.coalesce("cycle_count", zero).alias("_cycles0"),
        F.coalesce("review_due", F.lit(False)).alias("_due0"),
        F.coalesce("current_streak", zero).alias("_streak0"),
        F.coalesce("longest_streak", zero).alias("_longest0"),
        F.col("last_active_date").alias("_last0"),
    )
    joined = days.join(base, "group_id", "left").select(
        "group_id", "day", "round_type",
        F.coalesce("_words0", zero).alias("_words0"),
        F.coalesce("_cycles0", zero).alias("_cycles0"),
        F.coalesce("_due0", F.lit(False)).alias("_due0"),
        F.coalesce("_streak0", zero).alias("_streak0"),
        F.coalesce("_longest0", zero).alias("_longest0"),
        "_last0",
    )
    return joined.filter(F.col("_last0").isNull() | (F.col("day") > F.col("_last0")))


def progress_history(days: DataFrame, prior: DataFrame | None = None, every: int = REVIEW_EVERY) -> DataFrame:
    """The state of each group after each counted day.

    ``days`` has ``group_id, day, round_type`` with one row per group and day.  Without
    ``prior`` every group starts from zeros; with it, counting continues from the stored
    row and days on or before its ``last_active_date`` are skipped.
    Output: ``group_id, day, round_type, streak, words_completed, cycle_count, review_due``
    plus the starting values (``_longest0`` etc.) used by ``progress_state``.
    """
    by_day = Window.partitionBy("group_id").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_word = F.coalesce(F.col("round_type") == "word", F.lit(False))
    is_review = F.coalesce(F.col("round_type") == "review", F.lit(False))

    df = _with_base(days, prior)
    df = df.withColumn("_prev", F.coalesce(F.lag("day").over(by_day), F.col("_last0")))
    df = df.withColumn("_start", F.when(F.col("_prev").isNull() | (F.datediff("day", "_prev") != 1), F.col("day")))
    df = (df.withColumn("_island", F.max("_start").over(running))
          .withColumn("words_completed", F.col("_words0") + F.sum(is_word.cast("int")).over(running))
          .withColumn("cycle_count", F.col("_cycles0") + F.sum(is_review.cast("int")).over(running)))
    streak = F.when(F.col("_island").isNull(), F.col("_streak0") + F.datediff("day", "_last0")) \
        .otherwise(F.datediff("day", "_island") + 1)
    mark = F.when(is_word & (F.col("words_completed") % every == 0), F.lit(True)).when(is_review, F.lit(False))
    df = (df.withColumn("streak", streak.cast("int"))
          .withColumn("_mark", mark)
          .withColumn("review_due", F.coalesce(F.last("_mark", ignorenulls=True).over(running), F.col("_due0"))))
    return df.select("group_id", "day", "round_type", "streak",
                     F.col("words_completed").cast("int").alias("words_completed"),
                     F.col("cycle_count").cast("int").alias("cycle_count"),
                     "review_due", "_longest0")


def progress_state(history: DataFrame) -> DataFrame:
    """Each group's progress after its last counted day (the seven progress columns)."""
    per_group = Window.partitionBy("group_id")
    return (history
            .withColumn("_last_day", F.max("day").over(per_group))
            .withColumn("_top", F.max("streak").over(per_group))
            .filter(F.col("day") == F.col("_last_day"))
            .select("group_id", "words_completed", "cycle_count", "review_due",
                    F.col("streak").alias("current_streak"),
                    F.greatest("_top", "_longest0").cast("int").alias("longest_streak"),
                    F.col("day").alias("last_active_date")))


def fold_progress(days: DataFrame, prior: DataFrame | None = None, every: int = REVIEW_EVERY) -> DataFrame:
    """Progress per group after folding ``days`` into ``prior`` (or into empty progress).

    Groups of ``prior`` without new days keep their stored values.
    """
    state = progress_state(progress_history(days, prior, every))
    if prior is None:
        return state
    # The days are folded once: a group's new row, laid beside its stored one, hides it.
    rows = (state.withColumn("_new", F.lit(True))
            .unionByName(prior.select(*PROGRESS_COLUMNS, F.lit(False).alias("_new"))))
    changed = F.max("_new").over(Window.partitionBy("group_id"))
    return (rows.withColumn("_changed", changed)
            .filter(F.col("_new") | ~F.col("_changed") | F.col("group_id").isNull()).select(*PROGRESS_COLUMNS))


def streak_history(days: DataFrame) -> DataFrame:
    """The running streak on every counted day: ``group_id, day, streak``."""
    return progress_history(days).select("group_id", "day", "streak")


def review_due_history(days: DataFrame, every: int = REVIEW_EVERY) -> DataFrame:
    """Word count, review count and the due flag after every counted day."""
    return progress_history(days, every=every).select("group_id", "day", "words_completed", "cycle_count",
                                                      "review_due")


def cycle_counters(days: DataFrame) -> DataFrame:
    """Per group, counted word days and counted review days."""
    return days.groupBy("group_id").agg(
        F.count_if(F.col("round_type") == "word").cast("int").alias("words_completed"),
        F.count_if(F.col("round_type") == "review").cast("int").alias("cycle_count"))


def streak_summary(history: DataFrame) -> DataFrame:
    """Current streak (on the last counted day), longest streak and last active day per group."""
    last = F.max_by("streak", "day")
    return history.groupBy("group_id").agg(
        last.cast("int").alias("current_streak"),
        F.max("streak").cast("int").alias("longest_streak"),
        F.max("day").alias("last_active_date"))


def expire_streaks(progress: DataFrame, as_of: dt.date | str, now: dt.datetime | str | None = None,
                   keep_all: bool = False) -> DataFrame:
    """Zero positive streaks whose last active day is before the day before ``as_of``.

    Returns the changed rows only (``group_id, current_streak, longest_streak,
    last_active_date, updated_at``) unless ``keep_all``, in which case every row is kept
    with the expiry applied and a ``streak_lapsed`` flag.
    """
    as_of_col = F.lit(as_of).cast("date")
    lapsed = (F.col("last_active_date").isNotNull()
              & (F.col("last_active_date") < F.date_sub(as_of_col, 1))
              & (F.col("current_streak") > 0))
    if keep_all:
        return (progress.withColumn("streak_lapsed", F.coalesce(lapsed, F.lit(False)))
                .withColumn("current_streak",
                            F.when(F.col("streak_lapsed"), F.lit(0)).otherwise(F.col("current_streak"))
                            .cast("int")))
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return progress.filter(lapsed).select(
        "group_id", F.lit(0).cast("int").alias("current_streak"), "longest_streak", "last_active_date",
        now_col.alias("updated_at"))


def upsert_by_key(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``changes`` into ``stored``: matching rows take every column ``changes`` carries
    (NULLs included), other columns stay; unmatched changes are inserted with NULLs elsewhere.

    ``changes`` must hold at most one row per key.
    """
    changed_cols = [c for c in changes.columns if c not in keys]
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in changed_cols],
                             F.lit(True).alias("_hit"))
    merged = stored.withColumn("_old", F.lit(True)).join(renamed, keys, "full")
    out = []
    for c in stored.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in changed_cols:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def ensure_progress_rows(groups: DataFrame, progress: DataFrame) -> DataFrame:
    """Add a zeroed progress row for every group without one; existing rows stay as they are."""
    existing = progress.select(*PROGRESS_COLUMNS, F.lit(False).alias("inserted"))
    missing = (groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
               .join(progress.select("group_id"), "group_id", "left_anti"))
    zero = F.lit(0).cast("int")
    new_rows = missing.select("group_id", zero.alias("words_completed"), zero.alias("cycle_count"),
                              F.lit(False).alias("review_due"), zero.alias("current_streak"),
                              zero.alias("longest_streak"), F.lit(None).cast("date").alias("last_active_date"),
                              F.lit(True).alias("inserted"))
    return existing.unionByName(new_rows)
