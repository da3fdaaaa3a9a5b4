"""The daily challenge: return each requesting group's round for a day, or create it.

For one game day, every group whose member opens the game gets exactly one round:

1. ``existing`` -- the newest round already stored for the group and day;
2. ``review``   -- when the group's progress has a review due, a review round covering
   its seven most recently created word rounds;
3. ``new_word`` -- otherwise a word round whose word is drawn from the first non-empty
   tier: unseen by the caller in any of their groups, unused in this group, any word.

The first accepted request of a group decides, so its caller's history is the one used.
Tier 1 makes requests of one day depend on each other: a new word picked for group A
becomes part of the history of every later caller who also belongs to A.  Requests are
therefore resolved in waves: a wave takes every pending request none of whose
predecessors (earlier requests of groups its caller belongs to) is still pending, and
each request sees only picks and stored rounds that precede it.  The number of waves is
the longest such chain of the day; each wave is one distributed pass, and its picks are
checkpointed so the plan stays short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_day
from . import progress as P
from . import rounds as R
from . import words as W
from .calls import check_membership, member_pairs

def day_requests(calls: DataFrame, group_members: DataFrame, as_of: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Split the day's daily-challenge calls into the request that decides per group and
    the calls refused for coming from non-members.

    ``calls`` holds one row per call id (``distinct_calls``).  Returns ``(requests,
    rejected)``; ``requests`` has ``group_id, actor_id, call_id, ts, calls`` where
    ``calls`` counts the group's accepted calls of the day.
    """
    day = F.lit(as_of).cast("date")
    todays = calls.filter(utc_day("ts") == day)
    decided = check_membership(todays, group_members)
    rejected = decided.filter(~F.col("accepted")).select("call_id", "group_id", "actor_id", "ts",
                                                         F.lit("not_member").alias("reason"))
    first = F.min(F.struct("ts", "call_id", "actor_id")).alias("_f")
    requests = (decided.filter(F.col("accepted")).groupBy("group_id")
                .agg(first, F.count(F.lit(1)).alias("calls"))
                .select("group_id", "_f.actor_id", "_f.call_id", "_f.ts", "calls"))
    return requests, rejected


def progress_as_of(stored: DataFrame, counted_days: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The stored progress continued with every counted completion day before ``as_of``."""
    before = counted_days.filter(F.col("day") < F.lit(as_of).cast("date"))
    return P.fold_progress(before, stored.select(*P.PROGRESS_COLUMNS))


def open_progress(progress: DataFrame, requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Progress of the requesting groups as the day's first request leaves it.

    A group without a row gets a zeroed one; a positive streak whose last active day is
    before yesterday is zeroed.  ``updated_at`` is the request time for rows this step
    creates or changes, else NULL (the row is untouched).
    """
    day = F.lit(as_of).cast("date")
    zero = F.lit(0).cast("int")
    rows = (requests.select("group_id", "ts")
            .join(progress.withColumn("_stored", F.lit(True)), "group_id", "left"))
    lapsed = (F.col("last_active_date").isNotNull() & (F.col("last_active_date") < F.date_sub(day, 1))
              & (F.coalesce(F.col("current_streak"), zero) > 0))
    created = F.col("_stored").isNull()
    return rows.select(
        "group_id",
        F.coalesce("words_completed", zero).alias("words_completed"),
        F.coalesce("cycle_count", zero).alias("cycle_count"),
        F.coalesce("review_due", F.lit(False)).alias("review_due"),
        F.when(lapsed, zero).otherwise(F.coalesce("current_streak", zero)).alias("current_streak"),
        F.coalesce("longest_streak", zero).alias("longest_streak"),
        "last_active_date",
        F.when(created | lapsed, F.col("ts")).alias("updated_at"),
        F.when(created, F.lit("created")).when(lapsed, F.lit("streak_expired")).alias("change"))


def _events(rounds: DataFrame, pos: DataFrame) -> DataFrame:
    """Word rounds as (group_id, position, ts) events for the same-day history."""
    return (rounds.filter((F.col("round_type") == "word") & F.col("group_id").isNotNull())
            .join(pos, "word_id").select("group_id", "position", F.col("created_at").alias("ts")))


def _visible_positions(ready: DataFrame, pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Per ready request, bank positions of events in its caller's groups that precede it."""
    via = (ready.select(F.col("group_id").alias("_rg"), F.col("actor_id").alias("user_id"), F.col("ts").alias("_rt"))
           .join(pairs, "user_id"))
    seen = (via.join(events.withColumnRenamed("ts", "_et"), "group_id")
            .filter((F.col("_et") < F.col("_rt")) | ((F.col("_et") == F.col("_rt")) & (F.col("group_id") < F.col("_rg")))))
    return seen.groupBy(F.col("_rg").alias("group_id")).agg(F.collect_set("position").alias("_extra"))


def _dependencies(pending: DataFrame, pairs: DataFrame) -> DataFrame:
    """Edges (group_id, dep_group): the request of ``dep_group`` precedes the request of
    ``group_id`` and belongs to a group of its caller.  One edge per caller group, never
    a pairing of all requests."""
    mine = pending.select("group_id", F.col("actor_id").alias("user_id"), "ts").join(
        pairs.withColumnRenamed("group_id", "dep_group"), "user_id")
    theirs = pending.select(F.col("group_id").alias("dep_group"), F.col("ts").alias("_dt"))
    return (mine.join(theirs, "dep_group")
            .filter((F.col("dep_group") != F.col("group_id"))
                    & ((F.col("_dt") < F.col("ts")) | ((F.col("_dt") == F.col("ts"))
                                                        & (F.col("dep_group") < F.col("group_id")))))
            .select("group_id", "dep_group"))


def pick_new_words(requests: DataFrame, group_members: DataFrame, words: DataFrame, history: DataFrame,
                   today_rounds: DataFrame, as_of: dt.date | str, seed: int, caller_history: bool = True) -> DataFrame:
    """Draw a word for every new-word request of the day.

    ``history`` is the rounds of earlier days; ``today_rounds`` the rounds already stored
    for the day, visible to a request when created before it.  Output: ``group_id,
    actor_id, call_id, ts, tier, word_id``.
    """
    base, pos = W.history_exclusions(requests.select("group_id", "actor_id", "call_id", "ts"),
                                     group_members, words, history, caller_history)
    n = W.bank_size(words)
    draw_key = ["group_id", "actor_id", F.lit(str(as_of))]
    cols = ["group_id", "actor_id", "call_id", "ts"]
    if not caller_history:
        return W.draw_from_tiers(base, pos, n, seed, draw_key, caller_history=False, keep=cols)

    pairs = member_pairs(group_members)
    stored_events = _events(today_rounds, pos)
    pending = base.checkpoint()
    edges = _dependencies(pending, pairs).checkpoint()
    picked = None
    while not pending.isEmpty():
        blocked = edges.join(pending.select(F.col("group_id").alias("dep_group")), "dep_group", "left_semi")
        ready = pending.join(blocked.select("group_id").distinct(), "group_id", "left_anti")
        events = stored_events
        if picked is not None:
            events = events.unionByName(picked.join(pos, "word_id").select("group_id", "position", "ts"))
        extra = _visible_positions(ready, pairs, events)
        with_extra = (ready.join(extra, "group_id", "left")
                      .withColumn("_e1", F.concat("_e1", F.coalesce("_extra", F.array().cast("array<bigint>"))))
                      .drop("_extra"))
        drawn = W.draw_from_tiers(with_extra, pos, n, seed, draw_key, keep=cols).checkpoint()
        picked = drawn if picked is None else picked.unionByName(drawn).checkpoint()
        pending = pending.join(drawn.select("group_id"), "group_id", "left_anti").checkpoint()
    if picked is None:
        return requests.sparkSession.createDataFrame(
            [], "group_id bigint, actor_id bigint, call_id bigint, ts timestamp, tier int, word_id bigint")
    return picked


def past_rounds(rounds: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rounds of days before ``as_of`` (by game day, else by creation day)."""
    day = F.coalesce(F.col("round_date"), utc_day("created_at"))
    return rounds.filter(day < F.lit(as_of).cast("date"))


def daily_challenges(requests: DataFrame, rounds: DataFrame, group_members: DataFrame, words: DataFrame,
                     progress: DataFrame, as_of: dt.date | str, seed: int = 42,
                     caller_history: bool = True) -> tuple[DataFrame, DataFrame]:
    """Route every request of the day and build the rounds it creates.

    ``requests`` comes from ``day_requests``; ``progress`` is the progress as of the
    start of the day (``progress_as_of``).  Returns ``(answers, new_rounds)``:
    ``answers`` has one row per group with ``route`` and the round it gets (``round_id``
    NULL for created rounds, which ``new_rounds`` carries without ids), and
    ``new_rounds`` the rows to insert into rounds.
    """
    day = F.lit(as_of).cast("date")
    opened = open_progress(progress, requests, as_of)
    routed = R.route_challenges(requests, rounds, opened, as_of)
    existing = (routed.filter(F.col("route") == "existing")
                .join(rounds.select(F.col("id").alias("round_id"), "round_type", "word_id"), "round_id", "left")
                .select("group_id", "actor_id", "call_id", "ts", "calls", "route", "round_id", "round_type",
                        "word_id", F.lit(None).cast("int").alias("tier")))

    history = past_rounds(rounds, as_of)
    due = routed.filter(F.col("route") == "review")
    reviews = due.join(R.review_sets(due.select(F.col("group_id").alias("id")), history), "group_id", "left")
    review_rows = reviews.select("group_id", F.lit(None).cast("long").alias("word_id"),
                                 F.lit("results").alias("phase"), F.lit("review").alias("round_type"),
                                 day.alias("round_date"), "review_round_ids", F.col("ts").alias("created_at"))

    new_word = routed.filter(F.col("route") == "new_word")
    today_rounds = rounds.filter(F.col("round_date") == day)
    picks = pick_new_words(new_word, group_members, words, history, today_rounds, as_of, seed, caller_history)
    word_rows = picks.select("group_id", "word_id", F.lit("submitting").alias("phase"),
                             F.lit("word").alias("round_type"), day.alias("round_date"),
                             F.lit(None).cast("array<bigint>").alias("review_round_ids"),
                             F.col("ts").alias("created_at"))
    created = (reviews.select("group_id", "actor_id", "call_id", "ts", "calls", "route",
                              F.lit(None).cast("long").alias("round_id"), F.lit("review").alias("round_type"),
                              F.lit(None).cast("long").alias("word_id"), F.lit(None).cast("int").alias("tier"))
               .unionByName(new_word.join(picks.select("group_id", "tier", "word_id"), "group_id")
                            .select("group_id", "actor_id", "call_id", "ts", "calls", "route",
                                    F.lit(None).cast("long").alias("round_id"), F.lit("word").alias("round_type"),
                                    "word_id", "tier")))
    answers = existing.unionByName(created).withColumn("round_date", day)
    return answers, review_rows.unionByName(word_rows)
