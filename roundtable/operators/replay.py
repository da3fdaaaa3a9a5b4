"""The daily challenge replayed over many days, each building on the ones before.

Two kinds of memory tie the days together, and they are replayed apart:

- Whether a group gets a word or a review on a day follows from its own progress alone.  So each
  group's calls are folded in order, one row per group; only the first call that opens a day and
  the first completion that counts on it matter, so a row holds at most two events per day.
- Which word a round gets depends on earlier rounds of every group its caller belongs to, which
  links most groups.  All words are drawn at once from what is known of earlier rounds, and drawn
  again until none changes.  Each request ranks the bank in a random order of its own and takes the
  best word still open to it, so an earlier pick changes a later one only if it takes that very
  word.  A pick whose predecessors are final is final, so the result is that of drawing one request
  after the other; few rounds are needed because few picks collide.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions import utc_day
from ..session import new_output_dir
from .calls import check_membership, member_pairs, resolve_rounds
from .components import written
from .progress import PROGRESS_COLUMNS, REVIEW_EVERY
from .rounds import REVIEW_SIZE, recent_word_rounds
from .words import bank_positions, used_bank_words

OPENED = "struct<day:date,round_type:string,ts:timestamp,call_id:bigint,actor_id:bigint>"
LONG_AGO = -1  # the turn of all earlier rounds
NEVER = np.iinfo(np.int64).max  # the turn of no round
TIES = 20  # bits that order the requests of one microsecond


def opening_calls(calls: DataFrame, group_members: DataFrame) -> DataFrame:
    """The first accepted call of each group and day that asks for the daily challenge."""
    accepted = check_membership(calls, group_members).filter("accepted")
    first = F.min(F.struct("ts", "call_id", "actor_id")).alias("_f")
    return accepted.groupBy("group_id", utc_day("ts").alias("day")).agg(first).select("group_id", "day", "_f.*")


def counted_completions(calls: DataFrame, group_members: DataFrame, rounds: DataFrame, openings: DataFrame,
                        first_day: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Per group and day, the first completion call whose round exists when it is made.

    A call names a round of the table.  One dated before ``first_day`` is there from the start; a
    later one stands for the round that the replay makes for its group and date.  Returns the
    counted calls ``(group_id, day, ts, call_id, round_day, stored_type)`` and the refused ones.
    """
    dated = rounds.select(F.col("id").alias("_named"), F.col("round_date").alias("round_day"))
    named = (resolve_rounds(calls, group_members, rounds)
             .join(dated, (F.col("status") == "ok") & (F.col("round_id") == F.col("_named")), "left"))
    opened = openings.select("group_id", F.col("day").alias("round_day"), F.struct("ts", "call_id").alias("_opened"))
    stored = F.col("round_day") < F.lit(first_day).cast("date")
    there = stored | (F.col("_opened") < F.struct("ts", "call_id"))
    judged = named.join(opened, ["group_id", "round_day"], "left").withColumn(
        "reason", F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.coalesce(there, F.lit(False)), F.lit("round_not_made_yet")))
    first = F.min(F.struct("ts", "call_id", "round_day", F.when(stored, F.col("round_type")).alias("stored_type")))
    counted = (judged.filter(F.col("reason").isNull()).groupBy("group_id", utc_day("ts").alias("day"))
               .agg(first.alias("_f")).select("group_id", "day", "_f.*"))
    return counted, judged.filter(F.col("reason").isNotNull()).select("call_id", "group_id", "round_id", "ts", "reason")


def _state(words: Column, cycles: Column, due: Column, streak: Column, longest: Column, last: Column,
           opened: Column) -> Column:
    return F.struct(words.cast("int").alias("words_completed"), cycles.cast("int").alias("cycle_count"),
                    due.alias("review_due"), streak.cast("int").alias("current_streak"),
                    longest.cast("int").alias("longest_streak"), last.alias("last_active_date"),
                    opened.cast(f"array<{OPENED}>").alias("opened"))


def _apply(state: Column, event: Column) -> Column:
    """A group's progress and opened rounds after one more event."""
    words, cycles, due, streak, longest, last, opened = (
        state[c] for c in (*PROGRESS_COLUMNS[1:], "opened"))
    day = event["day"]
    lapsed = F.coalesce(last < F.date_sub(day, 1), F.lit(False))
    kind = F.when(due, F.lit("review")).otherwise(F.lit("word"))
    made = F.struct(day.alias("day"), kind.alias("round_type"), event["ts"].alias("ts"),
                    event["call_id"].alias("call_id"), event["actor_id"].alias("actor_id"))
    open_day = _state(words, cycles, due, F.when(lapsed, 0).otherwise(streak), longest, last,
                      F.concat(opened, F.array(made)))

    replayed = F.filter(opened, lambda o: o["day"] == event["round_day"])
    done = F.coalesce(event["stored_type"], F.get(replayed, F.lit(0))["round_type"], F.lit(""))
    now = F.when(F.coalesce(last == F.date_sub(day, 1), F.lit(False)), streak + 1).otherwise(1)
    total = words + (done == "word").cast("int")
    complete = _state(total, cycles + (done == "review").cast("int"),
                      F.when(done == "review", False).when((done == "word") & (total % REVIEW_EVERY == 0), True)
                      .otherwise(due), now, F.greatest(longest, now), day, opened)
    already = F.coalesce(last >= day, F.lit(False))
    return F.when(event["opens"], open_day).when(already, state).otherwise(complete)


def replay_progress(openings: DataFrame, completions: DataFrame, stored: DataFrame) -> DataFrame:
    """Fold every group's events, in order of call time, into its stored progress.

    Returns the progress columns of every group with a stored row or an event, and ``opened``, the
    rounds made: day, type and the call that made them.
    """
    none = F.lit(None)
    event = F.struct("ts", "call_id", "day", "opens", "actor_id", "round_day", "stored_type")
    events = (openings.withColumns({"opens": F.lit(True), "round_day": none.cast("date"), "stored_type": none.cast("string")})
              .unionByName(completions.withColumns({"opens": F.lit(False), "actor_id": none.cast("long")}))
              .groupBy("group_id").agg(F.array_sort(F.collect_list(event)).alias("events")))
    zero = F.lit(0)
    start = _state(*[F.coalesce(c, zero) for c in ("words_completed", "cycle_count")],
                   F.coalesce("review_due", F.lit(False)), *[F.coalesce(c, zero) for c in ("current_streak", "longest_streak")],
                   F.col("last_active_date"), F.array())
    known = stored.select(*PROGRESS_COLUMNS).join(events, "group_id", "full")
    return known.select("group_id", F.aggregate(F.coalesce("events", F.array()), start, _apply).alias("_s")).select("group_id", "_s.*")


def _first_uses(uses: DataFrame) -> DataFrame:
    """Per group, the words met there and the turn of their first use; the bank bounds the lists."""
    return (uses.groupBy("group_id", "position").agg(F.min("used").alias("used"))
            .groupBy("group_id").agg(F.collect_list(F.struct("position", "used")).alias("_uses"))
            .select("group_id", F.col("_uses.position").cast("array<int>").alias("positions"),
                    F.col("_uses.used").alias("turns")))


def _choose(bank: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Position and tier of the best word that each request may take, in the request's own order of the bank."""
    def spread(x: np.ndarray) -> np.ndarray:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))

    def bounds(lists: pa.ListArray) -> np.ndarray:
        return np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]

    words = spread(np.arange(1, bank + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, known = bounds(batch.column("asks")), bounds(batch.column("met"))
            asks, met = batch.column("asks").flatten(), batch.column("met").flatten()
            turns, groups = asks.field("used").to_numpy(), asks.field("group_id").to_pylist()
            own = spread(asks.field("call_id").to_numpy().view(np.uint64))
            ends, names, member = bounds(met.field("positions")), met.field("group_id").to_pylist(), met.field("member").to_pylist()
            position, used = met.field("positions").flatten().to_numpy(), met.field("turns").flatten().to_numpy()
            picks, tiers = [], []
            for caller in range(len(batch)):
                first, there = np.full(bank, NEVER), {}
                for g in range(known[caller], known[caller + 1]):
                    uses = there[names[g]] = slice(ends[g], ends[g + 1])
                    if member[g]:
                        first[position[uses]] = np.minimum(first[position[uses]], used[uses])
                for i in range(asked[caller], asked[caller + 1]):
                    tier, free = 1, first >= turns[i]
                    if not free.any():
                        uses = there.get(groups[i], slice(0))
                        tier, free = 2, np.ones(bank, bool)
                        free[position[uses][used[uses] < turns[i]]] = False
                    if not free.any():
                        tier, free = 3, np.ones(bank, bool)
                    open_words = np.flatnonzero(free)
                    picks.append(int(open_words[np.argmin(spread(words[open_words] ^ own[i]))]) if bank else None)
                    tiers.append(tier)
            callers = batch.column("actor_id").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(asked))))
            columns = {"group_id": asks.field("group_id"), "actor_id": callers, "ts": asks.field("ts"),
                       "call_id": asks.field("call_id"), "used": asks.field("used"), "position": pa.array(picks, pa.int64()),
                       "tier": pa.array(tiers, pa.int32()), "_before": asks.field("position")}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def draw_words(requests: DataFrame, group_members: DataFrame, words: DataFrame, history: DataFrame,
               seed: int) -> DataFrame:
    """Draw a word for each request ``(group_id, actor_id, ts, call_id)``, in order of (ts, call_id).

    The word is one that no earlier round used in any group of the caller; failing that, in this
    group; failing that, any.  ``history`` holds the rounds before all requests.  Adds ``word_id``
    (NULL if the bank is empty) and ``tier``, 1 to 3.  Requests need distinct call ids.
    """
    root = new_output_dir(requests.sparkSession, "word-draws")
    bank = bank_positions(words).select("word_id", "position")
    past = written(used_bank_words(history, words).join(bank, "word_id")
            .select("group_id", "position", F.lit(LONG_AGO).cast("long").alias("used")), root)
    micros = F.unix_micros("ts")
    tie = F.row_number().over(Window.partitionBy("ts").orderBy("call_id")) - 1
    turn = F.shiftleft(micros - requests.select(F.min(micros)).scalar(), TIES) + tie
    none = F.lit(None)
    now = written(requests.select("group_id", "actor_id", "ts", "call_id", turn.alias("used"),
                                  none.cast("long").alias("position"), none.cast("int").alias("tier")), root)
    callers = now.select(F.col("actor_id").alias("user_id")).distinct()
    # The group of a request counts by itself, also if its caller is no member.
    pairs = written(member_pairs(group_members).join(callers, "user_id", "left_semi")
                    .select("group_id", F.col("user_id").alias("actor_id"), F.lit(True).alias("member"))
                    .unionByName(now.select("group_id", "actor_id", F.lit(False).alias("member")))
                    .groupBy("group_id", "actor_id").agg(F.max("member").alias("member")), root)

    choose = _choose(bank.count(), seed)
    schema = StructType([*now.schema.fields, StructField("_before", LongType())])
    stale = now
    while True:
        # A caller's requests share one row, so the words met in a group are sent once per caller.
        asks = stale.groupBy("actor_id").agg(
            F.collect_list(F.struct("group_id", "ts", "call_id", "used", "position")).alias("asks"))
        uses = past.unionByName(now.filter(F.col("position").isNotNull()).select("group_id", "position", "used"))
        met = (pairs.join(stale.select("actor_id").distinct(), "actor_id", "left_semi").join(_first_uses(uses), "group_id")
               .groupBy("actor_id").agg(F.collect_list(F.struct("group_id", "member", "positions", "turns")).alias("met")))
        drawn = written(asks.join(met, "actor_id", "left").mapInArrow(choose, schema), root)
        changed = drawn.filter(~F.col("position").eqNullSafe(F.col("_before"))).select("group_id").distinct()
        if changed.isEmpty():
            break
        # Only callers who belong to a group where a word changed can have to choose again.
        again = pairs.join(changed, "group_id", "left_semi").select("actor_id").distinct()
        now = written(now.join(drawn.select("call_id"), "call_id", "left_anti").unionByName(drawn.drop("_before")), root)
        stale = now.join(again, "actor_id", "left_semi")
    return now.join(bank, "position", "left").select("group_id", "actor_id", "ts", "call_id", "tier", "word_id")


def with_review_lists(made: DataFrame, history: DataFrame) -> DataFrame:
    """``made`` rounds with ``review_round_ids`` of each review: its group's latest word rounds, newest first."""
    old = (recent_word_rounds(history).join(history.select(F.col("id").alias("round_id"), "created_at"), "round_id")
           .select("group_id", F.col("round_id").alias("id"), "created_at", F.lit("word").alias("round_type"),
                   (-F.col("recency")).alias("_order"), F.lit(True).alias("_old")))
    lined = old.unionByName(made.select("group_id", "id", "created_at", "round_type", F.lit(0).alias("_order"),
                                        F.lit(False).alias("_old")))
    earlier = (Window.partitionBy("group_id").orderBy(F.col("_old").desc(), "_order", "created_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    words = F.collect_list(F.when(F.col("round_type") == "word", F.col("id"))).over(earlier)
    latest = F.slice(F.reverse(words), 1, REVIEW_SIZE)
    lists = (lined.withColumn("_ids", latest).filter("NOT _old AND round_type = 'review'")
             .select("id", F.when(F.size("_ids") > 0, F.col("_ids")).alias("review_round_ids")))
    return made.drop("review_round_ids").join(lists, "id", "left").select(made.columns)
