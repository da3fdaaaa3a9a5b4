"""Call-log operators: retries, membership and ownership checks, round resolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_day

CALL_COLUMNS = ("fn", "actor_id", "group_id", "round_id", "target_user_id", "invite_code", "ts", "received_at")


def distinct_calls(api_calls: DataFrame, fns: Iterable[str] | None = None,
                   columns: Iterable[str] = CALL_COLUMNS) -> DataFrame:
    """One row per ``call_id``: the copy that arrived first (earliest ``received_at``).

    Retries log a call again under the same id.  Taking the minimum of a struct that
    starts with ``received_at`` keeps a whole copy, breaks ties on the remaining fields so
    the choice never depends on row order, and aggregates partially before the shuffle.
    """
    df = api_calls
    if fns is not None:
        df = df.filter(F.col("fn").isin(list(fns)))
    rest = [c for c in columns if c not in ("call_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    return (df.groupBy("call_id").agg(first)
            .select("call_id", *[F.col(f"_first.{c}").alias(c) for c in columns if c != "call_id"]))


def member_pairs(group_members: DataFrame) -> DataFrame:
    """Distinct (group_id, user_id) memberships; rows with a NULL in either make nobody a member."""
    return (group_members.filter(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
            .select("group_id", "user_id").distinct())


def flag_members(df: DataFrame, group_members: DataFrame, group_col: str = "group_id",
                 user_col: str = "actor_id", flag: str = "is_member") -> DataFrame:
    """Add a boolean ``flag``: is ``user_col`` a member of ``group_col``?  NULLs are never members.

    The join key is the (group, user) pair, so a very large group spreads over many
    partitions instead of landing in one.
    """
    pairs = member_pairs(group_members).select(
        F.col("group_id").alias("_mg"), F.col("user_id").alias("_mu"), F.lit(True).alias("_m"))
    joined = df.join(pairs, (F.col(group_col) == F.col("_mg")) & (F.col(user_col) == F.col("_mu")), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_m"), F.lit(False))).drop("_mg", "_mu", "_m")


def check_membership(calls: DataFrame, group_members: DataFrame) -> DataFrame:
    """Mark each call ``accepted`` when its actor is a member of its target group."""
    return flag_members(calls, group_members, "group_id", "actor_id", "accepted")


def check_ownership(calls: DataFrame, actor_col: str = "actor_id", owner_col: str = "target_user_id") -> DataFrame:
    """Mark each write ``accepted`` only when the actor acts on their own account; NULL rejects."""
    return calls.withColumn("accepted", F.coalesce(F.col(actor_col) == F.col(owner_col), F.lit(False)))


def resolve_rounds(calls: DataFrame, group_members: DataFrame, rounds: DataFrame) -> DataFrame:
    """Attach the named round to completion calls and give each call a status.

    ``not_member`` is decided first; a member's call is ``round_not_found`` unless a round
    with that id belongs to the call's group, else ``ok``.  ``round_type`` is kept only for
    ``ok`` calls.  Round ids are unique, so the left join never multiplies calls.
    """
    flagged = flag_members(calls, group_members, "group_id", "actor_id", "_member")
    found = rounds.select(F.col("id").alias("_rid"), F.col("group_id").alias("_rgroup"),
                          F.col("round_type").alias("_rtype"), F.lit(True).alias("_found"))
    joined = flagged.join(found, (F.col("round_id") == F.col("_rid")) & (F.col("group_id") == F.col("_rgroup")),
                          "left")
    status = (F.when(~F.col("_member"), F.lit("not_member"))
              .when(F.col("_found").isNull(), F.lit("round_not_found"))
              .otherwise(F.lit("ok")))
    return (joined.withColumn("status", status)
            .withColumn("round_type", F.when(F.col("status") == "ok", F.col("_rtype")))
            .drop("_member", "_rid", "_rgroup", "_rtype", "_found"))


def with_call_day(calls: DataFrame, ts_col: str = "ts", day_col: str = "day") -> DataFrame:
    return calls.withColumn(day_col, utc_day(ts_col))


def classify_calls(calls: DataFrame, known_fns: Iterable[str]) -> DataFrame:
    """Add ``reason``: NULL for a valid call, ``unknown_fn`` for a call type outside
    ``known_fns`` (exact text), ``anonymous`` for a known call without an actor."""
    return calls.withColumn(
        "reason",
        F.when(~F.coalesce(F.col("fn").isin(list(known_fns)), F.lit(False)), F.lit("unknown_fn"))
        .when(F.col("actor_id").isNull(), F.lit("anonymous")))
