"""Accounts and groups: usernames from signups, profile provisioning, invite codes, joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import email_local_part, json_username, positions_within, seeded_hash


def derive_usernames(signups: DataFrame) -> DataFrame:
    """One row per signup id with the username it asks for.

    The metadata's top-level ``username`` wins when present and not JSON null; otherwise
    the email's local part.  Copies of a signup (equal id) count once.
    """
    first = signups.groupBy("id").agg(F.min(F.struct("ts", "email", "raw_user_meta_data")).alias("_s"))
    return first.select("id", F.coalesce(json_username("_s.raw_user_meta_data"),
                                         email_local_part("_s.email")).alias("username"),
                        F.col("_s.ts").alias("ts"))


def decide_signups(asked: DataFrame, profiles: DataFrame, order: list[str]) -> DataFrame:
    """Decide each signup: id_taken, null_username, username_taken or accepted.

    ``asked`` has one row per signup id with ``id, username, ts`` and the ``order``
    columns.  Signups are taken in ``order``; the sequential rule reduces to one decision
    per username: among the eligible signups asking for a name not in ``profiles``, the
    first takes it and later ones are refused.  That is a grouped minimum per username,
    so no signup waits for the ones before it.  Output: ``id, username, created_at, status``.
    """
    taken_ids = profiles.select("id").filter(F.col("id").isNotNull()).distinct().withColumn("_id_taken", F.lit(True))
    taken_names = (profiles.select("username").filter(F.col("username").isNotNull()).distinct()
                   .withColumn("_name_taken", F.lit(True)))
    df = (asked.join(taken_ids, "id", "left").join(taken_names, "username", "left")
          .withColumn("_id_taken", F.coalesce("_id_taken", F.lit(False)))
          .withColumn("_name_taken", F.coalesce("_name_taken", F.lit(False))))
    eligible = df.filter(~F.col("_id_taken") & F.col("username").isNotNull() & ~F.col("_name_taken"))
    winners = (eligible.groupBy("username").agg(F.min(F.struct(*order, "id")).alias("_w"))
               .select(F.col("username").alias("_wname"), F.col("_w.id").alias("_winner")))
    df = df.join(winners, F.col("username") == F.col("_wname"), "left")
    status = (F.when(F.col("_id_taken"), F.lit("id_taken"))
              .when(F.col("username").isNull(), F.lit("null_username"))
              .when(F.col("_name_taken") | (F.col("_winner") != F.col("id")), F.lit("username_taken"))
              .otherwise(F.lit("accepted")))
    return df.select("id", "username", F.col("ts").alias("created_at"), status.alias("status"))


def provision_profiles(signups: DataFrame, profiles: DataFrame) -> DataFrame:
    """One decision per signup id, taking signups in (ts, id) order."""
    return decide_signups(derive_usernames(signups), profiles, ["ts"])


def assign_invite_codes(groups: DataFrame, seed: int = 42, digits: int = 6, draws: int = 4) -> DataFrame:
    """Make invite codes unique: the oldest holder of a valid code keeps it, others get new codes.

    A new code is ``digits`` hex digits from a seeded hash of the group id and a draw number.
    Each draw proposes codes for the groups still waiting, keeps those free of every code
    already held (the smallest id wins a code proposed twice), and checkpoints the result.
    Groups left over after ``draws`` get the codes that are still free, matched by number, so
    the last free code is handed out too; the job fails only if groups outnumber codes.
    Output: ``id, invite_code, changed``.
    """
    base = groups.select("id", "invite_code", "created_at")
    valid = F.coalesce(F.col("invite_code").rlike(rf"\A[0-9a-f]{{{digits}}}\z"), F.lit(False))
    holders = (base.filter(valid).groupBy("invite_code")
               .agg(F.min(F.struct(F.col("created_at").isNull().alias("_n"), "created_at", "id")).alias("_h"))
               .select("invite_code", F.col("_h.id").alias("_keeper")))
    decided = base.join(holders, "invite_code", "left")
    assigned = (decided.filter(F.col("id") == F.col("_keeper"))
                .select("id", "invite_code", F.lit(False).alias("changed")).checkpoint())
    pending = decided.filter(F.col("_keeper").isNull() | (F.col("id") != F.col("_keeper"))).select("id").checkpoint()

    def code(number: Column) -> Column:
        return F.lower(F.lpad(F.hex(number), digits, "0"))

    for draw in range(draws):
        if pending.isEmpty():
            return assigned
        number = F.pmod(seeded_hash(seed, "id", F.lit(draw)), F.lit(16 ** digits))
        proposed = pending.select("id", code(number).alias("invite_code"))
        free = proposed.join(assigned.select("invite_code"), "invite_code", "left_anti")
        winners = free.groupBy("invite_code").agg(F.min("id").alias("id"))
        assigned = assigned.unionByName(winners.select("id", "invite_code", F.lit(True).alias("changed"))).checkpoint()
        pending = pending.join(winners.select("id"), "id", "left_anti").checkpoint()
    if pending.isEmpty():
        return assigned
    free = (groups.sparkSession.range(16 ** digits).select(code(F.col("id")).alias("invite_code"))
            .join(assigned.select("invite_code"), "invite_code", "left_anti"))
    if groups.count() > 16 ** digits:
        raise ValueError(f"there are more groups than codes of {digits} hex digits")
    matched = (positions_within(pending, [], ["id"]).select("id", "position")
               .join(positions_within(free, [], ["invite_code"]).select("invite_code", "position"), "position"))
    return assigned.unionByName(matched.select("id", "invite_code", F.lit(True).alias("changed")))


def redeem_invites(calls: DataFrame, groups: DataFrame, group_members: DataFrame) -> DataFrame:
    """Decide join calls in (ts, call_id) order: not_owner, unknown_code, ambiguous_code,
    already_member or accepted.

    Only the order among accepted calls of the same (group, user) matters: the first one
    joins and later ones find the membership.  That is a grouped minimum per pair.
    Output: ``call_id, group_id, status, user_id, ts``.
    """
    codes = (groups.filter(F.col("invite_code").isNotNull()).groupBy("invite_code")
             .agg(F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_gid")))
    df = calls.join(codes, "invite_code", "left")
    owner = F.coalesce(F.col("actor_id") == F.col("target_user_id"), F.lit(False))
    df = df.withColumn("group_id", F.when(F.col("_holders") == 1, F.col("_gid")))
    df = df.withColumn("_pre", F.when(~owner, F.lit("not_owner"))
                       .when(F.col("_holders").isNull(), F.lit("unknown_code"))
                       .when(F.col("_holders") > 1, F.lit("ambiguous_code")))
    joined_before = (group_members.filter(F.col("group_id").isNotNull() & F.col("user_id").isNotNull()
                                          & F.col("joined_at").isNotNull())
                     .groupBy("group_id", "user_id").agg(F.min("joined_at").alias("_joined")))
    joined_before = joined_before.select(F.col("group_id").alias("_jg"), F.col("user_id").alias("_ju"), "_joined")
    df = (df.join(joined_before, (F.col("group_id") == F.col("_jg")) & (F.col("target_user_id") == F.col("_ju")),
                  "left").drop("_jg", "_ju"))
    member_first = F.coalesce(F.col("_joined") < F.col("ts"), F.lit(False))
    candidates = df.filter(F.col("_pre").isNull() & ~member_first)
    firsts = (candidates.groupBy("group_id", "target_user_id").agg(F.min(F.struct("ts", "call_id")).alias("_f"))
              .select("group_id", "target_user_id", F.col("_f.call_id").alias("_first_call")))
    df = df.join(firsts, ["group_id", "target_user_id"], "left")
    status = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(member_first | (F.col("_first_call") != F.col("call_id")), F.lit("already_member"))
              .otherwise(F.lit("accepted")))
    return df.select("call_id", "group_id", status.alias("status"), F.col("target_user_id").alias("user_id"), "ts")


def invite_funnel(decisions: DataFrame, groups: DataFrame, rounds: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per group: join calls resolved to it, accepted joins, and accepted joiners who went on
    to write a definition in one of its rounds at or after joining.

    ``decisions`` is the output of ``redeem_invites``.  Submissions are first reduced to
    the latest definition time per (group, author), so a busy group meets the joins with
    one row per author, not one per definition.
    """
    ids = groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    per_group = (decisions.filter(F.col("group_id").isNotNull()).groupBy("group_id")
                 .agg(F.count(F.lit(1)).alias("join_calls"), F.count_if(F.col("status") == "accepted")
                      .alias("accepted_joins")))
    joins = (decisions.filter(F.col("status") == "accepted")
             .select("group_id", "user_id", F.col("ts").alias("_joined")))
    latest = (submissions.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .join(rounds.select(F.col("id").alias("round_id"), "group_id"), "round_id")
              .groupBy("group_id", "user_id").agg(F.max("created_at").alias("_last_written")))
    went_on = (joins.join(latest, ["group_id", "user_id"])
               .filter(F.col("_last_written") >= F.col("_joined"))
               .select("group_id", "user_id").distinct()
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("joiners_who_wrote")))
    zero = F.lit(0).cast("long")
    return (ids.join(per_group, "group_id", "left").join(went_on, "group_id", "left")
            .select("group_id", *[F.coalesce(c, zero).alias(c)
                                  for c in ("join_calls", "accepted_joins", "joiners_who_wrote")]))
