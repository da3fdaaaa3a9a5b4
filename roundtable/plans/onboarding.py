"""Account and group jobs: usernames, profile provisioning, invite codes and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import onboarding as O
from ..session import shared_dir
from ..sources import Tables
from ..sources.schemas import JOIN
from .common import output_dir, write

SEED = 42


def derive_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username of each new account, from signup metadata or the email's local part."""
    return O.derive_usernames(Tables(spark, data_dir).signups).select("id", "username")


def provision_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create a profile per new signup; writes the extended profiles and the refused signups."""
    t = Tables(spark, data_dir)
    out = output_dir(spark, "provision_profiles", out_dir)
    decided = write(O.provision_profiles(t.signups, t.profiles), out, "decisions")
    accepted = decided.filter(F.col("status") == "accepted").select("id", "username", "created_at")
    write(t.profiles.unionByName(accepted), out, "profiles")
    write(decided.filter(F.col("status") != "accepted").select("id", "username", F.col("status").alias("reason")),
          out, "rejected_signups")
    return decided


def assign_invite_codes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Unique six-hex-digit invite codes: oldest holders keep theirs, the rest get fresh ones."""
    shared_dir(spark)
    return O.assign_invite_codes(Tables(spark, data_dir).game_groups, seed)


def redeem_invites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve join calls by invite code; writes the memberships they add."""
    t = Tables(spark, data_dir)
    calls = C.distinct_calls(t.api_calls, [JOIN], ("call_id", "fn", "actor_id", "target_user_id", "invite_code",
                                                   "ts", "received_at"))
    out = output_dir(spark, "redeem_invites", out_dir)
    decided = write(O.redeem_invites(calls, t.game_groups, t.group_members), out, "decisions")
    added = decided.filter(F.col("status") == "accepted").select(
        F.col("call_id").alias("id"), "group_id", "user_id", F.col("ts").alias("joined_at"))
    write(t.group_members.unionByName(added), out, "group_members")
    return decided.select("call_id", "group_id", "status")


def invite_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: join calls by its code, accepted joins, and joiners who went on to write a definition."""
    t = Tables(spark, data_dir)
    calls = C.distinct_calls(t.api_calls, [JOIN], ("call_id", "fn", "actor_id", "target_user_id", "invite_code",
                                                   "ts", "received_at"))
    decisions = O.redeem_invites(calls, t.game_groups, t.group_members)
    return O.invite_funnel(decisions, t.game_groups, t.rounds, t.submissions)
