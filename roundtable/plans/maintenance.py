"""Upkeep jobs: leaving groups, purging empty groups, delete blockers, schema and date backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as C
from ..operators import maintenance as M
from ..sources import Tables
from ..sources.schemas import LEAVE
from .common import output_dir, write


def leave_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply leave calls to memberships (own membership only); writes the new snapshot and refusals."""
    t = Tables(spark, data_dir)
    calls = C.distinct_calls(t.api_calls, [LEAVE], ("call_id", "fn", "actor_id", "group_id", "target_user_id",
                                                    "ts", "received_at"))
    remaining, refused = M.leave_groups(t.group_members, calls)
    out = output_dir(spark, "leave_groups", out_dir)
    write(refused, out, "refused_calls")
    return write(remaining, out, "group_members")


def purge_empty_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete groups without members and everything cascading from them; rows deleted and kept per table."""
    t = Tables(spark, data_dir)
    tables = {name: t[name] for name in M.cascade_tables("game_groups")}
    out = output_dir(spark, "purge_empty_groups", out_dir)
    remaining = {name: write(df, out, name) for name, df in M.purge_empty_groups(tables).items()}
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tallies = [df.select(F.lit(name).alias("table_name"), one.alias("_in"), zero.alias("remaining"))
               for name, df in tables.items()]
    tallies += [df.select(F.lit(name).alias("table_name"), zero.alias("_in"), one.alias("remaining"))
                for name, df in remaining.items()]
    union = tallies[0]
    for tally in tallies[1:]:
        union = union.unionByName(tally)
    return (union.groupBy("table_name").agg(F.sum("_in").alias("_in"), F.sum("remaining").alias("remaining"))
            .select("table_name", (F.col("_in") - F.col("remaining")).alias("deleted"), "remaining"))


def profile_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose deletion a group they created or a round they hold the truth in would refuse."""
    t = Tables(spark, data_dir)
    return M.profile_delete_blockers(t.profiles, t.game_groups, t.rounds)


def word_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank words whose deletion the rounds that use them would refuse."""
    t = Tables(spark, data_dir)
    return M.word_delete_blockers(t.words, t.rounds)


def delete_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    profile_ids: DataFrame | None = None) -> DataFrame:
    """Delete accounts and what cascades from them; writes the decisions, the refusals and the new tables.

    ``profile_ids`` has a column ``profile_id``; without it every profile is requested.
    """
    t = Tables(spark, data_dir)
    tables = {name: t[name] for name in ("profiles", "game_groups", "group_members", "rounds", "submissions", "votes",
                                         "review_completions")}
    requested = t.profiles.select(F.col("id").alias("profile_id")) if profile_ids is None else profile_ids
    out = output_dir(spark, "delete_profiles", out_dir)
    judged = write(M.judge_deletes(requested, tables), out, "requests")
    write(judged.filter(F.col("status") != "deleted").select("profile_id", "status"), out, "refused")
    for name, df in M.delete_profiles(judged.filter(F.col("status") == "deleted"), tables).items():
        write(df, out, name)
    return judged
