"""Table upkeep: leaving groups, cascading deletes of groups and profiles, delete blockers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import FOREIGN_KEYS, RESTRICTED


def leave_groups(group_members: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply leave calls: a valid call removes the caller's own rows of that group that
    joined at or before the call.  Returns ``(remaining memberships, refused calls)``.

    Calls are reduced to the latest valid call time per (group, user) before the join,
    so repeated calls by one member never multiply membership rows.
    """
    valid = (F.col("actor_id").isNotNull() & F.col("target_user_id").isNotNull()
             & (F.col("actor_id") == F.col("target_user_id")) & F.col("group_id").isNotNull())
    refused = calls.filter(~F.coalesce(valid, F.lit(False))).select(
        "call_id", "group_id", "actor_id", "target_user_id", "ts", F.lit("not_owner").alias("reason"))
    latest = (calls.filter(valid).groupBy("group_id", F.col("target_user_id").alias("user_id"))
              .agg(F.max("ts").alias("_left_at")))
    joined = group_members.join(latest, ["group_id", "user_id"], "left")
    removed = F.col("_left_at").isNotNull() & (F.col("joined_at").isNull() | (F.col("joined_at") <= F.col("_left_at")))
    return joined.filter(~removed).select(*group_members.columns), refused


def cascade_tables(root: str) -> list[str]:
    """The tables that a delete from ``root`` can reach, each after all those it is reached through."""
    reached, left = [root], {t for t, _, _ in FOREIGN_KEYS} - {root}
    links = {table: {_table(parent) for t, c, parent in FOREIGN_KEYS if t == table and (t, c) not in RESTRICTED}
             for table in left}
    while ready := sorted(t for t in left if not links[t] & left):
        reached += [t for t in ready if links[t] & set(reached)]
        left -= set(ready)
    return reached


def _table(parent: str) -> str:
    return "profiles" if parent == "users" else parent


def cascade_delete(tables: dict[str, DataFrame], root: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Delete the rows of ``root`` whose ``id`` is in ``ids``, and every row that goes with them.

    Follows the declared foreign keys from table to table: a row goes if any of its cascading
    references names a deleted row.  Returns the rows that stay in each table reached.  Every
    reference is one semi join for the ids to pass on and one anti join for the rows that stay.
    References that would refuse the delete are not judged here.
    """
    gone = {root: ids.select("id").dropna().distinct()}
    stay = {root: tables[root].join(gone[root], "id", "left_anti").select(*tables[root].columns)}
    reached = cascade_tables(root)
    parents = {_table(parent) for _, _, parent in FOREIGN_KEYS}
    for table in reached[1:]:
        stay[table], dead = tables[table], []
        for _, column, parent in (k for k in FOREIGN_KEYS if k[0] == table and k[:2] not in RESTRICTED):
            if _table(parent) in gone:
                named = gone[_table(parent)].select(F.col("id").alias(column))
                stay[table] = stay[table].join(named, column, "left_anti").select(*tables[table].columns)
                dead.append(tables[table].join(named, column, "left_semi"))
        if table in parents:
            gone[table] = reduce(DataFrame.unionByName, [d.select("id") for d in dead]).dropna().distinct()
    return stay


def purge_empty_groups(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete groups without any membership row, with all that cascades from them."""
    named = tables["group_members"].select(F.col("group_id").alias("id")).dropna().distinct()
    return cascade_delete(tables, "game_groups", tables["game_groups"].select("id").join(named, "id", "left_anti"))


def profile_delete_blockers(profiles: DataFrame, groups: DataFrame, rounds: DataFrame) -> DataFrame:
    """Profiles whose delete the non-cascading references refuse, with reason and count."""
    ids = profiles.filter(F.col("id").isNotNull()).select(F.col("id").alias("profile_id")).distinct()
    creators = (groups.filter(F.col("created_by").isNotNull())
                .groupBy(F.col("created_by").alias("profile_id")).agg(F.count(F.lit(1)).alias("ref_count"))
                .withColumn("reason", F.lit("group_creator")))
    holders = (rounds.filter(F.col("truth_holder_id").isNotNull())
               .groupBy(F.col("truth_holder_id").alias("profile_id")).agg(F.count(F.lit(1)).alias("ref_count"))
               .withColumn("reason", F.lit("truth_holder")))
    return (creators.unionByName(holders).join(ids, "profile_id", "left_semi")
            .select("profile_id", "reason", "ref_count"))


def word_delete_blockers(words: DataFrame, rounds: DataFrame) -> DataFrame:
    """Bank words that rounds still use, with the number of those rounds."""
    used = rounds.groupBy("word_id").agg(F.count(F.lit(1)).alias("ref_count"))
    return used.join(words.select(F.col("id").alias("word_id")), "word_id", "left_semi")


def judge_deletes(requested: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Decide for each requested ``profile_id`` whether it can be deleted and what goes with it.

    ``status`` is ``group_creator`` or ``truth_holder`` when a group or round names the profile,
    else ``deleted``.  The counts are the rows that this delete alone removes: memberships,
    submissions, votes (cast by the profile or for its submissions, each once) and review results.
    """
    ids = requested.select("profile_id").dropna().distinct()
    counts = ("members", "submissions", "votes", "reviews")

    def tally(df: DataFrame, user: str, name: str) -> DataFrame:
        return (df.filter(F.col(user).isNotNull()).groupBy(F.col(user).alias("profile_id"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .select("profile_id", F.lit(name).alias("_of"), "_n"))

    authors = tables["submissions"].select(F.col("id").alias("submission_id"), "user_id").dropna().distinct()
    received = (tables["votes"].join(authors, "submission_id")
                .filter(~F.col("voter_id").eqNullSafe(F.col("user_id"))))
    found = (tally(tables["game_groups"], "created_by", "group_creator")
             .unionByName(tally(tables["rounds"], "truth_holder_id", "truth_holder"))
             .unionByName(tally(tables["group_members"], "user_id", "members"))
             .unionByName(tally(tables["submissions"], "user_id", "submissions"))
             .unionByName(tally(tables["votes"], "voter_id", "votes"))
             .unionByName(tally(received, "user_id", "votes"))
             .unionByName(tally(tables["review_completions"], "user_id", "reviews")))
    per_profile = found.groupBy("profile_id").agg(
        *[F.sum(F.when(F.col("_of") == name, F.col("_n"))).alias(name)
          for name in ("group_creator", "truth_holder", *counts)])
    status = (F.when(F.col("group_creator") > 0, "group_creator").when(F.col("truth_holder") > 0, "truth_holder")
              .otherwise("deleted"))
    return (ids.join(per_profile, "profile_id", "left").withColumn("status", status)
            .select("profile_id", "status", *[
                F.when(F.col("status") == "deleted", F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c)
                for c in counts]))


def delete_profiles(deleted: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that stay in each affected table once the profiles in ``deleted`` are gone."""
    return cascade_delete(tables, "profiles", deleted.select(F.col("profile_id").alias("id")))
