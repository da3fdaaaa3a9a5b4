"""Tables that jobs write beside their result, read back from the output folder."""

import os

import pytest
from pyspark.sql import functions as F
from roundtable.operators import quality as quality_checks
from roundtable.operators.maintenance import cascade_delete, cascade_tables
from roundtable.operators.tables import LARGEST, append_with_defaults
from roundtable.plans import maintenance, onboarding, progress, quality, rounds, words
from roundtable.sources import Tables
from roundtable.sources.schemas import GAME_TABLES


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_deleted_profiles_leave_no_trace(spark, data_dir, tmp_path):
    result = maintenance.delete_profiles(spark, data_dir, str(tmp_path))
    left = {p.name: spark.read.parquet(str(p)) for p in tmp_path.iterdir()}
    before = Tables(spark, data_dir)
    gone = result.filter("status = 'deleted'").select("profile_id")
    assert gone.count() > 0
    assert left["refused"].count() == result.filter("status <> 'deleted'").count() > 0
    for name, column in (("profiles", "id"), ("group_members", "user_id"), ("submissions", "user_id"),
                         ("votes", "voter_id"), ("review_completions", "user_id")):
        assert left[name].columns == before[name].columns
        assert left[name].join(gone, F.col(column) == F.col("profile_id"), "left_semi").isEmpty(), name
    subs = before.submissions.join(gone, F.col("user_id") == F.col("profile_id"), "left_semi").select(
        F.col("id").alias("submission_id"))
    assert left["votes"].join(subs, "submission_id", "left_semi").isEmpty()
    lost = result.agg(F.sum("members"), F.sum("submissions"), F.sum("reviews")).first()
    names = ("group_members", "submissions", "review_completions")
    assert tuple(lost) == tuple(before[n].count() - left[n].count() for n in names)


def test_delete_of_one_profile_takes_votes_of_others_for_its_texts(spark):
    tables = {
        "profiles": spark.sql("SELECT * FROM VALUES (1L), (2L), (3L) AS t(id)"),
        "game_groups": spark.sql("SELECT 3L AS created_by"),
        "rounds": spark.sql("SELECT 3L AS truth_holder_id"),
        "group_members": spark.sql("SELECT 1L AS user_id UNION ALL SELECT 2L"),
        "submissions": spark.sql("SELECT * FROM VALUES (10L, 1L), (20L, 2L) AS t(id, user_id)"),
        # A vote of another for 1's text, 1's own vote for it, 1's vote for 2's text, and one that stays.
        "votes": spark.sql("SELECT * FROM VALUES (2L, 10L), (1L, 10L), (1L, 20L), (2L, 20L), (NULL, 10L) "
                           "AS t(voter_id, submission_id)"),
        "review_completions": spark.sql("SELECT 2L AS user_id"),
    }
    judged = maintenance.M.judge_deletes(spark.sql("SELECT explode(array(1L, 3L, 3L, NULL)) AS profile_id"), tables)
    assert sorted(map(tuple, judged.collect())) == [(1, "deleted", 1, 1, 4, 0), (3, "group_creator", 0, 0, 0, 0)]
    left = maintenance.M.delete_profiles(judged.filter("status = 'deleted'"), tables)
    assert list(map(tuple, left["votes"].collect())) == [(2, 20)]


def test_advanced_rounds_do_not_move_again(spark, data_dir, tmp_path):
    result = rounds.advance_phases(spark, data_dir, str(tmp_path))
    t = Tables(spark, data_dir)
    stored = spark.read.parquet(str(tmp_path / "rounds"))
    assert stored.columns == t.rounds.columns and stored.count() == t.rounds.count() == result.count()
    steps = {tuple(r) for r in result.filter("NOT old_phase <=> new_phase").select("old_phase", "new_phase").collect()}
    assert steps <= {("submitting", "voting"), ("submitting", "results"), ("voting", "results")}
    again = rounds.advance(stored, t.group_members, t.submissions, t.votes)
    assert again.filter("NOT phase <=> old_phase").isEmpty()


def test_refused_leave_calls_are_written(spark, data_dir, tmp_path):
    kept = maintenance.leave_groups(spark, data_dir, str(tmp_path))
    refused = spark.read.parquet(str(tmp_path / "refused_calls"))
    assert refused.filter("actor_id = target_user_id AND group_id IS NOT NULL").isEmpty()
    assert set(r.reason for r in refused.select("reason").distinct().collect()) <= {"not_owner"}
    assert spark.read.parquet(str(tmp_path / "group_members")).count() == kept.count()


def read_all(spark, folder):
    return {p.name: spark.read.parquet(str(p)) for p in folder.iterdir()}


def test_new_profiles_and_refused_signups(spark, data_dir, tmp_path):
    decided = onboarding.provision_profiles(spark, data_dir, str(tmp_path))
    left, before = read_all(spark, tmp_path), Tables(spark, data_dir).profiles
    accepted = decided.filter("status = 'accepted'")
    assert left["profiles"].columns == before.columns
    assert left["profiles"].count() == before.count() + accepted.count()
    assert left["rejected_signups"].count() == decided.count() - accepted.count() > 0
    assert left["profiles"].join(accepted, "username").groupBy("username").count().filter("count > 1").isEmpty()


def test_redeemed_invites_add_memberships(spark, data_dir, tmp_path):
    decided = onboarding.redeem_invites(spark, data_dir, str(tmp_path))
    left, before = read_all(spark, tmp_path), Tables(spark, data_dir).group_members
    accepted = decided.filter("status = 'accepted'").count()
    assert left["group_members"].columns == before.columns
    assert left["group_members"].count() == before.count() + accepted and accepted > 0


def test_every_completion_call_counts_or_has_a_reason(spark, data_dir, tmp_path):
    progress.complete_challenges(spark, data_dir, str(tmp_path))
    left = read_all(spark, tmp_path)
    counted = progress.first_completion_per_day(spark, data_dir).select("call_id")
    ids = counted.unionByName(left["rejected_calls"].select("call_id")).unionByName(
        left["ignored_calls"].select("call_id"))
    every = progress.resolve_rounds(spark, data_dir).select("call_id")
    assert sorted(r[0] for r in ids.collect()) == sorted(r[0] for r in every.collect())


def test_calls_of_strangers_are_written(spark, data_dir, tmp_path):
    decided = progress.check_membership(spark, data_dir, str(tmp_path))
    refused = spark.read.parquet(str(tmp_path / "rejected_calls"))
    assert refused.count() == decided.filter("NOT accepted").count() > 0


def test_clean_tables_hold_no_quarantined_row(spark, data_dir, tmp_path):
    counts = quality.integrity_audit(spark, data_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert counts.agg(F.sum("violations")).first()[0] == quarantine.count() > 0
    for name, df in read_all(spark, tmp_path / "clean").items():
        before, first = Tables(spark, data_dir)[name], df.columns[0]
        bad = quarantine.filter(F.col("table_name") == name).select(F.col("row_id").alias(first)).distinct()
        assert df.columns == before.columns and df.join(bad, first, "left_semi").isEmpty(), name
        good = before.filter(F.col(first).isNotNull()).join(bad, first, "left_anti")
        assert df.count() == good.count(), name


def test_round_jobs_keep_every_round(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    rounds.backfill_round_date(spark, data_dir, str(tmp_path / "dates"))
    dated = read_all(spark, tmp_path / "dates")
    assert dated["rounds"].filter("round_date IS NULL").isEmpty() and dated["rounds"].columns == t.rounds.columns
    assert dated["rounds"].count() + dated["violations"].count() == t.rounds.count()
    holders = rounds.assign_truth_holders(spark, data_dir, str(tmp_path / "holders"))
    held = spark.read.parquet(str(tmp_path / "holders" / "rounds"))
    assert held.count() == t.rounds.count() and sorted(held.columns) == sorted(t.rounds.columns)
    drawn = holders.filter("truth_holder_id IS NOT NULL").select(F.col("round_id").alias("id"))
    assert held.join(drawn, "id", "left_semi").filter("truth_holder_id IS NULL").isEmpty()


def test_loaded_words_are_unique(spark, data_dir, tmp_path):
    words.load_word_bank(spark, data_dir, str(tmp_path))
    left = read_all(spark, tmp_path)
    assert left["words"].groupBy("word").count().filter("count > 1").isEmpty()
    assert left["words"].count() + left["refused_words"].count() == Tables(spark, data_dir).words.count()


def test_purged_groups_leave_no_trace(spark, data_dir, tmp_path):
    result = {r.table_name: r for r in maintenance.purge_empty_groups(spark, data_dir, str(tmp_path)).collect()}
    left = read_all(spark, tmp_path)
    assert {name: df.count() for name, df in left.items()} == {name: r.remaining for name, r in result.items()}
    gone = Tables(spark, data_dir).game_groups.select("id").join(left["game_groups"], "id", "left_anti")
    assert left["rounds"].join(gone, F.col("group_id") == gone["id"], "left_semi").isEmpty()


@pytest.mark.parametrize("stored, want", [
    ([], {1, 2, 3}), ([5, 9], {10, 11, 12}), ([5, LARGEST - 3], {LARGEST - 2, LARGEST - 1, LARGEST}),
    ([5, LARGEST - 2], {-1, -2, -3}), ([-7, LARGEST], {-8, -9, -10})])
def test_new_ids_are_free_at_the_end_of_the_range(spark, stored, want):
    table = spark.createDataFrame([(i, f"w{i}", "meaning", None) for i in stored],
                                  "id long, word string, definition string, example_sentence string")
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    assert {r.id for r in append_with_defaults(table, rows, "words")[1].collect()} == want


def test_a_deleted_round_takes_its_submissions_and_votes_along(spark, data_dir):
    t = Tables(spark, data_dir)
    tables = {name: t[name] for name in cascade_tables("rounds")}
    assert sorted(tables) == ["review_completions", "rounds", "submissions", "votes"]
    doomed = t.rounds.filter("id % 3 = 0").select("id")
    stay = cascade_delete(tables, "rounds", doomed)
    gone = {r.id for r in doomed.collect()}
    texts = {r.id for r in t.submissions.filter("round_id % 3 = 0").collect() if r.round_id in gone}
    for name, df in tables.items():
        key = "id" if name == "rounds" else "round_id"
        want = [r.id for r in df.collect() if r[key] not in gone and not (name == "votes" and r.submission_id in texts)]
        assert stay[name].columns == df.columns
        assert sorted(r.id for r in stay[name].collect()) == sorted(want)


def test_unique_keys_take_one_scan_per_table(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(quality_checks, "written",
                        lambda df, root: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    t = Tables(spark, data_dir)
    quality_checks.unique_violations({name: t[name] for name in GAME_TABLES})
    assert [plan.count("FileScan") for plan in plans] == [len(GAME_TABLES)]
