"""Daily challenges: routing, review sets and same-day word picks against a sequential model."""

import datetime as dt
import os

import pytest
from roundtable.operators import challenges as CH
from roundtable.plans import challenges as jobs

from .conftest import duck_views

DAY = dt.date(2026, 12, 1)
ROUND_SCHEMA = ("id long, group_id long, word_id long, truth_holder_id long, phase string, created_at timestamp, "
                "round_type string, round_date date, review_round_ids array<long>")
PROGRESS_SCHEMA = ("group_id long, words_completed int, cycle_count int, review_due boolean, current_streak int, "
                   "longest_streak int, last_active_date date")


def _at(hour, day=DAY):
    return dt.datetime.combine(day, dt.time(hour))


def _tables(spark, bank, members, past, today=()):
    words = spark.createDataFrame([(w, f"w{w}", "(n.) d", None) for w in bank],
                                  "id long, word string, definition string, example_sentence string")
    gm = spark.createDataFrame([(i, g, u, None) for i, (g, u) in enumerate(members)],
                               "id long, group_id long, user_id long, joined_at timestamp")
    prev = DAY - dt.timedelta(days=1)
    rows = [(100 + i, g, w, None, "results", _at(6, prev), "word", prev, None) for i, (g, w) in enumerate(past)]
    rows += [(200 + i, g, w, None, "submitting", _at(h), "word", DAY, None) for i, (g, w, h) in enumerate(today)]
    return words, gm, spark.createDataFrame(rows, ROUND_SCHEMA)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def _sequential(bank, members, past, today, requests, answers):
    """Replay the requests one at a time in (ts, group) order and check every pick.

    ``today`` holds (group, word, created_at) of rounds stored for the day.  A request
    must take its word from the first non-empty tier computed from the history before
    the day, the stored rounds of the day created before it, and the picks of requests
    that precede it.
    """
    groups_of = {}
    for g, u in members:
        groups_of.setdefault(u, set()).add(g)
    used = {}
    for g, w in past:
        used.setdefault(g, []).append((None, w))
    for g, w, t in today:
        used.setdefault(g, []).append((_utc(t), w))
    for g, actor, ts in sorted(((g, a, _utc(t)) for g, a, t in requests), key=lambda r: (r[2], r[0])):
        if answers[g]["route"] != "new_word":
            continue

        def seen(group):
            return {w for t, w in used.get(group, []) if t is None or t < ts}
        tier1 = set(bank) - set().union(*(seen(x) for x in groups_of.get(actor, set())))
        tier2 = set(bank) - seen(g)
        tier, word = answers[g]["tier"], answers[g]["word_id"]
        if tier1:
            assert tier == 1 and word in tier1, (g, tier, word, tier1)
        elif tier2:
            assert tier == 2 and word in tier2, (g, tier, word, tier2)
        else:
            assert tier == 3 and word in set(bank)
        used.setdefault(g, []).append((ts, word))


def _run(spark, bank, members, past, today, requests, progress=(), seed=42, caller_history=True):
    words, gm, rounds = _tables(spark, bank, members, past, today)
    req = spark.createDataFrame([(g, a, i, ts, 1) for i, (g, a, ts) in enumerate(requests)],
                                "group_id long, actor_id long, call_id long, ts timestamp, calls long")
    prog = spark.createDataFrame(list(progress), PROGRESS_SCHEMA)
    answers, new_rows = CH.daily_challenges(req, rounds, gm, words, prog, DAY, seed, caller_history)
    return {r.group_id: r.asDict() for r in answers.collect()}, new_rows.collect()


@pytest.mark.parametrize("seed", [1, 2, 3, 42])
def test_chained_requests_see_earlier_picks(spark, seed):
    # Callers 1..4 link groups 10..14 into a chain: each later caller belongs to the
    # group of the request before it, so each pick depends on the previous one.
    bank = [1, 2, 3]
    members = [(10, 1), (10, 2), (11, 2), (11, 3), (12, 3), (12, 4), (13, 4), (14, 9), (14, 3)]
    past = [(10, 1), (11, 2), (12, 1), (13, 3)]
    requests = [(10, 1, _at(9)), (11, 2, _at(10)), (12, 3, _at(11)), (13, 4, _at(12)), (14, 9, _at(8))]
    answers, new_rows = _run(spark, bank, members, past, (), requests, seed=seed)
    assert {g: a["route"] for g, a in answers.items()} == {g: "new_word" for g in (10, 11, 12, 13, 14)}
    _sequential(bank, members, past, [], requests, answers)
    assert sorted((r.group_id, r.word_id) for r in new_rows) == sorted((g, a["word_id"]) for g, a in answers.items())


@pytest.mark.parametrize("seed", [5, 6])
def test_stored_rounds_of_the_day_count_only_when_earlier(spark, seed):
    bank = [1, 2]
    members = [(10, 1), (20, 1), (30, 1)]
    # Group 20 already got word 2 at 07:00, group 30 gets word 1 only at 15:00.
    today = [(20, 2, 7), (30, 1, 15)]
    answers, _ = _run(spark, bank, members, [], today, [(10, 1, _at(9))], seed=seed)
    assert answers[10]["route"] == "new_word"
    assert (answers[10]["tier"], answers[10]["word_id"]) == (1, 1)


def test_routes_in_priority_order(spark):
    bank = [1, 2]
    members = [(10, 1), (11, 2), (12, 3), (13, 4)]
    past = [(11, 1), (11, 2), (12, 2)]
    today = [(10, 1, 6)]
    progress = [(10, 7, 0, True, 3, 3, DAY - dt.timedelta(days=1)),
                (11, 7, 0, True, 2, 5, DAY - dt.timedelta(days=5)),
                (12, 3, 0, False, 0, 2, None)]
    requests = [(10, 1, _at(9)), (11, 2, _at(9)), (12, 3, _at(9)), (13, 4, _at(9))]
    answers, new_rows = _run(spark, bank, members, past, today, requests, progress)
    assert answers[10]["route"] == "existing" and answers[10]["round_id"] == 200
    assert answers[11]["route"] == "review"
    assert answers[12]["route"] == "new_word" and (answers[12]["tier"], answers[12]["word_id"]) == (1, 1)
    assert answers[13]["route"] == "new_word" and answers[13]["tier"] == 1
    review = [r for r in new_rows if r.group_id == 11][0]
    assert review.round_type == "review" and review.phase == "results" and review.word_id is None
    assert review.review_round_ids == [101, 100]


def test_review_without_word_rounds_has_null_set(spark):
    progress = [(10, 7, 0, True, 0, 0, None)]
    answers, new_rows = _run(spark, [1], [(10, 1)], [], (), [(10, 1, _at(9))], progress)
    assert answers[10]["route"] == "review"
    assert new_rows[0].review_round_ids is None


def test_stale_streak_zeroed_when_opened(spark):
    prog = spark.createDataFrame([(10, 3, 0, False, 4, 6, DAY - dt.timedelta(days=3)),
                                  (11, 3, 0, False, 4, 6, DAY - dt.timedelta(days=1))], PROGRESS_SCHEMA)
    req = spark.createDataFrame([(10, 1, 1, _at(9), 1), (11, 2, 2, _at(9), 1), (12, 3, 3, _at(9), 1)],
                                "group_id long, actor_id long, call_id long, ts timestamp, calls long")
    out = {r.group_id: r for r in CH.open_progress(prog, req, DAY).collect()}
    assert (out[10].current_streak, out[10].longest_streak, out[10].change) == (0, 6, "streak_expired")
    assert (out[11].current_streak, out[11].change, out[11].updated_at) == (4, None, None)
    assert (out[12].current_streak, out[12].change, out[12].updated_at) == (0, "created", _at(9))


def test_by_group_rule_skips_caller_history(spark):
    bank = [1, 2]
    members = [(10, 1), (11, 1)]
    past = [(11, 2)]
    answers, _ = _run(spark, bank, members, past, (), [(10, 1, _at(9))], caller_history=False)
    assert answers[10]["tier"] == 2 and answers[10]["word_id"] in {1, 2}


# A round without a date belongs to the day it was created on.
ROUND_DAY = "coalesce(round_date, CAST(timezone('UTC', created_at) AS DATE))"


@pytest.mark.parametrize("folder,as_of", [("sf0.01", "2026-12-29"), ("sf0.01", "2026-11-15"),
                                          ("odd", "2026-12-29"), ("odd", "2026-11-15")])
def test_daily_challenges_on_tables(spark, data_root, folder, as_of):
    data = os.path.join(data_root, folder)
    day = dt.date.fromisoformat(as_of)
    out = {r.group_id: r.asDict() for r in jobs.daily_challenges(spark, data, as_of=day).collect()}
    con = duck_views(data)
    requests = con.execute(f"""
        WITH c AS (SELECT DISTINCT ON (call_id) * FROM api_calls WHERE fn = 'ensure_daily_challenge'
                   ORDER BY call_id, received_at),
        a AS (SELECT * FROM c WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '{as_of}'
              AND EXISTS (SELECT 1 FROM group_members m WHERE m.group_id = c.group_id AND m.user_id = c.actor_id))
        SELECT group_id, arg_min(actor_id, (ts, call_id)), min(ts) FROM a GROUP BY group_id""").fetchall()
    assert set(out) == {g for g, _, _ in requests}
    have_today = {g for (g,) in con.execute(
        f"SELECT DISTINCT group_id FROM rounds WHERE {ROUND_DAY} = DATE '{as_of}'").fetchall()}
    for g, a in out.items():
        assert (a["route"] == "existing") == (g in have_today)
        assert a["round_id"] is not None
    bank = [w for (w,) in con.execute("SELECT DISTINCT id FROM words").fetchall()]
    members = con.execute("SELECT DISTINCT group_id, user_id FROM group_members "
                          "WHERE group_id IS NOT NULL AND user_id IS NOT NULL").fetchall()
    past = con.execute(f"""SELECT group_id, word_id FROM rounds WHERE round_type = 'word' AND group_id IS NOT NULL
        AND word_id IN (SELECT id FROM words)
        AND {ROUND_DAY} < DATE '{as_of}'""").fetchall()
    today = con.execute(f"""SELECT group_id, word_id, created_at FROM rounds
        WHERE round_type = 'word' AND {ROUND_DAY} = DATE '{as_of}' AND word_id IN (SELECT id FROM words)""").fetchall()
    _sequential(bank, members, past, today, requests, out)


def test_daily_challenges_from_a_current_progress_snapshot(spark, sf001, tmp_path):
    # The progress written by the batch job for the days before the request day is the
    # same starting point the job otherwise derives by folding the call history itself.
    day = dt.date(2026, 11, 15)
    folded = {r.group_id: r.asDict() for r in jobs.daily_challenges(spark, sf001, as_of=day).collect()}
    from roundtable.operators import challenges as ops
    from roundtable.operators import progress as P
    from roundtable.plans.progress import resolved_completion_calls
    from roundtable.sources import Tables
    t = Tables(spark, sf001)
    start = ops.progress_as_of(t.group_progress, P.first_completion_per_day(resolved_completion_calls(t)), day)
    start.write.parquet(str(tmp_path / "progress"))
    given = {r.group_id: r.asDict() for r in jobs.daily_challenges(
        spark, sf001, as_of=day, progress_path=str(tmp_path / "progress")).collect()}
    assert given == folded
