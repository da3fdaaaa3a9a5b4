"""The replayed daily challenge against a model that takes one call after the other."""

import collections
import datetime as dt
import os
import random

import pytest

from roundtable.plans.challenges import daily_challenge_replay
from roundtable.sources.schemas import SCHEMAS

from .conftest import duck_views

START, END = dt.date(2026, 10, 1), dt.date(2026, 12, 29)
ENSURE, COMPLETE = "ensure_daily_challenge", "complete_challenge"


def replay(calls, members, rounds, progress, bank, words_made, start=START, end=END):
    """Rounds made ``{(group, day): (type, caller, ts)}`` and progress after all ``calls``.

    ``calls`` are (ts, call_id, fn, actor, group, round), one per call id.  ``words_made`` holds the
    words that the job drew; each must come from the best choice open at its turn.
    """
    table = {i: (g, d, k, w) for i, g, d, k, w in rounds}
    used = collections.defaultdict(set)
    for g, d, kind, w in table.values():
        if d is not None and d < start and kind == "word" and w in bank:
            used[g].add(w)
    groups_of = collections.defaultdict(set)
    for g, u in members:
        groups_of[u].add(g)
    state = {g: list(row) for g, *row in progress}
    made = {}
    for ts, _, fn, actor, group, named in sorted(calls, key=lambda c: c[:2]):
        day = ts.date()
        if group is None or group not in groups_of[actor] or not start <= day <= end:
            continue
        if fn == COMPLETE:
            owner, date, kind, _ = table.get(named, (None, None, None, None))
            if owner != group or date is None or (date >= start and (group, date) not in made):
                continue
            kind = kind if date < start else made[group, date][0]
        words, cycles, due, streak, longest, last = state.setdefault(group, [0, 0, False, 0, 0, None])
        yesterday = day - dt.timedelta(days=1)
        if fn == ENSURE:
            if last is not None and last < yesterday:
                state[group][3] = 0
            if (group, day) in made:
                continue
            made[group, day] = ("review" if due else "word", actor, ts)
            if not due:
                word = words_made[group, day]
                choices = [bank - set().union(*(used[g] for g in groups_of[actor])), bank - used[group], bank]
                assert word in next(c for c in choices if c)
                used[group].add(word)
        elif last is None or last < day:
            streak = streak + 1 if last == yesterday else 1
            words, cycles = words + (kind == "word"), cycles + (kind == "review")
            due = kind != "review" and (due or (kind == "word" and words % 7 == 0))
            state[group] = [words, cycles, due, streak, max(longest, streak), day]
    return made, state


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def check(spark, data, out, con):
    """Compare the job's rows and written tables with the model, reading the same folder."""
    compared = [r.asDict() for r in daily_challenge_replay(spark, data, out).collect()]
    assert len({(r["group_id"], r["round_date"]) for r in compared}) == len(compared)
    calls = con.execute("""SELECT timezone('UTC', ts), call_id, fn, actor_id, group_id, round_id FROM
        (SELECT DISTINCT ON (call_id) * FROM api_calls WHERE fn IN ('ensure_daily_challenge', 'complete_challenge')
         ORDER BY call_id, received_at, fn, actor_id NULLS FIRST, group_id NULLS FIRST, round_id NULLS FIRST, ts)""").fetchall()
    calls = [(utc(ts), *rest) for ts, *rest in calls]
    dated = "coalesce(round_date, CAST(timezone('UTC', created_at) AS DATE))"
    rounds = con.execute(f"SELECT id, group_id, {dated}, round_type, word_id FROM rounds").fetchall()
    words = {(r["group_id"], r["round_date"]): r["word_id"] for r in compared if r["replay_type"] == "word"}
    made, state = replay(
        calls, con.execute("SELECT group_id, user_id FROM group_members WHERE user_id IS NOT NULL").fetchall(), rounds,
        con.execute("""SELECT group_id, words_completed, cycle_count, review_due, current_streak, longest_streak,
                       last_active_date FROM group_progress""").fetchall(),
        {w for w, in con.execute("SELECT id FROM words").fetchall()}, words)
    assert {(r["group_id"], r["round_date"]): (r["replay_type"], r["caller_id"], utc(r["created_at"]))
            for r in compared if r["replay_type"]} == made
    latest = con.execute(f"""SELECT group_id, d, arg_max(coalesce(round_type, '-'), (created_at IS NOT NULL, created_at, id))
        FROM (SELECT *, {dated} AS d FROM rounds) WHERE group_id IS NOT NULL AND d BETWEEN '{START}' AND '{END}'
        GROUP BY ALL""").fetchall()
    assert {(r["group_id"], r["round_date"]): r["table_type"] for r in compared if r["table_type"]} == {
        (g, d): k for g, d, k in latest if k != "-"}
    assert {(r["group_id"], r["round_date"]) for r in compared} == set(made) | {(g, d) for g, d, _ in latest}
    progress = spark.read.parquet(os.path.join(out, "group_progress")).collect()
    assert {r[0]: list(r[1:]) for r in progress} == state
    return made, spark.read.parquet(os.path.join(out, "replayed_rounds"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_on_tables(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    made, written = check(spark, data, str(tmp_path / "out"), duck_views(data))
    assert written.count() == len(made) == written.select("id").distinct().count()


def test_small_bank_shared_callers_and_late_completions(spark, tmp_path):
    rng = random.Random(8)
    members = [(g, u) for g in range(1, 7) for u in range(1, 9) if rng.random() < 0.5] + [(1, 1), (2, 1)]
    days = [START + dt.timedelta(days=i) for i in range(-3, 40)]
    rounds = [(100 * g + i, g, rng.randint(1, 9), None, "results", dt.datetime.combine(d, dt.time(6)),
               rng.choice(["word", "word", "review", None]), d if rng.random() < 0.9 else None, None)
              for g in range(1, 7) for i, d in enumerate(days)]
    calls = []
    for i in range(1500):
        group, day = rng.randint(1, 6), rng.randrange(2, len(days))
        ts = dt.datetime.combine(days[day], dt.time(rng.randrange(6, 22), rng.randrange(4)))
        named = 100 * group + max(0, day - rng.choice([0, 0, 0, 0, 1, 3, -1])) if rng.random() < 0.97 else 7
        calls.append((i, rng.choice([ENSURE, COMPLETE]), rng.randint(1, 8), group, named, None, None, ts, ts))
    tables = {"rounds": rounds, "api_calls": calls,
              "group_members": [(i, g, u, None) for i, (g, u) in enumerate(members)],
              "words": [(w, f"w{w}", "(n.) made up", None) for w in range(1, 10)],
              "group_progress": [(1, 6, 0, False, 4, 4, START - dt.timedelta(days=1), None),
                                 (2, 7, 0, True, 2, 9, START - dt.timedelta(days=5), None),
                                 (99, 3, 1, False, 5, 5, START - dt.timedelta(days=9), None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    made, written = check(spark, str(tmp_path), str(tmp_path / "out"), con)
    assert {kind for kind, _, _ in made.values()} == {"word", "review"}

    rows = written.collect()
    before = [(r[5], r[0], r[1]) for r in rounds if r[6] == "word" and (r[7] or r[5].date()) < START]
    for review in (r for r in rows if r.round_type == "review"):
        words = [(r.created_at, r.id, r.group_id) for r in rows if r.round_type == "word" and r.created_at < review.created_at]
        latest = sorted((w for w in before + words if w[2] == review.group_id), reverse=True)[:7]
        assert (review.review_round_ids or []) == [i for _, i, _ in latest]
