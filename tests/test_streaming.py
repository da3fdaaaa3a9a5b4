"""Streaming jobs over built feeds: restarts, replayed batches and out-of-order rows."""

import datetime as dt
import os
import pathlib
import re
import tempfile

import pytest
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from roundtable.operators import calls as C
from roundtable.operators import onboarding as O
from roundtable.operators import progress as P
from roundtable.operators import scoring as SC
from roundtable.sources.schemas import SCHEMAS
from roundtable.streaming import profiles as S_profiles
from roundtable.streaming import progress as S_progress
from roundtable.streaming import scores as S_scores

T0 = dt.datetime(2026, 11, 1, 10, 0)


def _h(hours):
    return T0 + dt.timedelta(hours=hours)


def _feed(spark, table, chunks, start):
    """Land each chunk of rows as one file and run the stream after each (a restart)."""
    root = tempfile.mkdtemp(prefix="feed-")
    landing, out, ck = (os.path.join(root, p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(landing, f"c{i:03d}"))
        start(landing, out, ck).awaitTermination()
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _call(cid, fn, actor, group, rnd, ts, recv):
    return (cid, fn, actor, group, rnd, None, None, ts, recv)


def _signup(i, email, meta, hours):
    return (i, email, meta, _h(hours))


def test_profile_stream_decides_in_arrival_order(spark):
    # Made-up accounts and signup emails for the test.
    profiles = spark.createDataFrame([(1, "ann", T0), (2, "Bob", T0)], SCHEMAS["profiles"])
    chunks = [
        [_signup(10, "cat@x.io", None, 5), _signup(11, "dan@x.io", '{"username": "ann"}', 1),
         _signup(12, None, '{"username": null}', 2), _signup(1, "zed@x.io", None, 3)],
        # A name taken by the first batch, a repeated delivery, and a name free to take.
        [_signup(13, "cat@y.io", None, 0), _signup(10, "cat@x.io", None, 5), _signup(14, "bob@x.io", None, 4)],
    ]
    out = _feed(spark, "signups", chunks,
                lambda src, out, ck: S_profiles.start_profile_stream(spark, src, profiles, out, ck,
                                                                     {"availableNow": True}, 1))
    got = {r.id: (r.username, r.status) for r in S_profiles.read_decisions(spark, out).collect()}
    assert got == {10: ("cat", "accepted"), 11: ("ann", "username_taken"), 12: (None, "null_username"),
                   1: ("zed", "id_taken"), 13: ("cat", "username_taken"), 14: ("bob", "accepted")}
    assert {r.username for r in S_profiles.read_profiles(spark, out, profiles).collect()} == {"ann", "Bob", "cat",
                                                                                             "bob"}


def test_profile_stream_equals_batch_when_arrival_follows_ts(spark):
    # Made-up accounts and signup emails for the test.
    profiles = spark.createDataFrame([(1, "ann", T0)], SCHEMAS["profiles"])
    rows = [_signup(i, f"u{i % 4}@x.io", None, i) for i in range(2, 12)]
    out = _feed(spark, "signups", [rows[:5], rows[5:]],
                lambda src, out, ck: S_profiles.start_profile_stream(spark, src, profiles, out, ck,
                                                                     {"availableNow": True}, 1))
    want = O.provision_profiles(spark.createDataFrame(rows, SCHEMAS["signups"]), profiles)
    assert _rows(S_profiles.read_decisions(spark, out)) == _rows(want)


def test_profile_stream_files_accounts_in_few_files(spark):
    profiles = spark.range(0, 2000, 1, 8).selectExpr("id", "concat('player', id) AS username")
    out = _feed(spark, "signups", [[_signup(5000, "new@example.org", None, 0)]],
                lambda src, out, ck: S_profiles.start_profile_stream(spark, src, profiles, out, ck, {"availableNow": True}))
    assert set(_files_of_buckets(pathlib.Path(out, "taken")).values()) == {1}


def _complete(cid, actor, group, rnd, ts, recv):
    return _call(cid, "complete_challenge", actor, group, rnd, ts, recv)


def test_progress_stream_closes_days_and_drops_late_calls(spark):
    members = spark.createDataFrame([(1, 10, 7, None), (2, 11, 8, None)], SCHEMAS["group_members"])
    rounds = spark.createDataFrame(
        [(100, 10, 1, None, "results", T0, "word", T0.date(), None),
         (101, 10, None, None, "results", T0, "review", T0.date(), None),
         (102, 11, 2, None, "results", T0, "word", T0.date(), None)], SCHEMAS["rounds"])
    day = dt.timedelta(days=1)
    chunks = [
        # Day 1: call 2 (round 100) arrives first, the earlier call 1 (review 101) next batch.
        [_complete(2, 7, 10, 100, _h(3), _h(3)), _complete(3, 8, 11, 102, _h(1), _h(4))],
        [_complete(1, 7, 10, 101, _h(2), _h(5)), _complete(4, 7, 10, 100, _h(1) + day, _h(1) + day)],
        # Day 3 for group 10, and a call for day 2 of group 11 that is too late.
        [_complete(5, 7, 10, 100, _h(0) + 3 * day, _h(0) + 3 * day),
         _complete(6, 8, 11, 102, _h(1) + day, _h(15) + 2 * day)],
        # A non-member and an unknown round.
        [_complete(7, 9, 10, 100, _h(0) + 4 * day, _h(0) + 4 * day),
         _complete(8, 8, 11, 999, _h(0) + 4 * day, _h(0) + 4 * day)],
        [_complete(9, 7, 10, 100, _h(0) + 6 * day, _h(0) + 6 * day)],
    ]
    out = _feed(spark, "api_calls", chunks,
                lambda src, out, ck: S_progress.start_progress_stream(spark, src, rounds, members, out, ck,
                                                                      {"availableNow": True}, 1))
    everything = spark.createDataFrame([r for ch in chunks for r in ch], SCHEMAS["api_calls"])
    on_time = C.distinct_calls(everything.filter(~S_progress.is_too_late()), None,
                               ("call_id", "fn", "actor_id", "group_id", "round_id", "ts", "received_at"))
    want = P.fold_progress(P.first_completion_per_day(C.resolve_rounds(on_time, members, rounds)))
    got = S_progress.read_progress(spark, out)
    assert _rows(got) == _rows(want)
    g10 = [r for r in got.collect() if r.group_id == 10][0]
    # Day 1 counts the earlier review call, so group 10 has one review and three word days.
    assert (g10.cycle_count, g10.words_completed) == (1, 3)
    assert [r.call_id for r in S_progress.read_dropped_calls(spark, out).collect()] == [6]
    assert {r.call_id: r.reason for r in S_progress.read_rejected_calls(spark, out).collect()} == {
        7: "not_member", 8: "round_not_found"}


def test_calls_are_read_once_to_decide_them(spark):
    members = spark.createDataFrame([(1, 10, 7, None)], SCHEMAS["group_members"])
    word = (100, 10, 1, None, "results", T0, "word", T0.date(), None)
    rounds = spark.createDataFrame([word, word], SCHEMAS["rounds"])
    late = _h(72)
    # Made up: calls without an id or a time, and a round that is stored twice.
    rows = [(1, _h(1), "c", 7, 10, 100, _h(0), False), (2, late, "c", 7, 10, 100, _h(0), True),
            (None, _h(1), "c", 7, 10, 100, _h(0), False), (4, None, "c", 7, 10, 100, _h(0), False),
            (5, _h(1), "c", 7, 10, 100, None, False), (6, _h(1), "c", 8, 10, 100, _h(0), False),
            (7, _h(1), "c", 7, 10, None, _h(0), False)]
    calls = spark.createDataFrame(rows, "call_id long, received_at timestamp, fn string, actor_id long, group_id long, "
                                        "round_id long, ts timestamp, _replaces boolean")
    decided = S_progress.decide_calls(calls, members, rounds)
    assert _rows(decided.select("call_id", "status", "round_type", "round_id")) == _rows(spark.createDataFrame(
        [(1, "ok", "word", 100), (1, "ok", "word", 100), (2, "too_late", None, 100), (None, "too_late", None, 100),
         (4, "too_late", None, 100), (5, "too_late", None, 100), (6, "not_member", None, 100), (6, "not_member", None, 100),
         (7, "round_not_found", None, None)], "a long, b string, c string, d long"))
    assert decided._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [call_id") == 1


def test_progress_is_folded_once_beside_the_stored_rows(spark):
    day = T0.date()
    days = spark.createDataFrame([(1, day, "word"), (None, day, "word")], "group_id long, day date, round_type string")
    old = day - dt.timedelta(days=9)
    # Made up: groups 2 and NULL are stored twice.
    stored = [(g, 3, 0, False, 1, 2, old) for g in (1, 2, 2, None, None)]
    prior = spark.createDataFrame(stored, S_progress.PROGRESS_SCHEMA)
    folded = P.fold_progress(days, prior)
    want = [(1, 4, 0, False, 1, 2, day), (None, 1, 0, False, 1, 1, day), *stored[1:]]
    assert _rows(folded) == sorted(want, key=repr)
    assert len(re.findall(r"LogicalRDD \[group_id#\d+L, day#", folded._jdf.queryExecution().optimizedPlan().toString())) == 1


def _vote(i, rnd, voter, sub, hours):
    return (i, rnd, voter, sub, None if hours is None else _h(hours))


def test_score_stream_replaces_a_vote_by_an_earlier_one(spark):
    members = spark.createDataFrame([(1, 10, 7, None), (2, 10, 8, None), (3, 10, 9, None)],
                                    SCHEMAS["group_members"])
    rounds = spark.createDataFrame([(100, 10, 1, 7, "results", T0, "word", T0.date(), None)], SCHEMAS["rounds"])
    subs = spark.createDataFrame([(500, 100, 7, "true", True, T0), (501, 100, 8, "fake", None, T0),
                                  (502, 100, 9, "fake", False, T0)], SCHEMAS["submissions"])
    chunks = [
        [_vote(1, 100, 9, 501, 5), _vote(2, 100, 8, 500, 4)],
        # An earlier vote by voter 9 for the truth replaces the fooled one; a self-vote scores nothing.
        [_vote(3, 100, 9, 500, 1), _vote(4, 100, 7, 500, 2)],
        [_vote(5, 100, 9, 502, 1), _vote(6, 100, 8, 502, None)],
    ]
    out = _feed(spark, "votes", chunks,
                lambda src, out, ck: S_scores.start_score_stream(spark, src, subs, rounds, out, ck,
                                                                 {"availableNow": True}, 1))
    everything = spark.createDataFrame([r for ch in chunks for r in ch], SCHEMAS["votes"])
    want = SC.score_totals(SC.counted_votes(everything, subs, rounds), members)
    got = S_scores.read_score_totals(spark, out, members)
    assert _rows(got) == _rows(want)
    by_user = {r.user_id: (r.fools, r.correct_guesses) for r in got.collect()}
    assert by_user == {7: (0, 0), 8: (0, 1), 9: (0, 1)}


def test_scores_are_readable_after_every_batch(spark):
    members = spark.createDataFrame([(i, 10, u, None) for i, u in enumerate((7, 8, 9))], SCHEMAS["group_members"])
    rounds = spark.createDataFrame([(100 + i, 10, 1, 7, "results", T0, "word", T0.date(), None) for i in range(5)],
                                   SCHEMAS["rounds"])
    subs = spark.createDataFrame([(500 + 10 * i + u, 100 + i, u, "text", u == 7, T0) for i in range(5) for u in (7, 8, 9)],
                                 SCHEMAS["submissions"])
    # Voter 9 is first fooled in each round; an earlier vote for the truth arrives a batch later.
    chunks = [[_vote(i, 100 + i, 9, 508 + 10 * i, 5), _vote(20 + i, 99 + i, 9, 497 + 10 * i, 1)] for i in range(5)]
    seen = []

    def run(src, out, ck):
        query = S_scores.start_score_stream(spark, src, subs, rounds, out, ck, {"availableNow": True}, 1)
        query.awaitTermination()
        votes = spark.createDataFrame([r for ch in chunks[:len(seen) + 1] for r in ch], SCHEMAS["votes"])
        want = SC.score_totals(SC.counted_votes(votes, subs, rounds), members)
        seen.append(_rows(S_scores.read_score_totals(spark, out, members)) == _rows(want))
        return query
    _feed(spark, "votes", chunks, run)
    assert seen == [True] * 5


def test_changed_players_get_new_totals(spark):
    player = "group_id long, user_id long, bucket int, fools long, correct_guesses long"
    stored = spark.createDataFrame([(10, 7, 1, 1, 1, 0), (10, 7, 1, 4, 2, 3), (10, 8, 1, 5, 5, 0), (None, 7, 2, 1, 0, 1)],
                                   f"{player}, batch_id long")
    ledger = spark.createDataFrame([(10, 7, 1, -1, 1), (None, 7, 2, 2, 0), (10, 9, 3, 1, 0)], player)
    totals = S_scores.changed_totals(stored, ledger).select("group_id", "user_id", "bucket", "fools", "correct_guesses")
    assert _rows(totals) == _rows(spark.createDataFrame([(10, 7, 1, 3, 3), (None, 7, 2, 3, 0), (10, 9, 3, 1, 0)], player))


def _files_of_buckets(path):
    """How many files each bucket folder below ``path`` holds."""
    return {str(folder.relative_to(path)): len(list(folder.glob("part-*"))) for folder in path.glob("run=*/bucket=*")}


NUMBER = StructType([StructField("n", LongType())])
PART = StructType([StructField("part", IntegerType())])


def _numbers(spark, n):
    return spark.range(n, n + 1).selectExpr("id AS n", "CAST(id % 3 AS INT) AS part")
