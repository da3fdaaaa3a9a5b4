"""Seeded draws and stable ids: laws checked on built rows and on the sf0.01 tables."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roundtable.functions import positions_within
from roundtable.operators import rounds as R
from roundtable.operators import words as W
from roundtable.plans import rounds as round_jobs
from roundtable.plans import words as word_jobs

from .conftest import duck_views


def _words(spark, ids):
    return spark.createDataFrame([(i, f"w{i}", f"(n.) def {i}", None) for i in ids],
                                 "id long, word string, definition string, example_sentence string")


def _members(spark, pairs):
    return spark.createDataFrame([(n, g, u, None) for n, (g, u) in enumerate(pairs)],
                                 "id long, group_id long, user_id long, joined_at timestamp")


def _rounds(spark, rows):
    t0 = dt.datetime(2026, 10, 1)
    return spark.createDataFrame(
        [(rid, g, w, None, "results", t0 + dt.timedelta(hours=rid), "word", None, None) for rid, g, w in rows],
        "id long, group_id long, word_id long, truth_holder_id long, phase string, created_at timestamp, "
        "round_type string, round_date date, review_round_ids array<long>")


def test_positions_are_a_bijection_per_key(spark):
    rows = [(g, u) for g in range(3) for u in range(g * 40 + 1)] + [(None, 5)]
    df = spark.createDataFrame(rows, "g long, u long")
    out = positions_within(df, ["g"], ["u"], buckets=7).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.g, []).append((r.position, r.size))
    assert set(by_key) == {0, 1, 2}
    for g, items in by_key.items():
        assert sorted(p for p, _ in items) == list(range(g * 40 + 1))
        assert {s for _, s in items} == {g * 40 + 1}


def test_positions_without_keys(spark):
    df = spark.range(500).select(F.col("id").alias("u"))
    out = positions_within(df, [], ["u"], buckets=16).collect()
    assert sorted(r.position for r in out) == list(range(500))


def test_seeded_word_draw_laws(spark, sf001):
    first = {r.group_id: r.word_id for r in word_jobs.seeded_word_draw(spark, sf001).collect()}
    again = {r.group_id: r.word_id for r in word_jobs.seeded_word_draw(spark, sf001).collect()}
    other = {r.group_id: r.word_id for r in word_jobs.seeded_word_draw(spark, sf001, seed=7).collect()}
    con = duck_views(sf001)
    bank = {r[0] for r in con.execute("SELECT DISTINCT id FROM words").fetchall()}
    groups = {r[0] for r in con.execute("SELECT DISTINCT id FROM game_groups").fetchall()}
    assert set(first) == groups
    assert set(first.values()) <= bank
    assert first == again
    assert first != other


def test_seeded_word_draw_is_uniform_and_layout_free(spark):
    groups = spark.range(20000).select(F.col("id").alias("id"), F.lit("g").alias("name"))
    bank = _words(spark, [10, 20, 30, 40])
    draw = W.seeded_word_draw(groups, bank, seed=3)
    shuffled = W.seeded_word_draw(groups.repartition(7), bank.repartition(3), seed=3)
    counts = Counter(r.word_id for r in draw.collect())
    assert set(counts) == {10, 20, 30, 40}
    assert all(4500 < c < 5500 for c in counts.values())
    assert sorted(draw.collect()) == sorted(shuffled.collect())


def test_assign_ids_laws(spark, sf001):
    out = word_jobs.assign_ids(spark, sf001).collect()
    uids = {r.word: r.uid for r in out}
    assert len(set(uids.values())) == len(uids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", u) for u in uids.values())
    again = {r.word: r.uid for r in word_jobs.assign_ids(spark, sf001).collect()}
    other = {r.word: r.uid for r in word_jobs.assign_ids(spark, sf001, seed=1).collect()}
    assert uids == again
    assert all(other[w] != uids[w] for w in uids)


def test_truth_holders_are_members_and_uniform(spark):
    pairs = [(1, u) for u in (100, 101, 102)] + [(2, 200)] + [(1, 100)]
    members = _members(spark, pairs)
    rounds = _rounds(spark, [(i, 1, 5) for i in range(3000)] + [(5000, 2, 5), (5001, 3, 5)])
    out = {r.round_id: r.truth_holder_id for r in R.assign_truth_holders(rounds, members, seed=9).collect()}
    assert out[5000] == 200
    assert out[5001] is None
    counts = Counter(out[i] for i in range(3000))
    assert set(counts) == {100, 101, 102}
    assert all(900 < c < 1100 for c in counts.values())
    again = {r.round_id: r.truth_holder_id
             for r in R.assign_truth_holders(rounds.repartition(5), members.repartition(2), seed=9).collect()}
    assert again == out


def test_truth_holder_job_on_tables(spark, sf001):
    con = duck_views(sf001)
    todo = con.execute("SELECT count(*) FROM rounds WHERE round_type = 'word' AND truth_holder_id IS NULL").fetchall()
    out = round_jobs.assign_truth_holders(spark, sf001)
    assert out.count() == todo[0][0]
    members = {(g, u) for g, u in con.execute(
        "SELECT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL").fetchall()}
    group_of = dict(con.execute("SELECT id, group_id FROM rounds").fetchall())
    for r in out.collect():
        if r.truth_holder_id is not None:
            assert (group_of[r.round_id], r.truth_holder_id) in members


@pytest.mark.parametrize("seed", [42, 5])
def test_tiered_pick_cases(spark, seed):
    # Bank a=1, b=2, c=3.  Group 10 used a; the caller's other group 11 used b.
    bank = _words(spark, [1, 2, 3])
    members = _members(spark, [(10, 7), (11, 7), (12, 8), (13, 9), (14, 9)])
    rounds = _rounds(spark, [(1, 10, 1), (2, 11, 2), (3, 12, 1), (4, 12, 2), (5, 12, 3),
                             (6, 13, 2), (7, 14, 1), (8, 14, 3)])
    requests = spark.createDataFrame([(10, 7), (12, 8), (13, 9)], "group_id long, actor_id long")
    out = {r.group_id: (r.tier, r.word_id) for r in W.tiered_pick(requests, members, bank, rounds, seed).collect()}
    assert out[10] == (1, 3)
    assert out[12][0] == 3 and out[12][1] in {1, 2, 3}
    assert out[13][0] == 2 and out[13][1] in {1, 3}


def test_tiered_pick_empty_bank(spark):
    bank = _words(spark, [])
    members = _members(spark, [(10, 7)])
    rounds = _rounds(spark, [(1, 10, 1)])
    requests = spark.createDataFrame([(10, 7)], "group_id long, actor_id long")
    out = W.tiered_pick(requests, members, bank, rounds).collect()
    assert [(r.tier, r.word_id) for r in out] == [(3, None)]


def test_tiered_pick_is_uniform_within_tier(spark):
    bank = _words(spark, list(range(1, 11)))
    members = _members(spark, [(g, g + 1000) for g in range(4000)])
    rounds = _rounds(spark, [(g, g, 1 + g % 2) for g in range(4000)])
    requests = spark.createDataFrame([(g, g + 1000) for g in range(4000)], "group_id long, actor_id long")
    out = W.tiered_pick(requests, members, bank, rounds).collect()
    assert {r.tier for r in out} == {1}
    for r in out:
        assert r.word_id != 1 + r.group_id % 2
    counts = Counter(r.word_id for r in out)
    # Word 1 is open to half of the requests, word 5 to all; each request has nine choices.
    assert 170 < counts[1] < 280 and 370 < counts[5] < 520
