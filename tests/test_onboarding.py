"""Usernames, provisioning and invite codes on built rows (all values are made up for the tests)."""

import datetime as dt
import re

from pyspark.sql import functions as F

from roundtable.functions import json_username
from roundtable.operators import onboarding as O
from roundtable.plans import onboarding as jobs

T0 = dt.datetime(2026, 10, 1)


def _signups(spark, rows):
    return spark.createDataFrame([(i, e, m, T0 + dt.timedelta(minutes=n)) for n, (i, e, m) in enumerate(rows)],
                                 "id long, email string, raw_user_meta_data string, ts timestamp")


def _profiles(spark, rows):
    return spark.createDataFrame([(i, u, T0) for i, u in rows], "id long, username string, created_at timestamp")


def test_username_fallbacks(spark):
    # Made-up signups, some deliberately malformed, for the test.
    rows = [(1, "kim@example.com", '{"username":"k"}'), (2, "kim@example.com", "{}"),
            (3, "kim@example.com", '{"username":null}'), (4, "kim@example.com", '{"username":""}'),
            (5, "no-at-sign", None), (6, None, "{}"), (7, "a@b@c", '{"username": 7}'),
            (8, "lee@example.com", '{"username": "cut'), (9, " Pad@x ", '{"username": "x"} tail')]
    out = {r.id: r.username for r in O.derive_usernames(_signups(spark, rows)).collect()}
    assert out == {1: "k", 2: "kim", 3: "kim", 4: "", 5: "no-at-sign", 6: None, 7: "7", 8: "lee", 9: " Pad"}


def test_second_signup_with_same_derived_name_is_refused(spark):
    # Made-up signups and accounts for the test.
    signups = _signups(spark, [(1, "kim@a.example", None), (2, "kim@b.example", None), (2, "kim@b.example", None),
                               (3, None, None), (4, "old@x", None), (5, "Kim@c.example", None)])
    profiles = _profiles(spark, [(4, "someone"), (9, "Kim")])
    out = {r.id: r.status for r in O.provision_profiles(signups, profiles).collect()}
    assert out == {1: "accepted", 2: "username_taken", 3: "null_username", 4: "id_taken", 5: "username_taken"}


def test_invite_codes_unique_and_stable(spark):
    groups = spark.createDataFrame(
        [(1, "a", "c0ffee", None, T0), (2, "b", "c0ffee", None, T0 - dt.timedelta(days=1)),
         (3, "c", "C0FFEE", None, T0), (4, "d", " abcde", None, T0), (5, "e", "123456", None, T0),
         (6, "f", "123456", None, None)],
        "id long, name string, invite_code string, created_by long, created_at timestamp")
    out = {r.id: (r.invite_code, r.changed) for r in O.assign_invite_codes(groups, seed=42).collect()}
    assert out[2] == ("c0ffee", False)
    assert out[5] == ("123456", False)
    assert all(out[i][1] for i in (1, 3, 4, 6))
    codes = [c for c, _ in out.values()]
    assert len(set(codes)) == len(codes) == 6
    assert all(re.fullmatch(r"[0-9a-f]{6}", c) for c in codes)
    again = {r.id: (r.invite_code, r.changed) for r in O.assign_invite_codes(groups, seed=42).collect()}
    assert again == out


def test_invite_codes_on_tables(spark, sf001):
    out = jobs.assign_invite_codes(spark, sf001)
    groups = spark.read.parquet(f"{sf001}/game_groups.parquet")
    assert out.count() == groups.count()
    assert out.select("invite_code").distinct().count() == out.count()
    kept = out.filter(~F.col("changed")).join(groups.select("id", F.col("invite_code").alias("orig")), "id")
    assert kept.filter(F.col("invite_code") != F.col("orig")).count() == 0


def test_last_free_invite_code_is_handed_out(spark):
    groups = spark.createDataFrame([(i, "7" if i < 3 else None, None) for i in range(16)],
                                   "id long, invite_code string, created_at timestamp")
    out = O.assign_invite_codes(groups, digits=1, draws=1).collect()
    assert sorted(r.invite_code for r in out) == list("0123456789abcdef")


def test_text_after_the_json_object_makes_it_invalid(spark):
    rows = [('{"username":"x"}}',), ('{"username":"x"} {"a":1}',), ('{"username":"x"}, {"a":1}',), ('{"username":"x"}\n',)]
    got = spark.createDataFrame(rows, "m string").select(json_username("m").alias("u")).collect()
    assert [r.u for r in got] == [None, None, None, "x"]
