"""The valid snapshot against a model that inserts one row at a time."""

import os

import pytest
from pyspark.sql import functions as F

from roundtable.operators import quality as Q
from roundtable.operators import snapshot
from roundtable.operators.snapshot import FILL_ORDER, admit
from roundtable.plans import onboarding, quality
from roundtable.sources import Tables
from roundtable.sources.schemas import DOMAINS, FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS


def insert_in_turn(rows, table, ids):
    """Refused ``(table, first column, reason)`` of ``rows`` (dicts); ``ids`` gains the accepted ids."""
    taken, refused, ids[table] = set(), [], set()
    for row in sorted(rows, key=lambda r: [(v is not None, v) for v in r.values()]):
        keys = {(name, *(row[k] for k in cols)) for name, cols in UNIQUE_KEYS[table]
                if all(row[k] is not None for k in cols)}
        if any(row[c] is None for c in REQUIRED[table]):
            reason = "not_null"
        elif table == "rounds" and any(row[c] is not None and row[c] not in ok for c, ok in DOMAINS.items()):
            reason = "domain"
        elif keys & taken:
            reason = "unique"
        elif any(row[c] is not None and row[c] not in ids["profiles" if parent == "users" else parent]
                 for child, c, parent in FOREIGN_KEYS if child == table):
            reason = "foreign_key"
        else:
            taken |= keys
            ids[table].add(next(iter(row.values())))
            continue
        refused.append((table, next(iter(row.values())), reason))
    return refused


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_snapshot_equals_inserts_in_turn(spark, data_root, tmp_path, name):
    data_dir = os.path.join(data_root, name)
    got = quality.valid_game_snapshot(spark, data_dir, str(tmp_path))
    t = Tables(spark, data_dir)
    tables = {n: t[n] for n in FILL_ORDER}
    new = onboarding.provision_profiles(spark, data_dir).filter("status = 'accepted'")
    tables["profiles"] = t.profiles.unionByName(new.select("id", "username", "created_at"))
    tables["rounds"] = t.rounds.withColumns({"round_type": F.coalesce("round_type", F.lit("word")),
                                             "round_date": F.coalesce("round_date", F.to_date("created_at"))})
    want, ids = [], {}
    for n in FILL_ORDER:
        want += insert_in_turn([r.asDict() for r in tables[n].collect()], n, ids)
    assert ordered(got.collect()) == ordered(want) and want

    kept = {n: spark.read.parquet(str(tmp_path / "snapshot" / n)) for n in FILL_ORDER}
    assert all(kept[n].columns == t[n].columns for n in FILL_ORDER)
    assert Q.all_violations(kept | {"signups": t.signups.limit(0)}).isEmpty()
    assert sum(df.count() for df in kept.values()) + len(want) == sum(df.count() for df in tables.values())


def test_conflicts_over_two_keys_are_settled_in_order(spark):
    # Row 2 loses its word to row 1, which leaves its id free for the next row with id 2, and so on.
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d"), (4, "e"), (5, None), (6, "f"), (6, "f")]
    table = spark.createDataFrame([(i, w, "meaning", None) for i, w in rows],
                                  "id long, word string, definition string, example_sentence string")
    accepted, refused = admit(table, "words", {})
    assert ordered(accepted.select("id", "word").collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (6, "f")]
    assert ordered(refused.collect()) == ordered(insert_in_turn([r.asDict() for r in table.collect()], "words", {}))


@pytest.mark.parametrize("longest", [2000, 5])
def test_long_chains_of_conflicts_take_few_passes(spark, monkeypatch, longest):
    passes = []
    take_firsts = snapshot._take_firsts
    monkeypatch.setattr(snapshot, "_take_firsts", lambda *a: passes.append(1) or take_firsts(*a))
    monkeypatch.setattr(snapshot, "CHAIN", longest)
    # Neighbours share their id and their word in turn: 1 a, 1 b, 2 b, 2 c, 3 c ...
    rows = [(i // 2, f"word {(i + 1) // 2:04}", "meaning", None) for i in range(1000 if longest > 1000 else 12)]
    table = spark.createDataFrame(rows, "id long, word string, definition string, example_sentence string")
    accepted, refused = admit(table, "words", {})
    assert ordered(refused.collect()) == ordered(insert_in_turn([r.asDict() for r in table.collect()], "words", {}))
    # A pass takes two rows off a chain: 12 rows are down to 4 after four passes.
    assert accepted.count() == len(rows) / 2 and len(passes) == (1 if longest > 1000 else 4)
