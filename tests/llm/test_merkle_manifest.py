"""Merkle proofs against a tree built level by level in plain Python."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roundtable.llm.merkle_manifest import addresses, digest, fold, prove, siblings_digest

rng = random.Random(3)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, i):
    for level in tree[:-1]:
        yield i % 2, level[i ^ 1] if i ^ 1 < len(level) else ""
        i //= 2


def model(rows):
    groups = collections.defaultdict(list)
    for i, lang, text in rows:
        groups[lang].append((i is not None, i or 0, leaf(i, lang, text), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in sorted(groups[g])]) for g in names]
    top = levels([t[-1][0] for t in trees])
    for at, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(sorted(groups[name])):
            proof = [s for _, s in (*siblings(tree, i), *siblings(top, at))]
            yield row[3], row[2], tree[-1][0], top[-1][0], sha(*proof)


@pytest.fixture(scope="module")
def rows():
    out = [(i if i % 40 else None, rng.choice(["en", "en", "en", "de", None, "éé"]), f"text {rng.random()}")
           for i in range(333)]
    return out + [(7, "en", "again"), (9, "en", None), (9, "en", None), (500, "alone", ""), (501, "en", "é" * 100_000)]


@pytest.mark.parametrize("height", [1, 3, 12])
def test_equals_a_tree_built_in_one_piece(spark, rows, height):
    docs = (spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
            .withColumn("leaf", digest("doc_id", "lang", "text")).withColumns({"tree": F.lit(1), "node": F.lit("x")}))
    found = prove(docs, "lang", "doc_id", height=height)
    got = found.select("doc_id", "leaf", "subroot", "root", siblings_digest()).collect()
    assert sorted(map(tuple, got), key=str) == sorted(model(rows), key=str)
    assert found.filter(fold("leaf") != F.col("root")).isEmpty()
    assert found.filter(fold(F.sha2(F.col("leaf").cast("binary"), 256)) == F.col("root")).isEmpty()


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", "ab")], "doc_id long, lang string, leaf string")
    row = prove(one, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])
    assert prove(one.limit(0), "lang", "doc_id").collect() == []


def test_subtrees_lie_together():
    assert addresses(4) == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    assert sorted(a for level in addresses(11) for a in level) == list(range(2 ** 11 - 1))
