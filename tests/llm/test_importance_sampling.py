"""Importance resampling against a plain model that sorts all documents."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from roundtable.llm.importance_sampling import checksums, kth_key, resample

rng = random.Random(11)
BUCKETS = 500


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def bucket(word):
    return zlib.crc32(word.encode()) % BUCKETS


def model(docs, target, percent, min_words, seed):
    source = collections.Counter(bucket(w) for _, t in docs for w in words(t))
    wanted = collections.Counter(bucket(w) for t in target for w in words(t))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + BUCKETS) / ((source[b] + 1) * (t_all + BUCKETS))))
             for b in range(BUCKETS)]
    out = []
    for i, text in docs:
        found = words(text)
        weight = sum(gains[bucket(w)] for w in found) // len(found) if found else 0
        name = "" if i is None else i
        h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    fit = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for place, row in enumerate(fit[:len(fit) * percent // 100]):
        row[4] = place + 1
    return sorted(map(tuple, out), key=str)


def test_equals_a_full_sort(spark):
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(300)]
    docs = [(i if i % 60 else None, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))).title()) for i in range(500)]
    docs += [(1000, None), (1001, ""), (1002, "x" * 5000 + "-" + "long " * 30_000), (1003, docs[5][1]), (1004, docs[5][1])]
    target = [" ".join(rng.choices(vocabulary[:40], k=400)), None]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"id": F.lit("x"), "score": F.lit(1)})
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (0, 10, 100):
        got = resample(rows, wanted, percent, min_words=8, seed=3, buckets=BUCKETS)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect()), key=str) == model(docs, target, percent, 8, 3)


def test_repeated_rows_never_raise_the_number_drawn(spark):
    text = " ".join(["word"] * 20)
    rows = spark.createDataFrame([(1, text)] * 30, "doc_id long, text string")
    ranks = [r.rank for r in resample(rows, rows, 50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 16)) and len(ranks) == 30


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(rows.limit(0), rows).collect() == []
    assert resample(rows, rows.limit(0)).count() == 1


def test_kth_key_is_the_one_at_place_k(spark):
    values = [rng.randrange(200) for _ in range(700)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.struct("v").alias("key"))
    for k in (1, 2, 350, 699, 700):
        found = rows.limit(1).select(kth_key(rows, k, pivots=3, seed=k)).first()[0].v
        assert found == sorted(values)[k - 1]
    assert kth_key(rows, 0) is None and kth_key(rows, 701) is None


def test_checksums_of_short_long_and_empty_words():
    data = bytes(rng.randrange(256) for _ in range(3000))
    begin = np.arange(0, 2800, 7)
    end = begin + np.array([rng.choice([0, 1, 5, 63, 64, 65, 190]) for _ in begin])
    found = checksums(np.frombuffer(data, np.uint8), begin, end)
    assert found.tolist() == [zlib.crc32(data[b:e]) for b, e in zip(begin, end)]
