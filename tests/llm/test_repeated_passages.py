"""Removal of repeated passages against a count of every string of the given length."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from roundtable.llm.repeated_passages import LENGTH, remove_repeats

rng = random.Random(21)


def model(texts, length):
    raw = [(t or "").encode() for t in texts]
    times = collections.Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for text in raw:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def compare(spark, texts, length, **options):
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
            .withColumns({"key": F.lit(1), "id": F.lit("x"), "spans": F.lit(2)}))
    got = remove_repeats(docs, length, **options).collect()
    assert (collections.Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)
            == collections.Counter(model(texts, length)))


@pytest.mark.parametrize("length,letters", [(9, "ab"), (20, "aé"), (40, "abcdefghijkl")])
@pytest.mark.parametrize("crowd", [100_000, 3])
def test_equals_a_count_of_all_strings(spark, length, letters, crowd):
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(40)]
    passage = "".join(rng.choices(letters, k=60))
    texts += [t[:10] + passage + t[10:] for t in texts[:20]]
    texts += [None, "", "a" * 500, "ab" * 300, texts[3], texts[3], "unlike any other text here " * 1]
    compare(spark, texts, length, crowd=crowd)


def test_text_longer_than_a_segment(spark):
    long = "".join(rng.choices("abcdefgh", k=1_300_000))
    texts = [long, "x" * 150 + long[1_048_300:1_048_800] + "y" * 150, long[-LENGTH:], long[:LENGTH - 1]]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in got.drop("kept").collect()}
    assert found == {0: (700, 2), 1: (500, 1), 2: (200, 1), 3: (0, 0)}


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id string, text string")).collect() == []
