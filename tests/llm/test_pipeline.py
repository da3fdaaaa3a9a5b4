"""The corpus pipeline on made-up documents with one case for every stage."""

import random
import uuid

import corpus_pipeline


def stored(spark, docs, folder):
    """A stage's result as the next stage gets it."""
    path = f"{folder}/{uuid.uuid4().hex}"
    docs.write.parquet(path)
    return spark.read.parquet(path)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(120)]
    item = " ".join(rng.choices(vocabulary, k=20))
    toxic = range(0, 120, 10)
    for i in toxic:
        texts[i] += " vilest hateful vilest"  # made-up insults
    texts[11] = texts[1]
    texts[12] += f" {item}"
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stored(spark, stage(spark, docs, folder), folder)
        assert left.columns == docs.columns
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, left))
        gone.append(before - after)
        docs = left
    assert gone == [set(toxic), {11}, {12}]
    final = corpus_pipeline.run(spark, folder)
    assert {r.shard for r in final.collect()} <= set(range(24))
    assert final.count() > len(after)  # the mix repeats documents


def test_rows_without_or_with_shared_ids_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(100)]
    item = " ".join(rng.choices(vocabulary, k=20))
    insult = " vilest hateful vilest"  # made-up insults
    rows = [(i, t + insult * (i % 10 == 0)) for i, t in enumerate(texts)]
    fresh = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(8)]
    bad = [(None, fresh[0] + insult), (None, f"{fresh[1]} {item}"), (None, texts[1]), (2, texts[2])]
    good = [(None, fresh[2]), (None, fresh[3]), (None, fresh[4]), (3, fresh[5]), (3, fresh[6])]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows + bad + good],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(100) if i != 3],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(spark, stage(spark, docs, folder), folder)
    left = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert left == sorted((i or 0, t) for i, t in [r for r in rows if r[0] % 10] + good)
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert len(left) < mixed.count() <= 2 * len(left)
    assert {r.text for r in mixed.collect()} <= {text for _, text in left}


def test_mix_is_stored_with_sources_interleaved(spark, tmp_path):
    rows = [(i, f"word{i} " * 1024, "en", f"s{i % 2}", 1) for i in range(160)]
    docs = stored(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
                  str(tmp_path))
    mixed = [r.source for r in stored(spark, corpus_pipeline.mix(spark, docs, str(tmp_path)).coalesce(1), str(tmp_path)).collect()]
    share = mixed.count("s0") / len(mixed)
    assert all(abs(mixed[:n].count("s0") - n * share) < 4 for n in range(len(mixed)))
