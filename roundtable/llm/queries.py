"""The operators applied to whole tables; every function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import find_contained
from .embedding_duplicates import near_duplicate_vectors
from .html_text import extract_main_text
from .importance_sampling import resample
from .language_id import identify_languages, train_languages
from .language_model import corpus_counts, score_texts
from .merkle_manifest import digest, fold, prove, siblings_digest
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .quality import grade_documents, train_grades
from .repeated_passages import remove_repeats
from .sharding import assign_shards


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """A document's part by the checksum of its id; part 2 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, on four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4)


def graded(labels: DataFrame) -> DataFrame:
    """Quality and toxicity labels as one ordered grade: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough for training."""
    docs = _table(spark, data_dir, "documents")
    return grade_documents(docs, train_grades(docs, graded(_table(spark, data_dir, "labels"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    found = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share contained."""
    return find_contained(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, and the slots where they stand."""
    return (mix_sources(_table(spark, data_dir, "documents"))
            .groupBy("number", "row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("slot")).alias("slots"))
            .select("doc_id", "size", "source_size", "target", "taken", "slots"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more is added."""
    return assign_shards(_table(spark, data_dir, "documents"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-copies among all embeddings of equal label."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline score of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(7) == 2
    scores = score_texts(docs, corpus_counts(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth drawn to resemble the benchmark."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest tree over all documents by language, and a check that finds documents changed since.

    For the check, one document in seven counts as changed: its length is one more than stored.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = _table(spark, data_dir, "documents").withColumn("leaf", digest(*fields))
    seen = F.when(changed, digest(*fields[:3], F.col("n_chars") + 1, "text")).otherwise(F.col("leaf"))
    proven = prove(docs.select("doc_id", "lang", "leaf", seen.alias("seen")), "lang", "doc_id")
    return (proven.select("doc_id", "leaf", "subroot", "root", siblings_digest().alias("proof_sha256"),
                          fold("seen").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left without that."""
    return (remove_repeats(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
