"""Word-bank jobs: history, coverage, seeded draws, bulk load and stable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import words as W
from ..sources import Tables
from .common import output_dir, write

SEED = 42


def word_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each group has been given, with how often and since when."""
    return W.word_history(Tables(spark, data_dir).rounds)


def unused_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: bank words given so far and words still unused."""
    t = Tables(spark, data_dir)
    return W.unused_words(t.game_groups, t.words, t.rounds)


def unseen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: bank words met in any of their groups and words never met."""
    t = Tables(spark, data_dir)
    return W.unseen_words(t.group_members, t.words, t.rounds)


def seeded_word_draw(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One bank word per group drawn uniformly with a seed, identical on every run."""
    t = Tables(spark, data_dir)
    return W.seeded_word_draw(t.game_groups, t.words, seed)


def load_word_bank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the word rows into an empty bank, keeping words unique; writes the bank and refusals."""
    decided = W.load_word_bank(Tables(spark, data_dir).words)
    out = output_dir(spark, "load_word_bank", out_dir)
    result = write(decided, out, "decisions")
    write(result.filter(F.col("status") == "loaded").select("id", "word", "definition", "example_sentence"),
          out, "words")
    write(result.filter(F.col("status") != "loaded").select("id", "word", F.col("status").alias("reason")),
          out, "refused_words")
    return result.select("id", "word", "status")


def assign_ids(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Stable UUID keys for bank words derived from the word text."""
    return W.assign_ids(Tables(spark, data_dir).words, seed)
