"""Jobs over votes and submissions: points, leaderboards, round results and completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import scoring as S
from ..sources import Tables
from .common import output_dir, write


def _counted(t: Tables) -> DataFrame:
    return S.counted_votes(t.votes, t.submissions, t.rounds)


def fool_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two points to the author of a fake definition for every voter it fooled, per round."""
    return S.fool_points(_counted(Tables(spark, data_dir))).select("group_id", "round_id", "author_id", "fools",
                                                                    "points")


def guess_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point to each voter who picked the real definition, per round."""
    return S.guess_points(_counted(Tables(spark, data_dir)))


def who_fooled_whom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round results as pairs of author and the voter their fake fooled."""
    return S.who_fooled_whom(_counted(Tables(spark, data_dir)))


def score_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per group and player: fools, correct guesses and total points; writes the scores table."""
    t = Tables(spark, data_dir)
    totals = S.score_totals(_counted(t), t.group_members)
    return write(totals, output_dir(spark, "score_totals", out_dir), "scores")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each group ranked by total points, ties sharing a standing."""
    t = Tables(spark, data_dir)
    return S.leaderboard(S.score_totals(_counted(t), t.group_members), t.profiles)


def round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word round: definitions, counted votes, correct guesses and fooling votes."""
    t = Tables(spark, data_dir)
    return S.round_summary(t.rounds, t.submissions, _counted(t))


def word_round_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every current member of the group has submitted and voted in each word round."""
    t = Tables(spark, data_dir)
    return S.word_round_completion(t.rounds, t.group_members, t.submissions, t.votes)


def review_round_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every current member has a result in each review round, with summed scores."""
    t = Tables(spark, data_dir)
    return S.review_round_completion(t.rounds, t.group_members, t.review_completions)


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player across all groups: groups, definitions, counted votes, players fooled, correct guesses."""
    t = Tables(spark, data_dir)
    return S.player_career_stats(t.group_members, t.submissions, t.votes, _counted(t))


def word_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank word: how often it was played and how often voters found the real definition."""
    t = Tables(spark, data_dir)
    return S.word_difficulty(t.words, t.rounds, _counted(t))
