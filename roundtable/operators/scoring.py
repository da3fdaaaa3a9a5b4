"""Vote scoring, leaderboards and round completion.

Scoring rules of the game: two points to the author of a fake definition for every voter
it fools, one point to every voter who picks the real definition.  A voter's vote in a
round is their earliest one (by ``created_at``, NULLs last, then ``id``); it counts when it
names an existing round and a submission of that same round written by someone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .calls import member_pairs

FOOL_POINTS = 2
GUESS_POINTS = 1


def earliest_per(df: DataFrame, keys: list[str], ts_col: str, id_col: str, keep: list[str]) -> DataFrame:
    """The row with the earliest ``ts_col`` (NULLs last), then smallest ``id_col``, per key.

    Implemented as a grouped minimum of a struct: partial aggregation on the map side
    keeps a hot key from shipping all of its rows to one task.
    """
    order = F.struct(F.col(ts_col).isNull().alias("_n"), F.col(ts_col).alias("_t"), F.col(id_col).alias("_i"),
                     *[F.col(c).alias(f"_k_{c}") for c in keep])
    return (df.groupBy(*keys).agg(F.min(order).alias("_e"))
            .select(*keys, F.col("_e._i").alias(id_col), F.col("_e._t").alias(ts_col),
                    *[F.col(f"_e._k_{c}").alias(c) for c in keep]))


def counted_votes(votes: DataFrame, submissions: DataFrame, rounds: DataFrame) -> DataFrame:
    """The votes that score: ``round_id, voter_id, vote_id, submission_id, author_id,
    is_truth, group_id, word_id, round_type``.

    ``is_truth`` is true only for a submission marked true; NULL counts as a fake.
    """
    first = earliest_per(votes, ["round_id", "voter_id"], "created_at", "id", ["submission_id"])
    return score_votes(first, submissions, rounds)


def score_votes(first: DataFrame, submissions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Of the given votes (one per round and voter: ``round_id, voter_id, id,
    submission_id``), those that score, with their round and the submission's author.

    A vote scores when its round exists and it names a submission of that same round
    written by someone else.
    """
    r = rounds.select(F.col("id").alias("_rid"), "group_id", "word_id", "round_type")
    s = submissions.select(F.col("id").alias("_sid"), F.col("round_id").alias("_sround"),
                           F.col("user_id").alias("author_id"),
                           F.coalesce(F.col("is_truth"), F.lit(False)).alias("is_truth"))
    return (first.join(r, F.col("round_id") == F.col("_rid"))
            .join(s, (F.col("submission_id") == F.col("_sid")) & (F.col("round_id") == F.col("_sround")))
            .filter(F.col("voter_id") != F.col("author_id"))
            .select("round_id", "voter_id", F.col("id").alias("vote_id"), "submission_id", "author_id", "is_truth",
                    "group_id", "word_id", "round_type"))


def score_rows(counted: DataFrame) -> DataFrame:
    """Each counted vote as one score row ``group_id, user_id, fools, correct_guesses``: a
    fooled voter credits the fake's author, a right guess credits the voter.  One
    projection, so the votes are read and deduplicated once."""
    truth = F.col("is_truth")
    return counted.select(
        "group_id",
        F.when(truth, F.col("voter_id")).otherwise(F.col("author_id")).alias("user_id"),
        F.when(truth, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("fools"),
        F.when(truth, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("correct_guesses"))


def fool_points(counted: DataFrame) -> DataFrame:
    """Per round and author of a fake: fooled voters and points (2 each)."""
    return (counted.filter(~F.col("is_truth"))
            .groupBy("group_id", "round_id", "author_id").agg(F.count(F.lit(1)).alias("fools"))
            .withColumn("points", F.col("fools") * FOOL_POINTS))


def guess_points(counted: DataFrame) -> DataFrame:
    """One row per voter who picked the real definition, worth one point."""
    return counted.filter(F.col("is_truth")).select("group_id", "round_id", "voter_id",
                                                    F.lit(GUESS_POINTS).cast("long").alias("points"))


def who_fooled_whom(counted: DataFrame) -> DataFrame:
    """Pairs of author and the voter their fake fooled, per round."""
    return counted.filter(~F.col("is_truth")).select("group_id", "round_id", "voter_id", "author_id")


def score_totals(counted: DataFrame, group_members: DataFrame) -> DataFrame:
    """Per (group, user): fools, correct guesses and total points; members without points get zeros.

    One union of the score rows and the membership list followed by a single partially
    aggregated group-by: no join between the scores and the membership list.
    """
    zero = F.lit(0).cast("long")
    members = (group_members.filter(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
               .select("group_id", "user_id", zero.alias("fools"), zero.alias("correct_guesses")))
    totals = (score_rows(counted).unionByName(members)
              .groupBy("group_id", "user_id")
              .agg(F.sum("fools").alias("fools"), F.sum("correct_guesses").alias("correct_guesses")))
    return totals.select("group_id", "user_id",
                         (F.col("fools") * FOOL_POINTS + F.col("correct_guesses") * GUESS_POINTS).alias("total_points"),
                         "fools", "correct_guesses")


def rank_within(df: DataFrame, key: str, value: str, rank_col: str = "standing") -> DataFrame:
    """``rank()`` of ``value`` descending within ``key`` (ties share, the next skips).

    The rank is 1 plus the number of rows of the key with a larger value.  It is taken
    from a table of counts per distinct (key, value), so even a group with millions of
    players is ranked without sorting all of its rows in one task.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(key).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col(key).alias("_rk"), F.col(value).alias("_rv"),
                          (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return (df.join(ranks, F.col(key).eqNullSafe(F.col("_rk")) & F.col(value).eqNullSafe(F.col("_rv")))
            .drop("_rk", "_rv"))


def leaderboard(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score totals ranked within each group, with the player's username."""
    names = profiles.select(F.col("id").alias("user_id"), "username")
    ranked = rank_within(totals, "group_id", "total_points")
    return ranked.join(names, "user_id", "left").select(
        "group_id", "user_id", "username", "total_points", "fools", "correct_guesses", "standing")


def round_summary(rounds: DataFrame, submissions: DataFrame, counted: DataFrame) -> DataFrame:
    """Per word round: definitions, true definitions, counted votes, correct guesses, fooling votes."""
    word_rounds = rounds.filter(F.col("round_type") == "word").select(F.col("id").alias("round_id"), "group_id")
    subs = submissions.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("is_truth")).alias("truth_submissions"))
    votes = counted.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("counted_votes"), F.count_if(F.col("is_truth")).alias("correct_guesses"),
        F.count_if(~F.col("is_truth")).alias("fooled"))
    zero = F.lit(0).cast("long")
    return (word_rounds.join(subs, "round_id", "left").join(votes, "round_id", "left")
            .select("round_id", "group_id",
                    *[F.coalesce(c, zero).alias(c) for c in ("submissions", "truth_submissions", "counted_votes",
                                                            "correct_guesses", "fooled")]))


def group_member_counts(group_members: DataFrame) -> DataFrame:
    return member_pairs(group_members).groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))


def _members_acting(rows: DataFrame, user_col: str, rounds_of_type: DataFrame,
                    group_members: DataFrame) -> DataFrame:
    """Distinct (round_id, user) where the user is a current member of the round's group."""
    acted = (rows.filter(F.col("round_id").isNotNull() & F.col(user_col).isNotNull())
             .select("round_id", F.col(user_col).alias("user_id")).distinct()
             .join(rounds_of_type, "round_id"))
    return acted.join(member_pairs(group_members), ["group_id", "user_id"], "left_semi")


def word_round_completion(rounds: DataFrame, group_members: DataFrame, submissions: DataFrame,
                          votes: DataFrame) -> DataFrame:
    """A word round is complete when every current member has submitted and voted."""
    word_rounds = rounds.filter(F.col("round_type") == "word").select(F.col("id").alias("round_id"), "group_id")
    submitted = (_members_acting(submissions, "user_id", word_rounds, group_members)
                 .groupBy("round_id").agg(F.count(F.lit(1)).alias("submitted")))
    voted = (_members_acting(votes, "voter_id", word_rounds, group_members)
             .groupBy("round_id").agg(F.count(F.lit(1)).alias("voted")))
    zero = F.lit(0).cast("long")
    out = (word_rounds.join(group_member_counts(group_members), "group_id", "left")
           .join(submitted, "round_id", "left").join(voted, "round_id", "left")
           .select("round_id", "group_id", F.coalesce("members", zero).alias("members"),
                   F.coalesce("submitted", zero).alias("submitted"), F.coalesce("voted", zero).alias("voted")))
    return out.withColumn("complete", (F.col("members") > 0) & (F.col("submitted") == F.col("members"))
                          & (F.col("voted") == F.col("members")))


def advance_phases(rounds: DataFrame, group_members: DataFrame, submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """``rounds`` with their new ``phase`` and the ``old_phase`` they had.

    A round moves from submitting to voting once every current member has submitted, and from
    voting to results once all have voted; it may take both steps at once.  Reviews, rounds of
    groups without members and phases of any other text stay as they are.
    """
    asked = ~F.col("round_type").eqNullSafe("review")
    keys = rounds.filter(asked).select(F.col("id").alias("round_id"), "group_id").dropna().distinct()
    acted = [_members_acting(rows, user, keys, group_members).groupBy("round_id", "group_id")
             .agg(F.count(F.lit(1)).alias(name))
             for rows, user, name in ((submissions, "user_id", "_wrote"), (votes, "voter_id", "_voted"))]
    done = (acted[0].join(acted[1], ["round_id", "group_id"], "full")
            .join(group_member_counts(group_members), "group_id")
            .select(F.col("round_id").alias("id"), "group_id", (F.col("_wrote") == F.col("members")).alias("_wrote"),
                    (F.col("_voted") == F.col("members")).alias("_voted")))
    voting = F.when(asked & (F.col("phase") == "submitting") & F.col("_wrote"), "voting").otherwise(F.col("phase"))
    return (rounds.join(done, ["id", "group_id"], "left").withColumns({"old_phase": F.col("phase"), "phase": voting})
            .withColumn("phase", F.when(asked & (F.col("phase") == "voting") & F.col("_voted"), "results")
                        .otherwise(F.col("phase")))
            .select(*rounds.columns, "old_phase"))


def review_round_completion(rounds: DataFrame, group_members: DataFrame, reviews: DataFrame) -> DataFrame:
    """A review round is complete when every current member has a result; scores are summed
    over each member's earliest result."""
    review_rounds = rounds.filter(F.col("round_type") == "review").select(F.col("id").alias("round_id"),
                                                                         "group_id")
    first = earliest_per(reviews.filter(F.col("round_id").isNotNull() & F.col("user_id").isNotNull()),
                         ["round_id", "user_id"], "completed_at", "id", ["score", "total"])
    by_members = (first.join(review_rounds, "round_id")
                  .join(member_pairs(group_members), ["group_id", "user_id"], "left_semi")
                  .groupBy("round_id").agg(F.count(F.lit(1)).alias("finished"),
                                           F.sum("score").alias("score_sum"), F.sum("total").alias("total_sum")))
    zero = F.lit(0).cast("long")
    out = (review_rounds.join(group_member_counts(group_members), "group_id", "left")
           .join(by_members, "round_id", "left")
           .select("round_id", "group_id", F.coalesce("members", zero).alias("members"),
                   F.coalesce("finished", zero).alias("finished"),
                   F.coalesce(F.col("score_sum").cast("long"), zero).alias("score_sum"),
                   F.coalesce(F.col("total_sum").cast("long"), zero).alias("total_sum")))
    return out.withColumn("complete", (F.col("members") > 0) & (F.col("finished") == F.col("members")))


def review_scores(rounds: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per review round: results recorded (each player's earliest), perfect results, invalid
    results (no questions, or a score outside 0..total) and the mean accuracy of valid ones."""
    review_rounds = (rounds.filter((F.col("round_type") == "review") & F.col("id").isNotNull())
                     .select(F.col("id").alias("round_id"), "group_id"))
    first = earliest_per(reviews.filter(F.col("round_id").isNotNull() & F.col("user_id").isNotNull()),
                         ["round_id", "user_id"], "completed_at", "id", ["score", "total"])
    valid = (F.col("total") > 0) & (F.col("score") >= 0) & (F.col("score") <= F.col("total"))
    per_round = first.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(valid & (F.col("score") == F.col("total"))).alias("perfect"),
        F.count_if(~valid).alias("invalid"),
        F.avg(F.when(valid, F.col("score") / F.col("total"))).alias("mean_accuracy"))
    zero = F.lit(0).cast("long")
    return review_rounds.join(per_round, "round_id", "left").select(
        "round_id", "group_id", *[F.coalesce(c, zero).alias(c) for c in ("results", "perfect", "invalid")],
        "mean_accuracy")


def player_career_stats(group_members: DataFrame, submissions: DataFrame, votes: DataFrame,
                        counted: DataFrame) -> DataFrame:
    """Per player across all groups: groups joined, definitions, counted votes, fooled players, correct guesses."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    cols = ["memberships", "definitions", "votes_counted", "fooled_others", "correct_guesses"]

    def part(df, user, **values):
        return df.select(F.col(user).alias("user_id"), *[values.get(c, zero).alias(c) for c in cols])

    groups = (group_members.filter(F.col("user_id").isNotNull() & F.col("group_id").isNotNull())
              .select("user_id", "group_id").distinct())
    parts = [
        part(groups, "user_id", memberships=one),
        part(group_members.filter(F.col("user_id").isNotNull()), "user_id"),
        part(submissions.filter(F.col("user_id").isNotNull()), "user_id", definitions=one),
        part(votes.filter(F.col("voter_id").isNotNull()), "voter_id"),
    ]
    # Each counted vote credits its voter and, when it fell for a fake, the fake's author:
    # one pass over the counted votes instead of one per credited role.
    fake = ~F.col("is_truth")
    credits = F.explode(F.array(
        F.struct(F.col("voter_id").alias("user_id"), zero.alias("memberships"), zero.alias("definitions"),
                 one.alias("votes_counted"), zero.alias("fooled_others"),
                 F.col("is_truth").cast("long").alias("correct_guesses")),
        F.struct(F.when(fake, F.col("author_id")).alias("user_id"), zero.alias("memberships"),
                 zero.alias("definitions"), zero.alias("votes_counted"), one.alias("fooled_others"),
                 zero.alias("correct_guesses"))))
    parts.append(counted.select(credits.alias("_c")).select("_c.user_id", *[f"_c.{c}" for c in cols])
                 .filter(F.col("user_id").isNotNull()))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in cols])


def word_difficulty(words: DataFrame, rounds: DataFrame, counted: DataFrame) -> DataFrame:
    """Per bank word: word rounds that used it, counted votes in them, correct guesses and their share."""
    bank = words.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("word").alias("word"))
    used = (rounds.filter((F.col("round_type") == "word") & F.col("word_id").isNotNull())
            .groupBy("word_id").agg(F.count(F.lit(1)).alias("rounds_used")))
    votes = (counted.filter((F.col("round_type") == "word") & F.col("word_id").isNotNull())
             .groupBy("word_id").agg(F.count(F.lit(1)).alias("counted_votes"),
                                     F.count_if(F.col("is_truth")).alias("correct_guesses")))
    zero = F.lit(0).cast("long")
    out = (bank.select(F.col("id").alias("word_id"), "word")
           .join(used, "word_id", "left").join(votes, "word_id", "left")
           .select("word_id", "word", F.coalesce("rounds_used", zero).alias("rounds_used"),
                   F.coalesce("counted_votes", zero).alias("counted_votes"),
                   F.coalesce("correct_guesses", zero).alias("correct_guesses")))
    return out.withColumn("correct_share", F.when(F.col("counted_votes") > 0,
                                                  F.col("correct_guesses") / F.col("counted_votes")))
