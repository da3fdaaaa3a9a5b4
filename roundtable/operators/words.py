"""The word bank: history of given words, coverage, seeded draws and the tiered pick.

Draws never pair every request with every bank word.  The bank is numbered 0..n-1 once
(``positions_within``); a request draws an offset ``k`` from a seeded hash and the k-th
word *not* in its excluded set is found by walking the sorted excluded positions, so a
request carries at most one array of the words it must avoid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import positions_within, seeded_index, stable_uuid
from .calls import member_pairs


def bank_positions(words: DataFrame) -> DataFrame:
    """Distinct bank word ids numbered 0..n-1: ``word_id, position, size``."""
    ids = words.filter(F.col("id").isNotNull()).select(F.col("id").alias("word_id")).distinct()
    return positions_within(ids, [], ["word_id"], position="position", size="size")


def bank_size(words: DataFrame) -> F.Column:
    """The number of distinct bank ids, as a scalar subquery usable in any expression."""
    return words.filter(F.col("id").isNotNull()).select(F.count_distinct("id")).scalar()


def word_history(rounds: DataFrame) -> DataFrame:
    """Per (group, word) given in word rounds: times used and first use."""
    return (rounds.filter((F.col("round_type") == "word") & F.col("group_id").isNotNull()
                          & F.col("word_id").isNotNull())
            .groupBy("group_id", "word_id")
            .agg(F.count(F.lit(1)).alias("times_used"), F.min("created_at").alias("first_used")))


def used_bank_words(rounds: DataFrame, words: DataFrame) -> DataFrame:
    """Distinct (group_id, word_id) of word rounds whose word is in the bank."""
    bank = words.filter(F.col("id").isNotNull()).select(F.col("id").alias("word_id")).distinct()
    used = (rounds.filter((F.col("round_type") == "word") & F.col("group_id").isNotNull()
                          & F.col("word_id").isNotNull())
            .select("group_id", "word_id").distinct())
    return used.join(bank, "word_id", "left_semi")


def unused_words(groups: DataFrame, words: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per group: bank words already given and words still unused."""
    used = used_bank_words(rounds, words).groupBy("group_id").agg(F.count(F.lit(1)).alias("used"))
    ids = groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    out = ids.join(used, "group_id", "left").withColumn("used", F.coalesce("used", F.lit(0).cast("long")))
    return out.select("group_id", "used", (bank_size(words) - F.col("used")).alias("unused"))


def seen_words(pairs: DataFrame, used: DataFrame, keep_words: bool = False) -> DataFrame:
    """Per user, the bank words given in any group they belong to.

    ``pairs`` are (group_id, user_id) memberships and ``used`` distinct (group_id,
    word_id).  Users merge the word lists of their groups, each bounded by the bank size.
    With ``keep_words`` every user gets the merged array ``words`` as well.
    """
    per_group = used.groupBy("group_id").agg(F.collect_list("word_id").alias("_words"))
    joined = pairs.join(per_group, "group_id", "left")
    merged = joined.groupBy("user_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("_words", F.array().cast("array<bigint>")))))
        .alias("words"))
    merged = merged.withColumn("seen", F.size("words").cast("long"))
    return merged if keep_words else merged.drop("words")


def unseen_words(group_members: DataFrame, words: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per user: bank words met in any of their groups, and words never met.

    Users in one group take that group's count; only users in several need their word lists merged.
    """
    pairs, used = member_pairs(group_members), used_bank_words(rounds, words)
    users = pairs.groupBy("user_id").agg(F.min("group_id").alias("group_id"), F.count(F.lit(1)).alias("_groups"))
    counts = used.groupBy("group_id").agg(F.count(F.lit(1)).alias("_used"))
    alone = (users.filter("_groups = 1").join(counts, "group_id", "left")
             .select("user_id", F.coalesce("_used", F.lit(0)).alias("seen")))
    several = pairs.join(users.filter("_groups > 1").select("user_id"), "user_id", "left_semi")
    seen = alone.unionByName(seen_words(several, used).select("user_id", "seen"))
    return seen.select("user_id", "seen", (bank_size(words) - F.col("seen")).alias("unseen"))


def seeded_word_draw(groups: DataFrame, words: DataFrame, seed: int = 42) -> DataFrame:
    """One bank word per group, drawn uniformly with ``seed``; the same on every run."""
    bank = bank_positions(words)
    ids = groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    drawn = ids.withColumn("_k", seeded_index(seed, bank_size(words), "group_id"))
    return (drawn.join(bank.select("word_id", F.col("position").alias("_k")), "_k", "left")
            .select("group_id", "word_id"))


def _kth_not_excluded(k: F.Column, excluded_sorted: F.Column) -> F.Column:
    """The k-th (0-based) position not in ``excluded_sorted`` (ascending, distinct)."""
    return F.aggregate(excluded_sorted, k, lambda acc, e: F.when(e <= acc, acc + 1).otherwise(acc))


def _empty_ids() -> F.Column:
    return F.array().cast("array<bigint>")


def history_exclusions(requests: DataFrame, group_members: DataFrame, words: DataFrame, rounds: DataFrame,
                       caller_history: bool = True) -> tuple[DataFrame, DataFrame]:
    """Attach to each request the bank positions its tiers must avoid.

    ``_e2`` holds the positions of words given in the request's group; with
    ``caller_history`` ``_e1`` holds those given in any group the actor belongs to (else
    it is empty).  Returns the requests with both arrays and the bank as
    ``word_id, position``.
    """
    pos = bank_positions(words).select("word_id", "position")
    used = (used_bank_words(rounds, words).join(pos, "word_id")
            .select("group_id", F.col("position").alias("word_id")))
    used_by_group = used.groupBy("group_id").agg(F.collect_list("word_id").alias("_e2"))
    df = (requests.join(used_by_group, "group_id", "left")
          .withColumn("_e2", F.coalesce("_e2", _empty_ids())))
    if caller_history:
        actors = requests.select(F.col("actor_id").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()
        actor_pairs = member_pairs(group_members).join(actors, "user_id", "left_semi")
        seen_by_actor = seen_words(actor_pairs, used, keep_words=True).select(
            F.col("user_id").alias("actor_id"), F.col("words").alias("_e1"))
        df = df.join(seen_by_actor, "actor_id", "left").withColumn("_e1", F.coalesce("_e1", _empty_ids()))
    else:
        df = df.withColumn("_e1", _empty_ids())
    return df, pos


def draw_from_tiers(df: DataFrame, pos: DataFrame, n: F.Column, seed: int, draw_key: list[str],
                    caller_history: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Draw one word per row from its first non-empty tier.

    ``df`` carries ``_e1`` and ``_e2`` (bank positions to avoid, any order, duplicates
    allowed).  Tier 1 avoids ``_e1`` (only with ``caller_history``), tier 2 avoids
    ``_e2``, tier 3 is the whole bank of size ``n``.  The draw is keyed by the seed and
    ``draw_key`` columns.  Output: ``keep`` columns plus ``tier`` and ``word_id``.
    """
    df = (df.withColumn("_e1", F.array_sort(F.array_distinct("_e1")))
          .withColumn("_e2", F.array_sort(F.array_distinct("_e2")))
          .withColumn("_n1", n - F.size("_e1")).withColumn("_n2", n - F.size("_e2")))
    tier = F.when(F.col("_n2") > 0, F.lit(2)).otherwise(F.lit(3))
    if caller_history:
        tier = F.when(F.col("_n1") > 0, F.lit(1)).otherwise(tier)
    df = df.withColumn("tier", tier.cast("int"))
    size = F.when(F.col("tier") == 1, F.col("_n1")).when(F.col("tier") == 2, F.col("_n2")).otherwise(n)
    excluded = F.when(F.col("tier") == 1, F.col("_e1")).when(F.col("tier") == 2, F.col("_e2")).otherwise(_empty_ids())
    df = df.withColumn("_k", seeded_index(seed, size, *draw_key))
    df = df.withColumn("_pos", _kth_not_excluded(F.col("_k"), excluded))
    picked = df.join(pos.select(F.col("word_id"), F.col("position").alias("_pos")), "_pos", "left")
    keep = keep if keep is not None else [c for c in df.columns if not c.startswith("_") and c != "tier"]
    return picked.select(*keep, "tier", "word_id")


def tiered_pick(requests: DataFrame, group_members: DataFrame, words: DataFrame, rounds: DataFrame,
                seed: int = 42, caller_history: bool = True) -> DataFrame:
    """Pick a word per request from the first non-empty tier, uniformly with ``seed``.

    ``requests`` has ``group_id, actor_id`` (one row per group).  Tier 1: bank words
    never given in any group the actor belongs to; tier 2: bank words never given in
    this group; tier 3: the whole bank.  Without ``caller_history`` tier 1 is skipped.
    Output adds ``tier`` and ``word_id``; both are NULL-free unless the bank is empty
    (then ``word_id`` is NULL and ``tier`` is 3).
    """
    df, pos = history_exclusions(requests, group_members, words, rounds, caller_history)
    return draw_from_tiers(df, pos, bank_size(words), seed, ["group_id", "actor_id"], caller_history,
                           keep=list(requests.columns))


def load_word_bank(words: DataFrame) -> DataFrame:
    """Status of each incoming word row: loaded, null_word, or duplicate_word (a smaller id has it)."""
    firsts = (words.filter(F.col("word").isNotNull()).groupBy("word")
              .agg(F.min("id").alias("_first")))
    joined = words.join(firsts, "word", "left")
    status = (F.when(F.col("word").isNull(), F.lit("null_word"))
              .when(F.col("id") == F.col("_first"), F.lit("loaded"))
              .otherwise(F.lit("duplicate_word")))
    return joined.select("id", "word", status.alias("status"), "definition", "example_sentence")


def assign_ids(words: DataFrame, seed: int = 42) -> DataFrame:
    """A stable UUID per distinct non-null word, derived from the seed and the word text."""
    distinct = words.filter(F.col("word").isNotNull()).select("word").distinct()
    return distinct.select("word", stable_uuid(seed, "word").alias("uid"))
