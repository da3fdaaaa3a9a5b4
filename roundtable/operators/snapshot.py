"""A snapshot of the game tables that meets every constraint of the schema at once.

Tables are filled parents first, rows in ascending order, as a database would take them: a row
is refused if it breaks a rule given the rows accepted before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import DOMAINS, FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS
from .components import connected_components

CHAIN = 2000  # rows linked by shared keys that one task settles

FILL_ORDER = ("profiles", "words", "game_groups", "group_members", "rounds", "submissions", "votes",
              "review_completions", "group_progress")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _by_key(rows: DataFrame, keys: tuple[str, ...], value: Column, name: str) -> tuple[DataFrame, Column]:
    """``value`` per non-NULL key of ``rows`` as column ``name``, and the condition that joins it to a row."""
    held = rows.select(*[F.col(f"row.{k}").alias(f"{name}_{k}") for k in keys], "row").dropna(
        subset=[f"{name}_{k}" for k in keys])
    found = held.groupBy(*[f"{name}_{k}" for k in keys]).agg(value.alias(name))
    return found, reduce(lambda a, b: a & b, [F.col(f"row.{k}") == F.col(f"{name}_{k}") for k in keys])


def _take_firsts(waiting: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``(winners, waiting)``: rows that come first for all of their keys, and those that share no key with one."""
    marked, late = waiting, []
    for name, keys in UNIQUE_KEYS[table]:
        first, same = _by_key(waiting, keys, F.min("row"), name)
        marked = marked.join(first, same, "left")
        late.append(F.coalesce(F.col(f"{name}._n") != F.col("row._n"), F.lit(False)))
    marked = marked.select("row", _any(late).alias("late")).checkpoint()
    winners = marked.filter(~F.col("late")).select("row")
    waiting = marked.filter("late").select("row")
    for name, keys in UNIQUE_KEYS[table]:
        waiting = waiting.join(*_by_key(winners, keys, F.count(F.lit(1)), name), "left_anti")
    return winners, waiting.checkpoint()


def _settle_chains(waiting: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``(winners, waiting)``: settles every set of rows linked by shared keys that has at most ``CHAIN`` rows.

    Such a set is taken in order, each row with the keys left by those before it.
    """
    # A key is known by the number of the first row that has it, and by its constraint.
    constraints, held = UNIQUE_KEYS[table], waiting
    for name, keys in constraints:
        held = held.join(*_by_key(waiting, keys, F.min("row._n"), name), "left")
    ids = F.array_compact(F.array(*[F.col(name) * len(constraints) + i for i, (name, _) in enumerate(constraints)]))
    held = held.select("row", F.col("row._n").alias("n"), ids.alias("ids")).checkpoint()
    links = held.select("n", F.explode("ids").alias("id")).select(
        "n", F.floor(F.col("id") / len(constraints)).cast("long").alias("first"))
    held = (held.join(connected_components(links, "n", "first").withColumnRenamed("id", "n"), "n", "left")
            .withColumn("component", F.coalesce("component", "n")))
    small = held.groupBy("component").count().filter(F.col("count") <= CHAIN).select("component")

    none = F.array().cast("array<long>")
    winners = F.aggregate(
        "rows", F.struct(none.alias("taken"), none.alias("winners")),
        lambda done, x: F.when(F.arrays_overlap(done.taken, x.ids), done).otherwise(F.struct(
            F.concat(done.taken, x.ids).alias("taken"), F.array_append(done.winners, x.row._n).alias("winners"))),
        lambda done: done.winners)
    settled = (held.join(small, "component").groupBy("component")
               .agg(F.array_sort(F.collect_list(F.struct("row", "ids"))).alias("rows"))
               .select(F.explode(winners).alias("n")))
    return (held.join(settled, "n", "left_semi").select("row").checkpoint(),
            held.join(small, "component", "left_anti").select("row").checkpoint())


def _first_come(waiting: DataFrame, table: str) -> DataFrame:
    """The rows that get in if each takes its keys unless an accepted earlier row has them.

    A row that comes first for all of its keys gets in, and rows that share a key with it are
    out, which settles most conflicts, those over a key of very many rows among them.  What remains are
    rows in conflict over different keys.  They are settled set by set; only sets of
    more than ``CHAIN`` rows start again, and every pass accepts at least their first row.
    """
    accepted = waiting.limit(0)
    while True:
        for step in (_take_firsts, _settle_chains):
            winners, waiting = step(waiting, table)
            accepted = accepted.unionByName(winners)
            if waiting.isEmpty():
                return accepted


def admit(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Fill ``table`` with ``rows``: ``(accepted rows, refused (table_name, row_id, reason))``.

    ``parents`` holds the accepted rows of the tables filled before.  The reason is the first that
    applies of not_null, domain, unique and foreign_key.  Rows are taken in order of their
    columns from left to right, NULL first; of equal rows one can get in.
    """
    reason = F.when(_any([F.col(c).isNull() for c in REQUIRED[table]]), "not_null")
    if table == "rounds":
        reason = reason.when(_any([~F.col(c).isin(*allowed) for c, allowed in DOMAINS.items()]), "domain")
    judged = rows.select(F.struct(*rows.columns, F.monotonically_increasing_id().alias("_n")).alias("row"),
                         reason.alias("reason"))
    orphan = []
    for _, column, parent in (key for key in FOREIGN_KEYS if key[0] == table):
        known = parents["profiles" if parent == "users" else parent].select(F.col("id").alias(f"_{column}"))
        judged = judged.join(known, F.col(f"row.{column}") == F.col(f"_{column}"), "left")
        orphan.append(F.col(f"row.{column}").isNotNull() & F.col(f"_{column}").isNull())
    judged = judged.select("row", "reason", _any(orphan).alias("orphan")).checkpoint()

    accepted = _first_come(judged.filter("reason IS NULL AND NOT orphan").select("row"), table)
    refused = judged.join(accepted.select(F.col("row._n").alias("_in")), F.col("row._n") == F.col("_in"), "left_anti")
    taken = []
    for name, keys in UNIQUE_KEYS[table]:
        refused = refused.join(*_by_key(accepted, keys, F.min("row"), name), "left")
        taken.append(F.coalesce(F.col(name) < F.col("row"), F.lit(False)))
    return accepted.select("row.*").select(*rows.columns), refused.select(
        F.lit(table).alias("table_name"), F.col(f"row.{rows.columns[0]}").alias("row_id"),
        F.coalesce("reason", F.when(_any(taken), "unique").otherwise("foreign_key")).alias("reason"))
