"""Integrity checks of the game tables, re-aimed as data-quality jobs.

Parquet enforces no constraints, so every check returns the violating rows with the rule
they break.  Each check is a single aggregation or anti join per rule; results of all
rules are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.schemas import DOMAINS, FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS
from .components import written


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unique_keys(df: DataFrame, table: str) -> DataFrame:
    """One row per table row and unique constraint whose key columns are all filled."""
    keys = [F.when(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in columns]),
                   F.struct(F.lit(name).alias("constraint_name"),
                            F.array(*[F.col(k).cast("string") for k in columns]).alias("key")))
            for name, columns in UNIQUE_KEYS[table]]
    return df.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_id"),
                     F.inline(F.array_compact(F.array(*keys))))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL key values occur in another row of the same table.

    Each table is scanned once, and its keys are stored as rows of (constraint, key).  All of them are
    then counted in one shuffle with partial sums, and the rows of repeated keys are picked by a
    join that can split a key held by many rows.
    """
    keyed = _union([_unique_keys(tables[table], table) for table in UNIQUE_KEYS])
    keyed = written(keyed, new_output_dir(keyed.sparkSession, "unique-keys"))
    repeated = keyed.groupBy("constraint_name", "key").count().filter("count > 1")
    return (keyed.join(repeated, ["constraint_name", "key"], "left_semi")
            .select("table_name", "constraint_name", "row_id"))


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and required column that is NULL in it (one pass per table)."""
    frames = []
    for table, columns in REQUIRED.items():
        df = tables[table]
        first = df.columns[0]
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        frames.append(df.select(F.col(first).cast("long").alias("row_id"), missing.alias("_missing"))
                      .filter(F.size("_missing") > 0)
                      .select(F.lit(table).alias("table_name"), F.explode("_missing").alias("column_name"),
                              "row_id"))
    return _union(frames)


def domain_violations(rounds: DataFrame) -> DataFrame:
    """Rounds whose phase or round type is outside the allowed values (exact text; NULL passes)."""
    frames = [rounds.filter(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)))
              .select(F.col("id").alias("round_id"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
              for c, allowed in DOMAINS.items()]
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """References whose non-NULL value matches no parent row, across every foreign key."""
    users = (tables["profiles"].select("id").unionByName(tables["signups"].select("id"))
             .filter(F.col("id").isNotNull()).distinct())
    frames = []
    for table, column, parent in FOREIGN_KEYS:
        df = tables[table]
        first = df.columns[0]
        parents = users if parent == "users" else tables[parent].select("id").filter(F.col("id").isNotNull())
        frames.append(df.filter(F.col(column).isNotNull())
                      .join(parents.select(F.col("id").alias(column)), column, "left_anti")
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              F.col(first).cast("long").alias("row_id"), F.col(column).cast("long").alias("missing_id")))
    return _union(frames)


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation as ``table_name, check_kind, rule, row_id``."""
    return _union([
        unique_violations(tables).select("table_name", F.lit("unique").alias("check_kind"),
                                         F.col("constraint_name").alias("rule"), "row_id"),
        null_violations(tables).select("table_name", F.lit("not_null").alias("check_kind"),
                                       F.col("column_name").alias("rule"), "row_id"),
        domain_violations(tables["rounds"]).select(F.lit("rounds").alias("table_name"),
                                                   F.lit("domain").alias("check_kind"),
                                                   F.col("column_name").alias("rule"),
                                                   F.col("round_id").alias("row_id")),
        orphan_rows(tables).select("table_name", F.lit("foreign_key").alias("check_kind"),
                                   F.col("column_name").alias("rule"), "row_id"),
    ])


def violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "check_kind", "rule").agg(F.count(F.lit(1)).alias("violations"))


def clean_table(df: DataFrame, table: str, violations: DataFrame) -> DataFrame:
    """The rows of ``table`` named by no violation (rows with a NULL first column are dropped)."""
    first = df.columns[0]
    bad = (violations.filter((F.col("table_name") == table) & F.col("row_id").isNotNull())
           .select(F.col("row_id").alias(first)).distinct())
    return df.filter(F.col(first).isNotNull()).join(bad, first, "left_anti")
