"""Integrity jobs: key, NULL, domain and reference checks, and the full audit with quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.onboarding import provision_profiles
from ..operators.rounds import backfill_round_date
from ..operators.snapshot import FILL_ORDER, admit
from ..session import shared_dir
from ..sources import Tables
from ..sources.schemas import GAME_TABLES
from .common import output_dir, write


def _tables(spark: SparkSession, data_dir: str, with_signups: bool = False) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    names = GAME_TABLES + (("signups",) if with_signups else ())
    return {name: t[name] for name in names}


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a primary or unique key of the game tables."""
    return Q.unique_violations(_tables(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in columns the game schema declares required."""
    return Q.null_violations(_tables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds whose phase or round type is outside the allowed values."""
    return Q.domain_violations(Tables(spark, data_dir).rounds)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that point to no existing parent row."""
    return Q.orphan_rows(_tables(spark, data_dir, with_signups=True))


def integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every check, write the quarantined rows and clean tables, and count violations per rule."""
    tables = _tables(spark, data_dir, with_signups=True)
    out = output_dir(spark, "integrity_audit", out_dir)
    violations = write(Q.all_violations(tables), out, "quarantine")
    for name in GAME_TABLES:
        write(Q.clean_table(tables[name], name, violations), out, f"clean/{name}")
    return Q.violation_counts(violations)


def valid_game_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the game tables without the rows that the game database would refuse; return those rows.

    New signups get their profiles first, and rounds without a type or date get the usual ones.
    """
    shared_dir(spark)
    tables = _tables(spark, data_dir, with_signups=True)
    out = output_dir(spark, "valid_game_snapshot", out_dir)
    new = provision_profiles(tables["signups"], tables["profiles"]).filter("status = 'accepted'")
    tables["profiles"] = tables["profiles"].unionByName(new.select("id", "username", "created_at"))
    tables["rounds"] = backfill_round_date(tables["rounds"]).drop("backfilled").withColumn(
        "round_type", F.coalesce("round_type", F.lit("word")))
    filled, refused = {}, []
    for name in FILL_ORDER:
        accepted, rest = admit(tables[name], name, filled)
        filled[name] = write(accepted, out, f"snapshot/{name}")
        refused.append(rest)
    return write(reduce(DataFrame.unionByName, refused), out, "refused")
