"""Helpers shared by the jobs: output folders and the reference SQL that states job results."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources import write_snapshot

# Window of activity the reports cover (inclusive).
WINDOW_START = "2026-10-01"
WINDOW_END = "2026-12-29"


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, job)


def write(df: DataFrame, out: str, name: str, partition_by: list[str] | None = None,
          mode: str = "errorifexists") -> DataFrame:
    """Write one output table of a job below ``out`` and return it read back."""
    return write_snapshot(df, os.path.join(out, name), partition_by=partition_by, mode=mode)


def sql_text(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what the job ``name`` returns, over views named
    after the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
