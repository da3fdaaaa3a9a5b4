"""Strict readers for the game tables and writers for snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from .schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table's columns or types differ from its declaration."""


def _shape(dtype) -> str:
    # Nullability is not part of the contract of a file; names and types are.
    if isinstance(dtype, ArrayType):
        return f"array<{_shape(dtype.elementType)}>"
    if isinstance(dtype, StructType):
        return "struct<" + ",".join(f"{f.name}:{_shape(f.dataType)}" for f in dtype.fields) + ">"
    return dtype.simpleString()


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    got = [(f.name, _shape(f.dataType)) for f in actual.fields]
    want = [(f.name, _shape(f.dataType)) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise SchemaMismatchError(f"{name}: stored columns {got} differ from declared {want}")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read one game table under its declared schema.

    With ``strict`` the stored schema (from the Parquet footers only) must match the
    declaration exactly, so a changed export fails loudly instead of being coerced.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).rounds``."""

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.strict)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table read back.

    The default mode refuses to write over an existing folder, so a job can never
    replace the snapshot it is reading.  Reading the result back cuts the lineage: later
    steps and callers start from the stored rows instead of recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
