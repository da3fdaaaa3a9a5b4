"""Plan checks: batch operators run as JVM expressions and never gather a table into one task."""

import os
import pathlib
import re

import pytest
from pyspark.sql import functions as F
from roundtable.operators import scoring as S

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "roundtable"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def test_batch_library_has_no_python_udfs_or_rdds():
    pattern = re.compile(r"\b(udf|pandas_udf|applyInPandas|mapInPandas|mapPartitions)\b|\.rdd\b|localCheckpoint")
    found = [f"{p.relative_to(LIBRARY)}:{n}" for p in LIBRARY.rglob("*.py")
             for n, line in enumerate(p.read_text().splitlines(), 1) if pattern.search(line)]
    assert found == []


def _actor():
    return F.col("user_id").alias("actor_id")
