"""Table upkeep: inserts that fill omitted columns from the declared defaults.

Parquet enforces neither defaults nor generated keys, so an insert states them here: a
column the new rows do not carry takes its declared default, a column they carry keeps
its value even when that value is NULL, and a missing surrogate key is numbered after
the largest stored one, or below all of them where too few numbers are left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import positions_within
from ..sources.schemas import DEFAULTS, SCHEMAS

LARGEST = (1 << 63) - 1  # of bigint


def _default(value: object, now: Column, today: Column) -> Column:
    if value == "now":
        return now
    if value == "today":
        return today
    return F.lit(value)


def with_defaults(rows: DataFrame, name: str, now: dt.datetime | str | None = None,
                  today: dt.date | str | None = None) -> DataFrame:
    """``rows`` widened to the declared columns of table ``name``.

    Columns absent from ``rows`` take the declared default (``now`` and ``today`` come
    from the arguments, else the session clock); columns without a default are NULL.
    Columns present in ``rows`` are kept exactly, explicit NULLs included.  The id column
    is left to ``append_with_defaults``.
    """
    schema = SCHEMAS[name]
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    today_col = F.lit(today).cast("date") if today is not None else F.current_date()
    defaults = DEFAULTS.get(name, {})
    unknown = [c for c in rows.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"{name} has no columns {unknown}")
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(_default(defaults[field.name], now_col, today_col).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def append_with_defaults(table: DataFrame, rows: DataFrame, name: str, now: dt.datetime | str | None = None,
                         today: dt.date | str | None = None, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` into ``table`` (a stored snapshot of table ``name``).

    Returns ``(new_table, inserted)``.  When the table has a surrogate ``id_col`` and the
    new rows do not carry it, the inserted rows are numbered ``max(id) + 1`` onwards.  If
    that passes the largest bigint, they are numbered from -1 or the smallest id down.  The
    numbering comes from per-bucket counts (``positions_within``), never from one task
    sorting every new row.
    """
    schema = SCHEMAS[name]
    filled = with_defaults(rows, name, now, today)
    if id_col in schema.fieldNames() and id_col not in rows.columns:
        zero = F.lit(0).cast("long")
        top = table.select(F.greatest(F.max(id_col), zero)).scalar()
        bottom = table.select(F.least(F.min(id_col), zero)).scalar()
        if not rows.columns:
            raise ValueError("new rows need at least one column to be numbered by")
        numbered = positions_within(filled, [], list(rows.columns), position="_pos", size="_n")
        filled = numbered.withColumn(id_col, F.when(F.col("_n") <= F.lit(LARGEST) - top, top + F.col("_pos") + 1)
                                     .otherwise(bottom - F.col("_pos") - 1))
    inserted = filled.select(*schema.fieldNames())
    return table.select(*schema.fieldNames()).unionByName(inserted), inserted
