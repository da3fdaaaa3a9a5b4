"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

import datetime as dt
import math

from roundtable.plans.common import sql_text


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def rows(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def spark_rows(df):
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, name):
    return rows(con.execute(sql_text(name)).fetchall())


def assert_same(df, con, name):
    got, want = spark_rows(df), duck_rows(con, name)
    cols = df.columns
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: first difference {dict(zip(cols, g))} != {dict(zip(cols, w))}"
