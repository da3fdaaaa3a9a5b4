"""Column expressions.  All of them run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC of a date as a timestamp."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def on_days(ts: str | Column, first: str, last: str) -> Column:
    """Is a timestamp on one of the UTC days ``first`` to ``last``?  It is compared with two fixed
    instants, so Parquet can skip the row groups outside them."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((ts >= utc_midnight(F.lit(first).cast("date")))
            & (ts < utc_midnight(F.date_add(F.lit(last).cast("date"), 1))))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns; the same on every run and layout."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_index(seed: int, size: str | Column, *cols: str | Column) -> Column:
    """A draw in ``[0, size)`` keyed by the seed and columns; NULL when size is 0 or NULL."""
    size = F.col(size) if isinstance(size, str) else size
    return F.when(size > 0, F.pmod(seeded_hash(seed, *cols), size.cast("long")))


def stable_uuid(seed: int, key: str | Column) -> Column:
    """A lowercase 8-4-4-4-12 UUID string derived from the seed and a text key."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), key))
    return F.concat_ws("-", *(F.substring(digest, start, length)
                              for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))


def json_username(meta: str | Column) -> Column:
    """Top-level ``username`` of a JSON object text.

    NULL when the text is NULL, not valid JSON, lacks the key or holds JSON null; a string
    is returned as is (so an empty string stays empty), any other value as its JSON text.
    """
    meta = F.col(meta) if isinstance(meta, str) else meta
    # The parser stops after the first complete value.  Text after it shows when the whole
    # is read as the one element of an array.
    alone = F.json_array_length(F.concat(F.lit("["), meta, F.lit("]"))) == 1
    is_object = F.try_parse_json(meta).isNotNull() & alone & F.btrim(meta, F.lit(" \t\r\n")).endswith(F.lit("}"))
    return F.when(is_object, F.get_json_object(meta, "$.username"))


def email_local_part(email: str | Column) -> Column:
    """The part of an email address before its first ``@``; the whole text if it has none."""
    email = F.col(email) if isinstance(email, str) else email
    return F.split_part(email, F.lit("@"), F.lit(1))
