"""Word hashing on Arrow string columns, shared by the operators that run in numpy.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z folded to lower
case.  Every word of a record batch is hashed in a few vectorised passes over the raw UTF-8
bytes; no Python string is created.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ..session import new_output_dir

SEGMENT = 1 << 20  # bytes hashed at a time, so that temporaries stay small and in cache
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER, _UNPOWER = _powers(_BASE, SEGMENT + 1), _powers(_INVERSE, SEGMENT + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: int | str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``size`` bytes in ``column`` or a single row."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n+1 row offsets into them; NULL counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the n+1 row offsets into the words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a row starts a new word even without a space before it
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the given words, with A-Z folded to lower case."""
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        # As many whole words as fit into one segment; a longer word gets one of its own.
        j = max(i + 1, int(np.searchsorted(end, begin[i] + SEGMENT, "right")))
        lo, hi = begin[i], end[j - 1]
        power = _POWER if hi - lo <= SEGMENT else _powers(_BASE, hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_CODES[data[lo:hi]] * power[:hi - lo], out=total[1:])
        out[i:j] = (total[end[i:j] - lo] - total[begin[i:j] - lo]) * _UNPOWER[begin[i:j] - lo]
        i = j
    return mix(out)


def hash_grams(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte strings of at most ``SEGMENT`` bytes, with A-Z folded to lower case."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _POWER[:len(data)], out=total[1:])
    return mix((total[width:] - total[:-width]) * _UNPOWER[:max(0, len(data) - width + 1)])


def hash_words(column: pa.Array, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and the n+1 row offsets into them."""
    data, offsets = utf8(column)
    begin, end, rows = word_spans(data, offsets, separators)
    return hash_spans(data, begin, end), rows


def shingle_sets(words: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct ``width``-word shingles as sorted hashes.

    A row with fewer words has its whole sequence as its one shingle; a row without words
    has none.
    """
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, width - 1 - j, 1 << 64)) for j in range(width)]
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors):
        rolled += words[j:j + n] * factor
    rolled = mix(rolled)
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(rolled[lo:hi - width + 1])
        elif hi > lo:
            short = np.uint64(hi - lo)
            for w in words[lo:hi]:
                short = mix(np.array([short ^ w]))[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
