"""Resampling of a corpus towards a target collection by importance weights.

1. Words fall into a fixed number of buckets by checksum.  How much more common a bucket is in the
   target than in the corpus is its gain, and a document's weight is the mean gain of its words,
   looked up in one array.
2. Seeded Gumbel noise on the weights turns the highest scores into a weighted draw without
   replacement.
3. The k-th highest score is found by quickselect: a round takes a few random keys as pivots and
   counts exactly how many documents lie before, on and after each, which leaves the stretch
   between two pivots for the next round.  Only the winners are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .text import slices, utf8, word_spans, written

BUCKETS = 10_000
PIVOTS = 32

Batches = Iterator[pa.RecordBatch]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of letters, digits and anything beyond ASCII.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not (chr(c).isdigit() or chr(c).islower()) for c in range(128)]
_CRC = np.array([zlib.crc32(bytes([c])) for c in range(256)], np.uint32)
# What a byte adds to a running checksum, without the inversions at both ends.
_CRC = _CRC[np.arange(256) ^ 0xFF] ^ np.uint32(0xFF000000)


def checksums(data: np.ndarray, begin: np.ndarray, end: np.ndarray, together: int = 64) -> np.ndarray:
    """The CRC-32 of each of the given stretches of bytes."""
    size = end - begin
    order = np.argsort(-size, kind="stable")
    at, longer = begin[order], -size[order]
    out = np.full(len(order), 0xFFFFFFFF, np.uint32)
    # One byte of every word per step; the few very long ones are done one by one.
    for i in range(min(together, int(size.max(initial=0)))):
        n = int(np.searchsorted(longer, -i))
        out[:n] = _CRC[(out[:n] ^ data[at[:n] + i]) & 0xFF] ^ (out[:n] >> np.uint32(8))
    out ^= np.uint32(0xFFFFFFFF)
    for i in range(int(np.searchsorted(longer, -together))):
        out[i] = zlib.crc32(data[at[i]:at[i] - longer[i]].tobytes())
    result = np.empty_like(out)
    result[order] = out
    return result


def _word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = _LOWER[data]
    begin, end, rows = word_spans(data, offsets, _BETWEEN)
    return (checksums(data, begin, end) % np.uint32(buckets)).astype(np.int64), rows


def word_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket; the table of ``buckets`` sums is collected."""
    def run(batches: Batches) -> Batches:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, 0, 1 << 20):
            total += np.bincount(_word_buckets(batch.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, 2, 1 << 20):
            words, rows = _word_buckets(batch.column(2), len(gains))
            total = np.r_[0, np.cumsum(gains[words])]
            n = np.diff(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n), pa.array((total[rows[1:]] - total[rows[:-1]]) // np.maximum(n, 1))],
                ["id", "tie", "n_features", "weight"])
    return run


def _literal(key: Row, schema: StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, schema)])


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS, seed: int = 0) -> Column | None:
    """The k-th smallest value of the struct column ``key``, found by counting; None if k is 0 or too large."""
    schema, left, turn = rows.schema["key"].dataType, rows, seed
    key = F.col("key")
    while k > 0:
        turn += 1
        tried = left.select("key").orderBy(F.xxhash64(F.lit(turn), "key")).limit(pivots)
        found = tried.agg(F.sort_array(F.collect_set("key"))).first()[0]
        if not found:
            return None
        values = [_literal(p, schema) for p in found]
        counts = left.agg(*[F.count_if(key < v) for v in values], *[F.count_if(key == v) for v in values]).first()
        below, same = counts[:len(values)], counts[len(values):]
        place = next((i for i in range(len(values)) if k <= below[i] + same[i]), len(values))
        if place < len(values) and k > below[place]:
            return values[place]
        if place < len(values):
            left = left.filter(key < values[place])
        if place:
            left = left.filter(key > values[place - 1])
            k -= below[place - 1] + same[place - 1]
    return None


def ranked(rows: DataFrame) -> DataFrame:
    """``rank`` 1, 2, 3 ... in order of ``key``, whose first field is the negative score.

    Each score is numbered on its own, after the rows with higher ones.  Noise spreads the rows over
    thousands of scores, so no task sorts more than a small share of them.
    """
    score = F.col("key")["down"]
    sizes = rows.groupBy(score.alias("_down")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct score: a few tens of thousands at any size of the corpus.
    before = sizes.select("_down", (F.sum("_n").over(Window.orderBy("_down")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_down").orderBy("key"))
    return (rows.withColumn("_down", score).withColumn("_place", place).join(before, "_down")
            .withColumn("rank", F.col("_before") + F.col("_place")).drop("_down", "_place", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those like ``target`` more often.

    Returns, per row of ``docs``: ``id_col, n_features`` (words), ``weight``, ``score`` (weight plus
    noise from seed and id) and ``rank``, NULL for documents that are not drawn.

    NULL or empty texts have no words, weight 0 and are never drawn.  Equal scores go to the smaller
    id, a missing id last; rows with one id are told apart by their text.  Columns of ``docs`` other
    than the two named are ignored.  An empty table gives an empty result, and with an empty target
    all words weigh by their rarity.
    """
    gains = bucket_gains(word_counts(docs, text_col, buckets), word_counts(target, "text", buckets))
    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text"))
               .mapInArrow(_weigh(gains), f"id {id_type}, tie long, n_features long, weight long"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", score.cast("long"))
    key = F.struct((-F.col("score")).alias("down"), F.col("id").isNull().alias("nameless"), "id", "tie")
    scored = written(scored.withColumn("key", key), "importance-scores")

    fit = scored.filter(F.col("n_features") >= min_words)
    wanted = fit.count() * percent // 100
    last = kth_key(fit, wanted)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*columns, none)
    drawn = (F.col("n_features") >= min_words) & (F.col("key") <= last)
    # Copies of the last row may stand beyond the wanted number.
    winners = ranked(scored.filter(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return winners.select(*columns, "rank").unionByName(scored.filter(~drawn).select(*columns, none))
