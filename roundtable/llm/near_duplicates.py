"""Near-duplicate documents by HyperMinHash sketches, banding and exact verification.

1. Every text becomes its set of distinct word shingles, and the set becomes one sketch:
   each shingle hash falls into one of ``BANDS * ROWS`` buckets, and a bucket stores the
   leading-zero count and ten mantissa bits of its smallest hash.  Equal sets share one row
   from here on, however many copies there are.
2. The compressed registers are cut into bands.  Sets that agree on a whole band are linked
   to the smallest id of that band's bucket, so a bucket of n sets gives n - 1 links.  A
   link stays if the Jaccard similarity estimated from all registers, corrected for chance
   collisions, is at least half the wanted one.  Connected sets form a family.
3. Inside a family full shingle sets are compared and exact links are merged.  A family
   whose sets exceed ``BLOCK`` shingles is split into blocks, and every pair of blocks is a
   group of its own, so no task ever holds more than two blocks.

Two sets with similarity 0.8 share no band with a probability below 4 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .text import hash_words, mix, shingle_sets, slices, written

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
COLLISION = 2.0 ** -MANTISSA / 3  # chance that registers of unrelated sets agree
BLOCK = 1_000_000

# For every bucket an order of all buckets: an empty bucket copies the filled one it ranks first.
_RANKS = np.random.default_rng(7).permuted(
    np.tile(np.arange(REGISTERS, dtype=np.uint16), (REGISTERS, 1)), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers (leading zeros and mantissa bits) of a non-empty set of hashes."""
    bucket = (shingles >> np.uint64(40)) % np.uint64(REGISTERS)
    value = mix(shingles) >> np.uint64(12)
    lowest = np.full(REGISTERS, np.uint64(2**64 - 1))
    np.minimum.at(lowest, bucket.astype(np.int64), value)
    filled = np.flatnonzero(lowest != np.uint64(2**64 - 1))
    fraction, exponent = np.frexp(lowest[filled].astype(np.float64))
    registers = np.zeros(REGISTERS, np.uint16)
    registers[filled] = ((52 - exponent) << MANTISSA) | ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64).clip(0)
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        registers[empty] = registers[filled[np.argmin(_RANKS[np.ix_(empty, filled)], axis=1)]]
    return registers


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches, one pair per row, corrected for chance collisions."""
    return ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sizes, keys, registers = [], [], []
            for s in shingle_sets(*hash_words(batch.column(1)), width):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                registers.append(sketch(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(registers, pa.binary())], ["id", "n_shingles", "set_key", "registers"])
    return run


def _similar(floor: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array(estimate(a, b) >= floor))
    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(*hash_words(batch.column("text")), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("family"), batch.column("blocks"), pa.array(sets, pa.binary())],
                ["id", "family", "blocks", "shingles"])
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its component.

    Sets are linked if ``100 * |a & b| >= percent * |a | b|``.  Shared shingles are found
    through an inverted index.  A set whose shared shingles cannot reach the threshold is
    alone at once.  The others are compared with all sets, except for members of one
    component, which need not be compared with each other.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(n), size)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings, first = owner[np.argsort(token, kind="stable")], np.concatenate([[0], np.cumsum(df)])
    shared = np.bincount(owner, weights=df[token] > 1, minlength=n)
    label, members = np.arange(n), np.ones(n, np.int64)
    waiting = (100 * shared >= percent * size) & (size > 0)
    central = np.bincount(owner, weights=df[token], minlength=n) / np.maximum(size, 1)

    def search(x: int) -> None:
        t = token[start[x]:start[x + 1]]
        spans = df[t]
        at = np.repeat(first[t] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(postings[at], minlength=n)
        near = label[100 * common >= percent * (size[x] + size - common)]
        joined = np.unique(np.append(near, label[x]))
        if len(joined) > 1:
            members[joined[0]] = members[joined].sum()
            members[joined[1:]] = 0
            label[np.isin(label, joined)] = joined[0]
        waiting[x] = False

    for x in np.argsort(-central, kind="stable"):
        if waiting[x] and label[x] != np.argmax(members):
            search(x)
    # Sets that were passed over must all lie in one component in the end.
    while len(rest := np.flatnonzero(waiting)):
        largest = np.argmax(np.bincount(label[rest]))
        if not len(rest := rest[label[rest] != largest]):
            break
        search(rest[0])
    return label


def _verify(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        label = linked_sets(sets, percent)
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % similar.

    Returns one row per input row: ``(id_col, n_shingles, component_id, kept)``.  Links are
    confirmed on full sets, components are their transitive closure, ``component_id`` is the
    smallest id of the component and ``kept`` marks the row that bears it.  Texts that are
    NULL or hold no word have an empty set and are alone.  A text shorter than ``width``
    words is one shingle.  Rows that share an id count as one document; rows without an id
    are kept and have no component.  Ids must be integers.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(source.mapInArrow(
        _signatures(width), "id long, n_shingles long, set_key binary, registers binary"), "near-duplicate-sketches")
    usable = signed.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = written(usable.groupBy("set_key", "registers", "n_shingles").agg(F.min("id").alias("id")),
                      "near-duplicate-classes")

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    slots = classes.select("id", "registers", band.alias("band")).select(
        "id", F.xxhash64("band", F.expr(f"substring(registers, band * {2 * ROWS} + 1, {2 * ROWS})")).alias("slot"))
    hubs = slots.groupBy("slot").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    links = slots.join(hubs, "slot").filter(F.col("id") > F.col("hub")).select("id", "hub").distinct()
    sketches = classes.select("id", "registers")
    pairs = (links.join(sketches, "id")
             .join(sketches.select(F.col("id").alias("hub"), F.col("registers").alias("others")), "hub")
             .select("id", "hub", "registers", "others")
             .mapInArrow(_similar(percent / 200), "id long, hub long"))
    families = connected_components(pairs, "id", "hub").select("id", F.col("component").alias("family"))

    weights = classes.groupBy("id").agg(F.sum("n_shingles").alias("n")).join(families, "id")
    blocks = weights.groupBy("family").agg(F.ceil(F.sum("n") / F.lit(BLOCK)).cast("int").alias("blocks"))
    wanted = families.join(blocks, "family")
    # One text per set is enough: ids that stand for a class of equal sets.
    full = (source.join(wanted, "id").select("id", "family", "blocks", "text")
            .mapInArrow(_sets(width), "id long, family long, blocks int, shingles binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (full.select("id", "family", "shingles", own.alias("own"), other.alias("other"))
               .select("id", "family", "shingles", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high")))
    edges = grouped.groupBy("family", "low", "high").applyInArrow(_verify(percent), "a long, b long")
    components = connected_components(edges).select("id", "component")

    # Copies of a set follow the id that stands for it.
    named = (classes.select("set_key", "id").join(components, "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component")))
    found = signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
