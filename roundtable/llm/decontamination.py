"""Benchmark items inside documents by size-partitioned MinHash containment search.

An item's MinHash picks one of its shingles per hash function.  The share of picked shingles
that a document holds estimates the share of the item that the document contains, however
long the document is, so plain set similarity between a short item and a long document is
never needed.  Items are partitioned by size: those shorter than a shingle are searched as runs
of their own length, up to ``PICKS`` shingles all are picked, above that one per hash function.
Candidates are confirmed on the item's full shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import hash_words, mix, shingle_sets, slices, written

PICKS = 32
# An item contained to 80 % has fewer than a third of its picks in the document with a chance of 1e-8.
CANDIDATE = 1 / 3
BLOCK = 2_000_000  # shingles of items that a task holds at a time
FILTER = 1 << 20

# White space and ASCII punctuation separate words here: a quoted passage keeps its shingles.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[c for c in range(128) if not chr(c).isalnum()]] = True


def picked(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles chosen by an item's hash functions and how many functions chose each."""
    if len(shingles) <= PICKS:
        return shingles, np.ones(len(shingles), np.int64)
    seeds = np.arange(1, PICKS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique([shingles[np.argmin(mix(shingles ^ seed))] for seed in seeds], return_counts=True)


def joint_sets(words: np.ndarray, offsets: np.ndarray, widths: list[int]) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of all ``widths`` together."""
    for sets in zip(*[shingle_sets(words, offsets, width) for width in widths]):
        yield sets[0] if len(sets) == 1 else np.unique(np.concatenate(sets))


class ItemIndex:
    """One block of items: picked shingles for the search and full sets for the check."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        found = [picked(s) for s in sets]
        order = np.argsort(shingle := np.concatenate([s for s, _ in found]), kind="stable")
        self.shingle = shingle[order]
        self.item = np.repeat(np.arange(len(sets)), [len(s) for s, _ in found])[order]
        self.weight = np.concatenate([w / w.sum() for _, w in found])[order]
        self.filter = np.zeros(FILTER, bool)
        self.filter[self.shingle & np.uint64(FILTER - 1)] = True

    def search(self, shingles: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Items of which ``shingles`` (sorted, distinct) holds the share ``least``, with the shared count."""
        maybe = shingles[self.filter[shingles & np.uint64(FILTER - 1)]]
        first, last = (np.searchsorted(self.shingle, maybe, side) for side in ("left", "right"))
        spans = last - first
        if not spans.any():
            return
        at = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        items, place = np.unique(self.item[at], return_inverse=True)
        for i in items[np.bincount(place, self.weight[at]) >= CANDIDATE].tolist():
            whole = self.sets[i]
            near = np.minimum(np.searchsorted(shingles, whole), len(shingles) - 1)
            shared = int((shingles[near] == whole).sum())
            if shared >= least * len(whole):
                yield i, shared


def find_contained(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text", width: int = 5, least: float = 0.8, shortest: int = 1) -> DataFrame:
    """Pairs of a document and an item of which it contains the share ``least`` of word shingles.

    Returns ``(id_col, item_col, item_shingles, shared, containment)``.  Both tables have their
    text in ``text_col``.  Case and ASCII punctuation do not matter.  An item shorter than
    ``width`` words is found wherever its words stand in a row; one shorter than ``shortest``
    only in a document made of the same words.  Texts that are NULL or hold no word match nothing.  Repeated rows each count.  Items
    are read in blocks of bounded size, with one pass over the documents per block.
    """
    def lowered(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.lower(text_col).alias("text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words, offsets = hash_words(batch.column(1), SEPARATORS)
            sizes = np.diff(offsets)
            widths = np.where((sizes >= max(1, shortest)) & (sizes < width), sizes, width)
            found = [next(shingle_sets(words[at:at + n], np.array([0, n]), w))
                     for at, n, w in zip(offsets.tolist(), sizes.tolist(), widths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array(widths, pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["item", "n", "width", "shingles"])

    rows, source = lowered(docs, id_col), lowered(items, item_col)
    kind, item_kind = (t.schema["id"].dataType.simpleString() for t in (rows, source))
    shape = f"id {kind}, item {item_kind}, item_shingles long, shared long"
    wanted = written(source.mapInArrow(sets, f"item {item_kind}, n long, width long, shingles binary").filter("n > 0"),
                     "benchmark-items")
    blocks = -(-(wanted.agg(F.sum("n")).first()[0] or 0) // BLOCK)
    found = docs.sparkSession.createDataFrame([], shape)
    for block in range(blocks):
        part = wanted.filter(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        shared = docs.sparkSession.sparkContext.broadcast((
            part.column("item").combine_chunks(), sorted({width, *part.column("width").to_pylist()}),
            ItemIndex([np.frombuffer(s, np.uint64) for s in part.column("shingles").to_pylist()])))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, widths, index = shared.value
            for batch in slices(batches, 1):
                hits = [(row, i, common)
                        for row, s in enumerate(joint_sets(*hash_words(batch.column(1), SEPARATORS), widths))
                        for i, common in index.search(s, least)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r for r, _, _ in hits], pa.int64())),
                     names.take(pa.array([i for _, i, _ in hits], pa.int64())),
                     pa.array([len(index.sets[i]) for _, i, _ in hits], pa.int64()),
                     pa.array([c for _, _, c in hits], pa.int64())], ["id", "item", "item_shingles", "shared"])

        found = found.unionByName(rows.mapInArrow(run, shape))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "item_shingles", "shared",
                        (F.col("shared") / F.col("item_shingles")).alias("containment"))
