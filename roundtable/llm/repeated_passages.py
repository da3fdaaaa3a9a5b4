"""Removal of long passages that repeat anywhere in a corpus, down to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else, in the
same text or another.  Every such string counts, so the comparison is a suffix sort:

1. Each ``length``-byte window of a text is filed under its anchor, the ``length // 3``-byte
   string in it with the smallest hash.  Neighbouring windows share anchors, and equal windows
   have equal ones, so only anchors met more than once can hold repeats.
2. The stretch of text that an anchor serves is a short piece, and all pieces of one anchor come
   to one task, lined up on it.  There the transform of the collection is built column by column
   from the right: every round inserts one symbol of each piece, which sorts the pieces by the
   text from that column on, and carries along how far neighbours agree.  Windows that agree with
   a neighbour over ``length`` bytes repeat.  Pieces stream in anchor order from Spark's sorted
   shuffle files and are taken in slices of bounded size.
3. An anchor with more than ``crowd`` pieces would outgrow a task.  Its windows are counted by
   digest instead, which Spark combines before it shuffles.

Texts that occur more than once repeat as a whole; one copy stands for them in the comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from .text import SEGMENT, hash_grams, slices, utf8, written

LENGTH = 200
CROWD = 100_000
SLICE = 32_768  # pieces that one round of columns handles at a time, unless one anchor has more
ABSENT = 0xFF  # never part of UTF-8
_AT = np.uint64((1 << 24) - 1)

Batches = Iterator[pa.RecordBatch]


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last window start, place and hash of the anchor.

    ``data`` holds the texts one after the other, ``offsets`` their n+1 bounds.  Windows never
    reach from one text into the next.
    """
    gram = max(1, length // 3)
    edge = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    found = []
    for at in range(0, len(data) - length + 1, SEGMENT - length):
        hashes = hash_grams(data[at:at + SEGMENT - 1], gram)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = (hashes & ~_AT) | np.arange(len(hashes), dtype=np.uint64)
        reach, span = 1, length - gram + 1
        while reach * 2 <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if span > reach:
            low = np.minimum(low[:reach - span], low[span - reach:])
        place = (low & _AT).astype(np.int64)
        ok = inside[at:at + len(place)]
        change = np.ones(len(place) + 1, bool)
        change[1:-1] = (place[1:] != place[:-1]) | (ok[1:] != ok[:-1])
        bounds = np.flatnonzero(change)
        first, last = bounds[:-1], bounds[1:] - 1
        first, last = first[ok[first]], last[ok[first]]
        found.append((first + at, last + at, place[first] + at, hashes[place[first]].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _anchors(length: int) -> Callable[[Batches], Batches]:
    """Per text, its anchors and how many runs each serves."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SEGMENT - length):
            data, offsets = utf8(batch.column("text"))
            first, _, _, anchor = anchored_runs(data, offsets, length)
            row = np.searchsorted(offsets, first, "right") - 1
            order = np.lexsort((anchor, row))
            row, anchor = row[order], anchor[order]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])][:len(row)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row[new])), batch.column("id").take(pa.array(row[new])),
                 pa.array(anchor[new]), pa.array(np.diff(np.r_[new, len(row)]))], ["key", "id", "anchor", "runs"])
    return run


def _wanted_runs(batch: pa.RecordBatch, length: int, crowded: bool) -> Iterator[tuple]:
    """The runs of each text whose anchor is in its list of shared ones."""
    data, offsets = utf8(batch.column("text"))
    first, last, place, anchor = anchored_runs(data, offsets, length)
    bounds = np.searchsorted(first, offsets)
    for i, shared in enumerate(batch.column("crowded" if crowded else "shared")):
        mine = slice(bounds[i], bounds[i + 1])
        keep = np.flatnonzero(np.isin(anchor[mine], shared.values.to_numpy(zero_copy_only=False))) + bounds[i]
        if len(keep):
            yield i, data, int(offsets[i]), first[keep], last[keep], place[keep], anchor[keep]


def _pieces(length: int) -> Callable[[Batches], Batches]:
    """The stretches of text that shared anchors serve; equal ones of a text become one row."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SEGMENT - length):
            keys, out = batch.column("key"), []
            for i, data, start, first, last, place, anchor in _wanted_runs(batch, length, False):
                seen: dict[tuple, list[int]] = {}
                for f, t, p, a in zip(first.tolist(), last.tolist(), place.tolist(), anchor.tolist()):
                    seen.setdefault((a, p - f, data[f:t + length].tobytes()), []).append(f - start)
                out += [(a, lead, keys[i].as_py(), firsts, piece) for (a, lead, piece), firsts in seen.items()]
            for at in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[at:at + 10_000]), (
                        pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary()))],
                    ["anchor", "lead", "key", "firsts", "piece"])
    return run


def repeated_starts(pieces: list[bytes], leads: np.ndarray, length: int) -> np.ndarray:
    """Which windows of pieces lined up on their anchors also start in another piece.

    Row c, column i of the result says so for the window that starts c bytes after the earliest
    start of all.  One column of symbols is inserted per round, from the right.
    """
    n, before = len(pieces), int(leads.max())
    width = max(before - lead + len(piece) for lead, piece in zip(leads.tolist(), pieces))
    symbols = np.full((n, width), ABSENT, np.uint8)
    for row, lead, piece in zip(symbols, leads.tolist(), pieces):
        row[before - lead:before - lead + len(piece)] = np.frombuffer(piece, np.uint8)
    symbols = np.ascontiguousarray(symbols.T)
    found = np.zeros((before + 1, n), bool)
    order = np.arange(n)
    differ = np.full(n + 1, width, np.int32)  # where each piece first differs from the one sorted before it
    for column in range(width - 1, -1, -1):
        symbol = symbols[column][order]
        step = np.argsort(symbol, kind="stable")
        order, symbol = order[step], symbol[step]
        same = (symbol[1:] == symbol[:-1]) & (symbol[1:] != ABSENT)
        # Pieces brought together agree as far as the least agreement between their former places.
        ranges = np.stack([step[:-1] + 1, step[1:] + 1], axis=1).ravel()
        least = np.minimum.reduceat(differ, ranges)[::2] if n > 1 else differ[:0]
        differ[0] = differ[n] = column
        differ[1:n] = np.where(same, least, column)
        if column <= before:
            long = differ - column >= length
            found[column, order] = long[:-1] | long[1:]
    return found


def _slices_by_anchor(batches: Batches) -> Iterator[pa.Table]:
    """Rows sorted by anchor in slices of about ``SLICE`` rows that never part an anchor."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SLICE:
            table = pa.Table.from_batches(held).combine_chunks()
            cut = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def _repeats(length: int) -> Callable[[Batches], Batches]:
    """Repeated windows of all pieces, as runs of window starts in their texts."""
    def run(batches: Batches) -> Batches:
        for table in _slices_by_anchor(batches):
            leads = table["lead"].to_numpy().astype(np.int64)
            pieces = table["piece"].to_pylist()
            found = repeated_starts(pieces, leads, length)
            firsts = table["firsts"].combine_chunks()
            times = np.diff(firsts.offsets.to_numpy())
            rows, starts = np.repeat(np.arange(len(leads)), times), firsts.flatten().to_numpy()
            before = len(found) - 1
            # A piece that its own text repeats needs no other piece.
            for i in np.flatnonzero(times > 1).tolist():
                found[before - leads[i]:before - leads[i] + len(pieces[i]) - length + 1, i] = True
            edges = np.diff(np.pad(found.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            piece, begin = np.nonzero(edges == 1)
            end = np.nonzero(edges == -1)[1]
            bounds = np.searchsorted(piece, np.arange(len(leads) + 1))
            spans = np.diff(bounds)[rows]  # runs found in the piece of each occurrence
            at = np.repeat(bounds[rows] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
            shift = np.repeat(starts + leads[rows] - before, spans)
            owner, lo, hi = np.repeat(rows, spans), begin[at] + shift, end[at] + shift
            new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (lo[1:] > hi[:-1])][:len(owner)])
            ends = np.r_[new[1:], len(owner)][:len(new)] - 1
            for part in range(0, len(new), 100_000):
                some, upto = new[part:part + 100_000], ends[part:part + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [table["key"].combine_chunks().take(pa.array(owner[some])), pa.array(lo[some].astype(np.int32)),
                     pa.array(hi[upto].astype(np.int32))], ["key", "first", "end"])
    return run


def _window_digests(length: int) -> Callable[[Batches], Batches]:
    """The digest of every window that a crowded anchor serves."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SEGMENT - length):
            for i, data, start, first, last, _, _ in _wanted_runs(batch, length, True):
                key = batch.column("key")[i].as_py()
                for f, t in zip(first.tolist(), last.tolist()):
                    text = data[f:t + length].tobytes()
                    found = [hashlib.blake2b(text[j:j + length], digest_size=16).digest() for j in range(t - f + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(found), pa.binary()), pa.array(range(f - start, t - start + 1), pa.int32()),
                         pa.array(found, pa.binary())], ["key", "first", "window"])
    return run


def _cut(length: int, schema: pa.Schema) -> Callable[[Batches], Batches]:
    """Each text without the bytes that its repeated windows cover."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text", SEGMENT):
            data, offsets = utf8(batch.column("text"))
            counts, kept = [], []
            for i, (copies, spans) in enumerate(zip(batch.column("copies").to_pylist(), batch.column("spans"))):
                text = data[offsets[i]:offsets[i + 1]]
                edge = np.zeros(len(text) + 1, np.int32)
                if copies and len(text) >= length:
                    edge[0] = 1
                elif spans.is_valid:
                    np.add.at(edge, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edge, spans.values.field("end").to_numpy() + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                counts.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(kept, pa.binary())],
                schema=schema)
    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Runs of repeated windows ``(key, first, end)`` in ``texts`` (``key, id, text``).

    ``key`` is a digest of the text.  Of several rows with one key, those with the smallest id
    stand for all.  ``first`` is the first window start of a run, ``end`` the one after its last.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    anchors = written(texts.mapInArrow(_anchors(length), f"key binary, id {id_type}, anchor long, runs long"), "anchors")
    mark = F.xxhash64("key")
    shared = (anchors.groupBy("anchor")
              .agg(F.min(mark).alias("_a"), F.max(mark).alias("_b"), F.max("runs").alias("_most"),
                   F.sum("runs").alias("_all"))
              .filter("_a != _b OR _most > 1").select("anchor", (F.col("_all") > crowd).alias("_crowded")))
    lists = [F.collect_set(F.when(F.col("_crowded") == full, F.col("anchor"))).alias(name)
             for full, name in ((False, "shared"), (True, "crowded"))]
    wanted = written(anchors.join(shared, "anchor").groupBy("key").agg(F.min("id").alias("_id"), *lists), "shared-anchors")
    chosen = (texts.join(wanted, "key").filter(F.col("id").eqNullSafe(F.col("_id")))
              .select("key", "text", "shared", "crowded"))
    spans = (chosen.filter(F.size("shared") > 0)
             .mapInArrow(_pieces(length), "anchor long, lead int, key binary, firsts array<int>, piece binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_repeats(length), "key binary, first int, end int"))
    if wanted.filter(F.size("crowded") > 0).isEmpty():
        return spans
    windows = written(chosen.filter(F.size("crowded") > 0)
                      .mapInArrow(_window_digests(length), "key binary, first int, window binary"), "window-digests")
    again = windows.groupBy("window").count().filter("count > 1")
    return spans.unionByName(windows.join(again, "window").select("key", "first", (F.col("first") + 1).alias("end")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """Every document without the passages of ``length`` or more bytes that occur elsewhere.

    Returns, per row of ``docs``: ``id_col, n_bytes, n_removed, n_spans`` (removed stretches) and
    ``kept`` (what is left, as bytes: a cut may part a character).  Strings are judged on the given
    texts, not on what is left of them, and overlapping repeats count.

    NULL counts as empty text.  Texts shorter than ``length`` stay whole.  Rows with one text, also
    with one id or none, are copies of each other and lose all of it.  Other columns are ignored.
    An empty table gives an empty result.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .withColumn("key", F.unhex(F.md5("text"))))
    spans = (repeated_spans(texts, length, crowd).groupBy("key")
             .agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    found = written(copies.join(spans, "key", "full"), "repeats")
    result = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    return texts.join(found, "key", "left").mapInArrow(_cut(length, to_arrow_schema(result)), result)
