"""Near-duplicate embeddings by an inverted multi-index with exact verification.

Each half of the vector space has its own codebook; a vector's home is the cell of the product
grid that its two halves are nearest to.  To find its neighbours, a vector sorts the two short
lists of distances between its halves and their codebooks, and walks the grid in order of the
summed distances (multi-sequence order).  How many cells it visits is measured on a sample:
enough for the target recall of neighbours right at the similarity threshold, the hardest ones.
Every visited cell is checked with exact cosines.

Cells with the same first code form a row of the grid.  Vectors are sent to rows, together with the
cells they visit there, which takes far fewer copies of a vector than sending it to every cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .text import written

SAMPLE = 4096  # vectors per dimension that codebooks and the number of visits are fitted on
RECALL = 0.999
CELL = 128  # vectors that a cell should hold on average
BLOCK = 2048  # rows of one side that are compared at a time
ROW_BLOCK = 16384  # residents or seekers of a row of the grid that one group holds


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0)


class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    def __init__(self, sample: np.ndarray, size: int, least: float, recall: float):
        self.half = sample.shape[1] // 2
        self.size = min(size, len(sample))
        rng = np.random.default_rng(11)
        self.books = [self._fit(part, rng) for part in (sample[:, :self.half], sample[:, self.half:])]
        # Neighbours of the sample in random directions, exactly as far as the threshold allows.
        turn = rng.standard_normal(sample.shape)
        turn -= (turn * sample).sum(1, keepdims=True) * sample
        near = least * sample + np.sqrt(max(0.0, 1 - least ** 2)) * turn / np.maximum(
            np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        first, second = self._halves(sample)
        homes = self.homes(near)
        reached = first[np.arange(len(sample)), homes // self.size] + second[np.arange(len(sample)), homes % self.size]
        ahead = [np.searchsorted(np.sort(b), limit - a).sum() for a, b, limit in zip(first, second, reached)]
        self.visits = min(int(np.quantile(ahead, recall, method="higher")) + 1, self.size ** 2)

    def _fit(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        centres = points[rng.choice(len(points), self.size, replace=False)]
        for _ in range(10):
            nearest = np.argmin(_distances(points, centres), axis=1)
            filled, nearest = np.unique(nearest, return_inverse=True)
            total = np.zeros((len(filled), points.shape[1]))
            np.add.at(total, nearest, points)
            centres[filled] = total / np.bincount(nearest)[:, None]
        return centres

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Distances of both halves of each vector to the centres of their codebooks."""
        return [_distances(part, book) for part, book in
                zip((vectors[:, :self.half], vectors[:, self.half:]), self.books)]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._halves(vectors)
        return first.argmin(axis=1) * self.size + second.argmin(axis=1)

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The cells each vector visits, nearest first."""
        first, second = self._halves(vectors)
        orders = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        near = [np.take_along_axis(part, order, axis=1).tolist() for part, order in zip((first, second), orders)]
        steps = np.array([_nearest_pairs(a, b, self.visits) for a, b in zip(*near)]).reshape(len(vectors), -1, 2)
        return (np.take_along_axis(orders[0], steps[:, :, 0], axis=1) * self.size
                + np.take_along_axis(orders[1], steps[:, :, 1], axis=1))


def _nearest_pairs(first: list[float], second: list[float], wanted: int) -> list[tuple[int, int]]:
    """Places ``(i, j)`` in two ascending lists with the smallest sums, in ascending order."""
    found, heap = [], [(first[0] + second[0], 0, 0)]
    while heap and len(found) < wanted:
        _, i, j = heapq.heappop(heap)
        found.append((i, j))
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return found


def _links(seekers: np.ndarray, seeker_keys: np.ndarray, home: np.ndarray, home_keys: np.ndarray,
           copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, links, near)`` of the vectors linked between two blocks; ``near`` names local components."""
    linked = (seekers @ home.T >= least) & (seeker_keys[:, None] != home_keys)
    links = linked @ copies
    found, met = links > 0, linked.any(axis=0)
    linked = linked[np.ix_(found, met)]
    # The smallest key spreads along the links until every local component has one name.
    left, right = seeker_keys[found], home_keys[met]
    none = np.iinfo(np.int64).max
    while linked.size:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return (np.concatenate([seeker_keys[found], home_keys[met]]),
            np.concatenate([links[found], np.zeros(met.sum(), np.int64)]), np.concatenate([left, right]))


def _compare(least: float):
    """Links between the searching vectors and the residents of one row of the grid, cell by cell."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        resident = group.column("resident").to_numpy().astype(bool)
        keys, copies = group.column("key").to_numpy(), group.column("copies").to_numpy()
        vectors = _units(np.stack([np.frombuffer(v) for v in group.column("vector").to_pylist()]))
        cells = group.column("cells")
        sizes = np.array([len(c) for c in cells.to_pylist()])
        rows = np.repeat(np.arange(len(keys)), sizes)
        cell = np.concatenate([chunk.flatten().to_numpy() for chunk in cells.chunks])
        order = np.argsort(cell, kind="stable")
        found = [(np.empty(0, np.int64),) * 3]
        for members in np.split(rows[order], np.flatnonzero(np.diff(cell[order])) + 1):
            home, seeking = members[resident[members]], members[~resident[members]]
            for h in range(0, len(home), BLOCK):
                for s in range(0, len(seeking), BLOCK):
                    at, by = home[h:h + BLOCK], seeking[s:s + BLOCK]
                    found.append(_links(vectors[by], keys[by], vectors[at], keys[at], copies[at], least))
        return pa.table(dict(zip(("key", "links", "near"), map(np.concatenate, zip(*found)))))
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = 0.93, recall: float = RECALL) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    Returns one row per vector: ``(id_col, n_links, component_id, kept)`` with the number of
    other vectors linked directly, the smallest id reachable by links, and whether the row bears
    it.  A vector that is NULL, empty, zero or has a NULL or non-finite component, and one
    without a label, links with nothing.  Vectors of different length are never compared.  Equal
    vectors are searched once, with their number of copies.  Ids are integers; rows that share one
    are judged row by row, and a row without one links with nothing.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.when(F.col(id_col).isNotNull(), F.col(vector_col).cast("array<double>")).alias("vector"))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = written(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                      .withColumns({"width": F.size("vector"), "key": F.monotonically_increasing_id()}),
                      "vector-classes")

    indexes = {}
    for width, n in classes.groupBy("width").count().collect():
        sample = (classes.filter(F.col("width") == width).orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector")
                  .toArrow().column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width))
        indexes[width] = MultiIndex(_units(sample), max(2, round((n / CELL) ** 0.5)), least, recall)
    shared = spark.sparkContext.broadcast(indexes)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                raw = part.column("vector").flatten().to_numpy().reshape(-1, width)
                for at in range(0, len(raw), BLOCK):
                    index, block = shared.value[width], part.slice(at, BLOCK)
                    units = _units(raw[at:at + BLOCK])
                    n = len(units)
                    homes, route = index.homes(units), np.sort(index.route(units), axis=1)
                    # One row per vector at home, and one per vector and row of the grid that it visits.
                    vector = np.concatenate([np.arange(n), np.repeat(np.arange(n), route.shape[1])])
                    line, cell = np.divmod(np.concatenate([homes, route.ravel()]), index.size)
                    starts = np.flatnonzero(np.concatenate([
                        np.ones(n, bool), (np.diff(line[n:], prepend=-1) != 0) | (np.diff(vector[n:], prepend=-1) != 0)]))
                    row = pa.array(vector[starts])
                    packed = pa.array([v.tobytes() for v in raw[at:at + BLOCK]], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [block.column("label").take(row), block.column("width").take(row), pa.array(line[starts]),
                         pa.ListArray.from_arrays(pa.array(np.append(starts, len(cell)), pa.int32()), pa.array(cell)),
                         pa.array(starts < n), block.column("key").take(row), block.column("copies").take(row),
                         packed.take(row)],
                        ["label", "width", "line", "cells", "resident", "key", "copies", "vector"])

    kind = classes.schema["label"].dataType.simpleString()
    visits = classes.select("label", "width", "key", "copies", "vector").mapInArrow(
        visit, f"label {kind}, width int, line long, cells array<long>, resident boolean, key long, copies long, "
               "vector binary")
    visits = written(visits, "vector-visits")
    # A full row of the grid is cut into blocks of residents and of seekers; each pair of blocks is a group.
    line = ["label", "width", "line"]
    sides = visits.groupBy(*line).agg(
        F.ceil(F.count_if("resident") / ROW_BLOCK).alias("home_blocks"),
        F.ceil(F.count_if(~F.col("resident")) / ROW_BLOCK).alias("seek_blocks")).filter("home_blocks > 0")
    every = F.when(F.col("resident"), F.col("seek_blocks")).otherwise(F.col("home_blocks"))
    own = F.pmod(F.xxhash64("key"), F.when(F.col("resident"), F.col("home_blocks")).otherwise(F.col("seek_blocks")))
    spread = (visits.join(sides, line).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), every - 1)))
              .withColumn("pair", F.when(F.col("resident"), F.struct(F.col("own").alias("h"), F.col("other").alias("s")))
                          .otherwise(F.struct(F.col("other").alias("h"), F.col("own").alias("s")))))
    found = written(
        spread.select(*line, "pair", "cells", "resident", "key", "copies", "vector").groupBy(*line, "pair")
        .applyInArrow(_compare(least), "key long, links long, near long"), "vector-links")

    components = connected_components(found, "key", "near").withColumnRenamed("id", "key")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "key", "left").join(components, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    smallest = named.groupBy("component").agg(F.min("id").alias("first"))
    named = named.join(smallest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "first")
    # Rows that the search left out have no class and stay alone.
    result = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("first", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
