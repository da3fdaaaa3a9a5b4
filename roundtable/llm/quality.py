"""Document quality on an ordered scale: cumulative-link regression on hashed text.

One weight per hashed text feature is shared by all grades; ordered thresholds cut the
resulting line into grades: ``P(grade <= k) = sigmoid(threshold[k] - weights . features)``.
The fitted model gives an expected grade for ranking and a tail probability for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import hash_spans, slices, utf8, word_spans

BUCKETS = 1 << 18
SAMPLE = 12_000  # labelled documents used for fitting, chosen by a hash of their id


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row the hashed features and their values, a vector of length 1.

    Each word gives four features: itself, its first four bytes, its last three, and whether it
    repeats the word before, so that inflected forms, marks at word ends and stuttering count
    too.  Values are square roots of shares.
    """
    data, offsets = utf8(column)
    begin, end, rows = word_spans(data, offsets)
    last = end - 1
    head, tail = np.zeros(len(begin), np.uint64), np.zeros(len(begin), np.uint64)
    for k in range(4):
        byte = data[np.minimum(begin + k, last)] if len(begin) else data[:0]
        fold = ((byte >= 65) & (byte <= 90)) * np.uint8(32)
        head = head * np.uint64(257) + (byte + fold)
        if k < 3:
            tail = tail * np.uint64(257) + data[np.maximum(last - k, begin)]
    spread = np.uint64(0x9E3779B97F4A7C15)
    words = hash_spans(data, begin, end)
    repeated = np.append(False, words[1:] == words[:-1])[:len(words)]
    found = np.stack([words, head * spread, (tail + np.uint64(1 << 40)) * spread,
                      np.where(repeated, spread, ~spread)], axis=1)
    found = (found >> np.uint64(64 - 18)).astype(np.int32)
    for lo, hi in zip(rows[:-1].tolist(), rows[1:].tolist()):
        index, count = np.unique(found[lo:hi], return_counts=True)
        yield index, np.sqrt(count / max(1, 4 * (hi - lo))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class GradeModel:
    """Shared weights and ascending thresholds, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return _sigmoid(score[:, None] - self.thresholds)


def _telling(index: np.ndarray, grade: np.ndarray, sizes: np.ndarray, grades: int) -> np.ndarray:
    """How much each feature tells about the grade: squared log ratio of its rates on both sides
    of the threshold where they differ most, smoothed by 8 rows of the average."""
    seen = [np.bincount(index[np.repeat(grade == g, sizes)], minlength=BUCKETS) for g in range(grades)]
    every, out = sum(seen), np.zeros(BUCKETS)
    for k in range(1, grades):
        share = (grade < k).mean()
        if 0 < share < 1:
            low = sum(seen[:k]) + 8 * share
            out = np.maximum(out, np.abs(np.log(low / share) - np.log((every + 8 - low) / (1 - share))))
    return out ** 2 + 0.1


def fit_grades(index: np.ndarray, value: np.ndarray, start: np.ndarray, grade: np.ndarray, grades: int,
               steps: int = 150, rate: float = 0.5, penalty: float = 1e-5) -> GradeModel:
    """Maximum-likelihood fit by Adam on the whole sample.

    ``index`` and ``value`` hold the features of all rows in a row; ``start`` has each row's
    first position.  Rows must have at least one feature.  Features are scaled by how much they
    tell about the grade, so that the many rare words do not drown the few that matter.
    """
    share = np.cumsum(np.bincount(grade, minlength=grades))[:-1] / len(grade)
    share = share.clip(0.5 / len(grade), 1 - 0.5 / len(grade))
    model = GradeModel(np.zeros(BUCKETS), np.log(share / (1 - share)))
    sizes = np.diff(np.append(start, len(index)))
    row = np.repeat(np.arange(len(grade), dtype=np.int32), sizes)
    scale = _telling(index, grade, sizes, grades)
    value = value * scale[index].astype(np.float32)
    moment, square = np.zeros(BUCKETS + grades - 1), np.zeros(BUCKETS + grades - 1)
    for step in range(1, steps + 1):
        score = np.add.reduceat(model.weights[index] * value, start)
        below = np.ones((len(grade), grades + 1))
        below[:, 0] = 0
        below[:, 1:-1] = 1 - model.tails(score)
        at = np.arange(len(grade))
        upper, lower = below[at, grade + 1], below[at, grade]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(index, weights=value * (upper + lower - 1)[row], minlength=BUCKETS) / len(grade)
        bend = np.zeros(grades + 1)
        np.add.at(bend, grade + 1, upper * (1 - upper) / chance)
        np.add.at(bend, grade, -lower * (1 - lower) / chance)
        gradient = np.concatenate([slope - penalty * model.weights, bend[1:-1] / len(grade)])
        moment += 0.1 * (gradient - moment)
        square += 0.01 * (gradient ** 2 - square)
        move = rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model.weights += move[:BUCKETS]
        model.thresholds = np.sort(model.thresholds + 0.2 * move[BUCKETS:])
    return GradeModel(model.weights * scale, model.thresholds)


def train_grades(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "grade", sample: int = SAMPLE) -> GradeModel | None:
    """Fit the model on at most ``sample`` graded documents; None if there is none.

    ``grades`` holds ``(id_col, grade_col)`` with grades 0, 1, 2, ...  Rows with a NULL and
    documents without words are left out.
    """
    rated = grades.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    chosen = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = list(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grade"), pa.array([i.tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], ["id", "grade", "index", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, value, grade = [], [], []
        for batch in batches:
            for i, v, g in zip(*(batch.column(k).to_pylist() for k in ("index", "value", "grade"))):
                if i:
                    index.append(np.frombuffer(i, np.int32))
                    value.append(np.frombuffer(v, np.float32))
                    grade.append(g)
        if grade:
            start = np.concatenate([[0], np.cumsum([len(x) for x in index])[:-1]])
            model = fit_grades(np.concatenate(index), np.concatenate(value), start, np.array(grade),
                               max(2, max(grade) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.thresholds.tobytes()], pa.binary())],
                ["weights", "thresholds"])

    # The bounded sample is gathered in one task, not on the driver.
    fitted = (texts.join(chosen, "id").select("id", "grade", "text")
              .mapInArrow(run, "id long, grade int, index binary, value binary")
              .repartition(1).sortWithinPartitions("id", "grade")
              .mapInArrow(fit, "weights binary, thresholds binary").first())
    return GradeModel(*(np.frombuffer(x) for x in fitted)) if fitted else None


def grade_documents(docs: DataFrame, model: GradeModel | None, id_col: str = "doc_id", text_col: str = "text",
                    least: float = 0.5) -> DataFrame:
    """Grade every document: ``(id_col, expected_grade, top_probability, accepted)``.

    ``top_probability`` is the chance of the highest grade; documents reach ``accepted`` with
    ``least`` or more of it.  A text that is NULL or has no word gets grade 0 and is not
    accepted.  Without a model (no graded documents) grades are NULL and all are accepted.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("top_probability"), F.lit(True).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(
        GradeModel(model.weights.astype(np.float32), model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches, 1):
            score = np.array([float(fitted.weights[i] @ v) if len(i) else -np.inf
                              for i, v in features(batch.column(1))])
            tails = fitted.tails(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= least)],
                ["id", "expected_grade", "top_probability", "accepted"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, expected_grade double, top_probability double, accepted boolean")
            .withColumnRenamed("id", id_col))
