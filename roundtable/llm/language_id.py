"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import slices, utf8

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
PIECE = 1 << 18  # characters handled at a time
UNDETERMINED = "und"


def _ngrams(column: pa.Array) -> Iterator[Iterator[np.ndarray]]:
    """For every row its hashed character n-grams, piece by piece."""
    data, offsets = utf8(column)

    def pieces(lo: int, hi: int) -> Iterator[np.ndarray]:
        points = np.frombuffer(data[lo:hi].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        for at in range(0, len(points), PIECE):
            # The overlap lets n-grams cross from one piece into the next.
            part = points[at:at + PIECE + ORDERS[-1] - 1]
            own = min(PIECE, len(points) - at)
            rolled = np.zeros(len(part), np.uint32)
            for n in ORDERS:
                m = len(part) - n + 1
                if m <= 0:
                    break
                rolled = (rolled[:m] * np.uint32(0x01000193)) ^ part[n - 1:]
                yield (rolled[:own] * np.uint32(0x9E3779B1)) >> np.uint32(16)

    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield pieces(lo, hi)


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    smoothing: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from all rows with a text and a language: languages, log priors, log-probability matrix.

    Counts are summed per task and then per language and bucket, so what reaches the driver
    is bounded by the number of languages times ``BUCKETS``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
        for batch in slices(batches, 1):
            for lang, grams in zip(batch.column(0).to_pylist(), _ngrams(batch.column(1))):
                counts[lang][BUCKETS] += 1  # the last place counts documents
                for index in grams:
                    counts[lang][:BUCKETS] += np.bincount(index, minlength=BUCKETS)
        for lang, found in counts.items():
            filled = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(filled)), pa.array(filled), pa.array(found[filled])], ["lang", "bucket", "n"])

    rows = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toArrow())
    langs = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(langs), BUCKETS + 1))
    place = {lang: i for i, lang in enumerate(langs)}
    counts[[place[x] for x in rows.column("lang").to_pylist()], rows.column("bucket").to_numpy()] = \
        rows.column("n").to_numpy()
    grams = counts[:, :BUCKETS] + smoothing
    prior = np.log(counts[:, BUCKETS] / max(1.0, counts[:, BUCKETS].sum()))
    return langs, prior, np.log(grams / grams.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict each row's language from its whole text: ``(id_col, lang_pred, score)``.

    ``score`` is the posterior probability of the predicted language.  A text that is NULL
    or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    Ties go to the language that sorts first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    langs, prior, table = model
    shared = docs.sparkSession.sparkContext.broadcast((langs, prior, np.ascontiguousarray(table.T, np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, prior, table = shared.value
        for batch in slices(batches, "text"):
            found: list[tuple[str, float]] = []
            for letters, grams in zip(batch.column("letters").to_pylist(), _ngrams(batch.column("text"))):
                if not letters or not langs:
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = prior.copy()
                for index in grams:
                    total += table.take(index, axis=0).sum(axis=0, dtype=np.float64)
                best = int(np.argmax(total))
                found.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
