"""Text scores from a byte-level language model by context-tree weighting.

A text is its words in lower case, one space between them and a line end at its end.  Each byte
is eight binary decisions, and each decision has a tree of contexts: the preceding 0 to ``DEPTH``
bytes.  Every context estimates the decision by Krichevsky and Trofimov's rule from its counts in
the corpus, and context-tree weighting mixes the estimates of all depths by how well each part of
the tree explains the corpus.  The scores are compared with a smoothed word-frequency baseline.

Every context of the corpus counts, however rare.  The counts are a Spark table, dealt out by the
last ``SPLIT`` bytes of the context, so that all longer contexts with the same end are weighted in
one task.  Only the contexts shorter than that, whose number the alphabet bounds, are weighted on
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import hash_words, slices, utf8, written

DEPTH = 5
SPLIT = 3
RESOLUTION = 1 << 22  # words and bytes in context that hold less of the corpus are joined, not broadcast
CHUNK = 1 << 19  # bytes of text handled at a time
TREE = 1 << 19  # bytes in context weighted at a time
CACHE_BITS = 21
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CONTEXT, _WORD = 0, 1


def contexts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks ``(first row, last row + 1, keys, offsets)``; a key is a byte below its ``DEPTH`` predecessors.

    The nearest predecessor stands highest, so keys in order have contexts with the same end together.
    """
    data, offsets = utf8(column)
    row, rows = 0, len(column)
    while row < rows:
        first, size, parts = row, 0, []
        while row < rows and size < CHUNK:
            # bytes.split() cuts at exactly the bytes that separate words.
            words = data[offsets[row]:offsets[row + 1]].tobytes().translate(_LOWER).split()
            parts.append(b"\n" * DEPTH + b" ".join(words) + b"\n")
            size += len(parts[-1])
            row += 1
        stream = np.frombuffer(b"".join(parts), np.uint8)
        keys = np.zeros(len(stream) - DEPTH, np.uint64)
        for back in (*reversed(range(DEPTH)), DEPTH):
            keys <<= np.uint64(8)
            keys |= stream[back:back + len(keys)]
        sizes = np.array([len(p) for p in parts])
        # The last keys of a text would predict the padding of the next one.
        real = np.ones(len(keys), bool)
        real[(np.cumsum(sizes)[:-1, None] - np.arange(1, DEPTH + 1)).ravel()] = False
        yield first, row, keys[real], np.concatenate([[0], np.cumsum(sizes - DEPTH)[:-1]])


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    joined, weight = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.zeros(0, np.int64)
    return joined[first], np.add.reduceat(weight[order], first) if len(first) else weight


class _Tally:
    """Counts of keys, merged whenever many parts have come in."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, values: np.ndarray) -> None:
        keys, counts = np.unique(values, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        if len(self.keys) == 16:
            merged = _summed(self.keys, self.counts)
            self.keys, self.counts = [merged[0]], [merged[1]]

    def batch(self, kind: int) -> pa.RecordBatch:
        keys, counts = _summed(self.keys, self.counts) if self.keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
            ["kind", "key", "n"])


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of words (by hash) and of bytes in context over all rows: ``(kind, key, n)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bytes_ = _Tally(), _Tally()
        for batch in slices(batches, 0, CHUNK):
            words.add(hash_words(batch.column(0))[0])
            for _, _, keys, _ in contexts(batch.column(0)):
                bytes_.add(keys)
        yield words.batch(_WORD)
        yield bytes_.batch(_CONTEXT)

    return written(docs.select(F.col(text_col).alias("text")).mapInArrow(run, "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log(gamma(x)) for x > 0 by Stirling's series, after moving x up by 8."""
    y = x + 8
    product = np.ones_like(x)
    for i in range(8):
        product = product * (x + i)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a whole sequence."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _merged(node: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct nodes of a sorted array, each row's place among them, and the sums of ``values`` by node."""
    new = np.append(True, node[1:] != node[:-1])[:len(node)]
    first = np.flatnonzero(new)
    return node[first], np.cumsum(new) - 1, [np.add.reduceat(v, first) if len(first) else v for v in values]


def _climb(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None,
           depths: int) -> tuple[list[tuple], np.ndarray]:
    """Weight contexts from the longest up, over ``depths`` lengths.

    A node is the decision's place in the byte followed by the context, nearest byte first; nodes
    must be sorted.  ``below`` is how well all longer contexts explain the corpus, None if there
    are none.  Returns per length, longest first, ``(nodes, place of each longer node, zeros,
    ones, share that stops here)``, and how well each node of the shortest length explains the
    corpus with all below it.
    """
    steps = []
    for step in range(depths):
        node, up, sums = _merged(node >> np.uint64(8 * (step > 0)), zeros, ones, *([] if below is None else [below]))
        zeros, ones = sums[:2]
        own = _block(zeros, ones)
        if below is None:
            stop, below = np.ones(len(node)), own
        else:
            stop = 1 / (1 + np.exp(np.clip(sums[2] - own, -700, 700)))
            below = np.logaddexp(own, sums[2]) - np.log(2)
        steps.append((node, up, zeros, ones, stop))
    return steps, below


def _descend(step: tuple, mixed: np.ndarray, left: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, ...]:
    """Continue the mixture of the next shorter contexts, given for each node, by one byte.

    ``final`` is the probability of a one if the context goes no further; a node that the corpus
    does not hold keeps that of its longest suffix in the corpus.
    """
    _, _, zeros, ones, stop = step
    estimate = (ones + 0.5) / (zeros + ones + 1)
    final = np.where(zeros + ones > 0, mixed + left * estimate, final)
    return mixed + left * stop * estimate, left * (1 - stop), final


def _decisions(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of a byte's eight decisions the keys' order by node, and nodes, zeros and ones in that order."""
    context, byte = keys >> np.uint64(8), keys & np.uint64(255)
    for level in range(8):
        prefix = np.uint64(1 << level) | (byte >> np.uint64(8 - level))
        node = (prefix << np.uint64(8 * DEPTH)) | context
        order = np.argsort(node, kind="stable")
        one = ((byte >> np.uint64(7 - level)) & np.uint64(1)).astype(np.int64)
        yield order, node[order], (counts * (1 - one))[order], (counts * one)[order]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of sorted batches, cut only between contexts that differ in their last ``SPLIT`` bytes."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    drop = np.uint64(8 * (DEPTH + 1 - SPLIT))
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= TREE:
            table = pa.Table.from_batches(waiting).combine_chunks()
            end = table.column(0).to_numpy().view(np.uint64) >> drop
            cut = int(np.searchsorted(end, end[-1]))
            if cut:
                yield tuple(c.to_numpy() for c in table.slice(0, cut).columns)
            waiting, size = table.slice(cut).to_batches(), 0
    if waiting and sum(b.num_rows for b in waiting):
        yield tuple(c.to_numpy() for c in pa.Table.from_batches(waiting).columns)


def _dealt(pairs: DataFrame) -> DataFrame:
    """``pairs`` with all contexts of one end in one partition, in order."""
    return pairs.repartition(F.shiftright("key", 8 * (DEPTH + 1 - SPLIT))).sortWithinPartitions("key")


class ShortContexts:
    """The mixture along all contexts shorter than ``SPLIT`` bytes."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        """Takes the sums over all contexts of ``SPLIT`` bytes by the next shorter one."""
        order = np.argsort(node)
        steps, _ = _climb(node[order], zeros[order], ones[order], below[order], SPLIT)
        state = (np.zeros(1), np.ones(1), np.full(1, 0.5))
        up = np.zeros(len(steps[-1][0]), np.int64)
        found = []
        for i in range(SPLIT - 1, -1, -1):
            state = _descend(steps[i], *(x[up] for x in state))
            found.append((steps[i][0], *state))
            up = steps[i][1]
        # Shorter contexts have smaller numbers, so all lengths share one sorted array.
        self.nodes, self.mixed, self.left, self.final = (np.concatenate(x) for x in zip(*found))

    def find(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The state of ``_descend`` at each node, or at its longest suffix in the corpus."""
        state = np.zeros(len(node)), np.ones(len(node)), np.full(len(node), 0.5)
        open_ = np.arange(len(node)) if len(self.nodes) else np.zeros(0, np.int64)
        for _ in range(SPLIT):
            at = np.minimum(np.searchsorted(self.nodes, node[open_]), len(self.nodes) - 1)
            hit = self.nodes[at] == node[open_]
            for out, value in zip(state, (self.mixed, self.left, self.final)):
                out[open_[hit]] = value[at[hit]]
            open_ = open_[~hit]
            node = node >> np.uint64(8)
        return state


def fit_short_contexts(pairs: DataFrame) -> ShortContexts:
    """Weight all contexts of the corpus ``(key, n)`` and return the short ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _subtrees(batches):
            for _, node, zeros, ones in _decisions(keys.view(np.uint64), counts):
                steps, below = _climb(node, zeros, ones, None, DEPTH + 1 - SPLIT)
                last = steps[-1]
                short, _, sums = _merged(last[0] >> np.uint64(8), last[2], last[3], below)
                yield pa.RecordBatch.from_arrays([pa.array(short.view(np.int64)), *map(pa.array, sums)],
                                                 ["node", "zeros", "ones", "below"])

    sums = (_dealt(pairs).mapInArrow(run, "node long, zeros long, ones long, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow())
    node, *values = (c.to_numpy() for c in sums.columns)
    return ShortContexts(node.view(np.uint64), *values)


def context_scores(pairs: DataFrame, wanted: DataFrame, short: ShortContexts) -> DataFrame:
    """log10 probability of each byte in context in ``wanted``: ``(key, score)``.

    ``pairs`` are the counts ``(key, n)`` of the corpus and ``wanted`` has distinct keys, which
    the corpus need not hold.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, asked in _subtrees(batches):
            asked = asked > 0
            if not asked.any():
                continue
            score = np.zeros(len(keys))
            bits = keys.view(np.uint64) & np.uint64(255)
            for level, (order, node, zeros, ones) in enumerate(_decisions(keys.view(np.uint64), counts)):
                steps, _ = _climb(node, zeros, ones, None, DEPTH + 1 - SPLIT)
                above, up, _ = _merged(steps[-1][0] >> np.uint64(8))
                state = shared.value.find(above)
                for i in range(len(steps) - 1, -1, -1):
                    state = _descend(steps[i], *(x[up] for x in state))
                    up = steps[i][1]
                one = state[2][up]
                bit = (bits[order] >> np.uint64(7 - level)) & np.uint64(1)
                score[order] += np.log10(np.where(bit, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(keys[asked]), pa.array(score[asked])], ["key", "score"])

    both = (pairs.select("key", "n", F.lit(0).alias("asked"))
            .unionByName(wanted.select("key", F.lit(0).cast("long").alias("n"), F.lit(1).alias("asked")))
            .groupBy("key").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")))
    return _dealt(both).mapInArrow(run, "key long, score double")


def _lookup(keys: np.ndarray, scores: np.ndarray):
    """A function from keys to their scores, NaN for those not in the sorted ``keys``, that remembers its answers."""
    known = np.full(1 << CACHE_BITS, np.uint64(2**64 - 1))
    values = np.zeros(1 << CACHE_BITS, np.float32)

    def find(wanted: np.ndarray) -> np.ndarray:
        slot = ((wanted * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        out = values[slot]
        new = np.flatnonzero(known[slot] != wanted)
        if len(new):
            distinct, first, place = np.unique(wanted[new], return_index=True, return_inverse=True)
            found = np.full(len(distinct), np.nan, np.float32)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
                found = np.where(keys[at] == distinct, scores[at], found)
            out[new] = found[place]
            known[slot[new[first]]], values[slot[new[first]]] = distinct, found
        return out
    return find


def score_texts(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                resolution: int = RESOLUTION) -> DataFrame:
    """Score every text with the model and the baseline learned from ``counts``.

    Returns ``(id_col, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)``.
    Tokens are the words and one end per text; ``n_known`` of them occur in the corpus.  Scores
    are log10 probabilities; a NULL or empty text is its end alone.  The baseline gives a token
    with count c the share (c + 1) / (N + V + 1) for N tokens of V kinds in the corpus.
    ``counts`` must come from ``corpus_counts``.

    Frequent words and bytes in context are known to every task, at most ``resolution`` of each;
    the others are joined.  The scores do not depend on ``resolution``.
    """
    spark = docs.sparkSession
    words = counts.filter(F.col("kind") == _WORD).select("key", "n")
    texts = int(counts.filter((F.col("kind") == _CONTEXT) & (F.col("key").bitwiseAND(F.lit(255)) == 10))
                .agg(F.sum("n")).first()[0] or 0)
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, kinds = total + texts, kinds + (texts > 0)
    least = total / resolution
    common = words.filter(F.col("n") >= least).toArrow()
    order = np.argsort(common.column("key").to_numpy())
    pairs = counts.filter(F.col("kind") == _CONTEXT).select("key", "n")
    short = fit_short_contexts(pairs)
    least = (pairs.agg(F.sum("n")).first()[0] or 0) / resolution
    usual = context_scores(pairs, pairs.filter(F.col("n") >= least), short).select(
        "key", F.col("score").cast("float")).toArrow()
    place = np.argsort(usual.column("key").to_numpy())
    shared = spark.sparkContext.broadcast((
        usual.column("key").to_numpy()[place].view(np.uint64), usual.column("score").to_numpy()[place],
        common.column("key").to_numpy()[order], common.column("n").to_numpy()[order]))
    scale = float(np.log10(total + kinds + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual_keys, usual_scores, keys, n = shared.value
        score = _lookup(usual_keys, usual_scores)
        logs = np.append(np.log10(n + 1.0), 0.0)
        for batch in slices(batches, "text", CHUNK):
            hashes, rows = hash_words(batch.column("text"))
            hashes = hashes.view(np.int64)
            at = np.searchsorted(keys, hashes)
            known = keys[np.minimum(at, len(keys) - 1)] == hashes if len(keys) else np.zeros(len(hashes), bool)
            at[~known] = len(keys)
            base = np.concatenate([[0.0], np.cumsum(logs[at])])
            met = np.concatenate([[0], np.cumsum(known)])
            model, size = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            unusual, open_ = [np.zeros(0, np.uint64)], np.zeros(batch.num_rows + 1, np.int32)
            for first, last, found, starts in contexts(batch.column("text")):
                value = score(found)
                missing = np.isnan(value)
                value[missing] = 0
                model[first:last] = np.add.reduceat(value, starts, dtype=np.float64)
                size[first:last] = np.diff(np.append(starts, len(found)))
                unusual.append(found[missing])
                open_[first + 1:last + 1] = np.add.reduceat(missing, starts, dtype=np.int32)
            tokens = np.diff(rows) + 1
            rare = pa.ListArray.from_arrays(pa.array(rows - met[rows], pa.int32()),
                                            pa.array(hashes[~known]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(tokens, pa.int64()),
                 pa.array(np.diff(met[rows]) + int(texts > 0), pa.int64()),
                 pa.array(np.diff(base[rows]) + np.log10(texts + 1.0) - tokens * scale), pa.array(model),
                 pa.array(size), rare,
                 pa.ListArray.from_arrays(pa.array(np.cumsum(open_, dtype=np.int32)),
                                          pa.array(np.concatenate(unusual).view(np.int64)))],
                ["row", "id", "n_tokens", "n_known", "base_score", "score", "bytes", "rare", "unusual"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scored = written(source.mapInArrow(
        run, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, bytes long, "
             "rare array<long>, unusual array<long>"), "text-scores")
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain")))
    places = scored.select("row", F.explode("unusual").alias("key"))
    added = (places.join(written(context_scores(pairs, places.select("key").distinct(), short), "context-scores"), "key")
             .groupBy("row").agg(F.sum("score").alias("added")))
    zero = F.lit(0)
    score = F.col("score") + F.coalesce("added", F.lit(0.0))
    return scored.drop("rare", "unusual").join(rest, "row", "left").join(added, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))
