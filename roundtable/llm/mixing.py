"""Mix sources to target weights with a low-discrepancy schedule of token blocks.

The documents of each source are shuffled by a hash of their id and laid end to end; that line
of words is cut into equal blocks.  Slots of the mix are points of the golden-ratio sequence
mapped through the sources' cumulative shares, so every stretch of the mix has each source in
nearly its share.  The r-th slot of a source takes its r-th block and starts over after the last
one.  Everything here is built-in functions, joins and windows over small or bucketed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1024  # words of a block
WEIGHTS = (5.0, 2.0, 1.0)
BUCKETS = 4096  # hash ranges of a source's line that are summed on their own
_PERIOD = 1 << 31
_GOLDEN = 1327217885  # odd number nearest to _PERIOD / golden ratio


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source from ``(source, size)`` rows: ``(source, number, source_size, target)``.

    Sources in code-point order, NULL last, get ``weights`` in turn and share ``share`` times
    all words by weight.  A target stops at ``most`` times its source's size, and the excess
    goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = total.withColumn("number", F.row_number().over(everything) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights) + 1)
    ranked = ranked.select("source", "number", "source_size", weight.alias("weight"),
                           (F.col("source_size") * F.lit(float(most))).alias("cap"))
    # In order of cap per weight the sources that reach their cap come first; the first one that
    # does not shows the level, the words per unit of weight, for all the rest.
    line = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    zero = F.lit(0.0)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), zero)
    over = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), zero)
    levelled = ranked.withColumn("level", left / over).withColumn("place", F.row_number().over(line))
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"),
                              F.struct("place", "level"))).over(whole)
    target = F.when(open_level.isNull() | (F.col("place") < open_level["place"]), F.col("cap")).otherwise(
        open_level["level"] * F.col("weight"))
    return levelled.select("source", "number", "source_size", target.alias("target"))


def schedule(uses: DataFrame) -> DataFrame:
    """Slots of the mix, ``(number, rank, slot)``, for sources ``(number, uses)``.

    Point ``slot * golden ratio`` modulo 1 falls into one source's part of the cumulative
    shares; a source's slots are ranked in slot order.  The sequence gives each source its
    number of slots up to a small difference: surplus slots are left empty and missing ones
    follow at the end.
    """
    spark = uses.sparkSession
    uses = uses.filter("uses > 0")
    total = uses.agg(F.sum("uses")).first()[0] or 0
    high = F.sum("uses").over(Window.orderBy("number")) / F.lit(float(max(total, 1)))
    parts = uses.select("number", "uses", high.alias("high"), (high - F.col("uses") / F.lit(float(max(total, 1))))
                        .alias("low"))
    # A grid over [0, 1) turns the search for a point's source into an equi-join.
    cells = F.sequence(F.greatest(F.floor(F.col("low") * BUCKETS) - 1, F.lit(0)), F.floor(F.col("high") * BUCKETS))
    parts = parts.withColumn("cell", F.explode(cells))
    point = (F.col("id") % _PERIOD * _GOLDEN % _PERIOD) / F.lit(float(_PERIOD))
    points = spark.range(total).select(F.col("id").alias("slot"), point.alias("point"),
                                       F.floor(point * BUCKETS).alias("cell"))
    found = (points.join(parts, "cell").filter("point < high").groupBy("slot")
             .agg(F.min_by(F.struct("number", "uses"), "high").alias("part"))
             .select("slot", "part.number", "part.uses", F.floor(F.col("slot") / (1 << 16)).alias("stretch")))
    counts = found.groupBy("number", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("number", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    ranked = (found.withColumn("place", place).join(offsets, ["number", "stretch"])
              .select("number", (F.col("offset") + F.col("place")).alias("rank"), "slot", "uses")
              .filter("rank < uses").select("number", "rank", "slot"))
    met = counts.groupBy("number").agg(F.sum("n").alias("met"))
    missing = (uses.join(met, "number", "left").withColumn("met", F.coalesce("met", F.lit(0))).filter("met < uses")
               .select("number", F.explode(F.sequence("met", F.col("uses") - 1)).alias("rank"))
               .select("number", "rank", (F.col("rank") + total).alias("slot")))
    return ranked.unionByName(missing)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                draw_col: str | None = None) -> DataFrame:
    """Schedule the mix: one row per document part and slot.

    Returns ``(id_col, number, row, size, source_size, target, pass, slot, first_word, words)``:
    ``words`` words of the document from ``first_word`` on (from 0) stand in ``slot``; a slot's
    parts follow each other by ``row``.  ``number`` is the source's; with it, ``row`` tells
    apart rows that share an id.  ``pass``
    counts the times that the source was started over.  Documents that the mix does not take,
    and those without words, have one row with 0 words and no slot.  Each source's words add
    up to its target, rounded, and no document is taken more than ``most`` times.  Documents are
    shuffled by ``draw_col``, or by their id without one.
    """
    own = [F.col(draw_col).alias("own")] if draw_col else []
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(
        F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *own), "mix-sizes")
    size = F.col("source_size")
    want = F.round("target").cast("long")
    passes = F.when(size > 0, F.floor(want / size)).otherwise(0)
    blocks = F.ceil(size / BLOCK)
    plan = source_targets(sized, weights, share, most).withColumns({"want": want, "passes": passes, "blocks": blocks})
    plan = plan.withColumn("rest", F.col("want") - F.col("passes") * size).withColumn(
        "uses", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK))
    plan = written(plan, "mix-sources")

    draw = F.xxhash64(F.lit("line"), "own" if draw_col else "id", "size")
    rows = (sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumns({"draw": draw, "bucket": F.shiftrightunsigned(draw, 52)}))
    inside = Window.partitionBy("number", "bucket").orderBy("draw", "id", "size")
    sums = rows.groupBy("number", "bucket").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("number", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    lined = (rows.withColumns({
        "place": F.row_number().over(inside),
        "within": F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
        .join(offsets, ["number", "bucket"]).withColumn("start", F.col("offset") + F.col("within"))
        .withColumn("row", F.shiftleft(F.col("bucket"), 40) + F.col("place")))

    def parts(number: Column) -> Column:
        """The parts of a document in one pass over its source, one for each block it lies in."""
        end = F.least(F.col("start") + F.col("size"),
                      F.when(number < F.col("passes"), F.col("source_size")).otherwise(F.col("rest")))

        def part(block: Column) -> Column:
            low = F.greatest("start", block * BLOCK)
            return F.struct(number.alias("pass"), (number * F.col("blocks") + block).alias("rank"),
                            (low - F.col("start")).alias("first_word"),
                            (F.least(end, (block + 1) * BLOCK) - low).alias("words"))

        inner = F.transform(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK)), part)
        return F.when(end > F.col("start"), inner).otherwise(F.filter(F.array(part(F.lit(0).cast("long"))), lambda _: F.lit(False)))

    taken = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), parts))
    pieces = lined.select("id", "row", "size", "source_size", "target", "number", F.explode_outer(taken).alias("part"))
    pieces = pieces.select("id", "row", "size", "source_size", "target", "number", "part.*")
    placed = pieces.join(schedule(plan.select("number", "uses")), ["number", "rank"], "left")
    return placed.select(F.col("id").alias(id_col), "number", "row", "size", "source_size", "target", "pass", "slot",
                         "first_word", F.coalesce("words", F.lit(0)).cast("long").alias("words"))
