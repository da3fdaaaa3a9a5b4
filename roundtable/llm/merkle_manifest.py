"""A Merkle tree over a table: one digest that vouches for every row, and a proof for each.

Rows are leaves.  Each group of rows has a tree of its own, in order of id, and the roots of the
groups are the leaves of one more tree.  Two neighbouring nodes make one node of the level above; a
node without a neighbour is hashed alone.

A tree is cut into aligned blocks of ``2 ** HEIGHT`` leaves.  One task builds a block and keeps its
nodes in van Emde Boas order: the upper half of the levels first, then each subtree below it, all
laid out the same way, so a walk from a leaf to the top touches few stretches of memory.  The roots
of the blocks are the leaves of the next, much smaller tree.  Proofs go the other way, from the top
down: each block adds the siblings inside it to those above its root.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import written

HEIGHT = 12
NODES = "tree string, size long, at long, node string"
PROOFS = "tree string, at long, node string, tops array<string>, proof array<string>"


def digest(*parts: str | Column) -> Column:
    """SHA-256, in hex, of all parts put together; a part is its byte count and value, or ``-`` for NULL."""
    texts = [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


@lru_cache
def addresses(levels: int) -> list[list[int]]:
    """Where a full tree of so many levels keeps its nodes: one list per level, from the root down."""
    if levels == 1:
        return [[0]]
    upper, lower = levels // 2, levels - levels // 2
    first, each = 2 ** upper - 1, 2 ** lower - 1
    return [*addresses(upper), *([first + tree * each + at for tree in range(2 ** upper) for at in level]
                                 for level in addresses(lower))]


class Block:
    """The nodes above up to ``2 ** HEIGHT`` neighbouring leaves of a level with ``size`` nodes."""

    def __init__(self, leaves: list[str], size: int, height: int = HEIGHT):
        # The only block of its level ends at the root of the tree; any other has full height.
        self.levels = height if size > 2 ** height else (size - 1).bit_length()
        self.address = addresses(self.levels + 1)
        self.store = [""] * (2 ** (self.levels + 1) - 1)
        self.counts = [0] * self.levels + [len(leaves)]
        for at, leaf in zip(self.address[self.levels], leaves):
            self.store[at] = leaf
        for level in range(self.levels - 1, -1, -1):
            self.counts[level] = (self.counts[level + 1] + 1) // 2
            for i in range(self.counts[level]):
                both = self.node(level + 1, 2 * i) + self.node(level + 1, 2 * i + 1)
                self.store[self.address[level][i]] = hashlib.sha256(both.encode()).hexdigest()

    def node(self, level: int, i: int) -> str:
        return self.store[self.address[level][i]] if i < self.counts[level] else ""

    def siblings(self, leaf: int) -> list[str]:
        """What a leaf is hashed with on its way up: ``<`` and a left sibling, ``>`` and a right one or nothing."""
        return ["<>"[1 - ((leaf >> up) & 1)] + self.node(self.levels - up, (leaf >> up) ^ 1) for up in range(self.levels)]


def _block(table: pa.Table, height: int) -> tuple[pa.Table, Block]:
    table = table.sort_by("at")
    return table, Block(table["node"].to_pylist(), table["size"][0].as_py(), height)


def _roots(nodes: DataFrame, height: int) -> DataFrame:
    """The level of block roots above ``nodes``."""
    def run(table: pa.Table) -> pa.Table:
        table, block = _block(table, height)
        size = -(-table["size"][0].as_py() // 2 ** height)
        return pa.table({"tree": table["tree"][:1], "size": [size], "at": [table["at"][0].as_py() >> height],
                         "node": [block.node(0, 0)]})
    return nodes.groupBy("tree", F.shiftright("at", height)).applyInArrow(run, NODES)


def _descend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Proofs of ``nodes`` from those of their block roots."""
    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table, block = _block(table, height)
        n, rest = table.num_rows, top["proof"][0].as_py()
        proofs = [block.siblings(i) + rest for i in range(n)]
        return pa.table({"tree": table["tree"], "at": table["at"], "node": table["node"],
                         "tops": pa.array([top["tops"][0].as_py()] * n, pa.list_(pa.string())),
                         "proof": pa.array(proofs, pa.list_(pa.string()))})
    return (nodes.groupBy("tree", F.shiftright("at", height).alias("_block"))
            .cogroup(above.groupBy("tree", F.col("at").alias("_block"))).applyInArrow(run, PROOFS))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` and its ``size``, sorted in parallel."""
    ordered = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("_row", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("_row", 33).alias("_part")
    counts = ordered.groupBy("tree", part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    places = counts.select("tree", "_part", "_first", before.alias("_before"), F.sum("_n").over(tree).alias("size"))
    return (ordered.withColumn("_part", part).join(places, ["tree", "_part"])
            .withColumn("at", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before"))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All levels of block roots, from ``nodes`` to one node per tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(written(_roots(levels[-1], height), "merkle-roots"))
    return levels


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """Build the tree over the digests in column ``leaf`` and attach each row's proof.

    Adds ``subroot`` (of the row's group), ``root`` (of all) and ``proof``, the siblings from the leaf
    to the root as ``fold`` reads them.  Groups are ordered by name in UTF-8 bytes, rows without a
    group first.  Rows of a group are ordered by ``order``, a missing one first, then by digest, so
    repeated ids and rows give the same tree on every run.  An empty table has no root and gives an
    empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    inner = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("row"), named.alias("tree"),
                        F.col(order).alias("_order"), F.col(leaf).alias("node"))
    leaves = written(_numbered(inner, ["_order", "node"]).drop("_order"), "merkle-numbered")
    nodes = leaves.select("tree", "size", "at", "node")
    lower = _climb(nodes, height)
    trees = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    groups = written(_numbered(trees, ["name"]), "merkle-groups")
    upper = _climb(groups.select("tree", "size", "at", "node"), height)

    nothing = F.array().cast("array<string>")
    proofs = upper[-1].select("tree", "at", "node", F.array("node").alias("tops"), nothing.alias("proof"))
    for level in reversed(upper[:-1]):
        proofs = _descend(level, proofs, height)
    proofs = (proofs.join(groups.select("at", "name"), "at")
              .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "node",
                      F.array(F.col("node"), F.col("tops")[0]).alias("tops"), "proof"))
    for level in reversed(lower[:-1]):
        proofs = _descend(level, proofs, height)
    return (leaves.select("row", "tree", "at").join(proofs, ["tree", "at"])
            .select("row.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "proof"))


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and its proof lead to.  A changed row leads to another root."""
    def up(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        both = F.when(sibling.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other))
        return F.sha2(both.cast("binary"), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def siblings_digest(proof: str | Column = "proof") -> Column:
    """SHA-256, in hex, of a proof's siblings put together, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "").cast("binary"), 256)
