"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row.

Rows are the leaves of one tree for each group, ordered by key; the groups'
roots are the leaves of a top tree.  Only every third level of a tree is stored.
To prove a row, the levels between are computed again from the stored nodes
below them, one aligned subtree at a time, and dropped once the row's siblings
have been read off.  Subtrees are independent, so any number of machines can
build or prove them, and none ever holds more than one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsight.session import save_table, ship_package, task_slots

FANOUT = 8
STORED_EVERY = 3
_SUBTREE = FANOUT**STORED_EVERY
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a NULL is a lone dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way up, left to right on each level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


@dataclass
class Manifest:
    """Stored levels, leaves first: ``trees`` of the groups, and ``top`` over the groups' roots."""

    trees: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset; None if it has no rows."""
        row = self.top[-1].first()
        return row and row.node


def build_manifest(rows: DataFrame, leaf: Column, tree: Column, order: Column,
                   carried: list[Column]) -> Manifest:
    """The manifest of ``rows``, whose digests are ``leaf``.

    Rows with equal ``tree`` (NULL is a value of its own, and comes first) form
    one tree, in ascending ``order``, NULLs first; equal keys are ordered by
    digest.  ``carried`` columns, such as the key, stay beside the leaves for
    :func:`prove`.  Rows may repeat; each is a leaf.
    """
    leaves = rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("node"),
                         F.struct(*carried).alias("row"))
    trees = _levels(_numbered(leaves))
    roots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "node",
                             F.struct("tree").alias("row"))
    return Manifest(trees, _levels(_numbered(roots)))


def prove(manifest: Manifest) -> DataFrame:
    """(carried columns, leaf, subroot, root, path) of every row.

    ``path`` holds, from the row up to the root, the digests of the siblings
    before and after each node.
    """
    root = manifest.top[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("node").alias("root"),
                                   F.array().cast(_PATH).alias("path"))
    groups = _extend(manifest.top, root).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("at"),
        F.col("node").alias("subroot"), "root", "path")
    return _extend(manifest.trees, groups).select(
        "row.*", F.col("node").alias("leaf"), "subroot", "root", "path")


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with ``at``, their place in their tree, and ``size``, the tree's leaves.

    Ranges of rows are sorted and numbered apart; the rows of the ranges before are added afterwards.
    """
    spark = leaves.sparkSession
    keys = ["tree", "order", "node"]
    placed = save_table(leaves.repartitionByRange(task_slots(spark), *keys).sortWithinPartitions(*keys)
                        .withColumn("id", F.monotonically_increasing_id()))
    # Spark's ids count up from the partition's number, which stands above bit 33.
    placed = placed.withColumn("part", F.shiftright("id", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("id").alias("rows"))
    tree = Window.partitionBy("tree")
    starts = parts.select(
        F.col("tree").alias("of"), F.col("part").alias("in"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"))
    same = placed["tree"].eqNullSafe(starts["of"]) & (placed["part"] == starts["in"])
    return save_table(placed.join(starts, same).select(
        "tree", (F.col("id") + F.col("shift")).alias("at"), "node", "size", "row"))


def _subtree(nodes: list[str], size: int) -> tuple[list[list[str]], int]:
    """The levels over some stored nodes, up to the next stored one or the tree's root.

    ``size`` counts the nodes of the whole tree on the lowest level; that of the highest is returned.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[at:at + FANOUT]).encode()).hexdigest()
                       for at in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels, size


def _block() -> Column:
    return F.expr(f"at div {_SUBTREE}").alias("block")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels from the leaves up to one node for each tree."""
    ship_package(leaves.sparkSession)
    schema = leaves.select("tree", "at", "node", "size").schema

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels, size = _subtree(table["node"].to_pylist(), table["size"][0].as_py())
        return pa.table({"tree": table["tree"][:1], "at": pa.array([table["at"][0].as_py() // _SUBTREE]),
                         "node": levels[-1], "size": pa.array([size])})

    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(save_table(levels[-1].select("tree", "at", "node", "size").groupBy("tree", _block())
                                 .applyInArrow(climb, schema)))
    return levels


def _extend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their whole paths, given those of the trees' roots."""
    ship_package(above.sparkSession)

    def descend(stored: pa.Table, upper: pa.Table) -> pa.Table:
        stored = stored.sort_by("at")
        levels, _ = _subtree(stored["node"].to_pylist(), stored["size"][0].as_py())
        beyond, paths = upper["path"][0].as_py(), []
        for at in range(len(stored)):
            path = []
            for level in levels[:-1]:
                first = at - at % FANOUT
                path.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1:first + FANOUT])})
                at //= FANOUT
            paths.append(path + beyond)
        count = len(stored)
        columns = {name: stored[name] for name in kept if name in stored.column_names}
        columns |= {name: pa.array([upper[name][0].as_py()] * count, pa.string()) for name in ("subroot", "root")}
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table(columns | {"path": pa.array(paths, kind)})

    kept = ["tree", "at", "node", "row"]

    def step(upper: DataFrame, stored: DataFrame) -> DataFrame:
        fields = [name for name in kept if name in stored.columns]
        schema = StructType(stored.select(fields).schema.fields + upper.select("subroot", "root", "path").schema.fields)
        return (stored.groupBy("tree", _block()).cogroup(upper.groupBy("tree", "at"))
                .applyInArrow(descend, schema))

    return reduce(step, reversed(levels[:-1]), above) if len(levels) > 1 else _same(levels[0], above)


def _same(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Trees of one leaf each: their leaves are their roots."""
    upper = above.select(F.col("tree").alias("of"), "subroot", "root", "path")
    return leaves.join(upper, F.col("tree").eqNullSafe(F.col("of"))).drop("of", "size")
