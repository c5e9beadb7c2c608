"""Connected components of a link table, by random contraction.

Every round each node points at the neighbour (or itself) that comes first, and
the links are redrawn between the nodes pointed at.  Nodes are ordered by value
and by a fresh random rank in turn: the first folds stars around a least node
at once, the second removes a constant share of the nodes whatever the graph's
shape, so long chains need about as many rounds as the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.session import save_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, the component being its least node.

    ``links`` has two columns of one type; direction, repeats, self-links and
    links with a NULL end do not matter (a node that only links to itself is
    its own component).  Each round's tables are written to the shared folder,
    so a lost executor never reruns earlier rounds.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    rest = save_table(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct())
    labels, seed = None, 0
    while labels is None or not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(_order("b", seed)), _order("a", seed))
        steps = save_table(both.groupBy("a").agg(first.alias("s"))
                           .select(F.col("a").alias("from"), F.col("s.node").alias("to")))
        ends = (rest.join(steps.toDF("a", "to_a"), "a").join(steps.toDF("b", "to_b"), "b")
                .where(F.col("to_a") != F.col("to_b")))
        rest = save_table(ends.select(F.least("to_a", "to_b").alias("a"),
                                      F.greatest("to_a", "to_b").alias("b")).distinct())
        if labels is None:
            labels = steps.toDF("node", "label")
        else:
            labels = save_table(
                labels.join(steps.toDF("label", "to"), "label", "left")
                .select("node", F.coalesce("to", "label").alias("label")))
        seed += 1
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")


def _order(node: str, seed: int) -> Column:
    rank = F.xxhash64(F.col(node), F.lit(seed)) if seed % 2 else F.lit(0).cast("long")
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))
