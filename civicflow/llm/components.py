"""Connected groups of linked ids, found by repeated contraction.

Each round points every node at one of its neighbours and merges the two, so
the graph shrinks until no link is left.  Rounds alternate between preferring
the smallest neighbour, which folds a star of any size at once, and preferring
a pseudo-random one, which shortens chains by a constant share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in the bigint columns ``a`` and ``b``.

    ``component`` is the smallest id reachable over links in either direction.
    Links with a null end are ignored; an id linked only to itself is absent.
    """
    edges = saved(links.where("a <> b")
                       .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        salt = len(rounds)
        order = F.xxhash64("id", F.lit(salt)) if salt % 2 else F.col("id")
        choice = F.struct(order.alias("order"), "id")
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("id")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("id")))
        best = ends.groupBy("node").agg(F.min(choice).alias("best"))
        own = best.withColumn("id", F.col("node")).select("node", F.least("best", choice)["id"].alias("head"))
        heads = saved(own, "heads")
        rounds.append(heads)
        merged = (edges.join(heads.toDF("a", "a_head"), "a").join(heads.toDF("b", "b_head"), "b")
                       .where("a_head <> b_head")
                       .select(F.least("a_head", "b_head").alias("a"),
                               F.greatest("a_head", "b_head").alias("b")).distinct())
        edges = saved(merged, "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop().toDF("node", "root")
    while rounds:
        later = roots.toDF("head", "later")
        roots = (rounds.pop().join(later, "head", "left")
                             .select("node", F.coalesce("later", "head").alias("root")))
    roots = saved(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by a star per connected group: fewer links than ids, same groups."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(ids))
    return ids[other], ids[root[other]]
