"""Near-duplicate embeddings: every pair up to a given angle, without comparing all pairs in full.

Vectors are scaled to length one and turned by a fixed random rotation, which
spreads their differences evenly over all coordinates.  These are split into
blocks of 16.  If two vectors lie within a squared distance, they lie within a
proportional share of it in at least one block, so a range join on every block
finds all of them.  The union of what the blocks find is verified with the
original vectors in double precision.

Vectors are dealt to tiles, and a task joins two tiles.  Tasks return counts
and one star of links for each connected group, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.components import connected_components, spanning_links
from civicflow.llm.tables import saved

BLOCK = 16
# Vectors of one side compared at once.
ROWS = 1024


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float):
    """Yield the positions of all pairs of rows of ``a`` and ``b`` with at least that cosine."""
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turn = rotation(a.shape[1])
    low_a, low_b = ((x @ turn).astype(np.float32) for x in (unit_a, unit_b))
    budget = 2 - 2 * cosine
    for start in range(0, len(a), ROWS):
        near = np.zeros((len(low_a[start:start + ROWS]), len(b)), bool)
        for at in range(0, a.shape[1], BLOCK):
            x, y = low_a[start:start + ROWS, at:at + BLOCK], low_b[:, at:at + BLOCK]
            share = budget * x.shape[1] / a.shape[1] + 1e-5  # more than rounding can take away
            half = ((x * x).sum(axis=1)[:, None] - share) / 2
            near |= x @ y.T >= half + (y * y).sum(axis=1) / 2
        i, j = np.nonzero(near)
        for part in range(0, len(i), 100_000):
            p, q = i[part:part + 100_000] + start, j[part:part + 100_000]
            same = np.einsum("ij,ij->i", unit_a[p], unit_b[q]) >= cosine
            yield p[same], q[same]


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, tile_rows: int = 8192) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked if the cosine of their embeddings is at least ``cosine``.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest
    ``vec_id`` reachable, its own included, and ``kept`` says that it is its own.
    Embeddings that are null, empty or zero, or hold a null or non-finite
    number, link with nothing, nor do those of different lengths.  Rows with
    equal embeddings are linked through one of them.  Other columns are
    ignored; an empty table gives an empty result.

    All tiles of a length meet, so the work grows with the square of the number
    of distinct vectors: at this distance no coarser test rules out tiles.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.expr("v is not null and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
                    " and exists(v, x -> x <> 0)")
    classes = saved(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                        .where("id is not null"), "vectors")
    tiles = max(1, -(-classes.count() // tile_rows))
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    placed = classes.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        F.size("v").alias("size"), F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "tile", "id", "copies", "v")

    def match(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        a, b = group[group["tile"] == low], group[group["tile"] == high]
        count = pd.Series(0, index=pd.Index(group["id"].unique()))
        left, right = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(a) and len(b):
            ids_a, ids_b, n_a, n_b = (x[c].to_numpy() for c in ("id", "copies") for x in (a, b))
            links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            for i, j in close_pairs(np.stack(a["v"]), np.stack(b["v"]), cosine):
                other = ids_a[i] != ids_b[j]
                i, j = i[other], j[other]
                links_a += np.bincount(i, n_b[j], len(a)).astype(np.int64)
                links_b += np.bincount(j, n_a[i], len(b)).astype(np.int64)
                left, right = spanning_links(np.concatenate([left, ids_a[i]]), np.concatenate([right, ids_b[j]]))
            count[ids_a] += links_a
            if low != high:
                count[ids_b] += links_b
        count = count[count > 0]
        return pd.DataFrame({"a": np.r_[count.index.to_numpy(np.int64), left], "b": np.r_[count.index.to_numpy(np.int64), right],
                             "links": np.r_[count.to_numpy(np.int64), np.zeros(len(left), np.int64)]})

    found = saved(placed.groupBy("size", "low", "high").applyInPandas(match, "a bigint, b bigint, links bigint"), "matches")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    named = (classes.join(counts, "id", "left").join(groups, "id", "left")
                    .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, "v", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id") == F.col("component_id")))
