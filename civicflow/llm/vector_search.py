"""Exact nearest vectors by inner product, without finishing most of the products.

Vectors become whole numbers and are laid out by dimension.  Scores grow one
block of dimensions at a time.  What the remaining dimensions can still add is
at most the product of the two vectors' remaining lengths (their mass), so a
candidate that cannot reach the k-th best score any more is out, and once few
are left they are compacted and the next blocks are summed over them only.

Candidates and queries are dealt to tiles, and every tile of queries meets
every tile of candidates in a task of its own, which returns its k best for
each query.  So the work grows with the product of the two tables, but no task
holds more than two tiles and the driver holds no vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from civicflow.llm.tables import saved

BLOCK = 16
# Queries summed at once.
QUERIES = 32
# While a larger share of the candidates is left, all are summed together, which costs less than picking them out.
CROWDED = 0.2
# Below this squared length, sums of products are exact as doubles.
EXACT = 2 ** 53


def remaining_mass(vertical: np.ndarray) -> list[np.ndarray]:
    """For each block of dimensions, the length of what lies behind it, a little too long rather than too short."""
    squares = np.add.reduceat(vertical.astype(np.float64) ** 2, np.arange(0, len(vertical), BLOCK), axis=0)
    behind = squares[::-1].cumsum(axis=0)[::-1] - squares
    return list(np.sqrt(np.maximum(behind, 0) + 1) * (1 + 1e-9))


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vertical: np.ndarray, ids: np.ndarray, k: int):
    """Yield (query ids, candidate ids, scores) of the ``k`` best candidates of each query, ties to smaller ids.

    ``queries`` has a row for each query, ``vertical`` a row for each dimension.
    """
    mass, query_mass = remaining_mass(vertical), remaining_mass(queries.T)
    for start in range(0, len(queries), QUERIES):
        rows = slice(start, start + QUERIES)
        group, group_ids = queries[rows], query_ids[rows]
        other = group_ids[:, None] != ids
        scores, floor, block = group[:, :BLOCK] @ vertical[:BLOCK], np.full(len(group), -np.inf), 0
        if len(ids) > k:
            # The best k after one block, scored in full, give a floor that the best k overall must reach.
            front = np.argpartition(np.where(other, -scores, np.inf), k - 1, axis=1)[:, :k]
            full = np.einsum("qd,dqk->qk", group, vertical[:, front])
            floor = np.where(np.take_along_axis(other, front, axis=1), full, -np.inf).min(axis=1)
        while block < len(mass):
            alive = other & (scores + query_mass[block][rows][:, None] * mass[block] >= floor[:, None])
            block += 1
            if block == len(mass) or np.count_nonzero(alive) < CROWDED * alive.size:
                break
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            scores += group[:, part] @ vertical[part]
        q, c = np.nonzero(alive)
        total = scores[q, c]
        for block in range(block, len(mass)):
            for d in range(block * BLOCK, min((block + 1) * BLOCK, len(vertical))):
                total += group[q, d] * vertical[d, c]
            stay = total + query_mass[block][rows][q] * mass[block][c] >= floor[q]
            q, c, total = q[stay], c[stay], total[stay]
        order = np.lexsort((ids[c], -total, q))
        q, c, total = q[order], c[order], total[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield group_ids[q[top]], ids[c[top]], total[top].astype(np.int64)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``id`` and ``v``, each component times ``scale`` rounded down, of all rows that take part."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("x"))
    # False or null for null, NaN and infinite components too.
    fits = F.expr(f"id is not null and size(x) > 0 and aggregate(x, 0D, (s, c) -> s + {scale * scale}D * c * c) < {2.0 ** 62}D")
    return rows.where(fits).select("id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, tile_rows: int = 16384) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``.  A score is the inner
    product of the embeddings after ``floor(scale * x)``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller id.  Rows with a query's own id are no candidates for it, and a
    query with fewer than ``k`` candidates gets them all.  Left out on both
    sides are null ids, embeddings that are null, empty or hold a null or
    non-finite component, and those too long for scores of 64 bits.  Embeddings
    are only compared with those of equal size.  A repeated row of ``vectors``
    is found as often as it occurs; of queries with the same id, that with the
    smallest embedding counts.  Other columns are ignored; an empty table gives
    an empty result.
    """
    found = saved(whole_numbers(vectors, scale), "vectors")
    asked = saved(whole_numbers(queries, scale).groupBy("id").agg(F.min("v").alias("v")), "queries")

    def dealt(rows: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        return rows.select(F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(own_tiles)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_tiles - 1))).alias(other), "id", "v")

    tiles, query_tiles = (max(1, -(-rows.count() // tile_rows)) for rows in (found, asked))
    keys = ["size", "tile", "query_tile"]
    candidates = dealt(found, "tile", tiles, "query_tile", query_tiles).groupBy(*keys)
    searches = dealt(asked, "query_tile", query_tiles, "tile", tiles).groupBy(*keys)

    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        numbers = rows["v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        return rows["id"].to_numpy(), numbers

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            (ids, numbers), (query_ids, asked_for) = arrays(left), arrays(right)
            longest = max((m.astype(np.float64) ** 2).sum(axis=1).max() for m in (numbers, asked_for))
            kind = np.float64 if longest < EXACT else np.int64
            parts = list(best_matches(asked_for.astype(kind), query_ids, np.ascontiguousarray(numbers.T, kind), ids, k))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = searches.cogroup(candidates).applyInArrow(
        lambda right, left: match(left, right), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
