"""Exact top-k search by inner product: branch and bound on a ball tree per shard.

A ball holds some rows within a radius of their centre, so no inner product with
a query exceeds that of the centre plus radius times the query's length. Balls
are halved until they are leaves. A query goes down only into balls whose bound
reaches its k-th best score so far, then visits the leaves in the order of their
bounds until none can hold a better row. Nothing is approximate: a leaf is left
out only if its bound lies strictly below the k-th score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import stored
from parkledger.llm.vectors import best_matches, for_products, integer_vectors, matrix

#: Rows of a leaf.
LEAF_ROWS = 64
#: Widens a ball's bound, so that rounding never puts it below a true score.
SLACK = 1e-9
_NONE = -np.iinfo(np.int64).max


class BallTree(NamedTuple):
    """Rows in leaf order; ball `i` of a level holds rows edges[i] to edges[i + 1] and halves into balls 2i and 2i + 1 of the next."""

    order: np.ndarray
    edges: list[np.ndarray]
    centres: list[np.ndarray]
    radii: list[np.ndarray]


def ball_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> BallTree:
    """Halve the rows along the line between two far points of each ball until balls are leaves."""
    order, edges = np.arange(len(points)), [np.array([0, len(points)])]
    while np.diff(edges[-1]).max() > leaf_rows:
        cuts = [0]
        for a, b in zip(edges[-1][:-1], edges[-1][1:], strict=True):
            inside = points[order[a:b]]
            one = inside[np.argmax(((inside - inside.mean(axis=0)) ** 2).sum(axis=1))]
            other = inside[np.argmax(((inside - one) ** 2).sum(axis=1))]
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(inside @ (other - one), half)]
            cuts += [a + half, b]
        edges.append(np.array(cuts))
    centres, radii = [], []
    for level in edges:
        balls = [points[order[a:b]] for a, b in zip(level[:-1], level[1:], strict=True)]
        centres.append(np.array([ball.mean(axis=0) for ball in balls]))
        radii.append(np.array([np.sqrt(((ball - c) ** 2).sum(axis=1).max()) for ball, c in zip(balls, centres[-1], strict=True)]))
    return BallTree(order, edges, centres, radii)


def leaf_bounds(tree: BallTree, queries: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """Upper bound of each query (row) in each leaf (column); minus infinity below balls that cannot hold a row that counts."""
    lengths = np.sqrt((queries**2).sum(axis=1))
    bounds = np.full((len(queries), 1), np.inf)
    for level, (centres, radii) in enumerate(zip(tree.centres, tree.radii, strict=True)):
        if level:
            bounds = np.repeat(bounds, 2, axis=1)
        own = np.full(bounds.shape, -np.inf)
        for ball in range(len(centres)):
            open_ = np.flatnonzero(bounds[:, ball] > -np.inf)
            reach = lengths[open_] * (radii[ball] + SLACK * (radii[ball] + np.abs(centres[ball]).sum()))
            own[open_, ball] = queries[open_] @ centres[ball] + reach
        bounds = np.minimum(bounds, own)
        bounds[bounds < reached[:, None]] = -np.inf
    return bounds


def search_shard(queries: np.ndarray, own: np.ndarray, reached: np.ndarray, points: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the `most` best rows for each query, apart from the row with the query's own id.

    `reached` is the score below which a query needs no row. Where there are
    fewer rows, scores are the smallest integer.
    """
    queries, points = for_products(queries, points)
    tree = ball_tree(points.astype(np.float64))
    points, ids = points[tree.order], ids[tree.order]
    bounds = leaf_bounds(tree, queries.astype(np.float64), reached.astype(np.float64))
    turns = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), most), _NONE)
    found = np.zeros((len(queries), most), np.int64)
    going = np.arange(len(queries))
    for turn in range(turns.shape[1]):
        leaves = turns[going, turn]
        bar = np.maximum(scores[going, -1], reached[going])
        best = bounds[going, leaves]
        open_ = (best > -np.inf) & (best >= bar)
        going, leaves = going[open_], leaves[open_]
        if not len(going):
            break
        by_leaf = np.argsort(leaves, kind="stable")
        for some in np.split(by_leaf, np.flatnonzero(np.diff(leaves[by_leaf])) + 1):
            who, leaf = going[some], leaves[some[0]]
            a, b = tree.edges[-1][leaf], tree.edges[-1][leaf + 1]
            fresh = (queries[who] @ points[a:b].T).astype(np.int64)
            fresh[own[who][:, None] == ids[a:b]] = _NONE
            better = (fresh >= scores[who, -1:]).any(axis=1)
            who, fresh = who[better], fresh[better]
            all_scores = np.hstack([scores[who], fresh])
            all_ids = np.hstack([found[who], np.broadcast_to(ids[a:b], fresh.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :most]
            scores[who], found[who] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return scores, found


def top_matches(vectors: DataFrame, every: int = 50, most: int = 5, **sizes: int) -> DataFrame:
    """The `most` rows with the highest inner product for each query row.

    Queries are the rows whose vec_id is divisible by `every`; candidates are
    all rows but the query's own. `vectors` has vec_id and embedding; see
    integer_vectors for the rows that take no part. Vectors of different length
    are not compared. Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller vec_id. A query without candidates has no row.
    """
    rows = stored(integer_vectors(vectors), "integer-vectors")
    queries = rows.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(shard):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        own = asked["query_id"].to_numpy()
        reached = asked["reached"].fill_null(_NONE).to_numpy()
        scores, found = search_shard(matrix(asked["vector"]), own, reached, matrix(shard["vector"]), shard["vec_id"].to_numpy(), most)
        filled = (scores > _NONE) & (scores >= reached[:, None])
        return pa.table([np.repeat(own, filled.sum(axis=1)), found[filled], scores[filled]], names)

    return best_matches(rows, queries, ["query_id"], search, most, **sizes).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
