"""Exact vector search and hard negatives against plain loops over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkledger.llm.ball_trees import ball_tree, leaf_bounds, top_matches
from parkledger.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, vector int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with copies, ties and unusable rows."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    out = []
    for i in range(420):
        label = int(draw.integers(0, 4))
        vector = np.float32((centres[label] + draw.normal(size=6) * 0.7) / 4)
        out.append((i, [float(x) for x in vector], label, "x", 1))
    out += [(1000 + i, out[50][1], i % 4, "copy", 1) for i in range(60)]
    out += [(2000, None, 1, "x", 1), (2050, [0.1, None, 0.1, 0.1, 0.1, 0.1], 1, "x", 1), (2100, [math.nan] * 6, 2, "x", 1)]
    out += [(2150, [math.inf] * 6, 2, "x", 1), (2200, [0.0] * 6, 3, "x", 1), (2250, [], 3, "x", 1), (None, [0.5] * 6, 1, "x", 1)]
    out += [(2300, [0.3] * 6, None, "x", 1), (2350, [0.2, 0.3], 1, "short", 1), (2351, [0.4, 0.3], 1, "short", 1), out[0], out[100]]
    return out


def usable(rows):
    found = {}
    for i, vector, label, *_ in rows:
        if i is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            found[i] = ([math.floor(256 * x) for x in vector], label)
    return found


def scores_of(query, own, rows):
    alike = ((i, v) for i, (v, _) in rows.items() if i != own and len(v) == len(query))
    return sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i) for i, v in alike)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 90, "block_queries": 4}])
def test_top_matches_equal_a_full_comparison(spark, rows, sizes):
    found = top_matches(spark.createDataFrame(rows, SCHEMA), **sizes).collect()
    known = usable(rows)
    expected = [
        (i, rank, other, -score)
        for i in known
        if i % 50 == 0
        for rank, (score, other) in enumerate(scores_of(known[i][0], i, known)[:5], 1)
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 90, "block_queries": 4}])
def test_hard_negatives_equal_a_full_comparison(spark, rows, sizes):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), **sizes).collect()
    known = {i: r for i, r in usable(rows).items() if r[1] is not None}
    expected = []
    for i in (i for i in known if i % 50 == 0):
        ranked = [(-s, j) for s, j in scores_of(known[i][0], i, known)]
        for positive_score, positive in [(s, j) for s, j in ranked if known[j][1] == known[i][1]][:5]:
            hard = [(s, j) for s, j in ranked if known[j][1] != known[i][1] and 50 * positive_score <= 100 * s <= 95 * positive_score]
            expected += [(i, positive, rank, j, positive_score, s) for rank, (s, j) in enumerate(hard[:3], 1)]
    assert expected
    assert sorted(map(tuple, found)) == sorted(expected)


def test_large_components_keep_whole_scores(spark):
    rows = [(0, [200_000.0, 3.0]), (1, [200_000.0, 4.0]), (2, [200_000.0, 5.0]), (3, [1e30, 1.0])]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("rank").collect()
    big = (256 * 200_000) ** 2
    assert [(r.vec_id, r.score) for r in found] == [(2, big + 256 * 256 * 15), (1, big + 256 * 256 * 12)]


def test_empty_tables_have_no_matches(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert top_matches(nothing).isEmpty() and hard_negatives(nothing).isEmpty()


def test_label_may_be_an_expression(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(frame, F.lit(1)).isEmpty(), "one label has no negatives"


def test_leaves_below_the_reached_score_are_closed():
    draw = np.random.default_rng(5)
    points = np.floor(np.concatenate([draw.normal(c, 4, size=(300, 8)) for c in (-200, 0, 200)]))
    tree, query = ball_tree(points, 32), points[-1:]
    scores = np.sort((points @ query[0]))
    bounds = leaf_bounds(tree, query, scores[-5:-4])
    assert 0 < (bounds > -np.inf).sum() < bounds.size / 2
    for leaf, (a, b) in enumerate(zip(tree.edges[-1][:-1], tree.edges[-1][1:], strict=True)):
        best = (points[tree.order[a:b]] @ query[0]).max()
        assert best <= bounds[0, leaf] or best < scores[-5]
