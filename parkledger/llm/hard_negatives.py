"""Hard negatives by the threshold algorithm over per-dimension sorted lists.

A shard keeps one list of its rows for each dimension, sorted by that component.
An anchor reads every list from the end where its own component's sign makes
products largest. Rows met for the first time are looked up and scored whole.
What is left unread can score at most the sum of the products at the present
depth, the threshold. Reading stops once the threshold lies strictly below the
k-th best score of everything the anchor looks for, or all rows have been met.

That is done twice: for the anchor's best rows of its own label (positives), and
for the best rows of other labels whose score lies in a window below a positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import stored
from parkledger.llm.vectors import best_matches, for_products, integer_vectors, matrix

#: Rows first read from each list; every further reading doubles the depth.
FIRST_DEPTH = 16
_NONE = -np.iinfo(np.int64).max
_ALL = np.iinfo(np.int64).max


class Window(NamedTuple):
    """Scores an anchor looks for, the number of rows it wants there, and the score that waves before have reached."""

    key: tuple[int, ...]
    least: int
    greatest: int
    reached: int


class SortedLists:
    """Rows of a shard with a sorted list of them for each dimension."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.points, self.ids, self.labels = points, ids, labels
        self.rising = np.argsort(points, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(points.T, self.rising.astype(np.int64), axis=1)

    def scored(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows as they are met, their scores, and the threshold for all rows not met yet."""
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        count, start, depth = len(self.ids), 0, FIRST_DEPTH
        unmet = np.ones(count, bool)
        while start < count:
            stop = min(count, depth)
            met = np.zeros(count, bool)
            met[self.rising[up, start:stop]] = True
            met[self.rising[down, count - stop : count - start]] = True
            if not len(up) and not len(down):
                met[:] = True
            fresh = np.flatnonzero(met & unmet)
            unmet[fresh] = False
            threshold = anchor[up] @ self.values[up, stop - 1] + anchor[down] @ self.values[down, count - stop]
            yield fresh, (self.points[fresh] @ anchor).astype(np.int64), threshold if unmet.any() else -np.inf
            start, depth = stop, 2 * depth

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[Window], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, ids and scores of its `most` best rows among the `wanted` ones."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        for rows, scores, threshold in self.scored(anchor):
            good = wanted[rows]
            rows, scores = rows[good], scores[good]
            going = False
            for i, window in enumerate(windows):
                inside = (scores >= max(window.least, window.reached)) & (scores <= window.greatest)
                if inside.any():
                    ids, all_scores = np.append(found[i][0], self.ids[rows[inside]]), np.append(found[i][1], scores[inside])
                    top = np.lexsort((ids, -all_scores))[:most]
                    found[i] = ids[top], all_scores[top]
                last = found[i][1][-1] if len(found[i][1]) == most else window.least
                going |= threshold >= max(last, window.reached)
            if not going:
                break
        return found


def _search(same_label: bool, by: list[str], most: int):
    """A search of one shard for a block of anchors: rows of the anchor's label, or of all others."""

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(shard):
            anchors, points = for_products(matrix(asked["vector"]), matrix(shard["vector"]))
            lists = SortedLists(points, shard["vec_id"].to_numpy(), shard["label"].to_numpy())
            keys = list(zip(*(asked[c].to_pylist() for c in by), strict=True))
            limits = (asked["least"].to_pylist(), asked["greatest"].to_pylist(), asked["reached"].fill_null(_NONE).to_pylist())
            windows = [Window(*w) for w in zip(keys, *limits, strict=True)]
            ids, labels = asked["anchor_id"].to_numpy(), asked["label"].to_numpy()
            by_anchor = np.argsort(ids, kind="stable")
            for some in np.split(by_anchor, np.flatnonzero(np.diff(ids[by_anchor])) + 1):
                one = some[0]
                wanted = ((lists.labels == labels[one]) == same_label) & (lists.ids != ids[one])
                own = [windows[i] for i in some]
                for window, (rows, scores) in zip(own, lists.best(anchors[one], wanted, own, most), strict=True):
                    found += [(*window.key, i, s) for i, s in zip(rows.tolist(), scores.tolist(), strict=True)]
        names = [*by, "vec_id", "score"]
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    return search


def _hundredth(number: Column) -> Column:
    """A whole number divided by 100, rounded down."""
    return ((number - F.pmod(number, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame,
    label: str | Column = "label",
    every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    **sizes: int,
) -> DataFrame:
    """Rows of other labels that score close below an anchor's positives.

    Anchors are the rows whose vec_id is divisible by `every`. A row's score is
    its integer inner product with the anchor. The positives are the anchor's
    `positives` best rows of its own label. For each of them, the `negatives`
    best rows of other labels are returned whose score lies within `percent` of
    the positive's. `vectors` has vec_id, embedding and label; rows with a null
    label take no part, nor do those that integer_vectors leaves out.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Ties go to the smaller vec_id.
    """
    named = F.col(label) if isinstance(label, str) else label
    rows = integer_vectors(vectors.filter(named.isNotNull()), named.cast("long").alias("label"))
    rows = stored(rows, "labelled-vectors")
    anchors = rows.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("anchor_id"), "vector", "label")

    anywhere = anchors.select("*", F.lit(_NONE).alias("least"), F.lit(_ALL).alias("greatest"))
    near = best_matches(rows, anywhere, ["anchor_id"], _search(True, ["anchor_id"], positives), positives, **sizes)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Whole scores s with low * positive <= 100 * s <= high * positive.
    low, high = (F.col("positive_score") * p for p in percent)
    span = (-_hundredth(-low)).alias("least"), _hundredth(high).alias("greatest")
    by = ["anchor_id", "positive_score"]
    windows = near.select(*by).distinct().select(*by, *span).filter("least <= greatest").join(anchors, "anchor_id")
    hard = best_matches(rows, windows, by, _search(False, by, negatives), negatives, **sizes)
    hard = hard.select(*by, "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, by).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh row first moves on to the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark.read.parquet(f"{source_dir}/embeddings.parquet"), moved)
