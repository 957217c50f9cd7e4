"""Integer vectors in shards, searched by blocks of queries in waves.

A search compares a stated set of queries with every row. Rows are dealt into
shards and queries into blocks, both of bounded size, and one task gets one
shard and one block. Shards are searched in waves: one, one, two, four and so on.
Each wave starts from the scores that the waves before have reached, so later
shards only give back what still beats them, and the results of a query stay few
however many shards there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers, stored

#: Rows of a shard and queries of a block that one task holds.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components take no part: their products would not fit a 64-bit score.
LARGEST = 2**26


def integer_vectors(df: DataFrame, *others: str | Column) -> DataFrame:
    """vec_id, vector (array<long>) and the given columns, one row per vec_id.

    Each component x becomes floor(256 * x). Rows take no part if vec_id is
    null or the vector is null, empty, or holds a null, non-finite or
    overlarge component. Of rows that repeat a vec_id the least one stays.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    whole = df.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    rows = whole.select(F.col("vec_id").cast("long"), scaled.alias("vector"), *others)
    rest = [c for c in rows.columns if c != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("one")).select("vec_id", "one.*")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of an integer matrix."""
    values = pa.concat_arrays(column.chunks).flatten().to_numpy() if column.num_chunks else np.zeros(0, np.int64)
    return values.reshape(len(column), -1)


def for_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles if all inner products stay exact in them, else as they are."""
    size = matrices[0].shape[1]
    top = [float(np.abs(m).max(initial=0)) for m in matrices]
    return [m.astype(np.float64) for m in matrices] if size * max(top) ** 2 < 2**52 else list(matrices)


def waves(shards: int) -> Iterator[tuple[int, int]]:
    """First and last shard of each wave; a wave is as large as all before it."""
    first = 0
    while first < shards:
        last = min(shards, max(1, 2 * first)) - 1
        yield first, last
        first = last + 1


def best_matches(
    rows: DataFrame,
    queries: DataFrame,
    by: list[str],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    most: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The `most` best rows of each query: columns `by`, vec_id, score and rank (from 1).

    `queries` has the columns `by` (long), vector and whatever `search` needs.
    `search(queries, rows)` gets a block and a shard whose vectors have equal
    length. It returns `by`, vec_id and score, and may leave out rows that score
    below the query's `reached`: its `most`-th best score so far, null while it
    has fewer. Higher scores come first, ties by smaller vec_id.
    """
    prepare_workers()
    schema = "".join(f"{c} long, " for c in by) + "vec_id long, score long"
    # Written once for all waves, and so apart from `rows`, which they may come from.
    queries = stored(queries, "vector-queries")
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_queries))

    def dealt(df: DataFrame, key: list[str], parts: int) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")

    rows = rows.select("*", F.size("vector").alias("dims"), dealt(rows, ["vec_id"], shards).alias("shard"))
    queries = queries.select("*", F.size("vector").alias("dims"), dealt(queries, by[:1], blocks).alias("block"))
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    best = rows.sparkSession.createDataFrame([], f"{schema}, rank int")
    for first, last in waves(shards):
        reached = best.filter(F.col("rank") == most).select(*by, F.col("score").alias("reached"))
        asked = queries.join(reached, by, "left").select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("shard"))
        part = rows.filter(F.col("shard").between(first, last))
        part = part.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        key = ["dims", "shard", "block"]
        found = asked.groupBy(*key).cogroup(part.groupBy(*key)).applyInArrow(search, schema)
        ranked = found.unionByName(best.drop("rank")).withColumn("rank", F.row_number().over(order))
        best = stored(ranked.filter(F.col("rank") <= most), "best-matches")
    return best
