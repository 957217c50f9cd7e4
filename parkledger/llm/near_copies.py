"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full sets.

Banding finds pairs that agree on all values of some table key. Tensoring makes
many table keys from few hashes: two small collections of short MinHash tuples
are drawn, and each pair of one tuple from either forms a key. With `side`
tuples a side there are side^2 tables for the MinHash work of 2*side tuples.

Rows with the same shingle set are one class, and only one of each class goes
on, so copies in any number cost nothing further. In every table the members of
a key are first compared with the key's smallest id alone, its head. Members
still apart from their head after that are compared with all others under that
head, block by block: a task gets two blocks of bounded size and gives back only
the links it has confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.components import connected_components
from parkledger.llm.runtime import prepare_workers, stored
from parkledger.llm.text_arrays import mix, shingle_sets

#: MinHash values of one tuple. A table key holds two tuples.
TUPLE = 2
#: Shingles in each of the two blocks that one task compares.
BLOCK_SHINGLES = 1_000_000
_BLOCK = 8192
_SEEDS = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64)


def _signature(shingles: np.ndarray, side: int) -> np.ndarray:
    """The smallest value of each of 2 * side * TUPLE hash functions over the shingles."""
    seeds = _SEEDS[: 2 * side * TUPLE, None]
    least = np.full(len(seeds), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        hashed = (shingles[None, start : start + _BLOCK] ^ seeds) * np.uint64(0x9E3779B97F4A7C15)
        np.minimum(least, (hashed ^ (hashed >> np.uint64(29))).min(axis=1), out=least)
    return (mix(least) >> np.uint64(33)).astype(np.int32)


def sketches(docs: DataFrame, words: int, side: int) -> DataFrame:
    """Per document: doc_id, n_shingles, code and check (two hashes of its shingle set), signature (null for an empty set)."""
    names = ["doc_id", "n_shingles", "code", "check", "signature"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, checks, signatures = [], [], [], []
            for found in shingle_sets(batch.column(1), words, lower=True):
                sizes.append(len(found))
                codes.append(int(mix(found).sum().view(np.int64)))
                checks.append(int(mix(found + np.uint64(1)).sum().view(np.int64)))
                signatures.append(_signature(found, side) if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(signatures, pa.list_(pa.int32()))], names)

    schema = "doc_id long, n_shingles long, code long, check long, signature array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and its full shingle set as a sorted array."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), words, lower=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(whole, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are alike enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right")).alias("common")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common, (F.size("left") + F.size("right")).alias("total"))
    return both.filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _links_in_blocks(under: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents under the same head, one of them apart from it, that are not in one component yet.

    `under` has head, doc_id, component, apart and shingles. Heads with more
    shingles than a block are dealt over several tasks by document.
    """
    sizes = F.size("shingles")
    heads = under.groupBy("head").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(F.col("apart"), sizes).otherwise(0)) / BLOCK_SHINGLES).cast("int").alias("rows"),
        F.ceil(F.sum(sizes) / BLOCK_SHINGLES).cast("int").alias("columns"),
    )
    dealt = under.join(heads.filter("members > 1 and rows > 0"), "head")
    row, column = F.pmod(F.xxhash64("doc_id"), "rows").cast("int"), F.pmod(F.xxhash64("doc_id"), "columns").cast("int")
    rows = dealt.filter("apart").select("*", F.lit(True).alias("first"), row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    columns = dealt.select("*", F.lit(False).alias("first"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"))

    def compare(block: pa.Table) -> pa.Table:
        ids, components, first = (block[c].to_numpy() for c in ("doc_id", "component", "first"))
        lists = block["shingles"].combine_chunks()
        codes, sizes_ = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes_) - sizes_
        known, places = np.unique(codes, return_inverse=True)
        mark, found = np.zeros(len(known), np.int64), []
        for i in np.flatnonzero(first):
            own = places[starts[i] : starts[i] + sizes_[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[places], starts)
            mark[own] = 0
            alike = 100 * common >= percent * (sizes_[i] + sizes_ - common)
            found += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in np.flatnonzero(alike & ~first & (components != components[i]))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    parts = rows.unionByName(columns).select("head", "row", "column", "doc_id", "component", "first", "shingles")
    return parts.groupBy("head", "row", "column").applyInArrow(compare, "a long, b long").distinct()


def groups_under_keys(tables: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Group documents that share a key and whose full shingle sets are alike enough: columns node, component.

    `tables` has doc_id and key, one row for each table that a document stands
    in. Texts without words are linked with nothing; documents without links
    are left out.
    """
    shared = tables.groupBy("key").agg(F.count("*").alias("members"), F.min("doc_id").alias("head")).filter("members > 1").select("key", "head")
    members = tables.join(shared, "key").filter("doc_id <> head")
    pairs = stored(members.select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")

    # Written first, so that the planner knows how small the ids are before it decides to shuffle the texts.
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    sets = stored(_sets(texts, words).filter(F.size("shingles") > 0), "shingle-sets")
    links = stored(_confirmed(pairs, sets, percent), "confirmed-links")
    groups = connected_components(links)

    component = groups.withColumnRenamed("node", "doc_id")
    own = pairs.select(F.col("a").alias("head"), F.col("b").alias("doc_id")).join(component, "doc_id", "left")
    heads = groups.select(F.col("node").alias("head"), F.col("component").alias("head_component"))
    own = own.join(heads, "head", "left").withColumn("component", F.coalesce("component", "doc_id"))
    under = own.withColumn("apart", F.col("component") != F.coalesce("head_component", "head")).drop("head_component")
    several = under.groupBy("head").agg(F.count("*").alias("members"), F.max("apart").alias("some")).filter("members > 1 and some").select("head")
    more = stored(_links_in_blocks(under.join(several, "head").join(sets, "doc_id"), percent), "confirmed-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return groups


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, side: int = 8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of 100.

    Texts are lower-cased (A-Z) and cut into words at white space; a document's
    set holds its distinct `words`-word shingles, or its whole sequence if it
    has fewer words. A text without words, or a null one, is linked with
    nothing. A pair at 0.8 shares no table key with a chance of about 0.0006.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable, itself
    included) and kept (doc_id = component_id). A null doc_id forms no links
    and has a null component_id; rows with equal ids and texts stay rows.
    """
    prepare_workers()
    all_ = stored(sketches(docs, words, side), "sketches")
    same = ["n_shingles", "code", "check"]
    classes = all_.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "signature")).alias("one"))
    classes = stored(classes.select(*same, "one.*"), "classes")

    def tuple_at(place):
        return F.slice("signature", place * TUPLE + 1, F.lit(TUPLE))

    number = F.sequence(F.lit(0), F.lit(side - 1))
    keys = F.flatten(F.transform(number, lambda i: F.transform(number, lambda j: F.xxhash64(i, j, tuple_at(i), tuple_at(j + side)))))
    tables = classes.select("doc_id", F.explode(keys).alias("key"))
    groups = groups_under_keys(tables, docs, words, percent)

    ends = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("group"))
    found = all_.drop("signature").join(ends, same, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents with one of each near-copy group left, the one with the smallest doc_id; all columns stay."""
    groups = near_copy_groups(docs, **options).filter("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(groups, docs["doc_id"].cast("long") == groups["copy_id"], "left_anti")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy groups of all documents on four-word shingles."""
    return near_copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
