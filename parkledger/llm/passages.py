"""Removal of long passages that repeat anywhere in a corpus, by seed and extend.

A window is a fixed number of consecutive words. Every window is given one
anchor: of the short word runs inside it, the one with the smallest hash. Equal
windows have equal anchors, so repeats can only lie where an anchor repeats.

1. Seed: every text is cut into anchors, about one per fifteen words, each with
   the place of the windows that chose it. Anchors are counted over the corpus,
   and the anchors that occur once drop out.
2. Extend: an anchor that repeats is extended both ways, to every window around
   it that holds it. If all its occurrences stand in the same words, all their
   windows repeat; otherwise the windows are compared one by one. Only these are
   hashed for a shuffle, from the texts as they are dealt out for step 3.
3. The windows found are merged to the longest repeats and their words removed.

A passage shared by any number of documents is never compared pair by pair:
counts are summed before they are shuffled, and the joins have one row per key
on one side, so a hot key can be split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers, stored
from parkledger.llm.text_arrays import joined, mix, runs, slices, words_of

#: Words of an anchor.
ANCHOR_WORDS = 8


def least_in_runs(codes: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` codes, the place of its smallest; the first of equal ones."""
    places, have = np.arange(len(codes)), 1
    while have < width:
        step = min(have, width - have)
        left, right = places[:-step], places[step:]
        places = np.where(codes[left] <= codes[right], left, right)
        have += step
    return places


def _anchor_rows(ids: pa.Array, first_row: int, data: np.ndarray, offsets: np.ndarray, window: int) -> list | None:
    """Columns anchor, around, row, start, windows of one run of texts."""
    words = words_of(data, offsets)
    if len(words.codes) < window:
        return None
    seeds, windows = joined(words.codes, ANCHOR_WORDS), joined(words.codes, window)
    chosen = least_in_runs(seeds, window - ANCHOR_WORDS + 1)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))[: len(windows)]
    starts = np.flatnonzero(np.arange(len(windows)) + window <= words.first[texts + 1])
    if not len(starts):
        return None
    chosen, texts, windows = chosen[starts], texts[starts], windows[starts]
    heads = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
    sizes = np.diff(heads, append=len(starts))
    place = (np.arange(len(starts)) - np.repeat(heads, sizes)).astype(np.uint64)
    around = mix(np.add.reduceat(mix(windows + place), heads) + sizes.astype(np.uint64))
    owners = texts[heads]
    return [
        pa.array(seeds[chosen[heads]].view(np.int64)),
        pa.array(around.view(np.int64)),
        ids.take(pa.array(owners + first_row)),
        pa.array(starts[heads] - words.first[owners], pa.int32()),
        pa.array(sizes, pa.int32()),
    ]


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors of each text: anchor, around (hash of all words its windows cover), row, start (first window), windows (how many)."""
    names = ["anchor", "around", "row", "start", "windows"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                if columns := _anchor_rows(batch.column(0), first, data, offsets, window):
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("row", "text").mapInArrow(cut, "anchor long, around long, row long, start int, windows int")


def window_codes(marked: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows that the runs in `marks` (start, windows) name: row, start, code."""
    names = ["row", "start", "code"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, marks = (batch.column(batch.schema.get_field_index(name)) for name in ("row", "text", "marks"))
            for first, data, offsets in slices(texts):
                words = words_of(data, offsets)
                here = marks.slice(first, len(offsets) - 1)
                starts, sizes = (field.to_numpy() for field in here.flatten().flatten())
                owners = np.repeat(np.repeat(np.arange(len(here)), here.value_lengths().to_numpy()), sizes)
                places = runs(starts.astype(np.int64), sizes.astype(np.int64))
                codes = joined(words.codes, window)[words.first[owners] + places]
                columns = [ids.take(pa.array(owners + first)), pa.array(places, pa.int32()), pa.array(codes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return marked.mapInArrow(cut, "row long, start int, code long")


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Windows that occur more than once, as runs: row, start (word from 0), size (words)."""
    found = anchors(texts, window)
    seeds = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("around").alias("least"), F.max("around").alias("most"))
    seeds = seeds.filter("times > 1").select("anchor", (F.col("least") == F.col("most")).alias("alike"))
    seeded = stored(found.join(seeds, "anchor").select("row", "start", "windows", "alike"), "repeated-anchors")
    whole = seeded.filter("alike").select("row", "start", (F.col("windows") + window - 1).alias("size"))
    marks = seeded.filter("not alike").groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("marks"))
    each = window_codes(texts.join(marks, "row"), window)
    twice = each.groupBy("code").agg(F.count("*").alias("times")).filter("times > 1").select("code")
    single = each.join(twice, "code").select("row", "start", F.lit(window).alias("size"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of words that also starts anywhere else.

    Windows are judged on the input, so no copy of a repeated passage stays.
    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the words
    kept, joined by one space). A null text has no words. Rows that repeat a
    doc_id, or have none, are documents of their own.
    """
    prepare_workers()
    # Rows are told apart by id and text; removals of equal rows are equal.
    row = F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row")
    texts = docs.select(F.col("doc_id").cast("long"), "text", row)
    spans = repeated_spans(texts, window).groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("spans"))
            ids = batch.column(batch.schema.get_field_index("doc_id"))
            for row, data, offsets in slices(batch.column(batch.schema.get_field_index("text"))):
                words = words_of(data, offsets)
                counts, removed, kept = np.diff(words.first), [], []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    stays = np.ones(b - a, bool)
                    if column[row + i].is_valid:
                        marks = column[row + i].values.flatten()
                        starts, sizes = (m.to_numpy() for m in marks)
                        edges = np.bincount(starts, minlength=b - a + 1) - np.bincount(starts + sizes, minlength=b - a + 1)
                        stays = np.cumsum(edges)[: b - a] == 0
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    base = offsets[i]
                    pieces = [text[s:e] for s, e in zip((words.starts[a:b][stays] - base).tolist(), (words.ends[a:b][stays] - base).tolist(), strict=True)]
                    removed.append(len(stays) - len(pieces))
                    kept.append(b" ".join(pieces))
                shas = [hashlib.sha256(k).hexdigest() for k in kept]
                columns = [ids.slice(row, len(kept)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(shas), pa.array([k.decode() for k in kept])]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return texts.join(spans, "row", "left").mapInArrow(keep, schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are gone."""
    return without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("kept_text")
