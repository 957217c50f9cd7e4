"""Benchmark passages in documents, found by counting shared q-grams.

Every stretch of `PROBE` bytes of a benchmark text is a probe, wherever it
starts. If a stretch of a document matches a probe with at most `EDITS` edits,
the two share at least `PROBE - GRAM + 1 - GRAM * EDITS` q-grams (the q-gram
lemma), and all of these lie within `EDITS` diagonals of each other, where a
diagonal is the distance between a gram's place in the document and in the
benchmark text. So:

1. shared grams are sorted into overlapping bands of diagonals, so that one
   band holds every match whole;
2. bands without as many grams as the lemma asks for within a probe's length
   drop out;
3. in the rest, the furthest place that each number of edits reaches is found
   from all places of the benchmark text at once. A probe matches if its end
   is reached within the budget.

Every document is searched by itself, so no rows are shuffled and neither a
hot source nor a passage in a third of all documents makes one task larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers, stored
from parkledger.llm.text_arrays import mix, slices

#: Bytes of a probe and of a gram, and edits allowed in a probe.
PROBE, GRAM, EDITS = 80, 12, 4
#: Half the diagonals of a band, and those that a match with grams in a band may touch.
HALF = EDITS + 1
REACH = 2 * HALF + 2 * EDITS
#: Benchmark bytes aligned at once; bounds the working arrays.
PART_BYTES = 1 << 15
#: Benchmark characters searched for in one pass; a larger benchmark takes more passes.
PASS_CHARACTERS = 2_000_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[~_WORD[_PLAIN]] = 32


def caseless(text: Column) -> Column:
    """The text in small letters, alike for all spellings that share their capitals, such as ß and ss."""
    return F.lower(F.replace(F.upper(text), F.lit("İ"), F.lit("I")))


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with every run of signs other than small letters and digits turned to one space."""
    data = _PLAIN[data]
    stays = data != 32
    stays[1:] |= data[:-1] != 32
    return data[stays], np.append(0, np.cumsum(stays))[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the gram that starts at each byte."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    count = len(data) - GRAM + 1
    buffer = np.ascontiguousarray(data)
    first = np.ndarray(count, "<u8", buffer, strides=(1,))
    last = np.ndarray(count, "<u8", buffer, offset=GRAM - 8, strides=(1,))
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + last)


class Items(NamedTuple):
    """Some benchmark items end to end, and the grams in them, sorted by hash."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    known: np.ndarray


def make_items(items: list[tuple[int, str]]) -> Items:
    """Prepare benchmark items for the search. An item shorter than a probe is one by itself; without a whole gram it is left out."""
    kept = []
    for item_id, text in items:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        data = plain(raw, np.array([0, len(raw)]))[0].tobytes().strip()
        if len(data) >= GRAM:
            kept.append((item_id, np.frombuffer(data, np.uint8)))
    found = [grams(data) for _, data in kept]
    codes = np.concatenate([np.zeros(0, np.uint64), *found])
    order = np.argsort(codes, kind="stable")
    owners = np.repeat(np.arange(len(kept)), np.array([len(f) for f in found], np.int64))
    places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(f)) for f in found]])
    known = np.zeros(1 << 20, bool)
    known[codes >> np.uint64(44)] = True
    data = np.concatenate([np.zeros(0, np.uint8), *[d for _, d in kept]])
    offsets = np.cumsum([0, *[len(d) for _, d in kept]])
    return Items(np.array([i for i, _ in kept], np.int64), data, offsets, codes[order], owners[order], places[order], known)


def needed(length: np.ndarray) -> np.ndarray:
    """Grams that a probe shares with each stretch within the edit budget; short probes have a smaller budget."""
    return length - GRAM + 1 - GRAM * budget(length)


def budget(length: np.ndarray) -> np.ndarray:
    """Edits allowed in a probe of this length, in proportion to a whole probe's."""
    return np.maximum(0, np.minimum(length * EDITS // PROBE, (length - GRAM) // GRAM))


def distances(items: Items, parts: tuple[np.ndarray, np.ndarray], lengths: np.ndarray, data: np.ndarray, edges: tuple[np.ndarray, np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Fewest edits from any probe within a part of the items' bytes to any stretch between `edges` of the data; EDITS + 1 if there are more.

    The stretch lies on one of `REACH` diagonals from `starts`, which count from
    the first byte of the part. `lengths` are those of the probes.
    """
    # One more place after each part, which nothing equals, so no run goes on into the next part.
    sizes = parts[1] - parts[0] + 1
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flat = np.arange(ends[-1])
    own = flat - (ends - sizes)[owner]
    last = (ends - 1)[owner]
    letters = items.data[np.minimum(own + parts[0][owner], len(items.data) - 1)]
    # Row d: up to which place the part and the data are equal from each place on, on diagonal d.
    equal = np.empty((REACH, len(flat)), np.int64)
    for d in range(REACH):
        at = own + starts[owner] + d
        same = (at >= edges[0][owner]) & (at < edges[1][owner]) & (flat < last)
        same &= data[np.clip(at, 0, len(data) - 1)] == letters
        equal[d] = np.minimum.accumulate(np.where(same, len(flat), flat)[::-1])[::-1]
    goal = flat + lengths[owner]
    whole = goal <= last
    result = np.full(len(sizes), EDITS + 1)
    reached = equal
    for edits in range(EDITS + 1):
        if edits:
            further = reached + 1  # a changed byte
            further[:-1] = np.maximum(further[:-1], reached[1:] + 1)  # a probe byte that the text lacks
            further[1:] = np.maximum(further[1:], reached[:-1])  # a text byte that the probe lacks
            further = np.minimum(further, last)
            reached = np.take_along_axis(equal, further, axis=1)
        hit = owner[whole & (reached.max(axis=0) >= goal)]
        result[hit] = np.minimum(result[hit], edits)
    return result


def search(items: Items, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, item, edits) of every benchmark item that a text holds a probe of; edits are those of its best probe."""
    codes = grams(data)
    hits = np.flatnonzero(items.known[codes >> np.uint64(44)]) if len(codes) else codes.astype(np.int64)
    first = np.searchsorted(items.codes, codes[hits], "left")
    times = np.searchsorted(items.codes, codes[hits], "right") - first
    hits, first, times = hits[times > 0], first[times > 0], times[times > 0]
    # A match needs this many known grams near each other in the text, so lone ones go before they are paired.
    lengths = np.minimum(np.diff(items.offsets), PROBE)
    least = int(needed(lengths).min()) if len(lengths) else 0
    if len(hits) < max(1, least):
        return
    reach = PROBE + EDITS
    near = np.searchsorted(hits, hits + reach) - np.searchsorted(hits, hits - reach)
    hits, first, times = hits[near >= least], first[near >= least], times[near >= least]
    if not len(hits):
        return
    at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    place, owner, own = np.repeat(hits, times), items.owners[at], items.places[at]
    text = np.searchsorted(offsets, place, "right") - 1
    # Bands twice as wide as the budget needs, each overlapping half of the next, so one holds every match whole.
    bands = (place - own) // HALF
    keys = np.stack([np.tile(own, 2), np.concatenate([bands, bands - 1]), np.tile(owner, 2), np.tile(text, 2)])
    keys = keys[:, np.lexsort(keys)]
    own, cells = keys[0], np.cumsum(np.append(False, (np.diff(keys[1:]) != 0).any(axis=0)))
    # The gram that completes a probe's share, if it is in the same band and no further than a probe's last gram.
    asked = needed(lengths)[keys[2]]
    full = np.arange(len(own)) + asked - 1
    inside = np.minimum(full, len(own) - 1)
    good = np.flatnonzero((full < len(own)) & (cells[inside] == cells) & (own[inside] - own <= lengths[keys[2]] - GRAM))
    if not len(good):
        return
    # Probes that hold such a run of grams start less than a probe before it; neighbouring runs are searched as one part of bounded length.
    fresh = np.append(True, (np.diff(cells[good]) != 0) | (np.diff(own[good]) > PROBE) | (np.diff(own[good] // PART_BYTES) != 0))
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(good)) - 1
    _, bands, owner, text = keys[:, good[heads]]
    begins = np.maximum(own[good[heads]] - PROBE, 0)
    ends = np.minimum(own[good[tails]] + PROBE, np.diff(items.offsets)[owner])
    best: dict[tuple[int, int], int] = {}
    start = 0
    sizes = np.cumsum(ends - begins)
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + PART_BYTES)))
        part = slice(start, stop)
        o, t = owner[part], text[part]
        parts = items.offsets[o] + begins[part], items.offsets[o] + ends[part]
        edits = distances(items, parts, lengths[o], data, (offsets[t], offsets[t + 1]), bands[part] * HALF - EDITS + begins[part])
        close = edits <= budget(lengths[o])
        for key_text, item, e in zip(t[close].tolist(), items.ids[o[close]].tolist(), edits[close].tolist(), strict=True):
            best[key_text, item] = min(e, best.get((key_text, item), PROBE))
        start = stop
    yield from ((t, i, e) for (t, i), e in sorted(best.items()))


def _finder(items: Broadcast) -> Callable[[str], Column]:
    """A column function: text -> the leaks of these items."""

    @F.arrow_udf("array<struct<item_id: long, edits: int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        lists: list[list] = [[] for _ in range(len(texts))]
        for row, data, offsets in slices(texts):
            for text, item, edits in search(items.value, *plain(data, offsets)):
                lists[row + text].append({"item_id": item, "edits": edits})
        return pa.array(lists, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return leaks


def _searches(benchmark: DataFrame) -> Iterator[tuple[Column, bool]]:
    """The search for each part of the benchmark, and whether more follow. A part is broadcast when it is asked for."""
    prepare_workers()
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), caseless(F.col("text")).alias("text")).filter("text is not null and item_id is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = total // PASS_CHARACTERS + 1
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        part = benchmark.sparkSession.sparkContext.broadcast(make_items([tuple(r) for r in rows]))
        yield _finder(part)(caseless(F.col("text"))), number < passes - 1


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """Add `column`: the benchmark items that a document holds a passage of, as array<struct<item_id, edits>>.

    The benchmark is the query set of the search. It is broadcast in passes of
    bounded size, each over all documents and written before the next. A null or
    empty text has no leaks; a null or short benchmark text (under 12 letters and
    digits) matches nothing. All columns and rows of `docs` stay; a column named
    like `column` is replaced.
    """
    first = True
    for leaks, more in _searches(benchmark):
        docs = docs.withColumn(column, leaks if first else F.concat(column, leaks))
        docs, first = stored(docs, "leaks") if more else docs, False
    return docs


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it leaks: doc_id, item_id, edits."""
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; all columns stay."""
    for leaks, more in _searches(benchmark):
        docs = docs.filter(F.size(leaks) == 0)
        docs = stored(docs, "without-leaks") if more else docs
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return leaked_items(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
