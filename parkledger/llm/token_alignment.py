"""Where two tokenizers cut a text alike, and how often each pair of their tokens meets.

A byte-level and a SentencePiece byte-pair tokenizer encode the same bytes. Two
tokens are linked where their bytes overlap, and places where tokens of both end
cut a text into groups. How many documents hold a pair of ids linked is counted
in three steps:

1. All documents are aligned. Each task gives the distinct pairs it met with the
   number of its documents that hold them.
2. The distinct pairs get a minimal perfect hash, which maps n pairs onto 0 to
   n - 1. Counts then need no keys: each task adds its share into one dense vector
   indexed by hash, and the vectors are summed up a tree.
3. All documents are aligned again and look up the counts of their links. The
   hash maps unknown pairs anywhere, so each place also keeps its pair to compare.

The pairs are bounded by the two vocabularies, not by the corpus. They are still
handled in slices of bounded size, and only one slice is broadcast at a time.

Neither tokenizer joins anything across a single space or line feed between
other characters. Texts are cut there, and each distinct cut-out is aligned once
and remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers, stored
from parkledger.llm.text_arrays import mix, runs

MARK = "▁"
#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space other than a space or a line feed.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Cut-outs remembered by a worker, and pairs it holds before it passes them on.
REMEMBERED = 500_000
HELD_PAIRS = 4_000_000
#: Pairs of a slice: bounds what is broadcast to about 20 bytes times this.
SLICE_PAIRS = 4_000_000
#: Counters of one row of a dense vector, and vectors summed by one task of the tree's first level at a time.
COUNTERS = 1 << 16
BRANCHES = 64


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def cut_outs(text: str) -> list[str]:
    """The text cut before single spaces and line feeds. A leading space is left out where the text is cut at every space."""
    parts = text.replace("\n", " \n").split(" ")
    if "" in parts or "\n\n" in text or "\n " in text or _OTHER_SPACE.search(text):
        return [" " + part for part in _SINGLE_SPACE.split(text)]
    return parts


class Aligned(NamedTuple):
    """Alignment of several cut-outs: for each its groups as text and its numbers of tokens, groups and links; and the links of all."""

    groups: list[str]
    sizes: np.ndarray
    links: np.ndarray


class Aligner:
    """Encodes with both tokenizers and compares where tokens end."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        symbols = byte_symbols()
        vocabulary = {bytes(map(symbols.__getitem__, token)): i for token, i in json.loads(byte_level)["model"]["vocab"].items()}
        self.first = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.first_raw = [b""] * (max(vocabulary.values()) + 1)
        for raw, i in vocabulary.items():
            self.first_raw[i] = raw
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.base = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(self.base)]
        self.second_raw = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)]
        self.first_lengths, self.second_lengths = (np.array(list(map(len, raw))) for raw in (self.first_raw, self.second_raw))

    def align(self, cuts: list[str]) -> Aligned:
        """Align cut-outs, those that were cut at every space all in one go."""
        alone = [i for i, cut in enumerate(cuts) if cut[:1] == " "]
        together = [i for i, cut in enumerate(cuts) if cut[:1] != " "]
        parts = [self._side_by_side([cuts[i] for i in some]) for some in ([together] if together else []) + [[i] for i in alone]]
        order = np.argsort(together + alone)
        groups = [g for part in parts for g in part.groups]
        sizes = np.concatenate([part.sizes for part in parts])
        ends = np.cumsum(sizes[:, 3])
        links = np.concatenate([part.links for part in parts])
        return Aligned([groups[i] for i in order], sizes[order], links[runs((ends - sizes[:, 3])[order], sizes[order, 3])])

    def _side_by_side(self, cuts: list[str]) -> Aligned:
        """Align cut-outs in one run; one whose bytes do not come back has -1 tokens."""
        whole = [cut if cut[:1] in (" ", "\n") else " " + cut for cut in cuts]
        text = "".join(whole)
        a = np.array(self.first.encode_ordinary(text), np.int64)
        # The second tokenizer puts a space before what it gets; before a line feed it is a token to take off again.
        pieces = self.second.encode([cut[1:] if cut[0] == " " else cut for cut in whole], num_threads=1)
        pieces = [ids if cut[0] == " " else ids[1:] for cut, ids in zip(whole, pieces, strict=True)]
        b = np.fromiter(chain.from_iterable(pieces), np.int64)
        raw = text.encode()
        if b"".join(map(self.first_raw.__getitem__, a.tolist())) != raw or b"".join(map(self.second_raw.__getitem__, b.tolist())) != raw:
            if len(cuts) == 1:
                return Aligned([""], np.array([[-1, -1, 0, 0]]), np.zeros(0, np.int64))
            half = len(cuts) // 2
            one, other = self._side_by_side(cuts[:half]), self._side_by_side(cuts[half:])
            return Aligned(one.groups + other.groups, np.concatenate([one.sizes, other.sizes]), np.concatenate([one.links, other.links]))

        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        every = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(every, prepend=-1) == 0
        edges, both = every[~again], every[again]
        # Between two neighbouring ends of any tokens lies one overlap, and every overlap lies so.
        links = a[np.searchsorted(a_ends, edges)] * self.base + b[np.searchsorted(b_ends, edges)]
        ends = np.cumsum(np.fromiter((len(cut.encode()) for cut in whole), np.int64, len(whole)))
        places = np.stack([np.searchsorted(found, ends, "right") for found in (a_ends, b_ends, both, edges)], axis=1)
        return Aligned(self._written(a, a_ends, b, b_ends, both, ends), np.diff(places, axis=0, prepend=0), links)

    @staticmethod
    def _written(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, both: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups of each cut-out: ids joined by commas, both sides by a bar, groups by a semicolon."""
        sides = np.repeat([0, 1], [len(a), len(b)])
        token_ends = np.concatenate([a_ends, b_ends])
        order = np.argsort(2 * np.searchsorted(both, token_ends) + sides, kind="stable")
        after = np.zeros(len(order), np.int8)
        after[np.isin(token_ends[order], both)] = 1
        after += after * sides[order].astype(np.int8)
        after[(after == 2) & np.isin(token_ends[order], ends)] = 3
        marks = pa.array([",", "|", ";", ""]).take(pa.array(after))
        tokens = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.string()), marks, "")
        firsts = np.append(0, np.flatnonzero(after == 3) + 1)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), tokens), "").to_pylist()


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than a hash table for many of them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class PairHash:
    """Minimal perfect hash of distinct whole numbers, which are kept in its order.

    Every number takes the place it hashes to unless another one does too; those
    try again in a table of their own, until none is left. Its hash is the
    number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        left, tables = keys, []
        while len(left):
            places = self._places(left, len(tables), 2 * len(left) + 1)
            taken = np.bincount(places, minlength=2 * len(left) + 1) == 1
            tables.append(taken)
            left = left[~taken[places]]
        self.tables = tables
        self.before = np.append(0, np.cumsum([t.sum() for t in tables])).astype(np.int64)
        self.ranks = [np.cumsum(t, dtype=np.int32) for t in tables]
        self.keys = np.empty_like(keys)
        self.keys[self._hashes(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(turn << 40)) % np.uint64(size)).astype(np.int64)

    def _hashes(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for turn, taken in enumerate(self.tables):
            places = self._places(keys[left], turn, len(taken))
            hit = taken[places]
            found[left[hit]] = self.before[turn] + self.ranks[turn][places[hit]] - 1
            left = left[~hit]
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the keys, and whether each is one of the hashed numbers."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        found = self._hashes(keys)
        return found, self.keys[found] == keys


class PairCounts(NamedTuple):
    """Counts of one slice of the pairs by hash, and whether each is the highest of its first id."""

    hash: PairHash
    counts: np.ndarray
    best: np.ndarray

    def of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each link and 1 where it is the best; zeros for links of other slices."""
        places, known = self.hash.find(links)
        if not len(self.counts):
            return np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        return np.where(known, self.counts[places], 0), (known & self.best[places]).astype(np.int64)


class Memory:
    """Alignments of the cut-outs that a worker has met."""

    def __init__(self, aligner: Aligner, counts: PairCounts | None = None):
        self.aligner, self.counts = aligner, counts
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def places_of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Remembered place of every cut-out of the texts, and how many each text has; none for texts that cannot be aligned."""
        if len(self.places) > REMEMBERED:
            self.forget()
        cuts = [cut_outs(text) if text else [] for text in texts]
        every = list(chain.from_iterable(cuts))
        fresh = list(set(every) - self.places.keys())
        for start in range(0, len(fresh), 50_000):
            self._add(fresh[start : start + 50_000])
        counts = np.array([len(some) for some in cuts], np.int64)
        found = np.fromiter(map(self.places.__getitem__, every), np.int64, len(every))
        owners = np.repeat(np.arange(len(texts)), counts)
        failed = np.zeros(len(texts), bool)
        failed[owners[self.sizes[found, 0] < 0]] = True
        return found[~failed[owners]], np.where(failed, 0, counts)

    def _add(self, fresh: list[str]) -> None:
        new = self.aligner.align(fresh)
        sums = np.zeros((len(fresh), 2), np.int64)
        if self.counts and len(new.links):
            owners = np.repeat(np.arange(len(fresh)), new.sizes[:, 3])
            for column, values in enumerate(self.counts.of(new.links)[::-1]):
                np.add.at(sums[:, column], owners, values)
        self.places.update(zip(fresh, range(len(self.groups), len(self.groups) + len(fresh)), strict=True))
        self.groups += new.groups
        self.sizes = np.concatenate([self.sizes, np.hstack([new.sizes, sums])])
        self.links = np.concatenate([self.links, new.links])

    def links_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of these cut-outs, and how many each has."""
        sizes = self.sizes[:, 3]
        return self.links[runs((np.cumsum(sizes) - sizes)[places], sizes[places])], sizes[places]


def _distinct_pairs(memory: Memory, texts: list[str | None]) -> np.ndarray:
    """The distinct links of each text, all texts one after the other."""
    places, counts = memory.places_of(texts)
    owners = np.repeat(np.arange(len(texts)), counts)
    own = distinct(owners * len(memory.groups) + places)
    links, sizes = memory.links_of(own % max(1, len(memory.groups)))
    space = len(memory.aligner.first_raw) * memory.aligner.base
    return distinct(np.repeat(own // max(1, len(memory.groups)), sizes) * space + links) % space


def _pair_counts(texts: DataFrame, files) -> DataFrame:
    """pair and n_docs: how many of a task's documents hold each pair linked; one row per task and pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(Aligner(*files.value))
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def row_batches() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(pairs), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(counts[part])], ["pair", "n_docs"])

        for batch in batches:
            found, times = np.unique(_distinct_pairs(memory, batch.column(0).to_pylist()), return_counts=True)
            merged, places = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            sums = np.zeros(len(merged), np.int64)
            np.add.at(sums, places, np.concatenate([counts, times]))
            pairs, counts = merged, sums
            if len(pairs) > HELD_PAIRS:
                yield from row_batches()
                pairs, counts = pairs[:0], counts[:0]
        yield from row_batches()

    return texts.select("text").mapInArrow(count, "pair long, n_docs long")


def _hashed_counts(partial: DataFrame, base: int) -> PairCounts:
    """Counts of the pairs in `partial` by minimal perfect hash, summed up a tree of dense vectors."""
    spark = partial.sparkSession
    keys = partial.select("pair").distinct().toArrow()["pair"].to_numpy()
    table = PairHash(np.sort(keys))
    shared = spark.sparkContext.broadcast(table)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(shared.value.keys) // COUNTERS) * COUNTERS, np.int64)
        for batch in batches:
            places, _ = shared.value.find(batch.column(0).to_numpy())
            np.add.at(counts, places, batch.column(1).to_numpy())
        branch = TaskContext.get().partitionId() % BRANCHES
        for number, part in enumerate(counts.reshape(-1, COUNTERS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([branch]), pa.array([number]), pa.array([part])], ["branch", "number", "counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(part.values.to_numpy() for part in vectors["counts"])
        return pa.table({"branch": vectors["branch"][:1], "number": vectors["number"][:1], "counts": pa.array([total])})

    schema = "branch long, number long, counts array<long>"
    summed = partial.mapInArrow(dense, schema).groupBy("branch", "number").applyInArrow(add, schema).groupBy("number").applyInArrow(add, schema)
    rows = stored(summed, "pair-counts").orderBy("number").toArrow()["counts"]
    counts = (np.concatenate([part.values.to_numpy() for part in rows]) if len(rows) else np.zeros(0, np.int64))[: len(keys)]
    firsts, places = np.unique(table.keys // base, return_inverse=True)
    highest = np.zeros(len(firsts), np.int64)
    np.maximum.at(highest, places, counts)
    return PairCounts(table, counts, counts == highest[places])


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the SentencePiece tokenizer in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def aligned_documents(docs: DataFrame, tokenizers: tuple[str, str] | None = None, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers lie over each document.

    Both encode a space and the text. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose count is the highest of their first
    id), count_sum (over links) and groups, written as `a1,a2|b1;a3|b2,b3`. A
    link's count is the number of documents that hold its two ids linked.

    A null or empty text, and one that holds the tokenizer's own space mark
    U+2581, so that its bytes do not come back, has zeros and no groups. Rows
    that repeat a doc_id are documents of their own.
    """
    prepare_workers()
    spark = docs.sparkSession
    contents = []
    for path in tokenizers or default_tokenizers():
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(tuple(contents))
    base = Aligner(*contents).base
    partial = stored(_pair_counts(docs, files), "token-pairs")
    slices = max(1, -(-partial.select("pair").distinct().count() // slice_pairs))
    # All pairs of one first id lie in one slice, so that the highest of them is known there.
    part = F.pmod(F.xxhash64(F.floor(F.col("pair") / base)), F.lit(slices))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for number in range(slices):
        counts = spark.sparkContext.broadcast(_hashed_counts(partial.filter(part == number), base))
        last = number == slices - 1

        def look_up(batches: Iterator[pa.RecordBatch], counts=counts, last=last) -> Iterator[pa.RecordBatch]:
            memory = Memory(Aligner(*files.value), counts.value)
            for batch in batches:
                places, sizes = memory.places_of(batch.column(1).to_pylist())
                ends = np.cumsum(sizes)
                sums = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(memory.sizes[places], axis=0)])
                found = sums[ends] - sums[ends - sizes]
                found[:, 4] += batch.column(2).to_numpy()
                found[:, 5] += batch.column(3).to_numpy()
                columns = dict(zip(numbers, map(pa.array, found.T), strict=True))
                if last:
                    own = places.tolist()
                    groups = [";".join(map(memory.groups.__getitem__, own[a:b])) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **columns, "groups": pa.array(groups, pa.string())})
                else:
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": batch.column(1), "n_best": columns["n_best"], "count_sum": columns["count_sum"]})

        if last:
            return rows.mapInArrow(look_up, "doc_id long, " + "".join(f"{n} long, " for n in numbers) + "groups string")
        rows = stored(rows.mapInArrow(look_up, rows.schema), "looked-up-documents")


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each document, with its groups as a digest."""
    found = aligned_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("*", digest.alias("groups_sha256")).drop("groups")
