"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A byte-pair SentencePiece model joins neighbouring symbols, best score first.
With dropout, each candidate merge taken from the agenda is skipped when a
keyed hash of (seed, key, piece, place in the text) falls below the dropout
rate. The same seed and key always give the same segmentation, on any machine
and in any order, while each key, and each place of a word in a text, draws one
of its own. Decoding gives back every text exactly.

No piece of such a model holds a space mark behind another character, so the
text is cut before each space mark and every chunk is segmented by itself, many
at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import blake2b
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.runtime import prepare_workers
from parkledger.llm.text_arrays import mix, runs

MARK = "▁"
#: Stands for a space mark that the text itself holds; no text can hold this code point.
OWN_MARK = "\ud800"
#: Longest chunks of each class of similar length; longer ones are segmented one by one.
WIDTHS = np.array([4, 8, 12, 16, 24, 32, 64])
#: Characters segmented at once; bounds the working arrays.
TOGETHER = 1 << 17


class PieceModel:
    """Pieces, byte pieces and possible merges of a SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        count = sp.get_piece_size()
        plain = [i for i in range(count) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not sp.is_byte(i) for i in self.bytes):
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in ids):
            raise ValueError("the model has pieces across spaces or lines")
        self.raw = [b""] * count
        for piece, i in ids.items():
            self.raw[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.raw[i] = bytes([b])

        #: Id of each character that is a piece by itself, else -1.
        self.characters = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        #: Place of each piece in the order of merging: best score first.
        self.order = np.zeros(count, np.int64)
        self.order[sorted(plain, key=lambda i: (-sp.get_score(i), i))] = np.arange(len(plain))
        merges = sorted(
            (ids[piece[:cut]] * count + ids[piece[cut:]], i)
            for piece, i in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        )
        self.count = count
        self.pairs, self.merged = np.array(merges, np.int64).T.copy()

    @cached_property
    def merges(self) -> dict[int, int]:
        """The piece that each pair of pieces merges into."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))


_NEVER = np.iinfo(np.int64).max


def segment(model: PieceModel, points: np.ndarray, firsts: np.ndarray, dropout: float, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all chunks, and how many each has. Chunks are given by their code points, the first place of each, and a salt for its draws.

    Every chunk has an agenda of candidate merges and carries out the best one
    until none is left. Short chunks of similar length take their turns together.
    """
    lengths = np.diff(firsts, append=len(points))
    kinds = np.searchsorted(WIDTHS, lengths)
    chunks, ids, sizes = [], [np.zeros(0, np.int64)], np.zeros(len(firsts), np.int64)
    for kind in np.unique(kinds).tolist():
        some = np.flatnonzero(kinds == kind)
        if kind < len(WIDTHS):
            found, sizes[some] = _segment_together(model, points, firsts[some], lengths[some], WIDTHS[kind], dropout, salts[some])
            ids.append(found)
        else:
            for one in some.tolist():
                ids.append(_segment_alone(model, points[firsts[one] : firsts[one] + lengths[one]], dropout, int(salts[one])))
                sizes[one] = len(ids[-1])
        chunks.append(some)
    order = np.concatenate([np.zeros(0, np.int64), *chunks])
    starts = np.empty_like(sizes)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return np.concatenate(ids)[runs(starts, sizes)].astype(np.int32), sizes


def _segment_together(
    model: PieceModel, points: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, width: int, dropout: float, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of at most `width` characters, each in a row of that width; in each turn every row carries out its best merge."""
    rows = len(firsts)
    used = np.arange(width) < lengths[:, None]
    slots = np.flatnonzero(used)
    symbols = np.full(rows * width, -1)
    own = points[runs(firsts, lengths)]
    symbols[slots] = model.characters[own]
    # Neighbours of each slot; a row's end is the slot behind all rows.
    nowhere = rows * width
    after, before = np.arange(1, nowhere + 1), np.arange(-1, nowhere - 1)
    after[np.arange(rows) * width + lengths - 1] = nowhere
    before[::width] = -1
    agenda, result = np.full((rows, width), _NEVER), np.zeros(nowhere, np.int64)
    flat = agenda.reshape(-1)

    def offer(left: np.ndarray) -> None:
        """Put the merge of each of these symbols with its right neighbour on the agenda, unless it is dropped."""
        flat[left] = _NEVER
        left = left[after[left] < nowhere]
        a, b = symbols[left], symbols[after[left]]
        pair = np.where((a < 0) | (b < 0), -1, a * model.count + b)
        at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
        good = model.pairs[at] == pair
        left, piece = left[good], model.merged[at[good]]
        if dropout:
            drawn = mix(((piece << 32) + left % width).astype(np.uint64) ^ salts[left // width]) >> np.uint64(32)
            stays = drawn >= dropout * 2**32
            left, piece = left[stays], piece[stays]
        result[left] = piece
        flat[left] = (model.order[piece] << 40) | left

    offer(slots)
    alive = used.reshape(-1).copy()
    going = np.arange(rows)
    while len(going):
        best = agenda[going].min(axis=1)
        open_ = best < _NEVER
        going, left = going[open_], best[open_] & ((1 << 40) - 1)
        right = after[left]
        symbols[left], alive[right] = result[left], False
        flat[right] = _NEVER
        after[left] = following = after[right]
        inside = following < nowhere
        before[following[inside]] = left[inside]
        previous = before[left]
        offer(np.concatenate([left, previous[previous >= 0]]))

    left = np.flatnonzero(alive)
    return _spelt(model, symbols[left], own[np.searchsorted(slots, left)], left // width, rows)


def _segment_alone(model: PieceModel, points: np.ndarray, dropout: float, salt: int) -> np.ndarray:
    """One long chunk. Its agenda is a heap, so time grows in proportion to the length, but for the logarithm."""
    size, merges, order = len(points), model.merges, model.order
    symbols = model.characters[points].tolist()
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    result, heap, bar = {}, [], dropout * 2**32

    def offer(left: int) -> None:
        result.pop(left, None)
        right = after[left]
        if right < size and symbols[left] >= 0 and symbols[right] >= 0:
            piece = merges.get(symbols[left] * model.count + symbols[right])
            if piece is not None and not (dropout and _mixed(((piece << 32) + left) ^ salt) >> 32 < bar):
                result[left] = int(order[piece]), piece
                heappush(heap, (int(order[piece]), left))

    for left in range(size):
        offer(left)
    merged = np.zeros(size, bool)
    while heap:
        rank, left = heappop(heap)
        if result.get(left, (None,))[0] != rank:
            continue
        right = after[left]
        symbols[left] = result[left][1]
        merged[right] = True
        result.pop(right, None)
        after[left] = after[right]
        if after[left] < size:
            before[after[left]] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    left = np.flatnonzero(~merged)
    return _spelt(model, np.array(symbols)[left], points[left], np.zeros(len(left), np.int64), 1)[0]


def _mixed(x: int) -> int:
    """The same as mix, for one number."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


def _spelt(model: PieceModel, ids: np.ndarray, points: np.ndarray, owners: np.ndarray, chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with characters that are no piece spelt in bytes, and how many each chunk has."""
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelt = [[model.bytes[b] for b in chr(p).replace(OWN_MARK, MARK).encode()] for p in points[unknown].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = list(map(len, spelt))
        places = runs((np.cumsum(sizes) - sizes)[unknown], sizes[unknown])
        ids, owners = np.repeat(ids, sizes), np.repeat(owners, sizes)
        ids[places] = np.concatenate(spelt)
    return ids, np.bincount(owners, minlength=chunks)


class Encoder:
    """Encodes texts, each with the draws of its own key."""

    def __init__(self, model: PieceModel, dropout: float, seed: int):
        self.model, self.dropout, self.seed = model, dropout, seed

    def encode(self, texts: list[str], keys: list[object]) -> list[bytes]:
        """Packed ids of each text. A space mark that a text itself holds becomes its bytes, so it is not read as a space."""
        marked = [MARK + text.replace(MARK, OWN_MARK).replace(" ", MARK) if text else "" for text in texts]
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))
        begins = np.append(0, ends[:-1])
        # A chunk begins with each text and with the first space mark of each run.
        space = points == ord(MARK)
        heads = space.copy()
        heads[1:] &= ~space[:-1]
        heads[begins[begins < ends]] = True
        firsts = np.flatnonzero(heads)
        owners = np.searchsorted(ends, firsts, "right")
        drawn = np.array([int.from_bytes(blake2b(f"{self.seed}:{key}".encode(), digest_size=8).digest()) for key in keys], np.uint64)
        salts = mix(drawn[owners] + (firsts - begins[owners]).astype(np.uint64))
        ids, counts, start = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        while start < len(firsts):
            stop = max(start + 1, int(np.searchsorted(firsts, firsts[start] + TOGETHER)))
            end = firsts[stop] if stop < len(firsts) else len(points)
            found, sizes = segment(self.model, points[firsts[start] : end], firsts[start:stop] - firsts[start], self.dropout, salts[start:stop])
            ids.append(found)
            counts.append(sizes)
            start = stop
        packed = np.concatenate(ids)
        edges = np.append(0, np.cumsum(np.concatenate(counts)))[np.searchsorted(owners, np.arange(len(texts) + 1))]
        return [packed[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def in_slices(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about a million characters; a longer text comes alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > 1_000_000:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    yield slice(start, len(texts))


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_codec(
    spark: SparkSession, model_path: str | None = None, dropout: float = 0.1, seed: int = 17
) -> tuple[Callable[[Column, Column], Column], Callable[[Column], Column]]:
    """Two column functions: encode(text, key) -> array<int>, and decode(ids) -> text.

    The model file is read once on the driver and broadcast (its size is that
    of the fixed vocabulary). A null text gives null ids and back; an empty one
    gives an empty array. A null key counts as a key of its own.
    """
    prepare_workers()
    with open(model_path or default_model(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(PieceModel(model.value), dropout, seed)
        for texts, keys in batches:
            named, given = keys.to_pylist(), texts.fill_null("").to_pylist()
            packed = [ids for part in in_slices(given) for ids in encoder.encode(given[part], named[part])]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=texts.is_null())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raw = PieceModel(model.value).raw
        for lists in batches:
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [b"".join(map(raw.__getitem__, values[a:b].tolist()))[1:].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return encode, decode


def encoded_documents(docs: DataFrame, **options) -> DataFrame:
    """Each document's ids, and whether they decode to exactly its text.

    Returns doc_id, tokens array<int>, n_tokens int, lossless boolean; the last
    three are null where the text is null. Repeated rows give repeated rows.
    """
    encode, decode = piece_codec(docs.sparkSession, **options)
    tokens = docs.select("doc_id", "text", encode(F.col("text"), F.col("doc_id").cast("string")).alias("tokens"))
    size = F.when(F.col("tokens").isNotNull(), F.size("tokens"))
    return tokens.select("doc_id", "tokens", size.alias("n_tokens"), (decode("tokens") == F.col("text")).alias("lossless"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with merge-dropout and check that it decodes losslessly."""
    return encoded_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
