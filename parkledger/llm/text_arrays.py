"""Words and shingles of a batch of texts as flat numpy arrays.

An Arrow string column already holds all its texts as one run of UTF-8 bytes.
Words are found and hashed over that run, so the cost is a few array passes
per batch and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the working arrays whatever the batch.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACE] = 0
_PLACE_CODES = _RANDOM.integers(1, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all places in runs given by start and size, one run after the other."""
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, offsets); a text longer than `most` comes alone.

    Offsets count from the start of the run's bytes. A null text is empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words between white space (0x20 and 0x09-0x0D); `lower` maps A-Z to a-z first."""
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    place = np.zeros(len(data), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weights = _PLACE_CODES[place & (len(_PLACE_CODES) - 1)]
    if lengths.max() > len(_PLACE_CODES):
        far = place >= len(_PLACE_CODES)
        weights[far] = mix(weights[far] + place[far].astype(np.uint64)) | np.uint64(1)
    codes = mix(np.add.reduceat(_BYTE_CODES[data] * weights, starts) + lengths.astype(np.uint64))
    return Words(starts, starts + lengths, codes, np.searchsorted(starts, offsets))


def joined(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` consecutive codes; run i starts at code i."""
    out, have = codes, 1
    while have < size:
        step = min(have, size - have)
        if len(out) <= step:
            return out[:0]
        out = mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:] + np.uint64(have + step))
        have += step
    return out


def shingle_sets(texts: pa.Array, size: int, lower: bool = False) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its `size`-word shingles.

    A text with fewer words has its whole sequence as the one shingle; a null
    text or one without words has none.
    """
    for _, data, offsets in slices(texts):
        words = words_of(data, offsets, lower)
        runs = joined(words.codes, size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield joined(words.codes[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield runs[:0]
