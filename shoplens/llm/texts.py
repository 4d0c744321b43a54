"""Whole texts of an Arrow batch as flat numpy arrays, and hashes of their words and characters.

Batches are cut into slices by size, so that a worker's memory follows the
slice and not the batch.  A single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of at most ``limit`` bytes in all, in order; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > limit:
            yield texts[start:i]
            start, held = i, 0
        held += n
    if start < len(texts):
        yield texts[start:]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, end to end, and where each text starts and the last ends."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return held, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    grow = lambda x: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, x, np.uint64))))
    return grow(np.uint64(BASE)), grow(np.uint64(pow(BASE, -1, 1 << 64)))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words ``[^\\x20\\x09-\\x0D]+`` of all texts, and where each text's words start and end.

    Each word's hash is a polynomial of its bytes, taken as a difference of running sums.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    space = SPACES[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    before = np.concatenate(([True], space[:-1])) | first[:-1]
    after = np.concatenate((space[1:], [True])) | first[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, at)


def ngram_ids(texts: pa.Array, sizes: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the hashed character n-grams of all texts, lower-cased: (text number, id below 2**bits)."""
    data, at = text_bytes(pc.utf8_lower(texts))
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(firsts))
    rolled = chars + np.uint32(1)
    for n in range(2, max(sizes) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in sizes:
            h = rolled ^ (rolled >> np.uint32(15)) ^ np.uint32(n)
            h = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
            whole = owner[:len(h)] == owner[n - 1:]
            yield owner[:len(h)][whole], h[whole]
