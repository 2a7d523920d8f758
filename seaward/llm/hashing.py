"""Hashes of words and word sequences for whole blocks of texts at once.

Texts arrive as Arrow columns; their bytes are read in place as one numpy array.  Words are
runs of bytes other than ASCII white space, A-Z taken as a-z.  UTF-8 never uses these bytes
inside a longer character, so words need no decoding.  All hashes have 64 bits and are the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers can be inverted
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_NUMBERS = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
FOLDED = _NUMBERS.copy()
FOLDED[ord("A") : ord("Z") + 1] = _NUMBERS[ord("a") : ord("z") + 1]
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, STEP), np.full(n, BACK)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``STEP`` and of its inverse."""
    up, down = _powers(max(BLOCK_BYTES, 1 << (n - 1).bit_length() if n > 1 else 1))
    return up[:n], down[:n]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``block_bytes``, never inside a text.

    Yields the first row, the bytes and the row offsets into them (one more than rows).
    Null texts are empty.  A block holds a single text where this alone is longer.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the bytes, and each text's offsets into these.
    ``between`` marks the byte values that separate words."""
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and each text's offsets into these."""
    starts, ends, rows = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), rows


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """A hash of each byte range, from one running sum over all bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive hashes."""
    m = max(0, len(hashes) - n + 1)
    out = np.full(m, n, dtype=np.uint64)
    for k in range(n):
        out = mixed(out * STEP + hashes[k : k + m])
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = 5) -> list[np.ndarray]:
    """Per text the sorted, distinct hashes of its ``n``-word shingles.  A text of fewer
    words has its whole sequence as the only one, a text without words none."""
    hashes, rows = word_hashes(data, offsets)
    runs = joined(hashes, n)
    return [
        np.unique(runs[a : b - n + 1]) if b - a >= n else joined(hashes[a:b], b - a)[: b > a]
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())
    ]
