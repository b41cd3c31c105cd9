"""Vectorised words, word hashes and shingles for Arrow batches of texts.

A word is a maximal run of characters other than the space and the control characters
9 to 13.  These are single bytes in UTF-8, so words are found on the bytes, for a whole
batch of texts at once.  Hashes are 64 bits wide and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Texts are worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: The same codes with A-Z standing for a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that nearby values become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + sizes[i] - 1 of every i, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of texts of about `limit` bytes.

    Null texts count as empty.  A single text is never divided, so a block holds at least
    one whole text whatever its length.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def run_hashes(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray,
               codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every maximal run of `solid` bytes inside one text."""
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    kept = np.flatnonzero(solid)
    begins = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(begins, len(kept)))
    place = np.arange(len(kept)) - np.repeat(begins, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    sums = np.add.reduceat(codes[data[kept]] * powers[place], begins)
    return mix(sums + lengths.astype(np.uint64)), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word (one more at the end)."""
    hashes, starts = run_hashes(data, offsets, ~SPACE[data], codes)
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `width` words inside one text, and the text each belongs to.

    A text with at least one but fewer than `width` words has one run: all its words.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    padded = np.append(words, np.zeros(width, np.uint64))
    room = np.repeat(bounds[1:], counts) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for i in range(width):
        total += np.where(room > i, padded[i:i + len(words)], np.uint64(0)) * _PLACES[i]
    whole = (room >= width) | ((np.repeat(counts, counts) < width) & (room == np.repeat(counts, counts)))
    return mix(total[whole]), owner[whole]
