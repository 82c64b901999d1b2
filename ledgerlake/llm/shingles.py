"""Word and shingle hashes of whole texts, for many texts at once.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``; A-Z count as
a-z.  A word's 64-bit hash is a polynomial over its bytes, so one pass of numpy
over the Arrow buffer hashes every word of a batch without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[_SPACES] = 0
_IS_WORD = _BYTE_VALUES != 0
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64; short tables are kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes`` of text (one row at least), to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = _IS_WORD[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[text_starts] = is_word[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    sums = np.add.reduceat(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), starts)
    hashes = mix(sums * _powers_of(pow(_BASE, -1, 2**64), len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows of each text, in order, and the bounds of each text's windows.

    A text with fewer words, but one at least, has its whole sequence as its only window.
    """
    counts = np.diff(bounds)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(windows)])
    if len(words) < size:
        rolled = np.zeros(len(words), np.uint64)
    else:
        rolled = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            rolled = rolled * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    start_of = np.repeat(bounds[:-1] - out_bounds[:-1], windows) + np.arange(out_bounds[-1])
    result = rolled[np.minimum(start_of, max(len(rolled) - 1, 0))] if len(rolled) else np.zeros(0, np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = int(counts[i])
        for word in words[bounds[i] : bounds[i + 1]].tolist():
            short = (short * _BASE + word) % 2**64
        result[out_bounds[i]] = short
    return mix(result), out_bounds


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their bounds."""
    shingles, bounds = shingle_hashes(*word_hashes(texts), size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else shingles), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
