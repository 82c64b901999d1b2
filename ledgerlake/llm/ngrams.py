"""Hashed character n-grams of whole texts, for many texts at once.

Grams are windows of UTF-8 bytes after A-Z became a-z and every other ASCII
character but a letter became a space; windows of spaces alone do not count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_BASE = np.uint32(0x9E3779B1)


def gram_hashes(texts: pa.Array, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash (below ``2 ** bits``) of every ``size``-byte window, and the number of the text it lies in."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] - offsets[0] < size:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    data = _LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    ends = offsets[1:] - offsets[0]
    windows = len(data) - size + 1
    rolled = np.full(windows, size, np.uint32)
    blank = np.ones(windows, bool)
    for i in range(size):
        part = data[i : i + windows]
        rolled = (rolled ^ part) * _BASE
        blank &= part == 32
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))[:windows]
    inside = ~blank & (np.arange(windows) + size <= ends[text_of])
    return (rolled >> np.uint32(32 - bits))[inside], text_of[inside]
