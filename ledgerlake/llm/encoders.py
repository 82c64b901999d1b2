"""Encoding whole texts into token ids, with the tokenizer run once for each distinct piece of text.

Most of a corpus consists of pieces seen before.  Where a tokenizer's definition
shows that it never joins what is left and right of a place, texts are cut there
and each distinct piece is encoded once.  Texts for any other tokenizer stay whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces of text whose ids a worker remembers, and their greatest length.
CACHED_PIECES = 400_000
CACHED_LENGTH = 64
# Words that are encoded as one text.
JOINED_WORDS = 500

_LETTER, _PUNCTUATION, _SPACE, _BLANK, _LINE_END = range(1, 6)
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_BYTE_KINDS[list(b".,;:!?#$%&*()")] = _PUNCTUATION
_BYTE_KINDS[0x09:0x0E] = _SPACE
_BYTE_KINDS[0x20], _BYTE_KINDS[0x0A] = _BLANK, _LINE_END
# Splits text into words, numbers and punctuation; no part of it matches white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters, or ASCII punctuation other than an apostrophe.
_ONE_WORD = r"^(?:\p{L}+|[!-&(-/:-@\[-`{-~]+)$"
_OTHER_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _splitter(definition: str) -> str | None:
    """Where texts may be cut before a tokenizer of this definition: by ``bytes`` or ``words``, or nowhere that is known."""
    parts = json.loads(definition)
    normalizer, splitter = parts.get("normalizer"), parts.get("pre_tokenizer") or {}
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] or any(c.isspace() for c in token["content"]) for token in parts.get("added_tokens", [])):
        return None
    if normalizer is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space"):
        return "bytes"
    steps = {step["type"] for step in (normalizer or {}).get("normalizers", [])}
    first = (splitter.get("pretokenizers") or [{}])[0]
    if steps == {"NFC", "Replace", "Lowercase"} and first.get("type") == "Split" and first["pattern"] == {"Regex": _WORD_PATTERN} and first["behavior"] == "Removed":
        return "words"
    return None


class Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _cut(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, the bounds of each text in them and the start of every piece."""
        return data, offsets, np.unique(offsets)

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known, new = {}, pieces
        found = dict(zip(new, self._encode_new(new)))
        self.known.update((p, ids) for p, ids in found.items() if len(p) <= CACHED_LENGTH)
        return [found[p] if p in found else self.known[p] for p in pieces]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the bounds of each text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        data, offsets, starts = self._cut(texts, data, offsets - offsets[0])
        if not len(data):
            return np.full(len(texts), end_id, np.int32), np.arange(len(texts) + 1)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.to_pylist())
        sizes = np.array([len(e) // 4 for e in encoded])
        flat, first = np.frombuffer(b"".join(encoded), np.int32), np.cumsum(sizes) - sizes
        chosen = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
        ids = flat[np.repeat(first[chosen] - ends[:-1], sizes[chosen]) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class ByteEncoder(Encoder):
    """For byte-level tokenizers, which keep white space.

    They never join a letter with the punctuation after it, or what a single
    space or line end divides.  Texts with white space beyond ASCII stay whole.
    """

    def _cut(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = _BYTE_KINDS[data]
        space = kind >= _SPACE
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kind[:-1] == _LETTER) & (kind[1:] == _PUNCTUATION)
        single = space[1:-1] & ~space[:-2] & ~space[2:]
        cut[1:-2] |= single & (kind[1:-1] > _SPACE)
        cut[2:-1] |= single & (kind[1:-1] == _LINE_END)
        if len(data):
            last = np.maximum(offsets[1:] - 1, 0)
            cut[last[space[last]]] = False
        for i in np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACES).to_numpy(zero_copy_only=False)):
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        return data, offsets, np.flatnonzero(cut)


class WordEncoder(Encoder):
    """For tokenizers that drop white space, lower-case and mark the end of every word.

    ASCII white space is dropped and ASCII letters are lower-cased beforehand
    (not before a combining mark, which may belong to the letter), so each word
    is encoded once however it is written.  Pieces that are a single word to the
    tokenizer are encoded many at a time, as one text, and told apart by the ids
    that end a word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def _cut(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = _BYTE_KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kind[:-1] >= _SPACE) | ((kind[:-1] == _LETTER) & (kind[1:] == _PUNCTUATION)) | ((kind[:-1] == _PUNCTUATION) & (kind[1:] == _LETTER)))
        cut[offsets] = True
        # Special tokens are found before lower-casing.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            upper = (data >= 0x41) & (data <= 0x5A)
            upper[:-1] &= data[1:] < 0x80
            data = data + (upper * np.uint8(0x20))
        word = kind < _SPACE
        kept = np.zeros(len(data) + 1, np.int32 if len(data) < 1 << 31 else np.int64)
        np.cumsum(word, out=kept[1:])
        starts = kept[cut]
        return data[word], kept[offsets], starts[np.diff(starts, prepend=-1) > 0]

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        single = pc.match_substring_regex(pa.array(pieces), _ONE_WORD).to_numpy(zero_copy_only=False)
        words, others = [p for p, s in zip(pieces, single) if s], [p for p, s in zip(pieces, single) if not s]
        encoded = self.tokenizer.encode_batch_fast([" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)], add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in encoded)])
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            return super()._encode_new(pieces)
        raw, bounds = ids.tobytes(), [0, *ends.tolist()]
        of_words, of_others = (raw[a:b] for a, b in zip(bounds, bounds[1:])), iter(super()._encode_new(others))
        return [next(of_words if s else of_others) for s in single]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder of a tokenizer definition, kept by the worker between tasks."""
    return {"bytes": ByteEncoder, "words": WordEncoder, None: Encoder}[_splitter(definition)](definition)
