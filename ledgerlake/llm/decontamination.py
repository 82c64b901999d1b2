"""Passages of benchmark items inside documents.

Each item has a 64-bit SimHash of its words.  A document is read through windows
as long as the item, or as a whole if it is shorter; windows whose fingerprint differs in at most 15 bits are
candidates.  Four 16-bit blocks find them: if at most 15 bits differ, one block
differs in at most 3, so looking up each block among all values within 3 bits
of an item's misses none.  Candidates are confirmed by the exact similarity of
their five-word shingles, weighted by how often each occurs.

Only windows that share a shingle with some item are fingerprinted, as no other
can be similar.  Documents are never shuffled: the index of a bounded number of
items goes to every task, and a larger benchmark takes several passes.

Defined results: null or empty texts hold no passage; items that are null or
have fewer than five words are too short to tell a leak and never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import SHINGLE_WORDS, shingle_hashes, text_slices, word_hashes

MIN_SIMILARITY = 0.75
RADIUS = 15
BLOCK_BITS = 16
ITEMS_PER_PASS = 2_000
WINDOWS_AT_ONCE = 1 << 15

_BLOCKS = 64 // BLOCK_BITS
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], np.int64)
_FILTER_BITS = 20


def _bit_sums(words: np.ndarray) -> np.ndarray:
    """Running sums over the words of +1 or -1 for each of their 64 hash bits, with a leading zero row."""
    signs = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])


def _fingerprints(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.packbits(sums[starts + lengths] > sums[starts], axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Fingerprints, shingles and block tables of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        words, bounds = word_hashes(pa.array([text for _, text in items], pa.string()))
        lengths = np.diff(bounds)
        usable = np.flatnonzero(lengths >= SHINGLE_WORDS)
        shingles, shingle_bounds = shingle_hashes(words, bounds)
        self.ids = [items[i][0] for i in usable]
        self.lengths = lengths[usable]
        self.weights = [np.unique(shingles[shingle_bounds[i] : shingle_bounds[i + 1]], return_counts=True) for i in usable]
        self.prints = np.array([_fingerprints(_bit_sums(words[bounds[i] : bounds[i + 1]]), np.array([0]), lengths[i])[0] for i in usable], np.uint64)
        self.distinct_lengths = np.unique(self.lengths)
        self.shingles = np.unique(np.concatenate([w[0] for w in self.weights])) if len(usable) else np.empty(0, np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True
        self.blocks = []
        for block in range(_BLOCKS):
            values = self._block_keys(self.prints, self.lengths, block)[:, None] ^ _FLIPS
            numbers = np.repeat(np.arange(len(usable)), len(_FLIPS))
            order = np.argsort(values, axis=None, kind="stable")
            self.blocks.append((values.ravel()[order], numbers[order]))

    @staticmethod
    def _block_keys(prints: np.ndarray, lengths: np.ndarray, block: int) -> np.ndarray:
        part = (prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)
        return (lengths.astype(np.int64) << BLOCK_BITS) | part.astype(np.int64)

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in an item."""
        found = self.filter[shingles >> np.uint64(64 - _FILTER_BITS)]
        found[found] = np.isin(shingles[found], self.shingles)
        return found

    def near(self, prints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pairs ``(window, item)`` of equal length whose fingerprints differ in at most ``RADIUS`` bits."""
        pairs = []
        for block, (keys, numbers) in enumerate(self.blocks):
            wanted = self._block_keys(prints, lengths, block)
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            windows = np.repeat(np.arange(len(prints)), high - low)
            places = np.arange(len(windows)) - np.repeat(np.cumsum(high - low) - high, high - low)
            pairs.append(np.stack([windows, numbers[places]], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pairs[np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]) <= RADIUS]

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a window."""
        values, counts = np.unique(shingles, return_counts=True)
        own, own_counts = self.weights[item]
        _, a, b = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        shared = np.minimum(counts[a], own_counts[b]).sum()
        return float(shared / (counts.sum() + own_counts.sum() - shared))

    def passages(self, words: np.ndarray, shingles: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``(item, first word, words, similarity)`` of each passage; of overlapping windows of an item, the most similar."""
        before = np.concatenate([[0], np.cumsum(known)])
        sums = _bit_sums(words)
        found = []
        lengths = self.distinct_lengths[self.distinct_lengths <= len(words)]
        step = max(1, WINDOWS_AT_ONCE // max(1, len(lengths)))
        for first in range(0, len(words), step):
            starts = np.arange(first, min(first + step, len(words)))
            ends = starts + lengths[:, None] - SHINGLE_WORDS + 1
            row, column = np.nonzero((ends < len(before)) & (before[np.minimum(ends, len(before) - 1)] > before[np.minimum(starts, len(before) - 1)]))
            if len(row):
                starts, sizes = starts[column], lengths[row]
                for window, item in self.near(_fingerprints(sums, starts, sizes), sizes).tolist():
                    start, size = int(starts[window]), int(sizes[window])
                    similarity = self.similarity(item, shingles[start : start + size - SHINGLE_WORDS + 1])
                    if similarity >= MIN_SIMILARITY:
                        found.append((item, start, size, similarity))
        # Items longer than the document are compared with all of it, where enough shingles are there to be similar.
        longer = (self.lengths > len(words)) & (MIN_SIMILARITY * (self.lengths - SHINGLE_WORDS + 1) <= len(shingles))
        for item in np.flatnonzero(longer).tolist() if known.any() else []:
            similarity = self.similarity(item, shingles)
            if similarity >= MIN_SIMILARITY:
                found.append((item, 0, len(words), similarity))
        best: list[tuple[int, int, int, float]] = []
        for match in sorted(found):
            if best and best[-1][0] == match[0] and match[1] < best[-1][1] + match[2]:
                best[-1] = max(best[-1], match, key=lambda m: m[3])
            else:
                best.append(match)
        return best


def _passages_of(part: pa.RecordBatch, index: BenchmarkIndex) -> Iterator[tuple[int, tuple[int, int, int, float]]]:
    """Passages in a slice of documents, each with its row number."""
    words, bounds = word_hashes(part["text"])
    shingles, shingle_bounds = shingle_hashes(words, bounds)
    known = index.known(shingles)
    hits = np.searchsorted(np.flatnonzero(known), shingle_bounds)
    for row in np.flatnonzero((np.diff(hits) > 0) & (np.diff(bounds) >= SHINGLE_WORDS)).tolist():
        own = slice(shingle_bounds[row], shingle_bounds[row + 1])
        for passage in index.passages(words[bounds[row] : bounds[row + 1]], shingles[own], known[own]):
            yield row, passage


def _indexes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[BenchmarkIndex]:
    """One index for each group of about ``ITEMS_PER_PASS`` items."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text")).where("text is not null").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        yield BenchmarkIndex(sorted((r["item"], r["text"]) for r in rows if r["item"] is not None))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per passage: document id, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``similarity``."""
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, item_id long, first_word int, n_words int, similarity double"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search(index: BenchmarkIndex):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                found = list(_passages_of(part, index))
                columns = [[index.ids[p[0]] for _, p in found], *([p[k] for _, p in found] for k in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array([row for row, _ in found], pa.int64())),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.float64())))],
                    ["id", "item_id", "first_word", "n_words", "similarity"])

        return rows

    result = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_column, item_text_column):
        result = result.unionByName(texts.mapInArrow(search(index), schema))
    return result.withColumnRenamed("id", id_column)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns as they are, that hold no passage of a benchmark item."""

    def clean(index: BenchmarkIndex):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text_column):
                texts = pa.RecordBatch.from_arrays([part[text_column]], ["text"])
                kept = np.ones(part.num_rows, bool)
                kept[[row for row, _ in _passages_of(texts, index)]] = False
                yield part.filter(pa.array(kept))

        return rows

    for index in _indexes(benchmark, item_column, item_text_column):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
