"""Language identification by nearest centroid.

A text is the TF-IDF vector of its hashed character n-grams, scaled to length
one.  Each language has several centroids, found by clustering the vectors of a
bounded sample of labelled texts, so one language may hold several kinds of
text.  The language of the most similar centroid (cosine) wins.

A text is rejected when it is farther from its centroid than nearly all training
texts of its length, measured on centroids learnt without them, or when most of
its letter pairs are foreign to every language.  The second test finds other
scripts at any length, as long texts of all kinds share many hashed grams.

Defined results: ``und``, rejected, score 0, for a text that is null or has no
letter, and for all texts when there is nothing to learn from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ngrams import gram_hashes
from ledgerlake.llm.sampling import bounded_sample
from ledgerlake.llm.shingles import text_slices

GRAM_SIZES = (2, 3, 4)
VECTOR_BITS = 12
TRAINING_ROWS_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
# Percentage of training texts of a length that may lie below its floor, and the least texts that tell one.
FLOOR_PERCENTILE = 0.5
LEAST_TEXTS_OF_LENGTH = 30
PAIR_BITS = 16
# A pair of bytes belongs to a language when over this share of its texts hold it.
PAIR_SHARE = 0.01
LEAST_FAMILIAR = 0.5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    # Lowest accepted similarity, by the binary logarithm of the number of grams.
    floors: np.ndarray
    # Which hashed pairs of bytes belong to a language.
    pairs: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed grams: one row per text."""
    width = 1 << VECTOR_BITS
    counts = np.zeros(len(texts) * width, np.int64)
    for size in GRAM_SIZES:
        grams, text_of = gram_hashes(texts, size, VECTOR_BITS)
        counts += np.bincount(text_of * width + grams, minlength=len(counts))
    return counts.reshape(len(texts), width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts.astype(np.float32)) * weights)


def _length_class(grams: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(grams, 1)).astype(int)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from vectors that are far from each other."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = gram_counts(part["text"]).astype(np.int32)
        pairs, text_of = gram_hashes(part["text"], 2, PAIR_BITS)
        found = np.unique((text_of << PAIR_BITS) | pairs)
        lists = np.split((found & ((1 << PAIR_BITS) - 1)).astype(np.int32), np.searchsorted(found >> PAIR_BITS, np.arange(1, part.num_rows)))[: part.num_rows]
        # Most counts are zero, so compressed rows are a small part of what the model's arrays hold.
        yield pa.RecordBatch.from_arrays([part["lang"], *(pa.array([zlib.compress(r.tobytes(), 1) for r in c], pa.binary()) for c in (rows, lists))], ["lang", "counts", "pairs"])


def _unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(value.as_buffer()), np.int32)


def _floors(vectors: np.ndarray, labels: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Lowest accepted similarity of each length class; 0 below the shortest class with enough texts."""
    nearest, half = np.ones(len(vectors)), np.zeros(len(vectors), int)
    for name in set(labels.tolist()):
        half[labels == name] = np.arange((labels == name).sum()) % 2
    for part in (0, 1):
        others = ((labels == name) & (half != part) for name in sorted(set(labels.tolist())))
        centroids = [_cluster(vectors[rows], CENTROIDS_PER_LANGUAGE) for rows in others if rows.any()]
        for name in set(labels.tolist()) if centroids else ():
            rows = (labels == name) & (half == part)
            nearest[rows] = (vectors[rows] @ np.concatenate(centroids).T).max(axis=1, initial=-1)
    known = np.flatnonzero(np.bincount(classes, minlength=64) >= LEAST_TEXTS_OF_LENGTH)
    if not len(known):
        return np.zeros(64)
    return np.interp(np.arange(64), known, [np.percentile(nearest[classes == i], FLOOR_PERCENTILE) for i in known], left=0.0)


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel | None:
    """Learn from about ``TRAINING_ROWS_PER_LANGUAGE`` whole texts of each language; None without labelled texts."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    sample = bounded_sample(rows.where("lang is not null and text is not null"), "lang", "id", TRAINING_ROWS_PER_LANGUAGE)
    table = sample.select("text", "lang").mapInArrow(_count_rows, "lang string, counts binary, pairs binary").toArrow()
    if not table.num_rows:
        return None
    labels, table = np.array(table["lang"].to_pylist()), table.combine_chunks()
    # One array of all texts, changed in place: counts, their logarithms, weighted, at last of length one.
    vectors = np.empty((table.num_rows, 1 << VECTOR_BITS), np.float32)
    holders, lengths = np.zeros(vectors.shape[1], np.int64), np.empty(table.num_rows, np.int64)
    for row, value in enumerate(table["counts"]):
        counts = _unpacked(value)
        holders += counts > 0
        lengths[row] = counts.sum()
        np.log1p(counts, out=vectors[row], dtype=np.float32, casting="unsafe")
    weights = (np.log((1 + len(vectors)) / (1 + holders)) + 1).astype(np.float32)
    for vector in vectors:
        vector *= weights
        vector /= max(np.linalg.norm(vector), 1e-9)
    languages = sorted(set(labels.tolist()))
    clusters = [_cluster(vectors[labels == name], CENTROIDS_PER_LANGUAGE) for name in languages]
    centroids = np.concatenate(clusters)
    pairs = np.zeros(1 << PAIR_BITS, bool)
    for name in languages:
        texts, holding = table["pairs"].filter(pa.array(labels == name)), np.zeros(len(pairs), np.int64)
        for value in texts:
            holding[_unpacked(value)] += 1
        pairs |= holding > PAIR_SHARE * len(texts)
    language_of = np.repeat(np.arange(len(languages)), [len(c) for c in clusters])
    return LanguageModel(languages, weights, centroids, language_of, _floors(vectors, labels, _length_class(lengths)), pairs)


def _nearest(texts: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, similarity and rejection of each text."""
    readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names, score = np.full(len(readable), UNKNOWN, object), np.zeros(len(readable))
    if model is None:
        return names, score, np.ones(len(readable), bool)
    counts = gram_counts(texts)
    similarity = _vectors(counts, model.weights) @ model.centroids.T
    best = similarity.max(axis=1)
    names[readable] = np.array(model.languages, object)[model.language_of[similarity.argmax(axis=1)]][readable]
    score[readable] = np.clip(best, 0, 1)[readable]
    pairs, text_of = gram_hashes(texts, 2, PAIR_BITS)
    familiar = np.bincount(text_of, model.pairs[pairs], minlength=len(texts)) / np.maximum(np.bincount(text_of, minlength=len(texts)), 1)
    return names, score, ~readable | (best < model.floors[_length_class(counts.sum(axis=1))]) | (familiar < LEAST_FAMILIAR)


def _predict(model: LanguageModel | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, score, rejected = _nearest(part["text"], model)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["id", "lang_pred", "score", "rejected"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_predict(model), f"id {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("id", id_column))


def with_known_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The documents, all columns as they are, that are not rejected."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            yield part.filter(pa.array(~_nearest(part[text_column], model)[2]))

    return docs.mapInArrow(keep, docs.schema)
