"""Toxicity scores from a linear classifier over character n-grams.

Features are the hashed n-grams present in a text, each scaled by its naive
Bayes log-count ratio between toxic and clean training texts; a logistic
regression over the scaled features gives the score.  The model holds the grams
whose surplus in toxic texts is least likely to be chance (likelihood ratio);
long ones tell a word apart whose short pieces are common in clean texts.
Training reads a bounded sample of labelled texts; the score is calibrated back to the share of toxic
texts among all labelled ones.

Defined results: texts that are null or empty have no features and score the
intercept; without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ngrams import gram_hashes
from ledgerlake.llm.sampling import bounded_sample
from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.staging import staged

GRAM_SIZES = (4, 5, 6, 8)
TABLE_BITS = 22
TRAINING_ROWS_PER_LABEL = 8_000
MODEL_FEATURES = 5_000
LEAST_TEXTS = 4
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    # Weight of each hashed n-gram, zero for those outside the model.
    weights: np.ndarray
    intercept: float


def _present(texts: pa.Array, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, gram)`` pairs of selected grams, ordered by text."""
    pairs = []
    for size in GRAM_SIZES:
        grams, text_of = gram_hashes(texts, size, TABLE_BITS)
        chosen = selected[grams]
        pairs.append((text_of[chosen] << TABLE_BITS) | grams[chosen])
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of clean texts that hold each gram, summed over the partition."""
    counts, everything = np.zeros((2, 1 << TABLE_BITS), np.int64), np.ones(1 << TABLE_BITS, bool)
    for part in text_slices(batches):
        labels = np.array(part["toxic"].to_pylist(), np.int64)
        text_of, grams = _present(part["text"], everything)
        for label in (0, 1):
            np.add.at(counts[label], grams[labels[text_of] == label], 1)
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[1, found]), pa.array(counts[0, found])], ["gram", "toxic", "clean"])


def _feature_lists(selected: np.ndarray):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text_of, grams = _present(part["text"], selected)
            bounds = np.searchsorted(text_of, np.arange(part.num_rows + 1))
            rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams, pa.int64()))
            yield pa.RecordBatch.from_arrays([part["toxic"], rows], ["toxic", "grams"])

    return lists


def _regression(grams: np.ndarray, bounds: np.ndarray, labels: np.ndarray, scale: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression over present features scaled by ``scale``, by Adam steps on all rows."""
    row_of, values = np.repeat(np.arange(len(labels)), np.diff(bounds)), scale[grams]
    weights, state = np.zeros(len(scale) + 1), np.zeros((2, len(scale) + 1))
    for step in range(1, rounds + 1):
        scores = np.bincount(row_of, values * weights[grams], minlength=len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(grams, values * error[row_of], minlength=len(scale)), error.sum())
        slope[:-1] += penalty * weights[:-1]
        state = np.stack([0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2])
        weights -= 0.02 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], weights[-1]


def _surprise(found: Column, expected: Column) -> Column:
    return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)


def _surplus(toxic_texts: int, clean_texts: int) -> Column:
    """Likelihood ratio of a gram's ``toxic`` and ``clean`` counts against equal shares of both kinds."""
    share = (F.col("toxic") + F.col("clean")) / (toxic_texts + clean_texts)
    parts = [(F.col(kind), F.lit(texts)) for kind, texts in (("toxic", toxic_texts), ("clean", clean_texts))]
    return sum(_surprise(found, texts * share) + _surprise(texts - found, texts * (1 - share)) for found, texts in parts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel | None:
    """Learn from about ``TRAINING_ROWS_PER_LABEL`` texts of each label; None unless both labels occur."""
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    sample = F.broadcast(bounded_sample(marks, "toxic", "id", TRAINING_ROWS_PER_LABEL))
    texts = staged(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(sample, "id").select("text", "toxic"), "toxicity-training")

    counts = staged(texts.mapInArrow(_text_counts, "gram long, toxic long, clean long").groupBy("gram")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS), "gram-counts")
    sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not sums[0] or not sums[1]:
        return None
    read = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    ratio = F.log((F.col("toxic") + 1) / (sums[0] + 1)) - F.log((F.col("clean") + 1) / (sums[1] + 1))
    chosen = (counts.where(F.col("toxic") * read[0] > F.col("clean") * read[1])
              .select("gram", ratio.alias("ratio"), _surplus(read[1], read[0]).alias("strength"))
              .orderBy(F.desc("strength"), "gram").limit(MODEL_FEATURES).toPandas().sort_values("gram"))
    selected = np.zeros(1 << TABLE_BITS, bool)
    selected[chosen["gram"]] = True

    rows = texts.mapInArrow(_feature_lists(selected), "toxic int, grams array<bigint>").toArrow().combine_chunks()
    lists = rows["grams"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    answers = rows["toxic"].to_numpy()
    scale = chosen["ratio"].to_numpy()
    weights, intercept = _regression(np.searchsorted(chosen["gram"].to_numpy(), lists.flatten().to_numpy()), bounds, answers, scale)
    if len(set(answers.tolist())) == 2:
        intercept += np.log(totals[1] / totals[0]) - np.log(answers.sum() / (len(answers) - answers.sum()))
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[chosen["gram"]] = weights * scale
    return ToxicityModel(table, float(intercept))


def _score(model: ToxicityModel | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.weights != 0 if model is not None else None
        for part in text_slices(batches):
            scores = np.zeros(part.num_rows)
            if model is not None:
                text_of, grams = _present(part["text"], used)
                sums = np.bincount(text_of, model.weights[grams], minlength=part.num_rows) + model.intercept
                scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], ["id", "score", "predicted"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (1 from a score of ``THRESHOLD`` on)."""
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_score(model), f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column))
