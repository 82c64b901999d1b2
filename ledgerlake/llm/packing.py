"""Packing documents into training sequences of equal length, by the sum-of-squares rule.

Each document goes into the open sequence whose fill level makes the squared
numbers of open sequences per level smallest, a new sequence being level 0.  An
array holds the number at each level, so one pass over it finds the place.  The
rule keeps a mix of levels open, into which later documents fit exactly.

Documents longer than a sequence give full sequences first; their rest is placed
like any other.  What is open when a task ends, or when many sequences are open,
is poured together and cut into full sequences.  The last rest of a task is cut
into sequences whose lengths are powers of two, which need no padding, so no
sequence needs any.

Every task packs the documents of its own input split, holds a bounded number
of open sequences and writes full ones at once.

Defined results: a null text is empty; every document has its end id at least;
repeated rows and null ids are documents of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.encoders import encoder_of
from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.token_files import END_ID

SEQUENCE_TOKENS = 4096
# Open sequences that a task holds before it pours them together.
OPEN_SEQUENCES = 1024
# Tokens of finished sequences that are written as one batch.
BATCH_TOKENS = 1 << 19

# Part of a document: the document (id, number of its tokens), where the part starts in it, and its ids.
Piece = tuple[tuple[object, int], int, np.ndarray]


class SumOfSquares:
    """Packs pieces online; ``place`` and ``close`` return the sequences that they complete."""

    def __init__(self, size: int = SEQUENCE_TOKENS):
        self.size = size
        self._start()

    def _start(self) -> None:
        size = self.size
        self.at_level: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0
        # Half the change of the sum of squares when a sequence leaves a level, and when one comes to it.
        self.leave = np.full(size, np.inf)
        self.leave[0] = 0
        self.come = np.full(size + 1, 0.5)
        self.come[size] = 0

    def _count(self, level: int) -> None:
        number = len(self.at_level[level])
        self.leave[level] = 0.5 - number if number else np.inf
        self.come[level] = 0.5 + number

    def best_level(self, length: int) -> int:
        """The fullest of the best levels for ``length`` more tokens."""
        change = self.leave[: self.size - length + 1] + self.come[length:]
        return len(change) - 1 - int(change[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        document, start, ids = piece
        whole = len(ids) - len(ids) % self.size
        done = [[(document, start + i, ids[i : i + self.size])] for i in range(0, whole, self.size)]
        if whole == len(ids):
            return done
        # A copy, so that a waiting rest does not keep the ids of a whole batch.
        rest = (document, start + whole, ids[whole:].copy())
        level = self.best_level(len(rest[2]))
        sequence = [rest]
        if level:
            sequence = self.at_level[level].pop() + sequence
            self.open -= 1
            self._count(level)
        level += len(rest[2])
        if level == self.size:
            return [*done, sequence]
        self.at_level[level].append(sequence)
        self.open += 1
        self._count(level)
        return done if self.open < OPEN_SEQUENCES else done + self._pour()

    def _taken(self) -> list[Piece]:
        """The pieces of all open sequences, the fullest first; none is open afterwards."""
        pieces = [piece for level in reversed(self.at_level) for sequence in level for piece in sequence]
        self._start()
        return pieces

    def _pour(self) -> list[list[Piece]]:
        """Cut all open sequences, one after the other, into full ones; the rest stays open."""
        full, rest = cut_pieces(self._taken(), self.size)
        if rest:
            level = sum(len(ids) for _, _, ids in rest)
            self.at_level[level].append(rest)
            self.open = 1
            self._count(level)
        return full

    def close(self) -> list[list[Piece]]:
        """Complete everything that is open, the last rest as sequences with powers of two as lengths."""
        done, rest = self._pour(), self._taken()
        power = 1 << self.size.bit_length()
        while rest:
            full, rest = cut_pieces(rest, power)
            done, power = done + full, power // 2
        return done


def cut_pieces(pieces: list[Piece], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of exactly ``size`` tokens from consecutive pieces, and the pieces that are left."""
    full, current, room = [], [], size
    for document, start, ids in pieces:
        while len(ids) >= room:
            full.append([*current, (document, start, ids[:room])])
            start, ids, current, room = start + room, ids[room:], [], size
        if len(ids):
            current.append((document, start, ids))
            room -= len(ids)
    return full, current


def _as_batch(sequences: list[list[Piece]], first: int, kind: pa.DataType) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    lengths = np.array([len(ids) for _, _, ids in pieces], np.int64)
    bounds = np.cumsum([0, *(len(sequence) for sequence in sequences)])
    tokens = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    documents = pa.StructArray.from_arrays(
        [pa.array([d[0] for d, _, _ in pieces], kind), pa.array([start for _, start, _ in pieces], pa.int64()), pa.array(lengths), pa.array([d[1] for d, _, _ in pieces], pa.int64())],
        ["doc_id", "start", "length", "doc_tokens"])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(first, first + len(sequences))), pa.ListArray.from_arrays(tokens.astype(np.int32), np.concatenate([ids for _, _, ids in pieces]).astype(np.int32)),
         pa.ListArray.from_arrays(bounds.astype(np.int32), documents)], ["sequence_id", "ids", "pieces"])


def _pack(definition: str, end_id: int, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(definition), SumOfSquares(size)
        number, waiting, kind = TaskContext.get().partitionId() << 40, [], pa.int64()
        for part in text_slices(batches):
            kind = part["id"].type
            ids, bounds = encoder.encode(part["text"], end_id)
            for row, doc_id in enumerate(part["id"].to_pylist()):
                waiting += packer.place(((doc_id, int(bounds[row + 1] - bounds[row])), 0, ids[bounds[row] : bounds[row + 1]]))
                if len(waiting) * size >= BATCH_TOKENS:
                    yield _as_batch(waiting, number, kind)
                    number, waiting = number + len(waiting), []
        waiting += packer.close()
        for i in range(0, len(waiting), BATCH_TOKENS // size):
            batch = waiting[i : i + BATCH_TOKENS // size]
            yield _as_batch(batch, number, kind)
            number += len(batch)

    return pack


def write_packed(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 end_id: int = END_ID, sequence_tokens: int = SEQUENCE_TOKENS) -> None:
    """Encode whole texts and write packed sequences to ``path`` as Parquet, one row each.

    A row holds ``sequence_id``, its ``ids`` and its ``pieces`` in order: ``doc_id``,
    ``start`` in the document, ``length`` and the document's ``doc_tokens``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_column].dataType.simpleString()
    (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
     .mapInArrow(_pack(definition, end_id, sequence_tokens),
                 f"sequence_id long, ids array<int>, pieces array<struct<doc_id: {kind}, start: long, length: long, doc_tokens: long>>")
     .write.option("compression", "zstd").parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``sequence_id, ids, pieces`` of written sequences."""
    return spark.read.parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, counts = batch["pieces"].flatten(), np.diff(batch["pieces"].offsets.to_numpy())
        tokens = batch["ids"].flatten().to_numpy().astype("<u4")
        length = pieces.field("length").to_numpy()
        ends = np.cumsum(length)
        sums = [zlib.crc32(tokens[end - n : end]) for end, n in zip(ends, length)]
        # Pieces of a batch follow each other as their ids do, so offsets count from the sequence's first piece.
        first = np.repeat((ends - length)[np.cumsum(counts) - counts], counts)
        yield pa.RecordBatch.from_arrays(
            [pieces.field("doc_id"), pieces.field("start"), pieces.field("length"), pa.array(sums, pa.int64()), pieces.field("doc_tokens"),
             pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)), pa.array(ends - length - first)],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of written sequences: its place in the document and in the sequence, and the CRC-32 of its ids."""
    kind = sequences.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return sequences.mapInArrow(_checksums, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
