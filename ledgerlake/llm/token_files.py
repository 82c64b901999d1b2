"""Token ids of documents as ORC files.

The files hold one row per document, in the order asked for: its id, the file's
number, the row's number in the file and the token ids.  ORC stores the ids as
run-length encoded integers in stripes that tasks read in parallel; row indexes
and a Bloom filter on the document id let a reader skip to single documents.

Defined results: a null text counts as empty, and every document ends with the
end id, so none is without tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.encoders import encoder_of
from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.staging import staged

END_ID = 2
STRIPE_BYTES = 16 << 20


def _encode(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row, number = encoder_of(definition), 0, TaskContext.get().partitionId()
        for part in text_slices(batches, max_bytes=4 << 20):
            ids, bounds = encoder.encode(part["text"], end_id)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.full(part.num_rows, number, np.int32)), pa.array(np.arange(row, row + part.num_rows)),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], ["doc_id", "file", "row", "ids"])
            row += part.num_rows

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, order_by: list[str], id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> None:
    """Encode whole texts with a ``tokenizers`` definition and write them to ``path`` in the order of ``order_by``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_column].dataType.simpleString()
    keys = [f"key_{i}" for i in range(len(order_by))]
    (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *(F.col(c).alias(k) for c, k in zip(order_by, keys)))
     .repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text")
     .mapInArrow(_encode(definition, end_id), f"doc_id {kind}, file int, row long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, file, row, ids`` of written token files."""
    return spark.read.orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        bounds = ids.offsets.to_numpy()
        values = ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["file"], batch["row"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                         ["doc_id", "file", "row", "n_tokens", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """Per document of token files: ``start`` in the whole sequence, ``n_tokens`` and the CRC-32 of its ids."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    rows = staged(tokens.mapInArrow(_digests, f"doc_id {kind}, file int, row long, n_tokens long, ids_crc32 long"), "token-digests")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
