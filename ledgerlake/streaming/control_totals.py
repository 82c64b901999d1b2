"""Streaming control totals: ledger lines arrive continuously, totals stay exact across restarts.

The stream drops repeated lines by their identity (delivery_id, line_no) with
Structured Streaming's state store, aggregates per delivery, and writes the
complete result table of each micro-batch through ``foreachBatch`` into a
folder named after the batch id.  A replayed batch (after a crash) rewrites the
same folder, so the latest batch folder always holds exactly-once totals; the
checkpoint keeps offsets and state so a restart resumes where it stopped.

Waiting files are taken in batches of a set size, as each batch has a fixed
cost; the identities of all lines are kept on disk, not in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.functions.text import parse_amount
from ledgerlake.operators.controls import money


_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming job that keeps its state in RocksDB; a job keeps the setting it was started with."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STORE, before)


def line_stream(spark: SparkSession, folder: str, table: str = "fec_lines", bytes_per_trigger: int = 512 << 20) -> DataFrame:
    """The Parquet table ``table`` of ``folder``, a folder of part files or one file, read as a stream of new files."""
    name = f"{table}.parquet"
    path = os.path.join(folder, name)
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema).option("maxBytesPerTrigger", bytes_per_trigger)
    first = stored.select("_metadata.file_name").first()
    if first is not None and first["file_name"] == name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def running_totals(lines: DataFrame) -> DataFrame:
    """Per delivery: distinct lines and exact debit/credit sums (streaming or batch)."""
    d = lines.select("delivery_id", "line_no", "Debit", "Credit").dropDuplicates(["delivery_id", "line_no"])
    return d.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_amount("Debit")).alias("debit"),
        F.sum(parse_amount("Credit")).alias("credit"),
    )


def start_control_totals(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the streaming job; each micro-batch's complete totals go to ``out``/batch=<id>."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))

    w = running_totals(lines).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return start_with_disk_state(lines.sparkSession, w)


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals of the latest completed micro-batch, in report form."""
    t = spark.read.parquet(out)
    latest = t.agg(F.max("batch").alias("_latest"))
    t = t.join(latest, t["batch"] == latest["_latest"]).drop("batch", "_latest")
    return t.select(
        "delivery_id", F.col("lines").cast("bigint").alias("lines"),
        money(F.col("debit")).alias("total_debit"), money(F.col("credit")).alias("total_credit"),
        money(F.col("debit") - F.col("credit")).alias("ecart_equilibre"),
    )
