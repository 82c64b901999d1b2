"""Streaming format detection of delivered files, with quarantine.

New files are detected as they arrive; every micro-batch writes one status
row per file into a folder named after the batch id (a replayed batch
rewrites its own folder, so each file keeps exactly one row), then copies the
files whose status is not 'ok' to a quarantine folder of the same batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import files as fl


def start_detection(files: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    status_dir = os.path.join(out, "status")
    quarantine_dir = os.path.join(out, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id:012d}"
        fl.detect_file_format(batch).write.mode("overwrite").parquet(os.path.join(status_dir, part))
        written = batch.sparkSession.read.parquet(os.path.join(status_dir, part))
        written.where(F.col("status") != "ok").write.mode("overwrite").parquet(os.path.join(quarantine_dir, part))

    w = files.select("delivery_id", "path", "content").writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def statuses(spark: SparkSession, out: str) -> DataFrame:
    """One status row per file, over every completed micro-batch."""
    return spark.read.parquet(os.path.join(out, "status")).select("delivery_id", "path", "encoding", "separator", "status")
