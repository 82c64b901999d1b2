"""A central ledger in which each file path holds only the lines of its latest delivery.

The ledger is a folder with two tables: ``lines`` and ``deliveries``, which
names the latest delivery of every path ever applied.  A merge reads such a
folder and new deliveries, and writes the result as a new folder; the old one
stays as it is.  So a merge that stopped is simply run again, and merges may
repeat or come in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_small
from ledgerlake.plans.jobs import ENRICHED_COLUMNS, labelled_split_lines, read_back
from ledgerlake.plans.sinks import write_ledger
from ledgerlake.plans.workspace import run_folder
from ledgerlake.sources.tables import deliveries, fec_lines

_UPLOAD = ["path", "uploaded_at", "delivery_id"]


def merge_latest_deliveries(candidates: DataFrame, new_lines: DataFrame, out: str, current: str | None = None) -> str:
    """Apply deliveries to the ledger in ``current`` (none: an empty one) and write the result to ``out``.

    ``candidates``: delivery_id, path, uploaded_at of the deliveries applied;
    ``new_lines``: their enriched lines.  The greatest (uploaded_at,
    delivery_id) of a path wins, also when none of its lines were kept.  Lines
    of a delivery applied before are taken from the new ones.
    """
    if out == current:
        raise ValueError("a merge writes a new folder; the current ledger is still being read")
    spark = new_lines.sparkSession
    applied, lines = candidates.select(*_UPLOAD), new_lines.select(*ENRICHED_COLUMNS)
    known = applied
    if current is not None:
        known = applied.unionByName(spark.read.parquet(os.path.join(current, "deliveries")))
        older = join_small(read_back(spark, os.path.join(current, "lines")), applied.select("delivery_id").distinct(), "delivery_id", "left_anti")
        lines = lines.unionByName(older.select(*ENRICHED_COLUMNS))
    latest = known.groupBy("path").agg(F.max(F.struct("uploaded_at", "delivery_id")).alias("last")).select("path", "last.*")
    write_ledger(latest, os.path.join(out, "deliveries"), "parquet")
    winners = spark.read.parquet(os.path.join(out, "deliveries")).select("delivery_id")
    write_ledger(join_small(lines, winners, "delivery_id", "left_semi").select(*ENRICHED_COLUMNS), os.path.join(out, "lines"), "parquet")
    return out


def warehouse_latest_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries into a new central ledger and return its lines."""
    raw, log = fec_lines(spark, folder), deliveries(spark, folder)
    enriched, _ = labelled_split_lines(raw, log)
    candidates = log.join(raw.select("delivery_id").distinct(), "delivery_id", "left_semi")
    out = merge_latest_deliveries(candidates, enriched, os.path.join(run_folder(spark, "warehouse_latest_delivery_merge"), "ledger"))
    return read_back(spark, os.path.join(out, "lines"))


__all__ = ["warehouse_latest_delivery_merge"]
