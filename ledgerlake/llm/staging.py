"""Intermediate tables in the folder that the cluster shares.

A multi-step operator writes what later steps read more than once.  The files
cut the lineage, so a lost executor costs a reread instead of a recomputation,
and they give the planner true sizes to choose join strategies from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.plans.workspace import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
