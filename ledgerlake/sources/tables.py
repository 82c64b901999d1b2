"""Readers for the delivery tables kept as Parquet.

A folder holds one Parquet table per name: ``deliveries`` (upload log),
``fec_files`` (delivered files as bytes), ``fec_lines`` (lines already split
into text fields) and ``company_registry``.  Readers select only the columns a
job needs so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def fec_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fec_files")


def fec_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fec_lines")


def company_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_registry")


def spread_files(files: DataFrame) -> DataFrame:
    """Deal delivered files to as many tasks as ``ledgerlake.files.tasks`` says; unchanged unless it is set.

    A file is one row, so a small table stored in few splits keeps few cores
    busy.  Dealing shuffles the files' bytes, which a large table never needs.
    """
    tasks = files.sparkSession.conf.get("ledgerlake.files.tasks", None)
    return files.repartition(int(tasks), "delivery_id") if tasks else files


def delivered_files(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The delivered files table projected to ``columns``."""
    return spread_files(read_table(spark, folder, "fec_files", columns))


def ledger_folder(spark: SparkSession, folder: str, file_id: Column | None = None, recursive: bool = False) -> DataFrame:
    """The ``.txt`` and ``.csv`` files of ``folder`` as delivered files: delivery_id, path, length, content.

    ``file_id`` gives the delivery_id from the file's columns; by default it is a hash of the path.
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,csv,TXT,CSV}")
             .option("recursiveFileLookup", recursive).load(folder))
    return found.select((F.xxhash64("path") if file_id is None else file_id).alias("delivery_id"), "path", "length", "content")
