"""Reports over delivered files given as bytes (table ``fec_files``).

Detection, header checks, the line scan, digests and diagnostic reports.  Each
function takes a Spark session and the folder of the delivery tables and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import column_types, ingest
from ledgerlake.operators.controls import volume_label
from ledgerlake.plans.sinks import write_ledger
from ledgerlake.plans.workspace import run_folder
from ledgerlake.schema import NORM_COLUMNS
from ledgerlake.sources import files as fl
from ledgerlake.sources.tables import deliveries, delivered_files


def _files(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return delivered_files(spark, folder, columns)


def detect_file_format(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding, separator and status of every delivered file."""
    return fl.detect_file_format(_files(spark, folder, ["delivery_id", "path", "content"]))


def encoding_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each candidate encoding decodes each whole file."""
    return fl.encoding_validity(_files(spark, folder, ["delivery_id", "content"]))


def file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header columns of each recognised file, with the norm and critical columns it lacks."""
    return fl.file_header_check(fl.file_manifest(_files(spark, folder, ["delivery_id", "path", "content"])))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list: files that cannot be loaded, with the reason."""
    return fl.rejected_files(fl.file_manifest(_files(spark, folder, ["delivery_id", "path", "content"])))


def formats_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the encodings and separators found among its recognised files."""
    det = fl.file_manifest(_files(spark, folder, ["delivery_id", "path", "content"])).where(F.col("status") == "ok")
    j = det.join(deliveries(spark, folder).select("delivery_id", "batch_id"), "delivery_id")
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.array_sort(F.collect_set("encoding")).alias("encodings"),
        F.array_sort(F.collect_set("separator")).alias("separators"),
    )


def scan_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of every body line of every recognised file."""
    return fl.norm_rows(fl.scan_lines(_files(spark, folder, ["delivery_id", "path", "content"])))


def _stacked(files: DataFrame) -> DataFrame:
    s = fl.scan_lines(files)
    return s.select("delivery_id", "line_no", *[fl.field_of(n) for n in NORM_COLUMNS], fl.extra_columns(s).alias("extra"))


def stack_mixed_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files with differing headers, aligned by column name, unknown columns kept in a map."""
    return _stacked(_files(spark, folder, ["delivery_id", "path", "content"]))


def run_extra_columns_job(files: DataFrame, out: str) -> dict[str, str]:
    """Stack files with differing headers and give each unknown column its common type.

    Writes the stacked text lines, the types found in them, and the lines with
    one typed column per unknown name; the files' bytes are read once.
    """
    spark, paths = files.sparkSession, {name: os.path.join(out, name) for name in ("stacked", "types", "lines")}
    write_ledger(_stacked(files), paths["stacked"], "parquet")
    stacked = spark.read.parquet(paths["stacked"])
    write_ledger(column_types.extra_column_types(stacked), paths["types"], "parquet")
    write_ledger(column_types.with_typed_columns(stacked, spark.read.parquet(paths["types"])), paths["lines"], "parquet")
    return paths


def extra_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """One common type for each unknown column of the delivered files; the typed lines are written beside it."""
    paths = run_extra_columns_job(_files(spark, folder, ["delivery_id", "path", "content"]), run_folder(spark, "extra_column_types"))
    return spark.read.parquet(paths["types"])


def ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per recognised file: body lines, and lines with more or fewer fields than the header."""
    files = _files(spark, folder, ["delivery_id", "path", "content"])
    ok = fl.file_manifest(files).where(F.col("status") == "ok").select("delivery_id")
    counts = fl.ragged_lines(fl.scan_lines(files))
    return ok.join(counts, "delivery_id", "left").select(
        "delivery_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["lines", "longer", "shorter"]]
    )


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """File name, size in megabytes and SHA-256 of every delivered file."""
    return fl.file_digests(_files(spark, folder, ["delivery_id", "path", "length", "content"]))


def identical_files(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of delivered files with identical bytes."""
    return fl.identical_files(_files(spark, folder, ["delivery_id", "path", "content"]))


def write_reports(reports: DataFrame, out: str) -> dict[str, str]:
    """Write reports as JSON (non-ASCII text kept as is) and as a flat ';'-separated table, lists as text."""
    json_path, flat_path = os.path.join(out, "json"), os.path.join(out, "flat")
    reports.write.mode("overwrite").option("ignoreNullFields", False).json(json_path)
    written = reports.sparkSession.read.schema(reports.schema).json(json_path)
    (report_rows(written).write.mode("overwrite").option("sep", ";").option("header", True)
     .option("escape", '"').csv(flat_path))
    return {"json": json_path, "flat": flat_path}


def _written_reports(spark: SparkSession, folder: str, job: str) -> DataFrame:
    reports = ingest.diagnostic_reports(_files(spark, folder, ["delivery_id", "path", "length", "content"]))
    paths = write_reports(reports, run_folder(spark, job))
    schema = reports.schema
    return spark.read.schema(schema).json(paths["json"])


def diagnostic_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One diagnostic report per recognised file, written as JSON and as a flat table, read back."""
    return _written_reports(spark, folder, "diagnostic_reports")


def report_rows(reports: DataFrame) -> DataFrame:
    """Reports flattened for export: lists rendered as text, with the volume class."""
    return reports.select(
        "delivery_id", "fichier_source", "fichier_sha256", "encodage_detecte", "separateur_detecte", "nb_lignes",
        F.to_json("colonnes_presentes").alias("colonnes_presentes"),
        F.to_json("colonnes_manquantes").alias("colonnes_manquantes"),
        "total_debit", "total_credit", "ecart_equilibre",
        volume_label(F.col("nb_lignes")).alias("volume"),
    )


def report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reports flattened for export (also written as a flat file and as JSON)."""
    return report_rows(_written_reports(spark, folder, "report_table"))


__all__ = [
    "detect_file_format", "encoding_validity", "file_header_check", "rejected_files", "formats_seen",
    "scan_file_lines", "stack_mixed_headers", "ragged_lines", "file_digests", "identical_files",
    "diagnostic_reports", "report_table", "extra_column_types",
]
