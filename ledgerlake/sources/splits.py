"""Large delivered files read as line splits, so that many tasks share one file.

Reading a file as one binary value bounds its size and leaves it to one task.
Here Spark's text source cuts files anywhere and gives whole lines as bytes.
They are written once as a table; per file and split only small rows remain:

* line numbers come from the line counts of earlier splits;
* an encoding is valid for a file when all its lines decode in it;
* the header, found in the first line, gives separator and columns.

Results equal those of ``files.scan_lines``.  UTF-16 files, where line ends are
not single bytes, get the status ``utf-16`` and are left to ``files.scan_lines``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import small_side
from ledgerlake.plans.workspace import ensure_checkpoint_dir, run_folder
from ledgerlake.schema import NORM_COLUMNS, SEPARATORS
from ledgerlake.sources import files as fl

_BYTE_ENCODINGS = ["utf-8", "cp1252", "iso-8859-1"]


def raw_lines(spark: SparkSession, folder: str, recursive: bool = False, pattern: str = "*.{txt,csv,TXT,CSV}") -> DataFrame:
    """All lines of the files in ``folder``: path, start of the split, place in reading order and bytes; written once."""
    target = os.path.join(run_folder(spark, "line-splits"), "lines")
    found = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", recursive).text(folder)
    # Spark gives this path as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    (found.select(path.alias("path"), F.col("_metadata.file_block_start").alias("split"),
                  F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("bytes"))
     .write.parquet(target))
    return spark.read.parquet(target)


def _decoded(value: Column, encoding: Column) -> Column:
    return (F.when(encoding == "utf-8", value.cast("string")).when(encoding == "cp1252", fl.cp1252_text(fl.byte_text(value)))
            .when(encoding == "iso-8859-1", fl.byte_text(value)))


def _first_lines(lines: DataFrame) -> DataFrame:
    """path and bytes (as ``first``) of each file's first line, found by its place so that no line's bytes are sorted."""
    places = lines.groupBy("path", "split").agg(F.min("place").alias("place"))
    first = places.groupBy("path").agg(F.min(F.struct("split", "place")).alias("at")).select("path", "at.*")
    return lines.join(small_side(first), ["path", "split", "place"]).select("path", F.col("bytes").alias("first"))


def split_manifest(lines: DataFrame) -> DataFrame:
    """path, encoding, separator, status and header_columns of every file in ``raw_lines``."""
    checks = fl.encoding_checks("bytes")
    facts = lines.groupBy("path").agg(*[F.min(checks[e]).alias(f"valid {e}") for e in _BYTE_ENCODINGS]).join(_first_lines(lines), "path")
    heads = facts.select("*", *[_decoded(F.col("first"), F.lit(e)).alias(f"head {e}") for e in _BYTE_ENCODINGS])
    found = heads.select("*", *[
        F.coalesce(*[F.when(fl.header_recognised(fl.header_fields(f"head {e}", sep=s)), F.lit(s)) for s in SEPARATORS]).alias(f"separator {e}")
        for e in _BYTE_ENCODINGS])

    def first_valid(result) -> Column:
        return F.coalesce(*[F.when(F.col(f"valid {e}") & F.col(f"separator {e}").isNotNull(), result(e)) for e in _BYTE_ENCODINGS])

    chosen = found.select("path", "first", first_valid(F.lit).alias("encoding"), first_valid(lambda e: F.col(f"separator {e}")).alias("separator"),
                          first_valid(lambda e: F.col(f"head {e}")).alias("head"),
                          F.coalesce(*[F.col(f"separator {e}") for e in _BYTE_ENCODINGS]).isNotNull().alias("recognised"))
    wide = fl.byte_text("first").contains("\0")
    status = (F.when(wide, "utf-16").when(F.col("encoding").isNotNull(), "ok").when(F.col("recognised"), "undecodable").otherwise("unrecognised"))
    return chosen.select("path", "encoding", "separator", status.alias("status"), fl.header_fields("head", separator="separator").alias("header_columns"))


def _split_offsets(lines: DataFrame) -> DataFrame:
    """Per split: where its places start and how many lines the file has before it."""
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("path", "split").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("lines"))
    return counts.select("path", "split", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))


def scan_splits(lines: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Body lines of recognised files, with the columns of ``files.scan_lines``.

    ``file_id`` gives the delivery_id from the path; by default it is a hash of the path.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    manifest = split_manifest(lines).where("status = 'ok'").select(
        "path", "encoding", "separator", "header_columns", (F.xxhash64("path") if file_id is None else file_id).alias("delivery_id"), *fl.header_positions()).checkpoint()
    numbered = lines.join(small_side(_split_offsets(lines)), ["path", "split"]).select(
        "path", (F.col("before") + F.col("place") - F.col("start") + 1).alias("line_no"), "bytes")
    body = numbered.where((F.col("line_no") > 1) & (F.length("bytes") > 0)).join(small_side(manifest), "path")
    return body.select("*", _decoded(F.col("bytes"), F.col("encoding")).alias("line")).select(
        "delivery_id", "path", "line_no", "encoding", "separator", "header_columns", *[fl.position_column(n) for n in NORM_COLUMNS],
        fl.split_fields(F.col("line"), F.col("separator")).alias("fields"))
