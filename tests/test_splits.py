"""Files read as line splits far smaller than a file, against the scan of whole files."""

import os

from pyspark.sql import functions as F

from ledgerlake.schema import NORM_COLUMNS
from ledgerlake.sources import files as fl
from ledgerlake.sources import splits
from ledgerlake.sources.tables import ledger_folder


def _write(folder, name, lines, encoding="utf-8", end="\n", tail=b""):
    with open(os.path.join(folder, name), "wb") as file:
        file.write(end.join(lines).encode(encoding) + tail)


def test_split_scan_equals_the_scan_of_whole_files(spark, scratch):
    """Ledger lines made up for this test."""
    head = "\t".join(NORM_COLUMNS)
    body = ["\t".join([f"J{n}", 'é "x"', str(n), "", f'"a\tb{n}"', *["0,00"] * (n % 15)]) if n % 17 else "" for n in range(700)]
    _write(scratch, "a b.txt", [head, *body])
    _write(scratch, "bom.txt", ["﻿" + head.replace("\t", ";"), *[line.replace("\t", ";") for line in body]], end="\r\n")
    _write(scratch, "latin.csv", [head + "\tPlus", *body, "œuvre €"], encoding="cp1252", end="\r")
    _write(scratch, "iso.txt", [head, *body], encoding="latin-1", tail=b"\n\x81\x8d\tx\n\n")
    _write(scratch, "cut.txt", [head, *body], tail=b"\nx\xc3")
    _write(scratch, "other.txt", ["a;b", *body])
    _write(scratch, "empty.txt", [])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500b")
        lines = splits.raw_lines(spark, scratch)
        assert lines.select("path", "split").distinct().count() > 60
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    name = F.element_at(F.split("path", "/"), -1).alias("name")
    columns = [name, "line_no", "encoding", "separator", "header_columns", "fields"]
    found, expected = (scan.select(*columns).collect() for scan in (splits.scan_splits(lines), fl.scan_lines(ledger_folder(spark, scratch))))
    assert len(found) > 3000 and sorted(map(str, found)) == sorted(map(str, expected))


def test_wide_characters_are_left_to_the_whole_file_scan(spark, scratch):
    _write(scratch, "wide.txt", ["\t".join(NORM_COLUMNS), "x"], encoding="utf-16")
    assert splits.split_manifest(splits.raw_lines(spark, scratch)).first()["status"] == "utf-16"
