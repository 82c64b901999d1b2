import glob
import os

import pyarrow.parquet as pq

from ledgerlake.operators.clustering import clustered


def _files_read(path, column, value):
    """Files whose statistics do not rule out ``value``."""
    count = 0
    for file in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index(column)
        groups = [meta.row_group(g).column(place).statistics for g in range(meta.num_row_groups)]
        count += any(s.min <= value <= s.max for s in groups if s is not None and s.has_min_max)
    return count


def test_each_filter_reads_fewer_files(spark, scratch):
    lines = spark.range(64_000).selectExpr(
        "id AS line_no", "concat(chr(CAST(65 + id * 7 % 26 AS int)), ' company') AS Entite", "concat(1 + id * 11 % 7, '0', id * 13 % 97) AS CompteNum",
        "date_add(DATE'2020-01-01', CAST(id * 17 % 1461 AS int)) AS EcritureDate")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "é" * 50)], "line_no long, Entite string, CompteNum string").selectExpr("*", "CAST(null AS date) AS EcritureDate")
    ledger = lines.unionByName(odd)
    plain, sorted_ = os.path.join(scratch, "plain"), os.path.join(scratch, "clustered")
    ledger.repartition(64).write.parquet(plain)
    clustered(ledger, partitions=64).write.parquet(sorted_)
    wanted = lines.where("line_no = 4321").first()
    for column in ("Entite", "CompteNum", "EcritureDate"):
        # A quarter of the files hold the value's range; as many again may straddle its edges.
        assert _files_read(sorted_, column, wanted[column]) * 3 < _files_read(plain, column, wanted[column]) * 2
    written = spark.read.parquet(sorted_)
    assert written.exceptAll(ledger).isEmpty() and written.count() == 64_002
    assert clustered(ledger.limit(0)).count() == 0
