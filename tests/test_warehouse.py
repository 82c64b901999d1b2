import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs, warehouse as wh
from ledgerlake.sources.tables import deliveries, fec_lines


def enriched(spark, rows):
    """Enriched lines from (delivery_id, line_no, EcritureLib), every other column null."""
    typed = spark.createDataFrame(rows, "delivery_id long, line_no long, EcritureLib string")
    return typed.select(*[F.col(f.name) if f.name in typed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in jobs.ENRICHED_SCHEMA.fields])


def uploads(spark, rows):
    return spark.createDataFrame(rows, "delivery_id long, path string, day int").select(
        "delivery_id", "path", F.timestamp_seconds(F.col("day") * 86400).alias("uploaded_at"))


def content(spark, path):
    return sorted((r.delivery_id, r.EcritureLib) for r in jobs.read_back(spark, os.path.join(path, "lines")).collect())


def test_latest_delivery_wins_in_any_order_and_merges_repeat_safely(spark, scratch):
    old, new = uploads(spark, [(1, "a", 1), (2, "b", 1)]), uploads(spark, [(3, "a", 2)])
    old_lines, new_lines = enriched(spark, [(1, 2, "a1"), (2, 2, "b1")]), enriched(spark, [(3, 2, "a3")])
    for name, order in {"x": [0, 1], "y": [1, 0], "z": [0, 1, 0, 1, 1]}.items():
        ledger = None
        for step, n in enumerate(order):
            ledger = wh.merge_latest_deliveries((old, new)[n], (old_lines, new_lines)[n], os.path.join(scratch, name, str(step)), ledger)
        assert content(spark, ledger) == [(2, "b1"), (3, "a3")]


def test_a_winning_delivery_without_lines_removes_the_older_lines(spark, scratch):
    first = wh.merge_latest_deliveries(uploads(spark, [(1, "a", 1), (2, "b", 1)]), enriched(spark, [(1, 2, "a1"), (2, 2, "b1")]), f"{scratch}/1")
    second = wh.merge_latest_deliveries(uploads(spark, [(3, "a", 2)]), enriched(spark, []), f"{scratch}/2", first)
    third = wh.merge_latest_deliveries(uploads(spark, [(1, "a", 1)]), enriched(spark, [(1, 2, "a1")]), f"{scratch}/3", second)
    assert content(spark, third) == [(2, "b1")]


def test_a_stopped_merge_leaves_the_ledger_and_can_run_again(spark, scratch):
    first = wh.merge_latest_deliveries(uploads(spark, [(1, "a", 1)]), enriched(spark, [(1, 2, "a1")]), f"{scratch}/1")
    # A merge that stopped before it was complete left some lines behind.
    enriched(spark, [(2, 2, "half")]).write.parquet(f"{scratch}/2/lines")
    assert content(spark, first) == [(1, "a1")]
    second = wh.merge_latest_deliveries(uploads(spark, [(2, "a", 2)]), enriched(spark, [(2, 2, "a2")]), f"{scratch}/2", first)
    assert content(spark, second) == [(2, "a2")]
    with pytest.raises(ValueError):
        wh.merge_latest_deliveries(uploads(spark, []), enriched(spark, []), second, second)


def test_merge_of_the_delivered_lines(spark, small):
    rows = wh.warehouse_latest_delivery_merge(spark, small)
    log = deliveries(spark, small).join(fec_lines(spark, small).select("delivery_id").distinct(), "delivery_id", "left_semi")
    winners = log.groupBy("path").agg(F.max(F.struct("uploaded_at", "delivery_id")).alias("w")).select("w.delivery_id")
    assert rows.select("delivery_id").distinct().join(winners, "delivery_id", "left_anti").count() == 0
    assert rows.count() == rows.select("delivery_id", "line_no").distinct().count() > 0
