"""Physical plans: pruned scans, no Python on the rows, size-checked broadcasts."""

import contextlib
import io

import pytest

from ledgerlake.operators.clustering import clustered
from ledgerlake.operators.labels import period_labels
from ledgerlake.operators.lines import type_lines
from ledgerlake.operators.ordinal import sheet_parts
from ledgerlake.plans import file_reports, jobs, line_reports
from ledgerlake.sources.splits import split_manifest
from ledgerlake.sources.tables import deliveries, fec_lines


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profit_and_loss_reads_only_the_columns_it_needs(spark, small):
    plan = _plan(line_reports.pnl_by_company_period(spark, small))
    assert "ReadSchema: struct<delivery_id:bigint,line_no:bigint,CompteNum:string,Debit:string,Credit:string>" in plan


@pytest.mark.parametrize("name", ["enrich_ledger", "control_totals_by_delivery", "trial_balance", "audit_sample",
                                  "unusual_entry_scoring", "amount_quantiles_by_sector"])
def test_line_reports_run_without_python_workers(spark, small, name):
    plan = _plan(getattr(line_reports, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["detect_file_format", "scan_file_lines", "encoding_validity"])
def test_file_reports_run_without_python_workers(spark, small, name):
    plan = _plan(getattr(file_reports, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["typed_lines", "trim_text", "enrich_ledger"])
def test_wide_reports_shuffle_repeated_lines_only(spark, small, name):
    plan = _plan(getattr(line_reports, name)(spark, small))
    # Lines that came once pass on one side of the union, the distinct over the others on the other side.
    assert "Union" in plan and plan.count("hashpartitioning") == 1


def test_stacked_lines_are_shuffled_only_where_they_repeat(spark, small):
    enriched, _ = jobs.labelled_split_lines(fec_lines(spark, small), deliveries(spark, small))
    assert "Union" in _plan(enriched)


def test_partitioned_writes_do_not_shuffle_derived_columns(spark, small):
    enriched, _ = jobs.labelled_split_lines(fec_lines(spark, small), deliveries(spark, small))
    lines = enriched.withColumn("label", jobs.partition_name(jobs.label_column()))
    gathered = jobs.gathered_lines(lines, ["label"])
    shuffles = [step for step in _plan(gathered).split("\n\n") if "REBALANCE" in step]
    assert len(shuffles) == 1 and "CompteNum#" in shuffles[0] and not [c for c in jobs.DERIVED_COLUMNS if f"{c}#" in shuffles[0]]
    assert gathered.columns == lines.columns and gathered.exceptAll(lines).isEmpty() and lines.exceptAll(gathered).isEmpty()


def test_output_parts_leave_lines_where_they_are(spark, scratch):
    """Made-up lines of two periods; the larger one is sliced."""
    spark.range(100).selectExpr("id AS line_no", "IF(id < 70, '2023', '2024') AS Exercice").write.parquet(f"{scratch}/lines")
    parts = sheet_parts(spark.read.parquet(f"{scratch}/lines"), "Exercice", ["line_no"], limit=30, slice_rows=20)
    plan = _plan(parts)
    assert "Scan parquet" in plan and "rangepartitioning" not in plan
    assert {(r.part, r["count"]) for r in parts.groupBy("part").count().collect()} == {(1, 20), (2, 20), (3, 20), (4, 10), (5, 30)}


def test_clustering_does_not_compare_each_bound_by_its_own_expression(spark):
    ledger = spark.range(1000).selectExpr("concat('A', id) AS Entite", "concat('4', id) AS CompteNum", "date_add(DATE'2020-01-01', CAST(id AS int)) AS EcritureDate")
    assert _plan(clustered(ledger)).count(">=") < 10


def test_detection_of_split_files_sorts_no_line_bytes(spark):
    lines = spark.range(10).selectExpr("'a.txt' AS path", "0L AS split", "id AS place", "CAST(CAST(id AS string) AS binary) AS bytes")
    sorted_steps = [step for step in _plan(split_manifest(lines)).split("\n\n") if "SortAggregate" in step.split("\n")[0]]
    assert not [step for step in sorted_steps if "bytes#" in step]


def test_typing_trims_each_value_once(spark):
    raw = spark.range(10).selectExpr("CAST(id AS string) AS EcritureDate", "CAST(id + 1 AS string) AS Debit")
    assert _plan(type_lines(raw)).count("trim(") == 2
