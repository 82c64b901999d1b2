import os

from pyspark.sql import functions as F

from ledgerlake.operators import controls
from ledgerlake.operators.audit import monetary_unit_sample
from ledgerlake.plans import line_reports
from ledgerlake.sources.tables import fec_lines
from ledgerlake.streaming import control_totals


def test_approx_distinct_accounts_within_tolerance(spark, small):
    got = {r.delivery_id: r.accounts for r in line_reports.approx_distinct_accounts(spark, small).collect()}
    exact = fec_lines(spark, small).groupBy("delivery_id").agg(
        F.count_distinct(F.btrim("CompteNum", F.lit(" \t"))).alias("n")).collect()
    for r in exact:
        assert abs(got[r.delivery_id] - r.n) <= max(1, 0.05 * r.n)


def test_top_accounts_are_exact_counts(spark, small):
    got = line_reports.top_accounts_by_lines(spark, small).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    counts = [r.lines for r in got]
    assert counts == sorted(counts, reverse=True)


def test_audit_sample_is_reproducible(spark, small):
    a = line_reports.audit_sample(spark, small)
    b = line_reports.audit_sample(spark, small)
    assert a.count() > 0 and a.exceptAll(b).count() == 0
    assert a.where((F.col("selection_probability") <= 0) | (F.col("selection_probability") > 1)).count() == 0


def test_entry_scores_cover_every_entry(spark, small):
    scored = line_reports.unusual_entry_scoring(spark, small)
    entries = controls.journal_summary(fec_lines(spark, small)).agg(F.sum("entries")).first()[0]
    with_null = scored.where(F.col("EcritureNum").isNull()).select("delivery_id", "JournalCode").distinct().count()
    assert scored.count() == entries + with_null


def test_amount_quantiles_lie_within_the_allowed_ranks(spark, small):
    import math

    import duckdb

    from ledgerlake.plans import report_sql as s

    con = duckdb.connect()
    for t in ["fec_lines", "deliveries", "company_registry"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    sql = f"""WITH {s._LINES}, {s._LABELS},
    w AS (SELECT delivery_id, substr(coalesce({s._t('CompteNum')}, ''), 1, 1) AS r,
                 {s._amt('Debit')} - {s._amt('Credit')} AS a FROM distinct_lines)
    SELECT co.activite_principale, cp.Exercice, list(a ORDER BY a) FROM w JOIN cp_labels cp USING (delivery_id)
    JOIN company co USING (delivery_id) WHERE r = '6' AND co.activite_principale IS NOT NULL GROUP BY 1, 2"""
    exact = {(a, e): v for a, e, v in con.execute(sql).fetchall()}
    got = {(r.activite_principale, r.Exercice): r for r in line_reports.amount_quantiles_by_sector(spark, small).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        n = len(values)
        assert got[key].lines == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert round(values[lo - 1], 2) <= v <= round(values[hi - 1], 2)


def test_audit_sample_draws_from_groups_without_labels(spark):
    lines = spark.createDataFrame([(d, n, "601", "20240101", "1", "100,00", "0,00") for d in (1, 2, 3) for n in range(40)],
                                  "delivery_id long, line_no long, CompteNum string, EcritureDate string, EcritureNum string, Debit string, Credit string")
    labels = spark.createDataFrame([(1, "A", "2024"), (2, None, None)], "delivery_id long, Entite string, Exercice string")
    assert {r.delivery_id for r in monetary_unit_sample(lines, labels).collect()} == {1, 2, 3}


def test_huge_amounts_do_not_end_the_balance_check(spark):
    rows = [(1, 1, "J", "1", "99999999999999", "0"), (1, 2, "J", "1", "99999999999999", "0"), (1, 3, "J", "2", "5", "0")]
    lines = spark.createDataFrame(rows, "delivery_id long, line_no long, JournalCode string, EcritureNum string, Debit string, Credit string")
    assert {(r.EcritureNum, r.gap) for r in controls.unbalanced_entries(lines).collect()} == {("1", None), ("2", 5)}


def test_streamed_totals_of_a_folder_table_follow_new_files(spark, small, scratch):
    table = f"{scratch}/fec_lines.parquet"
    lines = fec_lines(spark, small)
    for part in (0, 1):
        lines.where(F.col("delivery_id") % 2 == part).repartition(2).write.mode("append").parquet(table)
        control_totals.start_control_totals(control_totals.line_stream(spark, scratch), f"{scratch}/out", f"{scratch}/state").awaitTermination()
        got = control_totals.latest_totals(spark, f"{scratch}/out")
        want = controls.control_totals_by_delivery(fec_lines(spark, scratch)).select(got.columns)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_waiting_files_are_taken_together(spark, small, scratch):
    fec_lines(spark, small).repartition(12).write.parquet(f"{scratch}/fec_lines.parquet")
    control_totals.start_control_totals(control_totals.line_stream(spark, scratch), f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert len([name for name in os.listdir(f"{scratch}/out") if name.startswith("batch=")]) == 1
