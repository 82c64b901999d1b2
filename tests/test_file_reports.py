"""File-level reports of the delivered tables against plain Python over the same bytes."""

from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from ledgerlake.plans import file_reports, jobs
from test_files import NORM, _clean, _decode, python_detect, python_scan

CRITICAL = ["CompteNum", "EcritureDate", "Debit", "Credit"]


@pytest.fixture(scope="module")
def delivered(small):
    files = duckdb.sql(f"SELECT delivery_id, path, length, content FROM '{small}/fec_files.parquet'").fetchall()
    out = {}
    for d, path, length, content in files:
        b = bytes(content)
        enc, sep, status = python_detect(b)
        header = None
        if status == "ok":
            import re
            first = re.split(r"\r\n|\r|\n", _decode(b, enc))[0]
            header = [_clean(c) for c in first.strip().split(sep)]
        out[d] = dict(path=path, length=length, bytes=b, enc=enc, sep=sep, status=status, header=header)
    return out


def test_header_check_and_rejections(spark, small, delivered):
    got = {r.delivery_id: r for r in file_reports.file_header_check(spark, small).collect()}
    ok = {d: f for d, f in delivered.items() if f["status"] == "ok"}
    assert set(got) == set(ok)
    for d, f in ok.items():
        assert got[d].header_columns == f["header"]
        assert got[d].missing_columns == [c for c in NORM if c not in f["header"]]
        assert got[d].missing_critical == [c for c in CRITICAL if c not in f["header"]]
    rejected = {r.delivery_id: (r.reason, r.missing_critical) for r in file_reports.rejected_files(spark, small).collect()}
    want = {}
    for d, f in delivered.items():
        if f["status"] != "ok":
            want[d] = (f["status"], [])
        elif any(c not in f["header"] for c in CRITICAL):
            want[d] = ("missing_critical", [c for c in CRITICAL if c not in f["header"]])
    assert rejected == want


def test_formats_seen_per_batch(spark, small, delivered):
    batches = dict(duckdb.sql(f"SELECT delivery_id, batch_id FROM '{small}/deliveries.parquet'").fetchall())
    want = {}
    for d, f in delivered.items():
        if f["status"] == "ok" and d in batches:
            e = want.setdefault(batches[d], [0, set(), set()])
            e[0] += 1
            e[1].add(f["enc"])
            e[2].add(f["sep"])
    got = {r.batch_id: [r.files, set(r.encodings), set(r.separators)] for r in file_reports.formats_seen(spark, small).collect()}
    assert got == want


def _money(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _amount(text):
    import re
    t = (text or "").strip().replace(",", ".")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        v = Decimal(t)
        if abs(v) < Decimal(10) ** 14:
            return v.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return Decimal(0)


def test_diagnostic_reports_totals(spark, small, delivered):
    got = {r.delivery_id: r for r in file_reports.diagnostic_reports(spark, small).collect()}
    ok = {d: f for d, f in delivered.items() if f["status"] == "ok"}
    assert set(got) == set(ok)
    for d, f in ok.items():
        rows = python_scan(f["bytes"])
        r = got[d]
        assert r.nb_lignes == len(rows) and r.nb_colonnes == len(f["header"])
        assert r.colonnes_presentes == f["header"]
        assert r.fichier_sha256 == __import__("hashlib").sha256(f["bytes"]).hexdigest()
        if "Debit" in f["header"]:
            assert r.total_debit == _money(sum(_amount(v[NORM.index("Debit")]) for v in rows.values()))
        else:
            assert r.total_debit is None
        journals = {(v[0] or "").strip() if v[0] is not None else None for v in rows.values()}
        assert r.nb_journaux == (len(journals) if "JournalCode" in f["header"] else None)


def test_each_file_job_keeps_every_line_of_loadable_files(spark, small, delivered):
    got = jobs.ingest_each_file(spark, small)
    want = sum(len(python_scan(f["bytes"])) for f in delivered.values()
               if f["status"] == "ok" and all(c in f["header"] for c in CRITICAL))
    assert got.count() == want
    assert got.select("delivery_id", "line_no").distinct().count() == want


def test_enriched_csv_round_trip(spark, small):
    from pyspark.sql import functions as F

    text = jobs.write_enriched_csv(spark, small)
    typed = jobs.ingest_split_lines(spark, small)
    as_text = typed.select(*[F.col(c).cast("string").alias(c) for c in typed.columns])
    numeric = ["Debit", "Credit", "Solde", "Montant", "Montantdevise"]
    norm = [F.col(c).cast("decimal(20,6)").alias(c) if c in numeric else F.col(c) for c in text.columns]
    a = text.select(*norm).na.replace("", None)
    b = as_text.select(*norm).na.replace("", None)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    padded = F.greatest(*[F.col(c).rlike(r"\.(\d*0)?$") for c in numeric])
    assert text.where(padded).isEmpty()


def _resolved_labels(small):
    import re
    rows = duckdb.sql(f"SELECT delivery_id, batch_id, position, path, label_mode, label FROM '{small}/deliveries.parquet'").fetchall()
    by_batch = {}
    for d, b, pos, path, mode, label in rows:
        by_batch.setdefault(b, []).append((d, pos, path, mode, label))
    out = {}
    for b, items in by_batch.items():
        explicit = [(lab or "").strip() for _, _, _, _, lab in items]
        n = sum(1 for e in explicit if e)
        for (d, pos, path, mode, label), e in zip(items, explicit):
            name = path.rsplit("/", 1)[-1]
            stem = re.sub(r"^(.+)\.[^.]*$", r"\1", name, flags=re.S)
            m = re.search(r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])", stem)
            derived = m.group(1) if m else f"FEC_{pos + 1}"
            if n == len(items):
                out[d] = (b, pos, mode, e, True, name)
            elif n == 0:
                out[d] = (b, pos, mode, derived, True, name)
            else:
                out[d] = (b, pos, mode, None, False, name)
    return out


def test_provenance_and_steps_per_batch(spark, small, delivered):
    import hashlib
    labels = _resolved_labels(small)
    loaded = {d: labels[d] for d, f in delivered.items()
              if f["status"] == "ok" and all(c in f["header"] for c in CRITICAL) and d in labels and labels[d][4]}
    batches = {}
    for d, (b, pos, mode, label, _, name) in loaded.items():
        batches.setdefault(b, []).append((pos, d, name, label, hashlib.sha256(delivered[d]["bytes"]).hexdigest(),
                                          len(python_scan(delivered[d]["bytes"])), mode))
    got = {r.batch_id: r for r in jobs.provenance_manifest(spark, small).collect()}
    want = {b: sorted(v) for b, v in batches.items() if len(v) >= 2}
    assert set(got) == set(want)
    for b, v in want.items():
        assert got[b].mode_cumul == v[0][6]
        assert [(f.nom, f.libelle, f.sha256, f.lignes) for f in got[b].fichiers_sources_cumules] == [x[2:6] for x in v]
    steps = {r.batch_id: r.steps for r in jobs.transformation_log(spark, small).collect()}
    assert set(steps) == set(batches)
    for b, v in batches.items():
        assert steps[b][0] == ("lecture_fec_multi" if len(v) >= 2 else "lecture_fec")
        assert steps[b][-1] == "export_donnees"


def test_company_period_results_from_files(spark, small, delivered):
    from ledgerlake.plans import line_reports

    cp = {r.delivery_id: (r.Entite, r.Exercice) for r in line_reports.company_period_labels(spark, small).collect()}
    sums = {}
    for d, f in delivered.items():
        if f["status"] != "ok" or any(c not in f["header"] for c in CRITICAL):
            continue
        key = cp.get(d, (None, None))
        for v in python_scan(f["bytes"]).values():
            account = (v[NORM.index("CompteNum")] or "").strip()
            cls = account[:1]
            if cls not in ("6", "7"):
                continue
            debit, credit = _amount(v[NORM.index("Debit")]), _amount(v[NORM.index("Credit")])
            p, c = sums.setdefault(key, [Decimal(0), Decimal(0)])
            sums[key] = [p + (credit - debit if cls == "7" else 0), c + (debit - credit if cls == "6" else 0)]
    got = {(r.Entite, r.Exercice): (r.Produits, r.Charges, r.Resultat) for r in jobs.company_period_results(spark, small).collect()}
    want = {k: (_money(p), _money(c), _money(p) - _money(c)) for k, (p, c) in sums.items()}
    assert got == want
