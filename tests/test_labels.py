import datetime

from ledgerlake.operators import labels

SCHEMA = ("delivery_id long, batch_id string, position int, path string, uploaded_at timestamp, uploaded_by string, "
          "label_mode string, label string, entity_label string, period_label string, declared_siren string")


def _deliveries(spark, rows):
    ts = datetime.datetime(2024, 1, 1)
    full = [(d, b, p, path, ts, "u", mode, lab, ent, per, sir) for d, b, p, path, mode, lab, ent, per, sir in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_batch_labels_resolve_all_or_nothing(spark):
    d = _deliveries(spark, [
        (1, "a", 0, "x/fec_2022.txt", "exercice", " 2022 ", None, None, None),
        (2, "a", 1, "x/fec_2023.txt", "exercice", "2023", None, None, None),
        (3, "b", 0, "x/fec_2021.txt", "exercice", None, None, None, None),
        (4, "b", 1, "x/dossier.txt", "exercice", "  ", None, None, None),
        (5, "c", 0, "x/fec_2020.txt", "entite", "ACME", None, None, None),
        (6, "c", 1, "x/fec_2019.txt", "entite", None, None, None, None),
    ])
    got = {r.delivery_id: (r.label, r.resolved) for r in labels.resolve_batch_labels(d).collect()}
    assert got == {1: ("2022", True), 2: ("2023", True), 3: ("2021", True), 4: ("FEC_2", True),
                   5: (None, False), 6: (None, False)}


def test_company_and_period_labels_prefer_typed_values(spark):
    # Company numbers and names below are made up for the test.
    d = _deliveries(spark, [
        (1, "a", 0, "x/123456789FEC20241231.txt", "exercice", None, "  Société  Test ", None, None),
        (2, "a", 1, "x/123456789FEC20240630.txt", "exercice", None, "", " 2023 ", None),
        (3, "a", 2, "x/export.txt", "exercice", None, None, None, "987654321"),
        (4, "a", 3, "x/export2.txt", "exercice", None, None, None, "98765432"),
    ])
    registry = spark.createDataFrame(
        [("123456789", None, "LEGAL NAME", "69.20Z"), ("987654321", "", "", "41.20A")],
        "siren string, nom_complet string, nom_raison_sociale string, activite_principale string")
    got = {r.delivery_id: (r.Entite, r.Exercice) for r in labels.company_period_labels(d, registry).collect()}
    assert got == {1: ("Société  Test", "2024"), 2: ("LEGAL NAME", "2023"), 3: (None, None), 4: (None, None)}
    sirens = {r.delivery_id: r.siren for r in labels.company_name_lookup(d, registry).collect()}
    assert sirens == {1: "123456789", 2: "123456789", 3: "987654321", 4: None}
