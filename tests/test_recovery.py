"""Rebuilt entries, overlapping deliveries, company names and mistyped accounts against plain versions."""

import os
import random
from datetime import date
from decimal import Decimal

import pytest

from ledgerlake.operators import matching, payments
from ledgerlake.schema import NORM_COLUMNS

LINES = "delivery_id long, path string, line_no long, " + ", ".join(f"{c} string" for c in NORM_COLUMNS)


def _lines(spark, rows):
    """Ledger lines from dictionaries; columns that are not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in ["delivery_id", "path", "line_no", *NORM_COLUMNS]) for r in rows], LINES)


def _plain_entries(rows):
    """One delivery after the other, one line after the other."""
    lines = sorted({(r["delivery_id"], r["line_no"], r["JournalCode"] or None, r["EcritureDate"], Decimal(r["Debit"]), Decimal(r["Credit"])) for r in rows}, key=lambda t: t[:2])
    found, previous = [], None
    for delivery, line, journal, date, debit, credit in lines:
        run = (delivery, journal, date)
        if run != previous or found[-1]["done"]:
            number = found[-1]["entry"] + 1 if previous and previous[0] == delivery else 1
            if run != previous:
                balance = Decimal(0)
            found.append({"delivery": delivery, "entry": number, "lines": [], "debit": Decimal(0), "credit": Decimal(0), "done": False})
        entry, previous = found[-1], run
        balance += debit - credit
        entry["lines"].append(line)
        entry["debit"], entry["credit"], entry["done"] = entry["debit"] + debit, entry["credit"] + credit, balance == 0
    return sorted((e["delivery"], e["entry"], e["lines"][0], e["lines"][-1], len(e["lines"]), e["debit"], e["credit"], e["debit"] == e["credit"]) for e in found)


def _pieces(name):
    return {name[i : i + 3] for i in range(len(name) - 2)}


def test_names_equal_a_comparison_of_all_pairs(spark):
    """Company names made up for this test."""
    rng = random.Random(3)
    words = ["BOULANGERIE", "MARTIN", "ET", "FILS", "SARL", "TRANSPORTS", "DU", "NORD", "A", "42"]
    names = [" " + " ".join(rng.choices(words, k=rng.randrange(1, 5))) + " " for _ in range(120)]
    names += [n.replace("N", "M", 1) for n in names[:40]]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    expected = {(a, b) for a in names[:80] for b in names if 10 * len(_pieces(a) & _pieces(b)) >= 7 * len(_pieces(a) | _pieces(b))}
    left = spark.createDataFrame([(n,) for n in names[:80]], "name string")
    assert {(r["name"], r["other"]) for r in matching.similar_names(left, frame).collect()} == expected


def test_company_of_a_typed_name(spark):
    """Company names and numbers made up for this test."""
    assert matching.plain_name("Société (SARL) d'Été n°1") == " SOCIETE D ETE N 1 "
    assert matching.plain_name(" (x) é–") == " E " and matching.plain_name("(x) –") is None
    kind = "delivery_id long, path string, declared_siren string, entity_label string"
    deliveries = spark.createDataFrame([(1, "a/ledger.txt", None, "Boulangérie  Martin"), (2, "a/b.txt", "12", "Zzz"), (3, "a/123456789FEC.txt", None, "Boulangerie Martin"),
                                        (4, "a/c.txt", None, "()"), (5, "a/d.txt", None, "Garage Dupont"), (6, "a/e.txt", None, None)], kind)
    registry = spark.createDataFrame([("111111111", "BOULANGERIE MARTIN", None), ("222222222", None, "Boulangerie Martine"), ("333333333", "Garage Dupont", "x"),
                                      ("444444444", "x", "GARAGE DUPONT (44)")], "siren string, nom_complet string, nom_raison_sociale string")
    found = {r["delivery_id"]: tuple(r)[1:] for r in matching.company_match_by_name(deliveries, registry).collect()}
    assert found == {1: ("111111111", 1.0, 2), 2: (None, None, 0), 5: (None, 1.0, 2)}


def _one_error(a, b):
    letters = set(a + b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in letters}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and b in near


def test_account_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    accounts = ["607000", "6O7000", "607001", "411", "41", "4111", "0607000", "067000", "707000", "70700A", "9", "  607100 ", "", None, "60700", "4l1", "114", "141"]
    rows = [{"delivery_id": rng.choice([1, 2, 3, 4]), "path": "x", "line_no": n, "CompteNum": rng.choice(accounts)} for n in range(300)]
    company = {1: "a", 2: "a", 3: 3, 4: 4}
    deliveries = spark.createDataFrame([(1, "111111111FEC.txt", None), (2, "x.txt", "111111111"), (3, "x.txt", None)], "delivery_id long, path string, declared_siren string")
    registry = spark.createDataFrame([("999999999", "x", None)], "siren string, nom_complet string, nom_raison_sociale string")
    counts, known = {}, {}
    for r in rows:
        account = (r["CompteNum"] or "").strip()
        if account:
            sound = account.isdigit() and len(account) >= 3 and account[0] in "12345678"
            key = (company[r["delivery_id"]], account) if sound else (r["delivery_id"], account)
            (known if sound else counts)[key] = (known if sound else counts).get(key, 0) + 1
    expected = {}
    for (delivery, account), lines in counts.items():
        near = sorted(k for c, k in known if c == company[delivery] and _one_error(account, k))
        best = min(near, key=lambda k: (-known[company[delivery], k], k)) if near else None
        expected[delivery, account] = (lines, best, near)
    found = matching.account_suggestions(_lines(spark, rows), deliveries, registry).collect()
    assert {(r["delivery_id"], r["CompteNum"]): (r["lines"], r["suggestion"], r["candidates"]) for r in found} == expected


def test_double_payments_equal_a_comparison_of_all_pairs(spark):
    rng, rows = random.Random(5), []
    for n in range(500):
        rows.append({"delivery_id": rng.choice([1, 2]), "path": "x", "line_no": n, "JournalCode": rng.choice(["BNQ", "", None]), "EcritureNum": str(rng.randrange(60)),
                     "EcritureDate": rng.choice([f"2024{m:02}{d:02}" for m in (1, 2, 3) for d in range(1, 29, 3)] + ["x"]),
                     "CompteNum": rng.choice(["401000", "401000", "4011", "512", "607"]), "CompAuxNum": rng.choice(["A", "", None]), "Debit": rng.choice(["10", "20,5", "0"]), "Credit": rng.choice(["0", "0", "5"])})

    def entry(r):
        return r["delivery_id"], r["JournalCode"] or None, r["EcritureNum"]

    financial = {entry(r) for r in rows if r["CompteNum"] == "512"}
    paid = []
    for r in rows:
        amount = Decimal(r["Debit"].replace(",", ".")) - Decimal(r["Credit"])
        if r["CompteNum"].startswith("401") and r["EcritureDate"] != "x" and amount > 0 and entry(r) in financial:
            day = date.fromisoformat(r["EcritureDate"])
            paid.append((day, r["line_no"], entry(r), (r["delivery_id"], r["CompteNum"], r["CompAuxNum"] or None, amount)))
    expected = set()
    for p in paid:
        earlier = [q for q in paid if q[:2] < p[:2] and q[3] == p[3] and q[2] != p[2] and (p[0] - q[0]).days <= 30]
        if earlier:
            last = max(earlier, key=lambda q: q[:2])
            expected.add((p[3][0], p[1], last[1], *p[3][1:], (p[0] - last[0]).days))
    found = payments.possible_double_payments(_lines(spark, rows + rows[:9])).collect()
    assert len(expected) > 20 and sorted(map(str, map(tuple, found))) == sorted(str((*e[:5], e[5].quantize(Decimal("1.000000")), e[6])) for e in expected)
