"""Format detection and line scan over delivered files built by the test, against plain Python."""

import hashlib

import pytest

from ledgerlake.sources import files as fl
from ledgerlake.sources.tables import read_table

NORM = ["JournalCode", "JournalLib", "EcritureNum", "EcritureDate", "CompteNum", "CompteLib", "CompAuxNum",
        "CompAuxLib", "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit", "EcritureLet", "DateLet",
        "ValidDate", "Montantdevise", "Idevise"]
STRIP = "﻿￾ \t\"'"


def _clean(s):
    return s.strip().strip(STRIP).strip()


def _decode(b, enc):
    if enc == "utf-16":
        if b[:2] == b"\xfe\xff":
            return b[2:].decode("utf-16-be")
        if b[:2] == b"\xff\xfe":
            return b[2:].decode("utf-16-le")
        return b.decode("utf-16-le")
    return b.decode(enc)


def _first_line(b, enc):
    try:
        text = _decode(b, enc)
    except UnicodeError:
        if enc == "utf-16":
            be = b[:2] == b"\xfe\xff"
            body = b[2:] if b[:2] in (b"\xff\xfe", b"\xfe\xff") else b
            ends = (b"\x00\n", b"\x00\r") if be else (b"\n\x00", b"\r\x00")
            units = [body[i:i + 2] for i in range(0, len(body) - 1, 2)]
            head = []
            for u in units:
                if u in ends:
                    break
                head.append(u)
            try:
                return b"".join(head).decode("utf-16-be" if be else "utf-16-le")
            except UnicodeError:
                return None
        line = b.split(b"\n")[0].split(b"\r")[0]
        try:
            return line.decode(enc)
        except UnicodeError:
            return None
    return text.split("\r\n")[0].split("\n")[0].split("\r")[0]


def python_detect(b):
    seen = False
    for enc in ["utf-8", "utf-16", "cp1252", "iso-8859-1"]:
        h = _first_line(b, enc)
        if h is None:
            continue
        for sep in ["\t", "|", ";"]:
            cols = [_clean(c) for c in h.strip().split(sep)]
            if len(cols) >= 15 and cols[0] == "JournalCode" and sum(c in NORM for c in cols[1:]) >= 3:
                seen = True
                try:
                    _decode(b, enc)
                except UnicodeError:
                    break
                return enc, sep, "ok"
    return None, None, "undecodable" if seen else "unrecognised"


def _ledger(sep, body_rows, header=None, eol="\n"):
    header = header or NORM
    lines = [sep.join(header)] + [sep.join(r) for r in body_rows]
    return eol.join(lines) + eol


ROW = ["VTE", "Ventes", "1", "20250115", "411000", "Créances ’€ x", "", "", "F1", "20250115", "Vente", "100,00",
       "0,00", "", "", "20250116", "", ""]
LATIN_ROW = ["VTE", "Ventes", "1", "20250115", "411000", "Créances clients", "", "", "F1", "20250115", "Vente",
             "100,00", "0,00", "", "", "20250116", "", ""]


def _cases():
    cases = []
    for sep in ["\t", "|", ";"]:
        t = _ledger(sep, [ROW, ROW])
        cases.append(("utf8", t.encode("utf-8")))
        cases.append(("utf8-bom", b"\xef\xbb\xbf" + t.encode("utf-8")))
        cases.append(("utf16-le-bom", b"\xff\xfe" + t.encode("utf-16-le")))
        cases.append(("utf16-be-bom", b"\xfe\xff" + t.encode("utf-16-be")))
        cases.append(("utf16-le-plain", t.encode("utf-16-le")))
        cases.append(("cp1252", t.encode("cp1252")))
        cases.append(("latin1-undefined", _ledger(sep, [LATIN_ROW]).encode("latin-1") + b"\x81"))
        cases.append(("crlf", _ledger(sep, [ROW], eol="\r\n").encode("utf-8")))
    # Made-up damaged inputs for the test: truncated UTF-8 tail, odd UTF-16 length, lone surrogate.
    good = _ledger("\t", [ROW]).encode("utf-8")
    cases.append(("utf8-truncated", good + "é".encode("utf-8")[:1]))
    cases.append(("utf16-odd", b"\xff\xfe" + _ledger("\t", [ROW]).encode("utf-16-le") + b"\x00"))
    cases.append(("utf16-lone-surrogate", b"\xff\xfe" + _ledger("\t", [ROW]).encode("utf-16-le") + b"\x00\xd8a\x00"))
    cases.append(("quoted-padded-header", ("﻿" + "\t".join(f' "{c}" ' for c in NORM) + "\n" + "\t".join(ROW) + "\n").encode("utf-8")))
    cases.append(("fourteen-columns", _ledger("\t", [ROW[:14]], header=NORM[:14]).encode("utf-8")))
    cases.append(("first-not-journalcode", _ledger("\t", [ROW], header=["Code"] + NORM[1:]).encode("utf-8")))
    cases.append(("unknown-names", _ledger("\t", [ROW], header=["JournalCode"] + [f"c{i}" for i in range(17)]).encode("utf-8")))
    cases.append(("not-a-ledger", b"hello world\nsecond line\n"))
    cases.append(("empty", b""))
    return cases


@pytest.fixture(scope="module")
def delivered(spark):
    rows = [(i, f"depot/t/{name}-{i}.txt", len(b), bytearray(b)) for i, (name, b) in enumerate(_cases())]
    return spark.createDataFrame(rows, "delivery_id long, path string, length long, content binary")


def test_detection_matches_python(delivered):
    got = {r.delivery_id: (r.encoding, r.separator, r.status) for r in fl.detect_file_format(delivered).collect()}
    want = {i: python_detect(b) for i, (_, b) in enumerate(_cases())}
    assert got == want


def test_encoding_validity_matches_python(delivered):
    got = {(r.delivery_id, r.encoding): r.valid for r in fl.encoding_validity(delivered).collect()}
    for i, (_, b) in enumerate(_cases()):
        for enc in ["utf-8", "utf-16", "cp1252", "iso-8859-1"]:
            try:
                _decode(b, enc)
                ok = True
            except UnicodeError:
                ok = False
            assert got[(i, enc)] == ok, (i, enc)


def test_digests_match_hashlib(delivered):
    got = {r.delivery_id: r.sha256 for r in fl.file_digests(delivered).collect()}
    assert got == {i: hashlib.sha256(b).hexdigest() for i, (_, b) in enumerate(_cases())}


def test_scan_decodes_and_splits_quoted_fields(spark):
    text = "\t".join(NORM) + "\n" + 'VTE\t"a\tb"\t"say ""hi"""\t\t' + "\n\n" + "VTE\tVentes\n" + "\t".join(["x"] * 20) + "\n"
    df = spark.createDataFrame([(7, "d/q.txt", bytearray(text.encode("cp1252")))], "delivery_id long, path string, content binary")
    rows = fl.norm_rows(fl.scan_lines(df)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 4, 5]
    assert (rows[0].JournalCode, rows[0].JournalLib, rows[0].EcritureNum, rows[0].EcritureDate) == ("VTE", "a\tb", 'say "hi"', None)
    assert rows[1].JournalLib == "Ventes" and rows[1].EcritureNum is None
    assert rows[2].Idevise == "x"
    ragged = fl.ragged_lines(fl.scan_lines(df)).first()
    assert (ragged.lines, ragged.longer, ragged.shorter) == (3, 1, 2)


def test_scan_maps_columns_by_header_name(spark):
    header = ["JournalCode", "Debit", "Credit", "CompteNum", "Extra1"] + NORM[4:] + ["Extra2"]
    header = [h for i, h in enumerate(header) if h not in header[:i]]
    values = [f"v{i}" for i in range(len(header))]
    text = ";".join(header) + "\r\n" + ";".join(values) + "\r\n"
    df = spark.createDataFrame([(1, "d/m.txt", bytearray(text.encode("utf-8")))], "delivery_id long, path string, content binary")
    s = fl.scan_lines(df)
    row = fl.norm_rows(s).first()
    for n in NORM:
        assert getattr(row, n) == (values[header.index(n)] if n in header else None)
    extra = s.select(fl.extra_columns(s).alias("extra")).first().extra
    assert extra == {"Extra1": values[header.index("Extra1")], "Extra2": values[header.index("Extra2")]}


def _split_line(line, sep):
    fields, pos, n = [], 0, len(line)
    while True:
        if pos < n and line[pos] == '"':
            j, buf, closed = pos + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = j + 1 == n or line[j + 1] == sep
                    break
                buf.append(line[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                pos = j + 2
                if j + 1 >= n:
                    break
                continue
        k = line.find(sep, pos)
        if k < 0:
            fields.append(line[pos:])
            break
        fields.append(line[pos:k])
        pos = k + 1
    return fields


def python_scan(b):
    import re
    enc, sep, status = python_detect(b)
    if status != "ok":
        return {}
    lines = re.split(r"\r\n|\r|\n", _decode(b, enc))
    header = [_clean(c) for c in lines[0].strip().split(sep)]
    out = {}
    for no, line in enumerate(lines[1:], start=2):
        if not line:
            continue
        f = _split_line(line, sep)
        row = []
        for c in NORM:
            v = f[header.index(c)] if c in header and header.index(c) < len(f) else None
            row.append(v if v != "" else None)
        out[no] = tuple(row)
    return out


def test_scan_of_delivered_tables_matches_python(spark, small):
    import duckdb
    from ledgerlake.plans import file_reports

    got = {(r.delivery_id, r.line_no): tuple(r[2:]) for r in file_reports.scan_file_lines(spark, small).collect()}
    want = {}
    for d, c in duckdb.sql(f"SELECT delivery_id, content FROM '{small}/fec_files.parquet'").fetchall():
        for no, row in python_scan(bytes(c)).items():
            want[(d, no)] = row
    assert got == want
    detected = {r.delivery_id: (r.encoding, r.separator, r.status) for r in file_reports.detect_file_format(spark, small).collect()}
    contents = duckdb.sql(f"SELECT delivery_id, content FROM '{small}/fec_files.parquet'").fetchall()
    assert detected == {d: python_detect(bytes(c)) for d, c in contents}


def test_header_longer_than_the_prefix_is_read_whole(spark):
    long_name = "x" * (fl.HEADER_PREFIX_BYTES + 100)
    header = NORM + [long_name, "Tail"]
    text = "\t".join(header) + "\n" + "\t".join(ROW + ["a", "b"]) + "\n"
    for content in (text.encode("utf-8"), b"\xff\xfe" + text.encode("utf-16-le")):
        df = spark.createDataFrame([(1, "d/long.txt", bytearray(content))], "delivery_id long, path string, content binary")
        got = fl.detect_formats(df).first()
        assert got.status == "ok" and got.header_columns[-1] == "Tail" and len(got.header_columns) == 20


def test_one_pass_gives_the_facts_and_the_lines_of_files(spark, small):
    files = read_table(spark, small, "fec_files", ["delivery_id", "path", "length", "content"])
    rows = fl.delivered_rows(files).cache()
    facts = ["delivery_id", "path", "encoding", "separator", "status", "header_columns"]
    assert sorted(map(str, fl.files_of(rows).select(facts).collect())) == sorted(map(str, fl.detect_formats(files).select(facts).collect()))
    for loadable in (False, True):
        got, expected = (s.select("delivery_id", "line_no", "fields").collect() for s in (fl.lines_of(rows, loadable), fl.scan_lines(files, loadable)))
        assert sorted(map(str, got)) == sorted(map(str, expected)) and got
