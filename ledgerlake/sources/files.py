"""Delivered ledger files given as bytes: encoding checks, format detection, line scan.

A delivered file is one row with its whole content as ``binary``.  All work
here is expressed with Spark SQL functions over that column, so it runs in the
JVM, in parallel over files, without Python workers:

* the content is first viewed as ISO-8859-1 text, where every byte is one
  character, which lets regular expressions inspect raw bytes losslessly;
* UTF-8 validity is ``is_valid_utf8`` over the raw bytes, cp1252 validity is
  the absence of its five undefined bytes, UTF-16 validity is a regular
  expression finding an unpaired surrogate at an aligned position;
* the header is decoded in each candidate encoding and split by each
  candidate separator; the first encoding (in the order utf-8, utf-16, cp1252,
  iso-8859-1) whose header is recognised and whose whole content decodes wins,
  with its first recognising separator;
* body lines come from splitting the decoded text on LF, CRLF or CR and
  exploding it, and fields from a quote-aware regular expression.

One file is one row, so a single file is handled by one task; files are
spread over tasks.  Spark's binary values are capped at 2 GiB, which bounds
the size of one delivered file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import WHITESPACE, col_of
from ledgerlake.schema import CRITICAL_COLUMNS, ENCODINGS, NORM_COLUMNS, SEPARATORS

# Bytes 0x80-0x9F that cp1252 maps to printable characters, and their
# characters; the other five bytes of that range are undefined in cp1252.
_CP1252_UNDEFINED = [0x81, 0x8D, 0x8F, 0x90, 0x9D]
_CP1252_BYTES = "".join(chr(b) for b in range(0x80, 0xA0) if b not in _CP1252_UNDEFINED)
_CP1252_CHARS = bytes(ord(c) for c in _CP1252_BYTES).decode("cp1252")
_CP1252_INVALID = "[" + "".join(f"\\x{b:02X}" for b in _CP1252_UNDEFINED) + "]"

# Characters stripped from both ends of a header name: white space, byte order marks, quotes.
_HEADER_STRIP = WHITESPACE + "\ufeff\ufffe\"'"

# An unpaired UTF-16 surrogate at an aligned position, over bytes seen as ISO-8859-1 characters.
_UTF16LE_BAD = r"(?s)^(?:..)*?(?:.[\xD8-\xDB](?!.[\xDC-\xDF])|(?<![\xD8-\xDB]).[\xDC-\xDF])"
_UTF16BE_BAD = r"(?s)^(?:..)*?(?:[\xD8-\xDB].(?![\xDC-\xDF])|(?<![\xD8-\xDB].)[\xDC-\xDF].)"
_UTF16LE_FIRST_LINE = r"(?s)^((?:..)*?)(?:[\r\n]\x00|.?\z)"
_UTF16BE_FIRST_LINE = r"(?s)^((?:..)*?)(?:\x00[\r\n]|.?\z)"

_ENC_KEYS = {"utf-8": "utf8", "utf-16": "utf16", "cp1252": "cp1252", "iso-8859-1": "latin1"}


def _regex_char(sep: str) -> str:
    return {"\t": "\\t", "|": "\\|", ";": ";"}[sep]


def byte_text(content: Column | str) -> Column:
    """The content as ISO-8859-1 text: one character per byte, nothing lost."""
    return F.decode(col_of(content), "ISO-8859-1")


def _norm_array() -> Column:
    return F.array(*[F.lit(c) for c in NORM_COLUMNS])


# Encoding validity ---------------------------------------------------------------

def _utf16_parts(content: Column) -> tuple[Column, Column]:
    """(big_endian, body): byte order from the BOM (little-endian without one) and the bytes after it."""
    t = byte_text(content)
    be = t.startswith("\xfe\xff")
    le_bom = t.startswith("\xff\xfe")
    body = F.when(be | le_bom, F.substring(t, 3, 2147483647)).otherwise(t)
    return be, body


def utf16_valid(content: Column | str) -> Column:
    """Whether the bytes are whole UTF-16 units without an unpaired surrogate."""
    c = col_of(content)
    be, body = _utf16_parts(c)
    even = (F.length(c) % 2) == 0
    bad = F.when(be, body.rlike(_UTF16BE_BAD)).otherwise(body.rlike(_UTF16LE_BAD))
    return even & ~bad


def encoding_checks(content: Column | str, text: Column | None = None) -> dict[str, Column]:
    """Whole-content validity per candidate encoding; ``text`` is the byte text where it is at hand."""
    c = col_of(content)
    text = byte_text(c) if text is None else text
    return {
        "utf-8": F.is_valid_utf8(c.cast("string")),
        "utf-16": utf16_valid(c),
        "cp1252": ~text.rlike(_CP1252_INVALID),
        "iso-8859-1": F.lit(True),
    }


def encoding_validity(files: DataFrame) -> DataFrame:
    """delivery_id, encoding, valid: one row per file and candidate encoding."""
    checks = encoding_checks("content")
    pairs = F.array(*[F.struct(F.lit(e).alias("encoding"), checks[e].alias("valid")) for e in ENCODINGS])
    return files.select("delivery_id", F.inline(pairs))


# Decoding ------------------------------------------------------------------------------

def cp1252_text(latin: Column) -> Column:
    """cp1252 text from ISO-8859-1 text of the same bytes."""
    return F.translate(latin, _CP1252_BYTES, _CP1252_CHARS)


def _utf16_decode(be: Column, raw: Column) -> Column:
    b = F.encode(raw, "ISO-8859-1")
    return F.when(be, F.decode(b, "UTF-16BE")).otherwise(F.decode(b, "UTF-16LE"))


def decoded_text(content: Column | str, encoding: Column | str) -> Column:
    """Whole content decoded with ``encoding`` (only meaningful where it is valid)."""
    c, e = col_of(content), col_of(encoding)
    t = byte_text(c)
    be, body = _utf16_parts(c)
    return (
        F.when(e == "utf-8", c.cast("string"))
        .when(e == "utf-16", _utf16_decode(be, body))
        .when(e == "cp1252", cp1252_text(t))
        .when(e == "iso-8859-1", t)
    )


# The header line is first looked for in the first 64 KiB of a file: a ledger
# header is a few hundred bytes, so header work rarely depends on file size.
HEADER_PREFIX_BYTES = 1 << 16


def header_lines(first: Column, be: Column, u16: Column) -> dict[str, Column]:
    """First line decoded in each candidate encoding; null where that line does not decode.

    ``first`` is the first line's bytes as ISO-8859-1 text (up to CR or LF),
    ``be`` the UTF-16 byte order and ``u16`` the first line's bytes in UTF-16
    (up to an aligned CR or LF unit, after any byte order mark).
    """
    first_bytes = F.encode(first, "ISO-8859-1")
    u16_ok = F.when(be, ~u16.rlike(_UTF16BE_BAD)).otherwise(~u16.rlike(_UTF16LE_BAD))
    return {
        "utf-8": F.when(F.is_valid_utf8(first_bytes.cast("string")), first_bytes.cast("string")),
        "utf-16": F.when(u16_ok, _utf16_decode(be, u16)),
        "cp1252": F.when(~first.rlike(_CP1252_INVALID), cp1252_text(first)),
        "iso-8859-1": first,
    }


def header_fields(header: Column | str, separator: Column | str | None = None, sep: str | None = None) -> Column:
    """Header line stripped, split by the separator, each name cleaned of white space, BOMs and quotes."""
    line = F.btrim(col_of(header), F.lit(WHITESPACE))
    if sep is not None:
        parts = F.split(line, _regex_char(sep), -1)
    else:
        s = col_of(separator)
        parts = (
            F.when(s == "\t", F.split(line, "\\t", -1))
            .when(s == "|", F.split(line, "\\|", -1))
            .when(s == ";", F.split(line, ";", -1))
        )
    return F.transform(parts, lambda x: F.btrim(x, F.lit(_HEADER_STRIP)))


def header_recognised(fields: Column) -> Column:
    """At least 15 names, the first exactly 'JournalCode', at least 3 others from the norm."""
    others = F.filter(F.slice(fields, F.lit(2), F.greatest(F.size(fields), F.lit(0))), lambda x: F.array_contains(_norm_array(), x))
    return F.coalesce(
        (F.size(fields) >= 15) & (F.element_at(fields, 1) == "JournalCode") & (F.size(others) >= 3),
        F.lit(False),
    )


def detect_formats(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add encoding, separator, status and header_columns to every delivered file.

    Built as a chain of projections so that the content is decoded once per
    file; the column list ``keep`` (default: delivery_id, path) is carried along.
    """
    keep = keep if keep is not None else ["delivery_id", "path"]
    c = F.col("content")
    s1 = files.select(
        *keep,
        c.alias("_c"),
        F.length(c).alias("_n"),
        byte_text(c).alias("_t"),
        byte_text(F.substring(c, 1, HEADER_PREFIX_BYTES + 2)).alias("_p"),
    )
    t = F.col("_t")
    p = F.col("_p")
    be = p.startswith("\xfe\xff")
    has_bom = be | p.startswith("\xff\xfe")
    body = F.when(has_bom, F.substring(t, 3, 2147483647)).otherwise(t)
    # The first line is looked for in the prefix; only a file whose first line
    # runs past the prefix is searched again over its whole content.
    pre = F.substring(p, 1, HEADER_PREFIX_BYTES)
    longer = F.col("_n") > HEADER_PREFIX_BYTES
    first_pre = F.regexp_extract(pre, r"^[^\r\n]*", 0)
    first = F.when((F.length(first_pre) < F.length(pre)) | ~longer, first_pre).otherwise(
        F.regexp_extract(t, r"^[^\r\n]*", 0))
    pre16 = F.substring(F.when(has_bom, F.substring(p, 3, 2147483647)).otherwise(p), 1, HEADER_PREFIX_BYTES)

    def u16_line(text: Column) -> Column:
        return F.when(be, F.regexp_extract(text, _UTF16BE_FIRST_LINE, 1)).otherwise(
            F.regexp_extract(text, _UTF16LE_FIRST_LINE, 1))

    u16_pre = u16_line(pre16)
    u16 = F.when((F.length(u16_pre) <= F.length(pre16) - 2) | ~longer, u16_pre).otherwise(u16_line(body))
    carried = [*keep, "_c", "_n", "_t"]
    s2 = s1.select(*carried, be.alias("_be"), first.alias("_first"), u16.alias("_u16"))
    heads = header_lines(F.col("_first"), F.col("_be"), F.col("_u16"))
    keys = {e: f"_h_{_ENC_KEYS[e]}" for e in ENCODINGS}
    found = {e: f"_s_{_ENC_KEYS[e]}" for e in ENCODINGS}
    s3 = s2.select(*carried, *[heads[e].alias(keys[e]) for e in ENCODINGS])
    rec = []
    for e in ENCODINGS:
        options = [F.when(header_recognised(header_fields(keys[e], sep=sp)), F.lit(sp)) for sp in SEPARATORS]
        rec.append(F.coalesce(*options).alias(found[e]))
    s4 = s3.select("*", *rec)
    # The whole content is checked only in encodings whose header was recognised, up to the first that decodes it.
    valid = encoding_checks("_c", t)
    encoding = F.coalesce(*[F.when(F.col(found[e]).isNotNull() & valid[e], F.lit(e)) for e in ENCODINGS])
    s5 = s4.select(*keep, *keys.values(), *found.values(), encoding.alias("encoding"))

    def of_encoding(columns: dict[str, str]) -> Column:
        return F.coalesce(*[F.when(F.col("encoding") == e, F.col(columns[e])) for e in ENCODINGS])

    status = F.when(F.col("encoding").isNotNull(), F.lit("ok")).when(
        F.coalesce(*found.values()).isNotNull(), F.lit("undecodable")).otherwise(F.lit("unrecognised"))
    s6 = s5.select(*keep, "encoding", of_encoding(found).alias("separator"), status.alias("status"), of_encoding(keys).alias("_head"))
    return s6.select(*keep, "encoding", "separator", "status", header_fields("_head", separator="separator").alias("header_columns"))


def detect_file_format(files: DataFrame) -> DataFrame:
    return detect_formats(files).select("delivery_id", "path", "encoding", "separator", "status")


def file_manifest(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Detection results as a checkpointed table, one small row per file.

    Later steps filter and join this manifest; checkpointing it (in the
    session's checkpoint folder) runs detection once and stops the optimizer
    from copying the detection expressions into pushed-down filters.
    """
    from ledgerlake.plans.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(files.sparkSession)
    return detect_formats(files, keep).checkpoint(eager=True)


# Header conformance -------------------------------------------------------------------------

def missing_norm_columns(header: Column | str) -> Column:
    h = col_of(header)
    return F.filter(_norm_array(), lambda n: ~F.array_contains(h, n))


def missing_critical_columns(header: Column | str) -> Column:
    h = col_of(header)
    return F.filter(F.array(*[F.lit(c) for c in CRITICAL_COLUMNS]), lambda n: ~F.array_contains(h, n))


def file_header_check(detected: DataFrame) -> DataFrame:
    ok = detected.where(F.col("status") == "ok")
    return ok.select(
        "delivery_id",
        "header_columns",
        missing_norm_columns("header_columns").alias("missing_columns"),
        missing_critical_columns("header_columns").alias("missing_critical"),
        (F.size(missing_critical_columns("header_columns")) == 0).alias("critical_ok"),
    )


def rejected_files(detected: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the reason and the missing critical columns."""
    crit = F.coalesce(missing_critical_columns("header_columns"), F.array().cast("array<string>"))
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.size(crit) > 0, F.lit("missing_critical"))
    r = detected.select("delivery_id", "path", reason.alias("reason"),
                        F.when(F.col("status") == "ok", crit).otherwise(F.array().cast("array<string>")).alias("missing_critical"))
    return r.where(F.col("reason").isNotNull())


# Line scan ------------------------------------------------------------------------------------------

def split_fields(line: Column, separator: Column) -> Column:
    """Fields of a line: a field wholly in double quotes loses them ('""' is one quote) and may hold separators."""
    def for_sep(sep: str) -> Column:
        r = _regex_char(sep)
        pattern = f'{r}(?:("[^"]*+(?:""[^"]*+)*+")(?={r}|\\z)|([^{r}]*+))'
        s = F.concat(F.lit(sep), line)
        quoted = F.regexp_extract_all(s, F.lit(pattern), 1)
        plain = F.regexp_extract_all(s, F.lit(pattern), 2)
        with_quotes = F.zip_with(
            quoted, plain,
            lambda q, u: F.when(
                q.isNotNull() & (q != ""),
                F.replace(F.substring(q, 2, F.length(q) - 2), F.lit('""'), F.lit('"')),
            ).otherwise(u),
        )
        # Most lines hold no quote at all: a plain split is then exact and much cheaper.
        return F.when(F.instr(line, '"') == 0, F.split(line, r, -1)).otherwise(with_quotes)
    return (
        F.when(separator == "\t", for_sep("\t"))
        .when(separator == "|", for_sep("|"))
        .when(separator == ";", for_sep(";"))
    )


def has_critical_columns(header: Column | str) -> Column:
    """Whether a header names every column a file cannot be processed without."""
    return F.size(missing_critical_columns(header)) == 0


def scan_detected(detected: DataFrame, loadable_only: bool = False) -> DataFrame:
    """Body lines of files carrying ``content`` and their detection columns.

    One row per non-empty line after the header of each file whose status is
    'ok': delivery_id, path, line_no, encoding, separator, header_columns and
    fields (raw text, quotes resolved; an empty field is '' here and null once
    read through ``field_of``).  ``loadable_only`` leaves out files without the
    critical columns.
    """
    # Lines are generated only for recognised files; the status test sits inside
    # the generator rather than in a filter, so the optimizer cannot copy the
    # detection expressions into a pushed-down predicate.
    wanted = F.col("status") == "ok"
    if loadable_only:
        wanted = wanted & has_critical_columns("header_columns")
    text = F.when(wanted, F.split(decoded_text("content", "encoding"), "\r\n|\r|\n", -1))
    exploded = detected.select(
        "delivery_id", "path", "encoding", "separator", "header_columns", *header_positions(),
        F.posexplode(text).alias("pos", "line"),
    ).where((F.col("pos") >= 1) & (F.col("line") != ""))
    fields = split_fields(F.col("line"), F.col("separator"))
    return exploded.select(
        "delivery_id", "path", (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "encoding", "separator", "header_columns", *[position_column(n) for n in NORM_COLUMNS],
        fields.alias("fields"),
    )


def scan_lines(files: DataFrame, loadable_only: bool = False) -> DataFrame:
    """Detect every file's format and return the body lines of the recognised ones, in one pass over the bytes.

    Labels and other facts of a file are joined to its lines, never to its content.
    """
    return scan_detected(detect_formats(files, keep=["delivery_id", "path", "content"]), loadable_only)


def delivered_rows(files: DataFrame) -> DataFrame:
    """Facts and lines of delivered files from one pass over their bytes, to be written and read back with ``files_of`` and ``lines_of``.

    Every file has one row for its first line, with its digest, status and
    header, and a recognised file one more for each non-empty body line.
    """
    facts = ["length", "sha256", "status", "header_columns"]
    digested = files.select("delivery_id", "path", "length", F.sha2("content", 256).alias("sha256"), "content")
    detected = detect_formats(digested, keep=["delivery_id", "path", "length", "sha256", "content"])
    text = F.when(F.col("status") == "ok", F.split(decoded_text("content", "encoding"), "\r\n|\r|\n", -1)).otherwise(F.array(F.lit("")))
    first = F.col("pos") == 0
    return (detected.select("delivery_id", "path", "encoding", "separator", *facts, *header_positions(), F.posexplode(text).alias("pos", "line"))
            .where(first | (F.col("line") != ""))
            .select("delivery_id", "path", "encoding", "separator", *[F.when(first, F.col(c)).alias(c) for c in facts],
                    *[position_column(n) for n in NORM_COLUMNS], (F.col("pos") + 1).cast("bigint").alias("line_no"), F.when(~first, F.col("line")).alias("line")))


def files_of(rows: DataFrame) -> DataFrame:
    """One row per file of ``delivered_rows``: its detection results, length and digest."""
    return rows.where("line_no = 1").select("delivery_id", "path", "length", "sha256", "encoding", "separator", "status", "header_columns")


def lines_of(rows: DataFrame, loadable_only: bool = False) -> DataFrame:
    """Body lines of ``delivered_rows`` with their fields; ``loadable_only`` leaves out files without the critical columns."""
    wanted = F.col("line_no") > 1
    if loadable_only:
        for name in CRITICAL_COLUMNS:
            wanted = wanted & (F.col(position_column(name)) > 0)
    return rows.where(wanted).select("delivery_id", "path", "line_no", *[position_column(n) for n in NORM_COLUMNS],
                                     split_fields(F.col("line"), F.col("separator")).alias("fields"))


def position_column(name: str) -> str:
    return f"_at_{name}"


def header_positions() -> list[Column]:
    """Position of every norm column in the file's header, to be found once per file."""
    return [F.array_position(F.col("header_columns"), F.lit(n)).cast("int").alias(position_column(n)) for n in NORM_COLUMNS]


def field_of(name: str) -> Column:
    """Value of norm column ``name``: the field at the position of that header name, null if absent or empty."""
    idx = F.col(position_column(name))
    return F.when(idx > 0, F.nullif(F.try_element_at(F.col("fields"), idx), F.lit(""))).alias(name)


def norm_rows(scanned: DataFrame) -> DataFrame:
    """delivery_id, line_no and the 18 norm columns as raw text."""
    return scanned.select("delivery_id", "line_no", *[field_of(n) for n in NORM_COLUMNS])


def extra_columns(scanned: DataFrame) -> Column:
    """Map of header names outside the norm to their field value (first occurrence of a name)."""
    h = F.col("header_columns")
    entries = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h), F.lit(1))),
        lambda i: F.struct(F.element_at(h, i).alias("key"), F.nullif(F.try_element_at(F.col("fields"), i), F.lit("")).alias("value"),
                           i.alias("i")),
    )
    kept = F.filter(
        entries,
        lambda e: e["key"].isNotNull() & ~F.array_contains(_norm_array(), e["key"])
        & (F.array_position(h, e["key"]) == e["i"]),
    )
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))


def ragged_lines(scanned: DataFrame) -> DataFrame:
    n = F.size("header_columns")
    m = F.size("fields")
    return scanned.groupBy("delivery_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(m > n).cast("bigint").alias("longer"),
        F.count_if(m < n).cast("bigint").alias("shorter"),
    )


# Provenance ------------------------------------------------------------------------------------------

def file_digest_columns() -> dict[str, Column]:
    from ledgerlake.functions.names import file_name
    return {
        "file_name": file_name("path"),
        "size_mb": F.round(F.col("length").cast("decimal(20,0)") / F.lit(1048576), 2).cast("decimal(12,2)"),
        "sha256": F.sha2(F.col("content"), 256),
    }


def file_digests(files: DataFrame) -> DataFrame:
    return files.select("delivery_id", "path", *[v.alias(k) for k, v in file_digest_columns().items()])


def identical_files(files: DataFrame) -> DataFrame:
    d = files.select("delivery_id", "path", F.sha2(F.col("content"), 256).alias("sha256"))
    g = d.groupBy("sha256").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.array_sort(F.collect_list(F.struct("delivery_id", "path"))).alias("c"),
    ).where(F.col("copies") >= 2)
    return g.select("sha256", "copies", F.col("c.delivery_id").alias("delivery_ids"), F.col("c.path").alias("paths"))


def separator_name(sep: Column | str) -> Column:
    s = col_of(sep)
    return F.when(s == "\t", F.lit("tabulation")).otherwise(F.concat(F.lit("'"), s, F.lit("'")))
