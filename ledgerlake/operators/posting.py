"""Double-entry posting of business events, and raw statutory text output.

Orders are posted as balanced journal entries (sales, purchases, bank
movements) labelled by region and year.  This gives a ledger whose totals are
known exactly, used to exercise the whole chain: formatting as raw text,
writing delivered-style files, reading them back through detection, scanning
and typing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schema import NORM_COLUMNS

VAT_RATE = "0.20"

POSTED_COLUMNS = ["EcritureNum", "line", "Entite", "Exercice", "JournalCode", "EcritureDate", "CompteNum", "Debit", "Credit"]

# Journal labels written into raw files.
JOURNAL_LABELS = {"VTE": "Ventes", "ACH": "Achats", "BNQ": "Banque"}


def _line(n: int, account: Column, debit: Column, credit: Column) -> Column:
    zero = F.lit(0).cast("decimal(18,2)")
    return F.struct(
        F.lit(n).alias("line"),
        account.alias("CompteNum"),
        F.coalesce(debit, zero).cast("decimal(18,2)").alias("Debit"),
        F.coalesce(credit, zero).cast("decimal(18,2)").alias("Credit"),
    )


def order_regions(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """c_custkey, r_name: each customer's region (null when a link is missing)."""
    n = nation.select("n_nationkey", "n_regionkey").join(
        region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"), "n_regionkey", "left"
    )
    return customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")).join(n, "n_nationkey", "left").select(
        "c_custkey", "r_name"
    )


def post_orders(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per posted line: sales (k mod 100 < 40), purchases (< 75), else bank movements."""
    o = orders.where(F.col("o_totalprice").isNotNull() & F.col("o_custkey").isNotNull()).select(
        F.col("o_orderkey").alias("k"),
        "o_custkey",
        F.col("o_totalprice").cast("decimal(18,2)").alias("net"),
        F.to_date("o_orderdate").alias("EcritureDate"),
    )
    o = o.join(regions.select(F.col("c_custkey").alias("o_custkey"), F.col("r_name").alias("Entite")), "o_custkey", "left")
    net = F.col("net")
    vat = F.round(net * F.lit(VAT_RATE).cast("decimal(3,2)"), 2).cast("decimal(18,2)")
    gross = (net + vat).cast("decimal(18,2)")
    client = F.concat(F.lit("411"), F.lpad((F.col("o_custkey") % 199 + 1).cast("string"), 6, "0"))
    supplier = F.concat(F.lit("401"), F.lpad((F.col("o_custkey") % 149 + 1).cast("string"), 6, "0"))
    none = F.lit(None)
    m = F.col("k") % 100
    sale = F.array(_line(1, client, gross, none), _line(2, F.lit("707000"), none, net), _line(3, F.lit("445710"), none, vat))
    purchase = F.array(_line(1, F.lit("607000"), net, none), _line(2, F.lit("445660"), vat, none), _line(3, supplier, none, gross))
    receipt = F.array(_line(1, F.lit("512100"), net, none), _line(2, client, none, net))
    payment = F.array(_line(1, supplier, net, none), _line(2, F.lit("512100"), none, net))
    lines = F.when(m < 40, sale).when(m < 75, purchase).when(F.col("k") % 2 == 0, receipt).otherwise(payment)
    journal = F.when(m < 40, F.lit("VTE")).when(m < 75, F.lit("ACH")).otherwise(F.lit("BNQ"))
    posted = o.select(
        F.col("k").cast("string").alias("EcritureNum"), "Entite",
        F.year("EcritureDate").cast("string").alias("Exercice"),
        journal.alias("JournalCode"), "EcritureDate", F.inline(lines),
    )
    return posted.select(*POSTED_COLUMNS)


def posting_balance(posted: DataFrame) -> DataFrame:
    """Per region and year: entries, lines, debit and credit totals and their gap."""
    per_entry = posted.groupBy("Entite", "Exercice", "EcritureNum").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Debit").alias("d"), F.sum("Credit").alias("c")
    )
    g = per_entry.groupBy("Entite", "Exercice").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"), F.sum("n").cast("bigint").alias("lines"),
        F.sum("d").alias("d"), F.sum("c").alias("c"),
    )
    return g.select(
        "Entite", "Exercice", "entries", "lines",
        F.col("d").cast("decimal(18,2)").alias("total_debit"),
        F.col("c").cast("decimal(18,2)").alias("total_credit"),
        (F.col("d") - F.col("c")).cast("decimal(18,2)").alias("ecart_equilibre"),
    )


def posted_pnl(posted: DataFrame) -> DataFrame:
    """Profit and loss per region and year over the posted ledger."""
    first = F.substring("CompteNum", 1, 1)
    g = posted.where(first.isin("6", "7")).groupBy("Entite", "Exercice").agg(
        F.sum(F.when(first == "7", F.col("Credit") - F.col("Debit")).otherwise(0)).alias("p"),
        F.sum(F.when(first == "6", F.col("Debit") - F.col("Credit")).otherwise(0)).alias("c"),
    )
    return g.select(
        "Entite", "Exercice",
        F.col("p").cast("decimal(18,2)").alias("Produits"),
        F.col("c").cast("decimal(18,2)").alias("Charges"),
        (F.col("p") - F.col("c")).cast("decimal(18,2)").alias("Resultat"),
    )


def raw_amount(c: Column | str) -> Column:
    """Amount as statutory text: two decimals, decimal comma, no grouping."""
    x = F.col(c) if isinstance(c, str) else c
    return F.replace(x.cast("decimal(18,2)").cast("string"), F.lit("."), F.lit(","))


def raw_text_fields(posted: DataFrame) -> DataFrame:
    """Posted lines with their values as raw statutory text."""
    labels = F.create_map(*[F.lit(x) for kv in JOURNAL_LABELS.items() for x in kv])
    return posted.select(
        "EcritureNum", "line", "Entite", "Exercice", "JournalCode",
        F.date_format("EcritureDate", "yyyyMMdd").alias("EcritureDate"),
        "CompteNum",
        raw_amount("Debit").alias("Debit"),
        raw_amount("Credit").alias("Credit"),
        F.concat(F.col("JournalCode"), F.lit("-"), F.col("EcritureNum")).alias("PieceRef"),
        F.concat(labels[F.col("JournalCode")], F.lit(" commande "), F.col("EcritureNum")).alias("EcritureLib"),
        labels[F.col("JournalCode")].alias("JournalLib"),
    )


def norm_record(raw: DataFrame) -> list[Column]:
    """The 18 norm columns of a raw file (absent ones empty)."""
    cols = []
    for n in NORM_COLUMNS:
        if n in ("EcritureDate", "PieceDate", "ValidDate"):
            cols.append(F.col("EcritureDate").alias(n))
        elif n in raw.columns:
            cols.append(F.col(n))
        else:
            cols.append(F.lit("").alias(n))
    return cols


def write_raw_files(lines: DataFrame, folder: str) -> None:
    """One tab-separated ISO-8859-1 file with a header per region and year, under ``folder``.

    ``lines`` are posted lines or their ``raw_text_fields``.  Rows keep the
    entry order (entry number, then line) inside each file.  One task sorts a
    file's lines, so posted lines become text only after the sort.
    """
    labelled = lines.withColumns({c: F.coalesce(c, F.lit("null")) for c in ("Entite", "Exercice")})
    ordered = labelled.repartition("Entite", "Exercice").sortWithinPartitions("Entite", "Exercice", F.col("EcritureNum").cast("bigint"), "line")
    raw = ordered if "EcritureLib" in lines.columns else raw_text_fields(ordered)
    out = raw.select(*norm_record(raw), "Entite", "Exercice")
    (
        out.write.mode("overwrite")
        .partitionBy("Entite", "Exercice")
        .option("sep", "\t")
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("emptyValue", "")
        .csv(folder)
    )
