"""Independent DuckDB SQL for the reports, used to cross-check the Spark jobs.

Each constant computes the same result as the report function of the same
name (in ``line_reports``, ``file_reports``, ``jobs``, ``posting_reports`` or
``stream_reports``) over the tables registered as views under their names
(``fec_lines``, ``deliveries``, ``company_registry``, ``fec_files``, ``orders``,
``customer``, ``nation``, ``region``).  The SQL is written from the report
definitions, not from the Spark code.
"""

from __future__ import annotations

# White space stripped from text: Python's str.isspace() set.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _t(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amt(x: str) -> str:
    s = f"replace({_t(x)}, ',', '.')"
    v = f"TRY_CAST({s} AS DECIMAL(38,20))"
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUM}') AND {v} IS NOT NULL AND abs({v}) < 100000000000000 "
            f"THEN round({v}, 6)::DECIMAL(20,6) ELSE 0::DECIMAL(20,6) END)")


def _ok_amt(x: str) -> str:
    s = f"replace({_t(x)}, ',', '.')"
    v = f"TRY_CAST({s} AS DECIMAL(38,20))"
    return f"(regexp_full_match({s}, '{_NUM}') AND {v} IS NOT NULL AND abs({v}) < 100000000000000)"


def _dt(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({_t(x)}, '[0-9]{{8}}') THEN try_strptime({_t(x)}, '%Y%m%d')::DATE END)"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_t(x)} = '')"


_STEM = r"regexp_replace(regexp_extract(path, '[^/]*$'), '^(.+)\.[^.]*$', '\1')"
_PERIOD_RE = r"((?:199|20[0-9])[0-9])(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])" + _WS + "*$"

_LINES = "distinct_lines AS (SELECT DISTINCT * FROM fec_lines)"

_LABELS = f"""
names AS (
  SELECT d.delivery_id, d.batch_id, d.position, d.label_mode, d.label, d.entity_label, d.period_label AS typed_period,
         d.declared_siren, {_STEM} AS stem
  FROM deliveries d),
periods AS (
  SELECT delivery_id,
         CASE WHEN regexp_extract(stem, '{_PERIOD_RE}', 1) = '' THEN NULL
              WHEN regexp_extract(stem, '{_PERIOD_RE}', 2) = '12' AND regexp_extract(stem, '{_PERIOD_RE}', 3) = '31'
                THEN regexp_extract(stem, '{_PERIOD_RE}', 1)
              ELSE regexp_extract(stem, '{_PERIOD_RE}', 2) || '/' || regexp_extract(stem, '{_PERIOD_RE}', 1) END AS period_label
  FROM names),
sirens AS (
  SELECT delivery_id,
         nullif(regexp_extract(stem, '^([0-9]{{9}})', 1), '') AS siren,
         coalesce(regexp_full_match(declared_siren, '[0-9]{{9}}'), false) AS declared_valid
  FROM names),
lookup AS (
  SELECT n.delivery_id,
         coalesce(s.siren, CASE WHEN s.declared_valid THEN n.declared_siren END) AS siren
  FROM names n JOIN sirens s USING (delivery_id)),
company AS (
  SELECT l.delivery_id, l.siren,
         coalesce(nullif(r.nom_complet, ''), nullif(r.nom_raison_sociale, '')) AS company_name,
         r.activite_principale
  FROM lookup l LEFT JOIN company_registry r ON r.siren = l.siren),
cp_labels AS (
  SELECT n.delivery_id,
         coalesce(nullif({_t('n.entity_label')}, ''), c.company_name) AS Entite,
         coalesce(nullif({_t('n.typed_period')}, ''), p.period_label) AS Exercice
  FROM names n JOIN company c USING (delivery_id) JOIN periods p USING (delivery_id))
"""

_PNL = f"""
WITH {_LINES}, {_LABELS},
typed AS (
  SELECT delivery_id, substr(coalesce({_t('CompteNum')}, ''), 1, 1) AS r, {_amt('Debit')} AS d, {_amt('Credit')} AS c
  FROM distinct_lines)
"""


def _pnl(dims: list[str]) -> str:
    sel = ", ".join(dims)
    grp = f"GROUP BY {sel}" if dims else ""
    lead = f"{sel}, " if dims else ""
    src = "typed t LEFT JOIN cp_labels USING (delivery_id)" if dims else "typed t"
    return f"""{_PNL}
SELECT {lead}round(coalesce(sum(CASE WHEN r = '7' THEN c - d ELSE 0 END), 0), 2)::DECIMAL(18,2) AS Produits,
       round(coalesce(sum(CASE WHEN r = '6' THEN d - c ELSE 0 END), 0), 2)::DECIMAL(18,2) AS Charges,
       (round(coalesce(sum(CASE WHEN r = '7' THEN c - d ELSE 0 END), 0), 2)
        - round(coalesce(sum(CASE WHEN r = '6' THEN d - c ELSE 0 END), 0), 2))::DECIMAL(18,2) AS Resultat
FROM {src} WHERE r IN ('6', '7') {grp}"""


PNL_BY_COMPANY_PERIOD = _pnl(["Entite", "Exercice"])
PNL_BY_PERIOD = _pnl(["Exercice"])
PNL_BY_COMPANY = _pnl(["Entite"])
PNL_GLOBAL = _pnl([])

TRIM_TEXT = f"""WITH {_LINES}
SELECT delivery_id, line_no, {", ".join(f"{_t(c)} AS {c}" for c in [
    "JournalCode", "JournalLib", "EcritureNum", "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib",
    "PieceRef", "EcritureLib", "EcritureLet", "Idevise"])}
FROM distinct_lines"""

PARSE_AMOUNTS = f"""WITH {_LINES}
SELECT delivery_id, line_no, {_amt('Debit')} AS Debit, {_amt('Credit')} AS Credit, {_amt('Montantdevise')} AS Montantdevise
FROM distinct_lines"""

PARSE_DATES = f"""WITH {_LINES}
SELECT delivery_id, line_no, {_dt('EcritureDate')} AS EcritureDate, {_dt('PieceDate')} AS PieceDate,
       {_dt('DateLet')} AS DateLet, {_dt('ValidDate')} AS ValidDate
FROM distinct_lines"""

_ACC = f"coalesce({_t('CompteNum')}, '')"
ENRICH_ACCOUNTS = f"""WITH {_LINES}, a AS (SELECT delivery_id, line_no, {_ACC} AS a FROM distinct_lines)
SELECT delivery_id, line_no, a AS CompteNum,
       CASE WHEN substr(a, 1, 1) IN ('1','2','3','4','5','6','7','8') THEN substr(a, 1, 1) ELSE '?' END AS Racine,
       CASE substr(a, 1, 1) WHEN '1' THEN '1 - Capitaux' WHEN '2' THEN '2 - Immobilisations'
            WHEN '3' THEN '3 - Stocks et en-cours' WHEN '4' THEN '4 - Tiers' WHEN '5' THEN '5 - Financiers'
            WHEN '6' THEN '6 - Charges' WHEN '7' THEN '7 - Produits' WHEN '8' THEN '8 - Spéciaux'
            ELSE '? - Inconnu' END AS ClasseLib,
       CASE WHEN length(a) >= 2 THEN substr(a, 1, 2) ELSE '??' END AS Sous_Racine,
       CASE WHEN length(a) >= 3 THEN substr(a, 1, 3) ELSE '???' END AS Racine_3
FROM a"""

_MOIS = ("CASE month(d) WHEN 1 THEN '01-Janvier' WHEN 2 THEN '02-Février' WHEN 3 THEN '03-Mars' WHEN 4 THEN '04-Avril' "
         "WHEN 5 THEN '05-Mai' WHEN 6 THEN '06-Juin' WHEN 7 THEN '07-Juillet' WHEN 8 THEN '08-Août' "
         "WHEN 9 THEN '09-Septembre' WHEN 10 THEN '10-Octobre' WHEN 11 THEN '11-Novembre' WHEN 12 THEN '12-Décembre' "
         "ELSE '??-Inconnu' END")

ENRICH_CALENDAR = f"""WITH {_LINES}, x AS (SELECT delivery_id, line_no, {_dt('EcritureDate')} AS d FROM distinct_lines)
SELECT delivery_id, line_no, d AS EcritureDate, year(d)::INTEGER AS Annee, 'T' || quarter(d) AS Trimestre, {_MOIS} AS Mois
FROM x"""

ENRICH_BALANCES = f"""WITH {_LINES}, x AS (SELECT delivery_id, line_no, {_amt('Debit')} AS Debit, {_amt('Credit')} AS Credit FROM distinct_lines)
SELECT delivery_id, line_no, Debit, Credit, round(Debit - Credit, 2)::DECIMAL(18,2) AS Solde,
       round(Credit - Debit, 2)::DECIMAL(18,2) AS Montant,
       CASE WHEN Debit > Credit THEN 'D' WHEN Credit > Debit THEN 'C' ELSE '=' END AS Sens
FROM x"""

CONTROL_TOTALS_BY_DELIVERY = f"""WITH {_LINES},
x AS (SELECT delivery_id, {_t('JournalCode')} AS j, {_dt('EcritureDate')} AS e, {_amt('Debit')} AS d, {_amt('Credit')} AS c FROM distinct_lines)
SELECT delivery_id, count(*) AS lines, min(e) AS periode_min, max(e) AS periode_max,
       (count(DISTINCT j) + max(CASE WHEN j IS NULL THEN 1 ELSE 0 END)) AS nb_journaux,
       round(sum(d), 2)::DECIMAL(18,2) AS total_debit, round(sum(c), 2)::DECIMAL(18,2) AS total_credit,
       round(sum(d) - sum(c), 2)::DECIMAL(18,2) AS ecart_equilibre,
       round(sum(d) - sum(c), 2) = 0 AS balanced
FROM x GROUP BY delivery_id"""

BATCH_CONTROL_TOTALS = f"""WITH {_LINES},
x AS (SELECT l.delivery_id, d.batch_id, {_amt('l.Debit')} AS dd, {_amt('l.Credit')} AS cc FROM distinct_lines l JOIN deliveries d USING (delivery_id))
SELECT batch_id, count(DISTINCT delivery_id) AS files, count(*) AS lines,
       round(sum(dd), 2)::DECIMAL(18,2) AS total_debit, round(sum(cc), 2)::DECIMAL(18,2) AS total_credit,
       round(sum(dd) - sum(cc), 2)::DECIMAL(18,2) AS ecart_equilibre
FROM x GROUP BY batch_id"""

VOLUME_CLASS = f"""WITH {_LINES}
SELECT d.batch_id, count(*) AS lines,
       CASE WHEN count(*) > 1000000 THEN 'very high' WHEN count(*) >= 500000 THEN 'high' ELSE 'standard' END AS volume_class
FROM distinct_lines l JOIN deliveries d USING (delivery_id) GROUP BY d.batch_id"""

UNBALANCED_ENTRIES = f"""WITH {_LINES},
x AS (SELECT delivery_id, {_t('JournalCode')} AS JournalCode, {_t('EcritureNum')} AS EcritureNum,
             {_amt('Debit')} AS d, {_amt('Credit')} AS c FROM distinct_lines)
SELECT delivery_id, JournalCode, EcritureNum, count(*) AS lines, sum(d)::DECIMAL(20,6) AS debit,
       sum(c)::DECIMAL(20,6) AS credit, (sum(d) - sum(c))::DECIMAL(20,6) AS gap
FROM x GROUP BY delivery_id, JournalCode, EcritureNum HAVING sum(d) <> sum(c)"""

JOURNAL_SUMMARY = f"""WITH {_LINES},
x AS (SELECT delivery_id, {_t('JournalCode')} AS JournalCode, {_t('EcritureNum')} AS e,
             {_amt('Debit')} AS d, {_amt('Credit')} AS c FROM distinct_lines)
SELECT delivery_id, JournalCode, count(*) AS lines, count(DISTINCT e) AS entries,
       round(sum(d), 2)::DECIMAL(18,2) AS debit, round(sum(c), 2)::DECIMAL(18,2) AS credit
FROM x GROUP BY delivery_id, JournalCode"""

CONVERSION_LOSSES = f"""WITH {_LINES}
SELECT delivery_id,
       count(*) FILTER (WHERE NOT {_blank('Debit')} AND NOT {_ok_amt('Debit')}) AS debit_lost,
       count(*) FILTER (WHERE NOT {_blank('Credit')} AND NOT {_ok_amt('Credit')}) AS credit_lost,
       count(*) FILTER (WHERE NOT {_blank('Montantdevise')} AND NOT {_ok_amt('Montantdevise')}) AS montantdevise_lost,
       count(*) FILTER (WHERE NOT {_blank('EcritureDate')} AND {_dt('EcritureDate')} IS NULL) AS ecrituredate_lost,
       count(*) FILTER (WHERE NOT {_blank('PieceDate')} AND {_dt('PieceDate')} IS NULL) AS piecedate_lost,
       count(*) FILTER (WHERE NOT {_blank('DateLet')} AND {_dt('DateLet')} IS NULL) AS datelet_lost,
       count(*) FILTER (WHERE NOT {_blank('ValidDate')} AND {_dt('ValidDate')} IS NULL) AS validdate_lost
FROM distinct_lines GROUP BY delivery_id"""

FEED_REPEATS = """WITH d AS (SELECT DISTINCT * FROM fec_lines), r AS (SELECT delivery_id, count(*) AS rows FROM fec_lines GROUP BY 1),
dd AS (SELECT delivery_id, count(*) AS distinct_rows FROM d GROUP BY 1)
SELECT delivery_id, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM r JOIN dd USING (delivery_id)"""

MISSING_INPUTS = """SELECT delivery_id, batch_id, path FROM deliveries
WHERE delivery_id NOT IN (SELECT delivery_id FROM fec_files) AND delivery_id NOT IN (SELECT delivery_id FROM fec_lines)"""

BATCH_LABEL_CHECK = f"""WITH m AS ({MISSING_INPUTS}),
b AS (SELECT batch_id, count(*) AS files,
             count(*) FILTER (WHERE NOT {_blank('label')}) AS labelled,
             count(*) FILTER (WHERE delivery_id IN (SELECT delivery_id FROM m)) AS missing
      FROM deliveries GROUP BY batch_id)
SELECT batch_id, files, labelled, missing, (labelled = 0 OR labelled = files) AS labels_ok, missing = 0 AS inputs_ok FROM b"""

PERIOD_LABEL_FROM_NAME = f"WITH {_LABELS} SELECT delivery_id, period_label FROM periods"
SIREN_FROM_NAME = f"WITH {_LABELS} SELECT delivery_id, siren, declared_valid FROM sirens"
COMPANY_NAME_LOOKUP = f"WITH {_LABELS} SELECT delivery_id, siren, company_name FROM company"
COMPANY_PERIOD_LABELS = f"WITH {_LABELS} SELECT delivery_id, Entite, Exercice FROM cp_labels"

YEAR_LABEL_FROM_NAME = f"""WITH {_LABELS.split('periods AS')[0].strip().rstrip(',')},
years AS (SELECT delivery_id, coalesce(nullif(regexp_extract(stem, '(?:^|[^0-9])((?:19|20)[0-9]{{2}})(?:[^0-9]|$)', 1), ''),
                  'FEC_' || (position + 1)) AS label FROM names)
SELECT delivery_id, label FROM years"""

RESOLVE_BATCH_LABELS = f"""WITH {_LABELS.split('periods AS')[0].strip().rstrip(',')},
y AS (SELECT delivery_id, batch_id, label_mode, nullif({_t('label')}, '') AS explicit,
             coalesce(nullif(regexp_extract(stem, '(?:^|[^0-9])((?:19|20)[0-9]{{2}})(?:[^0-9]|$)', 1), ''),
                      'FEC_' || (position + 1)) AS derived FROM names),
b AS (SELECT batch_id, count(*) AS files, count(explicit) AS labelled FROM y GROUP BY batch_id)
SELECT delivery_id, batch_id, label_mode,
       CASE WHEN labelled = files THEN explicit WHEN labelled = 0 THEN derived END AS label,
       (labelled = 0 OR labelled = files) AS resolved
FROM y JOIN b USING (batch_id)"""

OUTPUT_BASE_NAME = f"""WITH {_LABELS.split('periods AS')[0].strip().rstrip(',')}
SELECT batch_id, count(*) AS files,
       CASE WHEN count(*) = 1 THEN min(stem) ELSE 'cumul_' || count(*) || '_FEC' END AS base_name
FROM names GROUP BY batch_id"""

LABELLED_STACK_SUMMARY = f"""WITH {_LINES}, r AS ({RESOLVE_BATCH_LABELS})
SELECT r.batch_id, r.label, count(DISTINCT l.delivery_id) AS files, count(*) AS lines
FROM distinct_lines l JOIN r USING (delivery_id) WHERE r.resolved GROUP BY r.batch_id, r.label"""

DISTINCT_PERIODS = f"""WITH {_LINES}, {_LABELS}
SELECT Exercice, count(DISTINCT l.delivery_id) AS deliveries, count(*) AS lines
FROM distinct_lines l LEFT JOIN cp_labels USING (delivery_id) GROUP BY Exercice"""

TRIAL_BALANCE = f"""WITH {_LINES}, {_LABELS},
x AS (SELECT delivery_id, {_t('CompteNum')} AS CompteNum, {_amt('Debit')} AS d, {_amt('Credit')} AS c FROM distinct_lines)
SELECT Entite, Exercice, CompteNum, count(*) AS lines, round(sum(d), 2)::DECIMAL(18,2) AS debit,
       round(sum(c), 2)::DECIMAL(18,2) AS credit, round(sum(d) - sum(c), 2)::DECIMAL(18,2) AS solde
FROM x LEFT JOIN cp_labels USING (delivery_id) GROUP BY Entite, Exercice, CompteNum"""

MONTHLY_CLASS_BALANCE = f"""WITH {_LINES}, {_LABELS},
x AS (SELECT delivery_id, {_dt('EcritureDate')} AS d, {_ACC} AS a, round({_amt('Debit')} - {_amt('Credit')}, 2) AS solde FROM distinct_lines),
y AS (SELECT delivery_id, {_MOIS} AS Mois,
             CASE substr(a, 1, 1) WHEN '1' THEN '1 - Capitaux' WHEN '2' THEN '2 - Immobilisations'
                  WHEN '3' THEN '3 - Stocks et en-cours' WHEN '4' THEN '4 - Tiers' WHEN '5' THEN '5 - Financiers'
                  WHEN '6' THEN '6 - Charges' WHEN '7' THEN '7 - Produits' WHEN '8' THEN '8 - Spéciaux'
                  ELSE '? - Inconnu' END AS ClasseLib, solde FROM x)
SELECT Entite, Exercice, Mois, ClasseLib, round(sum(solde), 2)::DECIMAL(18,2) AS solde, count(*) AS lines
FROM y LEFT JOIN cp_labels USING (delivery_id) GROUP BY Entite, Exercice, Mois, ClasseLib"""

SECTOR_BENCHMARK = f"""WITH {_LINES}, {_LABELS},
w AS (SELECT l.delivery_id, substr(coalesce({_t('l.CompteNum')}, ''), 1, 1) AS r, coalesce({_t('l.CompteNum')}, '') AS acc,
             {_amt('l.Debit')} AS d, {_amt('l.Credit')} AS c FROM distinct_lines l),
s AS (SELECT w.*, cp.Exercice, co.siren, co.activite_principale FROM w
      LEFT JOIN cp_labels cp USING (delivery_id) LEFT JOIN company co USING (delivery_id)
      WHERE r IN ('6', '7') AND co.activite_principale IS NOT NULL),
g AS (SELECT activite_principale, Exercice, count(DISTINCT siren) AS companies,
             sum(CASE WHEN r = '7' THEN c - d ELSE 0 END) AS p, sum(CASE WHEN r = '6' THEN d - c ELSE 0 END) AS ch,
             sum(CASE WHEN starts_with(acc, '627') THEN d - c ELSE 0 END) AS bank
      FROM s GROUP BY activite_principale, Exercice)
SELECT activite_principale, Exercice, companies, round(p, 2)::DECIMAL(18,2) AS Produits, round(ch, 2)::DECIMAL(18,2) AS Charges,
       CASE WHEN ch <> 0 THEN bank::DOUBLE / ch::DOUBLE END AS bank_fee_share
FROM g"""

ENTRIES_OUTSIDE_PERIOD = f"""WITH {_LINES}, {_LABELS},
b AS (SELECT delivery_id,
             CASE WHEN length(period_label) = 4 THEN make_date(period_label::INT, 1, 1)
                  ELSE last_day(make_date(substr(period_label, 4, 4)::INT - 1, substr(period_label, 1, 2)::INT, 1)) + 1 END AS period_start,
             CASE WHEN length(period_label) = 4 THEN make_date(period_label::INT, 12, 31)
                  ELSE last_day(make_date(substr(period_label, 4, 4)::INT, substr(period_label, 1, 2)::INT, 1)) END AS period_end
      FROM periods WHERE period_label IS NOT NULL),
x AS (SELECT delivery_id, line_no, {_dt('EcritureDate')} AS EcritureDate FROM distinct_lines)
SELECT delivery_id, line_no, EcritureDate, period_start, period_end FROM x JOIN b USING (delivery_id)
WHERE EcritureDate < period_start OR EcritureDate > period_end"""

COLUMN_WIDTH_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(max(length({c})), 0)::INTEGER AS max_length, "
    f"least(coalesce(max(length({c})), 0), 40)::INTEGER AS width FROM fec_lines"
    for c in ["JournalCode", "JournalLib", "EcritureNum", "EcritureDate", "CompteNum", "CompteLib", "CompAuxNum",
              "CompAuxLib", "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit", "EcritureLet", "DateLet",
              "ValidDate", "Montantdevise", "Idevise"]
)

UNKNOWN_ACCOUNTS = f"""WITH {_LINES}, x AS (SELECT delivery_id, {_ACC} AS a FROM distinct_lines)
SELECT delivery_id, count(*) AS lines,
       count(*) FILTER (WHERE substr(a, 1, 1) NOT IN ('1','2','3','4','5','6','7','8')) AS unknown,
       coalesce(list_sort(list(DISTINCT a) FILTER (WHERE substr(a, 1, 1) NOT IN ('1','2','3','4','5','6','7','8'))), []) AS accounts
FROM x GROUP BY delivery_id"""

DUPLICATE_LINES = """WITH d AS (SELECT DISTINCT * FROM fec_lines)
SELECT delivery_id, min(line_no) AS first_line, count(*) AS copies, list_sort(list(line_no)) AS line_nos
FROM d GROUP BY delivery_id, JournalCode, JournalLib, EcritureNum, EcritureDate, CompteNum, CompteLib, CompAuxNum,
  CompAuxLib, PieceRef, PieceDate, EcritureLib, Debit, Credit, EcritureLet, DateLet, ValidDate, Montantdevise, Idevise
HAVING count(*) >= 2"""


# Typed and enriched lines ------------------------------------------------------------------------

_TEXT = ["JournalCode", "JournalLib", "EcritureNum", "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib",
         "PieceRef", "EcritureLib", "EcritureLet", "Idevise"]
_NORM = ["JournalCode", "JournalLib", "EcritureNum", "EcritureDate", "CompteNum", "CompteLib", "CompAuxNum",
         "CompAuxLib", "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit", "EcritureLet", "DateLet",
         "ValidDate", "Montantdevise", "Idevise"]


def _typed(c: str) -> str:
    if c in _TEXT:
        return f"{_t(c)} AS {c}"
    if c in ("Debit", "Credit", "Montantdevise"):
        return f"{_amt(c)} AS {c}"
    return f"{_dt(c)} AS {c}"


TYPED_LINES = f"""WITH {_LINES}
SELECT delivery_id, line_no, path, {", ".join(_typed(c) for c in _NORM)} FROM distinct_lines"""

_CLASSES = ("CASE substr(coalesce(CompteNum, ''), 1, 1) WHEN '1' THEN '1 - Capitaux' WHEN '2' THEN '2 - Immobilisations' "
            "WHEN '3' THEN '3 - Stocks et en-cours' WHEN '4' THEN '4 - Tiers' WHEN '5' THEN '5 - Financiers' "
            "WHEN '6' THEN '6 - Charges' WHEN '7' THEN '7 - Produits' WHEN '8' THEN '8 - Spéciaux' ELSE '? - Inconnu' END")


def _enriched(typed: str, entite: str, exercice: str) -> str:
    a = "coalesce(CompteNum, '')"
    return f"""SELECT delivery_id, line_no, {entite} AS Entite, {exercice} AS Exercice,
  CASE WHEN substr({a}, 1, 1) IN ('1','2','3','4','5','6','7','8') THEN substr({a}, 1, 1) ELSE '?' END AS Racine,
  {_CLASSES} AS ClasseLib,
  CASE WHEN length({a}) >= 2 THEN substr({a}, 1, 2) ELSE '??' END AS Sous_Racine,
  CASE WHEN length({a}) >= 3 THEN substr({a}, 1, 3) ELSE '???' END AS Racine_3,
  year(EcritureDate)::INTEGER AS Annee, 'T' || quarter(EcritureDate) AS Trimestre,
  {_MOIS.replace('month(d)', 'month(EcritureDate)')} AS Mois,
  JournalCode, JournalLib, EcritureNum, EcritureDate, CompteNum, CompteLib, CompAuxNum, CompAuxLib, PieceRef,
  PieceDate, EcritureLib, Debit, Credit, round(Debit - Credit, 2)::DECIMAL(18,2) AS Solde,
  round(Credit - Debit, 2)::DECIMAL(18,2) AS Montant,
  CASE WHEN Debit > Credit THEN 'D' WHEN Credit > Debit THEN 'C' ELSE '=' END AS Sens,
  EcritureLet, DateLet, ValidDate, Montantdevise, Idevise
FROM {typed}"""


ENRICH_LEDGER = f"""WITH {_LINES}, typed AS (SELECT delivery_id, line_no, {", ".join(_typed(c) for c in _NORM)} FROM distinct_lines)
{_enriched("typed", "NULL::VARCHAR", "NULL::VARCHAR")}"""

_SPLIT_LINES = f"""{_LINES}, r AS ({RESOLVE_BATCH_LABELS}),
typed AS (SELECT l.delivery_id, l.line_no, r.label_mode, r.label, {", ".join(_typed(c) for c in _NORM)}
          FROM distinct_lines l JOIN r ON r.delivery_id = l.delivery_id AND r.resolved)"""

INGEST_SPLIT_LINES = f"""WITH {_SPLIT_LINES}
{_enriched("typed", "CASE WHEN label_mode = 'entite' THEN label END", "CASE WHEN label_mode = 'exercice' THEN label END")}"""

WRITE_ENRICHED_PARQUET = INGEST_SPLIT_LINES

WAREHOUSE_LATEST_DELIVERY_MERGE = f"""WITH {_SPLIT_LINES},
cand AS (SELECT delivery_id, path, uploaded_at FROM deliveries WHERE delivery_id IN (SELECT delivery_id FROM fec_lines)),
win AS (SELECT path, max_by(delivery_id, (uploaded_at, delivery_id)) AS delivery_id FROM cand GROUP BY path),
e AS ({_enriched("typed", "CASE WHEN label_mode = 'entite' THEN label END", "CASE WHEN label_mode = 'exercice' THEN label END")})
SELECT * FROM e WHERE delivery_id IN (SELECT delivery_id FROM win)"""

STREAM_CONTROL_TOTALS = f"""SELECT delivery_id, lines, total_debit, total_credit, ecart_equilibre FROM ({CONTROL_TOTALS_BY_DELIVERY})"""

TOP_ACCOUNTS_BY_LINES = f"""WITH c AS (SELECT {_t('CompteNum')} AS CompteNum, count(*) AS lines FROM fec_lines
                 WHERE CompteNum IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY lines DESC, CompteNum ASC))::INTEGER AS rank, CompteNum, lines
FROM c ORDER BY lines DESC, CompteNum ASC LIMIT 10"""

ROW_TRANCHES = """WITH d AS (SELECT DISTINCT delivery_id, line_no FROM fec_lines)
SELECT delivery_id, line_no,
       'Tranche_' || (floor((row_number() OVER (ORDER BY delivery_id, line_no) - 1) / 900000) + 1)::BIGINT AS tranche
FROM d"""

SHEET_ASSIGNMENT = f"""WITH {_LABELS},
d AS (SELECT DISTINCT delivery_id, line_no FROM fec_lines),
x AS (SELECT d.delivery_id, d.line_no, cp.Exercice, coalesce(cp.Exercice, 'null') AS v, dl.batch_id, dl.position
      FROM d LEFT JOIN cp_labels cp USING (delivery_id) LEFT JOIN deliveries dl USING (delivery_id)),
y AS (SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY v) AS pn,
             row_number() OVER (PARTITION BY v ORDER BY batch_id NULLS FIRST, position NULLS FIRST, delivery_id, line_no) AS k
      FROM x)
SELECT delivery_id, line_no, Exercice,
       left(CASE WHEN total <= 1000000 THEN 'FEC_enrichi' WHEN pn <= 1000000 THEN 'Exercice_' || v
                 ELSE 'Exercice_' || v || '_' || (floor((k - 1) / 900000) + 1)::BIGINT END, 31) AS sheet_name
FROM y"""

COMPANY_RATIO_OUTLIERS = f"""WITH {_LINES}, {_LABELS},
w AS (SELECT delivery_id, substr(coalesce({_t('CompteNum')}, ''), 1, 1) AS r, coalesce({_t('CompteNum')}, '') AS acc,
             {_amt('Debit')} AS d, {_amt('Credit')} AS c FROM distinct_lines),
s AS (SELECT co.siren, cp.Exercice, co.activite_principale,
             sum(CASE WHEN r IN ('6', '7') AND (starts_with(acc, '641') OR starts_with(acc, '645')) THEN d - c ELSE 0 END) AS payroll,
             sum(CASE WHEN r = '7' THEN c - d ELSE 0 END) AS income
      FROM w LEFT JOIN cp_labels cp USING (delivery_id) LEFT JOIN company co USING (delivery_id)
      WHERE co.activite_principale IS NOT NULL AND cp.Exercice IS NOT NULL
      GROUP BY co.siren, cp.Exercice, co.activite_principale HAVING sum(CASE WHEN r = '7' THEN c - d ELSE 0 END) > 0),
q AS (SELECT siren, Exercice, activite_principale, payroll::DOUBLE / income::DOUBLE AS payroll_ratio FROM s)
SELECT siren, Exercice, activite_principale, payroll_ratio,
       CASE WHEN stddev_pop(payroll_ratio) OVER g <> 0
            THEN (payroll_ratio - avg(payroll_ratio) OVER g) / stddev_pop(payroll_ratio) OVER g END AS z_score
FROM q WINDOW g AS (PARTITION BY activite_principale, Exercice)"""

FILE_DIGESTS = """SELECT delivery_id, path, regexp_extract(path, '[^/]*$') AS file_name,
       round(length::DECIMAL(20,0) / 1048576, 2)::DECIMAL(12,2) AS size_mb, sha256(content) AS sha256
FROM fec_files"""

IDENTICAL_FILES = """WITH d AS (SELECT delivery_id, path, sha256(content) AS sha256 FROM fec_files)
SELECT sha256, count(*) AS copies, list(delivery_id ORDER BY delivery_id) AS delivery_ids,
       list(path ORDER BY delivery_id) AS paths
FROM d GROUP BY sha256 HAVING count(*) >= 2"""

_POSTED = """o AS (SELECT o_orderkey AS k, o_custkey, o_totalprice::DECIMAL(18,2) AS net, o_orderdate::DATE AS d
      FROM orders WHERE o_totalprice IS NOT NULL AND o_custkey IS NOT NULL),
reg AS (SELECT c.c_custkey, r.r_name FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
        LEFT JOIN region r ON r.r_regionkey = n.n_regionkey),
p AS (SELECT o.*, reg.r_name AS Entite, round(net * 0.20, 2)::DECIMAL(18,2) AS vat,
             '411' || lpad((o_custkey % 199 + 1)::VARCHAR, 6, '0') AS cli,
             '401' || lpad((o_custkey % 149 + 1)::VARCHAR, 6, '0') AS sup
      FROM o LEFT JOIN reg ON reg.c_custkey = o.o_custkey),
lines AS (
  SELECT k, 1 AS line, 'VTE' AS j, cli AS acc, net + vat AS dr, 0 AS cr, Entite, d FROM p WHERE k % 100 < 40
  UNION ALL SELECT k, 2, 'VTE', '707000', 0, net, Entite, d FROM p WHERE k % 100 < 40
  UNION ALL SELECT k, 3, 'VTE', '445710', 0, vat, Entite, d FROM p WHERE k % 100 < 40
  UNION ALL SELECT k, 1, 'ACH', '607000', net, 0, Entite, d FROM p WHERE k % 100 >= 40 AND k % 100 < 75
  UNION ALL SELECT k, 2, 'ACH', '445660', vat, 0, Entite, d FROM p WHERE k % 100 >= 40 AND k % 100 < 75
  UNION ALL SELECT k, 3, 'ACH', sup, 0, net + vat, Entite, d FROM p WHERE k % 100 >= 40 AND k % 100 < 75
  UNION ALL SELECT k, 1, 'BNQ', CASE WHEN k % 2 = 0 THEN '512100' ELSE sup END, net, 0, Entite, d FROM p WHERE k % 100 >= 75
  UNION ALL SELECT k, 2, 'BNQ', CASE WHEN k % 2 = 0 THEN cli ELSE '512100' END, 0, net, Entite, d FROM p WHERE k % 100 >= 75),
posted AS (SELECT k::VARCHAR AS EcritureNum, line::INTEGER AS line, Entite, year(d)::VARCHAR AS Exercice, j AS JournalCode,
                  d AS EcritureDate, acc AS CompteNum, dr::DECIMAL(18,2) AS Debit, cr::DECIMAL(18,2) AS Credit FROM lines)"""

POST_ORDERS_TO_LEDGER = f"WITH {_POSTED} SELECT * FROM posted"

PNL_POSTED_ORDERS = f"""WITH {_POSTED}
SELECT Entite, Exercice,
       sum(CASE WHEN CompteNum LIKE '7%' THEN Credit - Debit ELSE 0 END)::DECIMAL(18,2) AS Produits,
       sum(CASE WHEN CompteNum LIKE '6%' THEN Debit - Credit ELSE 0 END)::DECIMAL(18,2) AS Charges,
       (sum(CASE WHEN CompteNum LIKE '7%' THEN Credit - Debit ELSE 0 END)
        - sum(CASE WHEN CompteNum LIKE '6%' THEN Debit - Credit ELSE 0 END))::DECIMAL(18,2) AS Resultat
FROM posted WHERE CompteNum LIKE '6%' OR CompteNum LIKE '7%' GROUP BY Entite, Exercice"""

POSTING_BALANCE_CHECK = f"""WITH {_POSTED}
SELECT Entite, Exercice, count(DISTINCT EcritureNum) AS entries, count(*) AS lines,
       sum(Debit)::DECIMAL(18,2) AS total_debit, sum(Credit)::DECIMAL(18,2) AS total_credit,
       (sum(Debit) - sum(Credit))::DECIMAL(18,2) AS ecart_equilibre
FROM posted GROUP BY Entite, Exercice"""

POSTED_LEDGER_ROUNDTRIP = f"""WITH {_POSTED}
SELECT EcritureNum, line, JournalCode, EcritureDate, CompteNum, Debit::DECIMAL(20,6) AS Debit, Credit::DECIMAL(20,6) AS Credit
FROM posted"""


def _euro(x: str) -> str:
    a = f"abs({x})"
    sign = f"CASE WHEN {x} >= 0 THEN '+' ELSE '−' END"
    body = (f"CASE WHEN {a} >= 1000000 THEN printf('%.2f', round({a} / 1000000, 2)) || ' M€' "
            f"WHEN {a} >= 1000 THEN replace(format('{{:,.0f}}', round_even({a}, 0)::DOUBLE), ',', ' ') || ' €' "
            f"ELSE printf('%.2f', {a}) || ' €' END")
    return f"({sign} || {body})"


PNL_CARDS = f"""WITH p AS ({PNL_BY_COMPANY_PERIOD})
SELECT Entite, Exercice,
       CASE WHEN nullif(Entite, '') IS NULL AND nullif(Exercice, '') IS NULL THEN 'Global'
            ELSE concat_ws(' — ', nullif(Entite, ''), 'Exercice ' || nullif(Exercice, '')) END AS heading,
       {_euro('Produits')} AS produits_text, {_euro('Charges')} AS charges_text, {_euro('Resultat')} AS resultat_text,
       Resultat >= 0 AS profit
FROM p"""

RAW_LEDGER_TEXT = f"""WITH {_POSTED},
lab AS (SELECT * FROM (VALUES ('VTE', 'Ventes'), ('ACH', 'Achats'), ('BNQ', 'Banque')) t(j, lib))
SELECT EcritureNum, line, JournalCode, strftime(EcritureDate, '%Y%m%d') AS EcritureDate, CompteNum,
       replace(Debit::VARCHAR, '.', ',') AS Debit, replace(Credit::VARCHAR, '.', ',') AS Credit,
       JournalCode || '-' || EcritureNum AS PieceRef, lab.lib || ' commande ' || EcritureNum AS EcritureLib
FROM posted LEFT JOIN lab ON lab.j = posted.JournalCode"""
