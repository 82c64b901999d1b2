"""Column names, labels and limits of the statutory ledger layout."""

from __future__ import annotations

# The 18 columns of the statutory ledger file, in the order of the norm.
NORM_COLUMNS = [
    "JournalCode", "JournalLib", "EcritureNum", "EcritureDate",
    "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib",
    "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit",
    "EcritureLet", "DateLet", "ValidDate", "Montantdevise", "Idevise",
]

# Columns a file cannot be processed without.
CRITICAL_COLUMNS = ["CompteNum", "EcritureDate", "Debit", "Credit"]

# Typing groups of the norm columns.
TEXT_COLUMNS = [
    "JournalCode", "JournalLib", "EcritureNum", "CompteNum", "CompteLib",
    "CompAuxNum", "CompAuxLib", "PieceRef", "EcritureLib", "EcritureLet", "Idevise",
]
AMOUNT_COLUMNS = ["Debit", "Credit", "Montantdevise"]
DATE_COLUMNS = ["EcritureDate", "PieceDate", "DateLet", "ValidDate"]

# Identity of a line: the delivery it came with and its physical line number.
LINE_KEY = ["delivery_id", "line_no"]

# Account class labels by first digit of the account number.
CLASS_LABELS = {
    "1": "1 - Capitaux",
    "2": "2 - Immobilisations",
    "3": "3 - Stocks et en-cours",
    "4": "4 - Tiers",
    "5": "5 - Financiers",
    "6": "6 - Charges",
    "7": "7 - Produits",
    "8": "8 - Spéciaux",
}
UNKNOWN_CLASS = "?"
UNKNOWN_CLASS_LABEL = "? - Inconnu"

# Month labels by month number.
MONTH_LABELS = {
    1: "01-Janvier", 2: "02-Février", 3: "03-Mars", 4: "04-Avril",
    5: "05-Mai", 6: "06-Juin", 7: "07-Juillet", 8: "08-Août",
    9: "09-Septembre", 10: "10-Octobre", 11: "11-Novembre", 12: "12-Décembre",
}
UNKNOWN_MONTH_LABEL = "??-Inconnu"

# Order of the enriched ledger's columns; columns not listed follow in their own order.
ENRICHED_ORDER = [
    "Entite", "Exercice", "Racine", "ClasseLib", "Sous_Racine", "Racine_3",
    "Annee", "Trimestre", "Mois", "JournalCode", "JournalLib", "EcritureNum",
    "EcritureDate", "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib",
    "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit", "Solde",
    "Montant", "Sens", "EcritureLet", "DateLet", "ValidDate", "Montantdevise",
    "Idevise",
]

# Decimal types: raw amounts keep 6 places, reported amounts 2.
AMOUNT_TYPE = "decimal(20,6)"
MONEY_TYPE = "decimal(18,2)"

# Volume limits of the output layer.
HIGH_VOLUME_ROWS = 500_000
VERY_HIGH_VOLUME_ROWS = 1_000_000
SHEET_ROW_LIMIT = 1_000_000
SHEET_SLICE_ROWS = 900_000
SHEET_NAME_MAX = 31
COLUMN_WIDTH_CAP = 40

# Candidate encodings and separators, in the order detection tries them.
ENCODINGS = ["utf-8", "utf-16", "cp1252", "iso-8859-1"]
SEPARATORS = ["\t", "|", ";"]

# Step names of the transformation log.
STEP_DESCRIPTIONS = {
    "lecture_fec": "Lecture du fichier FEC",
    "lecture_fec_multi": "Lecture de plusieurs fichiers FEC",
    "cumul_fec": "Cumul des fichiers avec colonne de libellé",
    "ajout_entite": "Ajout de la colonne Entite",
    "ajout_racine": "Ajout de la classe de compte (Racine)",
    "ajout_classe_lib": "Ajout du libellé de classe",
    "ajout_sous_racine": "Ajout des racines à 2 et 3 caractères",
    "ajout_decoupages_temporels": "Ajout de l'année, du trimestre et du mois",
    "calcul_solde": "Calcul du solde et du montant signés",
    "calcul_sens": "Calcul du sens débit/crédit",
    "reorganisation_colonnes": "Réorganisation des colonnes",
    "export_donnees": "Export des données",
    "enrichissement": "Enrichissement du grand livre",
    "export": "Écriture du grand livre enrichi",
}
ENRICH_STEPS = [
    "ajout_racine", "ajout_classe_lib", "ajout_sous_racine",
    "ajout_decoupages_temporels", "calcul_solde", "calcul_sens",
    "reorganisation_colonnes", "export_donnees",
]
