"""Column names, declared types and output column orders.

The four published tables keep their French column names: they are the public
interface that analysts reopen with ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# School directory: (raw French header title, column name, Spark type), in file order.
# The three misspelt names (coordonne_x_ecole, coordonne_y_ecole, localisaion) are
# the established column names of the directory table and are kept as they are.
SCHOOL_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("Code établissement", "code_etablissement", T.StringType()),
    ("Appellation officielle", "appellation_officielle", T.StringType()),
    ("Dénomination principale", "denomination_principale", T.StringType()),
    ("Patronyme uai", "patronyme_uai", T.StringType()),
    ("Secteur Public/Privé", "secteur_public_prive", T.StringType()),
    ("Adresse", "adresse", T.StringType()),
    ("Lieu dit", "lieudit", T.StringType()),
    ("Boite postale", "boite_postale", T.StringType()),
    ("Code postal", "code_postal_ecole", T.IntegerType()),
    ("Localite d'acheminement", "localite_acheminement", T.StringType()),
    ("Commune", "commune", T.StringType()),
    ("Coordonnee X", "coordonne_x_ecole", T.DoubleType()),
    ("Coordonnee Y", "coordonne_y_ecole", T.DoubleType()),
    ("EPSG", "epsg", T.StringType()),
    ("Latitude", "latitude_ecole", T.DoubleType()),
    ("Longitude", "longitude_ecole", T.DoubleType()),
    ("Qualité d'appariement", "qualite_appariement", T.StringType()),
    ("Localisation", "localisaion", T.StringType()),
    ("Code nature", "code_nature_ecole", T.IntegerType()),
    ("Nature", "nature_ecole", T.StringType()),
    ("Code état établissement", "code_etat_etablissement", T.IntegerType()),
    ("Etat établissement", "etat_etablissement", T.StringType()),
    ("Code département", "code_departement", T.StringType()),
    ("Code région", "code_region", T.IntegerType()),
    ("Code académie", "code_academie", T.IntegerType()),
    ("Code commune", "code_commune", T.StringType()),
    ("Département", "departement", T.StringType()),
    ("Région", "region", T.StringType()),
    ("Académie", "academie", T.StringType()),
    ("Position", "position", T.StringType()),
    ("secteur_prive_code_type_contrat", "secteur_prive_code_type_contrat", T.IntegerType()),
    ("secteur_prive_libelle_type_contrat", "secteur_prive_libelle_type_contrat", T.StringType()),
]

SCHOOL_HEADER_TO_COLUMN: dict[str, str] = {title: name for title, name, _ in SCHOOL_COLUMNS}
SCHOOL_TYPES: dict[str, T.DataType] = {name: dtype for _, name, dtype in SCHOOL_COLUMNS}
SCHOOL_COLUMN_NAMES: list[str] = [name for _, name, _ in SCHOOL_COLUMNS]

# Header titles a raw school file must carry for the job to run.
REQUIRED_SCHOOL_TITLES: list[str] = [
    "Code établissement",
    "Appellation officielle",
    "Secteur Public/Privé",
    "Code postal",
    "Latitude",
    "Longitude",
    "Code nature",
    "Région",
]

# Sales register: column name and Spark type, in file order.
SALES_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id_mutation", T.StringType()),
    ("date_mutation", T.TimestampType()),
    ("numero_disposition", T.IntegerType()),
    ("nature_mutation", T.StringType()),
    ("valeur_fonciere", T.DoubleType()),
    ("adresse_numero", T.IntegerType()),
    ("adresse_suffixe", T.StringType()),
    ("adresse_nom_voie", T.StringType()),
    ("adresse_code_voie", T.StringType()),
    ("code_postal", T.IntegerType()),
    ("code_commune", T.StringType()),
    ("nom_commune", T.StringType()),
    ("code_departement", T.StringType()),
    ("ancien_code_commune", T.IntegerType()),
    ("ancien_nom_commune", T.StringType()),
    ("id_parcelle", T.StringType()),
    ("ancien_id_parcelle", T.StringType()),
    ("numero_volume", T.StringType()),
    ("lot1_numero", T.StringType()),
    ("lot1_surface_carrez", T.DoubleType()),
    ("lot2_numero", T.StringType()),
    ("lot2_surface_carrez", T.DoubleType()),
    ("lot3_numero", T.StringType()),
    ("lot3_surface_carrez", T.DoubleType()),
    ("lot4_numero", T.IntegerType()),
    ("lot4_surface_carrez", T.DoubleType()),
    ("lot5_numero", T.IntegerType()),
    ("lot5_surface_carrez", T.DoubleType()),
    ("nombre_lots", T.IntegerType()),
    ("code_type_local", T.IntegerType()),
    ("type_local", T.StringType()),
    ("surface_reelle_bati", T.IntegerType()),
    ("nombre_pieces_principales", T.IntegerType()),
    ("code_nature_culture", T.StringType()),
    ("nature_culture", T.StringType()),
    ("code_nature_culture_speciale", T.StringType()),
    ("nature_culture_speciale", T.StringType()),
    ("surface_terrain", T.IntegerType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
]

SALES_TYPES: dict[str, T.DataType] = dict(SALES_COLUMNS)
SALES_COLUMN_NAMES: list[str] = [name for name, _ in SALES_COLUMNS]

# The sales coordinates are suffixed so they stay distinct from the schools' after a join.
SALES_RENAMES: dict[str, str] = {"longitude": "longitude_log", "latitude": "latitude_log"}

# Output column orders of the four published tables.
SCHOOLS_OUT = [
    "code_etablissement",
    "appellation_officielle",
    "code_postal_ecole",
    "secteur_public_prive",
    "degre_etude",
    "longitude_ecole",
    "latitude_ecole",
]

HOMES_OUT = [
    "id_parcelle",
    "longitude_log",
    "latitude_log",
    "type_local",
    "adresse_numero",
    "adresse_suffixe",
    "adresse_nom_voie",
    "code_postal",
    "nom_commune",
    "valeur_fonciere",
    "surface_fonciere",
    "prix_metre_carre",
]

HOME_PAIR_COLUMNS = [c for c in HOMES_OUT if c not in ("longitude_log", "latitude_log")]
SCHOOL_PAIR_COLUMNS = [
    "code_etablissement",
    "appellation_officielle",
    "code_postal_ecole",
    "secteur_public_prive",
    "degre_etude",
]
PAIRS_OUT = HOME_PAIR_COLUMNS + SCHOOL_PAIR_COLUMNS + ["distance"]

PRICES_OUT = [
    "code_etablissement",
    "moyenne_tarifs",
    "appellation_officielle",
    "code_postal_ecole",
    "secteur_public_prive",
    "degre_etude",
    "longitude_ecole",
    "latitude_ecole",
]

# Names of the four published tables, in the order the job writes them.
TABLE_SCHOOLS = "data_ecoles"
TABLE_HOMES = "data_log"
TABLE_PAIRS = "data_cross"
TABLE_PRICES = "data_tarifs"
# Beside them, the lines of school files that can't be read.
TABLE_REJECTED = "quarantaine_ecoles"
PUBLISHED_TABLES = [TABLE_SCHOOLS, TABLE_HOMES, TABLE_PAIRS, TABLE_PRICES]
PUBLISHED_COLUMNS = {
    TABLE_SCHOOLS: SCHOOLS_OUT,
    TABLE_HOMES: HOMES_OUT,
    TABLE_PAIRS: PAIRS_OUT,
    TABLE_PRICES: PRICES_OUT,
}
