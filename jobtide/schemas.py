"""Schemas for files and tables.

Schemas are always explicit: inference would turn the commune code ``01039`` into a number.
Data columns keep the French names that are familiar to their users.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def text_columns(*names: str) -> dict[str, str]:
    """Build a schema of string columns with the given names."""
    return dict.fromkeys(names, "string")


FINGERPRINT = "binary"

AGENCY_OFFER = text_columns(
    "rome_code",
    "code_naf",
    "type_contrat",
    "lieu_travail",
    "intitule",
    "entreprise",
    "date_creation",
    "salaire",
    "description",
)

AGENCY_TABLE = {
    "code_rome": "string",
    "code_naf": "string",
    "code_contrat": "string",
    "code_commune": "string",
    "intitule": "string",
    "nom_entreprise": "string",
    "date_creation": "date",
    "salaire": "string",
    "description_": "string",
}

BOARD_OFFER = text_columns(
    "title",
    "company",
    "location_name",
    "category",
    "description",
    "created",
    "salary_max",
    "salary_min",
    "contract_type",
    "longitude",
    "latitude",
)

BOARD_OFFER_TYPED = BOARD_OFFER | dict.fromkeys(
    ("salary_max", "salary_min", "longitude", "latitude"), "double"
)

BOARD_TABLE = {
    "titre": "string",
    "description": "string",
    "secteur": "string",
    "entreprise": "string",
    "code_postal": "int",
    "type_contrat": "string",
    "salaire_min": "float",
    "salaire_max": "float",
    "date_creation": "date",
}

UNIFIED_OFFER = {
    "feed": "string",
    "offer_id": "bigint",
    "titre": "string",
    "entreprise": "string",
    "type_contrat": "string",
    "code_postal": "int",
    "date_creation": "date",
    "salaire_min": "double",
    "salaire_max": "double",
}

AGENCY_REPORTING = {
    **text_columns(
        "code_rome", "metier", "code_naf", "secteur", "code_contrat", "contrat"
    ),
    **text_columns("code_commune", "ville"),
    "code_postal": "int",
    **text_columns("code_departement", "intitule", "nom_entreprise"),
    "date_creation": "date",
}

PAYLOAD = text_columns("indicator", "payload")

LINE_ORIGIN = {
    "line_id": "bigint",
    "run_date": "date",
    "file_id": "bigint",
    "landed_at": "timestamp_ntz",
}

_ATTEMPT = {
    "page_no": "int",
    "attempt_no": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

AGENCY_RESPONSE = {
    "crawl_id": "bigint",
    "code_contrat": "string",
    "code_rome": "string",
} | _ATTEMPT

BOARD_RESPONSE = {"crawl_id": "bigint", "category_tag": "string"} | _ATTEMPT

CODE_LIST = {"entry_no": "bigint"} | text_columns("code", "libelle")

COMMUNE_LIST = {"entry_no": "bigint"} | text_columns(
    "code", "code_postal", "libelle", "code_departement"
)

LIST_DOWNLOAD = {
    "download_id": "bigint",
    "list_name": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

POSTAL_DIRECTORY = {
    "code_commune": "string",
    "nom_de_la_commune": "string",
    "code_postal": "string",
    "lieu_dit": "string",
    "longitude": "double",
    "latitude": "double",
}
