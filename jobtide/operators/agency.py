"""Transform the employment agency's search responses into rows of the offer table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import cache_per_context
from jobtide.functions.parsing import parse_iso_date
from jobtide.functions.salary import build_salary_text
from jobtide.functions.text import (
    any_of,
    blank_to_null,
    fingerprint,
    longer_than,
    contains_any_term,
)
from jobtide.operators import identity, paging
from jobtide.operators.identity import Columns
from jobtide.operators.joins import join_lookup
from jobtide.schemas import AGENCY_OFFER, AGENCY_TABLE

SERVICE = paging.SearchService(
    search_columns=("code_contrat", "code_rome"),
    results_key="resultats",
    page_size=150,
    max_pages=21,
)

# Placeholders for missing values. Both codes have matching rows in the dimension tables.
NO_EMPLOYER = "NoName"
NO_COMMUNE = "00000"
NO_INDUSTRY = "00.00X"
DEFAULT_SALARY = "39800"

DEFAULTS = {
    "code_naf": NO_INDUSTRY,
    "lieu_travail": NO_COMMUNE,
    "entreprise": NO_EMPLOYER,
    "salaire": DEFAULT_SALARY,
}

# Maximum lengths of the offer table's text columns, in code points.
MAX_LENGTHS = {
    "rome_code": 5,
    "code_naf": 6,
    "type_contrat": 3,
    "lieu_travail": 5,
    "intitule": 500,
    "entreprise": 1000,
    "salaire": 1000,
    "description": 10000,
}

# Search terms and occupation codes that identify data engineer offers.
DATA_ENGINEER_TERMS = ("data engineer", "ingénieur data")
DATA_ENGINEER_CODES = ("M1811",)

# Possible load outcomes for a cleaned row.
LOADED = "loaded"
REJECTED = "rejected"
HELD_BACK = "held_back"

TABLE_NAMES = dict(zip(AGENCY_OFFER, AGENCY_TABLE, strict=True))
"""Mapping from file column names to offer table column names."""

_OFFER_TYPE = """struct<
    romeCode: string,
    codeNAF: string,
    typeContrat: string,
    lieuTravail: struct<commune: string>,
    intitule: string,
    entreprise: struct<nom: string>,
    dateCreation: string,
    salaire: struct<libelle: string, commentaire: string, complement1: string, complement2: string>,
    description: string
>"""
_SALARY_FIELDS = ("libelle", "commentaire", "complement1", "complement2")


def extract(responses: DataFrame, *, mark_missing_salary: bool = True) -> DataFrame:
    """Extract one raw row per offer from the retained result pages, including duplicates.

    If ``mark_missing_salary`` is false, a missing salary stays null and later gets the default.
    """
    offer = F.col("offer")
    salary_fields = [offer["salaire"][field] for field in _SALARY_FIELDS]
    column_exprs = {
        "rome_code": offer["romeCode"],
        "code_naf": offer["codeNAF"],
        "type_contrat": offer["typeContrat"],
        "lieu_travail": offer["lieuTravail"]["commune"],
        "intitule": offer["intitule"],
        "entreprise": offer["entreprise"]["nom"],
        "date_creation": offer["dateCreation"],
        "salaire": build_salary_text(salary_fields, mark_missing=mark_missing_salary),
        "description": F.replace(offer["description"], F.lit("\n"), F.lit(" ")),
    }
    return paging.kept_offers(responses, SERVICE, _OFFER_TYPE).select(
        "run_date",
        *(blank_to_null(expr).alias(name) for name, expr in column_exprs.items())
    )


def add_fingerprint(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings to null and add each offer's ``fingerprint``."""
    return raw_df.withColumns(_fingerprinted_columns())


def fill_defaults(raw_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of the original values, then fill nulls with defaults."""
    return add_fingerprint(raw_df).fillna(DEFAULTS)


def clean(
    raw_df: DataFrame, columns: Columns = tuple(AGENCY_OFFER), *, sift: bool = False
) -> DataFrame:
    """Fill defaults and deduplicate offers per day, returning ``run_date`` and the given columns.

    Offers that differ only by a null versus its default are both kept. Selecting fewer columns
    reduces the shuffle size without changing the row count. ``sift`` shuffles only candidate
    duplicates, and is intended for full offer records read from files.
    """
    return identity.deduplicate_per_day(
        fill_defaults(raw_df), columns, tuple(AGENCY_OFFER) if sift else ()
    )


def deduplicate_offers(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate offers across all days, adding an id and first- and last-seen dates.

    Defaults are not applied.
    """
    return identity.deduplicate_across_days(add_fingerprint(raw_df), columns)


def rejected_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned rows that fail schema validation, with their rejection ``reasons``."""
    return cleaned_df.filter(~is_valid()).withColumn("reasons", _rejection_reasons())


def select_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the valid raw rows in the offer table schema, with fingerprints and defaults."""
    return _to_table_schema(fill_defaults(raw_df.filter(is_valid())))


def loaded(
    raw_df: DataFrame, communes: DataFrame, columns: Sequence[str] = tuple(AGENCY_TABLE)
) -> DataFrame:
    """Return valid offers with a known commune, deduplicated per day.

    The result contains ``run_date`` and the given table columns.
    """
    offers_df = identity.deduplicate_per_day(
        select_valid_lines(raw_df), sorted({"code_commune", *columns})
    )
    return join_communes(offers_df, communes).select("run_date", *columns)


def classify_load_outcomes(cleaned_df: DataFrame, communes: DataFrame) -> DataFrame:
    """Convert cleaned rows to the table schema and add ``outcome``: loaded, rejected or held back.

    Rejected rows also include their ``reasons`` and the original date string in ``date_text``.
    """
    is_rejected = F.col("reasons").isNotNull()
    validated_df = cleaned_df.withColumn("reasons", blank_to_null(_rejection_reasons()))
    typed_df = _to_table_schema(
        validated_df.withColumn(
            "date_text", F.when(is_rejected, F.col("date_creation"))
        )
    )
    outcome = (
        F.when(is_rejected, REJECTED).when(F.col("known"), LOADED).otherwise(HELD_BACK)
    )
    return (
        join_communes(typed_df, communes, "left")
        .withColumn("outcome", outcome)
        .drop("known")
    )


def filter_matching_offers(
    offers: DataFrame,
    terms: Iterable[str] = DATA_ENGINEER_TERMS,
    codes: Iterable[str] = DATA_ENGINEER_CODES,
) -> DataFrame:
    """Return the raw or loaded offers that match any of the search terms or occupation codes."""
    code_column, title_column, description_column = (
        name if name in offers.columns else TABLE_NAMES[name]
        for name in ("rome_code", "intitule", "description")
    )
    return offers.filter(
        F.col(code_column).isin(list(codes))
        | contains_any_term([title_column, description_column], terms)
    )


def employer_or_null() -> Column:
    """Return the raw ``entreprise`` column with the placeholder replaced by null."""
    return F.nullif("entreprise", F.lit(NO_EMPLOYER))


def commune_or_null() -> Column:
    """Return the raw ``lieu_travail`` column with the placeholder replaced by null."""
    return F.nullif("lieu_travail", F.lit(NO_COMMUNE))


@cache_per_context
def is_valid() -> Column:
    """Check a raw or cleaned row against the offer table schema. Nulls and defaults are valid."""
    return ~any_of(_violation_conditions().values())


def join_communes(
    offers: DataFrame, communes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join offers to the distinct commune codes, setting ``known`` to true on matched rows."""
    commune_codes_df = (
        communes.select("code_commune").distinct().withColumn("known", F.lit(True))
    )
    return join_lookup(offers, commune_codes_df, ["code_commune"], how)


def _to_table_schema(rows: DataFrame) -> DataFrame:
    typed_df = rows.withColumn("date_creation", parse_iso_date("date_creation"))
    return typed_df.withColumnsRenamed(TABLE_NAMES)


@cache_per_context
def _fingerprinted_columns() -> dict[str, Column]:
    column_exprs = {name: blank_to_null(name) for name in AGENCY_OFFER}
    return column_exprs | {"fingerprint": fingerprint(*AGENCY_OFFER)}


@cache_per_context
def _violation_conditions() -> dict[str, Column]:
    length_violations = {
        name: longer_than(name, limit) for name, limit in MAX_LENGTHS.items()
    }
    is_invalid_date = (F.col("date_creation") != "") & parse_iso_date(
        "date_creation"
    ).isNull()
    return length_violations | {"date_creation": is_invalid_date}


@cache_per_context
def _rejection_reasons() -> Column:
    return F.concat_ws(
        ",", *(F.when(_violation_conditions()[name], name) for name in AGENCY_OFFER)
    )
