"""Extract job board offers from search responses and clean them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import cache_per_context
from jobtide.functions.parsing import parse_decimal, parse_iso_date
from jobtide.functions.text import blank_to_null, fingerprint
from jobtide.operators import identity, paging
from jobtide.operators.identity import Columns
from jobtide.schemas import BOARD_OFFER

SERVICE = paging.SearchService(
    search_columns=("category_tag",),
    results_key="results",
    page_size=50,
    max_pages=100,
    max_attempts=11,
)

# The board's sector and contract labels, and the offer table values they map to.
SECTOR_PREFIX = "Emplois"
UNKNOWN_CATEGORY = "Unknown"
OTHER_SECTOR = "Autres"
CONTRACT_TYPES = {"permanent": "CDI", "contract": "CDD"}
UNDISCLOSED_CONTRACT = "non communiqué"

CLEANED_COLUMNS = (
    "titre",
    "description",
    "secteur",
    "entreprise",
    "lieu",
    "type_contrat",
    "salaire_min",
    "salaire_max",
    "date_creation",
)

_OFFER_TYPE = """struct<
    title: string,
    company: struct<display_name: string>,
    location: struct<display_name: string>,
    category: struct<label: string>,
    description: string,
    created: string,
    salary_max: double,
    salary_min: double,
    contract_type: string,
    longitude: double,
    latitude: double
>"""


def extract(responses: DataFrame) -> DataFrame:
    """Flatten the retained pages into one row per offer, including duplicates."""
    offer = F.col("offer")

    def numeric_field(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize to the same string.
        return (offer[name] + 0.0).alias(name)

    return paging.kept_offers(responses, SERVICE, _OFFER_TYPE).select(
        "run_date",
        blank_to_null(offer["title"]).alias("title"),
        blank_to_null(offer["company"]["display_name"]).alias("company"),
        blank_to_null(offer["location"]["display_name"]).alias("location_name"),
        blank_to_null(offer["category"]["label"]).alias("category"),
        blank_to_null(offer["description"]).alias("description"),
        blank_to_null(offer["created"]).alias("created"),
        numeric_field("salary_max"),
        numeric_field("salary_min"),
        blank_to_null(offer["contract_type"]).alias("contract_type"),
        numeric_field("longitude"),
        numeric_field("latitude"),
    )


def identified(lines: DataFrame) -> DataFrame:
    """Convert empty strings in raw lines to null and add a content ``fingerprint``."""
    return lines.withColumns(_fingerprinted_columns())


def filter_offer_lines(lines: DataFrame) -> DataFrame:
    """Drop malformed rows and repeated headers, then fingerprint the remaining offer lines."""
    return identified(lines.filter(has_sector() & has_known_contract()))


def add_cleaned_columns(offers: DataFrame) -> DataFrame:
    """Add the cleaned columns to offer lines."""
    return offers.withColumns(_cleaned_columns())


def clean(
    lines: DataFrame, columns: Columns = CLEANED_COLUMNS, *, sift: bool = False
) -> DataFrame:
    """Recode, cast and deduplicate each day's offers, returning ``run_date`` and ``columns``.

    Offers that differ only in unselected columns, such as coordinates, are all kept. With ``sift``,
    which is intended for full offers read from files, only duplicate candidates are shuffled.
    """
    offers = add_cleaned_columns(filter_offer_lines(lines))
    return identity.deduplicate_per_day(
        offers, columns, tuple(BOARD_OFFER) if sift else ()
    )


def distinct_offers(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return raw or cleaned columns per distinct offer, with its id and first/last seen dates."""
    return identity.deduplicate_across_days(
        add_cleaned_columns(filter_offer_lines(lines)), columns
    )


@cache_per_context
def has_sector() -> Column:
    """Check whether a line's category is one of the board's sectors."""
    category = F.col("category")
    is_sector = category.startswith(SECTOR_PREFIX) | (category == UNKNOWN_CATEGORY)
    return category.isNotNull() & is_sector


@cache_per_context
def has_known_contract() -> Column:
    """Check whether a line's contract type is either recognized or undisclosed."""
    contract = F.col("contract_type")
    return contract.isNull() | contract.isin("", *CONTRACT_TYPES)


@cache_per_context
def contract_type_or_null() -> Column:
    """Map a line's contract type to its offer table code, or null if there is no match."""
    contract = F.col("contract_type")
    return F.coalesce(
        *(F.when(contract == label, code) for label, code in CONTRACT_TYPES.items())
    )


@cache_per_context
def _fingerprinted_columns() -> dict[str, Column]:
    columns = {name: blank_to_null(name) for name in BOARD_OFFER}
    return columns | {"fingerprint": fingerprint(*BOARD_OFFER)}


@cache_per_context
def _cleaned_columns() -> dict[str, Column]:
    sector = F.replace("category", F.lit(f"{SECTOR_PREFIX} "), F.lit(""))
    return {
        "titre": F.col("title"),
        "secteur": F.replace(sector, F.lit(UNKNOWN_CATEGORY), F.lit(OTHER_SECTOR)),
        "entreprise": F.col("company"),
        "lieu": F.col("location_name"),
        "type_contrat": F.ifnull(contract_type_or_null(), F.lit(UNDISCLOSED_CONTRACT)),
        "salaire_min": parse_decimal("salary_min", "float"),
        "salaire_max": parse_decimal("salary_max", "float"),
        "date_creation": parse_iso_date("created"),
    }
