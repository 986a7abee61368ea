"""Industry, occupation and commune rankings from the agency's offer table.

Rankings are computed per run date. Offers are aggregated before labels are joined, so a hot key
contributes only one row per task to the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators import agency
from jobtide.operators.dimensions import (
    COMMUNE,
    CONTRACT,
    INDUSTRY,
    OCCUPATION,
    Dimensions,
)
from jobtide.operators.joins import join_lookup
from jobtide.operators.ranking import count_offers, top_by_offer_count

# Default occupation code for reports.
FEATURED_OCCUPATION = "H1206"


def top_industries(offers: DataFrame, industries: DataFrame, top: int = 5) -> DataFrame:
    """Return the top industries by offer count, excluding codes not in ``industries``."""
    return _rank_by_offer_count(offers, industries, INDUSTRY.key, "secteur", top)


def top_occupations(
    offers: DataFrame, occupations: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top occupations by offer count, excluding codes not in ``occupations``."""
    return _rank_by_offer_count(offers, occupations, OCCUPATION.key, "metier", top)


def top_communes(offers: DataFrame, communes: DataFrame, top: int = 10) -> DataFrame:
    """Return the top communes by offer count. Communes that share a name are ranked separately."""
    return _rank_by_offer_count(offers, communes, COMMUNE.key, "ville", top)


def top_counted_communes(
    counts: DataFrame, communes: DataFrame, top: int = 10
) -> DataFrame:
    """Compute ``top_communes`` from ``nombre_offres`` pre-aggregated by run date and commune."""
    return _rank_counts(counts, communes, COMMUNE.key, "ville", top, ["run_date"])


def top_communes_for_keywords(
    offers: DataFrame,
    communes: DataFrame,
    keywords: Iterable[str] = agency.DATA_ENGINEER_TERMS,
    occupation_codes: Iterable[str] = agency.DATA_ENGINEER_CODES,
    top: int = 10,
) -> DataFrame:
    """Return the top communes by count of offers matching any keyword or occupation code."""
    return top_communes(
        agency.filter_matching_offers(offers, keywords, occupation_codes), communes, top
    )


def top_communes_for_occupation(
    offers: DataFrame, communes: DataFrame, occupation_code: str, top: int = 10
) -> DataFrame:
    """Return the top communes by offer count for one occupation code."""
    return top_communes(
        offers.filter(F.col("code_rome") == occupation_code), communes, top
    )


def top_communes_per_occupation(
    offers: DataFrame, communes: DataFrame, top: int = 10
) -> DataFrame:
    """Compute ``top_communes_for_occupation`` for all occupations at once."""
    with_occupation = offers.filter(F.col("code_rome").isNotNull())
    return _rank_by_offer_count(
        with_occupation, communes, COMMUNE.key, "ville", top, ["run_date", "code_rome"]
    )


def reporting_rows(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich each offer with its four dimension labels. Unmatched codes get a null label."""
    label_columns = {
        OCCUPATION: "metier",
        INDUSTRY: "secteur",
        CONTRACT: "contrat",
        COMMUNE: "ville",
    }
    for dimension, label_col in label_columns.items():
        lookup = (
            dimensions[dimension]
            .select(*dimension.schema)
            .withColumnRenamed("libelle", label_col)
        )
        offers = join_lookup(offers, lookup, [dimension.key], "left")
    return offers.select(
        "run_date",
        *(
            name
            for dimension, label_col in label_columns.items()
            for name in (dimension.key, label_col)
        ),
        "code_postal",
        "code_departement",
        "intitule",
        "nom_entreprise",
        "date_creation",
    )


def _rank_by_offer_count(
    offers: DataFrame,
    dimension: DataFrame,
    join_key: str,
    label_col: str,
    top: int,
    partition_by: Sequence[str] = ("run_date",),
) -> DataFrame:
    return _rank_counts(
        count_offers(offers, *partition_by, join_key),
        dimension,
        join_key,
        label_col,
        top,
        partition_by,
    )


def _rank_counts(
    counts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    label_col: str,
    top: int,
    partition_by: Sequence[str],
) -> DataFrame:
    labels = dimension.select(join_key, F.col("libelle").alias(label_col))
    top_ranked = top_by_offer_count(
        counts.join(labels, join_key), partition_by, join_key, top
    )
    return top_ranked.select(
        *partition_by, "rang", join_key, label_col, "nombre_offres"
    )
