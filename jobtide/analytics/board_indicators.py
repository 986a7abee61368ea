"""Offer counts and salaries by sector and run date, from the board's offer table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import broadcast_calendar
from jobtide.operators.ranking import count_offers, with_rank


def offer_count(offers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Count rows for each given run date, returning 0 for dates with no loaded rows."""
    return run_dates.join(count_offers(offers, "run_date"), "run_date", "left").fillna(
        0
    )


def sectors(offers: DataFrame) -> DataFrame:
    """Return each run date's distinct sectors with zero-based ids assigned in code-point order."""
    ranked = with_rank(
        offers.select("run_date", "secteur").distinct(), ["run_date"], ["secteur"]
    )
    return ranked.select("run_date", (F.col("rang") - 1).alias("secteur_id"), "secteur")


def offers_by_sector_id(
    offers: DataFrame, sector_lookup: DataFrame, sector_id: int, *, strict: bool = False
) -> DataFrame:
    """Filter offers by sector id, resolved through ``sector_lookup`` (the output of ``sectors``).

    An id not found on any run date returns no rows, or raises ``KeyError`` if ``strict`` is set.
    """
    selected_sector = sector_lookup.filter(F.col("secteur_id") == sector_id)
    if strict and selected_sector.isEmpty():
        raise KeyError(f"no sector has the id {sector_id}")
    sector_offers = offers.join(
        broadcast_calendar(selected_sector), ["run_date", "secteur"], "left_semi"
    )
    return sector_offers.select(*offers.columns)


def sector_figures(offers: DataFrame) -> DataFrame:
    """Compute the row count and maximum salary per run date and sector."""
    return offers.groupBy("run_date", "secteur").agg(
        F.count("*").alias("nombre_offres"), F.max("salaire_max").alias("salaire_max")
    )


def offers_per_sector(offers: DataFrame) -> DataFrame:
    """Rank sectors by row count within each run date."""
    counts = count_offers(offers, "run_date", "secteur")
    return with_rank(counts, ["run_date"], [F.desc("nombre_offres"), "secteur"])


def max_salary(offers: DataFrame) -> DataFrame:
    """Rank sectors by maximum salary within each run date, with null salaries first."""
    max_salaries = sector_figures(offers).drop("nombre_offres")
    return with_rank(
        max_salaries, ["run_date"], [F.desc_nulls_first("salaire_max"), "secteur"]
    )
