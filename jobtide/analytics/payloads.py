"""Rankings precomputed as JSON payloads, so a web service can serve them with a single lookup."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.analytics import agency_indicators, board_indicators
from jobtide.operators.days import explode_rows
from jobtide.operators.dimensions import COMMUNE, INDUSTRY, OCCUPATION, Dimensions
from jobtide.operators.stacking import union_with_label

# JSON keys mapped to their source columns, in the order that clients expect.
_SECTOR_KEYS = {"secteur": "secteur", "Code Naf": "code_naf"}
_JOB_KEYS = {"Metier": "metier", "Code Rome": "code_rome"}
_CITY_KEYS = {"Ville": "ville", "Nombre_Offre": "nombre_offres"}


def agency_payloads(
    offers: DataFrame,
    dimensions: Dimensions,
    run_dates: DataFrame,
    occupation: str = agency_indicators.FEATURED_OCCUPATION,
) -> DataFrame:
    """Build the daily ``sector``, ``job``, ``city`` and ``city_for_job`` payloads."""
    communes = dimensions[COMMUNE]
    sectors = agency_indicators.top_industries(offers, dimensions[INDUSTRY])
    jobs = agency_indicators.top_occupations(offers, dimensions[OCCUPATION])
    cities = agency_indicators.top_communes(offers, communes)
    cities_for_job = agency_indicators.top_communes_for_occupation(
        offers, communes, occupation
    )
    items = {
        "sector": _build_payload_items(sectors, _SECTOR_KEYS),
        "job": _build_payload_items(jobs, _JOB_KEYS),
        "city": _build_payload_items(cities, _CITY_KEYS),
        "city_for_job": _build_payload_items(cities_for_job, _CITY_KEYS),
    }
    return _build_payloads(items, run_dates)


def board_payloads(offers: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Build the daily ``count``, ``sectors``, ``per_sector`` and ``max_salary`` payloads."""

    def identity_map(*columns: str) -> dict[str, str]:
        return {column: column for column in columns}

    count = board_indicators.offer_count(offers, run_dates).withColumn("rang", F.lit(1))
    sectors = board_indicators.sectors(offers).withColumn("rang", F.col("secteur_id"))
    per_sector = board_indicators.offers_per_sector(offers)
    max_salary = board_indicators.max_salary(offers)
    items = {
        "count": _build_payload_items(count, identity_map("nombre_offres")),
        "sectors": _build_payload_items(sectors, identity_map("secteur_id", "secteur")),
        "per_sector": _build_payload_items(
            per_sector, identity_map("secteur", "nombre_offres")
        ),
        "max_salary": _build_payload_items(
            max_salary, identity_map("secteur", "salaire_max")
        ),
    }
    return _build_payloads(items, run_dates)


def _build_payload_items(
    ranking: DataFrame, key_to_column: Mapping[str, str]
) -> DataFrame:
    fields = F.struct(
        *(F.col(column).alias(key) for key, column in key_to_column.items())
    )
    item = F.to_json(fields, {"ignoreNullFields": "false"})
    return ranking.select("run_date", "rang", item.alias("item"))


def _build_payloads(items: Mapping[str, DataFrame], run_dates: DataFrame) -> DataFrame:
    sorted_items = F.sort_array(F.collect_list(F.struct("rang", "item")))["item"]
    payload = F.concat(F.lit("["), F.array_join(sorted_items, ","), F.lit("]"))
    keys = ["run_date", "indicator"]
    payloads = (
        union_with_label("indicator", items).groupBy(keys).agg(payload.alias("payload"))
    )
    expected = explode_rows(run_dates, "indicator", F.lit(list(items)))
    return expected.join(payloads, keys, "left").fillna({"payload": "[]"})
