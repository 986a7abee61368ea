"""Published indicators, computed for every archived run date."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import agency_indicators, board_indicators, payloads
from jobtide.operators import agency, board, postcodes
from jobtide.operators.days import days_to_dataframe, collect_days, distinct_run_dates
from jobtide.operators.dimensions import COMMUNE, INDUSTRY, OCCUPATION
from jobtide.queries.inputs import Archive, Replay
from jobtide.schemas import AGENCY_TABLE, BOARD_TABLE
from jobtide.session import materialize


def agency_top_industries(spark: SparkSession, archive: str, top: int = 5) -> DataFrame:
    """Return the industries with the most agency offers."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_naf")
    return agency_indicators.top_industries(offers, tables.dimension(INDUSTRY), top)


def agency_top_occupations(
    spark: SparkSession, archive: str, top: int = 10
) -> DataFrame:
    """Return the occupations with the most agency offers."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_rome")
    return agency_indicators.top_occupations(offers, tables.dimension(OCCUPATION), top)


def agency_top_communes(spark: SparkSession, archive: str, top: int = 10) -> DataFrame:
    """Return the communes with the most agency offers."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_commune")
    return agency_indicators.top_communes(offers, tables.communes, top)


def agency_top_communes_keywords(
    spark: SparkSession,
    archive: str,
    terms: tuple[str, ...] = agency.DATA_ENGINEER_TERMS,
    codes: tuple[str, ...] = agency.DATA_ENGINEER_CODES,
) -> DataFrame:
    """The communes with the most offers for data engineers, or for other terms and codes."""
    tables = Archive(spark, archive)
    lines = agency.filter_matching_offers(tables.agency_lines, terms, codes)
    offers = agency.loaded(lines, tables.communes, ["code_commune"])
    return agency_indicators.top_communes(offers, tables.communes)


def agency_top_communes_for_occupation(
    spark: SparkSession,
    archive: str,
    occupation: str = agency_indicators.FEATURED_OCCUPATION,
) -> DataFrame:
    """Return the communes with the most agency offers for the given occupation."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_rome", "code_commune")
    return agency_indicators.top_communes_for_occupation(
        offers, tables.communes, occupation
    )


def top_communes_per_occupation(
    spark: SparkSession, archive: str, top: int = 10
) -> DataFrame:
    """Return the top communes for each occupation."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_rome", "code_commune")
    return agency_indicators.top_communes_per_occupation(offers, tables.communes, top)


def agency_reporting_table(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the dashboard table of agency offers enriched with dimension labels."""
    replay = Replay(spark, archive)
    columns = (name for name in AGENCY_TABLE if name not in ("salaire", "description_"))
    report = agency_indicators.reporting_rows(
        replay.agency_loaded(*columns), replay.dimensions()
    )
    days = collect_days(replay.agency_lines)
    return replay.warehouse.publish_report("agency_reporting", report, days).read()


def indicator_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the agency rankings as JSON payloads for the serving layer."""
    replay = Replay(spark, archive)
    offers = materialize(replay.agency_loaded("code_rome", "code_naf", "code_commune"))
    dimensions = replay.dimensions(OCCUPATION, INDUSTRY, COMMUNE)
    days = collect_days(replay.agency_lines)
    documents = payloads.agency_payloads(
        offers, dimensions, days_to_dataframe(spark, days)
    )
    return replay.warehouse.publish_report("agency_payloads", documents, days).read()


def board_offer_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows in the board offer table per day."""
    tables = Archive(spark, archive)
    return board_indicators.offer_count(
        tables.board_loaded(), distinct_run_dates(tables.board_lines)
    )


def board_sectors(spark: SparkSession, archive: str) -> DataFrame:
    """Return the board sectors with the IDs exposed to callers."""
    return board_indicators.sectors(Archive(spark, archive).board_loaded("secteur"))


def board_offers_by_sector_id(
    spark: SparkSession, archive: str, sector_id: int = 8
) -> DataFrame:
    """Return all board offers for the given sector ID."""
    tables = Archive(spark, archive)
    sectors = board_indicators.sectors(tables.board_loaded("secteur"))
    cleaned = board.clean(tables.board_lines)
    offers = board_indicators.offers_by_sector_id(cleaned, sectors, sector_id)
    matched = postcodes.join_all_postcodes(
        offers, postcodes.build_lookup(tables.directory)
    )
    return matched.select("run_date", *BOARD_TABLE)


def board_offers_per_sector(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the board sectors by row count."""
    offers = Archive(spark, archive).board_loaded("secteur")
    return board_indicators.offers_per_sector(offers)


def board_max_salary(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the board sectors by maximum salary."""
    offers = Archive(spark, archive).board_loaded("secteur", "salaire_max")
    return board_indicators.max_salary(offers)


def board_indicator_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the board indicators as JSON payloads for the serving layer."""
    replay = Replay(spark, archive)
    offers = materialize(replay.board_loaded("secteur", "salaire_max"))
    days = collect_days(replay.board_lines)
    documents = payloads.board_payloads(offers, days_to_dataframe(spark, days))
    return replay.warehouse.publish_report("board_payloads", documents, days).read()
