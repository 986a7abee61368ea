"""Job market queries on demand, salaries and employers."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import duplicates, market
from jobtide.operators import agency
from jobtide.operators.days import run_dates_array
from jobtide.queries.inputs import Archive


def occupation_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily demand per occupation, with its weekly mean and change."""
    tables = Archive(spark, archive)
    days = run_dates_array(tables.agency_lines)
    return market.occupation_trend(tables.agency_loaded("code_rome"), days)


def agency_salary_amounts(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each agency offer's free-text salary into annual amounts."""
    lines = Archive(spark, archive).agency_lines
    return market.salary_amounts(agency.deduplicate_offers(lines, "salaire"))


def salary_by_occupation(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact annual salary quartiles per occupation."""
    lines = Archive(spark, archive).agency_lines
    return market.salary_by_occupation(
        agency.deduplicate_offers(lines, "rome_code", "salaire")
    )


def local_pay_level(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each department's salaries with national salaries for the same occupations."""
    tables = Archive(spark, archive)
    offers = agency.deduplicate_offers(
        tables.agency_lines, "rome_code", "lieu_travail", "salaire"
    )
    return market.local_pay_level(offers, tables.communes)


def employer_concentration(spark: SparkSession, archive: str) -> DataFrame:
    """Measure employer concentration per department and occupation family."""
    tables = Archive(spark, archive)
    offers = agency.deduplicate_offers(
        tables.agency_lines, "rome_code", "lieu_travail", "entreprise"
    )
    return market.employer_concentration(offers, tables.communes)


def occupation_specialisation(spark: SparkSession, archive: str) -> DataFrame:
    """Identify occupations overrepresented in each department relative to national demand."""
    tables = Archive(spark, archive)
    offers = agency.deduplicate_offers(tables.agency_lines, "rome_code", "lieu_travail")
    return market.occupation_specialisation(offers, tables.communes)


def top_employers_per_department(
    spark: SparkSession, archive: str, top: int = 10
) -> DataFrame:
    """Return the employers with the most agency offers per department and day."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_commune", "nom_entreprise")
    return market.top_employers(offers, tables.communes, top)


def demand_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Cube daily offer and employer counts by department, occupation family and contract type."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded(
        "code_commune", "code_rome", "code_contrat", "nom_entreprise"
    )
    return market.demand_cube(offers, tables.communes)


def keyword_demand(
    spark: SparkSession, archive: str, terms: tuple[str, ...] = market.WATCH_LIST
) -> DataFrame:
    """Count the offers that mention the watch list terms, per feed and day."""
    tables = Archive(spark, archive)
    return market.keyword_demand(tables.agency_lines, tables.board_lines, terms)


def repost_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group agency offers that repost the same vacancy with a new date, title or description."""
    return duplicates.repost_groups(Archive(spark, archive).agency_lines)


def employer_name_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve the spelling variants of each agency employer to a canonical name."""
    return duplicates.employer_name_groups(Archive(spark, archive).agency_lines)
