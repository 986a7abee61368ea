"""Geographic analysis of offers."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import basins, geography
from jobtide.operators import board
from jobtide.queries.inputs import Archive


def place_spelling_suggestions(
    spark: SparkSession, archive: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the most likely postal directory name for each unmatched board place name."""
    tables = Archive(spark, archive)
    places = board.clean(tables.board_lines, ["lieu"])
    return geography.spelling_suggestions(places, tables.directory, max_edits)


def board_nearest_postcode(
    spark: SparkSession, archive: str, max_km: float = 20
) -> DataFrame:
    """Find the nearest postcode for each board offer from its coordinates."""
    tables = Archive(spark, archive)
    return geography.nearest_postcode(tables.board_lines, tables.directory, max_km)


def offers_within_reach(
    spark: SparkSession, archive: str, max_km: float = 20
) -> DataFrame:
    """Count the board offers within a commuting radius of ``max_km`` around each commune."""
    tables = Archive(spark, archive)
    return geography.count_offers_within_radius(
        tables.board_lines, tables.directory, max_km
    )


def hiring_zones(
    spark: SparkSession, archive: str, cells_per_degree: int = 16
) -> DataFrame:
    """Find contiguous areas of high offer density, regardless of commune boundaries."""
    return geography.hiring_zones(Archive(spark, archive).board_lines, cells_per_degree)


def recruiting_basins(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster communes into recruiting basins based on shared employers."""
    tables = Archive(spark, archive)
    return basins.recruiting_basins(tables.agency_lines, tables.communes)
