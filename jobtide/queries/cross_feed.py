"""Queries that combine the agency and board feeds."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import cross_feed
from jobtide.queries.inputs import Archive, Replay


def unified_offers(spark: SparkSession, archive: str) -> DataFrame:
    """Write both feeds' offers to one table with a common schema and read it back."""
    replay = Replay(spark, archive)
    replay.warehouse.unified_offers.replace(_build_unified_offers(replay))
    return replay.warehouse.unified_offers.read()


def cross_feed_matches(
    spark: SparkSession, archive: str, max_days: int = cross_feed.MAX_DAYS_APART
) -> DataFrame:
    """Return the pairs of agency and board offers that advertise the same vacancy."""
    keyed_df = cross_feed.with_vacancy_key(
        _build_unified_offers(Archive(spark, archive))
    )
    return cross_feed.match_offers(keyed_df, max_days).drop("date_creation")


def feed_coverage_by_area(spark: SparkSession, archive: str) -> DataFrame:
    """Return each feed's offer count per postal area and the extra coverage from the board."""
    keyed_df = cross_feed.with_vacancy_key(
        _build_unified_offers(Archive(spark, archive))
    )
    return cross_feed.coverage_by_area(keyed_df)


def _build_unified_offers(tables: Archive) -> DataFrame:
    return cross_feed.unified_offers(
        tables.agency_lines, tables.board_lines, tables.communes, tables.directory
    )
