"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import sketches
from jobtide.operators.days import feed_days, collect_days
from jobtide.queries.inputs import Archive, Replay


def approx_distinct_employers(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct employers hiring in each commune and overall."""
    return sketches.distinct_employers(Archive(spark, archive).agency_lines)


def approx_offers_per_week(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct offers per day and week from stored daily sketches."""
    replay = Replay(spark, archive)
    feed_dfs = (replay.agency_lines, replay.board_lines)
    summary_table = replay.warehouse.publish_report(
        "offer_summaries",
        sketches.daily_summaries(*feed_dfs),
        collect_days(feed_days(*feed_dfs)),
    )
    return sketches.offers_per_week(summary_table.read())


def approx_salary_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the board's salary quantiles by sector and contract type."""
    return sketches.salary_quantiles(Archive(spark, archive).board_lines)


def approx_frequent_titles(
    spark: SparkSession,
    archive: str,
    guaranteed_share: float = 0.002,
    min_share: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent job titles across both feeds."""
    tables = Archive(spark, archive)
    return sketches.frequent_titles(
        tables.agency_lines, tables.board_lines, guaranteed_share, min_share
    )
