"""Helpers for run dates, the days on which a feed was collected.

There is at most one run date per calendar day, so these tables and arrays stay small regardless of
the number of offers.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.stacking import union_feeds
from jobtide.sources.literals import literal_rows

Days = Sequence[date]


def distinct_run_dates(df: DataFrame) -> DataFrame:
    """Return the distinct values of ``run_date``."""
    return df.select("run_date").distinct()


def collect_days(df: DataFrame, date_col: str = "run_date") -> list[date]:
    """Collect a column's distinct dates into a sorted list to pass to daily jobs."""
    return sorted(df.agg(F.collect_set(date_col)).first()[0])


def days_to_dataframe(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a ``run_date`` column from the given days."""
    return literal_rows(spark, {"run_date": "date"}, ([day] for day in days))


def count_rows_per_day(days: Iterable[date], **tables: DataFrame) -> DataFrame:
    """Count each table's rows per day, in a column named after the table."""
    counts = days_to_dataframe(next(iter(tables.values())).sparkSession, days)
    for name, df in tables.items():
        table_counts = df.groupBy("run_date").count().toDF("run_date", name)
        counts = counts.join(table_counts, "run_date", "left")
    return counts.fillna(0)


def run_dates_array(df: DataFrame) -> Column:
    """Return a scalar subquery for the array of distinct run dates in ``df``."""
    return df.agg(F.collect_set("run_date")).scalar()


def last_run_date(df: DataFrame) -> Column:
    """Return a scalar subquery for the latest run date in ``df``."""
    return df.agg(F.max("run_date")).scalar()


def feed_days(agency_lines: DataFrame, board_lines: DataFrame) -> DataFrame:
    """Return the distinct ``feed`` and ``run_date`` pairs that have lines."""
    return union_feeds(
        agency_lines.select("run_date"), board_lines.select("run_date")
    ).distinct()


def with_day_sequence(days: DataFrame, *group_cols: str) -> DataFrame:
    """Return distinct run dates with their index ``day_no`` and ``next_date`` (null if last)."""
    ordered = days.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set("run_date")).alias("days")
    )
    indexed = ordered.select("*", F.posexplode("days").alias("day_no", "run_date"))
    return indexed.withColumn("next_date", F.get("days", F.col("day_no") + 1)).drop(
        "days"
    )


def explode_rows(df: DataFrame, output_col: str, values: Column) -> DataFrame:
    """Explode the ``values`` array into ``output_col``, producing one row per element."""
    return df.withColumn(output_col, values).withColumn(
        output_col, F.explode(output_col)
    )


def daily_counts(offers: DataFrame, key: str, days: Column) -> DataFrame:
    """Return ``nombre_offres`` per non-null key and day in the ``days`` array, zero-filled."""
    counts = offers.dropna(subset=key).groupBy(key, "run_date").count()
    by_day = F.map_from_entries(F.collect_list(F.struct("run_date", "count")))
    series = explode_rows(
        counts.groupBy(key).agg(by_day.alias("by_day")), "run_date", days
    )
    count = F.ifnull(F.try_element_at("by_day", "run_date"), F.lit(0))
    return series.select(key, "run_date", count.alias("nombre_offres"))
