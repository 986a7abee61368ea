"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rang``, the one-based row number within each group. Intended for aggregated rows."""
    return df.withColumn(
        "rang", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def count_offers(offers: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the offers in each group as ``nombre_offres``."""
    return offers.groupBy(*group_cols).agg(F.count("*").alias("nombre_offres"))


def top_by_offer_count(
    counts: DataFrame, group_cols: Sequence[str], tiebreaker: str, top: int
) -> DataFrame:
    """Return each group's ``top`` rows by descending ``nombre_offres``, then lowest ``tiebreaker``.

    Spark applies the limit in every task before the shuffle, so a large group stays distributed.
    """
    return with_rank(counts, group_cols, [F.desc("nombre_offres"), tiebreaker]).filter(
        F.col("rang") <= top
    )
