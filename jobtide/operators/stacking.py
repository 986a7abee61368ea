"""Helpers to union DataFrames and label each row with its source."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name with a leading label column. Missing columns become null."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def union_feeds(agency_df: DataFrame, board_df: DataFrame) -> DataFrame:
    """Union the two feeds, adding a ``feed`` column that identifies the source."""
    return union_with_label("feed", {"agency": agency_df, "board": board_df})
