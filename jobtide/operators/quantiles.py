"""Exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.skew import get_shuffle_partitions
from jobtide.session import materialize


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``rows`` and ``known`` (non-null) counts and named quantiles per non-null key.

    Quantiles are interpolated linearly. Spark's ``percentile`` holds a group's distinct values in
    one task; this sorts them across many tasks and combines only the per-range counts.
    """
    counts = df.groupBy(key, value_col).agg(
        F.count("*").alias("rows"), F.count(value_col).alias("known")
    )
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = counts.repartitionByRange(get_shuffle_partitions(df), key, value_col)
    ranges = materialize(partitioned.withColumn("range_no", F.spark_partition_id()))
    value_count = F.sum("known")
    key_window = Window.partitionBy(key)
    offsets = (
        ranges.groupBy(key, "range_no")
        .agg(value_count.alias("known"))
        .select(
            key,
            "range_no",
            (value_count.over(key_window.orderBy("range_no")) - F.col("known")).alias(
                "before"
            ),
            value_count.over(key_window).alias("total"),
        )
    )
    running_count = F.col("before") + value_count.over(
        Window.partitionBy(key, "range_no").orderBy(value_col)
    )
    ranked = ranges.join(offsets, [key, "range_no"]).withColumn("up_to", running_count)

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower, upper = (
            F.min(F.when(F.col("up_to") > index, F.col(value_col)))
            for index in (F.floor(position), F.ceil(position))
        )
        interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(interpolated)

    return ranked.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        value_count.alias("known"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
