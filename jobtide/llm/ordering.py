"""Prefix sums over a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.session import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_column: str
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over all preceding rows in ``order_by`` order.

    Rows are range-partitioned, and only the partition totals go to a single task. The input is read
    twice, so it should be narrow and materialized. Ties are broken arbitrarily.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(F.sum(value).alias("total"))
    range_start = F.sum("total").over(Window.orderBy("range")) - F.col("total")
    # Safe to broadcast: at most one row per shuffle partition.
    offsets = F.broadcast(totals.select("range", range_start.alias("range_start")))
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("range_start") + F.sum(value).over(window) - value
    return partitioned.join(offsets, "range").select(
        *df.columns, prefix_sum.alias(output_column)
    )
