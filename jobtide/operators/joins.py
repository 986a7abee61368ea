"""Join strategies and hints for each kind of table, so that joins scale with data volume."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compared with Spark's file-based size estimate, which is several times below the in-memory size.
MAX_LOOKUP_BYTES = 16 * 2**20

LOOKUP_COPIES = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "inner",
    max_bytes: int = MAX_LOOKUP_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table on shared column names or join conditions.

    A small lookup is broadcast, so ``df`` is not shuffled and key skew has no cost. A larger one is
    replicated across a fixed number of salt buckets, over which each key's rows are distributed.
    ``how`` can be any join type that does not preserve unmatched lookup rows.
    """
    if (
        int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= max_bytes
    ):
        return df.join(F.broadcast(lookup), list(on), how)
    # Salt by partition id: a row hash would read every column and give duplicates the same salt.
    salted = df.withColumn("lookup_salt", F.spark_partition_id() % LOOKUP_COPIES)
    salts = F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_COPIES - 1)))
    if isinstance(on[0], str):
        replicated = lookup.withColumn("lookup_salt", salts)
        condition = [*on, "lookup_salt"]
    else:
        replicated = lookup.withColumn("lookup_copy", salts)
        condition = reduce(
            operator.and_, on, F.col("lookup_salt") == F.col("lookup_copy")
        )
    return salted.join(prevent_broadcast(replicated), condition, how).drop(
        "lookup_salt", "lookup_copy"
    )


def broadcast_calendar(df: DataFrame) -> DataFrame:
    """Broadcast a table that has at most one row per feed and day.

    Otherwise Spark would estimate its size from the source offers, and shuffle the offers by day.
    """
    return F.broadcast(df)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for use when both sides grow with the number of offers.

    Spark estimates sizes from compressed files and ignores rows added by ``explode``, so it could
    otherwise broadcast a large table.
    """
    return df.hint("merge")
