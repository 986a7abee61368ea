"""Salting and repartitioning helpers that mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import join_lookup, prevent_broadcast
from jobtide.session import materialize

SALT_BUCKETS = 1024
ROWS_PER_SALT = 256


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window over ``keys``.

    A window moves a whole group into one task. This salts the rows by ``salt_by`` and replicates
    each group's aggregates only to the salts it uses, so replication is minimal for small groups
    and a hot key is split across up to ``SALT_BUCKETS`` tasks. Rows with a null key are dropped.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(*keys).agg(F.collect_set("salt").alias("salt"), *agg_exprs)
    replicated = groups.withColumn("salt", F.explode("salt"))
    return salted.join(prevent_broadcast(replicated), [*keys, "salt"]).drop("salt")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two large DataFrames where ``left`` may have heavily skewed keys.

    ``left`` is salted by ``salt_by``, and each ``right`` row is replicated to the salts that its
    key uses. ``how`` can be any join type that does not preserve unmatched ``right`` rows.
    """
    salted = left.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS)))
    replicated = (
        salted.select(*keys, "salt")
        .distinct()
        .join(prevent_broadcast(right), list(keys))
    )
    return salted.join(prevent_broadcast(replicated), [*keys, "salt"], how).drop("salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be heavily skewed on both sides.

    Spark splits a hot key by input size and ignores the number of output pairs. This splits each
    hot key into a grid: a row is hashed to one band on its own side and replicated to every band on
    the other, so each cell yields about ``ROWS_PER_SALT`` squared pairs. Both sides are read twice
    and should have few columns.
    """
    keys, bands = list(keys), ("left_band", "right_band")
    tagged_keys = left.select(*keys, F.lit(0).alias("side")).union(
        right.select(*keys, F.lit(1))
    )
    band_counts = (
        F.ceil(F.count_if(F.col("side") == side) / ROWS_PER_SALT).alias(band)
        for side, band in enumerate(bands)
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(keys).agg(*band_counts).filter("left_band * right_band > 1")
    )

    def assign_grid_cells(df: DataFrame, own_band: str, other_band: str) -> DataFrame:
        with_grid_size = join_lookup(df, grid_sizes, keys, "left").fillna(1, bands)
        salted = with_grid_size.withColumn(
            own_band, F.pmod(F.xxhash64(*df.columns), F.col(own_band))
        )
        cells = salted.withColumn(
            other_band, F.explode(F.sequence(F.lit(0), F.col(other_band) - 1))
        )
        return cells.repartition(get_shuffle_partitions(df), *keys, *bands)

    right_cells = prevent_broadcast(assign_grid_cells(right, *reversed(bands)))
    return (
        assign_grid_cells(left, *bands).join(right_cells, [*keys, *bands]).drop(*bands)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    By default Spark sizes tasks by input bytes and would coalesce a small input into a single task.
    """
    # Hash the keys: a second shuffle on the same keys as a groupBy would be optimized away.
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*keys))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
