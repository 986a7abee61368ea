"""Store the dimension tables, refresh them from the published code lists and export them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import code_lists
from jobtide.operators.dimensions import (
    DIMENSIONS,
    Dimension,
    Dimensions,
    build_from_download_history,
    build_from_latest_downloads,
)
from jobtide.session import run_concurrently
from jobtide.sources.formats import csv_format, parquet_format
from jobtide.sources.store import StoredTable


class DimensionStore:
    """Four insert-only dimension tables. Offers reference the codes, so none is updated or deleted."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.tables = {
            dimension: StoredTable(
                spark,
                f"{base_path}/{dimension.name}",
                parquet_format(
                    {**dimension.schema, "added_by": "bigint", "added_from": "string"}
                ),
            )
            for dimension in DIMENSIONS
        }

    def read(self) -> Dimensions:
        """Read all dimension tables.

        ``added_by`` identifies the download a row came from, and ``added_from`` any other source.
        """
        return {dimension: table.read() for dimension, table in self.tables.items()}

    def insert_absent(self, dimensions: Dimensions) -> None:
        """Insert the rows whose codes are not stored yet."""
        jobs = (partial(self._insert_absent, *item) for item in dimensions.items())
        run_concurrently(self._spark, jobs)

    def refresh(self, downloads_df: DataFrame, *dimensions: Dimension) -> None:
        """Insert the earliest downloaded version of each new code into the given dimensions, or all."""
        entries_df = code_lists.entries(downloads_df)
        self.insert_absent(
            {
                dim: build_from_download_history(entries_df, dim)
                for dim in dimensions or DIMENSIONS
            }
        )

    def _insert_absent(self, dimension: Dimension, df: DataFrame) -> None:
        table = self.tables[dimension]
        table.append(
            table.format.padded(df).join(table.read(), dimension.key, "left_anti")
        )


class DimensionExport:
    """CSV exports of the dimensions, with headers, which the collector uses to split its queries."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.tables = {
            dimension: StoredTable(
                spark,
                f"{base_path}/{dimension.name}",
                csv_format(dimension.schema, header=True),
            )
            for dimension in DIMENSIONS
        }

    def read(self) -> Dimensions:
        """Read the exported files as DataFrames."""
        return {dimension: table.read() for dimension, table in self.tables.items()}

    def replace(self, downloads_df: DataFrame) -> None:
        """Overwrite each export with the latest usable download of its code list."""
        latest_dimensions = build_from_latest_downloads(
            code_lists.newest_entries(downloads_df)
        )
        jobs = (
            partial(self.tables[dim].replace, df)
            for dim, df in latest_dimensions.items()
        )
        run_concurrently(self._spark, jobs)
