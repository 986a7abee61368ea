"""Queries on the code lists and the dimensions built from them."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import code_lists
from jobtide.operators.dimensions import union_dimensions, detect_drift
from jobtide.queries.inputs import Archive, Replay
from jobtide.session import materialize


def dimensions_build(spark: SparkSession, archive: str) -> DataFrame:
    """Build the four dimensions from code lists and manual entries, and return the stored rows."""
    replay = Replay(spark, archive)
    store = replay.warehouse.dimensions
    store.insert_absent(replay.dimensions())
    return union_dimensions(store.read())


def reference_lists_read(spark: SparkSession, archive: str) -> DataFrame:
    """Return every entry of every usable code list download, with its position in the list."""
    return code_lists.entries(Archive(spark, archive).table("list_responses")).drop(
        "fetched_at"
    )


def dimensions_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored dimensions after inserting new codes from later downloads."""
    replay = Replay(spark, archive)
    store = replay.warehouse.dimensions
    store.insert_absent(replay.dimensions())
    store.refresh(replay.table("list_responses"))
    return union_dimensions(store.read(), "added_by")


def dimensions_csv_export(spark: SparkSession, archive: str) -> DataFrame:
    """Export the latest code lists as dimension CSV files and read them back."""
    replay = Replay(spark, archive)
    export = replay.warehouse.dimension_export
    export.replace(replay.table("list_responses"))
    return union_dimensions(export.read())


def reference_list_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the codes added, removed or changed in the latest lists since the initial build."""
    tables = Archive(spark, archive)
    latest_entries_df = materialize(
        code_lists.newest_entries(tables.table("list_responses"))
    )
    return detect_drift(tables.dimensions(), latest_entries_df)
