"""Offer lifecycle queries across the archived run dates."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import history
from jobtide.operators.days import feed_days
from jobtide.queries.inputs import Archive, Replay, split_into_batches


def offer_history(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the files into the offer register in arrival order and return the stored history."""
    replay = Replay(spark, archive)
    register = replay.warehouse.register
    for batch in split_into_batches(
        [replay.agency_lines, replay.board_lines], "landed_at"
    ):
        register.merge(*batch)
    return register.history()


def snapshot_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Report new, retained, returning and withdrawn offers between consecutive snapshots."""
    return history.snapshot_changes(*_build_register_and_days(Archive(spark, archive)))


def offer_online_spells(spark: SparkSession, archive: str) -> DataFrame:
    """Return each offer's online intervals, from which any past snapshot can be rebuilt."""
    return history.build_online_intervals(
        *_build_register_and_days(Archive(spark, archive))
    )


def offer_survival(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate how long agency offers stay online, by contract type."""
    return history.estimate_survival(Archive(spark, archive).agency_lines)


def _build_register_and_days(tables: Archive) -> tuple[DataFrame, DataFrame]:
    lines = (tables.agency_lines, tables.board_lines)
    return history.register(history.extract_observations(*lines)), feed_days(*lines)
