"""Data quality reports on feed collection and on rows excluded from the loads."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import anomalies, census, collection, quality
from jobtide.operators import agency, board, postcodes
from jobtide.operators.days import collect_days
from jobtide.operators.dimensions import CONTRACT, OCCUPATION
from jobtide.queries.inputs import Archive, Replay


def agency_slice_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each agency slice as complete, truncated by the result cap or lost."""
    return collection.agency_slice_outcomes(
        Archive(spark, archive).table("agency_responses")
    )


def agency_slice_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Report daily collection coverage of all contract type and occupation combinations."""
    tables = Archive(spark, archive)
    return collection.agency_slice_coverage(
        tables.table("agency_responses"),
        tables.dimension(CONTRACT),
        tables.dimension(OCCUPATION),
    )


def board_slice_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each board category as complete, capped, lost or never requested."""
    tables = Archive(spark, archive)
    return collection.board_slice_outcomes(
        tables.table("board_responses"), tables.table("list_responses")
    )


def agency_rejected_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine and return the cleaned agency offers that fail validation, with all reasons."""
    replay = Replay(spark, archive)
    rejected = agency.rejected_rows(agency.clean(replay.agency_lines))
    days = collect_days(replay.agency_lines)
    return replay.warehouse.publish_report("agency_quarantine", rejected, days).read()


def agency_unknown_communes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the unknown commune codes that prevent valid agency offers from loading."""
    tables = Archive(spark, archive)
    return quality.unknown_communes(tables.agency_lines, tables.communes)


def agency_orphan_codes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the orphan codes that load without validation and are dropped by dimension joins."""
    tables = Archive(spark, archive)
    offers = tables.agency_loaded("code_rome", "code_naf", "code_contrat")
    return quality.orphan_codes(offers, tables.dimensions())


def agency_load_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each day's raw agency rows with their load outcomes."""
    tables = Archive(spark, archive)
    return quality.agency_reconciliation(tables.agency_lines, tables.communes)


def board_load_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each day's raw board rows with their load outcomes."""
    tables = Archive(spark, archive)
    return quality.board_reconciliation(
        tables.board_lines, postcodes.build_lookup(tables.directory)
    )


def board_place_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report each board place's join key and whether the join drops or duplicates its offers."""
    tables = Archive(spark, archive)
    places = board.clean(tables.board_lines, ["lieu"])
    return quality.place_audit(places, postcodes.build_lookup(tables.directory))


def feed_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each raw column per day: missing values, distinct values and maximum length."""
    tables = Archive(spark, archive)
    return quality.column_profile(tables.agency_lines, tables.board_lines)


def feed_volume_alerts(
    spark: SparkSession, archive: str, min_usual: float = 10, min_share: float = 0.5
) -> DataFrame:
    """Flag the days when offer volume for a contract type or sector is far below its baseline."""
    tables = Archive(spark, archive)
    return quality.volume_alerts(
        tables.agency_lines, tables.board_lines, min_usual, min_share
    )


def file_arrival_delays(spark: SparkSession, archive: str) -> DataFrame:
    """Report when each day's data was complete and how many offers a same-day run would miss."""
    tables = Archive(spark, archive)
    return quality.arrival_delays(tables.agency_lines, tables.board_lines)


def response_key_census(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the JSON keys and types in both feeds' offers per day, including unused keys."""
    tables = Archive(spark, archive)
    return census.profile_json_keys(
        tables.table("agency_responses"), tables.table("board_responses")
    )


def salary_anomalies(
    spark: SparkSession, archive: str, factor: float = anomalies.ANOMALY_FACTOR
) -> DataFrame:
    """Return the offers in both feeds that have implausible salaries, with the reasons."""
    tables = Archive(spark, archive)
    return anomalies.salary_anomalies(tables.agency_lines, tables.board_lines, factor)
