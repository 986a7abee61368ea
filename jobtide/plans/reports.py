"""Tables for services and dashboards, derived from the published offers."""

from jobtide.analytics import agency_indicators, payloads
from jobtide.operators.days import Days, days_to_dataframe
from jobtide.plans.warehouse import Warehouse


def publish_reports(warehouse: Warehouse, days: Days | None = None) -> None:
    """Overwrite the JSON payloads and dashboard table for ``days``, or each feed's latest day."""

    def select_days(published_days: Days) -> Days:
        return (
            published_days[-1:]
            if days is None
            else [day for day in published_days if day in days]
        )

    spark = warehouse.spark
    dimensions = warehouse.dimensions.read()
    if agency_days := select_days(warehouse.agency.offers.days()):
        offers_df = warehouse.agency.offers.read(agency_days)
        payloads_df = payloads.agency_payloads(
            offers_df, dimensions, days_to_dataframe(spark, agency_days)
        )
        warehouse.publish_report("agency_payloads", payloads_df, agency_days)
        reporting_df = agency_indicators.reporting_rows(offers_df, dimensions)
        warehouse.publish_report("agency_reporting", reporting_df, agency_days)
    if board_days := select_days(warehouse.board.offers.days()):
        offers_df = warehouse.board.offers.read(board_days)
        payloads_df = payloads.board_payloads(
            offers_df, days_to_dataframe(spark, board_days)
        )
        warehouse.publish_report("board_payloads", payloads_df, board_days)
