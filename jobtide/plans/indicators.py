"""The ten standard indicators, computed from a warehouse's published tables."""

from pyspark.sql import DataFrame

from jobtide.analytics import agency_indicators, board_indicators
from jobtide.operators.days import Days, days_to_dataframe
from jobtide.operators.dimensions import COMMUNE, INDUSTRY, OCCUPATION, Dimension
from jobtide.plans.warehouse import Warehouse


class Indicators:
    """Indicators for the given days or each feed's latest published day, sorted for display."""

    def __init__(self, warehouse: Warehouse, days: Days | None = None):
        self._warehouse = warehouse
        self._agency_days = days or warehouse.agency.offers.days()[-1:]
        self._board_days = days or warehouse.board.offers.days()[-1:]

    def top_industries(self) -> DataFrame:
        """Return the five industries with the most agency offers."""
        return _order_by_rank(agency_indicators.top_industries(*self._agency(INDUSTRY)))

    def top_occupations(self) -> DataFrame:
        """Return the ten occupations with the most agency offers."""
        return _order_by_rank(
            agency_indicators.top_occupations(*self._agency(OCCUPATION))
        )

    def top_communes(self) -> DataFrame:
        """Return the ten communes with the most agency offers."""
        return _order_by_rank(agency_indicators.top_communes(*self._agency(COMMUNE)))

    def top_communes_for_data_engineers(self) -> DataFrame:
        """The ten communes with the most agency offers for data engineers."""
        return _order_by_rank(
            agency_indicators.top_communes_for_keywords(*self._agency(COMMUNE))
        )

    def top_communes_for_occupation(self, occupation_code: str) -> DataFrame:
        """Return the ten communes with the most agency offers for an occupation code."""
        input_dfs = self._agency(COMMUNE)
        return _order_by_rank(
            agency_indicators.top_communes_for_occupation(*input_dfs, occupation_code)
        )

    def offer_count(self) -> DataFrame:
        """Count the rows in the board offer table for each day."""
        days = days_to_dataframe(self._warehouse.spark, self._board_days)
        return board_indicators.offer_count(self._board(), days).orderBy("run_date")

    def sectors(self) -> DataFrame:
        """Return the board's sectors with their ids."""
        return board_indicators.sectors(self._board()).orderBy("run_date", "secteur_id")

    def offers_by_sector_id(self, sector_id: int) -> DataFrame:
        """Return the board's offers in one sector. An unknown id raises ``KeyError``."""
        offers_df = self._board()
        sectors_df = board_indicators.sectors(offers_df)
        return board_indicators.offers_by_sector_id(
            offers_df, sectors_df, sector_id, strict=True
        )

    def offers_per_sector(self) -> DataFrame:
        """Rank the board's sectors by row count."""
        return _order_by_rank(board_indicators.offers_per_sector(self._board()))

    def max_salary(self) -> DataFrame:
        """Rank the board's sectors by maximum salary."""
        return _order_by_rank(board_indicators.max_salary(self._board()))

    def _agency(self, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        offers_df = self._warehouse.agency.offers.read(self._agency_days)
        return offers_df, self._warehouse.dimensions.tables[dimension].read()

    def _board(self) -> DataFrame:
        return self._warehouse.board.offers.read(self._board_days)


def _order_by_rank(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.orderBy("run_date", "rang")
