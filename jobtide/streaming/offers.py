"""Streaming jobs that update offer tables, indicators and alerts as raw files arrive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from jobtide.analytics import agency_indicators, board_indicators
from jobtide.operators import agency, board
from jobtide.operators.ranking import count_offers
from jobtide.plans.agency import AgencyOffers
from jobtide.plans.board import BoardOffers
from jobtide.schemas import AGENCY_OFFER, FINGERPRINT
from jobtide.sources.formats import parquet_format
from jobtide.sources.store import DatedTable, KeyedTable
from jobtide.streaming.job import DailyMergeJob, StreamJob, touched

_SECTOR_METRICS_SCHEMA = {
    "secteur": "string",
    "nombre_offres": "bigint",
    "salaire_max": "float",
}
_COUNTED_OFFERS_SCHEMA = {"fingerprint": FINGERPRINT, "code_commune": "string"}
_COUNTS_SCHEMA = {"code_commune": "string", "nombre_offres": "bigint"}
_RANKING_SCHEMA = {
    "rang": "int",
    "code_commune": "string",
    "ville": "string",
    "nombre_offres": "bigint",
}


class AgencyLoadStream(DailyMergeJob):
    """Cleans and loads raw agency lines, recording quarantined rows and unknown communes."""

    def __init__(self, raw_df: DataFrame, communes: DataFrame, base_dir: str):
        super().__init__(raw_df, base_dir)
        self._communes = communes
        self.offers = AgencyOffers(self.spark, base_dir)
        self._appended_to.append(self.offers.stored)

    def result(self) -> DataFrame:
        return self.offers.read()

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        self.offers.add_lines(batch_df, self._communes, days)


class BoardLoadStream(DailyMergeJob):
    """Cleans and loads raw board lines, and maintains each sector's offer count and max salary."""

    def __init__(self, raw_df: DataFrame, lookup_df: DataFrame, base_dir: str):
        super().__init__(raw_df, base_dir)
        self._lookup = lookup_df
        self.offers = BoardOffers(self.spark, base_dir)
        self._figures = KeyedTable(
            self.spark, f"{base_dir}/sectors", _SECTOR_METRICS_SCHEMA, ["secteur"]
        )
        self._appended_to += [self.offers.stored, self._figures]

    def result(self) -> DataFrame:
        return self._figures.read()

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        self.offers.add_lines(batch_df, self._lookup, days)
        affected_df = touched(
            self.offers.read(days),
            board.add_cleaned_columns(batch_df),
            self._figures.key,
        )
        self._figures.append(board_indicators.sector_figures(affected_df), days)


class TopCommunesStream(DailyMergeJob):
    """Maintains the daily top communes, storing only each offer's fingerprint and commune."""

    def __init__(
        self, raw_df: DataFrame, communes: DataFrame, base_dir: str, top: int = 10
    ):
        valid_df = agency.select_valid_lines(raw_df)
        super().__init__(valid_df.select("run_date", *_COUNTED_OFFERS_SCHEMA), base_dir)
        self._communes = communes
        self._top = top
        self._counted = DatedTable(
            self.spark, f"{base_dir}/counted", parquet_format(_COUNTED_OFFERS_SCHEMA)
        )
        self._ranking = DatedTable(
            self.spark, f"{base_dir}/ranking", parquet_format(_RANKING_SCHEMA)
        )
        self._counts = KeyedTable(
            self.spark, f"{base_dir}/counts", _COUNTS_SCHEMA, ["code_commune"]
        )
        self._appended_to += [self._counted, self._counts]

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        self._counted.append(
            self._counted.unseen(batch_df, ["fingerprint"], days), days
        )
        affected_df = touched(self._counted.read(days), batch_df, self._counts.key)
        self._counts.append(count_offers(affected_df, *self._counts.key), days)
        counts_df = self._counts.read(days)
        ranking_df = agency_indicators.top_counted_communes(
            counts_df, self._communes, self._top
        )
        self._ranking.replace(ranking_df, days)


class KeywordAlertStream(StreamJob):
    """Appends each matching agency offer once, in the micro-batch where it first arrives.

    Offers must be deduplicated across all days, so this job does use Spark's state store. It holds
    one fingerprint per alert; the file sink provides exactly-once output.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        base_dir: str,
        terms: Iterable[str] = agency.DATA_ENGINEER_TERMS,
        codes: Iterable[str] = agency.DATA_ENGINEER_CODES,
    ):
        super().__init__(
            agency.add_fingerprint(agency.filter_matching_offers(raw_df, terms, codes)),
            base_dir,
        )
        self._alerts = f"{base_dir}/alerts"

    def result(self) -> DataFrame:
        return parquet_format(AGENCY_OFFER).read(self.spark, self._alerts)

    def _writer(self) -> DataStreamWriter:
        alerts_df = self.arrivals.dropDuplicates(["fingerprint"]).select(*AGENCY_OFFER)
        return alerts_df.writeStream.format("parquet").option("path", self._alerts)
