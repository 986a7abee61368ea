"""Match offers for the same vacancy across both feeds, regardless of arrival order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.analytics import cross_feed
from jobtide.operators import agency, board
from jobtide.operators.stacking import union_feeds, union_with_label
from jobtide.schemas import FINGERPRINT
from jobtide.session import materialize
from jobtide.sources.formats import parquet_format
from jobtide.sources.store import DatedTable
from jobtide.streaming.job import DailyMergeJob, touched

_OFFERS_SCHEMA = {
    "feed": "string",
    "fingerprint": FINGERPRINT,
    "line_id": "bigint",
    "vacancy": "string",
    "date_creation": "date",
}
_OFFER_IDS_SCHEMA = {"agency_offer_id": "bigint", "board_offer_id": "bigint"}
_PAIR_SCHEMA = {
    "agency_fingerprint": FINGERPRINT,
    "board_fingerprint": FINGERPRINT,
    "days_apart": "int",
}

# All stored offer columns except the id, which a late-arriving line can lower.
_OFFER_COLUMNS = ["month", "feed", "fingerprint", "vacancy", "date_creation"]

_MAX_DAYS_IN_MONTH = 31


class CrossFeedStream(DailyMergeJob):
    """Incrementally maintains the pairs produced by ``cross_feed.match_offers``.

    Matching offers are created within days of each other, however late they arrive, so offers and
    pairs are partitioned by creation month. Each batch looks up only its own vacancies and appends
    pairs only for offers that are new or whose id it lowers. Reads return each pair's lowest ids.
    """

    day_column = "month"

    def __init__(
        self,
        agency_lines: DataFrame,
        board_lines: DataFrame,
        communes: DataFrame,
        postal_directory: DataFrame,
        path: str,
        max_days: int = cross_feed.MAX_DAYS_APART,
    ):
        agency_offers = cross_feed.with_agency_common_columns(
            agency.add_fingerprint(agency_lines), communes
        )
        cleaned_board_offers = board.add_cleaned_columns(
            board.filter_offer_lines(board_lines)
        )
        board_offers = cross_feed.with_board_common_columns(
            cleaned_board_offers, postal_directory
        )
        keyed_offers = cross_feed.with_vacancy_key(
            union_feeds(agency_offers, board_offers)
        ).select(*_OFFERS_SCHEMA)
        super().__init__(_with_month(keyed_offers.dropna()), path)
        self._max_days = max_days
        self._offers, self._pairs = (
            DatedTable(
                self.spark, f"{path}/{name}", parquet_format(schema), day_column="month"
            )
            for name, schema in (
                ("offers", _OFFERS_SCHEMA),
                ("pairs", _OFFER_IDS_SCHEMA | _PAIR_SCHEMA),
            )
        )
        self._appended_to.append(self._offers)

    def result(self) -> DataFrame:
        min_ids = (F.min(name).alias(name) for name in _OFFER_IDS_SCHEMA)
        return (
            self._pairs.read()
            .groupBy(*_PAIR_SCHEMA)
            .agg(*min_ids)
            .select(*_OFFER_IDS_SCHEMA, "days_apart")
        )

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        months = self._months_near(days)
        stored_df = touched(self._offers.read(months), batch_df, ["vacancy"])
        min_stored_id = F.min(F.when(F.col("origin") == "stored", F.col("line_id")))
        offers = materialize(
            union_with_label("origin", {"stored": stored_df, "batch": batch_df})
            .groupBy(_OFFER_COLUMNS)
            .agg(
                F.min("line_id").alias("offer_id"),
                (~min_stored_id.eqNullSafe(F.min("line_id"))).alias("is_new"),
            )
        )
        # Join new agency offers to all board offers, and existing ones only to new board offers.
        is_new = F.col("is_new")
        board_keys = F.array_distinct(F.array(F.lit(True), ~is_new))
        join_keys = F.when(F.col("feed") == "agency", F.array(is_new)).otherwise(
            board_keys
        )
        exploded_offers = offers.withColumn("meeting", F.explode(join_keys))
        pairs = cross_feed.pairs(
            exploded_offers,
            ["vacancy", "meeting"],
            ["offer_id", "fingerprint"],
            self._max_days,
        )
        # Write pairs first so a retry after a crash between the writes still sees the offers as new.
        self._pairs.append(_with_month(pairs))
        self._offers.append(
            offers.filter(is_new).withColumnRenamed("offer_id", "line_id"), days
        )
        self._pairs.tidy(months)

    def _months_near(self, months: list[date]) -> list[date]:
        """Return the stored month partitions that may contain matches for offers in ``months``."""
        window_days = _MAX_DAYS_IN_MONTH + self._max_days
        return [
            stored_month
            for stored_month in self._offers.days()
            if any(abs((stored_month - month).days) < window_days for month in months)
        ]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date_creation", "month"))
