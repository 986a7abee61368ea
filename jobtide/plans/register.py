"""The persistent register of all offers ever collected."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import history
from jobtide.operators.days import feed_days
from jobtide.schemas import FINGERPRINT
from jobtide.sources.formats import parquet_format
from jobtide.sources.store import StoredTable

_OFFERS_FORMAT = parquet_format(
    {
        "feed": "string",
        "fingerprint": FINGERPRINT,
        "offer_id": "bigint",
        "days": "array<date>",
    }
)
_FEED_DAYS_FORMAT = parquet_format({"feed": "string", "run_date": "date"})


class OfferRegister:
    """Ingests raw lines incrementally, so offer history never requires rereading old files.

    Each merge appends a partial register built from its own input, so its cost is proportional to
    the new data. Parts are merged on read, and the newest are compacted into one whenever there
    are too many.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.parts = StoredTable(spark, f"{base_path}/offers", _OFFERS_FORMAT)
        self.feed_days = StoredTable(spark, f"{base_path}/feed_days", _FEED_DAYS_FORMAT)

    def merge(self, agency_lines_df: DataFrame, board_lines_df: DataFrame) -> None:
        """Upsert offers into the register. Safe to retry after a failure."""
        self.feed_days.append(feed_days(agency_lines_df, board_lines_df))
        self.parts.append(
            history.register(
                history.extract_observations(agency_lines_df, board_lines_df)
            )
        )
        self.feed_days.tidy(lambda df: df.distinct())
        self.parts.tidy(history.merge_registers)

    def offers(self) -> DataFrame:
        """Return the merged register, with one row per offer."""
        return history.merge_registers(self.parts.read())

    def history(self) -> DataFrame:
        """Return when each offer was first and last seen, and whether it is still online."""
        return history.offer_history(self.offers(), self.feed_days.read())
