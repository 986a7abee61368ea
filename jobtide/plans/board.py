"""The board feed's tables and its daily stages."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import board, postcodes
from jobtide.operators.days import Days
from jobtide.schemas import BOARD_OFFER_TYPED, BOARD_TABLE, FINGERPRINT
from jobtide.sources import formats
from jobtide.sources.landing import LandingFolder
from jobtide.sources.store import DatedTable

_STORAGE_FORMAT = formats.offer_table_format(
    BOARD_TABLE | {"lieu": "string", "fingerprint": FINGERPRINT}
)


class BoardOffers:
    """The board offer table. Offers with no matching postcode are stored in separate partitions."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.stored = DatedTable(
            spark, f"{base_path}/offers", _STORAGE_FORMAT, split_by="outcome"
        )

    def days(self) -> list[date]:
        """Return the published days in ascending order."""
        return self.stored.days()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read offers for the given published days, or all, with one row per offer and postcode."""
        return _select_loaded_rows(self.stored.read(days))

    def current(self) -> DataFrame:
        """Read the offers for the latest published day."""
        return _select_loaded_rows(self.stored.current())

    def unmatched(self, days: Days | None = None) -> DataFrame:
        """Return the cleaned offers whose location is missing or not in the postcode lookup."""
        unmatched_df = self.stored.read(days).filter(
            F.col("outcome") == postcodes.UNMATCHED
        )
        return unmatched_df.select("run_date", *board.CLEANED_COLUMNS)

    def replace(self, cleaned_df: DataFrame, lookup_df: DataFrame, days: Days) -> None:
        """Overwrite the given days with their cleaned rows."""
        self.stored.replace(
            _STORAGE_FORMAT.padded(
                postcodes.classify_load_outcomes(cleaned_df, lookup_df)
            ),
            days,
        )

    def add_lines(self, lines_df: DataFrame, lookup_df: DataFrame, days: Days) -> None:
        """Clean and append the raw lines for ``days``, skipping those added by an earlier call."""
        new_lines_df = self.stored.unseen(
            board.filter_offer_lines(lines_df), ["fingerprint"], days
        )
        self.stored.append(
            postcodes.classify_load_outcomes(
                board.add_cleaned_columns(new_lines_df), lookup_df
            ),
            days,
        )


class BoardFeed:
    """The board feed's raw files, offer table and JSON archive, under one base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.raw = DatedTable(spark, f"{base_path}/raw", formats.BOARD_RAW)
        self.offers = BoardOffers(spark, base_path)
        # Partition by a separate column so that each JSON record retains its run date.
        self._archive = DatedTable(
            spark, f"{base_path}/json_archive", formats.BOARD_ARCHIVE, day_column="day"
        )

    def extract(
        self, responses: LandingFolder, days: Days, *, append: bool = False
    ) -> None:
        """Flatten landed responses into raw files. With ``append``, add only the missing rows."""
        publish = self.raw.append_missing if append else self.raw.replace
        publish(board.extract(responses.read(days)), days)

    def extracted(self, days: Days | None = None) -> DataFrame:
        """Read the raw files, casting salaries and coordinates to numeric types."""
        cast_exprs = (
            f"try_cast({name} AS {data_type})"
            for name, data_type in BOARD_OFFER_TYPED.items()
        )
        return self.raw.read(days).selectExpr("run_date", *cast_exprs)

    def cleaned(self, days: Days, landed: LandingFolder | None = None) -> DataFrame:
        """Return cleaned rows from the extracted or landed raw files, without storing them."""
        return board.clean((landed or self.raw).read(days), sift=True)

    def load(
        self, postal_path: str, days: Days, landed: LandingFolder | None = None
    ) -> None:
        """Clean the raw files, match locations to postcodes and overwrite offers for ``days``."""
        lookup_df = postcodes.build_lookup(
            formats.read_postal_names(self._spark, postal_path)
        )
        self.offers.replace(self.cleaned(days, landed), lookup_df, days)

    def archive(self, days: Days) -> None:
        """Append extracted offers missing from the JSON archive, preserving duplicate counts."""
        self._archive.append_missing(
            self.extracted(days).withColumn("day", F.col("run_date")), days
        )

    def archived(self) -> DataFrame:
        """Read all records from the JSON archive."""
        return self._archive.read().drop("day")

    def stages(
        self, landed: LandingFolder, postal_path: str, *, is_flat: bool
    ) -> dict[str, Callable[[Days], None]]:
        """Return the daily stages by name, in execution order. Flat input only needs loading."""
        if is_flat:
            return {"load": partial(self.load, postal_path, landed=landed)}
        return {
            "extract": partial(self.extract, landed),
            "archive": self.archive,
            "load": partial(self.load, postal_path),
        }


def _select_loaded_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(F.col("outcome") == postcodes.LOADED).select(
        "run_date", *BOARD_TABLE
    )
