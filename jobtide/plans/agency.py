"""The agency feed's tables and its daily extract, clean and load stages."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import agency
from jobtide.operators.days import Days
from jobtide.operators.ranking import count_offers
from jobtide.schemas import AGENCY_TABLE, FINGERPRINT
from jobtide.sources import formats
from jobtide.sources.landing import LandingFolder
from jobtide.sources.store import DatedTable

RECOVERED = "recovered"

_STORAGE_FORMAT = formats.offer_table_format(
    {"id_offre": "bigint"}
    | AGENCY_TABLE
    | {"reasons": "string", "date_text": "string", "fingerprint": FINGERPRINT}
)
_UNKNOWN_COMMUNES_FORMAT = formats.parquet_format(
    {"code_commune": "string", "nombre_offres": "bigint"}
)


class StrictLoadError(ValueError):
    """Raised when a strict load finds invalid rows, counted per day in ``invalid_rows``."""

    def __init__(self, invalid_rows: Mapping[date, int]):
        summary = ", ".join(
            f"{day} ({count})" for day, count in sorted(invalid_rows.items())
        )
        super().__init__(f"days refused for invalid rows: {summary}")
        self.invalid_rows = dict(invalid_rows)


class AgencyOffers:
    """The agency offer table, including quarantined and held-back rows.

    A load reads its input once and publishes the loaded, rejected and held-back rows atomically.
    The table is partitioned by outcome, so each view below scans only its own files.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.stored = DatedTable(
            spark, f"{base_path}/offers", _STORAGE_FORMAT, split_by="outcome"
        )
        self.unknown_communes = DatedTable(
            spark, f"{base_path}/unknown_communes", _UNKNOWN_COMMUNES_FORMAT
        )

    def days(self) -> list[date]:
        """Return the published days in ascending order."""
        return self.stored.days()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read offers for the given published days, or all. ``id_offre`` is unique within a day."""
        return _offers(self.stored.read(days), agency.LOADED, RECOVERED)

    def current(self) -> DataFrame:
        """Read the offers for the latest published day."""
        return _offers(self.stored.current(), agency.LOADED, RECOVERED)

    def quarantine(self, days: Days | None = None) -> DataFrame:
        """Return the invalid rows as they appeared in the cleaned files, with their ``reasons``."""
        column_mapping = agency.TABLE_NAMES | {"date_creation": "date_text"}
        columns = (F.col(source).alias(name) for name, source in column_mapping.items())
        rejected_df = self.stored.read(days).filter(F.col("outcome") == agency.REJECTED)
        return rejected_df.select("run_date", *columns, "reasons")

    def held_back(self, days: Days | None = None) -> DataFrame:
        """Return the valid offers held back for an unknown commune and not yet recovered."""
        held_back_df = _offers(self.stored.read(days), agency.HELD_BACK)
        return held_back_df.join(
            self.recovered(days), ["run_date", "id_offre"], "left_anti"
        )

    def recovered(self, days: Days | None = None) -> DataFrame:
        """Return the offers added by ``recover``."""
        return _offers(self.stored.read(days), RECOVERED)

    def replace(self, cleaned_df: DataFrame, communes: DataFrame, days: Days) -> None:
        """Overwrite the given days with their cleaned rows and report unknown communes."""
        classified_df = agency.classify_load_outcomes(
            self.stored.of_days(cleaned_df, days), communes
        )
        with_ids_df = classified_df.withColumn(
            "id_offre", F.monotonically_increasing_id()
        )
        self.stored.replace(_STORAGE_FORMAT.padded(with_ids_df), days)
        self._report_unknown_communes(days)

    def replace_strictly(
        self, cleaned_df: DataFrame, communes: DataFrame, days: Days
    ) -> None:
        """Overwrite days with no invalid rows, then raise ``StrictLoadError`` for any others."""
        invalid_df = self.stored.of_days(cleaned_df, days).filter(~agency.is_valid())
        invalid_counts = dict(invalid_df.groupBy("run_date").count().collect())
        if valid_days := [day for day in days if day not in invalid_counts]:
            self.replace(cleaned_df, communes, valid_days)
        if invalid_counts:
            raise StrictLoadError(invalid_counts)

    def add_lines(self, lines_df: DataFrame, communes: DataFrame, days: Days) -> None:
        """Clean and append the raw lines for ``days``, skipping those added by an earlier call."""
        new_lines_df = self.stored.unseen(
            agency.fill_defaults(lines_df), ["fingerprint"], days
        )
        max_id = self.stored.read(days, missing_ok=True).agg(F.max("id_offre")).scalar()
        new_id = F.ifnull(max_id + 1, F.lit(0)) + F.monotonically_increasing_id()
        self.stored.append(
            agency.classify_load_outcomes(new_lines_df, communes).withColumn(
                "id_offre", new_id
            ),
            days,
        )
        self._report_unknown_communes(days)

    def recover(self, communes: DataFrame, days: Days | None = None) -> None:
        """Append held-back offers whose commune is now known, without rewriting other rows."""
        days = self.days() if days is None else days
        matched_df = agency.join_communes(self.held_back(days), communes, "left_semi")
        self.stored.append(
            _STORAGE_FORMAT.padded(matched_df).withColumn("outcome", F.lit(RECOVERED))
        )
        self._report_unknown_communes(days)

    def _report_unknown_communes(self, days: Days) -> None:
        report_df = count_offers(self.held_back(days), "run_date", "code_commune")
        self.unknown_communes.replace(report_df, days)


class AgencyFeed:
    """The agency feed's raw files, cleaned files and offer table, under one base path.

    Each stage processes all its days in one batch and fails if the upstream stage has not
    published all of them.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.raw = DatedTable(spark, f"{base_path}/raw", formats.AGENCY_RAW)
        self.cleaned = DatedTable(spark, f"{base_path}/cleaned", formats.AGENCY_CLEANED)
        self.offers = AgencyOffers(spark, base_path)

    def extract(
        self, responses: LandingFolder, days: Days, *, append: bool = False
    ) -> None:
        """Flatten landed responses into raw files. With ``append``, add only the missing rows."""
        publish = self.raw.append_missing if append else self.raw.replace
        publish(agency.extract(responses.read(days)), days)

    def clean(self, days: Days, landed: LandingFolder | None = None) -> None:
        """Clean the extracted or landed raw files and overwrite the cleaned files for ``days``."""
        self.cleaned.replace(
            agency.clean((landed or self.raw).read(days), sift=True), days
        )

    def load(self, communes: DataFrame, days: Days, *, strict: bool = False) -> None:
        """Overwrite offers for ``days``. With ``strict``, one invalid value rejects its day."""
        replace = self.offers.replace_strictly if strict else self.offers.replace
        replace(self.cleaned.read(days), communes, days)

    def stages(
        self, landed: LandingFolder, communes: DataFrame, *, strict: bool, is_flat: bool
    ) -> dict[str, Callable[[Days], None]]:
        """Return the daily stages by name, in execution order. Flat input skips extraction."""
        load = partial(self.load, communes, strict=strict)
        if is_flat:
            return {"clean": partial(self.clean, landed=landed), "load": load}
        return {
            "extract": partial(self.extract, landed),
            "clean": self.clean,
            "load": load,
        }


def _offers(stored_df: DataFrame, *outcomes: str) -> DataFrame:
    filtered_df = stored_df.filter(F.col("outcome").isin(*outcomes))
    return filtered_df.select("run_date", "id_offre", *AGENCY_TABLE)
