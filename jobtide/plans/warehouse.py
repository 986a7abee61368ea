"""Storage layout of the warehouse (written by jobs) and landing zone (written by collectors)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators.days import Days
from jobtide.operators.dimensions import COMMUNE, merge_commune_additions
from jobtide.plans.agency import AgencyFeed
from jobtide.plans.board import BoardFeed
from jobtide.plans.dimensions import DimensionExport, DimensionStore
from jobtide.plans.register import OfferRegister
from jobtide.sources import formats
from jobtide.sources.filesystem import FileSystem
from jobtide.sources.journal import Journal
from jobtide.sources.landing import LandingFolder
from jobtide.sources.literals import literal_rows, empty_dataframe
from jobtide.sources.store import DatedTable, StoredTable

REPORT_SCHEMAS = {
    "agency_payloads": schemas.PAYLOAD,
    "agency_quarantine": schemas.AGENCY_OFFER | {"reasons": "string"},
    "agency_reporting": schemas.AGENCY_REPORTING,
    "board_one_postcode": schemas.BOARD_TABLE,
    "board_payloads": schemas.PAYLOAD,
    "offer_summaries": {"feed": "string", "sketch": "binary"},
}


class Landing:
    """The landing zone that holds the collectors' output, by feed.

    ``responses`` are the unmodified service responses. ``raw_files`` come from collectors that
    flatten offers themselves and use ``line_end`` as the record separator. ``numbered_lines`` are
    raw lines that have been assigned an id.
    """

    def __init__(self, spark: SparkSession, base_path: str, line_end: str = "\n"):
        def build_feed_folders(
            subdir: str, **feed_formats: formats.FileFormat
        ) -> dict[str, LandingFolder]:
            return {
                feed: LandingFolder(spark, f"{base_path}/{feed}/{subdir}", file_format)
                for feed, file_format in feed_formats.items()
            }

        self.responses = build_feed_folders(
            "responses", agency=formats.AGENCY_RESPONSES, board=formats.BOARD_RESPONSES
        )
        self.raw_files = build_feed_folders(
            "raw",
            agency=formats.AGENCY_RAW.with_options(lineSep=line_end),
            board=formats.BOARD_RAW.with_options(lineSep=line_end),
        )
        self.numbered_lines = build_feed_folders(
            "lines", agency=formats.AGENCY_LINES, board=formats.BOARD_LINES
        )
        self.list_downloads = f"{base_path}/list_downloads"
        self.postal_directory = f"{base_path}/postal_directory"


class Warehouse:
    """The published tables of both feeds, under one base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path
        self.agency = AgencyFeed(spark, f"{base_path}/agency")
        self.board = BoardFeed(spark, f"{base_path}/board")
        self.dimensions = DimensionStore(spark, f"{base_path}/dimensions")
        self.dimension_export = DimensionExport(spark, f"{base_path}/dimension_export")
        self.register = OfferRegister(spark, f"{base_path}/register")
        self.unified_offers = StoredTable(
            spark,
            f"{base_path}/unified_offers",
            formats.parquet_format(schemas.UNIFIED_OFFER),
        )

    def communes(self) -> DataFrame:
        """Read the commune dimension. Raise if missing, as a load would hold back every offer."""
        table = self.dimensions.tables[COMMUNE]
        if not table.exists():
            raise LookupError(f"{self.folder} has no dimensions yet")
        return table.read()

    def add_communes(
        self, manual_rows: Iterable[Sequence] = (), csv_path: str | None = None
    ) -> None:
        """Insert missing communes and recover the offers that were held back for them.

        Both sources provide code, postcode, name and department; the CSV file has a header.
        """
        if not self.dimensions.tables[COMMUNE].exists():
            raise LookupError(f"{self.folder} has no communes to add to")
        string_schema = schemas.text_columns(*COMMUNE.schema)
        csv_df = empty_dataframe(self.spark, string_schema)
        if csv_path:
            options = {
                "header": True,
                "enforceSchema": False,
                "escape": '"',
                "multiLine": True,
            }
            csv_df = formats.FileFormat("csv", string_schema, options).read(
                self.spark, csv_path
            )
        additions_df = merge_commune_additions(
            literal_rows(self.spark, string_schema, manual_rows), csv_df
        )
        self.dimensions.insert_absent({COMMUNE: additions_df})
        self.agency.offers.recover(self.communes())

    def has_daily_runs(self, feed: str) -> bool:
        """Return whether any daily run has completed a stage for the feed."""
        pattern = f"{self.folder}/runs/*/{feed}"
        return FileSystem(self.spark, self.folder).last_match(pattern) is not None

    def progress(self, run_id: str, feed: str) -> Journal:
        """Return the journal of completed stages for a run and feed."""
        return Journal(self.spark, f"{self.folder}/runs/{run_id}/{feed}")

    def report(self, name: str) -> DatedTable:
        """Return one of the report tables defined in ``REPORT_SCHEMAS``."""
        path = f"{self.folder}/reports/{name}"
        return DatedTable(
            self.spark, path, formats.parquet_format(REPORT_SCHEMAS[name])
        )

    def publish_report(self, name: str, df: DataFrame, days: Days) -> DatedTable:
        """Overwrite the given days of a report table and return the table."""
        table = self.report(name)
        table.replace(df, days)
        return table

    def create_views(self) -> None:
        """Register the current tables as temp views: ``offre``, ``board_offres`` and dimensions."""
        self.agency.offers.current().createOrReplaceTempView("offre")
        self.board.offers.current().createOrReplaceTempView("board_offres")
        for dimension, df in self.dimensions.read().items():
            df.createOrReplaceTempView(dimension.name)
