"""Expose archive tables as DataFrames for reports and as input files for jobs."""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import agency, board, postcodes
from jobtide.operators.dimensions import (
    COMMUNE,
    CONTRACT,
    INDUSTRY,
    OCCUPATION,
    Dimension,
    Dimensions,
    build_from_list,
)
from jobtide.plans.warehouse import Landing, Warehouse
from jobtide.schemas import AGENCY_OFFER, BOARD_OFFER, text_columns
from jobtide.session import new_working_path
from jobtide.sources import formats
from jobtide.sources.archive import read_table
from jobtide.sources.landing import LandingFolder
from jobtide.sources.line_ends import CRLF, csv_record

_LIST_TABLES = {
    OCCUPATION: "occupation_list",
    INDUSTRY: "industry_list",
    CONTRACT: "contract_list",
    COMMUNE: "commune_list",
}


class Archive:
    """Reader for an archive folder's tables and the derived DataFrames most reports use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an archive table by name."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def agency_lines(self) -> DataFrame:
        """Rows from the raw agency files."""
        return self.table("agency_offers")

    @cached_property
    def board_lines(self) -> DataFrame:
        """Rows from the raw board files."""
        return self.table("board_offers")

    @cached_property
    def directory(self) -> DataFrame:
        """The postal directory."""
        return self.table("postal_directory")

    @cached_property
    def communes(self) -> DataFrame:
        """The commune dimension."""
        return self.dimension(COMMUNE)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build a dimension from its archived reference list."""
        return build_from_list(self.table(_LIST_TABLES[dimension]), dimension)

    def dimensions(self, *requested: Dimension) -> Dimensions:
        """Return the requested dimensions, or all four if none are specified."""
        return {
            dimension: (
                self.communes if dimension is COMMUNE else self.dimension(dimension)
            )
            for dimension in requested or _LIST_TABLES
        }

    def agency_loaded(self, *columns: str) -> DataFrame:
        """Return ``run_date`` and the given columns of the agency offer table for all days."""
        return agency.loaded(self.agency_lines, self.communes, columns)

    def board_loaded(self, *columns: str) -> DataFrame:
        """Return ``run_date`` and the given cleaned board offer table columns for all days."""
        offers = board.clean(self.board_lines, ["lieu", *columns])
        matched = postcodes.join_all_postcodes(
            offers, postcodes.build_lookup(self.directory)
        )
        return matched.select("run_date", *columns)


class Replay(Archive):
    """An archive with an empty landing folder and warehouse for replaying jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        root = new_working_path(spark, "replay")
        self.landing = Landing(spark, f"{root}/landing")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.stream_folder = f"{root}/stream"

    def land_responses(self, feed: str) -> LandingFolder:
        """Write a feed's archived responses to its landing folder as JSON Lines."""
        folder = self.landing.responses[feed]
        folder.append(self.table(f"{feed}_responses"))
        return folder

    def land_raw_files(self, condition: Column) -> None:
        """Write both feeds' raw rows that match ``condition`` to their landing folders.

        The files follow the collectors' formats: agency records end with CRLF, and the board's
        ``location_name`` column is named ``location``.
        """
        record = csv_record(list(AGENCY_OFFER), "|")
        writer = (
            self.agency_lines.filter(condition)
            .select(record, "run_date")
            .write.mode("append")
        )
        writer = writer.option("maxRecordsPerFile", formats.ROWS_PER_CSV_FILE)
        writer.partitionBy("run_date").text(
            self.landing.raw_files["agency"].path, lineSep=CRLF
        )
        board_schema = text_columns(
            *(name.removesuffix("_name") for name in BOARD_OFFER)
        )
        lines = self.board_lines.filter(condition).withColumnRenamed(
            "location_name", "location"
        )
        folder = self.landing.raw_files["board"].path
        formats.csv_format(board_schema, header=True).write(lines, folder, ["run_date"])

    def land_postal_directory(self) -> str:
        """Write the postal directory as semicolon-delimited CSV and return its landing path."""
        formats.POSTAL_DIRECTORY.write(self.directory, self.landing.postal_directory)
        return self.landing.postal_directory


def split_into_batches(
    tables: Sequence[DataFrame], arrival_col: str, num_batches: int = 3
) -> Iterator[list[DataFrame]]:
    """Yield the tables' rows in ``num_batches`` batches of similar size, in arrival order."""
    arrival_times = reduce(DataFrame.union, (df.select(arrival_col) for df in tables))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        arrival_times.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        or []
    )
    is_remaining = F.lit(True)
    for boundary in boundaries:
        is_before_boundary = F.col(arrival_col) < F.lit(boundary.isoformat()).cast(
            "timestamp_ntz"
        )
        yield [df.filter(is_remaining & is_before_boundary) for df in tables]
        is_remaining = ~is_before_boundary
    yield [df.filter(is_remaining) for df in tables]
