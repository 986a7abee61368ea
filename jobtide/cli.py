"""Load job offers from two feeds and compute labour-market indicators."""

import csv
import importlib
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics.agency_indicators import FEATURED_OCCUPATION
from jobtide.plans.daily import FEEDS, run_daily
from jobtide.plans.database import ServingDatabase
from jobtide.plans.indicators import Indicators
from jobtide.plans.reports import publish_reports
from jobtide.plans.upkeep import RETENTION_DAYS, expire_and_compact
from jobtide.plans.warehouse import Landing, Warehouse
from jobtide.session import build_session
from jobtide.sources.database import Database
from jobtide.sources.formats import read_list_downloads
from jobtide.sources.line_ends import CRLF, LF
from jobtide.sources.store import TARGET_FILE_BYTES
from jobtide.streaming.catalog import Streams


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(f"jobtide {options.command}"), options)


def _run_dimensions(spark: SparkSession, options: Namespace) -> None:
    """Add new codes from the downloaded lists, export them, and load pending offers."""
    warehouse = Warehouse(spark, options.warehouse)
    downloads = read_list_downloads(
        spark, Landing(spark, options.landing).list_downloads
    )
    warehouse.dimensions.refresh(downloads)
    warehouse.dimension_export.replace(downloads)
    warehouse.agency.offers.recover(warehouse.communes())


def _add_communes(spark: SparkSession, options: Namespace) -> None:
    """Add communes that a load has reported as unknown, and load pending offers."""
    Warehouse(spark, options.warehouse).add_communes(options.commune, options.file)


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Extract, archive, clean and load the landed responses, or clean and load flat CSV files."""
    run_daily(
        Landing(spark, options.landing, options.line_end),
        Warehouse(spark, options.warehouse),
        options.run_id,
        options.run_date,
        feeds=options.feed or FEEDS,
        strict=options.strict,
        from_raw_files=options.raw_files,
    )


def _run_maintenance(spark: SparkSession, options: Namespace) -> None:
    """Drop expired partitions of the offer tables, compact the rest, and print unused folders."""
    warehouse = Warehouse(spark, options.warehouse)
    for feed in options.feed or FEEDS:
        store = getattr(warehouse, feed).offers.stored
        expire_and_compact(store, options.keep_days, options.file_bytes)
        for folder in store.unused_folders():
            print(folder)


def _publish_reports(spark: SparkSession, options: Namespace) -> None:
    """Publish the JSON documents and the dashboard table of the latest day, or of given days."""
    publish_reports(Warehouse(spark, options.warehouse), options.run_date)


def _update_register(spark: SparkSession, options: Namespace) -> None:
    """Merge the landed numbered lines into the persistent offer register."""
    lines = Landing(spark, options.landing).numbered_lines
    register = Warehouse(spark, options.warehouse).register
    register.merge(*(lines[feed].read(options.run_date) for feed in FEEDS))


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates a table as files land."""
    landing = Landing(spark, options.landing, options.line_end)
    streams = Streams(landing, Warehouse(spark, options.warehouse))
    getattr(streams, options.name)().start(options.every).awaitTermination()


def _compute_indicator(spark: SparkSession, options: Namespace) -> None:
    """Compute an indicator from the latest published day, or from given days."""
    indicators = Indicators(Warehouse(spark, options.warehouse), options.run_date)
    arguments = {
        "top_communes_for_occupation": [options.occupation],
        "offers_by_sector_id": [options.sector_id],
    }
    _write_or_show(
        getattr(indicators, options.name)(*arguments.get(options.name, [])),
        options.output,
    )


def _export_to_database(spark: SparkSession, options: Namespace) -> None:
    """Copy the dimensions and the latest offers into a relational database."""
    warehouse = Warehouse(spark, options.warehouse)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    serving_db = ServingDatabase(spark, Database(options.url, properties))
    serving_db.insert_absent(warehouse.dimensions.read())
    # Leave a feed's serving table unchanged if it has no published data.
    if warehouse.agency.offers.days():
        serving_db.refresh_agency_offers(warehouse.agency.offers.current())
    if warehouse.board.offers.days():
        serving_db.replace_board_offers(warehouse.board.offers.current())


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query from jobtide.queries against an archive."""
    module_name, _, function_name = options.name.partition(".")
    query = getattr(
        importlib.import_module(f"jobtide.queries.{module_name}"), function_name
    )
    _write_or_show(query(spark, options.archive), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="jobtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *folder_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder_arg in folder_args:
            subparser.add_argument(f"--{folder_arg}", required=True, metavar="FOLDER")
        return subparser

    date_kwargs = {
        "type": date.fromisoformat,
        "action": "append",
        "help": "YYYY-MM-DD; may be repeated",
    }
    output_kwargs = {
        "metavar": "FOLDER",
        "help": "write Parquet here instead of showing the first rows",
    }
    crlf_kwargs = {
        "dest": "line_end",
        "action": "store_const",
        "const": CRLF,
        "default": LF,
    }

    add_command("dimensions", _run_dimensions, "landing", "warehouse")

    communes = add_command("add-communes", _add_communes, "warehouse")
    communes.add_argument(
        "--file", help="CSV: code_commune,code_postal,libelle,code_departement"
    )
    communes.add_argument(
        "--commune",
        type=_parse_commune,
        action="append",
        default=[],
        help="one record like those of the file; may be repeated",
    )

    daily = add_command("daily", _run_daily, "landing", "warehouse")
    daily.add_argument(
        "--run-id", required=True, help="start the same id again to resume"
    )
    daily.add_argument("--run-date", **date_kwargs)
    daily.add_argument("--feed", choices=FEEDS, action="append")
    daily.add_argument(
        "--strict", action="store_true", help="refuse agency days with invalid rows"
    )
    daily.add_argument(
        "--raw-files", action="store_true", help="start from flat CSV files"
    )
    daily.add_argument(
        "--crlf", **crlf_kwargs, help="for raw files that stop without a line end"
    )

    upkeep = add_command("upkeep", _run_maintenance, "warehouse")
    upkeep.add_argument("--feed", choices=FEEDS, action="append")
    upkeep.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    upkeep.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    add_command("reports", _publish_reports, "warehouse").add_argument(
        "--run-date", **date_kwargs
    )
    add_command("register", _update_register, "landing", "warehouse").add_argument(
        "--run-date", **date_kwargs
    )

    watch = add_command("watch", _watch, "landing", "warehouse")
    watch.add_argument("name", choices=_public_methods(Streams))
    watch.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    watch.add_argument("--crlf", **crlf_kwargs, help="raw files end records with CR LF")

    indicator = add_command("indicator", _compute_indicator, "warehouse")
    indicator.add_argument("name", choices=_public_methods(Indicators))
    indicator.add_argument("--run-date", **date_kwargs)
    indicator.add_argument("--occupation", default=FEATURED_OCCUPATION)
    indicator.add_argument("--sector-id", type=int, default=0)
    indicator.add_argument("--output", **output_kwargs)

    database = add_command("database", _export_to_database, "warehouse")
    database.add_argument("--url", required=True, help="a JDBC address")
    database.add_argument("--properties", type=Path, help="a JSON file with the login")

    query = add_command("query", _run_query, "archive")
    query.add_argument("name", help="module and function, such as market.demand_cube")
    query.add_argument("--output", **output_kwargs)
    return parser


def _parse_commune(record: str) -> tuple[str, ...]:
    code, postcode, name, department = next(csv.reader([record]))
    return code, postcode, name, department


def _public_methods(cls: type) -> list[str]:
    return [name for name in vars(cls) if not name.startswith("_")]
