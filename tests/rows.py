"""Helpers to build test inputs and collect results. All test offers and names are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import to_ddl
from jobtide.sources.archive import TABLE_SCHEMAS

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in range(3, 7))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_line_ids = count(1)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named archive table's schema. Missing keys become null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the named archive table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name]))


def make_string_df(
    spark: SparkSession, values: Iterable[str | None], name: str = "text"
) -> DataFrame:
    """Build a DataFrame with a single string column."""
    return spark.createDataFrame(pa.table({name: pa.array(list(values), pa.string())}))


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from space-separated column names, inferring types from the values."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def write_archive(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as tuples (scalars for a single column), sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def make_agency_line(run_date: date = MONDAY, **changes) -> dict:
    """Build a valid raw agency record for an offer in Paris."""
    return {
        "line_id": next(_line_ids),
        "run_date": run_date,
        "rome_code": "D1102",
        "code_naf": "10.71C",
        "type_contrat": "CDI",
        "lieu_travail": "75056",
        "intitule": "Boulanger",
        "entreprise": "Fournil Exemple",
        "date_creation": "2025-03-01T08:00:00.000Z",
        "salaire": "Annuel de 30000 Euros None None None",
        "description": "Vous pétrissez.",
    } | changes


def make_board_line(run_date: date = MONDAY, **changes) -> dict:
    """Build a valid raw board record for the same vacancy as ``make_agency_line``."""
    return {
        "line_id": next(_line_ids),
        "run_date": run_date,
        "title": "Boulanger",
        "company": "Fournil Exemple",
        "location_name": "Paris, Île-de-France",
        "category": "Emplois Vente",
        "description": "Vous pétrissez.",
        "created": "2025-03-01T08:00:00Z",
        "salary_max": "32000",
        "salary_min": "28000",
        "contract_type": "permanent",
        "longitude": "2.35",
        "latitude": "48.85",
    } | changes


def make_response(page_no: int = 1, body: str | None = None, **changes) -> dict:
    """Build a response record for either feed, using a fixed crawl slice."""
    return {
        "run_date": MONDAY,
        "crawl_id": 1,
        "code_contrat": "CDI",
        "code_rome": "D1102",
        "category_tag": "vente",
        "page_no": page_no,
        "attempt_no": 1,
        "fetched_at": datetime(2025, 3, 3, 6),
        "http_status": 200,
        "body": body,
    } | changes


def make_agency_page(*titles: str) -> str:
    """Build an agency response body with one Paris offer per title."""
    offers = [
        {"intitule": title, "lieuTravail": {"commune": "75056"}} for title in titles
    ]
    return json.dumps({"resultats": offers})


def make_board_page(*titles: str) -> str:
    """Build a board response body with one Paris offer per title."""
    common_fields = {
        "location": {"display_name": "Paris"},
        "category": {"label": "Emplois Vente"},
    }
    return json.dumps(
        {"results": [{"title": title} | common_fields for title in titles]}
    )
