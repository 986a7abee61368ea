"""Read the archive of all collected data, stored as Parquet tables in one folder."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.schemas import to_ddl

TABLE_SCHEMAS = {
    "agency_offers": schemas.LINE_ORIGIN | schemas.AGENCY_OFFER,
    "board_offers": schemas.LINE_ORIGIN | schemas.BOARD_OFFER,
    "agency_responses": {"run_date": "date"} | schemas.AGENCY_RESPONSE,
    "board_responses": {"run_date": "date"} | schemas.BOARD_RESPONSE,
    "occupation_list": schemas.CODE_LIST,
    "industry_list": schemas.CODE_LIST,
    "contract_list": schemas.CODE_LIST,
    "commune_list": schemas.COMMUNE_LIST,
    "list_responses": schemas.LIST_DOWNLOAD,
    "postal_directory": schemas.POSTAL_DIRECTORY,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an archive table from ``<name>.parquet``, which can be a file or a folder."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )
