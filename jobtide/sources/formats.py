"""File format definitions and readers for the feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.schemas import Schema, to_ddl

# Multiline CSV files are not splittable, so cap the file size to limit the size of a read task.
ROWS_PER_CSV_FILE = 200_000

# Spark sizes input partitions by compressed bytes plus a fixed open cost per file, so smaller files
# keep each partition small enough to sort in memory.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 25_000,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its schema and read/write options."""

    source: str
    schema: Schema
    options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        partition_schema: Schema | None = None,
        **options: object,
    ) -> DataFrame:
        """Read files. ``partition_schema`` declares the columns encoded in directory names."""
        schema = to_ddl({**self.schema, **(partition_schema or {})})
        return spark.read.load(paths, self.source, schema, **self.options, **options)

    def with_options(self, **options: object) -> "FileFormat":
        """Return a copy of this format with the given Spark options overridden."""
        return replace(self, options={**self.options, **options})

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any schema columns missing from the DataFrame as typed nulls."""
        missing = self.schema.keys() - df.columns
        return df.withColumns(
            {name: F.lit(None).cast(self.schema[name]) for name in missing}
        )

    def write(
        self, df: DataFrame, path: str, partition_columns: Sequence[str] = ()
    ) -> None:
        """Append the DataFrame to ``path``, partitioned by ``partition_columns``."""
        writer = df.select(*self.schema, *partition_columns).write
        writer.save(
            path, self.source, "append", list(partition_columns) or None, **self.options
        )


def csv_format(schema: Schema, *, header: bool, quote: str = '"') -> FileFormat:
    """Build a UTF-8 CSV format that preserves quotes, line breaks and surrounding whitespace.

    Empty strings are treated as null. The line separator is set explicitly because auto-detection
    rewrites carriage returns inside values.
    """
    options = {
        "header": header,
        "quote": quote,
        "escape": quote,
        "charToEscapeQuoteEscaping": quote,
        "lineSep": "\n",
        "multiLine": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": ROWS_PER_CSV_FILE,
    }
    return FileFormat("csv", schema, options)


def json_lines_format(schema: Schema) -> FileFormat:
    """Build a JSON Lines format that writes every field, including nulls."""
    options = {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']",
    }
    return FileFormat("json", schema, options)


def parquet_format(schema: Schema) -> FileFormat:
    """Build a Parquet format, used for tables that are queried rather than exchanged."""
    return FileFormat("parquet", schema)


def offer_table_format(schema: Schema) -> FileFormat:
    """Build a Parquet format with zstd compression, which suits text-heavy tables."""
    return parquet_format(schema).with_options(compression="zstd")


AGENCY_RESPONSES = json_lines_format(schemas.AGENCY_RESPONSE)
# Without a header, an unquoted first value could be mistaken for a byte-order mark.
AGENCY_RAW = csv_format(schemas.AGENCY_OFFER, header=False, quote="|").with_options(
    quoteAll=True
)
AGENCY_CLEANED = csv_format(schemas.AGENCY_OFFER, header=True, quote="|").with_options(
    **_GZIP_OPTIONS
)
AGENCY_LINES = parquet_format({"line_id": "bigint"} | schemas.AGENCY_OFFER)
BOARD_RESPONSES = json_lines_format(schemas.BOARD_RESPONSE)
BOARD_RAW = csv_format(schemas.BOARD_OFFER, header=True)
BOARD_LINES = parquet_format({"line_id": "bigint"} | schemas.BOARD_OFFER)
BOARD_ARCHIVE = json_lines_format({"run_date": "date"} | schemas.BOARD_OFFER_TYPED)
POSTAL_DIRECTORY = csv_format(schemas.POSTAL_DIRECTORY, header=True).with_options(
    sep=";"
)


def read_postal_names(spark: SparkSession, path: str) -> DataFrame:
    """Read place names and postcodes from the postal service's semicolon-delimited file.

    The two columns are selected by header name because the others vary between file versions.
    """
    postal_df = spark.read.csv(path, header=True, sep=";", escape='"', multiLine=True)
    columns = ("nom_de_la_commune", "code_postal")
    return postal_df.select(*columns).toDF(*columns)


def read_list_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded code lists, one JSON document per file under ``list_name=<list>``."""
    documents_df = spark.read.schema("value string, list_name string").text(
        path, wholetext=True
    )
    return documents_df.select(
        F.xxhash64("list_name", "_metadata.file_name").alias("download_id"),
        "list_name",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
