"""DataFrames built from literals. They stay in the JVM, so Spark can estimate their size."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import Schema, to_ddl


def literal_rows(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from rows of strings, numbers and dates."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    records = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_rows(spark, schema, []).limit(0)
