"""Support for CSV files with CRLF line endings, which most writers other than Spark produce."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.text import any_of, blank_to_null
from jobtide.session import materialize

LF, CRLF = "\n", "\r\n"


def read_crlf(
    read: Callable[[list[str], str], DataFrame],
    paths: list[str],
    columns: list[str],
    quote: str,
) -> DataFrame:
    """Read CRLF-terminated CSV files, preserving line breaks inside values exactly.

    ``read`` takes paths and a line separator. With CRLF, Spark also normalizes CRLF to LF inside
    values. With LF, it preserves values but may append the CR to the last column. Files with
    multiline values (usually none) are therefore read both ways and the results reconciled. Only
    the multiline rows are materialized, so each later pass over the result is a plain scan.
    """
    is_multiline = any_of(F.col(name).contains(LF) for name in columns)
    row_key = {
        "file": F.col("_metadata.file_path"),
        "place": F.monotonically_increasing_id(),
    }
    df = read(paths, CRLF)
    candidate_paths = _find_multiline_candidates(df.sparkSession, paths, quote)
    if not candidate_paths:
        return df

    def read_multiline_rows(line_sep: str) -> DataFrame:
        candidates_df = read(candidate_paths, line_sep).withColumns(row_key)
        window = Window.partitionBy("file").orderBy("place")
        return candidates_df.filter(is_multiline).withColumn(
            "place", F.row_number().over(window)
        )

    last_col = F.col(columns[-1])
    cr_flags_df = read_multiline_rows(CRLF).select(
        *row_key, last_col.endswith("\r").alias("own_return")
    )
    restored_col = F.when(F.col("own_return"), last_col).otherwise(
        F.regexp_replace(last_col, r"\r\z", "")
    )
    joined_df = read_multiline_rows(LF).join(cr_flags_df, list(row_key))
    restored_df = joined_df.withColumn(columns[-1], blank_to_null(restored_col)).select(
        df.columns
    )
    return df.filter(~is_multiline).union(materialize(restored_df))


def csv_record(columns: list[str], quote: str) -> Column:
    """Serialize string columns as a CSV record with minimal quoting and no line terminator."""

    def format_field(name: str) -> Column:
        value = F.ifnull(name, F.lit(""))
        quote_lit = F.lit(quote)
        quoted = F.concat(
            quote_lit, F.replace(value, quote_lit, F.lit(2 * quote)), quote_lit
        )
        return F.when(value.rlike(rf"[,\{quote}\r\n﻿]"), quoted).otherwise(value)

    return F.concat_ws(",", *map(format_field, columns))


def _find_multiline_candidates(
    spark: SparkSession, paths: list[str], quote: str
) -> list[str]:
    """Find files that contain a bare LF or a line that may not be a complete CSV record.

    Files are scanned as text, which is splittable across tasks, unlike multiline CSV.
    """
    line, quote_re = F.col("value"), rf"\{quote}"
    field_re = rf"(?:(?:{quote_re}[^{quote_re}]*+{quote_re})++|[^{quote_re},]*+)"
    is_complete = ~line.contains(quote) | line.rlike(
        rf"\A{field_re}(?:,{field_re})*+\z"
    )
    candidates_df = spark.read.text(paths, lineSep=CRLF).filter(
        line.contains(LF) | ~is_complete
    )
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return [path for (path,) in candidates_df.select(decoded_path).distinct().collect()]
