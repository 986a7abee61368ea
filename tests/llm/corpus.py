"""Helpers for building and inspecting small synthetic test corpora."""

import os
import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import queries

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "id key row salt size offset range fingerprint group first label spans whole epoch block slot "
    "file count sampling_key component_id host path rule row_no vector length score _metadata a.b"
).split()

_SYLLABLES = "ba ko mi tu ré sa lo ne vi da".split()


def make_random_text(random: Random, num_words: int) -> str:
    """Generate text from synthetic words, where short words repeat frequently."""
    return " ".join(
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, long and Unicode texts, duplicates and edge-case IDs."""
    return [
        (-1, None, None),
        (-2, "", "a"),
        (-3, " \t\r\n\x0b\x0c", "a"),
        (-4, "One", "b"),
        (-5, "TWO Éléments  ici", None),
        (-6, "nul \x00 and emoji 😀, 漢字 and é", "b"),
        (-7, make_random_text(Random(0), 70_000), "a"),
        (-8, "a row that comes twice", "b"),
        (-8, "a row that comes twice", "b"),
        (-8, "another text under the same id", "b"),
        (None, "a text that has no id", "a"),
        (2**63 - 1, "the highest id", "a"),
        (-(2**63), "the lowest id", "b"),
    ]


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns from ``CLASHING_NAMES``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    extra_columns = (
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in schema.names
    )
    return spark.createDataFrame(arrow_table).coalesce(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional source."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def preserves_extra_columns(df: DataFrame) -> bool:
    """Return whether all extra columns still hold their original values."""
    return set(collect_tuples(df, *(f"`{name}`" for name in CLASHING_NAMES))) == {
        tuple(CLASHING_NAMES)
    }


def count_full_row_shuffles(df: DataFrame, capsys) -> int:
    """Count the plan's shuffles of full input rows, which the operators pack into one column."""
    df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*\b(?:row|valueSet)#", capsys.readouterr().out)
    )


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenizer_file() -> str:
    """Return the public tokenizer's path, or skip the calling test if TOKENIZER_DIR is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_path()
