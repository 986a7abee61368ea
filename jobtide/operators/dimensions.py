"""Dimension tables for the agency's offers: occupation, industry, contract type and commune.

Codes are unique within each dimension, so joining to a dimension never duplicates an offer.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.parsing import parse_postcode
from jobtide.functions.text import blank_to_null
from jobtide.operators.agency import NO_COMMUNE
from jobtide.operators.joins import join_lookup
from jobtide.operators.stacking import union_with_label
from jobtide.schemas import Schema, text_columns
from jobtide.sources.literals import literal_rows


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's name, schema (key column first) and hard-coded seed rows."""

    name: str
    schema: Schema
    seeds: tuple[tuple, ...] = ()

    @property
    def key(self) -> str:
        """The code column, which is the join key to the offer table."""
        return next(iter(self.schema))

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return list(self.schema)[1:]


OCCUPATION = Dimension("metier", text_columns("code_rome", "libelle"))

# The seed row is the placeholder for offers without an industry.
INDUSTRY = Dimension(
    "secteur", text_columns("code_naf", "libelle"), (("00.00X", "NoName"),)
)

CONTRACT = Dimension("type_contrat", text_columns("code_contrat", "libelle"))

# The seed rows are the placeholder for offers without a location, plus communes that the
# agency uses but does not list. Published rankings show these exact values, anomalies included.
COMMUNE = Dimension(
    "commune",
    {
        "code_commune": "string",
        "code_postal": "int",
        "libelle": "string",
        "code_departement": "string",
    },
    (
        ("00000", 0, "Noname", "000"),
        ("75056", 75000, "Paris", "75"),
        ("69152", 69310, "Paris", "75"),
        ("13055", 13000, "Marseille", "13"),
        ("69123", 69000, "Lyon", "69"),
        ("50602", 50110, "Tourlaville", "50"),
        ("50015", 50660, "Annoville", "50"),
        ("75007", 70107, "7eme Paris", "75"),
        ("01039", 1350, "Beon", "01"),
        ("85041", 64410, "CEZAIS", "85"),
    ),
)

DIMENSIONS = (OCCUPATION, INDUSTRY, CONTRACT, COMMUNE)

Dimensions = Mapping[Dimension, DataFrame]
"""A mapping from each dimension to its DataFrame."""


def build_from_list(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from one list, keeping each code's seed row or else its first entry."""
    return _first_per_code(entries, dimension, ["entry_no"]).drop("entry_no")


def build_from_download_history(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from a series of downloads. ``added_by`` is a code's earliest download."""
    list_entries = entries.filter(F.col("list_name") == dimension.name)
    earliest = _first_per_code(
        list_entries, dimension, ["fetched_at", "download_id", "entry_no"]
    )
    return earliest.select(*dimension.schema, F.col("download_id").alias("added_by"))


def build_from_latest_downloads(latest_entries: DataFrame) -> Dimensions:
    """Build all dimensions from the latest download of each list."""
    return {
        dimension: build_from_list(
            latest_entries.filter(F.col("list_name") == dimension.name), dimension
        )
        for dimension in DIMENSIONS
    }


def merge_commune_additions(manual_df: DataFrame, file_df: DataFrame) -> DataFrame:
    """Merge two string-typed tables into one commune per code, with ``added_from`` (hand or file).

    Manual rows take precedence. Ties are broken by lowest postcode and then name, nulls last.
    """
    df = union_with_label("added_from", {"hand": manual_df, "file": file_df})
    df = df.filter(F.col(COMMUNE.key) != "").select(
        COMMUNE.key, *_cast_attributes(COMMUNE), "added_from"
    )
    sort_keys = (
        expr for name in COMMUNE.attributes for expr in (F.isnull(name), F.col(name))
    )
    first = F.min(
        F.struct(F.col("added_from") != "hand", *sort_keys, "added_from")
    ).alias("first")
    output_cols = (f"first.{name}" for name in [*COMMUNE.attributes, "added_from"])
    return df.groupBy(COMMUNE.key).agg(first).select(COMMUNE.key, *output_cols)


def union_dimensions(dimensions: Dimensions, *extra_columns: str) -> DataFrame:
    """Union all four dimensions into a common schema, one row per ``dimension`` and ``code``."""
    tables = {
        dimension.name: df.withColumnRenamed(dimension.key, "code")
        for dimension, df in dimensions.items()
    }
    return union_with_label("dimension", tables).select(
        "dimension",
        "code",
        "libelle",
        "code_postal",
        "code_departement",
        *extra_columns,
    )


def detect_drift(stored: Dimensions, latest_entries: DataFrame) -> DataFrame:
    """Return the codes added, dropped or changed in the latest lists relative to ``stored``.

    A dimension without a usable download is skipped rather than reported as dropped.
    """

    def build_snapshot(dimensions: Dimensions, alias: str) -> DataFrame:
        attributes = F.struct("libelle", "code_postal", "code_departement")
        return union_dimensions(dimensions).select(
            "dimension", "code", attributes.alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    downloaded = latest_entries.select(F.col("list_name").alias("dimension")).distinct()
    return (
        build_snapshot(stored, "old")
        .join(
            build_snapshot(build_from_latest_downloads(latest_entries), "new"),
            ["dimension", "code"],
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .join(downloaded, "dimension", "left_semi")
        .select(
            "dimension",
            "code",
            change_kind.alias("change_kind"),
            old["libelle"].alias("stored_libelle"),
            new["libelle"].alias("newest_libelle"),
        )
    )


def with_department(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``code_departement``, dropping offers with a placeholder commune or no department."""
    valid_communes = communes.filter(F.col("code_commune") != NO_COMMUNE)
    departments = valid_communes.select("code_commune", "code_departement").dropna()
    return join_lookup(offers, departments, ["code_commune"])


def _cast_attributes(dimension: Dimension) -> list[Column]:
    return [
        (parse_postcode(name) if name == "code_postal" else blank_to_null(name)).alias(
            name
        )
        for name in dimension.attributes
    ]


def _first_per_code(
    entries: DataFrame, dimension: Dimension, order_by: list[str]
) -> DataFrame:
    code = F.col("code")
    df = entries.filter(code != "").select(
        code.alias(dimension.key), *_cast_attributes(dimension), *order_by
    )
    if dimension.seeds:
        # Seed rows take precedence because their ordering columns are null and nulls sort first.
        seeds = literal_rows(entries.sparkSession, dimension.schema, dimension.seeds)
        df = df.unionByName(seeds, allowMissingColumns=True)
    first = F.min(F.struct(*order_by, *dimension.attributes)).alias("first")
    return df.groupBy(dimension.key).agg(first).select(dimension.key, "first.*")
