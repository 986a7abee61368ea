"""Parse entries from the downloaded code lists and the board's category list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.documents import parse_json_array
from jobtide.functions.evaluation import cache_per_context, pushdown_barrier
from jobtide.functions.text import blank_to_null
from jobtide.operators.dimensions import COMMUNE, DIMENSIONS

CATEGORIES = "categorie"

_ENTRY_TYPE = """struct<
    code: string, libelle: string, codePostal: string, codeDepartement: string,
    tag: string, label: string
>"""


def entries(downloads: DataFrame) -> DataFrame:
    """Return one row per entry of each complete download, with a zero-based ``entry_no``."""
    return _explode_entries(_parse_downloads(downloads))


def newest_entries(downloads: DataFrame) -> DataFrame:
    """Return the entries of each list's latest non-empty download."""
    download = F.struct("download_id", "fetched_at", "entries")
    recency = F.when(F.array_size("entries") > 0, F.struct("fetched_at", "download_id"))
    latest = (
        _parse_downloads(downloads)
        .groupBy("list_name")
        .agg(F.max_by(download, recency).alias("download"))
    )
    return _explode_entries(latest.select("list_name", "download.*"))


def _parse_downloads(downloads: DataFrame) -> DataFrame:
    return downloads.withColumn("entries", pushdown_barrier(_parse_body_entries()))


def _explode_entries(downloads: DataFrame) -> DataFrame:
    exploded = F.posexplode("entries").alias("entry_no", "entry")
    return downloads.select("download_id", "fetched_at", "list_name", exploded).select(
        "download_id",
        "fetched_at",
        F.col("entry_no").cast("bigint"),
        "list_name",
        *_entry_fields()
    )


@cache_per_context
def _parse_body_entries() -> Column:
    list_name = F.col("list_name")
    code_list = parse_json_array("body", _ENTRY_TYPE)
    categories = parse_json_array("body", _ENTRY_TYPE, "results")
    is_code_list = list_name.isin([dimension.name for dimension in DIMENSIONS])
    return F.when(is_code_list, code_list).when(list_name == CATEGORIES, categories)


@cache_per_context
def _entry_fields() -> list[Column]:
    entry = F.col("entry")
    is_category = F.col("list_name") == CATEGORIES
    is_commune = F.col("list_name") == COMMUNE.name
    fields = {
        "code": F.when(is_category, entry["tag"]).otherwise(entry["code"]),
        "libelle": F.when(is_category, entry["label"]).otherwise(entry["libelle"]),
        "code_postal": F.when(is_commune, entry["codePostal"]),
        "code_departement": F.when(is_commune, entry["codeDepartement"]),
    }
    return [blank_to_null(value).alias(name) for name, value in fields.items()]
