"""Profile the JSON keys in both feeds' offers, including keys outside the extraction schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators import agency, board, paging
from jobtide.operators.joins import broadcast_calendar
from jobtide.operators.stacking import union_feeds
from jobtide.session import materialize

_OBJECT = "map<string, string>"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'
)

# JSON type by a value's first character, after strings are emptied and numbers are zeroed.
_JSON_TYPES = {
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def profile_json_keys(
    agency_responses: DataFrame, board_responses: DataFrame
) -> DataFrame:
    """Count offers per feed, run date, ``key_path`` and ``json_type``, with the first-seen date.

    Offers are first reduced to a small set of distinct JSON shapes. Only those shapes are
    flattened, one nesting level at a time. Arrays are not traversed.
    """
    offers = union_feeds(
        _extract_json_shapes(agency_responses, agency.SERVICE),
        _extract_json_shapes(board_responses, board.SERVICE),
    )
    shapes = offers.groupBy("feed", "run_date", "members").count()
    shapes = materialize(shapes.withColumn("shape_no", F.monotonically_increasing_id()))
    all_keys = level_keys = materialize(
        _explode_members(shapes.withColumn("key_path", F.lit(None).cast("string")))
    )
    while not (
        nested_objects := level_keys.filter(F.col("json_type") == "object")
    ).isEmpty():
        members = F.map_entries(F.from_json("value", _OBJECT))
        level_keys = materialize(
            _explode_members(nested_objects.withColumn("members", members))
        )
        all_keys = all_keys.union(level_keys)
    totals = shapes.groupBy("feed", "run_date").agg(F.sum("count").alias("total"))
    first_seen = F.min("run_date").over(
        Window.partitionBy("feed", "key_path", "json_type")
    )
    return (
        all_keys.drop("value")
        .distinct()
        .groupBy("feed", "run_date", "key_path", "json_type")
        .agg(F.sum("count").alias("nombre_offres"))
        .join(broadcast_calendar(totals), ["feed", "run_date"])
        .withColumns(
            {
                "offer_share": F.col("nombre_offres") / F.col("total"),
                "first_seen": first_seen,
            }
        )
        .drop("total")
    )


def _extract_json_shapes(
    responses: DataFrame, service: paging.SearchService
) -> DataFrame:
    """Extract each offer's JSON ``members``, with string values emptied and numbers zeroed."""
    masked_body = F.regexp_replace(
        F.regexp_replace("body", _KEY_OR_STRING_PATTERN, "$1$2$3"),
        _NEXT_NUMBER_PATTERN,
        "$10",
    )
    # Validate the original body first, because masking could make malformed JSON valid.
    masked_responses = responses.filter(
        paging.is_successful_attempt(service)
    ).withColumn("body", masked_body)
    offers = paging.kept_offers(masked_responses, service, _OBJECT)
    return offers.select("run_date", F.map_entries("offer").alias("members"))


def _explode_members(objects: DataFrame) -> DataFrame:
    shape_columns = ("feed", "run_date", "shape_no", "count")
    return objects.select(*shape_columns, "key_path", F.inline("members")).select(
        *shape_columns,
        F.concat_ws(".", "key_path", "key").alias("key_path"),
        _infer_json_type(F.col("value")).alias("json_type"),
        "value",
    )


def _infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a masked value from its first character.

    The parser strips the quotes from strings and returns all other values verbatim.
    """
    first_char = F.when(value == "", '"').otherwise(F.left(value, F.lit(1)))
    return F.coalesce(
        *(
            F.when(first_char == prefix, json_type)
            for prefix, json_type in _JSON_TYPES.items()
        ),
        F.lit("null"),
    )
