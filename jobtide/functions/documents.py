"""Parse arrays from JSON documents that may be truncated, padded with junk or not JSON at all."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import Text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_json_array(
    document: Text, element_type: str, key: str | None = None
) -> Column:
    """Parse the array at the root or under ``key``; return null if absent or the JSON is malformed.

    A well-formed document is parsed once. If an element does not match ``element_type``, the
    elements are parsed individually so that only the mismatched values are lost.
    """
    per_element = F.transform(
        _parse_array_strict(document, "string", key),
        lambda text: F.from_json(text, element_type),
    )
    return F.coalesce(_parse_array_strict(document, element_type, key), per_element)


def _parse_array_strict(document: Text, element_type: str, key: str | None) -> Column:
    # from_json ignores content after the first value. Wrap the document in an envelope with a
    # trailing sentinel field to check that it is exactly one complete value.
    envelope = F.concat(F.lit('{"values":['), document, F.lit('],"closed":true}'))
    value_type = (
        f"struct<`{key}`: array<{element_type}>>" if key else f"array<{element_type}>"
    )
    schema = f"`values` array<{value_type}>, closed boolean, flawed string"

    def unwrap(parsed: Column) -> Column:
        value = F.get(parsed["values"], 0)
        is_valid = (
            parsed["closed"]
            & parsed["flawed"].isNull()
            & (F.size(parsed["values"]) == 1)
        )
        return F.when(is_valid, value[key] if key else value)

    # Bind the envelope to a lambda argument so it is parsed once, however many fields are read.
    return F.get(
        F.transform(
            F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )
