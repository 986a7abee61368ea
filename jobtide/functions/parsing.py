"""Parse strings into typed values. Invalid input yields null regardless of ANSI mode.

Spark's casts are too permissive for the feeds (``2025`` as a date, ``NaN`` or ``5f`` as a number),
so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import Text

_LEADING_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_POSTCODE_PATTERN = r"^ *[0-9]{1,9} *\z"


def parse_iso_date(text: Text) -> Column:
    """Parse the date part of an ISO timestamp without time zone conversion."""
    return F.when(
        F.rlike(text, F.lit(_LEADING_DATE_PATTERN)),
        F.substring(text, 1, 10).try_cast("date"),
    )


def parse_decimal(text: Text, data_type: str = "double") -> Column:
    """Parse a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return F.when(
        F.rlike(text, F.lit(_DECIMAL_PATTERN)), F.trim(text).try_cast(data_type)
    )


def parse_postcode(text: Text) -> Column:
    """Parse a postcode as an integer to match the table schemas: ``01350`` becomes 1350."""
    return F.when(F.rlike(text, F.lit(_POSTCODE_PATTERN)), F.trim(text).try_cast("int"))
