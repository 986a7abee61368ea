"""Text normalization, matching and fingerprinting."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str
"""A column or column name."""


def blank_to_null(text: Text) -> Column:
    """Convert empty strings to null, as CSV cannot distinguish them. Whitespace is preserved."""
    return F.nullif(text, F.lit(""))


def longer_than(text: Text, max_length: int) -> Column:
    """Check if the text exceeds ``max_length`` code points, short-circuiting on byte length."""
    return (F.octet_length(text) > max_length) & (F.char_length(text) > max_length)


def collapse_spaces(text: Text) -> Column:
    """Collapse consecutive spaces and trim leading and trailing ones."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def normalize_text(text: Text) -> Column:
    """Lowercase and keep only letters (with accents) and digits. Return null if none remain."""
    return blank_to_null(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", ""))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def contains_any_term(texts: Iterable[Text], terms: Iterable[str]) -> Column:
    """Check if any text contains any term literally (case-insensitive, accent-sensitive)."""
    lowered = F.array(*(F.lower(text) for text in texts))
    return F.exists(
        lowered, lambda text: any_of(text.contains(term.lower()) for term in terms)
    )


def fingerprint(*texts: Text) -> Column:
    """Compute a 128-bit hash of the text columns, treating null as an empty string.

    Grouping by the hash instead of the text avoids shuffling descriptions. The input is untrusted,
    so SHA-256 is used for collision resistance. The values are prefixed with their lengths to keep
    field boundaries unambiguous.
    """
    lengths = (F.ifnull(F.octet_length(text), F.lit(0)) for text in texts)
    digest = F.sha2(
        F.concat_ws("", F.concat_ws(",", *lengths, F.lit(":")), *texts), 256
    )
    return F.unhex(F.left(digest, F.lit(32)))
