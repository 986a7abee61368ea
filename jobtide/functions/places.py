"""Join keys for matching the board's place names to the postal directory."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import Text, collapse_spaces

# ASCII equivalents that Unicode decomposition does not provide.
_ASCII_REPLACEMENTS = {"œ": "oe", "æ": "ae", "ß": "ss", "’": "'"}

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))

# Maps accented lowercase letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x00C0, 0x1F00))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def extract_town(location: Text) -> Column:
    """Return the text before the first comma in ``Town, Area``."""
    return F.substring_index(location, ",", 1)


def fold_to_ascii(lowered: Text) -> Column:
    """Strip accents and expand ligatures in lowercase Latin text. Other scripts pass through."""
    # translate deletes characters that have no replacement.
    folded = F.translate(
        lowered,
        "".join(_BASE_LETTERS) + _COMBINING_ACCENTS,
        "".join(_BASE_LETTERS.values()),
    )
    for character, replacement in _ASCII_REPLACEMENTS.items():
        folded = F.replace(folded, F.lit(character), F.lit(replacement))
    return folded


def place_key(location: Text) -> Column:
    """The key of the daily load: ``Saint-Étienne, Loire`` gives ``st etienne``.

    Published counts rest on its quirks: nothing is trimmed, ``saint`` is shortened inside words
    too, and a curly apostrophe ends up as a straight one instead of a space.
    """
    return fold_to_ascii(
        _separate_words(_abbreviate_saint(F.lower(extract_town(location))))
    )


def normalize_place_name(name: Text) -> Column:
    """Build a key for both sides of a join that ignores case, accents, apostrophes and spacing."""
    return _abbreviate_saint(
        collapse_spaces(_separate_words(fold_to_ascii(F.lower(name))))
    )


def postal_area(postcode: Column) -> Column:
    """Drop a postcode's last three digits; the prefix usually identifies the department."""
    return F.floor(postcode / 1000).cast("int")


def _abbreviate_saint(text: Column) -> Column:
    return F.replace(text, F.lit("saint"), F.lit("st"))


def _separate_words(text: Column) -> Column:
    space = F.lit(" ")
    return F.replace(F.replace(text, F.lit("-"), space), F.lit("'"), space)
