"""Build and parse the agency's salary strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import Text, blank_to_null

HOURS_PER_YEAR = 1820
MONTHS_PER_YEAR = 12

# Placeholder used in the raw files for a salary part that the agency omitted.
MISSING_PLACEHOLDER = "None"

_NUMBER_PATTERN = "([0-9]+(?:[.,][0-9]+)?)"
_SALARY_PATTERN = f"^(Horaire|Mensuel|Annuel) de {_NUMBER_PATTERN} Euros(?: à {_NUMBER_PATTERN} Euros)?(?: sur {_NUMBER_PATTERN} mois)?"


def build_salary_text(parts: Sequence[Column], *, mark_missing: bool = True) -> Column:
    """Join the parts with spaces. Nulls become ``None`` if ``mark_missing``, or are skipped."""
    if mark_missing:
        parts = [F.ifnull(part, F.lit(MISSING_PLACEHOLDER)) for part in parts]
    return F.concat_ws(" ", *parts)


def parse_yearly_amounts(text: Text) -> dict[str, Column]:
    """Parse a salary into ``unite``, ``annuel_min`` and ``annuel_max``, all null without an amount.

    ``Mensuel de 2100,00 Euros à 2300,00 Euros sur 13 mois`` gives 27300 and 29900.
    """

    def extract_group(group: int) -> Column:
        return blank_to_null(F.regexp_extract(text, _SALARY_PATTERN, group))

    def parse_number(group: int) -> Column:
        return F.replace(extract_group(group), F.lit(","), F.lit(".")).cast("double")

    unit = extract_group(1)
    first = parse_number(2)
    second = parse_number(3)
    months = parse_number(4)
    periods_per_year = (
        F.when(F.startswith(text, F.lit("Horaire")), HOURS_PER_YEAR)
        .when(
            F.startswith(text, F.lit("Mensuel")),
            F.coalesce(months, F.lit(MONTHS_PER_YEAR)),
        )
        .otherwise(1)
    )
    return {
        "unite": unit,
        "annuel_min": F.least(first, second) * periods_per_year,
        "annuel_max": F.greatest(first, second) * periods_per_year,
    }


def yearly_pay(text: Text) -> Column:
    """Return the midpoint of a salary's yearly range."""
    amounts = parse_yearly_amounts(text)
    return (amounts["annuel_min"] + amounts["annuel_max"]) / 2
