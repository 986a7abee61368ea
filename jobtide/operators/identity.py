"""Offer deduplication. The feeds provide no offer id, so offers are identified by their content.

All functions expect rows with a content ``fingerprint``, and shuffle only the fingerprint and the
requested columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.repeats import split_duplicate_candidates

Columns = Sequence[Column | str]


def deduplicate_per_day(
    lines: DataFrame, columns: Columns, prefilter_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``run_date`` and ``columns``, with one row per offer and run date.

    ``prefilter_keys`` must be equal across all lines of an offer. If given, lines whose keys are
    unique within their day skip the shuffle, at the cost of two extra passes over the input.
    """
    if prefilter_keys:
        unique, candidates = split_duplicate_candidates(
            lines, ["run_date", *prefilter_keys]
        )
        return unique.select("run_date", *columns).union(
            deduplicate_per_day(candidates, columns)
        )
    return (
        lines.select("run_date", "fingerprint", *columns).distinct().drop("fingerprint")
    )


def deduplicate_across_days(lines: DataFrame, columns: Columns) -> DataFrame:
    """Return one row per offer with ``columns``, ``offer_id``, ``first_seen`` and ``last_seen``.

    ``offer_id`` is the minimum ``line_id`` among the offer's lines.
    """
    projected = lines.select("line_id", "run_date", "fingerprint", *columns)
    offers = projected.groupBy(*projected.columns[2:]).agg(
        F.min("line_id").alias("offer_id"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
    )
    return offers.drop("fingerprint")
