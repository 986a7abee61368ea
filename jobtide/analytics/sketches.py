"""Approximate aggregations that use fixed-size sketches instead of retaining every value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.analytics.history import extract_observations
from jobtide.functions.text import blank_to_null, collapse_spaces
from jobtide.operators import agency, board
from jobtide.operators.days import feed_days

# HyperLogLog precision: standard errors of 0.8% and 0.4%, using at most 16 and 64 KB per sketch.
_EMPLOYER_SKETCH_BITS = 14
_OFFER_SKETCH_BITS = 16

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_employers(agency_lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct employers per commune and overall."""
    by_commune = (
        agency.fill_defaults(agency_lines)
        .filter(F.col("entreprise") != agency.NO_EMPLOYER)
        .groupBy(F.col("lieu_travail").alias("code_commune"))
        .agg(F.hll_sketch_agg("entreprise", _EMPLOYER_SKETCH_BITS).alias("sketch"))
    )
    total = by_commune.agg(F.lit("all"), F.hll_union_agg("sketch"))
    sketches = by_commune.withColumn("is_total", F.lit(False)).union(
        total.select("*", F.lit(True))
    )
    employer_count = F.hll_sketch_estimate("sketch")
    return sketches.select(
        "is_total", "code_commune", employer_count.alias("employers")
    )


def daily_summaries(agency_lines: DataFrame, board_lines: DataFrame) -> DataFrame:
    """Build an HLL sketch of offers per feed and day, or null if the day's lines hold no offers."""
    by_day = extract_observations(agency_lines, board_lines).groupBy("feed", "run_date")
    sketches = by_day.agg(
        F.hll_sketch_agg("fingerprint", _OFFER_SKETCH_BITS).alias("sketch")
    )
    return feed_days(agency_lines, board_lines).join(
        sketches, ["feed", "run_date"], "left"
    )


def offers_per_week(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct offers online each day and in its trailing 7-day window."""
    week_ends = F.explode(F.sequence("run_date", F.date_add("run_date", 6)))
    is_last_day = F.col("run_date") == F.col("week_end")
    by_week = daily_sketches.withColumn("week_end", week_ends).groupBy(
        "feed", "week_end"
    )
    estimates = by_week.agg(
        F.max("run_date").alias("run_date"),
        F.count("*").cast("int").alias("days_covered"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias("day_offers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_offers"),
    )
    return estimates.filter(is_last_day).drop("week_end").fillna(0)


def salary_quantiles(board_lines: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of the maximum salary by sector and contract type."""
    offers = board.distinct_offers(
        board_lines, "secteur", "type_contrat", "salaire_max"
    )
    deciles = F.percentile_approx("salaire_max", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    groups = offers.dropna(subset="salaire_max").groupBy("secteur", "type_contrat")
    return groups.agg(
        F.count("*").alias("nombre_offres"),
        *(
            deciles[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )


def frequent_titles(
    agency_lines: DataFrame,
    board_lines: DataFrame,
    sure_share: float = 0.002,
    least_share: float = 0.001,
) -> DataFrame:
    """Find frequent titles (heavy hitters) using an approximate top-k sketch.

    Includes every title with at least ``sure_share`` of the offers and none below ``least_share``.
    """
    if not 0 < least_share < sure_share:
        raise ValueError("least_share must lie between 0 and sure_share")
    agency_offers = agency.deduplicate_offers(
        agency_lines, F.col("intitule").alias("titre")
    )
    offers = agency_offers.unionByName(board.distinct_offers(board_lines, "titre"))
    titles = offers.select(
        blank_to_null(collapse_spaces(F.lower("titre"))).alias("titre")
    ).dropna()
    # With n counters, the sketch's error is at most 3.5 / n of the row count. Limit it to half the
    # gap between the two shares, so that a threshold at their midpoint satisfies both guarantees.
    num_counters = math.ceil(7 / (sure_share - least_share))
    num_candidates = min(math.ceil(1 / least_share), num_counters)
    summary = titles.selectExpr(
        "count(*) AS total",
        f"approx_top_k(titre, {num_candidates}, {num_counters}) AS leaders",
    )
    top_titles = summary.select(
        "total", F.inline("leaders").alias("titre", "nombre_offres")
    )
    threshold = (sure_share + least_share) / 2
    return top_titles.filter(F.col("nombre_offres") >= F.col("total") * threshold).drop(
        "total"
    )
