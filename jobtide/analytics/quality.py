"""Data quality reports on records excluded from loads and on unexpected feed changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import blank_to_null, fingerprint
from jobtide.operators import agency, board, postcodes
from jobtide.operators.days import daily_counts, run_dates_array
from jobtide.operators.dimensions import CONTRACT, INDUSTRY, OCCUPATION, Dimensions
from jobtide.operators.identity import deduplicate_per_day
from jobtide.operators.joins import join_lookup
from jobtide.operators.ranking import count_offers
from jobtide.operators.stacking import union_feeds, union_with_label
from jobtide.schemas import AGENCY_OFFER, BOARD_OFFER


def unknown_communes(lines: DataFrame, communes: DataFrame) -> DataFrame:
    """Count the valid agency offers excluded by an unknown commune code, per day and code."""
    valid = agency.select_valid_lines(lines)
    unmatched = agency.join_communes(valid, communes, "left_anti")
    return count_offers(
        deduplicate_per_day(unmatched, ["code_commune"]), "run_date", "code_commune"
    )


def orphan_codes(offers: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find loaded occupation, industry and contract codes missing from their dimension tables."""
    unenforced_dims = (OCCUPATION, INDUSTRY, CONTRACT)
    columns = [F.col(dim.key).alias(dim.name) for dim in unenforced_dims]
    used = (
        offers.unpivot("run_date", columns, "dimension", "code")
        .dropna()
        .groupBy("dimension", "code")
        .agg(
            F.count("*").alias("offer_rows"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )
    known = {
        dim.name: dimensions[dim].select(dim.key).toDF("code")
        for dim in unenforced_dims
    }
    return used.join(
        union_with_label("dimension", known), ["dimension", "code"], "left_anti"
    )


def agency_reconciliation(lines: DataFrame, communes: DataFrame) -> DataFrame:
    """Count daily raw agency lines by outcome: duplicate, rejected, unknown commune or loaded."""
    outcome = F.col("outcome")
    lacks_commune = (outcome == agency.LOADED) & (
        F.col("code_commune") == agency.NO_COMMUNE
    )
    classified = agency.classify_load_outcomes(agency.fill_defaults(lines), communes)
    offers = classified.groupBy(
        "run_date", "fingerprint", outcome, lacks_commune.alias("placeless")
    )
    return (
        offers.count()
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.count_if(outcome == agency.REJECTED).alias("rejected_rows"),
            F.count_if(outcome == agency.HELD_BACK).alias("unknown_commune_rows"),
            F.count_if(outcome == agency.LOADED).alias("loaded_rows"),
            F.count_if("placeless").alias("placeless_rows"),
        )
    )


def board_reconciliation(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count daily raw board lines by outcome, along with the table rows they produce."""
    has_sector = F.col("has_sector")
    is_offer = F.col("is_offer")
    matches = F.col("lookup_rows")
    grouped_lines = board.identified(lines).groupBy(
        "run_date",
        "fingerprint",
        F.col("location_name").alias("lieu"),
        board.has_sector().alias("has_sector"),
        (board.has_sector() & board.has_known_contract()).alias("is_offer"),
    )
    return (
        _with_lookup_match_count(grouped_lines.count(), lookup)
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.count_if(~has_sector).alias("bad_category_rows"),
            F.count_if(has_sector & ~is_offer).alias("bad_contract_rows"),
            F.count_if(is_offer & (matches == 0)).alias("unmatched_rows"),
            F.count_if(is_offer & (matches > 0)).alias("matched_rows"),
            F.sum(F.when(is_offer, matches).otherwise(0)).alias("loaded_rows"),
        )
    )


def place_audit(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each board place name with its join key, offer count and lookup match count."""
    places = (
        cleaned.dropna(subset="lieu")
        .groupBy("lieu")
        .agg(F.count("*").alias("offer_rows"))
    )
    audited = _with_lookup_match_count(places, lookup)
    return audited.select("lieu", "place_key", "offer_rows", "lookup_rows")


def column_profile(agency_lines: DataFrame, board_lines: DataFrame) -> DataFrame:
    """Profile each raw column per day: missing count, distinct count and maximum length."""
    cells = union_feeds(
        agency_lines.unpivot("run_date", list(AGENCY_OFFER), "field_name", "value"),
        board_lines.unpivot("run_date", list(BOARD_OFFER), "field_name", "value"),
    ).withColumn("value", blank_to_null("value"))
    cells = cells.withColumn(
        "fingerprint", F.when(F.isnotnull("value"), fingerprint("value"))
    )
    return cells.groupBy("feed", "run_date", "field_name").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("value")).alias("missing_rows"),
        F.count_distinct("fingerprint").alias("distinct_values"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def volume_alerts(
    agency_lines: DataFrame,
    board_lines: DataFrame,
    min_baseline: float = 10,
    min_ratio: float = 0.5,
    lookback_runs: int = 7,
) -> DataFrame:
    """Compare daily offer counts per contract type or sector with the median of previous runs.

    ``alert`` is true when the median is at least ``min_baseline`` and the count is below
    ``min_ratio`` times that median.
    """
    contracts = agency.clean(agency_lines, [F.col("type_contrat").alias("segment")])
    sectors = board.clean(board_lines, [F.col("secteur").alias("segment")])
    counts = union_feeds(
        daily_counts(contracts, "segment", run_dates_array(agency_lines)),
        daily_counts(sectors, "segment", run_dates_array(board_lines)),
    )
    window = (
        Window.partitionBy("feed", "segment")
        .orderBy("run_date")
        .rowsBetween(-lookback_runs, -1)
    )
    baseline = F.col("usual")
    is_low = (baseline >= min_baseline) & (
        F.col("nombre_offres") < baseline * min_ratio
    )
    with_baseline = counts.withColumn(
        "usual", F.percentile("nombre_offres", 0.5).over(window)
    )
    return with_baseline.withColumn("alert", F.ifnull(is_low, F.lit(False)))


def arrival_delays(agency_lines: DataFrame, board_lines: DataFrame) -> DataFrame:
    """Report the file count, last arrival time and late-arriving data per feed and day.

    ``late_files`` counts files that landed after the run date, which a midnight run would miss.
    ``late_offers`` counts that day's offers that appear only in late files.
    """
    keys = ["feed", "run_date"]
    metadata_cols = ("run_date", "file_id", "landed_at")
    is_late = F.to_date("landed_at") > F.col("run_date")
    lines = union_feeds(
        agency_lines.select(*metadata_cols), board_lines.select(*metadata_cols)
    )
    file_stats = (
        lines.groupBy(*keys, "file_id")
        .agg(F.max("landed_at").alias("landed_at"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_late).alias("late_files"),
            F.max("landed_at").alias("complete_at"),
        )
    )
    fingerprinted = (
        agency.add_fingerprint(agency_lines),
        board.filter_offer_lines(board_lines),
    )
    offer_stats = (
        union_feeds(*(df.select(*metadata_cols, "fingerprint") for df in fingerprinted))
        .groupBy(*keys, "fingerprint")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy(keys)
        .agg(
            F.count("*").alias("nombre_offres"),
            F.count_if(is_late).alias("late_offers"),
        )
    )
    return file_stats.join(offer_stats, keys, "left").fillna(0)


def _with_lookup_match_count(df: DataFrame, lookup: DataFrame) -> DataFrame:
    match_counts = lookup.groupBy("place_key").agg(F.count("*").alias("lookup_rows"))
    keyed = postcodes.with_place_key(df)
    return join_lookup(keyed, match_counts, ["place_key"], "left").fillna(
        {"lookup_rows": 0}
    )
