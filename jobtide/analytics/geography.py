"""Geospatial analysis and fuzzy place-name matching for board offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.evaluation import pushdown_barrier
from jobtide.functions.geo import has_valid_coordinates
from jobtide.functions.parsing import parse_decimal, parse_postcode
from jobtide.operators import board, postcodes
from jobtide.operators.components import with_component
from jobtide.operators.days import last_run_date
from jobtide.operators.proximity import join_sites_within_radius
from jobtide.operators.skew import spread, with_group_totals
from jobtide.operators.spelling import match_within_edit_distance
from jobtide.session import materialize

_COORDINATE_COLUMNS = ["longitude", "latitude"]


def spelling_suggestions(
    cleaned_offers: DataFrame, postcode_directory: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest directory key by edit distance for each unmatched tolerant place key."""
    place_lookup = postcodes.build_tolerant_lookup(postcode_directory)
    unmatched = materialize(
        postcodes.with_tolerant_key(cleaned_offers.groupBy("lieu").count())
        .groupBy("place_key")
        .agg(F.sum("count").alias("offer_rows"))
        .filter(F.col("place_key") != "")
        .join(place_lookup, "place_key", "left_anti")
    )
    candidates = place_lookup.withColumnRenamed("place_key", "suggestion")
    best_matches = (
        match_within_edit_distance(
            unmatched.select("place_key"),
            "place_key",
            candidates,
            "suggestion",
            max_edits,
        )
        .groupBy("place_key")
        .agg(F.min(F.struct("edits", "suggestion", "code_postal")).alias("best"))
    )
    return unmatched.join(best_matches, "place_key", "left").select(
        "place_key", "offer_rows", "best.suggestion", "best.edits", "best.code_postal"
    )


def located_offers(lines: DataFrame) -> DataFrame:
    """Return deduplicated board offers that have valid coordinates."""
    coordinates = F.struct(
        *(parse_decimal(name).alias(name) for name in _COORDINATE_COLUMNS)
    )
    offers = board.distinct_offers(lines, *_COORDINATE_COLUMNS).withColumn(
        "at", pushdown_barrier(coordinates)
    )
    return _filter_valid_coordinates(offers.select("offer_id", "last_seen", "at.*"))


def nearest_postcode(
    lines: DataFrame, postcode_directory: DataFrame, max_km: float = 20
) -> DataFrame:
    """Assign each geolocated offer the postcode of the nearest commune centre within ``max_km``."""
    sites = (
        _filter_valid_coordinates(postcode_directory)
        .groupBy(_COORDINATE_COLUMNS)
        .agg(F.min(parse_postcode("code_postal")).alias("code_postal"))
        .dropna()
    )
    offers = spread(
        located_offers(lines).select("offer_id", *_COORDINATE_COLUMNS), "offer_id"
    )
    nearest_sites = (
        join_sites_within_radius(offers, sites, max_km, keep_lone_points=True)
        .groupBy("offer_id")
        .agg(F.min(F.struct("distance_km", "code_postal")).alias("site"))
    )
    return nearest_sites.select("offer_id", "site.code_postal", "site.distance_km")


def count_offers_within_radius(
    lines: DataFrame, postcode_directory: DataFrame, max_km: float = 20
) -> DataFrame:
    """Count total and still-online offers within ``max_km`` of each commune."""
    is_online = F.col("last_seen") == last_run_date(lines)
    points = (
        located_offers(lines)
        .withColumn("is_online", is_online)
        .groupBy(_COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("nombre_offres"),
            F.count_if("is_online").alias("online_offers"),
        )
    )
    centres = (
        _filter_valid_coordinates(postcode_directory)
        .select("code_commune", *_COORDINATE_COLUMNS)
        .distinct()
    )
    sites = centres.withColumn(
        "centres", F.count("*").over(Window.partitionBy("code_commune"))
    )
    # A point can match a commune twice only if the commune has multiple centres. Group by point to
    # deduplicate in that case only; all other pairs are pre-aggregated before the shuffle.
    has_multiple_centres = F.col("centres") > 1
    point_key = F.when(has_multiple_centres, F.struct(*_COORDINATE_COLUMNS)).alias(
        "point"
    )
    count_columns = ("nombre_offres", "online_offers")
    matched_counts = (
        join_sites_within_radius(spread(points, *_COORDINATE_COLUMNS), sites, max_km)
        .groupBy("code_commune", "centres", point_key)
        .agg(
            *(
                F.when(has_multiple_centres, F.max(name))
                .otherwise(F.sum(name))
                .alias(name)
                for name in count_columns
            )
        )
    )
    all_communes = matched_counts.unionByName(
        centres.select("code_commune"), allowMissingColumns=True
    )
    return (
        all_communes.groupBy("code_commune")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .fillna(0)
    )


def hiring_zones(lines: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean offer count into zones."""
    cell_keys = ["cell_x", "cell_y"]
    cell_indices = (
        F.floor(F.col(name) * cells_per_degree).cast("int")
        for name in _COORDINATE_COLUMNS
    )
    cells = materialize(
        located_offers(lines)
        .withColumns(dict(zip(cell_keys, cell_indices, strict=True)))
        .groupBy(cell_keys)
        .agg(F.count("*").alias("nombre_offres"), F.min("offer_id").alias("cell_id"))
    )
    dense_cells = cells.filter(
        F.col("nombre_offres") >= cells.agg(F.avg("nombre_offres")).scalar()
    )
    # Adjacency is symmetric, so only four of the eight neighbour offsets are needed.
    with_offsets = dense_cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (east, north)"
    )
    neighbours = with_offsets.selectExpr(
        "cell_x + east", "cell_y + north", "cell_id"
    ).toDF(*cell_keys, "next_to")
    edges = neighbours.join(dense_cells, cell_keys).select("next_to", "cell_id")
    zones = with_group_totals(
        with_component(dense_cells, "cell_id", edges, "zone_id"),
        ["zone_id"],
        "cell_id",
        zone_cells=F.count("*"),
        zone_offers=F.sum("nombre_offres"),
    )
    return zones.select(
        *cell_keys, "nombre_offres", "zone_id", "zone_cells", "zone_offers"
    )


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(has_valid_coordinates(F.col("longitude"), F.col("latitude")))
