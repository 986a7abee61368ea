"""Recruiting basins: clusters of communes in which the same employers recruit.

Each basin belongs to one department, so indicators roll up from commune to basin to department.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators import agency
from jobtide.operators.communities import detect_communities
from jobtide.operators.dimensions import with_department
from jobtide.session import materialize

# Number of an employer's top communes used as edge targets in each department.
_MAIN_COMMUNES = 3


def recruiting_basins(lines: DataFrame, communes: DataFrame) -> DataFrame:
    """Assign each non-placeholder commune to a basin, named after its top commune by offer count.

    ``placed_by`` records the assignment rule. Communes that share ``employers`` form the basins.
    The rest join the basin of the nearest clustered commune in ``postcode`` order. A ``department``
    with no clustered communes becomes a single basin. A missing department code is derived from
    the commune code prefix.
    """
    department_prefix = F.regexp_extract("code_commune", "(?s)^(?:9[78].|.{0,2})", 0)
    valid_communes = communes.filter(F.col("code_commune") != agency.NO_COMMUNE)
    valid_communes = valid_communes.withColumn(
        "code_departement", F.ifnull("code_departement", department_prefix)
    )
    commune = F.col("lieu_travail").alias("code_commune")
    offers = agency.deduplicate_offers(
        lines, commune, agency.employer_or_null().alias("employer")
    )
    employer_offer_counts = materialize(
        with_department(
            offers.groupBy("code_commune", "employer").count(), valid_communes
        )
    )
    memberships = detect_communities(
        _build_commune_edges(employer_offer_counts), "code_departement"
    ).toDF("code_commune", "community")
    commune_totals = employer_offer_counts.groupBy("code_commune").agg(
        F.sum("count").alias("nombre_offres")
    )
    enriched = valid_communes.join(memberships, "code_commune", "left").join(
        commune_totals, "code_commune", "left"
    )
    # Window partition size is bounded by the number of communes in a department.
    basin_window = Window.partitionBy("code_departement", "community")
    rank_window = basin_window.orderBy(F.desc("nombre_offres"), "code_commune")
    return _fill_missing_communities(enriched.fillna({"nombre_offres": 0})).select(
        "code_commune",
        F.col("libelle").alias("ville"),
        "code_departement",
        "nombre_offres",
        F.first("code_commune").over(rank_window).alias("basin_id"),
        F.first("libelle").over(rank_window).alias("basin_name"),
        F.count("*").over(basin_window).alias("basin_communes"),
        F.sum("nombre_offres").over(basin_window).alias("basin_offers"),
        "placed_by",
    )


def _build_commune_edges(employer_offer_counts: DataFrame) -> DataFrame:
    """Build weighted edges between communes, aggregated across employers to bound the edge count.

    Each of an employer's communes links only to that employer's top communes in the department.
    The weight is the commune's share of all the employer's offers, which downweights nationwide
    chains.
    """
    offer_share = F.col("count") / F.sum("count").over(Window.partitionBy("employer"))
    department_window = Window.partitionBy("employer", "code_departement")
    rank_window = department_window.orderBy(F.desc("count"), "code_commune")
    top_communes = (
        F.nth_value("code_commune", i + 1).over(rank_window)
        for i in range(_MAIN_COMMUNES)
    )
    return (
        employer_offer_counts.dropna(subset="employer")
        # Integer sums are order-independent, so the basins do not depend on partitioning.
        .withColumn("weight", F.ceil(offer_share * 1_000_000))
        .withColumn("target", F.array(*top_communes))
        .withColumn("target", F.explode("target"))
        .filter(F.col("code_commune") != F.col("target"))
        .groupBy("code_departement", F.col("code_commune").alias("source"), "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _fill_missing_communities(communes: DataFrame) -> DataFrame:
    """Fill each null ``community`` from the nearest clustered commune in postcode order."""
    postcode_window = Window.partitionBy("code_departement").orderBy(
        "code_postal", "code_commune"
    )
    position = F.col("place")
    has_community = F.isnotnull("community")
    candidates = []
    for sort_order in (position.asc(), position.desc()):
        fill_window = Window.partitionBy("code_departement").orderBy(sort_order)
        neighbour = F.last(
            F.when(has_community, F.struct("place", "community")), ignorenulls=True
        ).over(fill_window)
        distance = F.abs(neighbour["place"] - position).alias("steps")
        candidates.append(
            F.when(
                F.isnotnull(neighbour),
                F.struct(distance, neighbour["community"].alias("community")),
            )
        )
    nearest_community = F.least(*candidates)["community"]
    reason = (
        F.when(has_community, "employers")
        .when(F.isnull(nearest_community), "department")
        .otherwise("postcode")
    )
    numbered = communes.withColumn("place", F.row_number().over(postcode_window))
    return numbered.withColumns({"community": nearest_community, "placed_by": reason})
