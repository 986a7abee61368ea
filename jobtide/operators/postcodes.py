"""Postcode lookups for the board's offers, which only provide a place name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.evaluation import pushdown_barrier
from jobtide.functions.parsing import parse_postcode
from jobtide.functions.places import place_key, normalize_place_name, extract_town
from jobtide.functions.text import blank_to_null
from jobtide.operators.joins import join_lookup
from jobtide.sources.literals import literal_rows

# City-wide postcodes for the cities that the directory lists by district.
WHOLE_CITIES = (("paris", 75000), ("lyon", 69000), ("marseille", 13000))

# Load outcomes for a cleaned row.
LOADED = "loaded"
UNMATCHED = "unmatched"


def build_lookup(directory: DataFrame) -> DataFrame:
    """Build a ``place_key`` to ``code_postal`` lookup from distinct name and raw postcode pairs."""
    pairs = directory.filter(F.col("nom_de_la_commune") != "").select(
        F.lower("nom_de_la_commune").alias("place_key"),
        blank_to_null("code_postal").alias("code_postal"),
    )
    parsed = pairs.distinct().withColumn("code_postal", parse_postcode("code_postal"))
    return parsed.unionByName(_whole_cities(directory))


def with_place_key(offers: DataFrame) -> DataFrame:
    """Add the join key ``place_key``, derived from ``lieu``."""
    return offers.withColumn("place_key", pushdown_barrier(place_key("lieu")))


def join_all_postcodes(offers: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Inner join each offer to every ``build_lookup`` row that matches its ``lieu``.

    Offers that match several postcodes produce one row per match. Unmatched offers are dropped.
    """
    return join_lookup(with_place_key(offers), postcodes, ["place_key"]).drop(
        "place_key"
    )


def classify_load_outcomes(offers: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return the ``join_all_postcodes`` rows plus unmatched offers, labelled by ``outcome``."""
    lookup = postcodes.withColumn("outcome", F.lit(LOADED))
    joined = join_lookup(with_place_key(offers), lookup, ["place_key"], "left").drop(
        "place_key"
    )
    return joined.fillna({"outcome": UNMATCHED})


def build_tolerant_lookup(directory: DataFrame) -> DataFrame:
    """Build a lookup of the lowest ``code_postal`` for each normalized ``place_key``."""
    entries = directory.select(
        pushdown_barrier(normalize_place_name("nom_de_la_commune")).alias("place_key"),
        parse_postcode("code_postal").alias("code_postal"),
    )
    return (
        entries.filter(F.col("place_key") != "")
        .unionByName(_whole_cities(directory))
        .groupBy("place_key")
        .agg(F.min("code_postal").alias("code_postal"))
        .dropna()
    )


def with_tolerant_key(offers: DataFrame) -> DataFrame:
    """Add the join key ``place_key``, the normalized town name from ``lieu``."""
    return offers.withColumn(
        "place_key", pushdown_barrier(normalize_place_name(extract_town("lieu")))
    )


def join_lowest_postcode(offers: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add each offer's single postcode from ``build_tolerant_lookup``, or null if unmatched."""
    keyed = with_tolerant_key(offers)
    return join_lookup(keyed, postcodes, ["place_key"], "left").drop("place_key")


def _whole_cities(directory: DataFrame) -> DataFrame:
    schema = {"place_key": "string", "code_postal": "int"}
    return literal_rows(directory.sparkSession, schema, WHOLE_CITIES)
