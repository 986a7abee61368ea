"""Tests for the generic operators against brute-force reference implementations."""

import math
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.analytics.cross_feed import match_offers
from jobtide.operators.communities import detect_communities
from jobtide.operators.components import with_component
from jobtide.operators.joins import join_lookup
from jobtide.operators.proximity import join_sites_within_radius
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.skew import with_group_totals
from jobtide.operators.spelling import build_one_edit_edges, match_within_edit_distance
from tests.rows import create_df, make_string_df, values


def compute_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def generate_random_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices("abé🙂", k=rng.randint(1, 8))) for _ in range(count)}
    )


def test_connected_components_on_long_chains_star_and_sparse_graph(spark):
    rng = Random(1)
    shuffled = rng.sample(range(300, 600), 300)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        *((799, leaf) for leaf in range(600, 800)),
        *((rng.randrange(800, 1200), rng.randrange(800, 1200)) for _ in range(220)),
    ]
    result = with_component(
        spark.range(1200), "id", create_df(spark, "one other", edges), "group"
    )
    assert dict(values(result, "id", "group")) == compute_connected_components(
        range(1200), edges
    )


def test_group_totals_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000).withColumn("key", F.expr("if(id < 6000, 0, id)"))
    totals = with_group_totals(df, ["key"], "id", members=F.count("*"))
    result = totals.select("members", F.spark_partition_id().alias("task")).toPandas()
    assert result["members"].value_counts().to_dict() == {6000: 6000, 1: 3000}
    assert result["task"].value_counts().max() < 9000 / 5


def test_lookup_over_broadcast_limit_uses_shuffle_join_and_splits_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    offers = session.range(80_000, numPartitions=32).selectExpr(
        "id", "if(id % 4 > 0, 0, id) key"
    )
    lookup = session.range(100).selectExpr("id % 50 AS key").distinct()
    by_name = (lookup, ["key"])
    by_condition = (lookup.toDF("code"), [F.expr("key = code")])
    for join_args, max_bytes in ((by_name, 0), (by_condition, 0), (by_name, 10**6)):
        joined = join_lookup(offers, *join_args, "left", max_bytes)
        partition_ids = joined.select(
            "id", F.spark_partition_id().alias("task")
        ).toPandas()["task"]
        assert len(partition_ids) == 80_000
        assert partition_ids.value_counts().max() < 30_000


def test_match_offers_spreads_skewed_vacancy_across_partitions(spark):
    offers = spark.range(6020).selectExpr(
        "if(id % 2 = 0, 'agency', 'board') AS feed",
        "if(id < 6000, 'hot', string(id DIV 2)) AS vacancy",
        "DATE '2025-03-01' AS date_creation",
        "id AS offer_id",
    )
    pairs = match_offers(offers).selectExpr(
        "agency_offer_id * board_offer_id AS product", "spark_partition_id() AS task"
    )
    partition_stats = (
        pairs.groupBy("task").agg(F.count("*"), F.sum("product")).collect()
    )
    expected_checksum = sum(range(0, 6000, 2)) * sum(range(1, 6000, 2))
    expected_checksum += sum(i * (i + 1) for i in range(6000, 6020, 2))
    assert sum(row[1] for row in partition_stats) == 9_000_010
    assert sum(row[2] for row in partition_stats) == expected_checksum
    assert max(row[1] for row in partition_stats) < 9_000_000 / 4


def test_exact_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "hot": [rng.lognormvariate(10, 1) for _ in range(3000)],
        "ties": [float(rng.randrange(4)) for _ in range(102)],
        "two": [1.0, 2.0],
        "one": [-5.0],
        "unknown": [],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}
    result = exact_quantiles(
        create_df(spark, "key value", rows), "key", "value", probabilities
    )
    actual = {row[0]: list(row[1:]) for row in result.collect()}
    assert actual.pop("unknown") == [1, 0, *[None] * len(probabilities)]
    assert len(actual) == 4
    for key, row in actual.items():
        size = len(groups[key])
        quantiles = np.quantile(groups[key], list(probabilities.values()))
        assert row == pytest.approx([size + 1, size, *quantiles], rel=1e-12)


@pytest.mark.parametrize("max_km", [0, 20, 3000, 25_000])
def test_radius_join_matches_brute_force_near_poles_and_date_line(spark, max_km):
    rng = Random(1)

    def add_jitter(lon: float, lat: float) -> tuple[float, float]:
        lon += rng.uniform(-0.4, 0.4) * (400 if abs(lat) == 90 else 1)
        return (lon + 180) % 360 - 180, max(-90, min(90, lat + rng.uniform(-0.3, 0.3)))

    def haversine_km(origin: tuple, destination: tuple) -> float:
        (x1, y1), (x2, y2) = (
            map(math.radians, coords) for coords in (origin, destination)
        )
        lon_term = math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return (
            2
            * 6371
            * math.asin(min(1, math.sqrt(math.sin((y2 - y1) / 2) ** 2 + lon_term)))
        )

    centres = [(2, 48), (180, -16), (0, 0), (0, 90), (0, -90)]
    points = [add_jitter(*centre) for centre in centres * 20]
    sites = [*(add_jitter(*centre) for centre in centres * 20), points[0]]
    pairs = join_sites_within_radius(
        create_df(
            spark,
            "point longitude latitude",
            [(i, *coords) for i, coords in enumerate(points)],
        ),
        create_df(
            spark,
            "site longitude latitude",
            [(i, *coords) for i, coords in enumerate(sites)],
        ),
        max_km,
    )
    all_pairs = product(range(len(points)), range(len(sites)))
    expected = [
        pair
        for pair in all_pairs
        if haversine_km(points[pair[0]], sites[pair[1]]) <= max_km
    ]
    assert values(pairs, "point", "site") == expected


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, edits):
    words = generate_random_words(1, 120)
    entries = generate_random_words(2, 120)
    pairs = match_within_edit_distance(
        make_string_df(spark, words, "word"),
        "word",
        make_string_df(spark, entries),
        "text",
        edits,
    )
    distances = (
        (word, entry, edit_distance(word, entry)) for word in words for entry in entries
    )
    expected = [pair for pair in distances if pair[2] <= edits]
    assert values(pairs.distinct(), "word", "text", "edits") == expected


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rows = [
        (word, place)
        for seed, place in enumerate("xy")
        for word in generate_random_words(seed, 200)
    ]
    words = {word for word, _ in rows}
    df = create_df(spark, "word place", rows).withColumn("node", F.col("word"))
    edges = build_one_edit_edges(df, "word", "node", within="place").collect()
    expected = [
        (word, other_word)
        for (word, place), (other_word, other_place) in combinations(rows, 2)
        if place == other_place and edit_distance(word, other_word) == 1
    ]
    assert compute_connected_components(words, edges) == compute_connected_components(
        words, expected
    )


def test_detect_communities_splits_at_weak_bridges_and_isolates_graphs(spark):
    clique_edges = [
        ("one", *pair, 10)
        for nodes in ("abcd", "efg")
        for pair in combinations(nodes, 2)
    ]
    edges = [*clique_edges, ("one", "d", "e", 1), ("two", "y", "x", 1)]
    result = detect_communities(
        create_df(spark, "graph source target weight", edges), "graph"
    )
    assert values(result, "node", "community") == list(
        zip("abcdefgxy", "aaaaeeexx", strict=True)
    )
