"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobtide.llm import gray_index, queries, simhash
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    count_full_row_shuffles,
    collect_tuples,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = [
        "".join(c.lower() if c.isascii() else c for c in word) for word in words(text)
    ]
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def find_near_pairs(fingerprints, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints, min_ids = {value for _, value in doc_fingerprints}, {}
    for group in partition(fingerprints, find_near_pairs(fingerprints, 2)):
        ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in group and doc_id is not None
        ]
        min_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, value, min_ids[value]) for doc_id, value in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, unrelated texts, exact duplicates and a chain of one-word edits."""
    rng = Random(1)
    texts = [make_random_text(rng, 50) for _ in range(40)] + [
        "So Many copies of ONE text"
    ] * 60
    edited_words = make_random_text(rng, 2000).split()
    for _ in range(40):
        edited_words[rng.randrange(len(edited_words))] = make_random_text(rng, 1)
        texts.append(" ".join(edited_words))
    return make_edge_case_rows() + list(
        enumerate([*texts, "so many\tcopies of one\n text "])
    )


def test_groups_match_brute_force_reference(spark, rows):
    groups_df = simhash.near_duplicate_groups(documents(spark, rows), block_size=16)
    actual = Counter(
        (doc_id, value % 2**64, min_id)
        for doc_id, value, min_id in collect_tuples(groups_df)
    )
    assert actual == reference_groups(rows)
    assert len({min_id for *_, min_id in actual}) < len(
        {value for _, value, _ in actual}
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, capsys):
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert count_full_row_shuffles(deduplicated_df, capsys) == 1
    expected = [
        (doc_id, value)
        for doc_id, value, min_id in reference_groups(rows)
        if doc_id == min_id
    ]
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in collect_tuples(deduplicated_df, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(expected)
    assert preserves_extra_columns(deduplicated_df)


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_gray_rank_follows_gray_code_order(spark):
    numbers = [*range(20), 2**62, 2**63 - 1, 2**63, 2**64 - 1]
    codes = np.array([number ^ number >> 1 for number in numbers], np.uint64).view(
        np.int64
    )
    df = spark.createDataFrame(codes.tolist(), "long")
    ranks = collect_tuples(df.select(gray_index.gray_rank(F.col("value"))))
    assert ranks == [(number - 2**63,) for number in numbers]


@pytest.mark.parametrize(("distance", "block_size"), [(2, 9), (3, 150)])
def test_index_preserves_connectivity_within_and_across_blocks(
    spark, distance, block_size
):
    rng, fingerprints = Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = collect_tuples(
        gray_index.find_near_duplicate_edges(df, distance, block_size)
    )
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    edges = collect_tuples(
        gray_index.find_near_duplicate_edges(spark.range(2048).toDF("fingerprint"), 2)
    )
    assert len(partition(range(2048), edges)) == 1
    assert len(edges) < 2 * 2048


def test_sample_corpus_groups_match_reference(spark, archives):
    folder = archives["realistic"]
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    )
    expected_hex = [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    ]
    assert sorted(collect_tuples(queries.near_duplicates(spark, folder))) == sorted(
        expected_hex
    )
