"""Test that a mix meets its source targets and has consistent blocks, spans and documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from jobtide.llm import queries
from jobtide.llm.mixing import Mix, MixConfig, permute_indices, source_targets
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    count_full_row_shuffles,
    collect_tuples,
    words,
)

RECIPE = MixConfig(
    {"large": 1, "small": 5, None: 2, "unwanted": 0}, block_length=8, shard_blocks=20
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents in which each word encodes its document ID and position."""
    random = Random(4)
    sources = (
        ["large"] * 300
        + ["small"] * 20
        + [None] * 150
        + ["unwanted"] * 10
        + ["unnamed"] * 10
    )
    random.shuffle(sources)
    return [
        (
            doc_id,
            " ".join(
                f"{doc_id}:{position}" for position in range(random.randrange(30))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows) -> Mix:
    return Mix(documents(spark, rows), RECIPE)


@pytest.fixture(scope="module")
def blocks(mix) -> list:
    return mix.blocks().collect()


def test_source_targets_redistribute_excess_from_capped_sources():
    config = MixConfig({"a": 5, "b": 2, "c": 1, "d": 1, "empty": 9})
    targets = source_targets(
        {"a": 10, "b": 100, "c": 500, "d": 390, "empty": 0}, config
    )
    assert targets == {"a": 30, "b": 300, "c": 335, "d": 335, "empty": 0}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permute_indices_returns_key_dependent_permutation(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2**60)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 17 or (permutations[0] != permutations[1]).mean() > 0.7


def test_sources_meet_targets_within_max_epochs(mix, rows):
    sampled_pdf = mix.taken().toPandas()
    assert set(sampled_pdf["doc_id"]) == {row[0] for row in rows if row[2] != "unnamed"}
    assert (sampled_pdf["taken"] <= 3 * sampled_pdf["size"]).all()
    assert abs(sampled_pdf["taken"].sum() - sampled_pdf["size"].sum()) <= 1
    for _, source_pdf in sampled_pdf.groupby("source", dropna=False):
        assert source_pdf["taken"].sum() == round(source_pdf["target"].iloc[0])
        assert source_pdf["size"].sum() == source_pdf["source_size"].iloc[0]


def test_blocks_are_packed_and_shuffled_into_balanced_shards(blocks):
    shard_sizes = Counter(block["shard"] for block in blocks)
    expected_slots = [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((block["shard"], block["slot"]) for block in blocks) == expected_slots
    assert len(shard_sizes) > 32
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    assert max(len(block["tokens"]) for block in blocks) == 8
    assert sum(len(block["tokens"]) < 8 for block in blocks) <= 8
    large_source_counts = Counter(
        block["shard"] for block in blocks if block["source"] == "large"
    )
    assert len(large_source_counts) > 0.9 * len(shard_sizes)
    assert len(set(large_source_counts.values())) > 3


def test_tokens_repeat_only_after_full_source_epoch(blocks, rows):
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    for source, expected in {
        "large": {0, 1},
        "small": {3},
        None: {1, 2},
        "unwanted": {0},
    }.items():
        assert {
            token_counts[word]
            for row in rows
            if row[2] == source
            for word in words(row[1])
        } == expected


def test_spans_and_documents_match_block_tokens(mix, blocks):
    tokens_by_position = {
        (block["shard"], block["slot"], i): token
        for block in blocks
        for i, token in enumerate(block["tokens"])
    }
    assert tokens_by_position == {
        (
            span["shard"],
            span["slot"],
            span["position"] + i,
        ): f"{span['doc_id']}:{span['start'] + i}"
        for span in mix.spans().collect()
        for i in range(span["length"])
    }
    texts = collect_tuples(mix.documents(), "text")
    assert Counter(word for (text,) in texts for word in words(text)) == Counter(
        tokens_by_position.values()
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    repartitioned_mix = Mix(documents(spark, rows[::-1]).repartition(5), RECIPE)
    assert Counter(collect_tuples(repartitioned_mix.spans())) == Counter(
        collect_tuples(mix.spans())
    )


def test_preserves_edge_case_documents(spark, capsys):
    corpus_df = documents(spark, make_edge_case_rows())
    weights = queries.build_mix_config(corpus_df).weights
    assert list(weights.items()) == [("a", 5), ("b", 2), (None, 1)]
    mix = Mix(corpus_df, MixConfig(weights, share=2, max_epochs=2))
    expected_sizes = [
        (doc_id, len(words(text)), 2 * len(words(text)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert Counter(collect_tuples(mix.taken(), "doc_id", "size", "taken")) == Counter(
        expected_sizes
    )
    mixed_df = mix.documents()
    assert count_full_row_shuffles(mixed_df, capsys) == 1
    non_blank_rows = [row for row in make_edge_case_rows() if words(row[1])]
    assert Counter(collect_tuples(mixed_df, "doc_id", "text", "source")) == Counter(
        2 * non_blank_rows
    )
    assert preserves_extra_columns(mixed_df)


def test_token_ids_are_packed_across_documents(spark):
    corpus_df = spark.createDataFrame(
        [(2, "a", [4, 5]), (1, "a", [1, 2, 3])],
        "doc_id int, source string, ids array<int>",
    )
    mix = Mix(corpus_df, MixConfig({"a": 1}, block_length=2), tokens_column="ids")
    assert sorted(collect_tuples(mix.blocks(), "tokens")) == [
        ([1, 2],),
        ([3, 4],),
        ([5],),
    ]


def test_empty_input_produces_empty_mix(spark):
    empty_df = documents(spark, [])
    mix = Mix(empty_df, queries.build_mix_config(empty_df))
    assert collect_tuples(mix.taken()) == collect_tuples(mix.blocks()) == []
