"""Tests for slot map balance, data movement on rebalancing, and shard round trips."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobtide.llm import queries, sharding
from jobtide.llm.sharding import SlotMap, SlotMapStore
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    read_rows,
    collect_tuples,
)

LOADS = [int(Random(slot).lognormvariate(8, 1)) for slot in range(4096)]


def spread(slot_map: SlotMap, loads: list[int]) -> float:
    shard_loads = np.bincount(slot_map.owners, loads, slot_map.shards)
    return np.ptp(shard_loads) / shard_loads.mean()


def test_adding_or_removing_a_shard_minimises_data_movement():
    eight_shards = SlotMap.unassigned().rebalanced(LOADS, 8)
    nine_shards = eight_shards.rebalanced(LOADS, 9)
    seven_shards = eight_shards.rebalanced(LOADS, 7)
    assert (
        max(
            spread(slot_map, LOADS)
            for slot_map in (seven_shards, eight_shards, nine_shards)
        )
        <= 0.01
    )
    assert (
        sum(LOADS[slot] for slot in nine_shards.moved_since(eight_shards))
        < 1.05 * sum(LOADS) / 9
    )
    assert {
        eight_shards.owners[slot] for slot in seven_shards.moved_since(eight_shards)
    } == {7}


def test_store_adds_version_only_on_change_and_retains_history(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    first = store.rebalance(LOADS, 8)
    assert store.rebalance(LOADS, 8) == first
    skewed_loads = [
        load * (2 if owner == 0 else 1)
        for load, owner in zip(LOADS, first.owners, strict=True)
    ]
    second = store.rebalance(skewed_loads, 8)
    assert spread(second, skewed_loads) <= 0.01 < spread(first, skewed_loads)
    assert len(second.moved_since(first)) < 200
    reopened = SlotMapStore(spark, str(tmp_path))
    assert (reopened.load(1), reopened.load(), second.version) == (first, second, 2)


def test_oversized_slot_gets_a_dedicated_shard():
    slot_map = SlotMap.unassigned(4).rebalanced([1000, 1, 1, 1], 2)
    assert slot_map.owners == (0, 1, 1, 1)
    with pytest.raises(ValueError, match="do not suit"):
        slot_map.rebalanced([1, 1, 1, 1], 5)


def test_edge_case_and_duplicate_rows_round_trip_in_file_order(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, "one of many copies", "a") for doc_id in range(300)
    ]
    corpus = documents(spark, rows)
    folder = tmp_path / "shards"
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    slot_map = sharding.write_shards(corpus, store, 3, str(folder), file_bytes=50_000)
    stored_df = sharding.read_shards(spark, str(folder)).cache()
    assert Counter(collect_tuples(stored_df, "doc_id", "text", "source")) == Counter(
        rows
    )
    assert preserves_extra_columns(stored_df)
    assert set(collect_tuples(stored_df, "doc_id", "shard")) == set(
        collect_tuples(sharding.with_shard(corpus, slot_map), "doc_id", "shard")
    )
    files = sorted(folder.glob("shard=1/*.parquet"))
    ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert sorted(
        collect_tuples(stored_df.where("shard = 1"), "position", "doc_id")
    ) == list(enumerate(ids))


def test_incremental_moves_match_full_resharding(spark):
    corpus = documents(
        spark,
        make_edge_case_rows() + [(doc_id, f"text {doc_id}") for doc_id in range(900)],
    )
    eight_shards = SlotMap.unassigned().rebalanced([1] * 4096, 8)
    nine_shards = eight_shards.rebalanced([1] * 4096, 9)
    before_df, after_df = (
        sharding.with_shard(corpus, slot_map)
        for slot_map in (eight_shards, nine_shards)
    )
    old_rows, new_rows = (
        Counter(collect_tuples(df, "doc_id", "text", "shard"))
        for df in (before_df, after_df)
    )
    moves = collect_tuples(
        sharding.records_to_move(before_df, nine_shards), "doc_id", "text", "new_shard"
    )
    assert Counter(moves) == new_rows - old_rows
    assert 70 < len(moves) < 130
    assert collect_tuples(sharding.records_to_move(after_df, nine_shards)) == []


def test_duplicate_texts_and_null_ids_do_not_skew_shards(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 1, 'a copy', string(id)) AS text",
    )
    loads = sharding.slot_loads(skewed_df)
    assert spread(SlotMap.unassigned().rebalanced(loads, 8), loads) <= 0.01


def test_empty_table_distributes_slots_evenly(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    folder = str(tmp_path / "shards")
    slot_map = sharding.write_shards(documents(spark, []), store, 8, folder)
    assert Counter(slot_map.owners) == dict.fromkeys(range(8), 512)
    assert collect_tuples(sharding.read_shards(spark, folder)) == []


def test_sample_corpus_shards_are_complete_and_balanced(spark, archives):
    actual_pdf = (
        queries.document_shards(spark, archives["realistic"])
        .toPandas()
        .set_index("doc_id")
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(archives["realistic"], "documents")
    }
    assert actual_pdf["size"].to_dict() == {
        doc_id: len(text) + 1 for doc_id, text in texts.items()
    }
    assert actual_pdf["text_crc32"].to_dict() == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    shards = actual_pdf.groupby("shard")
    assert shards["size"].sum().tolist() == pytest.approx(
        [actual_pdf["size"].sum() / 8] * 8, rel=0.01
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
