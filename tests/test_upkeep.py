"""Tests for partition retention, compaction, and efficient table and journal reads."""

import pytest
from pyspark.sql import functions as F

from jobtide.plans.upkeep import expire_and_compact
from jobtide.sources import store as storage
from jobtide.sources.filesystem import FileSystem
from jobtide.sources.formats import parquet_format
from jobtide.sources.journal import CHECKPOINT_INTERVAL, Journal
from jobtide.sources.store import DatedTable, KeyedTable
from tests.rows import MONDAY, THURSDAY, TUESDAY, create_df, values


def make_hashed_ids_df(spark, run_date, start: int, end: int):
    return spark.range(start, end, 1, 2).select(
        F.lit(run_date).alias("run_date"), F.xxhash64("id").alias("id")
    )


@pytest.fixture
def store(spark, tmp_path) -> DatedTable:
    return DatedTable(spark, str(tmp_path), parquet_format({"id": "bigint"}))


def test_expire_and_compact_is_idempotent_and_recovers_from_failed_commit(
    spark, store, monkeypatch
):
    for start in range(0, 3000, 1000):
        daily_dfs = (
            make_hashed_ids_df(spark, run_date, start, start + 1000)
            for run_date in (TUESDAY, THURSDAY)
        )
        store.append(
            next(daily_dfs)
            .union(next(daily_dfs))
            .union(make_hashed_ids_df(spark, MONDAY, 0, 1))
        )
    expected_rows = values(store.read([TUESDAY, THURSDAY]), "run_date", "id")
    original_update = Journal.update

    def fail_on_compaction_commit(journal: Journal, changes: dict) -> None:
        if any(changes.values()):
            raise OSError("lost after the merged files were written")
        original_update(journal, changes)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Journal, "update", fail_on_compaction_commit)
        expire_and_compact(store, keep_days=3)
    assert values(store.read(), "run_date", "id") == expected_rows
    assert sum(folder.endswith(str(MONDAY)) for folder in store.unused_folders()) == 3
    for target_file_bytes, expected_file_count in ((20_000, 2), (2**20, 1)):
        expire_and_compact(store, 3, target_file_bytes)
        files = store.files(TUESDAY)
        expire_and_compact(store, 3, target_file_bytes)
        assert (store.files(TUESDAY), len(files)) == (files, expected_file_count)
        assert values(store.read(), "run_date", "id") == expected_rows


def test_tidy_compacts_small_appends_without_rewriting_large_one(
    spark, store, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_WRITES", 3)
    store.append(make_hashed_ids_df(spark, MONDAY, 10, 5000))
    large_files = store.files(MONDAY).keys()
    for i in range(5):
        store.append(make_hashed_ids_df(spark, MONDAY, i, i + 1))
        store.tidy([MONDAY, TUESDAY])
    assert store.files(MONDAY).keys() > large_files
    assert len(store.files(MONDAY)) == len(large_files) + 1
    assert store.read().count() == store.read().distinct().count() == 4995


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MAX_WRITES", 2)
    counts_table = KeyedTable(
        spark, str(tmp_path), {"word": "string", "count": "bigint"}, ["word"]
    )
    for word, count in (("a", 9), ("b", 1), ("a", 2), ("b", 0)):
        counts_table.append(
            create_df(spark, "run_date word count", [(MONDAY, word, count)])
        )
        counts_table.tidy([MONDAY])
    assert values(counts_table.read(), "word", "count") == [("a", 2), ("b", 0)]


def test_reading_long_journal_makes_bounded_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    expected = {}
    for version in range(1, 200):
        journal.update({str(version): version, str(version // 2): None})
        expected[str(version)] = version
        expected.pop(str(version // 2), None)
    assert (tmp_path / "0000000199.json").stat().st_size < 50
    fs_calls = []
    for method_name in ("exists", "read_text"):
        method = getattr(FileSystem, method_name)
        monkeypatch.setattr(
            FileSystem,
            method_name,
            lambda *args, method=method: fs_calls.append(args) or method(*args),
        )
    assert Journal(spark, str(tmp_path)).read() == expected
    assert len(fs_calls) < CHECKPOINT_INTERVAL
    Journal(spark, str(tmp_path)).update({"from": "another process"})
    assert journal.read() == expected | {"from": "another process"}
