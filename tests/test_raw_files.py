"""Tests for the storage and shuffle footprint of runs from flat files. All offers are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from jobtide.operators import agency, board
from jobtide.operators.repeats import split_duplicate_candidates
from jobtide.plans.daily import run_daily
from jobtide.plans.warehouse import Landing
from jobtide.queries.inputs import Archive
from tests.rows import MONDAY, make_agency_line, table, values


def write_and_read_agency_file(spark, tmp_path, content: bytes):
    partition_dir = tmp_path / f"agency/raw/run_date={MONDAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "offers.csv").write_bytes(content)
    return Landing(spark, str(tmp_path)).raw_files["agency"].read()


def test_stored_output_is_much_smaller_than_raw_input(spark, landing, warehouse):
    rng = Random(1)
    words = [f"compétence{i}" for i in range(50)]
    lines = (
        make_agency_line(description=" ".join(rng.choices(words, k=60)))
        for _ in range(2000)
    )
    raw_files = landing.raw_files["agency"]
    feed = warehouse.agency
    raw_files.append(table(spark, "agency_offers", *lines))
    communes = spark.sql("SELECT '75056' AS code_commune")
    run_daily(
        landing,
        warehouse,
        "night",
        feeds=["agency"],
        communes=communes,
        from_raw_files=True,
    )
    stored_sizes = feed.cleaned.files(MONDAY) | feed.offers.stored.files(MONDAY)
    assert feed.offers.read().count() == 2000
    assert sum(stored_sizes.values()) < 0.4 * sum(raw_files.files().values())


def test_crlf_files_are_read_in_place(spark, tmp_path):
    df = write_and_read_agency_file(
        spark, tmp_path, b",,,,|||a||,|,,,,|b\r|\r\n,,,,,,,,c\r\n"
    )
    assert values(df, "intitule", "description") == [(None, "c"), ("|a|,", "b\r")]
    assert [path.rpartition("/")[2] for path in df.inputFiles()] == ["offers.csv"]


@pytest.mark.parametrize(
    "value", ["a\nb", "a\r\nb", "\r\n", "|\r\n|", "a,|,\r\n,|,b\r"]
)
def test_single_embedded_newline_in_crlf_file_is_preserved(spark, tmp_path, value):
    escaped = value.replace("|", "||")
    df = write_and_read_agency_file(
        spark, tmp_path, f",,,,,,,,|{escaped}|\r\n,,,,,,,,~\r\n".encode()
    )
    assert values(df, "description") == [value, "~"]


def test_duplicate_candidates_exclude_unique_rows(spark):
    df = spark.range(5000).select(F.nullif(F.col("id") % 4900, F.lit(0)).alias("key"))
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"])
    assert values(unique_df, "key") == list(range(100, 4900))
    assert Counter(values(candidates_df, "key")) == dict.fromkeys(
        [None, *range(1, 100)], 2
    )


def test_undersized_filter_loses_no_rows_and_misses_no_duplicates(spark):
    df = spark.range(5000).select((F.col("id") % 4900).alias("key"))
    unique_keys, candidate_keys = (
        values(part, "key")
        for part in split_duplicate_candidates(df, ["key"], filter_words=4)
    )
    assert 0 < len(unique_keys) < 4800
    assert min(unique_keys) >= 100
    assert sorted(unique_keys + candidate_keys) == values(df, "key")


@pytest.mark.parametrize(
    ("feed", "name"), [(agency, "agency_offers"), (board, "board_offers")]
)
def test_duplicate_prefilter_does_not_change_cleaned_rows(spark, archives, feed, name):
    lines = Archive(spark, archives["awkward"]).table(name)
    assert Counter(feed.clean(lines, sift=True).collect()) == Counter(
        feed.clean(lines).collect()
    )
