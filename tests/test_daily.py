"""Tests for the daily run under crashes, restarts and reruns."""

from collections import Counter
from functools import partial

import pytest

from jobtide.plans.agency import StrictLoadError
from jobtide.plans.daily import run_daily, count_stored_rows
from jobtide.sources import formats
from jobtide.sources.journal import Journal
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_agency_page,
    make_board_page,
    make_response,
    table,
    values,
)

EXPECTED_UNINTERRUPTED_RUNS = [
    ("agency", MONDAY, 3, 2),
    ("agency", TUESDAY, 0, 0),
    ("board", MONDAY, 2, 1),
]


class SimulatedCrash(Exception):
    """Simulates a crash of the entire application."""


@pytest.fixture
def run(spark, landing, warehouse):
    agency_responses = (
        make_response(1, make_agency_page("a", "b")),
        make_response(1, make_agency_page("a"), crawl_id=2),
        make_response(1, "{}", run_date=TUESDAY, crawl_id=3),
    )
    board_response = make_response(1, make_board_page("a", "a"))
    landing.responses["agency"].append(
        table(spark, "agency_responses", *agency_responses)
    )
    landing.responses["board"].append(table(spark, "board_responses", board_response))
    formats.POSTAL_DIRECTORY.write(
        table(spark, "postal_directory"), landing.postal_directory
    )
    communes = spark.sql("SELECT '75056' AS code_commune")
    return partial(run_daily, landing, warehouse, communes=communes)


def counts(warehouse) -> list:
    return values(
        count_stored_rows(warehouse), "feed", "run_date", "raw_rows", "loaded_rows"
    )


@pytest.mark.parametrize("output", ["raw", "cleaned", "offers", "unknown_communes"])
def test_restart_resumes_without_repeating_completed_stages(
    run, warehouse, monkeypatch, output
):
    publish_counts = Counter()
    original_update = Journal.update

    def publish_or_crash_once(journal: Journal, changes: dict) -> None:
        name = journal.folder.removeprefix(f"{warehouse.folder}/").removesuffix(
            "/_published"
        )
        publish_counts[name] += 1
        if name == f"agency/{output}" and publish_counts[name] == 1:
            raise SimulatedCrash
        original_update(journal, changes)

    monkeypatch.setattr(Journal, "update", publish_or_crash_once)
    with pytest.raises(SimulatedCrash):
        run("nightly")
    assert warehouse.board.offers.current().count() == 1
    run("nightly")
    assert counts(warehouse) == EXPECTED_UNINTERRUPTED_RUNS
    assert publish_counts["board/raw"] == publish_counts["board/offers"] == 1
    assert publish_counts["agency/raw"] == (2 if output == "raw" else 1)
    assert publish_counts["agency/cleaned"] == (2 if output == "cleaned" else 1)
    counts_after_restart = publish_counts.copy()
    run("nightly")
    assert publish_counts == counts_after_restart


def test_new_run_overwrites_requested_days_and_skips_days_without_responses(
    spark, run, landing, warehouse
):
    run("first")
    late_responses = (
        make_response(1, make_agency_page("c"), run_date=day, crawl_id=9)
        for day in (MONDAY, TUESDAY)
    )
    landing.responses["agency"].append(
        table(spark, "agency_responses", *late_responses)
    )
    run("second", [TUESDAY, WEDNESDAY])
    assert counts(warehouse) == [
        EXPECTED_UNINTERRUPTED_RUNS[0],
        ("agency", TUESDAY, 1, 1),
        EXPECTED_UNINTERRUPTED_RUNS[2],
    ]


def test_missing_dimensions_fail_agency_load_but_not_board_load(run, warehouse):
    with pytest.raises(LookupError, match="no dimensions"):
        run("nightly", communes=None)
    assert counts(warehouse) == EXPECTED_UNINTERRUPTED_RUNS[2:]


def test_strict_rerun_does_not_reload_accepted_days(spark, run, landing, warehouse):
    overlong_response = make_response(
        1, make_agency_page("x" * 501), run_date=WEDNESDAY, crawl_id=4
    )
    landing.responses["agency"].append(
        table(spark, "agency_responses", overlong_response)
    )
    files_per_run = []
    for _ in range(2):
        with pytest.raises(StrictLoadError, match=str(WEDNESDAY)):
            run("nightly", strict=True, feeds=["agency"])
        files_per_run.append(warehouse.agency.offers.stored.files(MONDAY))
    assert files_per_run[0] == files_per_run[1] != {}


def test_completed_day_is_reprocessed_only_when_new_data_arrives(
    spark, run, landing, warehouse
):
    def append_and_run(day, crawl_id: int) -> None:
        late_response = make_response(
            1, make_board_page("late"), run_date=day, crawl_id=crawl_id
        )
        landing.responses["board"].append(
            table(spark, "board_responses", late_response)
        )
        run("nightly", feeds=["board"])

    append_and_run(TUESDAY, 2)
    tuesday_files = warehouse.board.offers.stored.files(TUESDAY)
    append_and_run(MONDAY, 3)
    assert counts(warehouse) == [("board", MONDAY, 3, 2), ("board", TUESDAY, 1, 1)]
    assert values(warehouse.board.archived(), "title") == ["a", "a", "late", "late"]
    assert warehouse.board.offers.stored.files(TUESDAY) == tuesday_files
