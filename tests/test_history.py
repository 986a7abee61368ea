"""Tests for the offer register and offer history analytics."""

import pytest

from jobtide.analytics import history
from jobtide.operators import agency
from jobtide.sources import store
from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    make_agency_line,
    make_board_line,
    table,
    values,
)


def test_register_merge_is_idempotent_and_handles_late_data(spark, warehouse):
    def merge(agency_lines: list, board_lines: list) -> None:
        warehouse.register.merge(
            table(spark, "agency_offers", *agency_lines),
            table(spark, "board_offers", *board_lines),
        )

    invalid_line = make_board_line(TUESDAY, category="category")
    merge([make_agency_line(THURSDAY, line_id=9)], [make_board_line(MONDAY, line_id=1)])
    for _ in range(2):
        merge(
            [
                make_agency_line(MONDAY, line_id=4),
                make_agency_line(THURSDAY, line_id=12),
            ],
            [invalid_line],
        )
    result = warehouse.register.history()
    assert values(result, *result.columns) == [
        ("agency", 4, MONDAY, THURSDAY, 2, True),
        ("board", 1, MONDAY, MONDAY, 1, False),
    ]


def test_survival_treats_offers_still_online_as_right_censored(spark):
    days_by_title = {
        "already there": [MONDAY, TUESDAY],
        "one day": [TUESDAY],
        "two days": [TUESDAY, WEDNESDAY],
        "online for one": [WEDNESDAY, THURSDAY],
        "online for two": [TUESDAY, THURSDAY],
    }
    lines = (
        make_agency_line(day, intitule=title)
        for title, days in days_by_title.items()
        for day in days
    )
    curve = history.estimate_survival(table(spark, "agency_offers", *lines))
    assert values(curve, "duration_days", "at_risk", "withdrawn") == [
        (1, 4, 1),
        (2, 2, 1),
    ]
    assert values(curve, "share_online") == pytest.approx([0.375, 0.75])


def test_merge_writes_incrementally_and_compacts_small_writes(
    spark, warehouse, monkeypatch
):
    def merge(*lines) -> None:
        register.merge(
            table(spark, "agency_offers", *lines), table(spark, "board_offers")
        )

    monkeypatch.setattr(store, "MAX_WRITES", 2)
    register = warehouse.register
    merge(*(make_agency_line(intitule=str(i)) for i in range(1000)))
    initial_files = set(register.parts.read().inputFiles())
    for day in (TUESDAY, WEDNESDAY):
        merge(make_agency_line(day, intitule="7"))
        assert register.parts.read().count() == 1001
        assert initial_files < set(register.parts.read().inputFiles())
    assert values(register.history().filter("is_online"), "days_seen") == [3]


def test_offers_with_xxhash64_collision_are_not_deduplicated(spark, warehouse):
    # Synthetic descriptions whose xxHash64 values collide under several seeds.
    fragments = [("=!Z!!6!!", "!!!!?!a!"), ("!T!<I!YQ", "!!!!!B!e")]
    colliding_lines = (
        make_agency_line(description=first + "x" * 24 + second + "x" * 24)
        for first, second in fragments
    )
    lines = table(spark, "agency_offers", *colliding_lines)
    communes = spark.sql("SELECT '75056' AS code_commune")
    warehouse.register.merge(lines, table(spark, "board_offers"))
    warehouse.agency.offers.add_lines(lines, communes, [MONDAY])
    assert agency.loaded(lines, communes, ["code_commune"]).count() == 2
    assert (
        warehouse.register.history().count()
        == warehouse.agency.offers.read().count()
        == 2
    )
