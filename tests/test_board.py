"""Tests for cleaning board offers and matching their locations to postcodes."""

import json

import pytest

from jobtide.operators import board, postcodes
from jobtide.schemas import BOARD_OFFER
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_board_line,
    make_board_page,
    create_df,
    make_response,
    table,
    values,
)


def cleaned(spark, *lines):
    return board.clean(table(spark, "board_offers", *lines))


@pytest.fixture
def directory(spark):
    entries = [
        ("ST ETIENNE", "42100"),
        ("St Etienne", "42100"),
        ("ST ETIENNE", "42000"),
        ("L ISLE ADAM", "95290"),
        ("LYON", "69000"),
    ]
    return create_df(spark, "nom_de_la_commune code_postal", entries)


@pytest.fixture
def placed(spark):
    locations = ["Saint-Étienne, Loire", "L’Isle-Adam", "Lyon", "Paris", None]
    return cleaned(
        spark, *(make_board_line(location_name=location) for location in locations)
    )


def test_recodes_sectors_and_drops_invalid_categories(spark):
    valid = [
        "Emplois Vente",
        "Unknown",
        "Emplois",
        "Emplois Aide aux Emplois Familiaux",
    ]
    invalid = ["emplois Vente", " Unknown", "category", "", None]
    cleaned_df = cleaned(
        spark, *(make_board_line(category=category) for category in valid + invalid)
    )
    assert values(cleaned_df, "secteur") == [
        "Aide aux Familiaux",
        "Autres",
        "Emplois",
        "Vente",
    ]


def test_recodes_contract_types(spark):
    contracts = ["permanent", "contract", None, "", "freelance"]
    cleaned_df = cleaned(
        spark, *(make_board_line(contract_type=contract) for contract in contracts)
    )
    assert values(cleaned_df, "type_contrat") == ["CDD", "CDI", "non communiqué"]


def test_deduplicates_before_casting(spark):
    lines = (
        make_board_line(),
        make_board_line(),
        make_board_line(salary_max="32000.0"),
        make_board_line(latitude="1"),
    )
    assert values(cleaned(spark, *lines), "salaire_max") == [32000] * 3


def test_load_fans_out_postcode_matches_and_separates_unmatched_offers(
    warehouse, placed, directory
):
    offers = warehouse.board.offers
    offers.replace(placed, postcodes.build_lookup(directory), [MONDAY])
    assert values(offers.read(), "code_postal") == [42000, 42100, 69000, 69000, 75000]
    assert values(offers.unmatched(), "lieu") == [None, "L’Isle-Adam"]


def test_tolerant_join_returns_one_row_per_offer(placed, directory):
    joined_df = postcodes.join_lowest_postcode(
        placed, postcodes.build_tolerant_lookup(directory)
    )
    assert values(joined_df, "code_postal") == [None, 42000, 69000, 75000, 95290]


def test_json_archive_accumulates_complete_records(spark, landing, warehouse, tmp_path):
    responses = landing.responses["board"]
    feed = warehouse.board
    pages = (
        make_response(1, make_board_page('é "a"\n'), run_date=day)
        for day in (MONDAY, TUESDAY)
    )
    responses.append(table(spark, "board_responses", *pages))
    feed.extract(responses, [MONDAY, TUESDAY])
    for day in (MONDAY, TUESDAY, MONDAY):
        feed.archive([day])
    archived = values(feed.archived(), "run_date", "title")
    assert archived == [(MONDAY, 'é "a"\n'), (TUESDAY, 'é "a"\n')]
    files = tmp_path.glob("warehouse/board/json_archive/write=*/day=*/*.json")
    records = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert [list(record) for record in records] == [["run_date", *BOARD_OFFER]] * 2


def test_append_adds_late_offers_once_even_if_identical_to_existing_rows(
    spark, landing, warehouse
):
    responses = landing.responses["board"]
    feed = warehouse.board
    page = json.dumps(
        {"results": [{"title": "same", "salary_max": 1e20, "latitude": 48.85}]}
    )
    for crawl_id in (1, 2, 2):
        responses.append(
            table(spark, "board_responses", make_response(1, page, crawl_id=crawl_id))
        )
        feed.extract(responses, [MONDAY], append=True)
        feed.archive([MONDAY])
        assert feed.raw.read().count() == feed.archived().count() == crawl_id
