"""Tests that compare report queries on a small archive with hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from jobtide.queries import cross_feed, dimensions, history, indicators, market, quality
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_agency_line,
    make_agency_page,
    make_board_line,
    make_response,
    values,
    write_archive,
)

LATER_RUN_DATE = date(2025, 3, 10)

SECOND_BAKER_FIELDS = {"intitule": "Tourier", "salaire": "Annuel de 2000 Euros"}
ENGINEER_FIELDS = {
    "rome_code": "M1811",
    "intitule": "Data Engineer",
    "description": "PostgreSQL",
    "entreprise": "Calcul SA",
    "lieu_travail": "69123",
    "type_contrat": "CDD",
}

# The baker offer appears in every run. The second baker offer is missing on Tuesday,
# and the engineer offer is removed after Tuesday.
AGENCY_LINES = [
    make_agency_line(MONDAY, line_id=1),
    make_agency_line(MONDAY, line_id=2),
    make_agency_line(MONDAY, line_id=3, **SECOND_BAKER_FIELDS),
    make_agency_line(MONDAY, line_id=4, **ENGINEER_FIELDS),
    make_agency_line(
        MONDAY, line_id=5, entreprise="Autre Pain", salaire="Annuel de 120000 Euros"
    ),
    make_agency_line(TUESDAY, line_id=6),
    make_agency_line(TUESDAY, line_id=7, **ENGINEER_FIELDS),
    make_agency_line(TUESDAY, line_id=8, lieu_travail="99999"),
    make_agency_line(TUESDAY, line_id=9, lieu_travail="99999", date_creation="hier"),
    make_agency_line(TUESDAY, line_id=10, lieu_travail="", entreprise=None),
    make_agency_line(LATER_RUN_DATE, line_id=11),
    make_agency_line(LATER_RUN_DATE, line_id=12, **SECOND_BAKER_FIELDS),
]
BOARD_LINES = [
    make_board_line(line_id=1, title="BOULANGER !", created="2025-03-04"),
    make_board_line(line_id=2, title="BOULANGER !", created="2025-03-04"),
    make_board_line(line_id=3, created="2025-03-05", contract_type=None),
    make_board_line(line_id=4, location_name="Saint-Étrac, Orme", salary_min="130000"),
    make_board_line(
        line_id=5, location_name="Nulle-part", salary_min=None, salary_max=None
    ),
    make_board_line(line_id=6, category="category", contract_type="contract_type"),
    make_board_line(line_id=7, contract_type="freelance"),
]
ON_TIME_FILE_METADATA = {"file_id": 1, "landed_at": datetime(2025, 3, 3, 23, 59, 59)}
LATE_FILE_METADATA = {"file_id": 2, "landed_at": datetime(2025, 3, 4)}
NESTED_PAYLOAD = {
    "a": {"b": {"c": -1.5e3, "d": None}},
    "a.b": {},
    'q"\\': '{"x": 1}',
    "list": [{"y": 1}],
}
TABLES = {
    "agency_offers": [
        record
        | (LATE_FILE_METADATA if record["line_id"] in (2, 5) else ON_TIME_FILE_METADATA)
        for record in AGENCY_LINES
    ],
    "board_offers": [
        record
        | (LATE_FILE_METADATA if record["line_id"] > 5 else ON_TIME_FILE_METADATA)
        for record in BOARD_LINES
    ],
    "agency_responses": [
        make_response(1, make_agency_page("a", "b")),
        make_response(1, "cut off", crawl_id=2),
        make_response(1, make_agency_page("a"), code_rome="unlisted"),
    ],
    "board_responses": [
        make_response(
            1,
            json.dumps(
                {"results": [NESTED_PAYLOAD, {"a": "1"}, '{"z": 1}', None]}, indent=1
            ),
        ),
        make_response(
            1, '{"results": [{"a": "", "A": true}]}', run_date=TUESDAY, crawl_id=2
        ),
        make_response(
            2, '{"results": [{"leading_zero": 01}]}', run_date=TUESDAY, crawl_id=2
        ),
    ],
    "occupation_list": [
        {"entry_no": 1, "code": "D1102", "libelle": "Boulangerie"},
        {"entry_no": 2, "code": "A1101", "libelle": "Conduite"},
        {"entry_no": 3, "code": "A1101", "libelle": "Doublon"},
    ],
    "industry_list": [{"entry_no": 1, "code": "10.71C", "libelle": "Pain"}],
    "contract_list": [{"entry_no": 1, "code": "CDI", "libelle": "Durable"}],
    "list_responses": [
        {
            "download_id": 1,
            "list_name": "metier",
            "fetched_at": datetime(2025, 3, 9),
            "body": '[{"code":"D1102","libelle":"Fournil"},{"code":"M1811","libelle":"Data"}]',
        }
    ],
    "postal_directory": [
        {
            "code_commune": "61001",
            "nom_de_la_commune": "ST ETRAC",
            "code_postal": postcode,
        }
        for postcode in ("61100", "61200")
    ],
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(query, predicate: str = "true") -> list[tuple]:
        result_df = query(spark, archive).filter(predicate)
        return values(result_df, *result_df.columns)

    return run_query


def test_trend_excludes_days_without_a_run_from_weekly_window(rows):
    assert rows(market.occupation_trend) == [
        ("D1102", MONDAY, 3, 3.0, None, 1),
        ("D1102", TUESDAY, 2, 2.5, None, 1),
        ("D1102", LATER_RUN_DATE, 2, 2.0, -1, 1),
        ("M1811", MONDAY, 1, 1.0, None, 2),
        ("M1811", TUESDAY, 1, 1.0, None, 2),
        ("M1811", LATER_RUN_DATE, 0, 0.5, -1, 2),
    ]


def test_concentration_counts_each_offer_once(rows):
    assert rows(market.employer_concentration) == [
        ("69", "M", 1, 1, 1.0, 1.0),
        ("75", "D", 3, 2, pytest.approx(2 / 3), pytest.approx(5 / 9)),
    ]


def test_specialisation_compares_department_share_with_national_share(rows):
    assert rows(market.occupation_specialisation) == [
        ("69", "M1811", 1, 1.0, 4.0),
        ("75", "D1102", 3, 1.0, pytest.approx(4 / 3)),
    ]


def test_top_employers_exclude_placeholders(rows):
    assert rows(market.top_employers_per_department) == [
        (MONDAY, "69", 1, "Calcul SA", 1, 1),
        (MONDAY, "75", 1, "Fournil Exemple", 2, 1),
        (MONDAY, "75", 2, "Autre Pain", 1, 1),
        (TUESDAY, "69", 1, "Calcul SA", 1, 1),
        (TUESDAY, "75", 1, "Fournil Exemple", 1, 1),
        (LATER_RUN_DATE, "75", 1, "Fournil Exemple", 2, 1),
    ]


def test_top_communes_break_ties_by_code_including_placeholder(rows):
    assert rows(indicators.top_communes_per_occupation, f"run_date = '{TUESDAY}'") == [
        (TUESDAY, "D1102", 1, "00000", "Noname", 1),
        (TUESDAY, "D1102", 2, "75056", "Paris", 1),
        (TUESDAY, "M1811", 1, "69123", "Lyon", 1),
    ]


def test_cube_has_all_subtotals_and_does_not_count_placeholder_employer(rows):
    cube_rows = [row[1:] for row in rows(market.demand_cube, f"run_date = '{TUESDAY}'")]
    assert [
        sum(row[4] for row in cube_rows if row[0] == grouping_id)
        for grouping_id in range(8)
    ] == [3] * 8
    assert [row for row in cube_rows if row[0] in (3, 6, 7)] == [
        (3, "000", None, None, 1, 0),
        (3, "69", None, None, 1, 1),
        (3, "75", None, None, 1, 1),
        (6, None, None, "CDD", 1, 1),
        (6, None, None, "CDI", 2, 1),
        (7, None, None, None, 3, 2),
    ]


def test_keywords_match_substrings_case_insensitively(rows):
    assert rows(market.keyword_demand, "nombre_offres > 0") == [
        ("agency", MONDAY, "data engineer", 1, 1, 0.25),
        ("agency", MONDAY, "sql", 1, 0, 0.25),
        ("agency", TUESDAY, "data engineer", 1, 1, 0.2),
        ("agency", TUESDAY, "sql", 1, 0, 0.2),
    ]


def test_snapshot_changes_compare_with_previous_run_regardless_of_gap(rows):
    assert rows(history.snapshot_changes) == [
        ("agency", MONDAY, 4, 4, 0, 0, 0),
        ("agency", TUESDAY, 5, 3, 2, 0, 2),
        ("agency", LATER_RUN_DATE, 2, 0, 1, 1, 4),
        ("board", MONDAY, 4, 4, 0, 0, 0),
    ]


def test_online_spell_ends_when_offer_is_absent_but_spans_days_without_a_run(rows):
    assert rows(history.offer_online_spells, "feed = 'agency' AND offer_id < 5") == [
        ("agency", 1, MONDAY, None, 3),
        ("agency", 3, MONDAY, TUESDAY, 1),
        ("agency", 3, LATER_RUN_DATE, None, 1),
        ("agency", 4, MONDAY, LATER_RUN_DATE, 2),
    ]


def test_volume_alert_requires_count_strictly_below_threshold(rows):
    def get_volume_alerts(spark, archive):
        return quality.feed_volume_alerts(spark, archive, min_usual=1, min_share=1)

    assert rows(get_volume_alerts) == [
        ("agency", "CDD", MONDAY, 1, None, False),
        ("agency", "CDD", TUESDAY, 1, 1.0, False),
        ("agency", "CDD", LATER_RUN_DATE, 0, 1.0, True),
        ("agency", "CDI", MONDAY, 3, None, False),
        ("agency", "CDI", TUESDAY, 4, 3.0, False),
        ("agency", "CDI", LATER_RUN_DATE, 2, 3.5, True),
        ("board", "Vente", MONDAY, 4, None, False),
    ]


def test_column_profile_treats_empty_strings_as_missing(rows):
    predicate = (
        f"run_date = '{TUESDAY}' AND field_name IN ('entreprise', 'lieu_travail')"
    )
    assert rows(quality.feed_column_profile, predicate) == [
        ("agency", TUESDAY, "entreprise", 5, 1, 2, 15),
        ("agency", TUESDAY, "lieu_travail", 5, 1, 3, 5),
    ]


def test_one_offer_can_have_several_orphan_codes(rows):
    assert rows(quality.agency_orphan_codes) == [
        ("metier", "M1811", 2, MONDAY, TUESDAY),
        ("type_contrat", "CDD", 2, MONDAY, TUESDAY),
    ]


def test_invalid_record_counts_as_rejected_regardless_of_commune(rows):
    assert rows(quality.agency_load_reconciliation) == [
        (MONDAY, 5, 1, 0, 0, 4, 0),
        (TUESDAY, 5, 0, 1, 1, 3, 1),
        (LATER_RUN_DATE, 2, 0, 0, 0, 2, 0),
    ]


def test_board_record_counts_under_first_matching_category(rows):
    assert rows(quality.board_load_reconciliation) == [(MONDAY, 7, 1, 1, 1, 1, 3, 4)]


def test_place_audit_reports_unmatched_locations_and_join_fan_out(rows):
    assert rows(quality.board_place_audit) == [
        ("Nulle-part", "nulle part", 1, 0),
        ("Paris, Île-de-France", "paris", 2, 1),
        ("Saint-Étrac, Orme", "st etrac", 1, 2),
    ]


def test_coverage_uses_best_crawl_per_listed_slice(rows):
    assert rows(quality.agency_slice_coverage) == [
        (MONDAY, "CDI", "A1101", 0, "missing", 0),
        (MONDAY, "CDI", "D1102", 2, "complete", 2),
    ]


def test_cross_feed_offers_are_deduplicated_three_days_apart_but_not_four(rows):
    assert rows(cross_feed.feed_coverage_by_area) == [
        (-1, 3, 1, 0, 4),
        (61, 0, 1, 0, 1),
        (69, 1, 0, 0, 1),
        (75, 3, 2, 1, 4),
    ]


def test_unified_offers_preserve_nulls_and_use_lowest_postcode(rows):
    predicate = (
        "feed = 'agency' AND offer_id > 8 OR feed = 'board' AND offer_id IN (3, 4)"
    )
    baker_fields = ("Boulanger", "Fournil Exemple")
    created_date = date(2025, 3, 1)
    assert rows(cross_feed.unified_offers, predicate) == [
        ("agency", 9, *baker_fields, "CDI", None, None, 30000, 30000),
        ("agency", 10, "Boulanger", None, "CDI", None, created_date, 30000, 30000),
        ("board", 3, *baker_fields, None, 75000, date(2025, 3, 5), 28000, 32000),
        ("board", 4, *baker_fields, "CDI", 61100, created_date, 130000, 32000),
    ]


def test_reference_list_changes_cover_only_downloaded_lists(rows):
    assert rows(dimensions.reference_list_changes) == [
        ("metier", "A1101", "dropped", "Conduite", None),
        ("metier", "D1102", "changed", "Boulangerie", "Fournil"),
        ("metier", "M1811", "added", None, "Data"),
    ]


def test_salary_at_exactly_four_times_baseline_is_not_an_anomaly(rows):
    assert rows(quality.salary_anomalies) == [
        ("agency", 3, "D", 2000, 2000, 30000, "low"),
        ("board", 4, "Vente", 130000, 32000, 30000, "inverted,high"),
    ]


def test_key_census_recurses_into_objects_but_not_arrays_or_strings(rows):
    assert [row[1:] for row in rows(quality.response_key_census, "feed = 'board'")] == [
        (MONDAY, "a", "object", 1, 0.25, MONDAY),
        (MONDAY, "a", "string", 1, 0.25, MONDAY),
        (MONDAY, "a.b", "object", 1, 0.25, MONDAY),
        (MONDAY, "a.b.c", "number", 1, 0.25, MONDAY),
        (MONDAY, "a.b.d", "null", 1, 0.25, MONDAY),
        (MONDAY, "list", "array", 1, 0.25, MONDAY),
        (MONDAY, 'q"\\', "string", 1, 0.25, MONDAY),
        (TUESDAY, "A", "boolean", 1, 1.0, TUESDAY),
        (TUESDAY, "a", "string", 1, 1.0, MONDAY),
    ]


def test_local_pay_is_relative_to_national_occupation_baseline(rows):
    assert rows(market.local_pay_level) == [
        ("69", 1, 1.0, 1.0, 1.0),
        ("75", 3, pytest.approx(8 / 15), 1.0, 2.5),
    ]


def test_late_offer_count_excludes_duplicates_and_invalid_records(rows):
    assert rows(quality.file_arrival_delays, f"run_date = '{MONDAY}'") == [
        ("agency", MONDAY, 2, 1, LATE_FILE_METADATA["landed_at"], 4, 1),
        ("board", MONDAY, 2, 1, LATE_FILE_METADATA["landed_at"], 4, 0),
    ]
