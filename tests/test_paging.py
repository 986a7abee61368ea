"""Tests for page selection and slice outcomes in paginated responses."""

import pytest

from jobtide.operators import agency, board, paging
from tests.rows import make_agency_page, make_board_page, make_response, table, values

FULL_PAGE = make_agency_page(*["x"] * 150)
SHORT_PAGE = make_agency_page("x", "y")

AGENCY_SLICES = {
    "short last page": (
        [make_response(1, FULL_PAGE), make_response(2, SHORT_PAGE)],
        (2, 152, "complete"),
    ),
    "no content at once": ([make_response(1, "", http_status=204)], (0, 0, "complete")),
    "no content next": (
        [make_response(1, FULL_PAGE), make_response(2, http_status=204)],
        (1, 150, "complete"),
    ),
    "no content later": (
        [make_response(1, FULL_PAGE), make_response(3, http_status=204)],
        (1, 150, "failed"),
    ),
    "error between pages": (
        [
            make_response(1, FULL_PAGE),
            make_response(2, "{}", http_status=500),
            make_response(3, SHORT_PAGE),
        ],
        (1, 150, "failed"),
    ),
    "cut off with status 200": ([make_response(1, SHORT_PAGE[:-1])], (0, 0, "failed")),
    "good with status 500": (
        [make_response(1, SHORT_PAGE, http_status=500)],
        (1, 2, "complete"),
    ),
    "copies": ([make_response(1, SHORT_PAGE)] * 3, (1, 2, "complete")),
    "lowest good attempt": (
        [
            make_response(1, FULL_PAGE, attempt_no=30),
            make_response(1, SHORT_PAGE, attempt_no=20),
            make_response(1),
        ],
        (1, 2, "complete"),
    ),
    "beyond the cap": (
        [make_response(page, FULL_PAGE) for page in range(1, 23)],
        (21, 3150, "truncated"),
    ),
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = (
        row | {"code_rome": name}
        for name, (slice_rows, _) in AGENCY_SLICES.items()
        for row in slice_rows
    )
    return table(spark, "agency_responses", *rows)


def test_slice_outcomes(responses):
    outcomes = paging.slice_outcomes(
        paging.parse_attempts(responses, agency.SERVICE), agency.SERVICE
    )
    actual = values(outcomes, "code_rome", "pages_kept", "offers", "outcome")
    assert actual == sorted(
        (name, *outcome) for name, (_, outcome) in AGENCY_SLICES.items()
    )


def test_extracted_offer_count_matches_slice_outcomes(responses):
    expected = sum(offer_count for _, (_, offer_count, _) in AGENCY_SLICES.values())
    assert agency.extract(responses).count() == expected


def test_exceeding_attempt_limit_stops_pagination_for_that_category_only(spark):
    responses = table(
        spark,
        "board_responses",
        make_response(1, make_board_page("eleventh"), attempt_no=11),
        make_response(2, make_board_page("twelfth"), attempt_no=12),
        make_response(3, make_board_page("behind the gap")),
        make_response(1, make_board_page(), category_tag="soins"),
        make_response(2, make_board_page("after an empty page"), category_tag="soins"),
    )
    assert values(board.extract(responses), "title") == [
        "after an empty page",
        "eleventh",
    ]
