"""Tests that approximate results stay within their stated error bounds."""

import math
import re
from collections import defaultdict

import pytest

from jobtide.queries import estimates
from jobtide.queries.statements import build_statement
from tests.comparing import run_sql
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_agency_line,
    make_board_line,
    values,
    write_archive,
)


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty", "crowded"])
def archive(request, archives, tmp_path_factory) -> str:
    """Return a shared archive, or one with more distinct values than the sketches count exactly."""
    if request.param in archives:
        return archives[request.param]
    indices = range(40_000)
    tables = {
        "agency_offers": [
            make_agency_line(
                (MONDAY, TUESDAY)[i % 2], entreprise=f"E{i}", intitule=f"Poste {i}"
            )
            for i in indices
        ],
        "board_offers": [
            make_board_line(
                title=f"Poste {math.isqrt(i)}", salary_max=str(i * 7919 % 40_000)
            )
            for i in indices
        ],
    }
    return write_archive(tmp_path_factory.mktemp("crowded"), tables)


def run_exact_query(archive: str, name: str) -> list[dict]:
    return run_sql(archive, build_statement(name)).to_pylist()


def assert_counts_within_tolerance(
    approx_counts: dict, exact_sets: dict[object, set], rel_tol: float
) -> None:
    assert approx_counts.keys() == exact_sets.keys()
    for key, members in exact_sets.items():
        assert abs(approx_counts[key] - len(members)) <= max(
            rel_tol * len(members), 2
        ), key


def test_approx_distinct_employers_is_within_tolerance(spark, archive):
    exact_sets = defaultdict(set, {(True, "all"): set()})
    for line in run_exact_query(archive, "agency_clean"):
        if line["entreprise"] != "NoName":
            exact_sets[False, line["lieu_travail"]].add(line["entreprise"])
            exact_sets[True, "all"].add(line["entreprise"])
    rows = estimates.approx_distinct_employers(spark, archive).collect()
    assert_counts_within_tolerance(
        {(row.is_total, row.code_commune): row.employers for row in rows},
        exact_sets,
        0.05,
    )
