"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from jobtide.operators import agency, board
from jobtide.plans.indicators import Indicators
from jobtide.queries import cross_feed, geography, history, indicators, market, quality
from jobtide.queries.inputs import Archive
from tests.rows import MONDAY, TUESDAY, make_agency_line, table


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_input_columns(operator: str, plan_text: str) -> str:
    """Return the input columns of every plan operator of the given type."""
    return " ".join(re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", plan_text))


@pytest.mark.parametrize(
    "query",
    [
        indicators.agency_top_communes,
        indicators.agency_top_communes_keywords,
        indicators.board_max_salary,
        quality.agency_load_reconciliation,
        quality.agency_slice_coverage,
        quality.board_slice_outcomes,
        quality.feed_column_profile,
        quality.feed_volume_alerts,
        history.snapshot_changes,
        history.offer_online_spells,
        market.keyword_demand,
        market.occupation_trend,
        market.demand_cube,
        geography.board_nearest_postcode,
        geography.offers_within_reach,
        cross_feed.cross_feed_matches,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_shuffling_text_columns(
    spark, archives, plan, query
):
    plan_text = plan(query(spark, archives["realistic"]))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_text)
    assert get_operator_input_columns("Exchange", plan_text)
    assert not re.search(
        r"\b(description_?|body|value)#",
        get_operator_input_columns("Exchange", plan_text),
    )
    assert not re.search(
        "offer_id|fingerprint",
        get_operator_input_columns("BroadcastExchange", plan_text),
    )


@pytest.mark.parametrize(
    ("feed", "responses"), [(agency, "agency_responses"), (board, "board_responses")]
)
def test_extract_shuffles_and_sorts_once(spark, archives, plan, feed, responses):
    plan_text = plan(feed.extract(Archive(spark, archives["awkward"]).table(responses)))
    assert (plan_text.count(") Exchange\n"), plan_text.count(") Sort")) == (1, 1)


def test_fingerprint_is_computed_once(spark, archives, plan):
    assert (
        plan(indicators.agency_top_communes(spark, archives["awkward"])).count("sha2(")
        == 1
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, archives, plan):
    plan_text = plan(market.top_employers_per_department(spark, archives["realistic"]))
    assert "row_number(), 10, Partial" in plan_text


def test_board_category_filter_is_pushed_down_to_scan(spark, archives, plan):
    plan_text = plan(indicators.board_sectors(spark, archives["realistic"]))
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(category,Emplois\)", plan_text
    )


def test_expensive_keys_are_computed_once(spark, archives, plan):
    assert (
        plan(indicators.board_sectors(spark, archives["realistic"])).count("translate(")
        == 1
    )


def test_indicator_scan_prunes_columns_and_partitions(spark, archives, warehouse, plan):
    warehouse.dimensions.insert_absent(Archive(spark, archives["empty"]).dimensions())
    lines = table(
        spark, "agency_offers", make_agency_line(MONDAY), make_agency_line(TUESDAY)
    )
    warehouse.agency.offers.replace(
        agency.clean(lines), warehouse.communes(), [MONDAY, TUESDAY]
    )
    ranking = Indicators(warehouse).top_communes_for_occupation("D1102")
    plan_text = plan(ranking)
    assert "ReadSchema: struct<code_rome:string,code_commune:string>" in plan_text
    assert re.search(r"PushedFilters: .*EqualTo\(code_rome,D1102\)", plan_text)
    assert re.search(
        r"PartitionFilters: .*outcome#\d+ IN \(loaded,recovered\)", plan_text
    )
    assert not any(str(MONDAY) in path for path in ranking.inputFiles())
