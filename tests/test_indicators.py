"""Tests for tie-breaking, null handling and arguments in the published indicators."""

import json

import pytest

from jobtide.analytics import agency_indicators, board_indicators, payloads
from jobtide.operators.days import days_to_dataframe
from jobtide.operators.dimensions import COMMUNE, INDUSTRY, OCCUPATION
from tests.rows import MONDAY, TUESDAY, create_df, values


@pytest.fixture
def board_offers(spark):
    sector_salaries = [
        ("Éducation", 3.0),
        ("Vente", 3.0),
        ("Vente", 1.0),
        ("Métiers d'art", None),
    ]
    return create_df(
        spark,
        "run_date secteur salaire_max",
        [(MONDAY, *row) for row in sector_salaries],
    )


def test_ranking_breaks_ties_by_lowest_code_and_excludes_unknown_codes(spark):
    codes = ["c", "c", "b", "a", "d", "unlisted", "unlisted", "unlisted", None]
    offers = create_df(spark, "run_date code_rome", [(MONDAY, code) for code in codes])
    occupations = create_df(
        spark, "code_rome libelle", [(code, "same label") for code in "abcd"]
    )
    ranking = agency_indicators.top_occupations(offers, occupations, top=3)
    assert values(ranking, "rang", "code_rome") == [(1, "c"), (2, "a"), (3, "b")]


def test_occupation_code_is_matched_literally_and_offers_are_counted_once(spark):
    offers = create_df(
        spark,
        "run_date code_commune code_rome intitule description_",
        [
            (MONDAY, "1", "M1811", "Data Engineer", "data engineering"),
            (MONDAY, "1", None, None, "INGÉNIEUR DATA"),
            (MONDAY, "1", "' OR ''='", "Ingenieur data", None),
        ],
    )
    communes = create_df(spark, "code_commune libelle", [("1", "Ville")])
    by_keyword = agency_indicators.top_communes_for_keywords(offers, communes)
    by_code = agency_indicators.top_communes_for_occupation(
        offers, communes, "' OR ''='"
    )
    assert values(by_keyword, "nombre_offres") == [2]
    assert values(by_code, "nombre_offres") == [1]


def test_sector_ids_follow_code_point_order(board_offers):
    sectors = board_indicators.sectors(board_offers)
    expected = [(0, "Métiers d'art"), (1, "Vente"), (2, "Éducation")]
    assert values(sectors, "secteur_id", "secteur") == expected
    sector_offers = [
        board_indicators.offers_by_sector_id(board_offers, sectors, i) for i in range(4)
    ]
    assert [offers.count() for offers in sector_offers] == [1, 2, 1, 0]
    with pytest.raises(KeyError):
        board_indicators.offers_by_sector_id(board_offers, sectors, 3, strict=True)


def test_sector_with_only_null_salaries_ranks_first(board_offers):
    ranking = values(board_indicators.max_salary(board_offers), "rang", "secteur")
    assert ranking == [(1, "Métiers d'art"), (2, "Vente"), (3, "Éducation")]


def test_offer_count_is_zero_for_day_without_offers(spark, board_offers):
    counts = board_indicators.offer_count(
        board_offers, days_to_dataframe(spark, [MONDAY, TUESDAY])
    )
    assert values(counts, "run_date", "nombre_offres") == [(MONDAY, 4), (TUESDAY, 0)]


def test_payloads_are_compact_json(spark):
    offers = create_df(
        spark, "run_date code_rome code_naf code_commune", [(MONDAY, "R", "N", "C")]
    )
    dimensions = {
        OCCUPATION: create_df(
            spark, "code_rome libelle", [("R", None), ("S", "unused")]
        ),
        INDUSTRY: create_df(spark, "code_naf libelle", [("N", 'é "/\\\t🙂')]),
        COMMUNE: create_df(spark, "code_commune libelle", [("C", "Ville")]),
    }
    documents = payloads.agency_payloads(
        offers, dimensions, days_to_dataframe(spark, [MONDAY])
    )
    assert dict(values(documents, "indicator", "payload")) == {
        "sector": '[{"secteur":"é \\"/\\\\\\t🙂","Code Naf":"N"}]',
        "job": '[{"Metier":null,"Code Rome":"R"}]',
        "city": '[{"Ville":"Ville","Nombre_Offre":1}]',
        "city_for_job": "[]",
    }


def test_published_salaries_match_ranking_values(spark):
    offers = create_df(
        spark,
        "run_date secteur salaire_max",
        [(MONDAY, "A", 45123.45), (MONDAY, "B", 1e20)],
    )
    offers = offers.withColumn("salaire_max", offers["salaire_max"].cast("float"))
    documents = payloads.board_payloads(offers, days_to_dataframe(spark, [MONDAY]))
    published = json.loads(
        dict(values(documents, "indicator", "payload"))["max_salary"]
    )
    assert [item["salaire_max"] for item in published] == [1e20, 45123.45]
