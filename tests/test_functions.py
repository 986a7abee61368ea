"""Tests for column expressions against hand-computed expected values."""

import json
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from jobtide.functions import geo, parsing, places, salary, text
from jobtide.functions.documents import parse_json_array
from tests.rows import create_df, make_string_df


def assert_maps(spark, expression, expected: dict) -> None:
    assert (
        dict(make_string_df(spark, expected).select("text", expression).collect())
        == expected
    )


def test_parse_iso_date_reads_date_prefix_without_timezone_conversion(spark):
    valid = {
        "2025-01-10T23:59:59Z": date(2025, 1, 10),
        "2025-01-10T00:20:00+01:00": date(2025, 1, 10),
        "2025-01-10 n'importe quoi": date(2025, 1, 10),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025",
        "2025-1-10",
        "2025-01-10\n",
        "2025-01-101",
    ]
    assert_maps(
        spark, parsing.parse_iso_date("text"), valid | dict.fromkeys([*invalid, None])
    )


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid = {"45000.0": 45000, " 4.2e4 ": 42000, "-.5": -0.5, "+7.": 7}
    invalid = [
        "NaN",
        "Infinity",
        "5f",
        "0x10",
        "1,5",
        "35 000",
        "\t5",
        "5\n",
        ".",
        "",
        None,
    ]
    assert_maps(spark, parsing.parse_decimal("text"), valid | dict.fromkeys(invalid))


def test_parse_postcode_drops_leading_zeros(spark):
    valid = {"01350": 1350, " 75001 ": 75001, "999999999": 999_999_999}
    invalid = ["1234567890", "75 001", "-5", "+5", "5.0", "٣", "", None]
    assert_maps(spark, parsing.parse_postcode("text"), valid | dict.fromkeys(invalid))


def test_place_key_preserves_known_normalization_quirks(spark):
    expected = {
        "Saint-Étienne, Loire": "st etienne",
        "L'Isle-Adam": "l isle adam",
        "L’Isle-Adam": "l'isle adam",
        "Saintes": "stes",
        "Saïnt": "saint",
        "Marcq-en-Barœul, Nord": "marcq en baroeul",
        " Lyon ": " lyon ",
        "E\u0301vry": "evry",
        "Øresund Straße": "øresund strasse",
        "Йошкар": "йошкар",
        ", Loire": "",
        None: None,
    }
    assert_maps(spark, places.place_key("text"), expected)


def test_normalize_place_name_ignores_case_accents_apostrophes_and_spacing(spark):
    spellings = ["Saint-Jean-d’Œuf", " SAÏNT  JEAN D'OEUF ", "st - jean d œuf"]
    assert_maps(
        spark,
        places.normalize_place_name("text"),
        dict.fromkeys(spellings, "st jean d oeuf"),
    )


def test_parse_yearly_amounts_annualizes_salaries(spark):
    unparsed = (None, None, None)
    expected = {
        "Mensuel de 2100,00 Euros à 2300.00 Euros sur 13 mois None": (
            "Mensuel",
            27300,
            29900,
        ),
        "Mensuel de 2000 Euros": ("Mensuel", 24000, 24000),
        "Horaire de 12 Euros sur 13 mois": ("Horaire", 21840, 21840),
        "Annuel de 50000 Euros à 40000 Euros": ("Annuel", 40000, 50000),
        "Annuel de 30000 Euros  à 90000 Euros": ("Annuel", 30000, 30000),
        "annuel de 30000 Euros": unparsed,
        "Mensuel": unparsed,
        "39800": unparsed,
        None: unparsed,
    }
    assert_maps(
        spark, F.struct(*salary.parse_yearly_amounts("text").values()), expected
    )


def test_contains_any_term_is_case_insensitive_accent_sensitive_and_literal(spark):
    expected = {
        "INGÉNIEUR DATAS": True,
        "Ingenieur data": False,
        "à 100% en c++": True,
        "100 en c": False,
        None: False,
    }
    assert_maps(
        spark,
        text.contains_any_term(["text"], ["Ingénieur data", "100% en c++"]),
        expected,
    )


def test_fingerprint_distinguishes_field_boundaries_and_order_but_not_null_from_empty(
    spark,
):
    triples = list(product([None, "", "a", "b", "ab", ":", "\0"], repeat=3))
    df = create_df(spark, "x y z", triples).withColumn(
        "print", text.fingerprint("x", "y", "z")
    )
    pairs = {
        (tuple(field or "" for field in row[:3]), row["print"]) for row in df.collect()
    }
    assert len(pairs) == len({fingerprint for _, fingerprint in pairs}) == 6**3


def test_parse_json_array_matches_strict_parser_on_malformed_json(spark):
    # Truncate and corrupt a synthetic document at every position.
    valid_json = '{"k":[1,{"z":2}],"r":[{"a":"x\\n","e":{"n":"y"},"d":1.5},null,{"e":"t"},7],"f":[]}'
    rng = Random(1)
    documents = {valid_json[:end] for end in range(len(valid_json) + 1)}
    documents |= {
        valid_json + suffix
        for suffix in ("x", " \n", "}", "]", valid_json, f",{valid_json}", ',"a":1')
    }
    for position, _ in product(range(len(valid_json)), range(8)):
        character = rng.choice(["", *"{}[]\",:\\ a1\n'"])
        documents.add(
            valid_json[:position]
            + character
            + valid_json[position + rng.randrange(2) :]
        )

    def get_expected_length(document: str) -> int | None:
        try:
            results = json.loads(document).get("r")
        except ValueError:
            return None
        return len(results) if isinstance(results, list) else None

    parsed = parse_json_array(
        "text", "struct<a: string, e: struct<n: string>, d: double>", "r"
    )
    assert_maps(
        spark,
        F.array_size(parsed),
        {doc: get_expected_length(doc) for doc in documents},
    )


def test_parse_json_array_nulls_only_values_with_mismatched_types(spark):
    parsed = parse_json_array("text", "struct<a: string, e: struct<n: string>>")
    assert_maps(spark, parsed["a"], {'[{"e":5,"a":"x"},7,{"a":"y"}]': ["x", None, "y"]})


def test_distance_across_date_line_and_between_poles(spark):
    point_pairs = create_df(
        spark, "x y to_x to_y", [(179.5, 0.0, -179.5, 0.0), (0.0, 90.0, 0.0, -90.0)]
    )
    distances = [
        row[0]
        for row in point_pairs.select(geo.distance_km(*point_pairs.columns)).collect()
    ]
    assert distances == pytest.approx([111.195, 20015.087], abs=0.001)
