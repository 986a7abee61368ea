"""Tests for flattening, cleaning and loading agency offers."""

import json
from datetime import date

import pytest

from jobtide.operators import agency
from jobtide.plans.agency import StrictLoadError
from jobtide.sources.store import UnpublishedDayError
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_agency_line,
    make_response,
    table,
    make_string_df,
    values,
)


def cleaned(spark, *lines):
    return agency.clean(table(spark, "agency_offers", *lines))


def communes(spark, *codes):
    return make_string_df(spark, ["00000", "75056", *codes], "code_commune")


def test_extract_marks_missing_salary_fields_and_preserves_carriage_returns(spark):
    offers = [
        {"salaire": {"libelle": "Mensuel", "complement1": ""}, "description": "a\r\nb"},
        {},
    ]
    responses_df = table(
        spark, "agency_responses", make_response(1, json.dumps({"resultats": offers}))
    )
    assert values(
        agency.extract(responses_df), "salaire", "description", "entreprise"
    ) == [
        ("Mensuel None  None", "a\r b", None),
        ("None None None None", None, None),
    ]
    unmarked_df = agency.extract(responses_df, mark_missing_salary=False)
    assert values(unmarked_df, "salaire") == [None, "Mensuel "]


def test_deduplicates_before_filling_defaults(spark):
    employers = [None, "", "NoName", "NA", "NA", "NA "]
    lines = [make_agency_line(entreprise=name) for name in employers]
    cleaned_df = cleaned(spark, *lines, make_agency_line(TUESDAY, entreprise="NA"))
    assert values(cleaned_df, "entreprise") == ["NA", "NA", "NA ", "NoName", "NoName"]


def test_only_four_columns_have_defaults(spark):
    (row,) = cleaned(spark, {"run_date": MONDAY}).collect()
    assert row[1:] == (
        None,
        "00.00X",
        None,
        "00000",
        None,
        "NoName",
        None,
        "39800",
        None,
    )


def test_every_row_is_loaded_quarantined_or_reported_as_unknown_commune(
    spark, warehouse
):
    offers = warehouse.agency.offers
    cleaned_df = cleaned(
        spark,
        make_agency_line(intitule="🙂" * 500),
        make_agency_line(intitule="🙂" * 500, date_creation="2025-03-01T23:30:00Z"),
        make_agency_line(
            intitule="x" * 501, date_creation="2025-02-30", lieu_travail="99999"
        ),
        make_agency_line(lieu_travail="1039"),
        make_agency_line(lieu_travail="1039", date_creation=None),
    )
    offers.replace(cleaned_df, communes(spark, "01039", "75056", None), [MONDAY])
    assert values(offers.read(), "date_creation") == [date(2025, 3, 1)] * 2
    assert len(set(values(offers.read(), "id_offre"))) == 2
    quarantined = values(offers.quarantine(), "date_creation", "reasons")
    assert quarantined == [("2025-02-30", "intitule,date_creation")]
    assert offers.quarantine().collect() == agency.rejected_rows(cleaned_df).collect()
    assert values(offers.unknown_communes.read(), "code_commune", "nombre_offres") == [
        ("1039", 2)
    ]


def test_strict_load_rejects_days_with_invalid_rows_and_preserves_existing_data(
    spark, warehouse
):
    offers = warehouse.agency.offers
    communes_df = communes(spark)
    offers.replace(
        cleaned(spark, make_agency_line(intitule="old")), communes_df, [MONDAY]
    )
    cleaned_df = cleaned(
        spark,
        make_agency_line(MONDAY),
        make_agency_line(MONDAY, type_contrat="STAGE"),
        make_agency_line(TUESDAY, intitule="good"),
        make_agency_line(TUESDAY, lieu_travail="99999"),
        make_agency_line(WEDNESDAY, date_creation="inconnue"),
    )
    with pytest.raises(StrictLoadError) as exc_info:
        offers.replace_strictly(cleaned_df, communes_df, [MONDAY, TUESDAY, WEDNESDAY])
    assert exc_info.value.invalid_rows == {MONDAY: 1, WEDNESDAY: 1}
    assert values(offers.read(), "run_date", "intitule") == [
        (MONDAY, "old"),
        (TUESDAY, "good"),
    ]
    assert values(offers.current(), "intitule") == ["good"]


def test_recovery_of_held_back_offers_is_idempotent(spark, warehouse):
    offers = warehouse.agency.offers
    lines = [
        make_agency_line(lieu_travail=code) for code in ("75056", "11111", "22222")
    ]
    near_duplicate = make_agency_line(
        lieu_travail="11111", date_creation="2025-03-01T09:00:00Z"
    )
    offers.replace(cleaned(spark, *lines, near_duplicate), communes(spark), [MONDAY])
    (initial_row,) = offers.read().collect()
    for _ in range(2):
        offers.recover(communes(spark, "11111"))
        assert values(offers.read(), "code_commune") == ["11111", "11111", "75056"]
    assert initial_row in offers.read().collect()
    assert len(set(values(offers.read(), "id_offre"))) == 3
    assert values(offers.held_back(), "code_commune") == ["22222"]
    assert values(offers.unknown_communes.read(), "code_commune") == ["22222"]


def test_stage_fails_when_upstream_day_is_unpublished(spark, warehouse):
    with pytest.raises(UnpublishedDayError):
        warehouse.agency.clean([MONDAY])
    with pytest.raises(UnpublishedDayError):
        warehouse.agency.load(communes(spark), [MONDAY])
