"""Tests for building, refreshing and exporting dimension tables."""

import json
from datetime import datetime

from jobtide.operators.dimensions import COMMUNE, OCCUPATION, build_from_list
from tests.rows import table, values


def download(download_id: int, day: int, *entries: tuple[str, str]) -> dict:
    body = json.dumps([{"code": code, "libelle": label} for code, label in entries])
    fetched_at = datetime(2025, 3, day)
    return {
        "download_id": download_id,
        "list_name": "metier",
        "fetched_at": fetched_at,
        "body": body,
    }


def test_deduplication_prefers_seed_row_then_entire_first_entry(spark):
    entries = table(
        spark,
        "commune_list",
        {"entry_no": -5, "code": "75056", "libelle": "Autre"},
        {"entry_no": 2, "code": "33063", "libelle": "Second", "code_postal": "33100"},
        {"entry_no": 1, "code": "33063", "libelle": "", "code_postal": "03300"},
        {"entry_no": 3, "code": ""},
        {"entry_no": 4},
    )
    rows = values(
        build_from_list(entries, COMMUNE), "code_commune", "libelle", "code_postal"
    )
    assert len(rows) == len(COMMUNE.seeds) + 1
    assert {("75056", "Paris", 75000), ("33063", None, 3300)} <= set(rows)


def test_dimension_loads_are_insert_only_and_idempotent(spark, warehouse):
    entries = table(
        spark, "occupation_list", {"entry_no": 0, "code": "A", "libelle": "listed"}
    )
    downloads = table(
        spark,
        "list_responses",
        download(1, 9, ("B", "later"), ("C", "only")),
        download(2, 8, ("A", "relabelled"), ("B", "earlier")),
    )
    for _ in range(2):
        warehouse.dimensions.insert_absent(
            {OCCUPATION: build_from_list(entries, OCCUPATION)}
        )
        warehouse.dimensions.refresh(downloads, OCCUPATION)
        rows = values(
            warehouse.dimensions.read()[OCCUPATION], "code_rome", "libelle", "added_by"
        )
        assert rows == [("A", "listed", None), ("B", "earlier", 2), ("C", "only", 1)]


def test_export_writes_headers_expected_by_collector(spark, warehouse, tmp_path):
    warehouse.dimension_export.replace(
        table(spark, "list_responses", download(1, 1, ("A", "a")))
    )
    files = tmp_path.glob("warehouse/dimension_export/*/write=*/*.csv")
    assert {path.read_text().partition("\n")[0] for path in files} == {
        "code_rome,libelle",
        "code_naf,libelle",
        "code_contrat,libelle",
        "code_commune,code_postal,libelle,code_departement",
    }
