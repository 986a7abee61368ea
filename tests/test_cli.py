"""End-to-end CLI tests, from hand-written landing files to indicators."""

import csv
import json
from pathlib import Path

import pytest

from jobtide.cli import main
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_agency_line,
    make_agency_page,
    make_board_line,
    make_board_page,
    make_response,
    table,
    values,
)


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


@pytest.fixture
def landed(tmp_path) -> list[str]:
    folder = tmp_path / "landing"
    for feed, make_page in (("agency", make_agency_page), ("board", make_board_page)):
        for day, titles in ((MONDAY, ["a"]), (TUESDAY, ["Data Engineer", "b", "b"])):
            record = make_response(
                1, make_page(*titles), fetched_at=f"{day}T06:00:00", run_date=str(day)
            )
            write(
                folder / feed / f"responses/run_date={day}/1.json", json.dumps(record)
            )
    write(
        folder / "postal_directory/postal.csv",
        "Nom_de_la_commune;Code_postal\nY;80190\n",
    )
    write(
        folder / "list_downloads/list_name=metier/1.json", '[\n{"code": "D1102"}\n]\n'
    )
    return ["--landing", str(folder)]


def test_flat_files_load_unchanged_and_adding_communes_recovers_offers(
    spark, landed, warehouse, tmp_path, capsys
):
    def run_cli(*args: str) -> None:
        main([*args, "--warehouse", warehouse.folder], spark)

    def write_landing_csv(feed: str, day, rows: list, **dialect) -> None:
        write(path := tmp_path / f"landing/{feed}/raw/run_date={day}/offers.csv", "")
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, **dialect).writerows(rows)

    descriptions = {
        "11111": "plain",
        "22222": None,
        "33333": "still unknown",
        "75056": "a|b\r\nc\r",
    }
    lines = [
        make_agency_line(lieu_travail=code, description=text)
        for code, text in descriptions.items()
    ]
    for day in (MONDAY, TUESDAY):
        write_landing_csv(
            "agency", day, [list(line.values())[2:] for line in lines], quotechar="|"
        )
    write_landing_csv(
        "board",
        TUESDAY,
        list(zip(*list(make_board_line(description="a\nb").items())[2:], strict=True)),
    )
    run_cli("dimensions", *landed)
    run_cli("daily", *landed, "--run-id", "night", "--raw-files")
    offers = warehouse.agency.offers
    assert values(warehouse.board.offers.read(), "description") == ["a\nb"]
    assert values(offers.current(), "description_") == [descriptions["75056"]]

    header = "code_commune,code_postal,libelle,code_departement"
    records = [
        header,
        "11111,1,Perdu,01",
        "22222,,A,02",
        '22222,02100,"B, sud",02',
        "75056,1,X,",
    ]
    write(tmp_path / "communes.csv", "\r\n".join(records))
    for _ in range(2):
        run_cli(
            "add-communes",
            "--commune",
            "11111,01200,Main,",
            "--file",
            str(tmp_path / "communes.csv"),
        )
    communes_df = warehouse.communes().filter(
        "code_commune IN ('11111', '22222', '75056')"
    )
    assert values(communes_df, *header.split(","), "added_from") == [
        ("11111", 1200, "Main", None, "hand"),
        ("22222", 2100, "B, sud", "02", "file"),
        ("75056", 75000, "Paris", "75", None),
    ]
    assert values(offers.unknown_communes.current(), "code_commune") == ["33333"]

    run_cli("upkeep", "--keep-days", "1")
    assert f"run_date={MONDAY}" in capsys.readouterr().out
    assert values(offers.read(), "description_") == [
        None,
        descriptions["75056"],
        "plain",
    ]


def test_register_ingests_only_requested_run_dates(spark, landed, landing, warehouse):
    lines_df = table(
        spark, "agency_offers", make_agency_line(MONDAY), make_agency_line(TUESDAY)
    )
    landing.numbered_lines["agency"].append(lines_df)
    main(
        [
            "register",
            *landed,
            "--warehouse",
            warehouse.folder,
            "--run-date",
            str(MONDAY),
        ],
        spark,
    )
    assert values(warehouse.register.history(), "feed", "last_seen") == [
        ("agency", MONDAY)
    ]


def test_runs_query_by_name(spark, archives, capsys):
    main(
        ["query", "indicators.board_offer_count", "--archive", archives["awkward"]],
        spark,
    )
    assert "2025-02-27" in capsys.readouterr().out
