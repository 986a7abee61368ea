"""Tests for file format round trips and the data visible to readers of stored tables."""

import csv
import os
from collections import Counter
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobtide.plans.warehouse import Landing
from jobtide.schemas import text_columns
from jobtide.sources import formats
from jobtide.sources.filesystem import FileSystem
from jobtide.sources.store import DatedTable, StoredTable, UnpublishedDayError
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_df,
    make_response,
    table,
    values,
)

WORD_PARQUET_FORMAT = formats.parquet_format(text_columns("word"))


def words(spark, *rows):
    return create_df(spark, "run_date word", rows)


@pytest.mark.parametrize(
    "file_format", [formats.AGENCY_RAW, formats.AGENCY_CLEANED, formats.BOARD_RAW]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format):
    rng = Random(1)
    tokens = [*"aé |\"'\\,;\r\n\t#\0🙂", "NA", "null"]
    rows = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in range(11)
        )
        for _ in range(3000)
    ]
    rows = [row[: len(file_format.schema)] for row in [*rows, (None,) * 11]]
    rows.append(tuple(file_format.schema))
    file_format.write(
        create_df(spark, " ".join(file_format.schema), rows), str(tmp_path)
    )
    assert Counter(
        map(tuple, file_format.read(spark, str(tmp_path)).collect())
    ) == Counter(rows)


def test_raw_agency_files_are_pipe_quoted_and_have_no_header(spark, tmp_path):
    (tmp_path / "offers.csv").write_text("A1101,,CDI,01039,|a,||b|,NA,,,x\nB,,,,,,,,\n")
    df = formats.AGENCY_RAW.read(spark, str(tmp_path))
    assert values(df, "rome_code", "lieu_travail", "intitule", "entreprise") == [
        ("A1101", "01039", "a,|b", "NA"),
        ("B", None, None, None),
    ]


def test_raw_file_line_separator_is_configurable(spark, tmp_path):
    partition_dir = tmp_path / f"agency/raw/run_date={MONDAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "offers.csv").write_bytes(
        b",,,,,,,,|a\rb|\r\n,,,,,,,,c \r\n,,,,,,,,\r\n"
    )
    raw_files = Landing(spark, str(tmp_path), line_end="\r\n").raw_files["agency"]
    assert values(raw_files.read(), "description") == [None, "a\rb", "c "]


def test_external_csv_with_mixed_line_endings_reads_in_batch_but_not_streaming(
    spark, tmp_path
):
    partition_dir = tmp_path / f"agency/raw/run_date={MONDAY}"
    rng = Random(2)
    expected = Counter()
    partition_dir.mkdir(parents=True)
    file_specs = {
        "a b+é.csv": ("\r\n", "a ,|\r\n"),
        "c.csv": ("\r\n", "a \r"),
        "d.csv": ("\n", "a\r\n"),
    }
    for filename, (line_sep, characters) in file_specs.items():
        rows = [
            tuple(
                "".join(rng.choices(characters, k=rng.randrange(4))) or None
                for _ in range(9)
            )
            for _ in range(500)
        ]
        with open(partition_dir / filename, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, quotechar="|", lineterminator=line_sep).writerows(rows)
        expected.update(rows)
    raw_files = Landing(spark, str(tmp_path)).raw_files["agency"]
    assert Counter(row[1:] for row in raw_files.read().collect()) == expected
    with pytest.raises(ValueError, match="end with"):
        raw_files.watch()


def test_csv_round_trip_preserves_leading_bom_in_first_value(spark, tmp_path):
    offer_df = table(spark, "agency_offers", {"rome_code": "\ufeffD1102"})
    formats.AGENCY_RAW.write(offer_df, str(tmp_path))
    assert values(formats.AGENCY_RAW.read(spark, str(tmp_path)), "rome_code") == [
        "\ufeffD1102"
    ]


def test_postal_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "postal.csv").write_text(
        "Code_postal;Autre;Nom_de_la_commune\n01000;x;BOURG\n"
    )
    postal_df = formats.read_postal_names(spark, str(tmp_path / "postal.csv"))
    assert values(postal_df, "nom_de_la_commune", "code_postal") == [("BOURG", "01000")]


def test_landed_responses_preserve_microseconds_and_bodies(spark, landing):
    # This timestamp falls in a DST gap in the session time zone.
    fetched_at = datetime(2025, 3, 9, 2, 30, 0, 123456)
    source = landing.responses["agency"]
    rows = (
        make_response(body='{"a":"\\n"\n', fetched_at=fetched_at),
        make_response(run_date=TUESDAY),
    )
    source.append(table(spark, "agency_responses", *rows))
    assert source.days() == [MONDAY, TUESDAY]
    landed_rows = values(source.read([MONDAY, WEDNESDAY]), "fetched_at", "body")
    assert landed_rows == [(fetched_at, '{"a":"\\n"\n')]


def test_replace_overwrites_only_given_partitions_even_with_no_rows(spark, tmp_path):
    store = DatedTable(spark, str(tmp_path), WORD_PARQUET_FORMAT)
    run_dates = [MONDAY, TUESDAY, WEDNESDAY]
    store.replace(
        words(spark, *((run_date, "old") for run_date in run_dates)), run_dates
    )
    store.replace(
        words(spark, (MONDAY, "new"), (TUESDAY, "stray")), [MONDAY, WEDNESDAY]
    )
    assert values(store.read(), "run_date", "word") == [
        (MONDAY, "new"),
        (TUESDAY, "old"),
    ]
    assert store.current_day() == WEDNESDAY
    assert store.current().isEmpty()


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, tmp_path):
    store = DatedTable(spark, str(tmp_path), WORD_PARQUET_FORMAT)
    store.replace(words(spark, (MONDAY, "first")), [MONDAY])
    snapshot_df = store.read()
    failing_df = words(spark, (MONDAY, "fine"), (TUESDAY, None)).repartition(2)
    with pytest.raises(PySparkException):
        store.append(
            failing_df.withColumn("word", F.ifnull("word", F.raise_error("lost")))
        )
    assert values(
        DatedTable(spark, str(tmp_path), WORD_PARQUET_FORMAT).current(), "word"
    ) == ["first"]
    with pytest.raises(UnpublishedDayError):
        store.read([TUESDAY])
    store.replace(words(spark, (MONDAY, "second")), [MONDAY])
    assert values(snapshot_df, "word") == ["first"]


def test_unused_folders_lists_unreferenced_paths_without_deleting_them(spark, tmp_path):
    store = DatedTable(spark, str(tmp_path), WORD_PARQUET_FORMAT)
    store.append(words(spark, (MONDAY, "a"), (TUESDAY, "b")))
    (first_write_dir,) = (str(path) for path in tmp_path.glob("write=*"))
    store.replace(words(spark, (MONDAY, "c")), [MONDAY])
    assert store.unused_folders() == [f"{first_write_dir}/run_date={MONDAY}"]
    store.replace(words(spark, (TUESDAY, "d")), [TUESDAY])
    assert store.unused_folders() == [first_write_dir]
    assert os.path.isdir(first_write_dir)


def test_compaction_preserves_rows_and_marks_old_folders_unused(spark, tmp_path):
    store = DatedTable(spark, str(tmp_path), WORD_PARQUET_FORMAT)
    for word in "ab":
        store.append(words(spark, (MONDAY, word)))
    store.compact([MONDAY])
    assert values(store.read(), "word") == ["a", "b"]
    assert len(store.unused_folders()) == 2


def test_stored_table_supports_append_and_overwrite_from_itself(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), WORD_PARQUET_FORMAT)
    assert store.read().isEmpty()
    store.append(words(spark, (MONDAY, "a")))
    store.append(words(spark, (MONDAY, "b")))
    store.replace(store.read().withColumn("word", F.upper("word")))
    assert values(store.read(), "word") == ["A", "B"]


def test_second_writer_cannot_overwrite_journal_entry(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "seconde")
    assert Path(path).read_text(encoding="utf-8") == "première"
