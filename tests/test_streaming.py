"""Tests for how streaming jobs handle late-arriving files, restarts and replayed batches."""

from datetime import datetime, timedelta
from functools import partial
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from jobtide.operators.dimensions import COMMUNE, build_from_list
from jobtide.sources import formats
from jobtide.sources.store import DatedTable
from jobtide.streaming.catalog import Streams
from jobtide.streaming.collectors import CollectorHealthStream
from jobtide.streaming.offers import TopCommunesStream
from tests.rows import (
    MONDAY,
    TUESDAY,
    make_agency_line,
    make_agency_page,
    make_board_line,
    make_response,
    table,
    make_string_df,
    values,
)


@pytest.fixture
def streams(spark, landing, warehouse) -> Streams:
    warehouse.dimensions.insert_absent(
        {COMMUNE: build_from_list(table(spark, "commune_list"), COMMUNE)}
    )
    formats.POSTAL_DIRECTORY.write(
        table(spark, "postal_directory"), landing.postal_directory
    )
    return Streams(landing, warehouse)


def after(job_factory, source, table_name: str, *rows):
    """Append rows to the source, run a new job from its checkpoint, and return the result."""
    source.append(table(source.spark, table_name, *rows))
    job = job_factory()
    job.catch_up()
    return job.result()


def test_late_file_appends_to_its_partition_idempotently_on_replay(
    streams, landing, warehouse, monkeypatch
):
    def ingest(*records):
        return after(
            streams.agency_load, landing.raw_files["agency"], "agency_offers", *records
        )

    def fail_replace(*_):
        raise OSError("lost after the offers were stored")

    initial_records = [
        make_agency_line(),
        make_agency_line(rome_code="too long"),
        make_agency_line(lieu_travail="99999"),
    ]
    ingest(*initial_records, make_agency_line(TUESDAY))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DatedTable, "replace", fail_replace)
        ingest(
            *initial_records,
            make_agency_line(intitule="Tardif"),
            make_agency_line(lieu_travail="88888"),
        )
    streams.agency_load().catch_up()
    offers = warehouse.agency.offers
    assert values(offers.read([MONDAY]), "intitule") == ["Boulanger", "Tardif"]
    assert len(set(values(offers.read(), "run_date", "id_offre"))) == 3
    assert values(offers.quarantine(), "reasons") == ["rome_code"]
    assert values(offers.unknown_communes.read(), "code_commune") == ["88888", "99999"]


def test_running_stream_ingests_successive_files_and_skips_malformed_records(
    spark, landing, tmp_path
):
    sources = landing.responses
    stream_dfs = (source.watch(files_per_batch=1) for source in sources.values())
    job = CollectorHealthStream(*stream_dfs, str(tmp_path / "health"))
    malformed_file = tmp_path / f"landing/board/responses/run_date={MONDAY}/junk.json"
    malformed_file.parent.mkdir()
    malformed_file.write_text("not a response\n")
    query = job.start(every="100 milliseconds")
    try:
        for page_no in (1, 1, 2):
            sources["agency"].append(
                table(spark, "agency_responses", make_response(page_no))
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "feed", "responses") == [("agency", 2)]


def test_stream_rejects_table_written_by_daily_run(spark, streams, warehouse):
    warehouse.board.raw.append(table(spark, "board_offers", make_board_line()))
    with pytest.raises(ValueError, match="daily run"):
        streams.board_load()


def test_sector_stats_deduplicate_records_across_batches(streams, landing):
    source = landing.raw_files["board"]
    after(streams.board_load, source, "board_offers", make_board_line())
    records = (make_board_line(), make_board_line(salary_max="4e4"))
    stats_df = after(streams.board_load, source, "board_offers", *records)
    assert values(stats_df, "secteur", "nombre_offres", "salaire_max") == [
        ("Vente", 2, 40000)
    ]


def test_commune_entering_top_n_includes_counts_from_earlier_batches(streams, landing):
    source = landing.raw_files["agency"]
    codes = ("13055", "75056")
    communes_df = make_string_df(source.spark, codes, "code_commune").selectExpr(
        "*", "'Ville' AS libelle"
    )

    def ingest_and_get_top_commune(*records) -> list:
        job_factory = partial(
            TopCommunesStream,
            source.watch(),
            communes_df,
            f"{source.path}-ranking",
            top=1,
        )
        return values(
            after(job_factory, source, "agency_offers", *records),
            "code_commune",
            "nombre_offres",
        )

    assert ingest_and_get_top_commune(
        *(make_agency_line(lieu_travail=code) for code in codes)
    ) == [("13055", 1)]
    assert ingest_and_get_top_commune(
        make_agency_line(), make_agency_line(intitule="Tardif")
    ) == [("75056", 2)]
    assert after(streams.top_communes, source, "agency_offers").count() == 2


def test_keyword_alerts_are_deduplicated_across_days_and_restarts(streams, landing):
    source = landing.raw_files["agency"]
    matching_fields = {"intitule": "Data Engineer"}
    after(
        streams.keyword_alerts,
        source,
        "agency_offers",
        make_agency_line(**matching_fields),
        make_agency_line(),
    )
    records = (
        make_agency_line(TUESDAY, **matching_fields),
        make_agency_line(TUESDAY, rome_code="M1811"),
    )
    alerts_df = after(streams.keyword_alerts, source, "agency_offers", *records)
    assert values(alerts_df, "rome_code") == ["D1102", "M1811"]


def test_late_pages_and_attempts_update_slice_outcome(streams, landing):
    def ingest_and_get_outcomes(*responses) -> list:
        source = landing.responses["agency"]
        outcomes_df = after(
            streams.slice_outcomes, source, "agency_responses", *responses
        )
        return values(outcomes_df, "pages_kept", "offers", "outcome")

    assert ingest_and_get_outcomes(
        make_response(2, make_agency_page("a", "b"), attempt_no=2)
    ) == [(0, 0, "failed")]
    assert ingest_and_get_outcomes(
        make_response(1, make_agency_page(*["x"] * 150))
    ) == [(2, 152, "complete")]
    assert ingest_and_get_outcomes(make_response(2, make_agency_page("a"))) == [
        (2, 151, "complete")
    ]


def test_late_failure_merges_two_outages_across_midnight(streams, landing):
    midnight = datetime(2025, 3, 5)

    def ingest_and_get_failure_counts(*offsets_seconds: int) -> list:
        failures = (
            make_response(
                crawl_id=offset,
                http_status=503,
                fetched_at=midnight + timedelta(seconds=offset),
            )
            for offset in offsets_seconds
        )
        source = landing.responses["board"]
        outages_df = after(
            streams.collector_outages, source, "board_responses", *failures
        )
        return [count for _, count in values(outages_df, "started_at", "failures")]

    assert ingest_and_get_failure_counts(-200_000, -900, -500, -200, 400) == [
        1,
        1,
        2,
        1,
    ]
    assert ingest_and_get_failure_counts(100, 400, 701) == [1, 1, 4, 1]


@pytest.mark.parametrize("order", list(permutations(["agency", "board"])))
def test_match_across_month_boundary_appears_once_with_lowest_ids(
    streams, landing, order
):
    record_by_feed = {
        "agency": make_agency_line(line_id=10, date_creation="2025-01-30"),
        "board": make_board_line(line_id=20, created="2025-02-02"),
    }

    def ingest_and_get_matches(feed: str, **overrides) -> list:
        source = landing.numbered_lines[feed]
        record = record_by_feed[feed] | overrides
        matches_df = after(streams.cross_feed_matches, source, f"{feed}_offers", record)
        return values(matches_df, "agency_offer_id", "board_offer_id", "days_apart")

    assert ingest_and_get_matches(order[0]) == []
    assert ingest_and_get_matches(order[1]) == [(10, 20, 3)]
    expected_match = (5, 20, 3) if order[0] == "agency" else (10, 5, 3)
    assert ingest_and_get_matches(order[0], line_id=5, run_date=TUESDAY) == [
        expected_match
    ]


def test_batch_writes_only_new_pairs_even_on_replay(
    spark, streams, landing, monkeypatch
):
    def ingest(feed: str, *records):
        return after(
            streams.cross_feed_matches,
            landing.numbered_lines[feed],
            f"{feed}_offers",
            *records,
        )

    def count_stored_pairs() -> int:
        job_dir = streams.cross_feed_matches().folder
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{job_dir}/pairs")
            .count()
        )

    def fail_on_offers_append(store: DatedTable, *args) -> None:
        if store.path.endswith("offers"):
            raise OSError("lost after the pairs were stored")
        original_append(store, *args)

    landing.numbered_lines["board"].append(
        table(spark, "board_offers", make_board_line())
    )
    ingest("agency", *(make_agency_line(description=str(i)) for i in range(50)))
    ingest(
        "agency", make_agency_line(description="0"), make_agency_line(description="new")
    )
    assert count_stored_pairs() == 51
    original_append = DatedTable.append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DatedTable, "append", fail_on_offers_append)
        ingest("agency", make_agency_line(description="newer"))
    assert ingest("board").count() == 52
