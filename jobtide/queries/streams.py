"""Streaming jobs replayed over an archive.

Archived rows are written to the landing folders in batches, in arrival order. After each batch, the
job resumes from its checkpoint, processes all available data and stops.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import postcodes
from jobtide.plans.daily import FEEDS
from jobtide.queries.inputs import Replay, split_into_batches
from jobtide.session import run_concurrently
from jobtide.sources.landing import LandingFolder
from jobtide.streaming import collectors, cross_feed, offers
from jobtide.streaming.job import StreamJob


def stream_agency_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the agency offer table incrementally as files arrive."""
    replay = Replay(spark, archive)
    raw_folder = replay.landing.raw_files["agency"]
    job = offers.AgencyLoadStream(
        raw_folder.watch(), replay.communes, replay.stream_folder
    )
    return _replay_stream(job, {raw_folder: replay.agency_lines}, "landed_at").drop(
        "id_offre"
    )


def stream_board_sector_indicators(spark: SparkSession, archive: str) -> DataFrame:
    """Update each board sector's row count and maximum salary as files arrive."""
    replay = Replay(spark, archive)
    raw_folder = replay.landing.raw_files["board"]
    lookup = postcodes.build_lookup(replay.directory)
    job = offers.BoardLoadStream(raw_folder.watch(), lookup, replay.stream_folder)
    return _replay_stream(job, {raw_folder: replay.board_lines}, "landed_at")


def stream_top_communes(spark: SparkSession, archive: str) -> DataFrame:
    """Update each day's top communes as files arrive."""
    replay = Replay(spark, archive)
    raw_folder = replay.landing.raw_files["agency"]
    job = offers.TopCommunesStream(
        raw_folder.watch(), replay.communes, replay.stream_folder
    )
    return _replay_stream(job, {raw_folder: replay.agency_lines}, "landed_at")


def stream_keyword_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Every offer for a data engineer, announced once."""
    replay = Replay(spark, archive)
    raw_folder = replay.landing.raw_files["agency"]
    job = offers.KeywordAlertStream(raw_folder.watch(), replay.stream_folder)
    return _replay_stream(job, {raw_folder: replay.agency_lines}, "landed_at")


def stream_cross_feed_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Match offers for the same vacancy across both feeds as they arrive."""
    replay = Replay(spark, archive)
    agency_folder, board_folder = (
        replay.landing.numbered_lines[feed] for feed in FEEDS
    )
    job = cross_feed.CrossFeedStream(
        agency_folder.watch(),
        board_folder.watch(),
        replay.communes,
        replay.directory,
        replay.stream_folder,
    )
    return _replay_stream(
        job,
        {agency_folder: replay.agency_lines, board_folder: replay.board_lines},
        "landed_at",
    )


def stream_slice_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Track the outcome of each agency slice as responses arrive."""
    replay = Replay(spark, archive)
    responses = replay.landing.responses["agency"]
    job = collectors.SliceOutcomeStream(responses.watch(), replay.stream_folder)
    return _replay_stream(
        job, {responses: replay.table("agency_responses")}, "fetched_at"
    )


def stream_collector_health(spark: SparkSession, archive: str) -> DataFrame:
    """Count both collectors' responses by status category in 15-minute windows."""
    replay = Replay(spark, archive)
    responses = _responses(replay)
    streams = (folder.watch() for folder in responses)
    job = collectors.CollectorHealthStream(*streams, replay.stream_folder)
    return _replay_stream(job, responses, "fetched_at")


def stream_collector_outages(
    spark: SparkSession, archive: str, max_gap_seconds: float = 300
) -> DataFrame:
    """Detect outage periods for each feed's upstream service."""
    replay = Replay(spark, archive)
    responses = _responses(replay)
    streams = (folder.watch() for folder in responses)
    max_gap = timedelta(seconds=max_gap_seconds)
    job = collectors.CollectorOutageStream(*streams, replay.stream_folder, max_gap)
    return _replay_stream(job, responses, "fetched_at")


def _responses(replay: Replay) -> dict[LandingFolder, DataFrame]:
    return {
        replay.landing.responses[feed]: replay.table(f"{feed}_responses")
        for feed in FEEDS
    }


def _replay_stream(
    job: StreamJob, inputs: Mapping[LandingFolder, DataFrame], arrival_col: str
) -> DataFrame:
    for batch in split_into_batches(list(inputs.values()), arrival_col):
        writes = zip(inputs, batch, strict=True)
        run_concurrently(
            job.spark, (partial(folder.append, df) for folder, df in writes)
        )
        job.catch_up()
    return job.result()
