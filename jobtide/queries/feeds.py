"""Daily pipeline stages for both feeds, replayed over all archived run dates."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import agency, board, postcodes
from jobtide.operators.days import feed_days, collect_days, count_rows_per_day
from jobtide.operators.dimensions import COMMUNE
from jobtide.operators.joins import join_lookup
from jobtide.operators.stacking import union_feeds, union_with_label
from jobtide.plans.agency import AgencyOffers, StrictLoadError
from jobtide.plans.board import BoardOffers
from jobtide.plans.daily import FEEDS, run_daily, count_stored_rows
from jobtide.plans.upkeep import RETENTION_DAYS, expire_and_compact
from jobtide.queries.inputs import Replay
from jobtide.schemas import BOARD_TABLE
from jobtide.session import materialize, run_concurrently
from jobtide.sources.literals import literal_rows
from jobtide.sources.store import TARGET_FILE_BYTES

_RUN_ID = "replay"
_APPEND_COUNT = 3

_MAINTENANCE_SCHEMA = {
    "run_date": "date",
    "kept": "boolean",
    "files_before": "bigint",
    "files_after": "bigint",
}

_STRICT_ATTEMPTS_SCHEMA = {
    "run_date": "date",
    "invalid_rows": "bigint",
    "published": "boolean",
    "served_date": "date",
}


def agency_extract(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the landed agency responses into raw daily files and return their rows."""
    replay = Replay(spark, archive)
    responses = replay.land_responses("agency")
    replay.warehouse.agency.extract(responses, responses.days(), append=True)
    return replay.warehouse.agency.raw.read()


def agency_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cleaned daily agency rows, deduplicated and with the four defaults applied."""
    replay = Replay(spark, archive)
    feed = replay.warehouse.agency
    feed.raw.append(replay.agency_lines)
    feed.clean(feed.raw.days())
    return feed.cleaned.read()


def agency_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the agency offer table from the cleaned files and return it."""
    replay = Replay(spark, archive)
    feed = replay.warehouse.agency
    feed.cleaned.append(agency.clean(replay.agency_lines))
    feed.load(replay.communes, feed.cleaned.days())
    return feed.offers.read().drop("id_offre")


def agency_daily_run(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily pipeline on the landed responses and return the agency offer table."""
    replay = Replay(spark, archive)
    replay.land_responses("agency")
    run_daily(
        replay.landing,
        replay.warehouse,
        _RUN_ID,
        feeds=["agency"],
        communes=replay.communes,
    )
    return replay.warehouse.agency.offers.read().drop("id_offre")


def agency_strict_load(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether an all-or-nothing load published each day, and which snapshot was served."""
    replay = Replay(spark, archive)
    offers = replay.warehouse.agency.offers
    days = collect_days(replay.agency_lines)
    invalid_counts: dict[date, int] = {}
    try:
        offers.replace_strictly(
            agency.clean(replay.agency_lines), replay.communes, days
        )
    except StrictLoadError as error:
        invalid_counts = error.invalid_rows
    published_days = offers.days()
    attempts = literal_rows(
        spark,
        _STRICT_ATTEMPTS_SCHEMA,
        (
            (
                day,
                invalid_counts.get(day, 0),
                day in published_days,
                offers.stored.current_day(as_of=day),
            )
            for day in days
        ),
    )
    row_counts = (
        offers.read().groupBy("run_date").count().toDF("served_date", "served_rows")
    )
    report = attempts.join(row_counts, "served_date", "left").fillna(0)
    return report.select(*attempts.columns, "served_rows")


def agency_recovered_offers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the deferred offers recovered after a dimension refresh adds their communes."""
    replay = Replay(spark, archive)
    offers = replay.warehouse.agency.offers
    dimensions = replay.warehouse.dimensions
    dimensions.insert_absent(replay.dimensions(COMMUNE))
    initial_communes = dimensions.read()[COMMUNE]

    def load_offers() -> None:
        lines = replay.agency_lines
        offers.replace(agency.clean(lines), initial_communes, collect_days(lines))

    refresh_communes = partial(
        dimensions.refresh, replay.table("list_responses"), COMMUNE
    )
    run_concurrently(spark, [load_offers, refresh_communes])
    offers.recover(dimensions.read()[COMMUNE])
    return offers.recovered().drop("id_offre")


def board_extract(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the landed board responses and return the raw rows with numeric columns parsed."""
    replay = Replay(spark, archive)
    responses = replay.land_responses("board")
    replay.warehouse.board.extract(responses, responses.days(), append=True)
    return replay.warehouse.board.extracted()


def board_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cleaned board offers from the raw daily files."""
    replay = Replay(spark, archive)
    feed = replay.warehouse.board
    feed.raw.append(replay.board_lines)
    return feed.cleaned(feed.raw.days())


def board_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the board offer table from the raw daily files and postal directory and return it."""
    return _load_board_offers(spark, archive).read()


def board_unmatched_offers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the cleaned board offers excluded from the load because no postcode matched."""
    return _load_board_offers(spark, archive).unmatched()


def board_current_snapshot(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest daily snapshot of the board offer table, as served to readers."""
    return _load_board_offers(spark, archive).current()


def board_load_one_postcode(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per cleaned board offer, with its lowest postcode in the tolerant lookup."""
    replay = Replay(spark, archive)
    lookup = postcodes.build_tolerant_lookup(replay.directory)
    offers = postcodes.join_lowest_postcode(board.clean(replay.board_lines), lookup)
    report = offers.select("run_date", *BOARD_TABLE)
    days = collect_days(replay.board_lines)
    return replay.warehouse.publish_report("board_one_postcode", report, days).read()


def board_daily_run(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily pipeline on the landed responses and return the board offer table."""
    replay = Replay(spark, archive)
    run_concurrently(
        spark, [partial(replay.land_responses, "board"), replay.land_postal_directory]
    )
    run_daily(replay.landing, replay.warehouse, _RUN_ID, feeds=["board"])
    return replay.warehouse.board.offers.read()


def board_json_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archive the flattened board offers as JSON, one day at a time, and return the archive."""
    replay = Replay(spark, archive)
    feed = replay.warehouse.board
    feed.raw.append(board.extract(replay.table("board_responses")))
    for day in feed.raw.days():
        feed.archive([day])
    return feed.archived()


def board_run_with_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Count the board rows archived and stored per day when each crawl's last slice is late."""
    replay = Replay(spark, archive)
    feed = replay.warehouse.board
    landing_folder = replay.landing.responses["board"]
    responses = replay.table("board_responses")
    crawl_keys = ["run_date", "crawl_id"]
    late_slices = materialize(
        responses.groupBy(crawl_keys).agg(F.max("category_tag").alias("category_tag"))
    )
    run_pipeline = partial(
        run_daily, replay.landing, replay.warehouse, _RUN_ID, feeds=["board"]
    )
    land_on_time = partial(
        landing_folder.append,
        join_lookup(responses, late_slices, late_slices.columns, "left_anti"),
    )
    run_concurrently(spark, [land_on_time, replay.land_postal_directory])
    run_pipeline()
    first_archive = feed.archived()
    landing_folder.append(
        join_lookup(responses, late_slices, late_slices.columns, "left_semi")
    )
    run_pipeline()
    return count_rows_per_day(
        landing_folder.days(),
        first_archived_rows=first_archive,
        raw_rows=feed.raw.read(),
        archived_rows=feed.archived(),
        loaded_rows=feed.offers.read(),
    )


def raw_files_daily_run(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the daily load from flat CSV files, before and after the late files arrive."""
    replay = Replay(spark, archive)
    tables = {
        "agency": replay.warehouse.agency.offers,
        "board": replay.warehouse.board.offers,
    }

    def load_and_summarize(condition: Column) -> DataFrame:
        replay.land_raw_files(condition)
        run_daily(
            replay.landing,
            replay.warehouse,
            _RUN_ID,
            communes=replay.communes,
            from_raw_files=True,
        )
        offers = union_with_label(
            "feed", {feed: table.read() for feed, table in tables.items()}
        )
        description = F.coalesce("description_", "description")
        return offers.groupBy("feed", "run_date").agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(F.isnull(description)).alias("null_descriptions"),
            F.sum(F.char_length(description)).alias("description_chars"),
        )

    replay.land_postal_directory()
    is_on_time = F.to_date("landed_at") <= F.col("run_date")
    on_time_stats = load_and_summarize(is_on_time)
    final_stats = load_and_summarize(~is_on_time)
    days = feed_days(replay.agency_lines, replay.board_lines)
    on_time_stats = on_time_stats.select(
        *days.columns, F.col("loaded_rows").alias("on_time_rows")
    )
    return (
        days.join(on_time_stats, days.columns, "left")
        .join(final_stats, days.columns, "left")
        .fillna(0)
    )


def snapshot_store_upkeep(
    spark: SparkSession,
    archive: str,
    keep_days: int = RETENTION_DAYS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return daily row and file counts before and after snapshot expiry and compaction.

    Both offer tables are first loaded in batches of each day's files to simulate streaming appends.
    """
    replay = Replay(spark, archive)

    def run_maintenance(
        offers: AgencyOffers | BoardOffers, lines: DataFrame, lookup: DataFrame
    ) -> DataFrame:
        days = collect_days(lines)
        for batch in range(_APPEND_COUNT):
            offers.add_lines(
                lines.filter(F.pmod("file_id", F.lit(_APPEND_COUNT)) == batch),
                lookup,
                days,
            )

        def count_files_per_day() -> list[int]:
            return [
                sum("/outcome=loaded/" in path for path in offers.stored.files(day))
                for day in days
            ]

        rows_before = offers.read()
        files_before = count_files_per_day()
        expire_and_compact(offers.stored, keep_days, file_bytes)
        retained_flags = (day in offers.days() for day in days)
        file_counts = literal_rows(
            spark,
            _MAINTENANCE_SCHEMA,
            zip(days, retained_flags, files_before, count_files_per_day(), strict=True),
        )
        row_counts = count_rows_per_day(
            days, rows_before=rows_before, rows_after=offers.read()
        )
        return file_counts.join(row_counts, "run_date").select(
            "run_date",
            "kept",
            "rows_before",
            "rows_after",
            "files_before",
            "files_after",
        )

    warehouse = replay.warehouse
    lookup = postcodes.build_lookup(replay.directory)
    jobs = [
        partial(
            run_maintenance,
            warehouse.agency.offers,
            replay.agency_lines,
            replay.communes,
        ),
        partial(run_maintenance, warehouse.board.offers, replay.board_lines, lookup),
    ]
    return union_feeds(*run_concurrently(spark, jobs))


def daily_run_resume(spark: SparkSession, archive: str) -> DataFrame:
    """Count the stored rows per feed and day after stopping and resuming the daily pipeline."""
    replay = Replay(spark, archive)
    landing_jobs = [partial(replay.land_responses, feed) for feed in FEEDS]
    run_concurrently(spark, [*landing_jobs, replay.land_postal_directory])
    run_pipeline = partial(
        run_daily, replay.landing, replay.warehouse, _RUN_ID, communes=replay.communes
    )
    run_pipeline(stop_after="extract")
    run_pipeline()
    return count_stored_rows(replay.warehouse)


def _load_board_offers(spark: SparkSession, archive: str) -> BoardOffers:
    replay = Replay(spark, archive)
    feed = replay.warehouse.board
    store_raw_files = partial(feed.raw.append, replay.board_lines)
    run_concurrently(spark, [store_raw_files, replay.land_postal_directory])
    feed.load(replay.landing.postal_directory, feed.raw.days())
    return feed.offers
