"""The daily pipeline, from the landing zone to the published offer tables of both feeds."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from jobtide.operators.days import Days, count_rows_per_day
from jobtide.operators.stacking import union_feeds
from jobtide.plans.agency import AgencyFeed, StrictLoadError
from jobtide.plans.board import BoardFeed
from jobtide.plans.warehouse import Landing, Warehouse
from jobtide.session import run_concurrently
from jobtide.sources.journal import Journal

FEEDS = ("agency", "board")


def run_daily(
    landing: Landing,
    warehouse: Warehouse,
    run_id: str,
    days: Days | None = None,
    *,
    feeds: Sequence[str] = FEEDS,
    communes: DataFrame | None = None,
    strict: bool = False,
    from_raw_files: bool = False,
    stop_after: str | None = None,
) -> None:
    """Run the feeds concurrently for the given days, or for all days with landed files.

    The input is the landed responses, or the collectors' flat CSV files with ``from_raw_files``.
    Rerunning a ``run_id`` skips completed stages unless new files have since landed for that day;
    a new id reprocesses the days. If one feed fails, the other still runs to completion before the
    error is raised. ``communes`` defaults to the warehouse's commune dimension.
    """

    def run_feed(feed: str) -> None:
        landed = (landing.raw_files if from_raw_files else landing.responses)[feed]
        if feed == "agency":
            communes_df = warehouse.communes() if communes is None else communes
            stages = warehouse.agency.stages(
                landed, communes_df, strict=strict, is_flat=from_raw_files
            )
        else:
            stages = warehouse.board.stages(
                landed, landing.postal_directory, is_flat=from_raw_files
            )
        # Skip days with no landed files: an empty snapshot would supersede the previous day's.
        input_signatures = {
            day: landed.stamp(day)
            for day in landed.days()
            if days is None or day in days
        }
        _run_stages(
            stages, input_signatures, warehouse.progress(run_id, feed), stop_after
        )

    run_concurrently(warehouse.spark, (partial(run_feed, feed) for feed in feeds))


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the raw files and the offer table for each feed and extracted day."""

    def count_feed_rows(feed: AgencyFeed | BoardFeed) -> DataFrame:
        return count_rows_per_day(
            feed.raw.days(), raw_rows=feed.raw.read(), loaded_rows=feed.offers.read()
        )

    return union_feeds(
        count_feed_rows(warehouse.agency), count_feed_rows(warehouse.board)
    )


def _run_stages(
    stages: Mapping[str, Callable[[Days], None]],
    input_signatures: Mapping[date, str],
    journal: Journal,
    stop_after: str | None,
) -> None:
    """Run pending stages, checkpointing the input signature per stage and day in ``journal``."""

    def mark_completed(stage_name: str, days: Days) -> None:
        if days:
            journal.update(
                {f"{stage_name} {day}": input_signatures[day] for day in days}
            )

    for stage_name, stage in stages.items():
        completed = journal.read()
        if pending_days := [
            day
            for day in input_signatures
            if completed.get(f"{stage_name} {day}") != input_signatures[day]
        ]:
            try:
                stage(pending_days)
            except StrictLoadError as error:
                mark_completed(
                    stage_name,
                    [day for day in pending_days if day not in error.invalid_rows],
                )
                raise
            mark_completed(stage_name, pending_days)
        if stage_name == stop_after:
            return
