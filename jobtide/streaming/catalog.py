"""Catalog of streaming jobs, configured for a landing directory and a warehouse."""

from pyspark.sql import DataFrame

from jobtide.operators import postcodes
from jobtide.plans.daily import FEEDS
from jobtide.plans.warehouse import Landing, Warehouse
from jobtide.sources.formats import read_postal_names
from jobtide.sources.store import DatedTable
from jobtide.streaming import collectors, cross_feed, offers
from jobtide.streaming.job import StreamJob


class Streams:
    """Streaming job factory. Jobs use the dimensions and postal directory as of their creation."""

    def __init__(self, landing: Landing, warehouse: Warehouse):
        self._landing = landing
        self._warehouse = warehouse

    def agency_load(self) -> StreamJob:
        """Build the job that loads raw agency files into the warehouse's offer table."""
        path = self._feed_folder("agency", self._warehouse.agency.raw)
        return offers.AgencyLoadStream(
            self._raw("agency"), self._warehouse.communes(), path
        )

    def board_load(self) -> StreamJob:
        """Build the job that loads raw board files into the warehouse's offer table."""
        path = self._feed_folder("board", self._warehouse.board.raw)
        return offers.BoardLoadStream(
            self._raw("board"), postcodes.build_lookup(self._postal()), path
        )

    def top_communes(self) -> StreamJob:
        """Build the job that ranks communes per day from raw agency files."""
        communes = self._warehouse.communes()
        path = self._folder("top_communes")
        return offers.TopCommunesStream(self._raw("agency"), communes, path)

    def keyword_alerts(self) -> StreamJob:
        """Announce new offers for data engineers."""
        return offers.KeywordAlertStream(
            self._raw("agency"), self._folder("keyword_alerts")
        )

    def cross_feed_matches(self) -> StreamJob:
        """Build the job that matches offers across the two feeds' numbered lines."""
        line_streams = (self._landing.numbered_lines[feed].watch() for feed in FEEDS)
        communes = self._warehouse.communes()
        path = self._folder("cross_feed_matches")
        return cross_feed.CrossFeedStream(*line_streams, communes, self._postal(), path)

    def slice_outcomes(self) -> StreamJob:
        """Build the job that tracks the outcome of each agency collector slice."""
        responses = self._landing.responses["agency"].watch()
        return collectors.SliceOutcomeStream(responses, self._folder("slice_outcomes"))

    def collector_health(self) -> StreamJob:
        """Build the job that counts both collectors' responses by status category."""
        path = self._folder("collector_health")
        return collectors.CollectorHealthStream(*self._responses(), path)

    def collector_outages(self) -> StreamJob:
        """Build the job that groups both collectors' failures into outages."""
        path = self._folder("collector_outages")
        return collectors.CollectorOutageStream(*self._responses(), path)

    def _raw(self, feed: str) -> DataFrame:
        return self._landing.raw_files[feed].watch()

    def _responses(self) -> list[DataFrame]:
        return [self._landing.responses[feed].watch() for feed in FEEDS]

    def _postal(self) -> DataFrame:
        return read_postal_names(self._warehouse.spark, self._landing.postal_directory)

    def _folder(self, name: str) -> str:
        return f"{self._warehouse.folder}/streams/{name}"

    def _feed_folder(self, feed: str, raw_table: DatedTable) -> str:
        # Rows loaded by the daily run have no fingerprint, so a stream would insert duplicates.
        if raw_table.exists() or self._warehouse.has_daily_runs(feed):
            raise ValueError(
                f"the daily run loads this warehouse's {feed} offers; use another"
            )
        return f"{self._warehouse.folder}/{feed}"
