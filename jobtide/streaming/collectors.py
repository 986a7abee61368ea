"""Streaming jobs that monitor the collectors using their landed responses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.analytics import collection
from jobtide.operators import agency, paging
from jobtide.operators.joins import broadcast_calendar
from jobtide.schemas import FINGERPRINT
from jobtide.sources.formats import parquet_format
from jobtide.sources.store import DatedTable, KeyedTable, StoredTable
from jobtide.streaming.job import DailyMergeJob, touched

_SLICE_KEY_SCHEMA = {
    "crawl_id": "bigint",
    "code_contrat": "string",
    "code_rome": "string",
}
_ATTEMPTS_SCHEMA = _SLICE_KEY_SCHEMA | dict.fromkeys(
    ("page_no", "attempt_no", "http_status", "offers"), "int"
)
_OUTCOMES_SCHEMA = _SLICE_KEY_SCHEMA | {
    "pages_kept": "int",
    "offers": "bigint",
    "outcome": "string",
}

_REQUESTS_SCHEMA = {
    "feed": "string",
    "request": FINGERPRINT,
    "crawl_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
}
_WINDOW_KEY_SCHEMA = {"feed": "string", "window_start": "timestamp_ntz"}
_WINDOW_COUNTS_SCHEMA = _WINDOW_KEY_SCHEMA | dict.fromkeys(
    (
        "responses",
        "answered",
        "no_content",
        "client_errors",
        "server_errors",
        "timeouts",
    ),
    "bigint",
)
_OUTAGES_SCHEMA = {
    "feed": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "failures": "bigint",
    "crawls": "bigint",
}


class SliceOutcomeStream(DailyMergeJob):
    """Tracks agency slice outcomes. Each response body is parsed once into an offer count."""

    def __init__(self, responses: DataFrame, path: str):
        super().__init__(paging.parse_attempts(responses, agency.SERVICE), path)
        self._attempts = DatedTable(
            self.spark, f"{path}/attempts", parquet_format(_ATTEMPTS_SCHEMA)
        )
        self._outcomes = KeyedTable(
            self.spark, f"{path}/outcomes", _OUTCOMES_SCHEMA, _SLICE_KEY_SCHEMA
        )
        self._appended_to += [self._attempts, self._outcomes]

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        new_attempts = self._attempts.unseen(
            batch_df, [*_SLICE_KEY_SCHEMA, "page_no", "attempt_no"], days
        )
        self._attempts.append(new_attempts, days)
        affected_attempts = touched(
            self._attempts.read(days), batch_df, self._outcomes.key
        )
        self._outcomes.append(
            paging.slice_outcomes(affected_attempts, agency.SERVICE), days
        )


class _RequestStream(DailyMergeJob):
    """Base class for jobs that store deduplicated requests, partitioned by fetch date."""

    day_column = "fetch_date"

    def __init__(self, requests: DataFrame, path: str):
        # Malformed lines that are not responses have no timestamp.
        valid_requests = requests.dropna(subset="fetched_at")
        super().__init__(
            valid_requests.withColumn(self.day_column, F.to_date("fetched_at")), path
        )
        self._requests = DatedTable(
            self.spark,
            f"{path}/requests",
            parquet_format(_REQUESTS_SCHEMA),
            day_column=self.day_column,
        )
        self._appended_to.append(self._requests)

    def _remember(self, batch_df: DataFrame, days: list[date]) -> None:
        self._requests.append(
            self._requests.unseen(batch_df, ["feed", "request"], days), days
        )


class CollectorHealthStream(_RequestStream):
    """Maintains both collectors' response counts by status category in 15-minute windows."""

    def __init__(
        self, agency_responses: DataFrame, board_responses: DataFrame, path: str
    ):
        super().__init__(
            collection.build_request_log(agency_responses, board_responses), path
        )
        self._windows = KeyedTable(
            self.spark,
            f"{path}/windows",
            _WINDOW_COUNTS_SCHEMA,
            _WINDOW_KEY_SCHEMA,
            day_column=self.day_column,
        )
        self._appended_to.append(self._windows)

    def result(self) -> DataFrame:
        return self._windows.read().drop(self.day_column)

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        self._remember(batch_df, days)
        # Windows never cross an hour boundary, so only the affected hours are recomputed.
        stored_df, incoming_df = (
            df.withColumn("hour", F.hour("fetched_at"))
            for df in (self._requests.read(days), batch_df)
        )
        counts = collection.status_counts(
            touched(stored_df, incoming_df, [self.day_column, "feed", "hour"])
        )
        self._windows.append(
            counts.withColumn(self.day_column, F.to_date("window_start")), days
        )


class CollectorOutageStream(_RequestStream):
    """Maintains outages per feed. A late-arriving failure can extend an outage or merge two."""

    def __init__(
        self,
        agency_responses: DataFrame,
        board_responses: DataFrame,
        path: str,
        max_gap: timedelta = collection.OUTAGE_GAP,
    ):
        requests = collection.build_request_log(agency_responses, board_responses)
        super().__init__(requests.filter(collection.is_failure()), path)
        self._max_gap = max_gap
        self._outages = StoredTable(
            self.spark, f"{path}/outages", parquet_format(_OUTAGES_SCHEMA)
        )

    def result(self) -> DataFrame:
        return self._outages.read()

    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        self._remember(batch_df, days)
        outages = self._outages.read()
        # Outages ending more than max_gap before the batch's first day are final; recompute the rest.
        is_closed = F.to_date(F.col("ended_at") + self._max_gap) < days[0]
        first_open_day = (
            outages.filter(~is_closed).agg(F.min(F.to_date("started_at"))).first()[0]
        )
        recompute_from = min(days[0], first_open_day or days[0])
        closed_outages = outages.filter(is_closed)
        feed_cutoffs = closed_outages.groupBy("feed").agg(
            F.max("ended_at").alias("settled_until")
        )
        open_failures = (
            self._requests.read(
                day for day in self._requests.days() if day >= recompute_from
            )
            .join(broadcast_calendar(feed_cutoffs), "feed", "left")
            .filter("settled_until IS NULL OR fetched_at > settled_until")
        )
        self._outages.replace(
            closed_outages.unionByName(
                collection.detect_outages(open_failures, self._max_gap)
            )
        )
