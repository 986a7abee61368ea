"""Crawl completeness checks and API response metrics for both feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import fingerprint
from jobtide.operators import agency, board, code_lists, paging
from jobtide.operators.days import run_dates_array, explode_rows
from jobtide.operators.stacking import union_feeds

OUTAGE_GAP = timedelta(seconds=300)

_OUTCOME_PRIORITY = ["complete", "truncated", "failed"]
_NOT_REQUESTED = "missing"


def agency_slice_outcomes(responses: DataFrame) -> DataFrame:
    """Return the crawl outcome of each agency slice, with its page and offer counts."""
    attempts = paging.parse_attempts(responses, agency.SERVICE)
    return paging.slice_outcomes(attempts, agency.SERVICE).drop("bad_attempts")


def agency_slice_coverage(
    responses: DataFrame, contract_types: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Return the best outcome for every run date, reference contract type and occupation.

    Expected slices are derived from the code lists and run dates, not from the offers.
    """
    slice_keys = ["run_date", "code_contrat", "code_rome"]
    outcome_rank = F.array_position(F.lit(_OUTCOME_PRIORITY), F.col("outcome"))
    collected = (
        agency_slice_outcomes(responses)
        .groupBy(slice_keys)
        .agg(
            F.count("*").alias("crawls"),
            F.min_by("outcome", outcome_rank).alias("outcome"),
            F.max("offers").alias("offers"),
        )
    )
    contract_codes = contract_types.agg(F.collect_list("code_contrat")).scalar()
    searches = explode_rows(
        occupations.select("code_rome"), "code_contrat", contract_codes
    )
    expected = explode_rows(searches, "run_date", run_dates_array(responses))
    return (
        expected.join(collected, slice_keys, "left")
        .fillna(0)
        .fillna({"outcome": _NOT_REQUESTED})
    )


def board_slice_outcomes(responses: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each crawl's outcome for every category it requested or in the latest code list."""
    categories = downloads.filter(F.col("list_name") == code_lists.CATEGORIES)
    category_tags = (
        code_lists.newest_entries(categories).agg(F.collect_set("code")).scalar()
    )
    crawls = responses.select("run_date", "crawl_id").distinct()
    expected = explode_rows(crawls, "category_tag", category_tags)
    collected = paging.slice_outcomes(
        paging.parse_attempts(responses, board.SERVICE), board.SERVICE
    )
    slices = expected.join(collected, board.SERVICE.slice_columns, "full")
    return slices.fillna(0).fillna({"outcome": _NOT_REQUESTED})


def build_request_log(
    agency_responses: DataFrame, board_responses: DataFrame
) -> DataFrame:
    """Union both feeds' responses without bodies. Rows with the same ``request`` are duplicates."""

    def select_log_columns(responses: DataFrame) -> DataFrame:
        request_fingerprint = fingerprint(
            *(F.col(name).cast("string") for name in sorted(responses.columns))
        )
        return responses.select(
            request_fingerprint.alias("request"),
            "crawl_id",
            "fetched_at",
            "http_status",
        )

    return union_feeds(
        select_log_columns(agency_responses), select_log_columns(board_responses)
    )


def status_counts(distinct_requests: DataFrame) -> DataFrame:
    """Count each feed's responses by HTTP status category in 15-minute tumbling windows."""
    status = F.col("http_status")
    window_start = F.window("fetched_at", "15 minutes")["start"].alias("window_start")
    return distinct_requests.groupBy("feed", window_start).agg(
        F.count("*").alias("responses"),
        F.count_if(status.isin(200, 206)).alias("answered"),
        F.count_if(status == paging.NO_CONTENT).alias("no_content"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("timeouts"),
    )


def is_failure() -> Column:
    """Return whether a request timed out, was throttled or hit a server error."""
    status = F.col("http_status")
    return status.isNull() | (status == 429) | (status >= 500)


def detect_outages(failures: DataFrame, max_gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Sessionize each feed's failures into outages, splitting on gaps longer than ``max_gap``.

    A session window would send all of a feed's failures to one task. Failures in the same time
    bucket of length ``max_gap`` always belong to the same outage, so only the buckets need sorting.
    """
    bucket_duration = f"{max(max_gap // timedelta(microseconds=1), 1)} microseconds"
    bucket_start = F.window("fetched_at", bucket_duration)["start"].alias("slot")
    crawl_buckets = failures.groupBy("feed", bucket_start, "crawl_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("failures"),
    )
    time_bounds = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    feed_window = Window.partitionBy("feed").orderBy("slot")
    follows_gap = F.col("started_at") > F.lag("ended_at").over(feed_window) + max_gap
    outage_buckets = (
        crawl_buckets.groupBy("feed", "slot")
        .agg(*time_bounds)
        .withColumn("follows_gap", follows_gap)
        .select(
            "feed",
            "slot",
            F.count_if("follows_gap").over(feed_window).alias("outage_no"),
        )
    )
    return (
        crawl_buckets.join(outage_buckets, ["feed", "slot"])
        .groupBy("feed", "outage_no")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            F.count_distinct("crawl_id").alias("crawls"),
        )
        .drop("outage_no")
    )
