"""Select the valid pages of a paginated search and classify each slice's collection outcome.

A *slice* is one search within one crawl. The collectors land every response, so a page may have
failed attempts, several successful ones, and duplicates. Each page uses its first successful
attempt, and each slice retains its consecutive successful pages starting at page 1. The service's
page cap and the collector's retry limit bound a slice's size, so its responses fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.documents import parse_json_array
from jobtide.functions.evaluation import cache_per_context, pushdown_barrier

NO_CONTENT = 204

# An element type that matches no JSON key, so the parser counts offers without decoding them.
_PLACEHOLDER_OFFER_TYPE = "struct<_unread: boolean>"


@dataclass(frozen=True)
class SearchService:
    """Pagination settings for a feed's search service."""

    search_columns: tuple[str, ...]
    results_key: str
    page_size: int
    max_pages: int
    max_attempts: int | None = None

    @property
    def slice_columns(self) -> list[str]:
        """The columns that identify a slice."""
        return ["run_date", "crawl_id", *self.search_columns]

    @property
    def response_columns(self) -> list[str]:
        """The columns that identify a response. Rows that match on all of them are duplicates."""
        return [*self.slice_columns, "page_no", "attempt_no"]


def kept_offers(
    responses: DataFrame, service: SearchService, offer_type: str
) -> DataFrame:
    """Return ``run_date`` and an ``offer`` of ``offer_type`` for each result on a retained page."""
    parsed = pushdown_barrier(_parse_results(service, offer_type))
    successful = (
        responses.filter(F.col("page_no").between(1, service.max_pages))
        .select(*service.response_columns, parsed.alias("results"))
        .filter(F.col("results").isNotNull())
    )
    # Both steps use the same window spec, so they share one shuffle and one sort.
    window = Window.partitionBy(*service.slice_columns).orderBy("page_no", "attempt_no")
    is_first_attempt = F.lag("page_no", default=0).over(window) != F.col("page_no")
    pages = successful.withColumn("is_first", is_first_attempt).filter("is_first")
    retained = pages.withColumn("place", F.row_number().over(window)).filter(
        "place = page_no"
    )
    return retained.select("run_date", F.explode("results").alias("offer"))


def is_successful_attempt(service: SearchService) -> Column:
    """Check whether a response has parseable results and is within any attempt limit."""
    return _parse_results(service, _PLACEHOLDER_OFFER_TYPE).isNotNull()


def parse_attempts(responses: DataFrame, service: SearchService) -> DataFrame:
    """Replace each response body with an ``offers`` count, which is null for failed attempts."""
    offer_count = F.array_size(_parse_results(service, _PLACEHOLDER_OFFER_TYPE))
    return responses.select(
        *service.response_columns, "http_status", offer_count.alias("offers")
    )


def slice_outcomes(attempts: DataFrame, service: SearchService) -> DataFrame:
    """Summarize each slice as ``pages_kept``, ``offers``, ``bad_attempts`` and ``outcome``.

    A slice is ``truncated`` if it reaches the page cap with a full page, ``complete`` if its last
    retained page is partial or the next page returned 204 No Content, and ``failed`` otherwise.
    """
    page_sizes = F.filter(
        "good_pages", lambda page, index: page["page_no"] == index + 1
    )["offers"]
    pages_kept = F.size("kept")
    last_page_size = F.try_element_at("kept", F.lit(-1))
    outcome = (
        F.when(
            (pages_kept == service.max_pages) & (last_page_size >= service.page_size),
            "truncated",
        )
        .when(last_page_size < service.page_size, "complete")
        .when(F.array_contains("end_pages", pages_kept + 1), "complete")
        .otherwise("failed")
    )
    offer_count = F.aggregate(
        "kept", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    slices = _pages_by_slice(attempts, service).withColumn("kept", page_sizes)
    return slices.select(
        *service.slice_columns,
        pages_kept.alias("pages_kept"),
        offer_count.alias("offers"),
        "bad_attempts",
        outcome.alias("outcome"),
    )


def _pages_by_slice(attempts: DataFrame, service: SearchService) -> DataFrame:
    """Collect each slice's sorted successful pages and its No Content pages, up to the page cap."""
    page = F.col("page_no")
    attempt = F.col("attempt_no")
    offer_count = F.col("offers")
    pages = attempts.groupBy(*service.slice_columns, "page_no").agg(
        F.min_by(offer_count, F.when(offer_count.isNotNull(), attempt)).alias("offers"),
        F.bool_or(F.col("http_status") == NO_CONTENT).alias("no_content"),
        F.count_distinct(F.when(offer_count.isNull(), attempt)).alias("bad_attempts"),
    )
    is_usable = offer_count.isNotNull() & page.between(1, service.max_pages)
    is_end = F.col("no_content") & page.between(1, service.max_pages + 1)
    return pages.groupBy(*service.slice_columns).agg(
        F.sort_array(
            F.collect_list(F.when(is_usable, F.struct(page, offer_count)))
        ).alias("good_pages"),
        F.collect_list(F.when(is_end, page)).alias("end_pages"),
        F.sum("bad_attempts").alias("bad_attempts"),
    )


@cache_per_context
def _parse_results(service: SearchService, offer_type: str) -> Column:
    """Parse a successful attempt's results. Status is ignored: a 200 can have a truncated body."""
    results = parse_json_array("body", offer_type, service.results_key)
    if service.max_attempts is None:
        return results
    return F.when(F.col("attempt_no") <= service.max_attempts, results)
