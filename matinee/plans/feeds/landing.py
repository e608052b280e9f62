"""Ingest film feed pages into the landing table and track missing pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from matinee.functions.parsing import parse_json_object
from matinee.operators.reshape import union_by_name
from matinee.operators.running import with_running_aggregates
from matinee.schemas import FEED_PAGES, FEEDS
from matinee.sources.feeds import is_usable
from matinee.sources.scratch import materialise, allocate_scratch_folder
from matinee.sources.service import (
    OUTCOME_COLUMNS,
    PAGE_KEY,
    PageService,
    RecordedService,
)
from matinee.sources.stored import StoredTable
from matinee.sources.tables import read_table

log = logging.getLogger(__name__)

LANDED, FAILED = "landed", "failed"


class MissingPagesError(RuntimeError):
    """Raised in strict mode when some pages have no usable response."""


def report_missing(pages: DataFrame, strict: bool) -> None:
    """Warn about pages without a usable response, or raise if ``strict``."""
    missing_count, first_missing = pages.agg(
        count("*"), F.min(struct(*PAGE_KEY))
    ).first()
    if missing_count:
        crawl_date, feed, page = first_missing
        message = f"Pages without a usable response: {missing_count}, beginning with {crawl_date} {feed} page {page}."
        if strict:
            raise MissingPagesError(message)
        log.warning(message)


def build_crawl_requests(
    spark: SparkSession, crawl_date: date, pages: int, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Build the requests for one crawl: pages 1 to ``pages`` of every feed."""
    return spark.range(1, pages + 1).select(
        lit(crawl_date).alias("crawl_date"),
        explode(lit(list(feeds))).alias("category"),
        col("id").cast("int").alias("page"),
    )


def get_landing_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the landing table: one row per requested page, partitioned into landed and failed."""
    partition_expr = when(col("landed"), LANDED).otherwise(FAILED)
    return StoredTable(spark, path, OUTCOME_COLUMNS, partition_expr)


def get_failed_pages(landing: StoredTable) -> DataFrame:
    """Return the pages whose latest request failed, with its attempt count and last status."""
    return landing.read([FAILED]).select(*PAGE_KEY, "attempts", "status")


def land_feed_pages(
    service: PageService,
    pages: DataFrame,
    landing: StoredTable,
    max_attempts: int = 3,
    strict: bool = False,
    instalments: int = 1,
) -> DataFrame:
    """Fetch the ``pages`` that have not landed yet and return the full landing table.

    Landed pages are never refetched or rewritten. A long crawl can be committed in ``instalments``
    batches, so an interruption loses at most one batch. Successful pages are committed before
    ``strict`` mode raises for the remaining failures.
    """
    pending = pages.select(*PAGE_KEY).join(
        landing.read([LANDED]), list(PAGE_KEY), "left_anti"
    )
    page_batch_id = pmod(xxhash64(*PAGE_KEY), lit(instalments))
    usable_body = when(col("landed"), col("body"))
    for batch_id in range(instalments):
        batch = (
            pending.filter(page_batch_id == batch_id) if instalments > 1 else pending
        )
        fetched = service.fetch(batch, max_attempts).withColumn("body", usable_body)
        not_retried = landing.read([FAILED]).join(batch, list(PAGE_KEY), "left_anti")
        landing.replace(fetched.unionByName(not_retried), [FAILED])
    report_missing(get_failed_pages(landing), strict)
    return landing.read()


def find_incomplete_feeds(landing: StoredTable, crawl_date: date) -> dict[str, int]:
    """Map each feed that has unrequested pages to the last page to request in the next round.

    Pagination ends at the feed's reported ``total_pages``. If that is absent, the page range doubles
    each round until a page is empty or the second half of the range only repeats earlier pages.
    """
    page, content = col("page"), col("content")
    parsed = parse_json_object(
        col("body"), "total_pages int, results array<struct<id bigint>>"
    )
    distinct_results = (
        landing.read()
        .filter(col("crawl_date") == crawl_date)
        .withColumn("content", parsed)
        .groupBy("category", content["results"].alias("films"))
        .agg(
            F.min(page).alias("first"),
            F.max(page).alias("last"),
            F.max(content["total_pages"]).alias("total"),
        )
    )
    max_requested_page = F.max("last")
    film_count = array_size("films")
    has_more = (F.min(film_count) > 0) & (
        F.max(when(film_count > 0, col("first"))) > max_requested_page / 2
    )
    page_limits = distinct_results.groupBy("category").agg(
        max_requested_page.alias("asked"),
        coalesce(F.max("total"), when(has_more, 2 * max_requested_page)).alias("reach"),
    )
    return dict(page_limits.filter(col("reach") > col("asked")).drop("asked").collect())


def land_all_feed_pages(
    service: PageService,
    crawl_date: date,
    landing: StoredTable,
    feeds: Sequence[str] = FEEDS,
    strict: bool = False,
    instalments: int = 1,
) -> DataFrame:
    """Paginate to the end of each feed with ``land_feed_pages`` and return the full landing table."""
    first_pages = build_crawl_requests(landing.spark, crawl_date, 1, feeds)
    retries = get_failed_pages(landing).join(
        first_pages, ["crawl_date", "category"], "left_semi"
    )
    requests = [first_pages.union(retries.select(*PAGE_KEY)).distinct()]
    while requests:
        land_feed_pages(
            service, union_by_name(requests), landing, instalments=instalments
        )
        page_limits = find_incomplete_feeds(landing, crawl_date).items()
        requests = [
            build_crawl_requests(landing.spark, crawl_date, limit, [feed])
            for feed, limit in page_limits
            if feed in feeds
        ]
    if strict:
        report_missing(get_failed_pages(landing), strict)
    return landing.read()


def page_health(responses: DataFrame, usable_condition: Column) -> DataFrame:
    """Count the ``responses`` for each recorded page and flag it as ``good`` if any is usable."""
    return responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("responses"), bool_or(usable_condition).alias("good")
    )


def find_feed_page_gaps(responses: DataFrame) -> DataFrame:
    """Return contiguous ranges of failed or unrecorded pages, up to each feed's highest page.

    Pages are grouped by the preceding usable page, which avoids generating rows for missing pages.
    """
    page = col("page")
    is_good = col("good")
    feed_keys = ["crawl_date", "category"]
    pages = materialise(
        page_health(responses.filter(page >= 1), is_usable()), "page-health"
    )
    return (
        with_running_aggregates(
            pages,
            feed_keys,
            page,
            shiftright(page, 16),
            {"after": (F.max, when(is_good, page))},
        )
        .groupBy(*feed_keys, (coalesce("after", lit(0)) + 1).alias("first_page"))
        .agg(
            F.max(when(is_good, page - 1).otherwise(page)).alias("last_page"),
            F.sum(when(is_good, 0).otherwise(col("responses"))).alias(
                "failed_responses"
            ),
        )
        .filter(col("last_page") >= col("first_page"))
    )


def run_land_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses through the fetch job and return the outcome for each page."""
    service = RecordedService(read_table(spark, data_dir, FEED_PAGES))
    landing = get_landing_table(spark, allocate_scratch_folder(spark, "landing"))
    return land_feed_pages(service, service.pages(), landing)


def run_feed_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page ranges still missing from each crawl."""
    return find_feed_page_gaps(read_table(spark, data_dir, FEED_PAGES))
