"""The extract job: parse feed responses into the raw film table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json, when

from matinee.functions.parsing import parse_date
from matinee.operators.ranking import first_per_key, number_sorted
from matinee.plans.feeds.landing import page_health, report_missing
from matinee.schemas import FEED_PAGES, FILM_FIELDS, GENRE_RESPONSES, RAW_MOVIES
from matinee.session import execute_concurrently
from matinee.sources.csv import read_csv, read_csv_text, typed, write_csv
from matinee.sources.feeds import (
    ORDER_IN_FEED,
    RECEIPT,
    RECORD_FIELDS,
    feed_records,
    genre_lookup,
    order_in_crawl,
    records_and_receipts,
)
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.tables import read_table, save_parquet

log = logging.getLogger(__name__)


def flatten_feed_pages(pages: DataFrame) -> DataFrame:
    """Flatten feed pages into unmodified records, numbered in arrival order within each crawl."""
    # Sort the responses before decoding so that records stay in order and are parsed only once.
    *response_order, _ = order_in_crawl()
    records = feed_records(pages.orderBy("crawl_date", *response_order))
    numbered = number_sorted(
        records.drop("response_id", "position"), "source_order", ["crawl_date"]
    )
    return numbered.select(
        "crawl_date", "source_order", "category", "page", *RECORD_FIELDS
    )


def extract_distinct_records(pages: DataFrame) -> DataFrame:
    """Return each film's first record per feed and crawl, with its release date parsed."""
    return _deduplicate_records(feed_records(pages, list(FILM_FIELDS)))


def _deduplicate_records(records: DataFrame, *extra_keys: str) -> DataFrame:
    deduplicated = first_per_key(
        records, ["crawl_date", "category", "id", *extra_keys], ORDER_IN_FEED
    )
    if "genre_ids" in deduplicated.columns:
        deduplicated = deduplicated.withColumn("genre_ids", to_json("genre_ids"))
    return deduplicated.withColumn("release_date", parse_date(col("release_date")))


def extract_catalogue(
    pages: DataFrame,
    output_dir: str,
    keep_genre_ids: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write each crawl's raw film table as CSV to ``output_dir/raw_movies/crawl_date=<date>``.

    Row order in files is not guaranteed, so arrival order is saved as ``source_order``. Pages without
    a usable response are listed in ``output_dir/missing_pages``; with ``strict`` they fail the job
    before it writes any output.
    """
    # Parse each response body once. Per-response status rows (receipts) are processed with the film
    # records and numbered after them.
    entries = records_and_receipts(
        pages, list(RECORD_FIELDS if keep_genre_ids else FILM_FIELDS)
    )
    entries = entries.withColumn(
        "receipt", when(col("position") == RECEIPT, col("response_id"))
    )
    is_status_row = col("receipt").isNotNull()
    ordered = _deduplicate_records(entries, "receipt").orderBy(
        "crawl_date", is_status_row, *order_in_crawl()
    )
    numbered = number_sorted(ordered, "source_order", ["crawl_date"])
    raw = numbered.filter(~is_status_row).drop(*ORDER_IN_FEED, "usable", "receipt")
    missing_pages = (
        page_health(numbered.filter(is_status_row), col("usable"))
        .filter(~col("good"))
        .drop("good")
    )
    if strict:
        report_missing(missing_pages, strict)

    def save_missing_pages() -> None:
        report_missing(
            save_parquet(missing_pages, f"{output_dir}/missing_pages"), strict
        )

    def save_films() -> None:
        output_columns = [name for name in RAW_MOVIES.columns if name in raw.columns]
        write_csv(
            raw.select("crawl_date", *output_columns),
            f"{output_dir}/{RAW_MOVIES.name}",
            "crawl_date",
        )

    *_, row_count = execute_concurrently(
        pages.sparkSession, [save_films, save_missing_pages, raw.count]
    )
    log.info("Extracted %d film rows into %s.", row_count, output_dir)
    return raw


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw extract from CSV, keeping the schema columns that are present in its header."""
    return typed(read_csv_text(spark, path), RAW_MOVIES.columns)


def round_trip_movie_csv(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write the raw film table to CSV and read it back as the next stage would."""
    path = f"{output_dir}/{RAW_MOVIES.name}"
    write_csv(raw.select(*RAW_MOVIES.columns), path)
    return read_csv(raw.sparkSession, path, RAW_MOVIES.columns)


def preview_extract(raw: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows of an extract, in arrival order."""
    return raw.orderBy("source_order").limit(count)


def run_flatten_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all feed responses into one table of film records, in arrival order."""
    return flatten_feed_pages(read_table(spark, data_dir, FEED_PAGES))


def run_extract_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each crawl's distinct film records as CSV and return them."""
    pages = read_table(spark, data_dir, FEED_PAGES)
    return extract_catalogue(pages, allocate_scratch_folder(spark, "extract")).drop(
        "source_order"
    )


def run_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre id-to-name lookup from the latest English genre list."""
    return genre_lookup(read_table(spark, data_dir, GENRE_RESPONSES))


def run_movie_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw films as CSV and return what the next job would read."""
    raw = read_table(spark, data_dir, RAW_MOVIES)
    return round_trip_movie_csv(raw, allocate_scratch_folder(spark, "handover"))


def run_preview_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 rows of an extract."""
    return preview_extract(read_table(spark, data_dir, RAW_MOVIES))
