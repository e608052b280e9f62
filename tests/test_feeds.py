"""Tests for feed ingestion, extraction and history. All responses, including malformed ones, are synthetic."""

import json
import logging
from datetime import date

import pytest
from pyspark.sql.functions import col

from matinee.plans.feeds import extract, history, landing
from matinee.schemas import FEED_PAGES, GENRE_RESPONSES
from matinee.sources.service import NO_RESPONSE, HttpService, RecordedService, http_get
from matinee.sources.tables import read_table
from tests.building import TOKEN, make_df, make_response
from tests.comparing import sort_rows, collect_rows
from tests.stopping import stopping_at_commit


def create_recorded_service(spark, *responses):
    return RecordedService(make_df(spark, FEED_PAGES, responses))


def collect_page_outcomes(landed_df):
    return sorted(
        collect_rows(landed_df.select("page", "attempts", "status", "landed", "body"))
    )


def test_restart_requests_only_missing_pages(spark, tmp_path):
    table = landing.get_landing_table(spark, str(tmp_path))
    failures = [make_response(number, None, page=2, status=500) for number in (3, 4, 5)]
    first_service = create_recorded_service(
        spark,
        make_response(1, "{"),
        make_response(2, "{}"),
        *failures,
        make_response(6, "{}", page=2),
    )
    with pytest.raises(landing.MissingPagesError, match="popular page 2"):
        landing.land_feed_pages(
            first_service, first_service.pages(), table, strict=True
        )
    assert collect_page_outcomes(table.read()) == [
        (1, 2, 200, True, "{}"),
        (2, 3, 500, False, None),
    ]

    second_service = create_recorded_service(
        spark, make_response(7, '{"new": 1}'), make_response(8, '{"new": 2}', page=2)
    )
    landed_df = landing.land_feed_pages(
        second_service, second_service.pages(), table, strict=True
    )
    assert collect_page_outcomes(landed_df) == [
        (1, 2, 200, True, "{}"),
        (2, 1, 200, True, '{"new": 2}'),
    ]


def test_interrupted_run_keeps_committed_batches(spark, tmp_path):
    table = landing.get_landing_table(spark, str(tmp_path))
    first_service, second_service = (
        create_recorded_service(
            spark, *(make_response(page, body, page) for page in range(20))
        )
        for body in ("{}", "{ }")
    )
    with stopping_at_commit(2):
        landing.land_feed_pages(
            first_service, first_service.pages(), table, instalments=3
        )
    committed = collect_page_outcomes(table.read())
    landed = collect_page_outcomes(
        landing.land_feed_pages(
            second_service, second_service.pages(), table, instalments=3
        )
    )
    assert set() < set(committed) < set(landed)
    assert [page for page, *_ in landed] == list(range(20))


def test_http_service_retries_and_never_persists_token(spark, tmp_path):
    responses = {
        "1": [(200, "{}")],
        "2": [(429, None), (200, '{"cut'), (200, "{}")],
        "3": [(0, None)] * 3,
    }
    auth_header = f"Bearer {TOKEN}"

    def fake_transport(url, headers, timeout):
        endpoint, page = url.split("?page=")
        expected = ("https://films.example/movie/popular", auth_header, 5)
        return (
            responses[page].pop(0)
            if (endpoint, headers["Authorization"], timeout) == expected
            else (400, "")
        )

    service = HttpService(
        "https://films.example",
        timeout_seconds=5,
        backoff_seconds=0,
        transport=fake_transport,
    )
    requests_df = landing.build_crawl_requests(spark, date(2024, 1, 1), 3, ["popular"])
    landed_df = landing.land_feed_pages(
        service, requests_df, landing.get_landing_table(spark, str(tmp_path))
    )
    assert collect_page_outcomes(landed_df) == [
        (1, 1, 200, True, "{}"),
        (2, 3, 200, True, "{}"),
        (3, 3, 0, False, None),
    ]
    assert TOKEN not in repr((service, collect_rows(landed_df)))


def test_feeds_are_paginated_to_last_page(spark, tmp_path):
    def make_page_body(page, **extra_fields):
        return json.dumps({"page": page, "results": [{"id": page}], **extra_fields})

    with_total_pages = [
        make_response(page, make_page_body(page, total_pages=7), page)
        for page in range(1, 20)
    ]
    with_empty_pages = [
        make_response(
            20 + page, make_page_body(page) if page < 4 else [], page, "upcoming"
        )
        for page in range(1, 20)
    ]
    with_repeated_pages = [
        make_response(40 + page, make_page_body(1), page, "top_rated")
        for page in range(1, 20)
    ]
    service = create_recorded_service(
        spark, *with_total_pages, *with_empty_pages, *with_repeated_pages
    )
    crawl_date = date(2024, 1, 1)
    table = landing.get_landing_table(spark, str(tmp_path))
    landing.land_feed_pages(
        service, landing.build_crawl_requests(spark, crawl_date, 2), table
    )
    assert landing.find_incomplete_feeds(table, crawl_date) == {
        "popular": 7,
        "upcoming": 4,
    }
    landed_df = landing.land_all_feed_pages(service, crawl_date, table, strict=True)
    assert dict(collect_rows(landed_df.groupBy("category").count())) == {
        "popular": 7,
        "upcoming": 4,
        "top_rated": 2,
    }


def test_http_service_requires_token(spark):
    with pytest.raises(RuntimeError, match="UNSET_TOKEN"):
        HttpService(
            "https://films.example", token_variable="UNSET_TOKEN"
        ).genre_response(spark)


def test_http_get_returns_no_response_on_timeout(monkeypatch):
    def raise_timeout(request, timeout):
        raise TimeoutError

    monkeypatch.setattr("urllib.request.urlopen", raise_timeout)
    assert http_get("https://films.example", {}, 1) == (NO_RESPONSE, None)


GENRE_LIST_JSON = json.dumps({"genres": [{"id": 1, "name": "Western"}]})


def test_extract_preserves_source_order_and_overwrites_only_its_partition(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "matinee")
    january_pages = [
        make_response(1, [{"id": 5, "genre_ids": [2, 1]}], feed="upcoming"),
        make_response(2, [{"id": 6}, {"id": 5}], page=2),
        make_response(3, [{"id": 5, "release_date": "2020-02-02"}]),
    ]
    for pages in (
        january_pages,
        january_pages,
        [make_response(4, [{"id": 9}], day="2024-02-01")],
    ):
        extract.extract_catalogue(
            make_df(spark, FEED_PAGES, pages), str(tmp_path), keep_genre_ids=True
        )
    extract_df = extract.read_extract(
        spark, f"{tmp_path}/raw_movies/crawl_date=2024-01-01"
    )
    assert sorted(
        collect_rows(
            extract_df.select(
                "source_order", "category", "id", "release_date", "genre_ids"
            )
        )
    ) == [
        (1, "popular", 5, "2020-02-02", None),
        (2, "popular", 6, None, None),
        (3, "upcoming", 5, None, "[2,1]"),
    ]
    assert "Extracted 3 film rows" in caplog.text


def test_missing_pages_are_reported_or_fail_strict_extract_before_write(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_response(1, [{"id": 1}]), make_response(2, None, page=2, status=401)],
    )
    with pytest.raises(landing.MissingPagesError):
        extract.extract_catalogue(pages_df, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []

    assert extract.extract_catalogue(pages_df, str(tmp_path)).count() == 1
    assert collect_rows(spark.read.parquet(f"{tmp_path}/missing_pages")) == [
        (date(2024, 1, 1), "popular", 2, 1)
    ]


def test_history_handles_late_duplicate_and_partial_crawls(
    spark, awkward_dir, tmp_path
):
    pages_df = read_table(spark, awkward_dir, FEED_PAGES)
    crawl_dates = sorted(set(collect_rows(pages_df.select("crawl_date"))))
    first, second, third, fourth, fifth = (
        pages_df.filter(col("crawl_date") == day) for (day,) in crawl_dates
    )
    for crawl_df in (
        first,
        second,
        fourth.filter("page > 1"),
        fifth,
        fifth,
        third,
        fourth,
        first.limit(0),
    ):
        history_df = history.update_catalogue_history(crawl_df, str(tmp_path))
    assert sort_rows(history_df) == sort_rows(
        history.run_catalogue_history(spark, awkward_dir)
    )
