"""Clients for the paginated film API, using live HTTP requests or replaying recorded responses.

A service takes a DataFrame of page requests and returns one row per page: the final response, the
number of ``attempts`` and a ``landed`` flag indicating whether that response was usable.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from matinee.operators.ranking import top_per_group
from matinee.schemas import GENRE_RESPONSES, ddl
from matinee.sources.feeds import HTTP_OK, is_usable

PAGE_KEY = ("crawl_date", "category", "page")
OUTCOME_COLUMNS = {
    "crawl_date": "date",
    "category": "string",
    "page": "int",
    "attempts": "int",
    "response_id": "bigint",
    "status": "int",
    "landed": "boolean",
    "body": "string",
}

# The status recorded when a request times out or cannot connect.
NO_RESPONSE = 0

# Takes a URL, headers and a timeout in seconds; returns the status code and response body.
Transport = Callable[[str, dict[str, str], float], tuple[int, str | None]]


class PageService(Protocol):
    def fetch(self, pages: DataFrame, max_attempts: int) -> DataFrame:
        """Request each page until it is usable or ``max_attempts`` is reached; see ``OUTCOME_COLUMNS``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays each page's recorded responses as successive attempts, oldest first."""

    responses: DataFrame

    def pages(self) -> DataFrame:
        return self.responses.select(*PAGE_KEY).distinct()

    def fetch(self, pages: DataFrame, max_attempts: int) -> DataFrame:
        attempts = (
            top_per_group(
                self.responses, PAGE_KEY, ["response_id"], max_attempts, "attempts"
            )
            .join(pages, list(PAGE_KEY), "left_semi")
            .withColumn("landed", is_usable())
        )
        page_window = Window.partitionBy(*PAGE_KEY)
        first_success = F.min(when(col("landed"), col("attempts"))).over(page_window)
        return (
            attempts.withColumn(
                "last", coalesce(first_success, F.max("attempts").over(page_window))
            )
            .where(col("attempts") == col("last"))
            .select(*OUTCOME_COLUMNS)
        )


def http_get(
    url: str, headers: dict[str, str], timeout: float
) -> tuple[int, str | None]:
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Prevent the token from being forwarded to another host on redirect.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE, None


def _is_json_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


@dataclass(frozen=True)
class HttpService:
    """Fetches pages on the executors, with at most ``connections`` concurrent connections.

    The token is read from the environment variable named by ``token_variable`` in the process that
    sends the request, so it never appears in a query plan, a log or a table.
    """

    base_url: str
    token_variable: str = "FILM_SERVICE_TOKEN"
    connections: int = 8
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def _request(
        self, path: str, params: dict[str, object], max_attempts: int
    ) -> dict[str, object]:
        token = os.environ.get(self.token_variable)
        if not token:
            raise RuntimeError(f"Set the environment variable {self.token_variable}.")
        headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}
        url = f"{self.base_url}/{urllib.parse.quote(path)}?{urllib.parse.urlencode(params)}"
        for attempt in range(1, max_attempts + 1):
            status, body = self.transport(url, headers, self.timeout_seconds)
            if attempt == max_attempts or (status == HTTP_OK and _is_json_object(body)):
                break
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return {
            "attempts": attempt,
            "response_id": time.time_ns(),
            "status": status,
            "body": body,
        }

    def fetch(self, pages: DataFrame, max_attempts: int) -> DataFrame:
        columns = {
            name: dtype for name, dtype in OUTCOME_COLUMNS.items() if name != "landed"
        }

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                responses = [
                    page
                    | self._request(
                        f"movie/{page['category']}",
                        {"page": page["page"]},
                        max_attempts,
                    )
                    for page in batch.to_dict("records")
                ]
                yield pd.DataFrame(responses, columns=list(columns))

        return (
            pages.select(*PAGE_KEY)
            .repartition(self.connections, *PAGE_KEY)
            .mapInPandas(fetch_partition, ddl(columns))
            .withColumn("landed", is_usable())
            .select(*OUTCOME_COLUMNS)
        )

    def genre_response(
        self, spark: SparkSession, language: str = "en-US", max_attempts: int = 3
    ) -> DataFrame:
        """Fetch the genre list as one ``genre_responses`` row. A failed request is recorded, not raised."""
        response = self._request(
            "genre/movie/list", {"language": language}, max_attempts
        )
        row = (response["response_id"], language, response["status"], response["body"])
        return spark.createDataFrame([row], GENRE_RESPONSES.schema)
