"""Extraction from a REST endpoint that returns JSON arrays with offset/limit pagination."""

from __future__ import annotations

import json
import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, count
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tiffin.session import materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 50

# Takes the request parameters, including `offset` and `limit`, and returns the response body.
PageFetcher = Callable[[Mapping[str, object]], str]

_SEPARATOR = re.compile(r"\s*[\[,]\s*")
_ITEMS_PER_BATCH = 5_000


@dataclass(frozen=True)
class HttpPageFetcher:
    """A `PageFetcher` that sends GET requests and retries transient failures."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    retry_pauses: tuple[float, ...] = (1, 4, 16)

    def __call__(self, params: Mapping[str, object]) -> str:
        for delay in self.retry_pauses:
            try:
                return self._get(params)
            except (URLError, TimeoutError, ConnectionError) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                ):
                    raise
                time.sleep(delay)
        return self._get(params)

    def _get(self, params: Mapping[str, object]) -> str:
        request = Request(f"{self.url}?{urlencode(params)}", headers=dict(self.headers))
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def split_json_array(page: str) -> list[str]:
    """Split a JSON array into its elements, preserving the raw text of each."""
    elements = json.loads(page)
    if not isinstance(elements, list):
        raise ValueError(f"expected a JSON array, got {type(elements).__name__}")
    decoder, items, end = json.JSONDecoder(), [], 0
    for _ in elements:
        start = _SEPARATOR.match(page, end).end()
        _, end = decoder.raw_decode(page, start)
        items.append(page[start:end])
    return items


def read_pages(
    spark: SparkSession,
    fetch: PageFetcher,
    params: Mapping[str, object] | None = None,
    page_size: int = PAGE_SIZE,
    requests_at_once: int = 8,
) -> DataFrame:
    """Fetch every `item` before the first empty page, with its `page_offset` and `position`.

    Task k of n requests pages k, k + n, k + 2n and so on, so no total count is needed. A partial
    page does not end pagination, and a failed request fails the read. The result is
    materialized, so reusing it sends no further requests.
    """

    def paginate(first_page: int) -> Iterator[tuple[int, int, str | None]]:
        for offset in count(first_page * page_size, requests_at_once * page_size):
            items = split_json_array(
                fetch({**(params or {}), "offset": offset, "limit": page_size})
            )
            if not items:
                yield offset, 0, None
                return
            yield from ((offset, position, item) for position, item in enumerate(items))

    def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_page in (int(page) for batch in batches for page in batch["id"]):
            for rows in batched(paginate(first_page), _ITEMS_PER_BATCH):
                yield pd.DataFrame(rows, columns=["page_offset", "position", "item"])

    first_pages = spark.range(requests_at_once, numPartitions=requests_at_once)
    items_df, metrics = materialize_with_metrics(
        first_pages.mapInPandas(
            fetch_pages, "page_offset bigint, position int, item string"
        ),
        end=expr("min(if(item IS NULL, page_offset, NULL))"),
    )
    return items_df.where(col("page_offset") < metrics["end"])
