"""Distributed fetching from the wiki web APIs.

``fetch_responses`` sends one GET per request row from the executors: rows are spread
over ``partitions`` tasks and each task opens one client (the transport) and works
through its rows in Arrow batches. Every attempt is kept, with its status, body and
error, so failed lookups stay visible. Requests are GET only, so a task retried by Spark
only repeats reads.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

USER_AGENT = "wikilake/0.1 (https://example.org/wikilake)"

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A transport maps a URL to (status, body); it raises on connection errors.
Transport = Callable[[str], tuple[int, str]]


def http_transport(user_agent: str = USER_AGENT, timeout: float = 10.0) -> Transport:
    """A transport over ``urllib``: HTTP errors return their status and body."""
    import urllib.error
    import urllib.request

    def get(url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")

    return get


RETRY_STATUS = (429, 500, 502, 503, 504)


def _transient(error: Exception) -> bool:
    """Timeouts and dropped connections are worth another attempt; a name that does not
    resolve or a malformed URL is not."""
    import urllib.error

    if isinstance(error, urllib.error.URLError) and not isinstance(error, urllib.error.HTTPError):
        error = error.reason if isinstance(error.reason, Exception) else error
    return isinstance(error, (TimeoutError, ConnectionError))


def _fetch_partition(
    batches: Iterator[pd.DataFrame],
    transport_factory: Callable[[], Transport],
    retries: int,
    backoff: float,
) -> Iterator[pd.DataFrame]:
    get = transport_factory()
    for batch in batches:
        out = []
        for title, kind, url in zip(batch["title"], batch["kind"], batch["url"]):
            for attempt in range(1, retries + 2):
                status, body, error, retry = None, None, None, False
                try:
                    status, body = get(url)
                    retry = status in RETRY_STATUS
                except Exception as e:  # a failed request is data, not a task failure
                    error = f"{type(e).__name__}: {e}"
                    retry = _transient(e)
                out.append((title, kind, url, attempt, status, body, error, _dt.datetime.now(_dt.timezone.utc)))
                if not retry:
                    break
                if attempt <= retries:
                    time.sleep(backoff * attempt)
        yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])


def fetch_responses(
    requests: DataFrame,
    transport_factory: Callable[[], Transport] | None = None,
    partitions: int = 8,
    retries: int = 2,
    backoff: float = 0.5,
) -> DataFrame:
    """One GET per (title, kind, url) row, all attempts kept.

    ``partitions`` bounds the number of concurrent clients against the service.
    ``transport_factory`` builds the client once per task; the default is
    ``http_transport()``.
    """
    factory = transport_factory or http_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _fetch_partition(batches, factory, retries, backoff)

    return requests.select("title", "kind", "url").repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)
