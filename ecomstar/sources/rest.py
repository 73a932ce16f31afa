"""Fetching a catalogue REST API from the executors.

The endpoints to fetch are rows of a DataFrame, so requests are spread over tasks instead of
looping on the driver.  Each request yields one row: the endpoint, the HTTP status, the body of
a successful request, and the error text of a failed one (a failure never stops the job).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# (url, timeout in seconds) -> (status code, body text)
Transport = Callable[[str, float], tuple[int, str]]

FETCH_SCHEMA = "endpoint string, url string, status_code int, body string, error string"
FETCH_COLUMNS = ["endpoint", "url", "status_code", "body", "error"]


def rest_fetch(
    endpoints: DataFrame,
    base_url: str,
    transport: Transport | None = None,
    timeout: float = 30.0,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch ``base_url/<endpoint>`` for each row of ``endpoints`` (column ``endpoint``) as JSON.

    Only a 200 response with a valid JSON body keeps its body; anything else has a NULL body
    and the reason in ``error``.  ``transport`` replaces the HTTP GET (for tests or a proxy).
    ``parallelism`` spreads the endpoints over that many tasks; requests within a task run one
    after another.
    The function shipped to the executors is self-contained, so they need no copy of this
    package to run it.
    """
    base = base_url.rstrip("/")
    send = transport
    columns = list(FETCH_COLUMNS)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json
        import urllib.error
        import urllib.request

        import pandas

        def http_get(url: str, limit: float) -> tuple[int, str]:
            with urllib.request.urlopen(url, timeout=limit) as resp:
                return resp.status, resp.read().decode("utf-8")

        get = send or http_get

        def one(endpoint: str) -> dict:
            url = f"{base}/{endpoint}"
            row = {"endpoint": endpoint, "url": url, "status_code": None, "body": None, "error": None}
            try:
                status, body = get(url, timeout)
            except urllib.error.HTTPError as exc:
                return {**row, "status_code": exc.code, "error": str(exc)}
            except Exception as exc:  # a failed request is reported, never raised
                return {**row, "error": repr(exc)}
            if status != 200:
                return {**row, "status_code": status, "error": f"HTTP {status}"}
            try:
                json.loads(body)
            except ValueError as exc:
                return {**row, "status_code": status, "error": f"invalid JSON: {exc}"}
            return {**row, "status_code": status, "body": body}

        for batch in batches:
            rows = [one(e) for e in batch["endpoint"]]
            yield pandas.DataFrame(rows, columns=columns).astype({"status_code": "Int32"})

    todo = endpoints.select("endpoint")
    if parallelism:
        todo = todo.repartition(parallelism)
    return todo.mapInPandas(fetch, FETCH_SCHEMA)
