"""Export of the catalogue API: latest good response per endpoint, flattened, as CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ecomstar.operators import flatten
from ecomstar.session import shared_root
from ecomstar.sources.csv import read_csv_text, write_csv_file

log = logging.getLogger(__name__)


def api_catalogue_export(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<endpoint>.csv`` under ``out_dir`` for each endpoint with a good response, from
    its latest one, and return ``endpoint, rows`` (data lines written).  Failed or invalid
    responses are skipped and logged as JSON lines under ``<out_dir>/_failed_requests``, written
    by the executors rather than gathered on the driver."""
    failures = flatten.api_fetch_failures(responses)
    failures.write.mode("overwrite").json(f"{out_dir.rstrip('/')}/_failed_requests")
    log.info("failed catalogue requests logged under %s/_failed_requests", out_dir)
    shared_root(spark)
    latest = flatten.latest_good_responses(responses).checkpoint()  # one row per endpoint
    present = {r["endpoint"] for r in latest.select("endpoint").collect()}
    rows = []
    for endpoint in flatten.ENDPOINTS:
        if endpoint not in present:
            continue
        flat = flatten.flatten_endpoint(latest, endpoint)
        headers = [out for out, _, _ in flatten.FIELDS[endpoint]]
        path = f"{out_dir.rstrip('/')}/{endpoint}.csv"
        write_csv_file(flat, path, headers)
        rows.append((endpoint, read_csv_text(spark, path).count()))
    return spark.createDataFrame(rows, "endpoint string, rows bigint")
