"""Reference SQL (DuckDB dialect) for flattening the catalogue API responses."""

from __future__ import annotations

from ecomstar.operators.flatten import ENDPOINTS, FIELDS

_GOOD = "status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'"


def _elements(where: str) -> str:
    return f"""SELECT request_id, endpoint, CAST(i AS INTEGER) AS element_index, (body::JSON[])[i + 1] AS el
FROM api_payloads, range(CAST(json_array_length(CASE WHEN {_GOOD} THEN body ELSE '[]' END) AS BIGINT)) t(i)
WHERE {_GOOD} AND {where}"""


def _text(j: str) -> str:
    """A JSON value as text: strings unquoted, arrays of strings joined, null as NULL."""
    return (
        f"CASE json_type({j}) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string({j}, '$') "
        f"WHEN 'ARRAY' THEN array_to_string(list_transform(({j})::JSON[], lambda e: CASE WHEN json_type(e) = 'VARCHAR' "
        f"THEN json_extract_string(e, '$') ELSE CAST(e AS VARCHAR) END), ', ') ELSE CAST({j} AS VARCHAR) END"
    )


def flatten_endpoint_sql(endpoint: str) -> str:
    cols = []
    for out, key, default in FIELDS[endpoint]:
        path = f"'$.\"{key}\"'"
        cols.append(
            f"CASE WHEN json_exists(el, {path}) THEN {_text(f'json_extract(el, {path})')} ELSE '{default}' END AS \"{out}\""
        )
    return f"SELECT request_id, element_index, {', '.join(cols)} FROM ({_elements(f"endpoint = '{endpoint}'")})"


FLATTEN_CHARACTERS_SQL = flatten_endpoint_sql("characters")
FLATTEN_HOUSES_SQL = flatten_endpoint_sql("houses")
FLATTEN_SPELLS_SQL = flatten_endpoint_sql("spells")
FLATTEN_BOOKS_SQL = flatten_endpoint_sql("books")

JSON_FLATTEN_SQL = f"""
SELECT request_id, endpoint, element_index, k AS json_key,
       {_text("json_extract(el, '$.\"' || k || '\"')")} AS value
FROM (SELECT request_id, endpoint, element_index, el, unnest(json_keys(el)) AS k FROM ({_elements("true")}))
"""

_KNOWN = ", ".join(f"'{e}'" for e in ENDPOINTS)

API_FETCH_FAILURES_SQL = f"""
SELECT request_id, endpoint, status_code, reason FROM (
  SELECT request_id, endpoint, status_code,
         CASE WHEN endpoint IS NULL OR endpoint NOT IN ({_KNOWN}) THEN 'unknown_endpoint'
              WHEN status_code <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'no_body'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY' THEN 'invalid_json'
              WHEN json_array_length(body) = 0 THEN 'empty' END AS reason
  FROM api_payloads)
WHERE reason IS NOT NULL
"""

CSV_SINK_SQL = f"""
SELECT CAST(request_id AS VARCHAR) AS request_id, CAST(element_index AS VARCHAR) AS element_index,
       {", ".join(f"coalesce(\"{out}\", '') AS \"{out}\"" for out, _, _ in FIELDS["books"])}
FROM ({FLATTEN_BOOKS_SQL})
"""

API_CATALOGUE_EXPORT_SQL = f"""
WITH good AS (
  SELECT * FROM api_payloads WHERE {_GOOD} AND endpoint IN ({_KNOWN})
), latest AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT endpoint, CAST(json_array_length(body) AS BIGINT) AS rows FROM latest
"""
