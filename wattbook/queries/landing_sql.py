"""DuckDB SQL reference implementations of the `landing` queries."""

from wattbook.queries.shared_sql import (
    VALIDATED_ELEMENTS,
    FILE_REJECTS,
    INCREMENTAL_END,
    INCREMENTAL_START,
    json_number_text_sql,
    requested_rows_sql,
    parse_integer_sql,
)

_WIRE_COLUMNS = "dataset, row_id, fetched_at, period, respondent, kind, value"

ENVELOPE_GATE = f"""
WITH parsed AS (
    SELECT run_id, dataset, page_no, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS page
    FROM (SELECT DISTINCT * FROM api_pages)
), envelopes AS (
    SELECT *, {json_number_text_sql("json_extract(page, '$.response.total')")} AS total_text,
           CASE WHEN json_type(page, '$.response.data') = 'ARRAY'
                THEN json_type(page, '$.response.data[*]') END AS types
    FROM parsed
), verdicts AS (
    SELECT run_id, dataset, page_no,
           {parse_integer_sql("total_text")} IS NOT NULL AS total_ok,
           coalesce(len(list_filter(types, lambda found: found <> 'OBJECT')) = 0, false) AS data_ok,
           total_ok AND data_ok AS passed,
           CASE WHEN passed THEN {parse_integer_sql("total_text")} END AS total,
           CASE WHEN passed THEN len(types) END AS row_count
    FROM envelopes
)
SELECT *, CAST((
    SELECT coalesce(sum(earlier.row_count), 0) FROM verdicts earlier
    WHERE earlier.run_id = this.run_id AND earlier.dataset = this.dataset AND earlier.page_no < this.page_no
) AS BIGINT) AS row_offset
FROM verdicts this
"""

PAGE_COMPLETENESS = f"""
SELECT run_id, dataset, count(*) AS pages, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_received,
       last(total ORDER BY page_no) FILTER (passed) AS expected_rows,
       CASE WHEN bool_or(NOT passed) THEN 'aborted'
            WHEN bool_or(row_count = 0 OR row_offset + row_count >= total) THEN 'complete'
            ELSE 'partial' END AS status
FROM ({ENVELOPE_GATE})
GROUP BY run_id, dataset
"""

INGEST_PAGES = f"""
SELECT run_id, CASE WHEN bool_or(status <> 'complete') THEN 'ingest_failed' ELSE 'ingest' END AS stage,
       CAST(coalesce(sum(pages) FILTER (status <> 'aborted'), 0) AS BIGINT) AS pages_landed,
       CAST(coalesce(sum(rows_received) FILTER (status <> 'aborted'), 0) AS BIGINT) AS rows_received,
       CAST(any_value(spent) AS BIGINT) AS api_calls
FROM ({PAGE_COMPLETENESS})
JOIN (SELECT run_id, sum(attempts) AS spent FROM (SELECT DISTINCT * FROM api_pages) GROUP BY run_id) USING (run_id)
GROUP BY run_id
"""

BRONZE_REJECTS = (
    f"SELECT file_name, row_index, dataset, fetched_at, raw, reason FROM {FILE_REJECTS}"
)

SOURCE_WINDOW_SCAN = f"""SELECT {_WIRE_COLUMNS} FROM {requested_rows_sql("'2024-10-01T00'", "'2024-11-01T00'")}"""

INCREMENTAL_SLICE = f"""
SELECT {_WIRE_COLUMNS}, {INCREMENTAL_START} AS window_start, {INCREMENTAL_END} AS window_end
FROM {requested_rows_sql(INCREMENTAL_START, INCREMENTAL_END)}
"""

FIELD_DRIFT = f"""
WITH RECURSIVE elements AS MATERIALIZED (
    SELECT dataset, file_name, fetched_at, len(problems) > 0 AS rejected, element,
           ['/period', '/respondent', '/value', '/value-units', if(dataset = 'demand', '/type', '/fueltype')] AS needed
    FROM {VALIDATED_ELEMENTS}
), fields AS (
    SELECT * EXCLUDE (element), '' AS field_path, element AS item FROM elements
    UNION ALL
    SELECT * EXCLUDE (step) REPLACE (field_path || step AS field_path, json_extract(item, step) AS item)
    FROM (SELECT *, '/' || replace(replace(unnest(json_keys(item)), '~', '~0'), '/', '~1') AS step FROM fields)
), typed AS (
    SELECT * EXCLUDE (item),
           CASE WHEN json_type(item) = 'VARCHAR' THEN 'string'
                WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(item), 'null')) END AS json_type
    FROM fields
    UNION ALL
    SELECT * EXCLUDE (element), 'absent' FROM (SELECT *, unnest(needed) AS field_path FROM elements)
    WHERE json_type(element) = 'OBJECT' AND NOT json_exists(element, field_path)
)
SELECT dataset, field_path, json_type, count(*) AS elements, count(*) FILTER (rejected) AS rejected,
       count(DISTINCT file_name) AS files, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       NOT list_contains(any_value(needed) || ['', '/value_units'], field_path) AS dropped
FROM typed
GROUP BY dataset, field_path, json_type
"""
