"""DuckDB SQL equivalents of the `jobs` queries."""

from wattbook.queries.reporting_sql import (
    DAILY_SERIES,
    HOURLY_PROFILE,
    HOURLY_RECENT,
    MONTHLY_DEMAND,
    PRESET_FINDINGS,
    QUESTION_ANSWERS,
    answers_sql,
    findings_sql,
)
from wattbook.queries.shared_sql import (
    ELEMENTS,
    LATEST_FEED_READINGS,
    FILE_REJECTS,
    LATEST_FILE_READINGS,
    FLAGS,
    INCREMENTAL_END,
    INCREMENTAL_START,
    METRICS,
    MONTH,
    STORED_ROWS,
    validate_rows_sql,
    demand_sql,
    fuelmix_sql,
    hours,
    merged,
    metrics_sql,
    requested_rows_sql,
    deduplicate_readings_sql,
)


def _merged_hourly_sql(incoming: str) -> str:
    return f"""(
        WITH refreshed AS MATERIALIZED {merged(incoming)}
        SELECT * FROM ({demand_sql("refreshed")}) LEFT JOIN ({metrics_sql("refreshed")}) USING (region, period_utc)
    )"""


_NEW_REJECTS = f"""(
    SELECT fetched_at, raw, min(dataset) AS dataset, first(error ORDER BY dataset) AS error
    FROM {FILE_REJECTS} ANTI JOIN quarantine USING (fetched_at, raw)
    GROUP BY fetched_at, raw
)"""

TRANSFORM_DEMAND = demand_sql(merged(LATEST_FILE_READINGS), "written")
TRANSFORM_FUELMIX = fuelmix_sql(merged(LATEST_FILE_READINGS), "written")

TRANSFORM_REPLAY = f"""
SELECT pass_no, 'transform_' || dataset AS stage,
       coalesce(received, 0) AS rows_received, coalesce(keys, 0) AS rows_valid,
       if(pass_no = 1, coalesce(unseen, 0), 0) AS rows_quarantined,
       if(pass_no = 1, coalesce(writes, 0), 0) AS rows_upserted
FROM (VALUES (1, 'demand'), (1, 'fuelmix'), (2, 'demand'), (2, 'fuelmix')) passes(pass_no, dataset)
LEFT JOIN (SELECT dataset, count(*) AS received FROM {ELEMENTS} GROUP BY dataset) USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS unseen FROM {_NEW_REJECTS} GROUP BY dataset) USING (dataset)
LEFT JOIN (
    SELECT dataset, count(*) FILTER (action <> 'untouched') AS keys, count(*) FILTER (written) AS writes
    FROM {merged(LATEST_FILE_READINGS)} GROUP BY dataset
) USING (dataset)
"""

QUARANTINE_APPEND = f"""
SELECT fetched_at, raw, run_id, false AS is_new, error FROM quarantine
UNION ALL
SELECT fetched_at, raw, 'current-run', true, error FROM {_NEW_REJECTS}
"""

FLAG_REPAIR = f"""
SELECT dataset, region, period_utc, kind, mwh, quality_flags AS old_flags, {FLAGS} AS new_flags, fetched_at
FROM {STORED_ROWS} WHERE old_flags <> new_flags
"""

DERIVE_METRICS = metrics_sql(STORED_ROWS)
REBUILD_FROM_BRONZE = metrics_sql(LATEST_FILE_READINGS)
MONTH_BACKFILL = metrics_sql(
    deduplicate_readings_sql(
        validate_rows_sql(requested_rows_sql("'2023-10-01T00'", "'2024-11-01T00'"))
    )
)

PUBLISH_REPORT = f"""
SELECT mart, region, count(*) AS entries, CAST(sum(mwh) AS BIGINT) AS demand_sum_mwh
FROM (
    SELECT 'findings' AS mart, region, peak_mwh AS mwh FROM ({PRESET_FINDINGS})
    UNION ALL SELECT 'daily', region, avg_demand_mwh FROM ({DAILY_SERIES})
    UNION ALL SELECT 'hourly', region, demand_mwh FROM ({HOURLY_RECENT})
    UNION ALL SELECT 'profile', region, avg_demand_mwh FROM ({HOURLY_PROFILE})
)
GROUP BY ALL
"""

SCHEDULED_REFRESH = findings_sql(
    _merged_hourly_sql(
        deduplicate_readings_sql(
            validate_rows_sql(requested_rows_sql(INCREMENTAL_START, INCREMENTAL_END))
        )
    )
)

ANSWERS_FROM_STORE = f"""
SELECT 'derived' AS state, * FROM ({QUESTION_ANSWERS})
UNION ALL
SELECT 'merged', * FROM ({answers_sql(_merged_hourly_sql(LATEST_FEED_READINGS))})
"""

INCREMENTAL_DERIVE = f"""
WITH loaded AS MATERIALIZED {merged(LATEST_FILE_READINGS)},
revalued AS (
    SELECT period_utc + {hours("step")} AS period_utc
    FROM loaded ANTI JOIN {STORED_ROWS} USING (dataset, region, period_utc, kind, mwh), (VALUES (0), (1)) steps(step)
)
SELECT *, {MONTH} IN (SELECT {MONTH} FROM revalued) AS recomputed FROM ({metrics_sql("loaded")})
"""

_OCTOBER_FUELS = f"""(FROM {requested_rows_sql("'2024-10-01T00'", "'2024-11-01T00'")} WHERE dataset = 'fuelmix')"""
DATASET_WINDOW_LOAD = f"SELECT * EXCLUDE (action) FROM {merged(deduplicate_readings_sql(validate_rows_sql(_OCTOBER_FUELS)))}"

BUSIEST_MONTHS = f"""
SELECT region, month_utc, avg_demand_mwh, wind_mwh, max_share
FROM {MONTHLY_DEMAND}
LEFT JOIN (
    SELECT region, {MONTH} AS month_utc, CAST(sum(generation_mwh) AS BIGINT) AS wind_mwh
    FROM fuelmix_hourly WHERE fueltype = 'WND' GROUP BY ALL
) USING (region, month_utc)
LEFT JOIN (SELECT region, {MONTH} AS month_utc, max(renewable_share) AS max_share FROM {METRICS} GROUP BY ALL)
    USING (region, month_utc)
ORDER BY avg_demand_mwh DESC, region, month_utc
LIMIT 200
"""

GAP_REPAIR = f"""
WITH missing AS MATERIALIZED (
    SELECT dataset, region, period_utc + {hours(1)} AS gap_start,
           unnest(range(gap_start, next_held, {hours(1)})) AS missing_hour
    FROM (
        SELECT *, lead(period_utc) OVER (PARTITION BY dataset, region ORDER BY period_utc) AS next_held
        FROM (SELECT DISTINCT dataset, region, period_utc FROM {STORED_ROWS})
    )
), gap_hours AS (
    SELECT dataset, region, gap_start, missing_hour AS period_utc FROM missing
), inserted AS MATERIALIZED (
    FROM {LATEST_FEED_READINGS} SEMI JOIN gap_hours USING (dataset, region, period_utc)
), judged AS (
    SELECT *, if(added IS NULL, 'refetch', 'filled') AS status,
           row_number() OVER (PARTITION BY dataset, region, gap_start, status ORDER BY period_utc) AS place,
           CASE WHEN bool_and(added IS NULL) OVER gap THEN 'unchanged'
                WHEN bool_or(added IS NULL) OVER gap THEN 'narrowed' ELSE 'closed' END AS gap_outcome
    FROM gap_hours
    LEFT JOIN (SELECT dataset, region, period_utc, count(*) AS added FROM inserted GROUP BY ALL)
        USING (dataset, region, period_utc)
    LEFT JOIN ({metrics_sql(f"(FROM {STORED_ROWS} UNION ALL FROM inserted)")}) USING (region, period_utc)
    WINDOW gap AS (PARTITION BY dataset, region, gap_start)
)
SELECT dataset, region, min(period_utc) AS first_hour, max(period_utc) AS last_hour, count(*) AS hour_count, status,
       CAST(coalesce(sum(added), 0) AS BIGINT) AS rows_inserted, count(net_load_mwh) AS metric_hours,
       gap_start, gap_outcome
FROM judged
GROUP BY dataset, region, gap_start, gap_outcome, status, period_utc - {hours("place")}
"""
