"""DuckDB SQL equivalents of the `conversion` queries."""

from wattbook.queries.shared_sql import (
    VALIDATED_ELEMENTS,
    VALIDATED_FEEDS,
    LATEST_FEED_READINGS,
    FILE_ORDER,
    METRICS,
    STORED_ROWS,
    demand_sql,
    fuelmix_sql,
    merged,
    metrics_sql,
    parse_hour_sql,
)

VALIDATE_DEMAND = f"""
SELECT row_id, fetched_at, period, respondent, kind AS type, value, value_units, failed_fields, error
FROM {VALIDATED_FEEDS} WHERE dataset = 'demand' AND len(problems) > 0
"""

VALIDATE_FUELMIX = f"""
SELECT row_id, fetched_at, period, respondent, kind AS fueltype, value, value_units, failed_fields, error
FROM {VALIDATED_FEEDS} WHERE dataset = 'fuelmix' AND len(problems) > 0
"""

CONVERT_DEMAND = demand_sql(LATEST_FEED_READINGS)
CONVERT_FUELMIX = fuelmix_sql(LATEST_FEED_READINGS)
UPSERT_DEMAND = demand_sql(merged(LATEST_FEED_READINGS), "action")
UPSERT_FUELMIX = fuelmix_sql(merged(LATEST_FEED_READINGS), "action")

REVISION_IMPACT = f"""
SELECT region, period_utc, revised.renewable_share, revised.net_load_mwh, revised.ramp_mwh_per_h,
       CASE WHEN earlier.net_load_mwh IS NULL THEN 'added' ELSE 'changed' END AS impact,
       earlier.renewable_share AS old_renewable_share, earlier.net_load_mwh AS old_net_load_mwh,
       earlier.ramp_mwh_per_h AS old_ramp_mwh_per_h
FROM ({metrics_sql(merged(LATEST_FEED_READINGS))}) revised LEFT JOIN {METRICS} earlier USING (region, period_utc)
WHERE revised.renewable_share IS DISTINCT FROM earlier.renewable_share
   OR revised.net_load_mwh IS DISTINCT FROM earlier.net_load_mwh
   OR revised.ramp_mwh_per_h IS DISTINCT FROM earlier.ramp_mwh_per_h
"""

REVISION_LAG = f"""
WITH versions AS (
    SELECT * FROM {VALIDATED_FEEDS} WHERE len(problems) = 0
    QUALIFY row_number() OVER (PARTITION BY dataset, respondent, period_utc, kind, fetched_at ORDER BY row_id DESC) = 1
), refetches AS (
    SELECT dataset,
           abs(mwh - lag(mwh) OVER (PARTITION BY dataset, respondent, period_utc, kind ORDER BY fetched_at)) AS change,
           (epoch({parse_hour_sql("left(fetched_at, 13)")}) - epoch(period_utc)) / 3600 AS age
    FROM versions
    QUALIFY change IS NOT NULL
)
SELECT dataset,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 48 THEN 'later' WHEN age > 24 THEN 'within_48h'
            ELSE 'within_24h' END AS age_band,
       count(*) AS refetches, count(*) FILTER (change <> 0) AS revisions, max(change) AS max_change_mwh
FROM refetches
GROUP BY ALL
"""

TRACE_TO_BRONZE = f"""
SELECT dataset, region, period_utc, kind, file_name, row_index, held.mwh AS stored_mwh, original.mwh AS bronze_mwh,
       held.mwh = original.mwh AS matches
FROM {STORED_ROWS} held
JOIN (SELECT *, respondent AS region FROM {VALIDATED_ELEMENTS} WHERE len(problems) = 0) original
    USING (dataset, region, period_utc, kind, fetched_at)
QUALIFY row_number() OVER (PARTITION BY dataset, region, period_utc, kind ORDER BY {FILE_ORDER}) = 1
"""

REVISION_HISTORY = f"""
WITH versions AS (
    SELECT dataset, respondent AS region, period_utc, kind, fetched_at, arg_max(mwh, row_id) AS mwh
    FROM {VALIDATED_FEEDS} WHERE len(problems) = 0 GROUP BY ALL
), compared AS (
    SELECT *, mwh IS DISTINCT FROM lag(mwh) OVER (
        PARTITION BY dataset, region, period_utc, kind ORDER BY fetched_at) AS differs
    FROM versions
), numbered AS (
    SELECT *, CAST(count(*) FILTER (differs) OVER (
        PARTITION BY dataset, region, period_utc, kind ORDER BY fetched_at) AS INTEGER) AS version_no
    FROM compared
)
SELECT dataset, region, period_utc, kind, version_no, mwh, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY dataset, region, period_utc, kind ORDER BY version_no) AS valid_to,
       count(*) AS fetches
FROM numbered GROUP BY dataset, region, period_utc, kind, version_no, mwh
"""
