"""DuckDB SQL reference implementations of the `quality` queries."""

from wattbook.queries.shared_sql import (
    VALIDATED_ELEMENTS,
    DOCUMENTS,
    LATEST_FEED_READINGS,
    FILE_ORDER,
    FILE_REJECTS,
    LATEST_FILE_READINGS,
    METRICS,
    STORED_ROWS,
    hours,
    json_text_sql,
    merged,
    parse_hour_sql,
)

COVERAGE = """
SELECT min(period_utc) AS first_hour, max(period_utc) AS last_hour, count(DISTINCT period_utc) AS hours_held
FROM demand_hourly
"""

COVERAGE_GAPS = f"""
WITH neighbours AS (
    SELECT *, lead(period_utc) OVER (PARTITION BY dataset, region ORDER BY period_utc) AS next_held
    FROM (SELECT DISTINCT dataset, region, period_utc FROM {STORED_ROWS})
)
SELECT dataset, region, period_utc + {hours(1)} AS gap_start, next_held - {hours(1)} AS gap_end,
       CAST((epoch(next_held) - epoch(period_utc)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM neighbours WHERE missing_hours > 0
"""

GAP_RECOVERY = f"""
SELECT gaps.*, count(DISTINCT period_utc) AS recoverable_hours, recoverable_hours = missing_hours AS closes
FROM ({COVERAGE_GAPS}) gaps
LEFT JOIN {LATEST_FEED_READINGS} waiting
    ON waiting.dataset = gaps.dataset AND waiting.region = gaps.region AND period_utc BETWEEN gap_start AND gap_end
GROUP BY gaps.dataset, gaps.region, gap_start, gap_end, missing_hours
"""

REGION_FRESHNESS = f"""
WITH newest AS (
    SELECT region, dataset, max(period_utc) AS newest_hour, max(fetched_at) AS newest_fetch,
           CAST(((SELECT epoch(max(period_utc)) FROM demand_hourly) - epoch(max(period_utc))) / 3600 AS BIGINT)
               AS hours_behind
    FROM (SELECT region, unnest(['demand', 'fuelmix']) AS dataset FROM grid_regions)
    LEFT JOIN {STORED_ROWS} USING (region, dataset)
    GROUP BY region, dataset
)
SELECT *, coalesce(hours_behind > 48, true) AS outside_overlap FROM newest
"""

REGION_LABELS = f"""
SELECT region, place_name IS NOT NULL AS listed, place_name, operator_name, coalesce(demand_hours, 0) AS demand_hours,
       coalesce(fuel_hours, 0) AS fuel_hours, coalesce(matched_hours, 0) AS matched_hours
FROM grid_regions
FULL JOIN (SELECT region, count(*) AS demand_hours FROM demand_hourly GROUP BY region) USING (region)
FULL JOIN (SELECT region, count(DISTINCT period_utc) AS fuel_hours FROM fuelmix_hourly GROUP BY region) USING (region)
LEFT JOIN (SELECT region, count(*) AS matched_hours FROM {METRICS} GROUP BY region) USING (region)
"""

QUALITY_SUMMARY = f"""
SELECT 'flag' AS kind, quality_flags AS label, count(*) AS row_count
FROM {STORED_ROWS} WHERE quality_flags <> '' GROUP BY quality_flags
UNION ALL
SELECT 'quarantine', 'total', count(*) FROM quarantine
"""

RECENT_RUNS = """
SELECT run_id, stage, recency, recency <= 12 AS in_report, * EXCLUDE (run_id, stage, recency)
FROM (SELECT *, CAST(row_number() OVER (ORDER BY started_at DESC, run_id, stage) AS INTEGER) AS recency FROM run_ledger)
WHERE recency <= 30
"""

QUARANTINE_PER_DAY = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day_utc, CAST(sum(rows_quarantined) AS BIGINT) AS rows_quarantined
FROM run_ledger WHERE stage LIKE 'transform%'
GROUP BY ALL
"""

QUARANTINE_SPIKES = """
SELECT run_id, stage, started_at, git_sha, rows_quarantined,
       rows_quarantined / nullif(rows_received, 0) AS rate,
       sum(rows_quarantined) OVER week_before / nullif(sum(rows_received) OVER week_before, 0) AS usual_rate
FROM run_ledger WHERE stage LIKE 'transform%'
WINDOW week_before AS (
    PARTITION BY stage ORDER BY floor(epoch(started_at) / 86400) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY rows_quarantined >= 10 AND rate > 3 * usual_rate
"""

QUARANTINE_REASONS = """
SELECT field_name, count(*) AS rejects, count(DISTINCT run_id) AS runs,
       count(*) / (SELECT count(*) FROM quarantine) AS reject_share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS reason_rank
FROM (
    SELECT DISTINCT run_id, fetched_at, raw, split_part(unnest(string_split(error, '; ')), ':', 1) AS field_name
    FROM quarantine
)
GROUP BY field_name
"""

LEDGER_BY_COMMIT = """
SELECT git_sha, stage, count(*) AS runs, min(started_at) AS first_started_at,
       CAST(sum(rows_received) AS BIGINT) AS rows_received, CAST(sum(rows_quarantined) AS BIGINT) AS rows_quarantined,
       CAST(sum(rows_upserted) AS BIGINT) AS rows_upserted, CAST(sum(api_calls) AS BIGINT) AS api_calls,
       sum(rows_quarantined) / nullif(sum(rows_received), 0) AS quarantine_rate,
       count(*) FILTER (rows_valid > 0 AND rows_upserted = 0) AS replay_runs,
       avg(runtime_seconds) AS avg_runtime_seconds
FROM run_ledger
GROUP BY git_sha, stage
"""

STOPPED_RUNS = """
SELECT run_id, coalesce(stages, 0) AS stages_logged, CAST(coalesce(logged, 0) AS BIGINT) AS ledger_quarantined,
       coalesce(held, 0) AS stored_quarantined
FROM (
    SELECT run_id, count(*) AS stages, sum(rows_quarantined) AS logged
    FROM run_ledger WHERE stage IN ('transform_demand', 'transform_fuelmix') GROUP BY run_id
)
FULL JOIN (SELECT run_id, count(*) AS held FROM quarantine GROUP BY run_id) USING (run_id)
WHERE stages_logged < 2 OR ledger_quarantined <> stored_quarantined
"""

LANDING_AUDIT = f"""
WITH ranked AS (
    SELECT file_name, dataset, respondent AS region, period_utc, kind, row_number() OVER (
        PARTITION BY dataset, respondent, period_utc, kind ORDER BY fetched_at DESC, {FILE_ORDER}) AS place
    FROM {VALIDATED_ELEMENTS} WHERE len(problems) = 0
), fates AS (
    SELECT file_name, if(place > 1 OR action = 'stale', 'superseded', if(written, 'pending', 'stored')) AS fate
    FROM ranked JOIN {merged(LATEST_FILE_READINGS)} USING (dataset, region, period_utc, kind)
    UNION ALL
    SELECT file_name, if(run_id IS NULL, 'unseen', 'quarantined')
    FROM {FILE_REJECTS} LEFT JOIN quarantine USING (fetched_at, raw)
)
SELECT file_name, dataset, verdict, count(*) FILTER (fate = 'stored') AS rows_stored,
       count(*) FILTER (fate = 'superseded') AS rows_superseded, count(*) FILTER (fate = 'pending') AS rows_pending,
       count(*) FILTER (fate = 'quarantined') AS rows_quarantined, count(*) FILTER (fate = 'unseen') AS rejects_pending,
       rows_pending = 0 AND rejects_pending = 0 AS absorbed
FROM {DOCUMENTS} LEFT JOIN fates USING (file_name)
GROUP BY file_name, dataset, verdict
"""

QUARANTINE_OUTCOMES = f"""
WITH fields AS (
    SELECT fetched_at, raw, {json_text_sql("'/respondent'")} AS region, {json_text_sql("'/period'")} AS period,
           {json_text_sql("'/fueltype'")} AS fuel, {json_text_sql("'/type'")} AS series
    FROM (SELECT *, CAST(CASE WHEN json_valid(raw) THEN raw END AS JSON) AS element FROM quarantine)
), keyed AS (
    SELECT fetched_at, raw, if(fuel <> '', 'fuelmix', 'demand') AS dataset, region,
           {parse_hour_sql("period")} AS period_utc, if(fuel <> '', fuel, series) AS kind
    FROM fields WHERE region <> '' AND period_utc IS NOT NULL AND (fuel <> '' OR series = 'D')
)
SELECT quarantine.fetched_at, raw, run_id,
       CASE WHEN dataset IS NULL THEN 'no_key' WHEN mwh IS NULL THEN 'missing'
            WHEN held.fetched_at < quarantine.fetched_at THEN 'stale' ELSE 'replaced' END AS outcome,
       dataset, region, period_utc, kind, mwh AS stored_mwh, held.fetched_at AS stored_fetched_at
FROM quarantine LEFT JOIN keyed USING (fetched_at, raw)
LEFT JOIN {STORED_ROWS} held USING (dataset, region, period_utc, kind)
"""
