"""DuckDB SQL equivalents of the `analysis` queries that have exact results."""

from wattbook.queries.shared_sql import METRICS, UTC, hours


def _local_time_sql(relation: str) -> str:
    return f"""(
        SELECT *, CAST(local_time AS DATE) AS local_day, CAST(hour(local_time) AS INTEGER) AS local_hour
        FROM (SELECT *, {UTC} + {hours("utc_offset_hours")} AS local_time FROM {relation} JOIN grid_regions USING (region))
    )"""


GENERATION_TOTALS = """
SELECT region, period_utc, count(*) AS fuel_count,
       CAST(coalesce(sum(generation_mwh) FILTER (generation_mwh > 0), 0) AS BIGINT) AS total_mwh,
       CAST(coalesce(sum(generation_mwh) FILTER (generation_mwh > 0 AND fueltype IN ('SUN', 'WND')), 0) AS BIGINT)
           AS renewable_mwh,
       CAST(coalesce(sum(-generation_mwh) FILTER (generation_mwh < 0), 0) AS BIGINT) AS clipped_mwh
FROM fuelmix_hourly
GROUP BY ALL
"""

FUEL_MIX_MONTHLY = f"""
WITH fuels AS (
    SELECT region, date_trunc('month', {UTC}) AS first_day, fueltype,
           CAST(sum(greatest(generation_mwh, 0)) AS BIGINT) AS gross_mwh,
           CAST(sum(greatest(-generation_mwh, 0)) AS BIGINT) AS drawn_mwh
    FROM fuelmix_hourly GROUP BY ALL
), months AS (
    SELECT region, first_day, nullif(sum(gross_mwh), 0) AS total FROM fuels GROUP BY ALL
)
SELECT region, strftime(first_day, '%Y-%m') AS month_utc, fueltype, gross_mwh, drawn_mwh,
       gross_mwh / total * 100 AS mix_pct, mix_pct - coalesce(gross_then, 0) / total_then * 100 AS mix_vs_yoy_pts
FROM fuels
JOIN months USING (region, first_day)
LEFT JOIN (SELECT region, first_day + INTERVAL 1 YEAR AS first_day, total AS total_then FROM months)
    USING (region, first_day)
LEFT JOIN (SELECT region, first_day + INTERVAL 1 YEAR AS first_day, fueltype, gross_mwh AS gross_then FROM fuels)
    USING (region, first_day, fueltype)
"""

FUEL_VOCABULARY = """
WITH fuels AS (
    SELECT region, fueltype, min(period_utc) AS first_hour, max(period_utc) AS last_hour, count(*) AS hours_reported
    FROM fuelmix_hourly GROUP BY ALL
)
SELECT region, fueltype, first_hour, last_hour, hours_reported,
       count(*) FILTER (period_utc BETWEEN first_hour AND last_hour) - hours_reported AS hours_missing,
       first_hour > min(period_utc) AS added_later
FROM fuels JOIN (SELECT DISTINCT region, period_utc FROM fuelmix_hourly) USING (region)
GROUP BY region, fueltype, first_hour, last_hour, hours_reported
"""

SEASONAL_PROFILE = f"""
WITH seasons AS (
    SELECT *, CASE WHEN month(local_day) IN (3, 4, 5) THEN 'spring' WHEN month(local_day) IN (6, 7, 8) THEN 'summer'
                   WHEN month(local_day) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season
    FROM {_local_time_sql("demand_hourly")}
)
SELECT region, season, local_hour, count(*) AS demand_hours, avg(demand_mwh) AS avg_demand_mwh,
       avg(demand_mwh) / nullif(any_value(season_mean), 0) AS relative_demand
FROM (SELECT *, avg(demand_mwh) OVER (PARTITION BY region, season) AS season_mean FROM seasons)
GROUP BY ALL
"""

PEAK_HOUR_DISTRIBUTION = f"""
WITH peaks AS (
    SELECT region, first(local_hour ORDER BY demand_mwh DESC, local_hour) AS local_hour, max(demand_mwh) AS peak
    FROM {_local_time_sql("demand_hourly")} GROUP BY region, local_day HAVING count(*) = 24
)
SELECT region, local_hour, count(*) AS peak_days, count(*) / sum(count(*)) OVER (PARTITION BY region) AS day_share,
       avg(peak) AS avg_peak_mwh
FROM peaks
GROUP BY region, local_hour
"""

DUCK_CURVE_DEPTH = f"""
SELECT region, local_day,
       first(local_hour ORDER BY net_load_mwh, local_hour) FILTER (local_hour <= 15) AS valley_hour,
       min(net_load_mwh) FILTER (local_hour <= 15) AS valley_mwh,
       first(local_hour ORDER BY net_load_mwh DESC, local_hour) FILTER (local_hour >= 16) AS evening_hour,
       max(net_load_mwh) FILTER (local_hour >= 16) AS evening_mwh,
       evening_mwh - valley_mwh AS depth_mwh,
       max(ramp_mwh_per_h) FILTER (local_hour >= 16) AS evening_ramp_mwh
FROM {_local_time_sql(METRICS)} WHERE local_hour BETWEEN 10 AND 21
GROUP BY region, local_day HAVING count(*) = 12
"""

STORAGE_CYCLES = f"""
SELECT region, fueltype, local_day, count(*) AS hours_reported,
       CAST(sum(greatest(-generation_mwh, 0)) AS BIGINT) AS charged_mwh,
       CAST(sum(greatest(generation_mwh, 0)) AS BIGINT) AS discharged_mwh,
       first(local_hour ORDER BY generation_mwh, local_hour) FILTER (generation_mwh < 0) AS charge_hour,
       first(local_hour ORDER BY generation_mwh DESC, local_hour) FILTER (generation_mwh > 0) AS discharge_hour
FROM {_local_time_sql("fuelmix_hourly")} WHERE fueltype = 'BAT'
GROUP BY ALL
"""
