"""DuckDB SQL reference implementations of the `reporting` queries.

Rounded means scale the integer sum before dividing, so that rounding ties (x.5) are represented exactly as doubles.
"""

from wattbook.queries.shared_sql import (
    DAY,
    HOURLY_ROWS,
    LISTED_REGIONS,
    METRICS,
    MONTH,
    PRESETS,
    SHARE_BASIS_POINTS,
    UTC,
    hours,
    window_end_sql,
)

_END = window_end_sql()
_MEAN_SHARE_STEPS = f"sum({SHARE_BASIS_POINTS}) / nullif(count(renewable_share), 0)"
_EXAMPLE_DAYS = f"{DAY} BETWEEN DATE '2024-10-20' AND DATE '2024-11-05'"
_FIRST_DASHBOARD_DAY = f"CAST(timezone('UTC', {_END} - {hours(90 * 24)}) AS DATE)"
_EXTREMES = """
    first(period_utc ORDER BY demand_mwh DESC, period_utc) AS peak_hour, max(demand_mwh) AS peak_mwh,
    first(period_utc ORDER BY net_load_mwh, period_utc) FILTER (net_load_mwh IS NOT NULL) AS belly_hour,
    min(net_load_mwh) AS belly_mwh, max(ramp_mwh_per_h) AS max_ramp_mwh
"""
_CURRENT_FIGURES = """
    this.avg_demand_mwh, this.avg_share_pct, this.peak_hour, this.peak_mwh, this.belly_hour, this.belly_mwh,
    this.max_ramp_mwh
"""


def answers_sql(hourly: str) -> str:
    return f"""
    WITH totals AS (
        SELECT region, region IN {LISTED_REGIONS} AS listed, count(renewable_share) > 0 AS has_share,
               round_even(sum({SHARE_BASIS_POINTS}) / nullif(count(renewable_share) * 10, 0), 0) / 10 AS avg_share_pct,
               round_even(max({SHARE_BASIS_POINTS}) / 10, 0) / 10 AS max_share_pct, {_EXTREMES}
        FROM {hourly} GROUP BY region
    )
    SELECT region, avg_share_pct, if(listed, peak_hour, NULL) AS peak_hour, if(listed, peak_mwh, NULL) AS peak_mwh,
           if(listed AND has_share, max_share_pct, NULL) AS max_share_pct,
           if(listed AND has_share, belly_mwh, NULL) AS min_net_load_mwh,
           if(listed AND has_share, max_ramp_mwh, NULL) AS max_ramp_mwh
    FROM totals WHERE listed OR has_share
    """


def window_stats_sql(hourly: str) -> str:
    return f"""
    WITH hourly AS MATERIALIZED (SELECT * FROM {hourly}),
    windows AS (
        SELECT preset, window_role, days,
               CASE window_role WHEN 'current' THEN 0 WHEN 'previous' THEN days ELSE 365 END AS days_back,
               {window_end_sql("hourly")} - {hours("24 * days_back")} AS ends
        FROM (SELECT *, unnest(['current', 'previous', 'year_ago']) AS window_role FROM {PRESETS})
        WHERE days IS NOT NULL OR window_role = 'current'
    )
    SELECT preset, window_role, region, count(*) AS demand_hours,
           round_even(sum(demand_mwh) * 10 / count(*), 0) / 10 AS avg_demand_mwh,
           round_even({_MEAN_SHARE_STEPS}, 0) / 100 AS avg_share_pct, {_EXTREMES}
    FROM hourly JOIN windows ON period_utc < ends AND (days IS NULL OR period_utc >= ends - {hours("days * 24")})
    WHERE region IN {LISTED_REGIONS}
    GROUP BY ALL
    """


def findings_sql(hourly: str) -> str:
    def demand_change_sql(baseline: str) -> str:
        return f"round_even((this.tenths - {baseline}.tenths) * 1000 / nullif({baseline}.tenths, 0), 0) / 10 + 0.0"

    def share_change_sql(baseline: str) -> str:
        return f"round_even((this.steps - {baseline}.steps) / 10, 0) / 10 + 0.0"

    return f"""
    WITH stats AS MATERIALIZED (
        SELECT *, round(avg_demand_mwh * 10) AS tenths, round(avg_share_pct * 100) AS steps
        FROM ({window_stats_sql(hourly)})
    )
    SELECT preset, region, {_CURRENT_FIGURES},
           {demand_change_sql("prev")} AS demand_vs_prev_pct, {demand_change_sql("yoy")} AS demand_vs_yoy_pct,
           {share_change_sql("prev")} AS share_vs_prev_pts, {share_change_sql("yoy")} AS share_vs_yoy_pts
    FROM (FROM stats WHERE window_role = 'current') this
    LEFT JOIN (FROM stats WHERE window_role = 'previous') prev USING (preset, region)
    LEFT JOIN (FROM stats WHERE window_role = 'year_ago') yoy USING (preset, region)
    """


PRESET_WINDOW_STATS = window_stats_sql(HOURLY_ROWS)
PRESET_FINDINGS = findings_sql(HOURLY_ROWS)

QUESTION_ANSWERS = answers_sql(HOURLY_ROWS)

CUSTOM_FINDINGS = f"""
WITH stats AS MATERIALIZED (
    SELECT back, region, avg(demand_mwh) AS avg_demand_mwh, {_MEAN_SHARE_STEPS} / 100 AS avg_share_pct, {_EXTREMES}
    FROM {HOURLY_ROWS} JOIN (VALUES (0), (17), (365)) shifts(back) ON back + {_EXAMPLE_DAYS}
    GROUP BY ALL
)
SELECT region, {_CURRENT_FIGURES},
       (this.avg_demand_mwh - prev.avg_demand_mwh) / nullif(prev.avg_demand_mwh, 0) * 100 AS demand_vs_prev_pct,
       (this.avg_demand_mwh - yoy.avg_demand_mwh) / nullif(yoy.avg_demand_mwh, 0) * 100 AS demand_vs_yoy_pct,
       this.avg_share_pct - prev.avg_share_pct AS share_vs_prev_pts,
       this.avg_share_pct - yoy.avg_share_pct AS share_vs_yoy_pts
FROM grid_regions
LEFT JOIN (FROM stats WHERE back = 0) this USING (region)
LEFT JOIN (FROM stats WHERE back = 17) prev USING (region)
LEFT JOIN (FROM stats WHERE back = 365) yoy USING (region)
"""

DAILY_SERIES = f"""
SELECT region, {DAY} AS day_utc, CAST(round_even(sum(demand_mwh) / count(*), 0) AS BIGINT) AS avg_demand_mwh,
       round_even({_MEAN_SHARE_STEPS}, 0) / 100 AS avg_share_pct
FROM {HOURLY_ROWS} WHERE region IN {LISTED_REGIONS}
GROUP BY ALL
"""

ALIGNED_DAILY_AXIS = f"""
WITH daily AS MATERIALIZED ({DAILY_SERIES}),
grid AS (
    SELECT region, unnest((SELECT list(DISTINCT day_utc) FROM daily WHERE day_utc >= {_FIRST_DASHBOARD_DAY})) AS day_utc
    FROM (SELECT DISTINCT region FROM daily)
)
SELECT region, day_utc, CAST(dense_rank() OVER (ORDER BY day_utc) - 1 AS INTEGER) AS day_index,
       avg_demand_mwh, avg_share_pct
FROM grid LEFT JOIN daily USING (region, day_utc)
"""

EXPORT_DAILY_CSV = f"""
SELECT region, day_utc AS day, avg_demand_mwh, avg_share_pct AS avg_renewable_share_pct
FROM ({DAILY_SERIES}) WHERE day_utc >= {_FIRST_DASHBOARD_DAY}
"""

HOURLY_RECENT = f"""
SELECT region, strftime({UTC}, '%Y-%m-%dT%H') AS hour_utc, demand_mwh, net_load_mwh
FROM {HOURLY_ROWS} WHERE region IN {LISTED_REGIONS} AND period_utc >= {_END} - {hours(30 * 24)}
"""

DUCK_DAY = f"""
SELECT region, CAST(hour({UTC}) AS INTEGER) AS hour_of_day, {DAY} AS day_utc, demand_mwh, net_load_mwh
FROM {HOURLY_ROWS} WHERE region IN {LISTED_REGIONS} AND period_utc >= {_END} - {hours(30 * 24)}
QUALIFY day_utc = max(day_utc) OVER (PARTITION BY region)
"""

LATEST_SERIES = f"""
WITH newest AS (SELECT DISTINCT period_utc FROM {METRICS} ORDER BY period_utc DESC LIMIT 25)
SELECT region, period_utc, demand_mwh, {SHARE_BASIS_POINTS} / 100 AS share_pct, net_load_mwh
FROM (SELECT region, unnest((SELECT list(period_utc) FROM newest)) AS period_utc FROM grid_regions)
LEFT JOIN {HOURLY_ROWS} USING (region, period_utc)
"""

HOURLY_PROFILE = f"""
WITH means AS (
    SELECT preset, region, hour({UTC}) AS hour_of_day, round_even(sum(demand_mwh) / count(*), 0) AS mean
    FROM (SELECT *, {_END} AS ends FROM demand_hourly)
    JOIN {PRESETS} ON days IS NULL OR period_utc >= ends - {hours("days * 24")}
    WHERE region IN {LISTED_REGIONS} GROUP BY ALL
)
SELECT preset, region, CAST(hour_of_day AS INTEGER) AS hour_of_day, CAST(coalesce(mean, 0) AS BIGINT) AS avg_demand_mwh
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT preset, region FROM means))
LEFT JOIN means USING (preset, region, hour_of_day)
"""

PROFILE_PIVOT = f"""
SELECT region, {", ".join(f"avg(demand_mwh) FILTER (hour({UTC}) = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM demand_hourly WHERE region IN {LISTED_REGIONS} AND period_utc >= {_END} - {hours(90 * 24)}
GROUP BY region
"""

TREND_BUCKETS = f"""
WITH windows AS (
    SELECT preset, coalesce({_END} - {hours("days * 24")}, (SELECT min(period_utc) FROM demand_hourly)) AS starts
    FROM {PRESETS}
), grains AS (
    SELECT *, if(floor((epoch({_END}) - epoch(starts)) / 86400) <= 120, 'day', 'week') AS grain FROM windows
)
SELECT preset, region, CAST(date_trunc(grain, {UTC}) AS DATE) AS bucket_start, grain,
       avg(demand_mwh) AS avg_demand_mwh, {_MEAN_SHARE_STEPS} / 100 AS avg_share_pct
FROM {HOURLY_ROWS} JOIN grains ON period_utc >= starts
WHERE region IN {LISTED_REGIONS}
GROUP BY ALL
"""

DAY_MAX_RAMP = f"""
SELECT region, {DAY} AS day_utc, count(ramp_mwh_per_h) AS ramp_hours, max(ramp_mwh_per_h) AS max_ramp_mwh,
       first(period_utc ORDER BY ramp_mwh_per_h DESC, period_utc) FILTER (ramp_mwh_per_h IS NOT NULL) AS max_ramp_hour
FROM {METRICS}
GROUP BY ALL
"""

MONTHLY_DEMAND = f"""(
    SELECT region, {MONTH} AS month_utc, CAST(round(sum(demand_mwh) / count(*)) AS BIGINT) AS avg_demand_mwh,
           count(*) AS demand_hours
    FROM demand_hourly GROUP BY ALL
)"""

TOP_MONTH = f"""
SELECT * FROM {MONTHLY_DEMAND}
QUALIFY row_number() OVER (PARTITION BY region ORDER BY avg_demand_mwh DESC, month_utc) = 1
"""

MONTH_SHARE = f"""
WITH months AS (
    SELECT region, date_trunc('month', {UTC}) AS first_day, count(renewable_share) AS share_hours,
           round(sum({SHARE_BASIS_POINTS}) / nullif(count(renewable_share) * 10, 0)) AS tenths
    FROM {METRICS} GROUP BY ALL
)
SELECT this.region, strftime(this.first_day, '%Y-%m') AS month_utc, this.share_hours, this.tenths / 10 AS avg_share_pct,
       (this.tenths - earlier.tenths) / 10 AS share_vs_yoy_pts
FROM months this
LEFT JOIN months earlier ON earlier.region = this.region AND earlier.first_day = this.first_day - INTERVAL 1 YEAR
"""

EXPORT_SLICE_CSV = f"""
SELECT region, period_utc, demand_mwh, coalesce(quality_flags, '') AS quality_flags,
       renewable_share, net_load_mwh, ramp_mwh_per_h
FROM {HOURLY_ROWS} WHERE region IN {LISTED_REGIONS} AND {_EXAMPLE_DAYS}
"""
