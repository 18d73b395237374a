"""Business rule constants, used as parameter defaults by the functions that apply them."""

from datetime import timedelta

# Fuel codes that count as renewable (solar, wind), and those whose negative output means charging.
RENEWABLE_FUELS = ("SUN", "WND")
STORAGE_FUELS = ("BAT",)

# The source's series code for demand.
DEMAND_KIND = "D"

# Hourly values beyond this threshold are almost certainly unit errors. They are flagged, never dropped.
EXTREME_MWH = 1_000_000

# The source revises about the last two days, so incremental loads overlap by that much. The initial load covers a week.
REVISION_LOOKBACK = timedelta(hours=48)
INITIAL_LOAD_LOOKBACK = timedelta(days=7)

# A backfill covers a year plus one month, so that every month has a year-over-year baseline.
BACKFILL_MONTHS = 13

# Report window lengths in days; "all" has no lower bound. A year is always 365 days.
PRESET_DAYS = {"7d": 7, "30d": 30, "90d": 90, "6m": 182, "12m": 365, "all": None}
YEAR = timedelta(days=365)

# Trends use daily granularity up to this many days, and weekly granularity for longer windows.
DAILY_TREND_MAX_DAYS = 120

# Default lookback windows for the dashboard, the hourly explorer and the live chart.
DASHBOARD_DAYS = 90
RECENT_DAYS = 30
LIVE_HOURS = 25

# A transform raises an alert when it quarantines at least ALERT_MIN_ROWS rows and its quarantine rate exceeds
# ALERT_RATE_FACTOR times the rate over the preceding ALERT_BASELINE_DAYS days.
ALERT_MIN_ROWS = 10
ALERT_RATE_FACTOR = 3
ALERT_BASELINE_DAYS = 7

# The forecast treats a day-over-day log change in demand beyond this threshold (about 50%) as a meter error.
MAX_PLAUSIBLE_LOG_CHANGE = 0.4

# Hourly energy consumption of one million homes.
MWH_PER_MILLION_HOMES = 1300

# Row limits for the run ledger in the report and the dashboard, and for ad hoc SQL results.
REPORT_RUNS = 12
DASHBOARD_RUNS = 30
SQL_ROW_LIMIT = 200
