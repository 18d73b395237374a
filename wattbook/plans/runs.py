"""Run identifiers and run ledger logging."""

import json
import logging
import secrets
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import utc_now
from wattbook.sources.inputs import literal_dataframe
from wattbook.sources.logs import run_day
from wattbook.sources.store import Store

COUNTERS = (
    "rows_received",
    "rows_valid",
    "rows_quarantined",
    "rows_upserted",
    "api_calls",
)

_RUN_ID_TIME_FORMAT = "%Y%m%dT%H%M%S"

# A fetcher may use its local time in a run id, which can be a day ahead of the ledger date.
_MAX_CLOCK_SKEW = timedelta(days=1)

log = logging.getLogger("wattbook")


def make_run_id(started_at: datetime, name: str) -> str:
    """Build a run id prefixed with the first attempt's start time, so lookups can prune earlier ledger partitions."""
    return f"{started_at:{_RUN_ID_TIME_FORMAT}}-{name}"


def _generate_run_id() -> str:
    return make_run_id(utc_now(), secrets.token_hex(3))


@dataclass(frozen=True)
class Run:
    """A pipeline run. Reuse the failed attempt's id on retry to avoid duplicating landed data and ledger rows."""

    run_id: str = field(default_factory=_generate_run_id)
    code_version: str = "unknown"

    @property
    def first_day(self) -> date | None:
        """The run's start date, or None if its id is not in the `make_run_id` format."""
        try:
            return datetime.strptime(
                self.run_id.partition("-")[0], _RUN_ID_TIME_FORMAT
            ).date()
        except ValueError:
            return None


def log_stages(store: Store, run: Run, started_at: datetime, *entries: dict) -> None:
    """Log completed stages. Each entry has a `stage`, optional counters and an optional `run_id` override.

    Missing counters default to 0, and a run's stage is never logged twice.
    """
    entries = [{"run_id": run.run_id, **entry} for entry in entries]
    schema = ", ".join(
        ["run_id string", "stage string", *(f"{counter} long" for counter in COUNTERS)]
    )
    run_id_filter = F.col("run_id").isin([entry["run_id"] for entry in entries])
    ledger_rows = _build_ledger_rows(
        literal_dataframe(store.spark, entries, schema), started_at, run.code_version
    )
    store.ledger.append_new(
        ledger_rows,
        run.first_day and min(run.first_day, started_at.date()),
        run_id_filter,
    )
    for entry in entries:
        log.info("%s", json.dumps(entry))


def log_ingest_runs(
    store: Store, runs: DataFrame, started_at: datetime, code_version: str
) -> None:
    """Append ingest run totals to the ledger, skipping runs already logged with the same totals.

    The ledger is scanned from the day before the earliest date in the run ids, or in full if any id has no date.
    """
    join_keys = ["run_id", "stage", "rows_received", "api_calls"]
    existing = store.ledger.read(
        _earliest_log_date(runs, started_at.date()) if store.ledger.days() else None
    )
    store.ledger.append(
        _build_ledger_rows(
            runs.join(existing, join_keys, "left_anti"), started_at, code_version
        )
    )


def _earliest_log_date(runs: DataFrame, today: date) -> date | None:
    """Return the earliest date any of the runs could have been logged, or None if any id is undated or future-dated."""
    min_day, all_dated = runs.agg(
        F.min(run_day()), F.bool_and((run_day() <= today).eqNullSafe(True))
    ).first()
    return min_day - _MAX_CLOCK_SKEW if all_dated and min_day > date.min else None


def _build_ledger_rows(
    entries: DataFrame, started_at: datetime, code_version: str
) -> DataFrame:
    zero = F.lit(0).cast("long")
    return entries.withColumns(
        {
            **{
                name: F.coalesce(name, zero) if name in entries.columns else zero
                for name in COUNTERS
            },
            "started_at": F.lit(started_at),
            "git_sha": F.lit(code_version),
            "runtime_seconds": F.lit(
                round((utc_now() - started_at).total_seconds(), 3)
            ),
        }
    )
