"""Row-level data quality validation for row feeds and landed documents.

Both sources produce *readings*: one row per input row with `dataset`, `fetched_at`, `position` (arrival order),
`region`, `period_utc`, `kind` and `mwh`. Rejected readings also have `raw`, `reason` and `error`. No rows are dropped.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.wire import (
    HOUR_PATTERN,
    parse_hour,
    parse_integer,
    with_columns_evaluated_once,
)
from wattbook.policy import DEMAND_KIND
from wattbook.schemas import DEMAND, FUELMIX, Dataset

# Deduplication key: readings that share it are revisions of the same record.
READING_KEY = ("region", "period_utc", "kind", "dataset")


class ValidationCheck(NamedTuple):
    """A field, the SQL condition a row must satisfy, and the error message. A null result fails the check."""

    field: str
    condition: str
    message: str


HOUR_FORMAT_CHECK = ValidationCheck(
    "period", f"period RLIKE r'{HOUR_PATTERN}'", "not of the form YYYY-MM-DDTHH"
)
CALENDAR_CHECK = ValidationCheck("period", "period_utc IS NOT NULL", "no such UTC hour")
FIELD_CHECKS = (
    ValidationCheck("respondent", "respondent != ''", "needs a region code"),
    ValidationCheck(
        DEMAND.kind_field,
        f"dataset != '{DEMAND.name}' OR kind = '{DEMAND_KIND}'",
        f"must be {DEMAND_KIND}",
    ),
    ValidationCheck(
        FUELMIX.kind_field,
        f"dataset != '{FUELMIX.name}' OR kind != ''",
        "needs a fuel code",
    ),
    ValidationCheck("value", "mwh IS NOT NULL", "not a 64-bit whole number"),
    ValidationCheck("value_units", "value_units IS NOT NULL", "needs text"),
)


def with_validation_result(df: DataFrame, mwh: Column) -> DataFrame:
    """Add `period_utc`, `mwh`, `valid` and, for an invalid row, `failed_fields` and `error`."""
    is_valid = F.expr(
        " AND ".join(
            f"({check.condition}) IS TRUE" for check in (CALENDAR_CHECK, *FIELD_CHECKS)
        )
    )
    return with_columns_evaluated_once(
        df, period_utc=parse_hour(F.col("period")), mwh=mwh
    ).withColumns(
        {
            "valid": is_valid,
            "failed_fields": F.when(~is_valid, _format_failed_checks("{field}", ",")),
            "error": F.when(
                ~is_valid, _format_failed_checks("{field}: {message}", "; ")
            ),
        }
    )


def _format_failed_checks(template: str, separator: str) -> Column:
    """All checks that an invalid row fails. A well-formed hour that does not exist is named only if nothing else is."""

    def format_check(check: ValidationCheck) -> Column:
        return F.lit(template.format(**check._asdict()))

    checks = (HOUR_FORMAT_CHECK, *FIELD_CHECKS)
    failures = [
        F.when(F.expr(f"({check.condition}) IS NOT TRUE"), format_check(check))
        for check in checks
    ]
    return F.coalesce(
        F.nullif(F.concat_ws(separator, *failures), F.lit("")),
        format_check(CALENDAR_CHECK),
    )


def validate_raw_rows(df: DataFrame) -> DataFrame:
    return with_validation_result(df, parse_integer(F.col("value")))


def get_invalid_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the distinct raw rows that fail validation, with their original values and all errors."""
    kind = F.col("kind").alias(dataset.kind_field)
    columns = [
        "row_id",
        "fetched_at",
        "period",
        "respondent",
        kind,
        "value",
        "value_units",
        "failed_fields",
        "error",
    ]
    return validate_raw_rows(df).filter(~F.col("valid")).select(columns).distinct()


def parse_feed_readings(df: DataFrame) -> DataFrame:
    """Parse raw rows into readings, using `row_id` as the arrival order."""
    raw = F.when(F.col("dataset") == DEMAND.name, _to_json_element(DEMAND)).otherwise(
        _to_json_element(FUELMIX)
    )
    return validate_raw_rows(df).select(
        "dataset",
        "fetched_at",
        F.col("row_id").alias("position"),
        F.lit(True).alias("is_row"),
        "valid",
        F.col("respondent").alias("region"),
        "period_utc",
        "kind",
        "mwh",
        F.when(~F.col("valid"), raw).alias("raw"),
        F.col("failed_fields").alias("reason"),
        "error",
    )


def _to_json_element(dataset: Dataset) -> Column:
    """Serialize a raw row as a source JSON element in quarantine format: compact, keys sorted, nulls preserved."""
    columns = {
        "period": "period",
        "respondent": "respondent",
        "respondent-name": "respondent_name",
        dataset.kind_field: "kind",
        "value": "value",
        "value-units": "value_units",
    }
    element = F.struct(
        *(F.col(column).alias(key) for key, column in sorted(columns.items()))
    )
    return F.to_json(element, {"ignoreNullFields": "false"})
