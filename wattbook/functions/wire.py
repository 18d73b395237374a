"""Parsers for the source's text formats. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import hour_start

# The source's hour and integer formats. Anchored with `\z` because `$` allows a trailing newline.
HOUR_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:_\d++)*+(?:\.0++)?\s*+\z"

# Validates the year and hour of day. The date cast validates month and day.
_HOUR_IN_RANGE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3])\z"


def parse_hour(text: Column) -> Column:
    """Parse an hour like `2024-08-13T18` as a UTC timestamp. Returns null for February 30, hour 24 or year 0000."""
    epoch_day = F.unix_date(F.substring(text, 1, 10).try_cast("date"))
    return F.when(
        text.rlike(_HOUR_IN_RANGE_PATTERN),
        hour_start(epoch_day * 24 + F.substring(text, 12, 2).try_cast("int")),
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts `12`, ` 12 `, `+12`, `12.0` and `1_200`, but not `12.5`, `12.` or `1e3`."""
    normalized = F.regexp_replace(text, r"_|\.0+", "")
    return F.when(
        text.rlike(INTEGER_PATTERN),
        F.coalesce(text.try_cast("long"), normalized.try_cast("long")),
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With a plain projection, predicate pushdown re-evaluates the expression for every reference in a later filter.
    Filters on a generator's output are not pushed below it, so the columns are produced by a single-row `inline`.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))
