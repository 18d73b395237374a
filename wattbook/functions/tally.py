"""Rows per month, counted while they pass through a job that runs anyway."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

_MAX_CALENDAR_MONTHS = 12 * 10_000


def month_counts_agg(month: Column) -> Column:
    """Aggregate: each month with its number of rows. Unlike a grouping, it can be observed.

    It is exact, because the sketch may grow to hold every month of the calendar.
    """
    return F.call_function(
        "approx_top_k", month, F.lit(_MAX_CALENDAR_MONTHS), F.lit(_MAX_CALENDAR_MONTHS)
    )


def to_month_counter(tally: Iterable[Row]) -> Counter[int]:
    """Pairs of a month and its rows as a counter, without the rows that have no month."""
    return Counter({month: rows for month, rows in tally if month is not None})
