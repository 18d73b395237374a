"""Persist the revision history of the source data."""

from pyspark.sql import DataFrame

from wattbook.operators.history import revision_history
from wattbook.sources.store import Store


def write_history(store: Store, raw_rows: DataFrame) -> int:
    """Overwrite the history table with the revision history of the raw rows. Returns the written row count.

    An hour can have any number of versions, so rows are rebalanced by month only and Spark splits skewed partitions.
    """
    by_month = (
        revision_history(raw_rows)
        .withColumn("month", store.history.month)
        .hint("rebalance", "month")
    )
    return store.history.replace(by_month)
