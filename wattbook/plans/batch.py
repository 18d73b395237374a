"""Batch staging: parse a load's input once and reuse it for all of the load's writes."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wattbook.functions.clock import timestamp_to_month_key, parse_date_prefix
from wattbook.functions.tally import to_month_counter, month_counts_agg
from wattbook.operators.revisions import condense, is_valid_for_dataset
from wattbook.schemas import Dataset
from wattbook.sources.scratch import temporary_table


@dataclass(frozen=True)
class Batch:
    """Deduplicated readings and rejects, with the month and day partitions that may contain matching stored rows.

    `months` holds the number of deduplicated valid readings per month.
    """

    readings: DataFrame
    rows_received: dict[Dataset, int]
    rows_valid: dict[Dataset, int]
    months: dict[Dataset, Counter[int]]
    reject_days: frozenset[date | None]
    first_reject_stamp: str | None
    last_reject_stamp: str | None

    def has_reject_stamp(self) -> Column:
        """Match rows whose `fetched_at` is within the time range of the batch's rejects, or empty (rejected files)."""
        fetched_at = F.col("fetched_at")
        return (fetched_at == "") | fetched_at.between(
            self.first_reject_stamp, self.last_reject_stamp
        )


@contextmanager
def staged_batch(readings: DataFrame, datasets: Sequence[Dataset]) -> Iterator[Batch]:
    """Deduplicate the datasets' readings into a context-scoped temporary table, collecting metrics during the write.

    Metrics are observed in the write stage, where Spark counts each task once regardless of retries.
    """
    reject_ts = F.when(
        ~F.col("valid") & (F.col("fetched_at") != ""), F.col("fetched_at")
    )
    reject_day = F.when(
        ~F.col("valid"),
        F.coalesce(parse_date_prefix("fetched_at").cast("string"), F.lit("")),
    )
    aggs = {
        "days": F.collect_set(reject_day),
        "first": F.min(reject_ts),
        "last": F.max(reject_ts),
    }
    for dataset in datasets:
        aggs[f"{dataset.name}_rows"] = F.sum(
            F.when(F.col("dataset") == dataset.name, F.col("elements"))
        )
        aggs[f"{dataset.name}_valid"] = F.count_if(is_valid_for_dataset(dataset))
        aggs[f"{dataset.name}_months"] = month_counts_agg(
            F.when(is_valid_for_dataset(dataset), timestamp_to_month_key("period_utc"))
        )

    observation = Observation()
    selected = readings.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    observed = condense(selected).observe(
        observation, *(agg.alias(name) for name, agg in aggs.items())
    )
    with temporary_table(observed, "batch") as deduplicated:
        stats = observation.get
        yield Batch(
            readings=deduplicated,
            rows_received={
                dataset: stats[f"{dataset.name}_rows"] or 0 for dataset in datasets
            },
            rows_valid={
                dataset: stats[f"{dataset.name}_valid"] for dataset in datasets
            },
            months={
                dataset: to_month_counter(stats[f"{dataset.name}_months"])
                for dataset in datasets
            },
            reject_days=frozenset(
                date.fromisoformat(day) if day else None for day in stats["days"]
            ),
            first_reject_stamp=stats["first"],
            last_reject_stamp=stats["last"],
        )
