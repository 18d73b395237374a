"""Report time windows and single-pass aggregation over overlapping windows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import as_utc

HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_END_OF_CALENDAR = datetime.max.replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Span:
    """A half-open UTC interval `[start, end)`. A `start` of None means there is no lower bound."""

    start: datetime | None
    end: datetime

    @classmethod
    def of_days(cls, first: date, last: date) -> "Span":
        """Create a span of full UTC days from `first` to `last`, inclusive."""
        if last < first:
            raise ValueError(f"the range ends on {last}, before it starts on {first}")
        midnight = time(tzinfo=timezone.utc)
        return cls(
            datetime.combine(first, midnight),
            datetime.combine(last + timedelta(days=1), midnight),
        )

    @property
    def is_empty(self) -> bool:
        return self.start == self.end

    @property
    def last_hour(self) -> datetime:
        return self.end - HOUR

    @property
    def holds(self) -> Column:
        return in_any_span([self])

    def last_days(self, days: int | None) -> "Span":
        return Span(None if days is None else self.end - timedelta(days=days), self.end)

    def from_midnight(self) -> "Span":
        """Return the span extended back to midnight of its first day."""
        return Span(self.start and self.start.replace(hour=0), self.end)

    def with_lead_hour(self) -> "Span":
        """Return the span extended back by one hour, which is needed to compute the first hour's ramp."""
        return Span(self.start and self.start - HOUR, self.end)

    def with_baselines(self) -> dict[str, "Span"]:
        """Return the span as `current` and, if it has a start, equal-length `previous` and `year_ago` baselines."""
        if self.start is None:
            return {"current": self}
        return {
            "current": self,
            "previous": Span(self.start - (self.end - self.start), self.start),
            "year_ago": Span(self.start - policy.YEAR, self.end - policy.YEAR),
        }


def get_data_span(df: DataFrame, anchor: datetime | None = None) -> Span:
    """Return the span from the earliest hour to one hour past the latest, or to `anchor`. Empty if `df` is empty.

    Report windows are relative to its end. Collecting it first makes their bounds literals for Parquet filter pushdown.
    """
    min_ts, max_ts = df.agg(
        F.unix_seconds(F.min("period_utc")), F.unix_seconds(F.max("period_utc"))
    ).first()
    if max_ts is None:
        return Span(EPOCH, EPOCH)
    end = (
        as_utc(anchor)
        if anchor
        else EPOCH + min(timedelta(seconds=max_ts) + HOUR, _END_OF_CALENDAR - EPOCH)
    )
    return Span(min(EPOCH + timedelta(seconds=min_ts), end), end)


def get_preset_spans(
    data_span: Span, presets: Mapping[str, int | None] = policy.PRESET_DAYS
) -> dict[str, Span]:
    return {preset: data_span.last_days(days) for preset, days in presets.items()}


def get_comparison_spans(presets: Mapping[str, Span]) -> dict[tuple[str, str], Span]:
    """Return every preset span and its baselines, keyed by (preset, role)."""
    return {
        (preset, role): span
        for preset, base in presets.items()
        for role, span in base.with_baselines().items()
    }


def in_any_span(spans: Iterable[Span]) -> Column:
    """Return a predicate that is true when `period_utc` falls within any of the spans."""

    def to_sql(span: Span) -> str:
        before_end = f"period_utc < {_timestamp_literal(span.end)}"
        return (
            before_end
            if span.start is None
            else f"(period_utc >= {_timestamp_literal(span.start)} AND {before_end})"
        )

    return F.expr(" OR ".join(map(to_sql, spans)))


def partial_aggregate_by_span(
    df: DataFrame,
    spans: Mapping[tuple[str, ...], Span],
    label_cols: Sequence[str],
    keys: Sequence[Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute partial `aggregates` per region and `keys`, labelled by span. The caller does the final aggregation.

    Joining rows to overlapping spans would cause fan-out. Instead, span boundaries split time into disjoint slices,
    each row is aggregated once into its slice, and only the partial aggregates are replicated per span. The result is
    partitioned by region, so further grouping by region needs no shuffle.
    """
    bounds = sorted(
        {
            bound
            for span in spans.values()
            for bound in (span.start, span.end)
            if bound is not None
        }
    )
    cases = " ".join(
        f"WHEN period_utc < {_timestamp_literal(bound)} THEN {i}"
        for i, bound in enumerate(bounds)
    )
    slice_labels = [
        [
            dict(zip(label_cols, label))
            for label, span in spans.items()
            if _covers_slice_ending_at(span, bound)
        ]
        for bound in bounds
    ]
    label_type = ", ".join(f"{label}: string" for label in label_cols)
    slice_labels_col = F.from_json(
        F.lit(json.dumps(slice_labels)), f"array<array<struct<{label_type}>>>"
    )
    return (
        df.groupBy("region", *keys, F.expr(f"CASE {cases} END").alias("_slice"))
        .agg(*aggregates)
        .repartition("region")
        .select("*", F.inline(F.get(slice_labels_col, "_slice")))
        .drop("_slice")
    )


def _covers_slice_ending_at(span: Span, slice_end: datetime) -> bool:
    return (span.start is None or span.start < slice_end) and slice_end <= span.end


def _timestamp_literal(instant: datetime) -> str:
    return f"TIMESTAMP '{as_utc(instant).isoformat()}'"
