"""Hourly demand combined with derived metrics, the base dataset for most reports."""

from pyspark.sql import DataFrame

from wattbook.operators.metrics import (
    HOUR_KEY,
    hourly_balance,
    hourly_balance_for_spans,
)
from wattbook.operators.spans import Span, in_any_span
from wattbook.sources.inputs import Inputs


def hours_of(inputs: Inputs, *spans: Span) -> DataFrame:
    """Return hourly demand and metrics for the given spans, or for the full history if none are given.

    The fuel mix table is read only if no up-to-date metrics are stored.
    """
    if inputs.metrics is not None:
        hourly = inputs.demand.select(*HOUR_KEY, "demand_mwh").join(
            inputs.metrics, HOUR_KEY, "left"
        )
        return hourly.filter(in_any_span(spans)) if spans else hourly
    if spans:
        return hourly_balance_for_spans(inputs.demand, inputs.fuelmix, *spans)
    return hourly_balance(inputs.demand, inputs.fuelmix)


def get_unjoined_hourly_rows(inputs: Inputs) -> DataFrame:
    """Return all hourly rows for queries that aggregate demand and metrics independently.

    Stored metrics are unioned with demand to avoid a join.
    """
    if inputs.metrics is None:
        return hours_of(inputs)
    demand = inputs.demand.select(*HOUR_KEY, "demand_mwh")
    metrics = inputs.metrics.dropna(subset=HOUR_KEY)
    return demand.unionByName(metrics, allowMissingColumns=True)
