"""Renewable share, net load and ramp.

Reports use the hourly balance (`hours`): every demand row with `renewable_share`, `net_load_mwh` and `ramp_mwh_per_h`,
all null if the hour has no generation data. The metrics table contains only the hours with generation data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.figures import BASIS_POINTS_PER_UNIT
from wattbook.operators.ordered import hourly_sums
from wattbook.operators.spans import Span, in_any_span
from wattbook.policy import RENEWABLE_FUELS
from wattbook.schemas import METRICS_HOURLY

HOUR_KEY = ["region", "period_utc"]


def gross_generation(mwh: Column | str = "generation_mwh") -> Column:
    """Clip negative generation to 0: charging and night-time draw count as consumption, not reduced generation."""
    return F.greatest(mwh, F.lit(0))


def gross_generation_as_double(mwh: Column | str = "generation_mwh") -> Column:
    """Return gross generation as a double.

    The total is only used as a denominator, so it is summed as a double, which is exact below 2^53 and cannot overflow.
    """
    return gross_generation(mwh).cast("double")


def consumed_energy(mwh: Column | str = "generation_mwh") -> Column:
    """Return the negative generation that `gross_generation` clips, as a positive number."""
    return -F.least(mwh, F.lit(0))


def renewable_generation(
    mwh: Column | str = "generation_mwh", fuels: Sequence[str] = RENEWABLE_FUELS
) -> Column:
    return F.when(F.col("fueltype").isin(*fuels), gross_generation(mwh)).otherwise(0)


def share(renewable_mwh: Column, total_mwh: Column) -> Column:
    """Return the renewable share rounded half to even at four decimals, or null if nothing was generated.

    The double is scaled and then rounded. `bround` rounds its decimal representation instead and differs on some ties.
    """
    return (
        F.rint(F.try_divide(renewable_mwh, total_mwh) * BASIS_POINTS_PER_UNIT)
        / BASIS_POINTS_PER_UNIT
    )


def generation_totals(
    fuelmix: DataFrame, renewables: Sequence[str] = RENEWABLE_FUELS
) -> DataFrame:
    """Sum gross, renewable and clipped generation per region and hour. Flagged values are included."""
    return fuelmix.groupBy(HOUR_KEY).agg(
        F.count("*").alias("fuel_count"),
        F.sum(gross_generation()).alias("total_mwh"),
        F.sum(renewable_generation(fuels=renewables)).alias("renewable_mwh"),
        F.sum(consumed_energy()).alias("clipped_mwh"),
    )


def metric_columns(prefix: str = "") -> list[Column]:
    """Build share, net load and ramp columns from the `hourly_sums` of `demand_mwh`, `total` and `renewable`.

    `prefix` applies to both input and output column names. If an hour lacks demand or generation, all three metrics are
    null, as is the next hour's ramp. A ramp that overflows 64 bits is also null, so that one extreme value does not
    fail the report for every region.
    """

    def compute_net_load(column_prefix: str) -> Column:
        return F.col(f"{column_prefix}demand_mwh") - F.col(f"{column_prefix}renewable")

    net_load = compute_net_load(prefix)
    previous_net_load = compute_net_load(f"previous_{prefix}")
    renewable_share = share(F.col(f"{prefix}renewable"), F.col(f"{prefix}total"))
    return [
        F.when(F.isnotnull(net_load), renewable_share).alias(
            f"{prefix}renewable_share"
        ),
        net_load.alias(f"{prefix}net_load_mwh"),
        F.try_subtract(net_load, previous_net_load).alias(f"{prefix}ramp_mwh_per_h"),
    ]


def hourly_balance(
    demand: DataFrame, fuelmix: DataFrame, renewables: Sequence[str] = RENEWABLE_FUELS
) -> DataFrame:
    """Return every demand hour with its metrics, computed directly from the demand and fuel mix tables.

    A single aggregation over their union sums the fuels, aligns them with demand and looks up the previous hour, with
    one shuffle and no sort.
    """
    generation = fuelmix.select(
        *HOUR_KEY,
        gross_generation_as_double().alias("total"),
        renewable_generation(fuels=renewables).alias("renewable"),
    )
    combined = demand.select(*HOUR_KEY, "demand_mwh").unionByName(
        generation, allowMissingColumns=True
    )
    sums = hourly_sums(combined, "demand_mwh", "total", "renewable")
    return sums.filter(F.isnotnull("demand_mwh")).select(
        *HOUR_KEY, "demand_mwh", *metric_columns()
    )


def hourly_balance_for_spans(
    demand: DataFrame, fuelmix: DataFrame, *spans: Span
) -> DataFrame:
    """Return the hourly balance within `spans`, reading only each span and the preceding hour for its first ramp."""
    input_filter = in_any_span(span.with_lead_hour() for span in spans)
    return hourly_balance(
        demand.filter(input_filter), fuelmix.filter(input_filter)
    ).filter(in_any_span(spans))


def to_metric_rows(hours: DataFrame) -> DataFrame:
    """Filter to hours with generation data and select the metrics table's columns."""
    return hours.filter(F.isnotnull("net_load_mwh")).select(METRICS_HOURLY.columns)


def derive_metrics(
    demand: DataFrame, fuelmix: DataFrame, renewables: Sequence[str] = RENEWABLE_FUELS
) -> DataFrame:
    """Build the metrics table: one row per region and hour that has both demand and generation."""
    return to_metric_rows(hourly_balance(demand, fuelmix, renewables))
