"""Analytical queries on fuel mix, peak demand and the duck curve, plus forecasts."""

from pyspark.sql import DataFrame, SparkSession

from wattbook import policy
from wattbook.models import forecasts, shapes, trend
from wattbook.operators import fuels, metrics, profiles, sketches
from wattbook.operators.regions import filter_listed_regions, with_local_time
from wattbook.operators.spans import get_data_span
from wattbook.queries.hours import hours_of
from wattbook.sources.inputs import Inputs, Tables, open_tables


def generation_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return gross and renewable generation per region and hour, including hours with no demand data."""
    return metrics.generation_totals(open_tables(spark, tables).fuelmix)


def fuel_mix_monthly(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each fuel's share of monthly generation per region, with its year-over-year change."""
    return fuels.monthly_mix(open_tables(spark, tables).fuelmix)


def fuel_vocabulary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the fuel types each region reports, with their reporting periods and missing hour counts."""
    return fuels.fuel_reporting_coverage(open_tables(spark, tables).fuelmix)


def share_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each region's seasonally adjusted renewable share trend, in percentage points per year."""
    inputs = open_tables(spark, tables)
    return trend.share_trend(hours_of(inputs))


def seasonal_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each listed region's demand profile by season and local hour."""
    return profiles.seasonal_profile(
        _demand_with_local_time(open_tables(spark, tables))
    )


def peak_hour_distribution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distribution of daily demand peaks by local hour for each listed region."""
    return profiles.peak_hour_distribution(
        _demand_with_local_time(open_tables(spark, tables))
    )


def load_shape_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster the listed regions' daily demand curves into four typical load shapes."""
    return shapes.cluster_days(_demand_with_local_time(open_tables(spark, tables)))


def approx_load_duration(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each region's approximate load-duration curve at seven percentiles."""
    return sketches.load_duration(open_tables(spark, tables).demand)


def duck_curve_depth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the midday net-load valley depth and steepest evening ramp per listed region and local day."""
    inputs = open_tables(spark, tables)
    hourly = hours_of(inputs)
    return profiles.duck_curve_depth(with_local_time(hourly, inputs.regions))


def storage_cycles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return battery charge and discharge totals and peak hours per listed region and local day."""
    inputs = open_tables(spark, tables)
    return fuels.storage_cycles(with_local_time(inputs.fuelmix, inputs.regions))


def approx_ramp_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return approximate net-load ramp percentiles by local hour across all listed regions."""
    inputs = open_tables(spark, tables)
    hourly_metrics = metrics.to_metric_rows(hours_of(inputs))
    return sketches.ramp_percentiles(with_local_time(hourly_metrics, inputs.regions))


def demand_forecast(
    spark: SparkSession,
    tables: Tables,
    max_log_change: float = policy.MAX_PLAUSIBLE_LOG_CHANGE,
) -> DataFrame:
    """Backtest day-ahead demand forecasts on the latest week, using a model trained on earlier data."""
    inputs = open_tables(spark, tables)
    data_span = get_data_span(inputs.demand, inputs.anchor)
    return forecasts.demand_backtest(
        inputs.demand, inputs.regions, data_span, max_log_change
    )


def demand_outlook(
    spark: SparkSession,
    tables: Tables,
    max_log_change: float = policy.MAX_PLAUSIBLE_LOG_CHANGE,
) -> DataFrame:
    """Forecast demand for the 24 hours after the stored data, using the same model as `demand_forecast`."""
    inputs = open_tables(spark, tables)
    data_span = get_data_span(inputs.demand, inputs.anchor)
    return forecasts.demand_outlook(
        inputs.demand, inputs.regions, data_span, max_log_change
    )


def renewable_share_forecast(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backtest day-ahead renewable share forecasts on the latest week, using a model trained on earlier data."""
    inputs = open_tables(spark, tables)
    hourly = filter_listed_regions(hours_of(inputs), inputs.regions)
    return forecasts.share_backtest(hourly, get_data_span(inputs.demand, inputs.anchor))


def _demand_with_local_time(inputs: Inputs) -> DataFrame:
    return with_local_time(inputs.demand, inputs.regions)
