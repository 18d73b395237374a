"""Seasonally adjusted trend in each region's renewable share."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import to_utc_date
from wattbook.functions.figures import to_basis_points
from wattbook.operators.masks import single_bit_mask

ORIGIN = date(2024, 1, 1)
ZERO_TOLERANCE = 1e-6
_TERMS = ("years", "cosine", "sine")


def share_trend(hours: DataFrame, origin: date = ORIGIN) -> DataFrame:
    """Regress the daily share on time and an annual harmonic, for regions with data in all twelve months.

    Each region's days are reduced to means and covariances with a standard aggregation, and the three least-squares
    normal equations are solved in closed form. `level_pct` is the share at `origin` without the seasonal component.
    """
    years = F.datediff("day", F.lit(origin)) / policy.YEAR.days
    daily_shares = (
        hours.filter(F.isnotnull("renewable_share"))
        .groupBy("region", to_utc_date("period_utc").alias("day"))
        .agg((F.sum(to_basis_points()) / (F.count("*") * 100)).alias("pct"))
        .withColumns(
            {
                "years": years,
                "cosine": F.cos(math.tau * years),
                "sine": F.sin(math.tau * years),
            }
        )
    )
    moments = daily_shares.groupBy("region").agg(
        F.count("*").alias("day_count"),
        F.bit_count(F.bit_or(single_bit_mask(F.month("day")))).alias("months"),
        *(F.avg(name).alias(name) for name in (*_TERMS, "pct")),
        *(
            F.covar_pop(term, other).alias(f"{term}_{other}")
            for term in _TERMS
            for other in (*_TERMS, "pct")
        ),
    )
    slopes = {
        f"{term}_slope": F.try_divide(
            _determinant(["pct" if other == term else other for other in _TERMS]),
            _determinant(list(_TERMS)),
        )
        for term in _TERMS
    }
    intercept = F.col("pct") - sum(
        F.col(f"{term}_slope") * F.col(term) for term in _TERMS
    )
    return (
        moments.filter(F.col("months") == 12)
        .withColumns(slopes)
        .select(
            "region",
            "day_count",
            _zero_if_negligible(intercept).alias("level_pct"),
            _zero_if_negligible(F.col("years_slope")).alias("trend_pts_per_year"),
            _zero_if_negligible(F.hypot("cosine_slope", "sine_slope")).alias(
                "seasonal_swing_pts"
            ),
        )
    )


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the covariance matrix between the three terms and `columns`, for Cramer's rule."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [f"{term}_{column}" for column in columns] for term in _TERMS
    )
    return F.expr(
        f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
