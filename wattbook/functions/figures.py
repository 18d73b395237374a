"""Means, percent changes and extrema that are deterministic regardless of partitioning.

Values are summed as integers and divided once, as decimals. Floating-point sums depend on row order, which can change
how a tie is rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattbook.functions.clock import epoch_hour, hour_start

BASIS_POINTS_PER_UNIT = 10_000

# Argmin/argmax keys are packed as value * _PACKING_FACTOR +/- epoch hour. Every epoch hour is below half this factor.
_PACKING_FACTOR = 10**10


def exact_ratio(numerator: Column, denominator: Column, digits: int = 20) -> Column:
    """Divide two integers as decimals, returning null for a zero denominator.

    The numerator may have at most `digits` digits. The result has `38 - digits` decimal places, enough to distinguish
    a rounding tie from a value close to one.
    """
    return F.try_divide(
        numerator.cast(f"decimal({digits},0)"), denominator.cast("decimal(20,0)")
    )


def overflow_safe_sum(value: Column | str) -> Column:
    """Aggregate: sum 64-bit integers of any magnitude into a decimal.

    The high and low 32 bits are summed separately as integers, which is much faster than summing decimals.
    """
    high_bits = F.shiftright(value, 32)
    low_bits = _to_column(value).bitwiseAND(2**32 - 1)
    return F.sum(high_bits).cast("decimal(19,0)") * 2**32 + F.sum(low_bits)


def mean_of(total: Column, count: Column) -> Column:
    """Divide an `overflow_safe_sum` of hourly values by their count.

    The precision is sufficient for any 64-bit value in every hour of the supported date range.
    """
    return exact_ratio(total, count, digits=27)


def to_basis_points(share: Column | str = "renewable_share") -> Column:
    """Convert a share with four decimal places to integer basis points."""
    return F.rint(_to_column(share) * BASIS_POINTS_PER_UNIT).cast("long")


def exact_mean(value: Column | str) -> Column:
    """Aggregate: return the mean of an integer column as a decimal, for use with `bround` or `round`."""
    return mean_of(overflow_safe_sum(value), F.count(value))


def exact_mean_share_pct() -> Column:
    """Aggregate: return the unweighted mean of hourly shares as a decimal percentage, not a ratio of sums."""
    return exact_ratio(F.sum(to_basis_points()), F.count("renewable_share") * 100)


def percent_change(now: Column, baseline: Column) -> Column:
    """Return the percent change from `baseline`, or null if the baseline is null or zero."""
    return F.try_divide((now - baseline) * 100, baseline)


def pack_argmax_key(
    value: Column | str, timestamp: Column | str = "period_utc"
) -> Column:
    """Build a key whose maximum identifies the highest value, breaking ties by earliest hour.

    Decode it with `unpack_value` and `unpack_argmax_hour`. The key is a single decimal because Spark can
    hash-aggregate decimals but falls back to sort aggregation for structs.
    """
    return _to_column(value).cast("decimal(19,0)") * _PACKING_FACTOR - epoch_hour(
        timestamp
    )


def pack_argmin_key(
    value: Column | str, timestamp: Column | str = "period_utc"
) -> Column:
    """Build a key whose minimum identifies the lowest value, breaking ties by earliest hour.

    Decode it with `unpack_value` and `unpack_argmin_hour`.
    """
    return _to_column(value).cast("decimal(19,0)") * _PACKING_FACTOR + epoch_hour(
        timestamp
    )


def unpack_value(key: Column) -> Column:
    return F.round(key / _PACKING_FACTOR).cast("long")


def unpack_argmax_hour(key: Column) -> Column:
    return hour_start(-_remainder(key))


def unpack_argmin_hour(key: Column) -> Column:
    return hour_start(_remainder(key))


def _remainder(key: Column) -> Column:
    return key - F.round(key, -10)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
