"""Bitmasks of the hours present in a series.

Gap and coverage queries need nothing else from a table. Each mask covers two days of rows and masks are partially
aggregated before the shuffle, so the data left to sort is small and bounded by the date range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import epoch_hour

MASK_HOURS = 48


def hour_masks(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and non-empty `block`. Bit n of `held` is set if epoch hour `block` + n is present."""
    hour = epoch_hour("period_utc")
    return df.groupBy(*keys, block_start(hour).alias("block")).agg(
        F.bit_or(hour_bit(hour)).alias("held")
    )


def block_start(hour: Column) -> Column:
    """Return the first epoch hour of the block containing `hour`."""
    return hour - F.pmod(hour, MASK_HOURS)


def hour_bit(hour: Column) -> Column:
    """Return the single-bit mask for an epoch hour within its block."""
    return single_bit_mask(F.pmod(hour, MASK_HOURS))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def below(mask: Column, bit_index: Column) -> Column:
    """Keep only the bits of `mask` below `bit_index`."""
    return mask.bitwiseAND(single_bit_mask(bit_index) - 1)


def highest_bit(mask: Column) -> Column:
    """Return the index of the highest set bit of a positive mask."""
    return F.length(F.bin(mask)) - 1
