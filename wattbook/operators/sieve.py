"""Bloom-style prefilters that prune stored rows unaffected by a change before any shuffle.

There are too many changed keys to broadcast, whereas a bitmap of their hashed region-days has a bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import to_utc_date, shift_hours

# Maximum bitmap size in 64-bit words (2 MB). With a million region-days set, the false positive rate is about 6%.
MOST_WORDS = 1 << 18

_ROWS_PER_WORD = 16


def changed_days_prefilter(
    changed: DataFrame, count: int | None = None, day: Column | None = None
) -> Column:
    """Return a predicate matching every row with the same `region` and UTC `day` as a changed row. It is never null.

    False positives are possible, so an exact filter or join must follow. Pass the `count` of changed rows, if known,
    to keep the bitmap small for small inputs.
    """
    num_words = (
        MOST_WORDS if count is None else min(MOST_WORDS, count // _ROWS_PER_WORD + 1)
    )
    slot = F.pmod(
        F.xxhash64("region", to_utc_date("period_utc") if day is None else day),
        64 * num_words,
    ).cast("int")
    word_index = F.shiftright(slot, 6)
    bit_index = slot % 64
    zero_words = changed.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    masks = zero_words.union(
        changed.select(
            word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    )
    words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bitmap")
    )
    return F.getbit(F.get(bitmap.scalar(), word_index), bit_index) == 1


def expand_hour_offsets(hours: DataFrame, *offsets: int) -> DataFrame:
    """Explode each row into one row per hour offset, with its `region` and shifted `period_utc`."""
    shifted = F.array(*(shift_hours("period_utc", offset) for offset in offsets))
    return hours.select("region", F.explode(shifted).alias("period_utc"))


def adjacent_hours_prefilter(changed: DataFrame, count: int | None = None) -> Column:
    """Return a `changed_days_prefilter` covering all inputs to a changed hour's metrics and the next hour's ramp.

    An hour always shares its day with the previous or the next hour, so these two offsets cover all three hours.
    """
    return changed_days_prefilter(expand_hour_offsets(changed, -1, 1), count)
