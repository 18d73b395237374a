"""Match rows to coverage gaps in the store, and report what remains of each gap after they are inserted.

Gaps come from `coverage.coverage_gaps`. Each is split into blocks of hours, which turns a range join into an
equi-join: a row is compared only with the few gaps in its own region and block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.functions.clock import epoch_hour, hour_start
from wattbook.functions.wire import parse_hour, with_columns_evaluated_once
from wattbook.operators.masks import MASK_HOURS, block_start
from wattbook.operators.metrics import HOUR_KEY

_GAP_KEY = ["dataset", "region", "gap_start"]


def within_gaps(df: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the rows (`dataset`, `region`, `period_utc`, ...) that fall within a gap, with its `gap_start`."""
    block_starts = F.sequence(
        block_start(epoch_hour("gap_start")), epoch_hour("gap_end"), F.lit(MASK_HOURS)
    )
    gap_blocks = gaps.select(
        *_GAP_KEY, "gap_end", F.explode(block_starts).alias("block")
    )
    joined = df.withColumn("block", block_start(epoch_hour("period_utc"))).join(
        gap_blocks, ["dataset", "region", "block"]
    )
    return joined.filter(
        F.col("period_utc").between(F.col("gap_start"), F.col("gap_end"))
    ).drop("block", "gap_end")


def raw_rows_within_gaps(feed: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the raw feed rows, valid or not, that match a gap's dataset, region and hour range."""
    keyed_feed = with_columns_evaluated_once(
        feed, region=F.col("respondent"), period_utc=parse_hour(F.col("period"))
    )
    return within_gaps(keyed_feed, gaps).select(feed.columns)


def gap_segments(gaps: DataFrame, inserted: DataFrame, metrics: DataFrame) -> DataFrame:
    """Split each gap into maximal contiguous segments, either `filled` by `inserted` rows or left to `refetch`.

    Each segment has `rows_inserted`, `metric_hours` and the `gap_outcome`: `closed`, `narrowed` or `unchanged`.
    Only filled hours are sorted, within each gap, so an unfilled gap is a single row regardless of its length.
    """
    first = F.col("first")
    last = F.col("last")
    hour = epoch_hour("period_utc")
    gap_start = epoch_hour("gap_start")
    gap_end = epoch_hour("gap_end")
    gap_window = Window.partitionBy(_GAP_KEY)
    filled_hours = within_gaps(
        inserted.groupBy("dataset", *HOUR_KEY).count(), gaps
    ).join(metrics, HOUR_KEY, "left")
    filled_segments = (
        filled_hours.withColumn(
            "stretch", hour - F.row_number().over(gap_window.orderBy("period_utc"))
        )
        .groupBy(*_GAP_KEY, "stretch")
        .agg(F.min(hour), F.max(hour), F.sum("count"), F.count("net_load_mwh"))
        .toDF(*_GAP_KEY, "stretch", "first", "last", "rows", "metrics")
    )

    def make_segment(
        start: Column,
        end: Column,
        status: str,
        rows_inserted: Column = F.lit(0),
        metric_hours: Column = F.lit(0),
    ) -> Column:
        return F.struct(
            hour_start(start).alias("first_hour"),
            hour_start(end).alias("last_hour"),
            (end - start + 1).alias("hour_count"),
            F.lit(status).alias("status"),
            rows_inserted.cast("long").alias("rows_inserted"),
            metric_hours.cast("long").alias("metric_hours"),
        )

    ordered_window = gap_window.orderBy(first)
    filled_hour_count = F.sum(last - first + 1).over(gap_window)
    segments = F.array(
        make_segment(
            F.coalesce(F.lag(last).over(ordered_window) + 1, gap_start),
            F.coalesce(first - 1, gap_end),
            "refetch",
        ),
        make_segment(first, last, "filled", F.col("rows"), F.col("metrics")),
        make_segment(
            last + 1,
            F.when(F.lead(first).over(ordered_window).isNull(), gap_end),
            "refetch",
        ),
    )
    outcome = F.when(filled_hour_count == F.col("missing_hours"), "closed").when(
        filled_hour_count > 0, "narrowed"
    )
    segmented = gaps.join(filled_segments, _GAP_KEY, "left").withColumns(
        {"around": segments, "gap_outcome": outcome.otherwise("unchanged")}
    )
    return segmented.select(
        "dataset", "region", F.inline("around"), "gap_start", "gap_outcome"
    ).filter("hour_count > 0")
