"""Gap repair: backfill the store's missing hours from pending feed rows and record what must be refetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.operators.coverage import coverage_gaps
from wattbook.operators.gaps import gap_segments, raw_rows_within_gaps
from wattbook.operators.revisions import union_long_form
from wattbook.operators.validation import parse_feed_readings
from wattbook.plans.derive import derive
from wattbook.plans.runs import Run
from wattbook.plans.transform import load_readings
from wattbook.schemas import DATASETS
from wattbook.sources.inputs import empty_dataframe
from wattbook.sources.scratch import materialize, temporary_table
from wattbook.sources.store import Store

_WINDOW_LABEL = "gaps"


def repair_gaps(store: Store, feed: DataFrame, run: Run | None = None) -> DataFrame:
    """Load only the feed rows for missing hours, then derive metrics. Returns `gap_segments` for the gaps found.

    As in any load, rows are landed first. This keeps the tables rebuildable and lets the next run finish an interrupted
    repair, even if some of its gaps are already filled. Segments that need a refetch overwrite `store.refetch_windows`.
    """
    run, bronze = run or Run(), store.bronze
    with temporary_table(
        coverage_gaps(store.demand.read(), store.fuelmix.read()), "gaps"
    ) as gaps:
        bronze.land_rows(
            raw_rows_within_gaps(feed, gaps).withColumn(
                "window_label", F.lit(_WINDOW_LABEL)
            ),
            run.run_id,
        )
        landings = bronze.pending_landings(window_label=_WINDOW_LABEL)
        loads = load_readings(store, parse_feed_readings(bronze.rows(landings)), run)
        bronze.mark_loaded(landings)
        derive(store, run, incremental=True)
        written = (
            loads[ds].merged.written or empty_dataframe(store.spark, ds.table.schema)
            for ds in DATASETS
        )
        segments = materialize(
            gap_segments(gaps, union_long_form(*written), store.metrics.read()),
            "stretches",
        )
    store.refetch_windows.replace(segments.filter(F.col("status") == "refetch"))
    return segments
