"""Queries that run a batch job end to end and return results from its stored output."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.operators.documents import extract_readings
from wattbook.operators.revisions import union_long_form, convert_raw_rows
from wattbook.operators.selection import LoadWindow
from wattbook.plans import loads, maintenance, report
from wattbook.plans.analyst import run_query
from wattbook.plans.derive import derive, replace_metrics
from wattbook.plans.gaps import repair_gaps
from wattbook.plans.outlook import save_forecast, score_forecast
from wattbook.plans.runs import Run
from wattbook.plans.transform import quarantine_rejects, transform
from wattbook.plans.upsert import MergeResult, upsert
from wattbook.queries.landing import EXAMPLE_NOW, EXAMPLE_WINDOW
from wattbook.queries.reporting import question_answers
from wattbook.schemas import DATASETS, DEMAND, FUELMIX, Dataset
from wattbook.session import run_concurrently
from wattbook.sources.inputs import Inputs
from wattbook.sources.scratch import materialize, scratch_folder
from wattbook.sources.store import Store

# Example ad hoc query: months with the highest average demand, with their wind output and peak renewable share.
EXAMPLE_QUESTION = """
WITH hourly AS (
    SELECT region, period_utc, demand_mwh, NULL AS wind_mwh, NULL AS renewable_share FROM demand_hourly
    UNION ALL
    SELECT region, period_utc, NULL, generation_mwh, NULL FROM fuelmix_hourly WHERE fueltype = 'WND'
    UNION ALL
    SELECT region, period_utc, NULL, NULL, renewable_share FROM metrics_hourly
), monthly AS (
    SELECT region,
           trunc(date_from_unix_date(CAST(floor(unix_seconds(period_utc) / 86400) AS INT)), 'MM') AS first_day,
           CAST(round(sum(CAST(demand_mwh AS DECIMAL(19))) / nullif(count(demand_mwh), 0)) AS BIGINT) AS avg_demand_mwh,
           sum(wind_mwh) AS wind_mwh,
           max(renewable_share) AS max_share
    FROM hourly
    GROUP BY ALL
)
SELECT region, date_format(first_day, 'yyyy-MM') AS month_utc, avg_demand_mwh, wind_mwh, max_share
FROM monthly
WHERE avg_demand_mwh IS NOT NULL
ORDER BY avg_demand_mwh DESC, region, month_utc
"""


def transform_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed demand files and return the table, marking the rows that were written."""
    return _transform_dataset(spark, folder, DEMAND)


def transform_fuelmix(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed generation files and return the table, marking the rows that were written."""
    return _transform_dataset(spark, folder, FUELMIX)


def transform_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full transform twice and return the ledger rows, which show that it is idempotent."""
    store = Store.scratch(spark, base=folder)
    files = Inputs(spark, folder).files_in_portions()
    first_run = Run()
    for run in (first_run, Run()):
        transform(store, run, files=files)
    pass_no = (
        F.when(F.col("run_id") == first_run.run_id, 1).otherwise(2).alias("pass_no")
    )
    return store.ledger.appended().select(
        pass_no,
        "stage",
        "rows_received",
        "rows_valid",
        "rows_quarantined",
        "rows_upserted",
    )


def quarantine_append(
    spark: SparkSession, folder: str, run_id: str = "current-run"
) -> DataFrame:
    """Quarantine invalid rows from the landed files and return the full quarantine table, marking new rows."""
    store = Store.scratch(spark, base=folder)
    stored_rejects = store.quarantine.read().withColumn("is_new", F.lit(False))
    quarantine_rejects(
        store, extract_readings(Inputs(spark, folder).files_in_portions()), run_id
    )
    new_rejects = store.quarantine.appended().withColumn("is_new", F.lit(True))
    return stored_rejects.unionByName(new_rejects).select(
        "fetched_at", "raw", "run_id", "is_new", "error"
    )


def flag_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the current quality policy to the stored tables and return the rows whose flags changed."""
    return maintenance.repair_flags(Store.scratch(spark, base=folder))


def derive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and return the hourly renewable share, net load and ramp."""
    store = Store.scratch(spark, base=folder)
    derive(store)
    return store.metrics.read()


def incremental_derive(spark: SparkSession, folder: str) -> DataFrame:
    """Derive metrics, load the landed files, refresh stale months and return the metrics with a `recomputed` flag."""
    store = Store.scratch(spark, base=folder)
    replace_metrics(store)
    transform(store, files=Inputs(spark, folder).files_in_portions())
    changes = store.metrics.outdated()
    derive(store, incremental=True)
    is_recomputed = (
        F.lit(True)
        if changes is None
        else store.metrics.month.isin(sorted(changes.months))
    )
    return store.metrics.read().withColumn("recomputed", is_recomputed)


def gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the stored tables' missing hours from the feeds and return each gap's filled and unfilled ranges."""
    return repair_gaps(Store.scratch(spark, base=folder), Inputs(spark, folder).feed())


def outlook_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Save a demand forecast for the week after the stored data and score it against newer actuals from the feed."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark, base=folder)
    return score_forecast(
        store, inputs.feed(DEMAND), save_forecast(store, inputs.regions)
    )


def dataset_window_load(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[Dataset] = (FUELMIX,),
    window: LoadWindow = EXAMPLE_WINDOW,
) -> DataFrame:
    """Load a time window of the selected datasets and return both stored tables with a `written` flag."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark, base=folder)
    load_results = loads.load_windows(
        store, inputs.feed(), inputs.regions, [window], Run(), True, datasets
    )
    merge_results = {
        dataset: (
            load_results[dataset].merged if dataset in load_results else MergeResult()
        )
        for dataset in DATASETS
    }
    return union_long_form(
        *(
            result.with_rest_of(store.table_of(dataset))
            for dataset, result in merge_results.items()
        )
    )


def answers_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time summary with fresh metrics (`derived`) and after a feed merge makes them stale (`merged`)."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark, base=folder)

    def build_summary(state: str) -> DataFrame:
        return question_answers(spark, store.with_inputs(folder)).select(
            F.lit(state).alias("state"), "*"
        )

    def merge_feed(dataset: Dataset) -> None:
        upsert(store, dataset, convert_raw_rows(inputs.feed(dataset), dataset))

    derive(store)
    pre_merge_summary = build_summary("derived")
    run_concurrently(spark, *(partial(merge_feed, dataset) for dataset in DATASETS))
    return pre_merge_summary.unionByName(build_summary("merged"))


def store_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five tables' checksums as `stored`, after the landed files are `loaded`, and once `replayed`."""
    store = Store.scratch(spark, base=folder)
    files = Inputs(spark, folder).files_in_portions()
    replace_metrics(store)
    snapshots = []
    for pass_no, state in enumerate(("stored", "loaded", "replayed")):
        if pass_no:
            transform(store, run := Run(), files=files)
            derive(store, run)
        checksums = reduce(
            DataFrame.union,
            (
                maintenance.compute_table_checksum(store, table.spec.name)
                for table in store.main_tables
            ),
        )
        snapshots.append(
            materialize(checksums, "checksums").withColumns(
                {"passes": F.lit(pass_no), "state": F.lit(state)}
            )
        )
    has_changed = F.col("checksum") != F.lag("checksum").over(
        Window.partitionBy("table_name").orderBy("passes")
    )
    all_checksums = reduce(DataFrame.union, snapshots)
    return all_checksums.select(
        "table_name", "state", "row_count", has_changed.alias("changed"), "checksum"
    )


def publish_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the report to `output` and return control totals of the published marts."""
    store = Store.scratch(spark, base=folder)
    marts = report.publish_report(
        store, Inputs(spark, folder).regions, output or scratch_folder(spark, "report")
    )
    return report.compute_control_totals(marts)


def month_backfill(
    spark: SparkSession,
    folder: str,
    now: datetime = EXAMPLE_NOW,
    months: int = policy.BACKFILL_MONTHS,
) -> DataFrame:
    """Backfill whole months from the feeds into an empty store and return its metrics."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark)
    loads.backfill(store, inputs.feed(), inputs.regions, now, months)
    return store.metrics.read()


def scheduled_refresh(
    spark: SparkSession, folder: str, now: datetime = EXAMPLE_NOW
) -> DataFrame:
    """Run the scheduled incremental refresh on the stored tables and return the published findings."""
    inputs = Inputs(spark, folder)
    store = Store.scratch(spark, base=folder)
    return loads.refresh(
        store, inputs.feed(), inputs.regions, scratch_folder(spark, "report"), now
    )["findings"]


def rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every table from the landed files alone and return the metrics."""
    store = Store.scratch(spark)
    loads.rebuild(store, Inputs(spark, folder).files_in_portions())
    return store.metrics.read()


def adhoc_sql(
    spark: SparkSession, folder: str, text: str = EXAMPLE_QUESTION
) -> DataFrame:
    """Run a read-only ad hoc SQL query on the stored tables and metrics, returning results up to the row limit."""
    return run_query(Store.scratch(spark, base=folder), text)


def _transform_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    store = Store.scratch(spark, base=folder)
    load = transform(
        store, datasets=[dataset], files=Inputs(spark, folder).files_in_portions()
    )[dataset]
    return load.merged.with_rest_of(store.table_of(dataset))
