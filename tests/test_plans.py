"""Tests for physical plan properties that query results on small datasets cannot reveal."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from wattbook.operators.metrics import derive_metrics
from wattbook.operators.pages import fetch_status, deduplicate_pages, page_verdicts
from wattbook.operators.selection import LoadWindow, scan_window
from wattbook.plans.derive import derive
from wattbook.queries import analysis, conversion, landing, quality, reporting
from wattbook.schemas import API_PAGES
from wattbook.sources.inputs import Inputs
from wattbook.sources.scratch import materialize
from wattbook.sources.store import Store

LAZY_QUERIES = [
    landing.envelope_gate,
    landing.bronze_rejects,
    landing.source_window_scan,
    conversion.convert_fuelmix,
    conversion.revision_lag,
    conversion.revision_impact,
    conversion.trace_to_bronze,
    reporting.findings_text,
    reporting.custom_findings,
    reporting.latest_series,
    reporting.aligned_daily_axis,
    reporting.hourly_profile,
    reporting.trend_buckets,
    quality.coverage_gaps,
    quality.region_freshness,
    quality.quarantine_reasons,
    analysis.fuel_vocabulary,
    analysis.duck_curve_depth,
    analysis.share_trend,
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        yield


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, tiny, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython", get_physical_plan(query(spark, tiny))
    )


def test_derive_metrics_shuffles_once_without_sorting_and_prunes_unused_columns(
    spark, tiny
):
    inputs = Inputs(spark, tiny)
    plan = get_physical_plan(derive_metrics(inputs.demand, inputs.fuelmix))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["region", "_first_hour"]]
    assert "Sort" not in plan
    assert "quality_flags" not in plan and "fetched_at" not in plan


def test_revisions_are_parsed_once_and_partially_aggregated_before_shuffle(spark, tiny):
    plan = get_physical_plan(conversion.convert_fuelmix(spark, tiny))
    assert plan.count("RLIKE") == 2
    assert plan.index("Exchange hashpartitioning(region") < plan.index("partial_max")
    assert "respondent_name" not in plan


def test_json_is_reparsed_only_for_numeric_edge_cases(spark, tiny):
    plan = get_physical_plan(landing.bronze_rejects(spark, tiny))
    assert (
        plan.count("parseJson(") == 2
        and len(re.findall(r"parseJson\(CASE WHEN RLIKE\(body", plan)) == 1
    )


def test_only_duplicate_pages_are_sorted_and_shuffled(spark, tiny):
    inputs = Inputs(spark.newSession(), tiny)
    pages = deduplicate_pages(
        inputs.pages, materialize(page_verdicts(inputs.pages), "verdicts")
    )
    unique_plan, duplicates_plan = get_physical_plan(pages).split("\n   +- ")
    assert "LeftAnti" in unique_plan and "SortAggregate" in duplicates_plan
    assert not re.search("Sort|Exchange", unique_plan.partition("body#")[0])


@pytest.fixture(scope="module")
def derived(spark, tiny, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("derived")), tiny)
    derive(store)
    return store


@pytest.mark.parametrize(
    "query",
    [
        reporting.question_answers,
        reporting.day_max_ramp,
        reporting.latest_series,
        analysis.duck_curve_depth,
    ],
    ids=lambda query: query.__name__,
)
def test_query_reads_materialized_metrics_instead_of_fuelmix(
    spark, tiny, derived, query
):
    result = query(spark, derived.with_inputs(tiny))
    assert "fuelmix_hourly" not in get_physical_plan(
        result
    ) and "metrics_hourly" in get_physical_plan(result)
    assert_same_table(result.toArrow(), query(spark, tiny).toArrow())


def test_fetch_status_parses_pages_once_for_both_offset_levels(spark, tiny):
    status = fetch_status(page_verdicts(Inputs(spark, tiny).read(API_PAGES)))
    status.collect()
    final_plan, _, _ = get_physical_plan(status).partition("== Initial Plan ==")
    assert final_plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [reporting.hourly_recent, reporting.custom_findings, landing.source_window_scan],
)
def test_time_window_filters_are_pushed_down_to_both_scans(spark, tiny, query):
    assert (
        sum(
            "GreaterThanOrEqual(period" in filters
            for filters in get_pushed_filters(query(spark, tiny))
        )
        == 2
    )


def test_month_filter_is_pushed_down_to_base_table_scan(spark, tiny, tmp_path):
    (filters,) = get_pushed_filters(
        Store(spark, str(tmp_path), tiny).demand.read([202312, 202401])
    )
    assert (
        filters.count("GreaterThanOrEqual(period_utc")
        == filters.count("LessThan(period_utc")
        == 1
    )


def test_region_shuffle_join_splits_skewed_partition(spark, tiny):
    regions = Inputs(spark, tiny).regions
    skewed_feed = spark.range(40_000, numPartitions=8).select(
        F.lit("fuelmix").alias("dataset"),
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 2 == 0, regions.first().region)
        .otherwise(F.hex("id"))
        .alias("respondent"),
        *(
            F.hex("id").alias(column)
            for column in ("fetched_at", "period", "kind", "value")
        ),
    )
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_thresholds):
        selected = scan_window(skewed_feed, regions, LoadWindow("0", "Z"))
        assert len(selected.collect()) >= 20_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(selected)
