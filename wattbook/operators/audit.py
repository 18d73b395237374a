"""Audit queries for quality flags, quarantine, the run ledger and table checksums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.functions.clock import to_utc_date
from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.operators.revisions import (
    apply_incoming,
    to_long_form,
    join_stored_and_incoming,
)
from wattbook.schemas import DATASETS, RUN_LEDGER, Dataset


def quality_summary(
    demand: DataFrame, fuelmix: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count stored rows per flag string (`a,b` is its own group) and the total number of rows ever quarantined."""
    flag_counts = (
        demand.select("quality_flags")
        .unionByName(fuelmix.select("quality_flags"))
        .filter(F.col("quality_flags") != "")
        .groupBy(F.lit("flag").alias("kind"), F.col("quality_flags").alias("label"))
        .agg(F.count("*").alias("row_count"))
    )
    quarantine_total = quarantine.select(
        F.lit("quarantine").alias("kind"),
        F.lit("total").alias("label"),
        F.count("*").alias("row_count"),
    )
    return flag_counts.unionByName(quarantine_total)


def find_outdated_flags(
    table: DataFrame, dataset: Dataset, rules: FlagRules = CURRENT_FLAG_RULES
) -> DataFrame:
    """Return the stored rows whose flags differ from those produced by `rules`."""
    compared = table.withColumn("new_flags", rules.of_table(dataset)).withColumnRenamed(
        "quality_flags", "old_flags"
    )
    return to_long_form(
        compared.filter(F.col("old_flags") != F.col("new_flags")), dataset
    ).select(
        "dataset",
        "region",
        "period_utc",
        "kind",
        "mwh",
        "old_flags",
        "new_flags",
        "fetched_at",
    )


def checksum(table: DataFrame) -> DataFrame:
    """Return one row with `row_count` and a `checksum` of all columns, independent of row order and file layout."""
    hashes = table.select(_row_hash(table.columns).alias("row"))
    return hashes.agg(_checksum_agg("row").alias("table")).select("table.*")


def replay_checksums(
    stored: DataFrame, incoming: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return a table's `checksum` and `changed` flag as `stored`, after a batch is `merged` and after it is `replayed`.

    Each key matches the same incoming row in both merges, so all three states are computed from a single join.
    """
    columns = dataset.table.columns
    states = ("stored", "merged", "replayed")
    row_hash = F.when(F.isnotnull("fetched_at"), _row_hash(columns))
    joined = join_stored_and_incoming(stored, incoming, dataset).withColumn(
        "stored", row_hash
    )
    for state in states[1:]:
        joined = apply_incoming(joined, dataset).withColumn(state, row_hash)

    def build_state_row(state: str, previous: str | None) -> Column:
        changed = (
            F.col(f"{state}.checksum") != F.col(f"{previous}.checksum")
            if previous
            else F.lit(None).cast("boolean")
        )
        fields = [f"{state}.row_count", changed.alias("changed"), f"{state}.checksum"]
        return F.struct(F.lit(state).alias("state"), *fields)

    checksums = joined.agg(*(_checksum_agg(state).alias(state) for state in states))
    state_rows = F.array(*map(build_state_row, states, (None, *states)))
    return checksums.select(
        F.lit(dataset.table.name).alias("table_name"), F.inline(state_rows)
    )


def _row_hash(columns: list[str]) -> Column:
    """Hash the columns together with their null indicators.

    Spark's hash skips nulls, so it would otherwise miss a value moving into a null column.
    """
    return F.xxhash64(*sorted(columns), *map(F.isnull, sorted(columns)))


def _checksum_agg(hash_col: str) -> Column:
    """Aggregate row hashes into `row_count` and `checksum`. Combining them with sum and XOR avoids a sort."""
    row_count = F.count(hash_col)
    digest = F.sha2(
        F.concat_ws(
            ":",
            row_count,
            F.sum(F.col(hash_col).cast("decimal(28,0)")),
            F.bit_xor(hash_col),
        ),
        256,
    )
    return F.struct(row_count.alias("row_count"), digest.alias("checksum"))


def recent_runs(
    ledger: DataFrame,
    limit: int = policy.DASHBOARD_RUNS,
    report_limit: int = policy.REPORT_RUNS,
) -> DataFrame:
    """Return the latest `limit` ledger rows, numbered from 1. The first `report_limit` also appear in the report."""
    sort_keys = [
        (-F.unix_micros("started_at")).alias("age"),
        F.col("run_id"),
        F.col("stage"),
    ]
    latest = (
        ledger.select(*sort_keys, *RUN_LEDGER.values)
        .orderBy("age", *RUN_LEDGER.key)
        .limit(limit)
    )
    numbered = latest.select(
        F.posexplode(F.sort_array(F.collect_list(F.struct("*")))).alias("place", "run")
    )
    return numbered.select(
        "run.run_id",
        "run.stage",
        (F.col("place") + 1).alias("recency"),
        (F.col("place") < report_limit).alias("in_report"),
        *(f"run.{column}" for column in RUN_LEDGER.values),
    )


def quarantine_per_day(ledger: DataFrame) -> DataFrame:
    """Count newly quarantined rows for each UTC day on which a transform ran."""
    return (
        ledger.filter(F.col("stage").startswith("transform"))
        .groupBy(to_utc_date("started_at").alias("day_utc"))
        .agg(F.sum("rows_quarantined").alias("rows_quarantined"))
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Rank the fields named in validation errors by their number of quarantined rows.

    Ranks are computed from the distinct reject counts, of which there are at most sqrt(2n) for n field occurrences.
    """
    error_fields = F.array_distinct(
        F.transform(
            F.split("error", "; "), lambda error: F.substring_index(error, ":", 1)
        )
    )
    field_counts = (
        quarantine.select("run_id", F.explode(error_fields).alias("field_name"))
        .groupBy("field_name")
        .agg(F.count("*").alias("rejects"), F.count_distinct("run_id").alias("runs"))
    )
    rejects = F.col("rejects")
    histogram = (
        field_counts.groupBy("rejects")
        .count()
        .select(F.collect_list(F.struct("rejects", "count")))
        .scalar()
    )
    rank = F.aggregate(
        F.filter("levels", lambda bucket: bucket["rejects"] > rejects),
        F.lit(1).cast("long"),
        lambda acc, bucket: acc + bucket["count"],
    )
    return field_counts.withColumn("levels", histogram).select(
        "field_name",
        "rejects",
        "runs",
        (rejects / quarantine.select(F.count("*")).scalar()).alias("reject_share"),
        rank.cast("int").alias("reason_rank"),
    )


def ledger_by_commit(ledger: DataFrame) -> DataFrame:
    """Aggregate volumes, quarantine rate, replays and runtime per commit and stage."""
    counters = ("rows_received", "rows_quarantined", "rows_upserted", "api_calls")
    return ledger.groupBy("git_sha", "stage").agg(
        F.count("*").alias("runs"),
        F.min("started_at").alias("first_started_at"),
        *(F.sum(counter).alias(counter) for counter in counters),
        F.try_divide(F.sum("rows_quarantined"), F.sum("rows_received")).alias(
            "quarantine_rate"
        ),
        F.count_if((F.col("rows_valid") > 0) & (F.col("rows_upserted") == 0)).alias(
            "replay_runs"
        ),
        F.avg("runtime_seconds").alias("avg_runtime_seconds"),
    )


def stopped_runs(ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return transform runs that are missing a ledger row or whose logged and stored quarantine counts differ."""
    logged = ledger.filter(
        F.col("stage").isin([f"transform_{dataset.name}" for dataset in DATASETS])
    )
    run_records = logged.select("run_id", "stage", "rows_quarantined").unionByName(
        quarantine.select("run_id"), allowMissingColumns=True
    )
    runs = run_records.groupBy("run_id").agg(
        F.count("stage").alias("stages_logged"),
        F.coalesce(F.sum("rows_quarantined"), F.lit(0)).alias("ledger_quarantined"),
        F.count_if(F.isnull("stage")).alias("stored_quarantined"),
    )
    is_incomplete = F.col("stages_logged") < len(DATASETS)
    return runs.filter(
        is_incomplete | (F.col("ledger_quarantined") != F.col("stored_quarantined"))
    )


def quarantine_spikes(
    ledger: DataFrame,
    min_rows: int = policy.ALERT_MIN_ROWS,
    factor: float = policy.ALERT_RATE_FACTOR,
    baseline_days: int = policy.ALERT_BASELINE_DAYS,
) -> DataFrame:
    """Return transform runs with at least `min_rows` quarantined, at a rate above `factor` times the baseline.

    The baseline is the stage's rate over the preceding UTC days. Runs without a baseline are excluded.
    """
    runs = ledger.filter(F.col("stage").startswith("transform")).withColumn(
        "day", F.unix_date(to_utc_date("started_at"))
    )
    lookback = (
        Window.partitionBy("stage").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    baseline_rate = F.try_divide(
        F.sum("quarantined").over(lookback), F.sum("received").over(lookback)
    )
    baselines = (
        runs.groupBy("stage", "day")
        .agg(
            F.sum("rows_quarantined").alias("quarantined"),
            F.sum("rows_received").alias("received"),
        )
        .select("stage", "day", baseline_rate.alias("usual_rate"))
    )
    rate = F.try_divide("rows_quarantined", "rows_received")
    return (
        runs.filter(F.col("rows_quarantined") >= min_rows)
        .join(baselines, ["stage", "day"])
        .filter(rate > factor * F.col("usual_rate"))
        .select(
            "run_id",
            "stage",
            "started_at",
            "git_sha",
            "rows_quarantined",
            rate.alias("rate"),
            "usual_rate",
        )
    )
