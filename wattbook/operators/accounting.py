"""Reconciliation of stored data against landed files and quarantined records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.functions.variants import json_string, member, with_parsed_json
from wattbook.functions.wire import parse_hour, with_columns_evaluated_once
from wattbook.operators.documents import extract_readings, is_document
from wattbook.operators.revisions import winner
from wattbook.operators.validation import READING_KEY
from wattbook.policy import DEMAND_KIND
from wattbook.schemas import DEMAND, FUELMIX, QUARANTINE
from wattbook.sources.scratch import materialize


def landing_audit(
    files: DataFrame,
    stored: DataFrame,
    quarantine: DataFrame,
    rules: FlagRules = CURRENT_FLAG_RULES,
) -> DataFrame:
    """Count each landed file's records by status: stored, superseded, pending, quarantined or pending quarantine.

    `stored` contains both hourly tables in long form. Only the winning revision per key and the distinct rejects are
    looked up; all other records are superseded. A file's first reading also carries the file-level metadata, so each
    file is parsed only once.
    """
    is_rejected = F.isnotnull("raw")
    verdict = F.when(F.col("is_row"), "ok").otherwise(F.col("reason"))
    file_entries = F.array(
        F.lit(None), F.struct("file_name", "row_count", verdict.alias("verdict"))
    )
    row_entries = F.slice(
        file_entries, 1, F.when(F.col("position") > 0, 1).otherwise(2)
    )
    readings = extract_readings(files).withColumn("file", F.explode(row_entries))
    grouped = readings.groupBy(
        *READING_KEY, "raw", F.when(is_rejected, F.col("file_name")), "file"
    )
    columns = [
        *READING_KEY,
        "raw",
        "winner.file_name",
        "winner.fetched_at",
        "winner.mwh",
        "elements",
        "file",
    ]
    deduplicated = materialize(
        grouped.agg(winner(readings), F.count("*").alias("elements")).select(columns),
        "audit",
    )
    candidates = deduplicated.filter("file IS NULL")
    verdicts = deduplicated.filter("file IS NOT NULL").select("file.*")

    mwh = F.col("mwh")
    fetched_at = F.col("fetched_at")
    existing = F.col("held")
    flags = F.when(F.col("dataset") == DEMAND.name, rules.demand(mwh)).otherwise(
        rules.generation(mwh, F.col("kind"))
    )
    is_stored = (
        (existing["fetched_at"] == fetched_at)
        & (existing["mwh"] == mwh)
        & (existing["quality_flags"] == flags)
    )
    status = (
        F.when(existing["fetched_at"] > fetched_at, "rows_superseded")
        .when(is_stored, "rows_stored")
        .otherwise("rows_pending")
    )
    stored_values = stored.select(
        *READING_KEY, F.struct("fetched_at", "mwh", "quality_flags").alias("held")
    )
    latest = candidates.filter(~is_rejected).join(
        stored_values, list(READING_KEY), "left"
    )
    rejects = candidates.filter(is_rejected).join(
        quarantine, list(QUARANTINE.key), "left"
    )
    reject_status = F.when(F.isnull("run_id"), "rejects_pending").otherwise(
        "rows_quarantined"
    )
    statuses = latest.select(
        "file_name", status.alias("fate"), F.lit(1).alias("elements")
    ).union(rejects.select("file_name", reject_status, "elements"))

    count_cols = ["rows_stored", "rows_pending", "rows_quarantined", "rejects_pending"]
    counts = statuses.groupBy("file_name").agg(
        *(
            F.sum(F.when(F.col("fate") == name, F.col("elements"))).alias(name)
            for name in count_cols
        )
    )
    superseded = F.coalesce(
        F.col("row_count") - sum(map(F.col, count_cols)), F.lit(0)
    ).alias("rows_superseded")
    is_processed = (F.col("rows_pending") + F.col("rejects_pending") == 0).alias(
        "absorbed"
    )
    documents = files.filter(is_document()).select(
        "file_name", F.substring_index("file_name", "_", 1).alias("dataset")
    )
    with_verdicts = documents.join(verdicts, "file_name", "left").fillna(
        {"verdict": "ok"}
    )
    with_counts = with_verdicts.join(counts, "file_name", "left").fillna(0, count_cols)
    return with_counts.select(
        "file_name",
        "dataset",
        "verdict",
        count_cols[0],
        superseded,
        *count_cols[1:],
        is_processed,
    )


def quarantine_outcomes(quarantine: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each reject by its hour's stored value: `replaced` (at least as new), `stale`, `missing` or `no_key`.

    `stored` contains both hourly tables in long form.
    """

    def extract_string(field: str) -> Column:
        return F.nullif(json_string(member("element", field)), F.lit(""))

    fields = with_columns_evaluated_once(
        with_parsed_json(quarantine.drop("error"), "raw", "element"),
        **{
            field: extract_string(field)
            for field in ("respondent", "period", DEMAND.kind_field, FUELMIX.kind_field)
        },
    )
    fuel = F.col(FUELMIX.kind_field)
    is_demand = F.col(DEMAND.kind_field) == DEMAND_KIND
    key = {
        "dataset": F.when(fuel.isNotNull(), FUELMIX.name).when(is_demand, DEMAND.name),
        "region": F.col("respondent"),
        "period_utc": parse_hour(F.col("period")),
        "kind": F.coalesce(fuel, F.lit(DEMAND_KIND)),
    }
    has_key = (
        key["dataset"].isNotNull()
        & key["region"].isNotNull()
        & key["period_utc"].isNotNull()
    )
    keyed = fields.select(
        *QUARANTINE.key,
        "run_id",
        *(F.when(has_key, expr).alias(name) for name, expr in key.items()),
    )
    stored_values = stored.selectExpr(
        *key, "mwh AS stored_mwh", "fetched_at AS stored_fetched_at"
    )
    outcome = F.expr("""
        CASE WHEN dataset IS NULL THEN 'no_key'
             WHEN stored_fetched_at IS NULL THEN 'missing'
             WHEN stored_fetched_at >= fetched_at THEN 'replaced'
             ELSE 'stale' END AS outcome
    """)
    # Null keys would all shuffle to one task. Avoid the skew by salting them with the raw text in place of a region.
    salted = keyed.withColumn("place", F.coalesce("region", "raw"))
    lookup = stored_values.withColumnRenamed("region", "place")
    join_keys = ["place" if name == "region" else name for name in key]
    joined = salted.join(lookup.join(salted, join_keys, "left_semi"), join_keys, "left")
    return joined.select(
        *QUARANTINE.key, "run_id", outcome, *key, "stored_mwh", "stored_fetched_at"
    )
