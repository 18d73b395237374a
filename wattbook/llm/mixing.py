"""Mix data sources according to target weights, using only DataFrame functions.

Each source gets a word budget, which is filled with as many full epochs as fit. The remainder is sampled in a seeded
random order, up to the exact word. This cutoff is located using prefix sums over hash key ranges. Each document's
allocation is determined by comparing its key with the cutoff, so document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.llm.frames import Workspace, unwrap_rows
from wattbook.llm.words import NOT_SPACE_PATTERN, SPACE_PATTERN

ROWS_PER_RANGE = 100_000
_MIN_RANGE_BITS = 6


@dataclass(frozen=True)
class MixingConfig:
    """Source weights and sampling limits for a data mix.

    `weights` maps sources to weights, defaulting to 0 for unlisted sources. A sequence of weights is assigned
    round-robin to the sources in code point order, nulls last. The total budget is `volume` times the corpus word
    count, split by weight. Each source is capped at `max_epochs` times its own word count, and any excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and no weight, volume or epoch limit may be negative"
            )


def word_count(text: Column | str) -> Column:
    return F.coalesce(
        F.regexp_count(text, F.lit(f"{NOT_SPACE_PATTERN}+")), F.lit(0)
    ).cast("long")


def build_mixing_plan(
    documents: DataFrame,
    config: MixingConfig,
    id_column="doc_id",
    text_column="text",
    source_column="source",
) -> DataFrame:
    """Return one row per input row with its id, `size`, `source_size`, its source's `target`, `taken` and `source`.

    Sizes are word counts. `taken` includes repeats and sums to the rounded target for each source. A null source is
    treated as a regular source, and null or blank texts have size 0. Rows with the same id, text and source share a
    key. If the cutoff falls on that key, they split the remaining budget equally, each rounded to the nearest word.
    """
    with Workspace(documents.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.result(
            _compute_document_sizes(
                documents, config, id_column, text_column, source_column
            )
        )
        cutoffs = workspace.result(_compute_cutoffs(doc_sizes, config, workspace))
    sampled_words = F.col("whole_copies") * F.col("size") + F.col("extra_words")
    return _with_allocations(doc_sizes, cutoffs).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_sources(
    documents: DataFrame,
    config: MixingConfig,
    id_column="doc_id",
    text_column="text",
    source_column="source",
) -> DataFrame:
    """Return the mix described by `build_mixing_plan`, with the input columns and one row per sampled document copy.

    The copy at a source's cutoff is truncated after the last word within budget. Texts without words are dropped.
    """
    with Workspace(documents.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.table(
            _compute_document_sizes(
                documents, config, id_column, text_column, source_column
            )
        )
        cutoffs = workspace.result(_compute_cutoffs(doc_sizes, config, workspace))
    non_blank = documents.filter(F.col(text_column).rlike(NOT_SPACE_PATTERN))
    keyed = non_blank.select(
        *_source_and_key_columns(config, id_column, text_column, source_column),
        F.struct("*").alias("row"),
    )
    copies = F.col("whole_copies") + F.sign("extra_words").cast("long")
    exploded = (
        _with_allocations(keyed, cutoffs)
        .filter(copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    )
    text = F.col("row")[text_column]
    extra_words = F.col("extra_words").cast("int")
    parts = F.split(
        text, F.lit(f"(?={SPACE_PATTERN})(?<!{SPACE_PATTERN})(?!^)"), extra_words + 1
    )
    sampled_text = F.when(F.col("copy") <= F.col("whole_copies"), text).otherwise(
        F.array_join(F.slice(parts, 1, extra_words), "")
    )
    return unwrap_rows(exploded, {text_column: sampled_text})


def compute_source_targets(source_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Add a `target` word count to `source_sizes`, which has one row per `source` with its `source_size`.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all
    preceding sources are capped gives a words-per-weight level for the rest. The highest level is the correct one.
    """
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        weight = F.lit([float(weight) for weight in config.weights])[
            source_index % len(config.weights)
        ]
    cap = F.col("source_size") * float(config.max_epochs)
    fill_order = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(
            F.sum(value).over(fill_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        )

    remaining_words = F.sum("source_size").over(full_window) * float(
        config.volume
    ) - sum_preceding(cap)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(
        F.col("weight")
    )
    levels = source_sizes.withColumn("weight", weight).withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    uncapped_target = F.col("weight") * F.coalesce(
        F.max("level").over(full_window), F.lit(0.0)
    )
    return levels.select(
        "source", "source_size", F.least(cap, uncapped_target).alias("target")
    )


def _source_and_key_columns(
    config: MixingConfig, id_column: str, text_column: str, source_column: str
) -> list[Column]:
    key = F.xxhash64(F.lit(config.seed), id_column, text_column)
    return [F.col(source_column).cast("string").alias("source"), key.alias("key")]


def _compute_document_sizes(
    documents: DataFrame,
    config: MixingConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    source_and_key = _source_and_key_columns(
        config, id_column, text_column, source_column
    )
    return documents.select(
        F.col(id_column).alias("id"),
        *source_and_key,
        word_count(text_column).alias("size"),
    )


def _join_on_source(
    left: DataFrame, right: DataFrame, how: str = "inner", also: Column | None = None
) -> DataFrame:
    same_source = F.col("source").eqNullSafe(F.col("its_source"))
    renamed = right.withColumnRenamed("source", "its_source")
    return left.join(
        renamed, same_source if also is None else same_source & also, how
    ).drop("its_source")


def _compute_cutoffs(
    doc_sizes: DataFrame, config: MixingConfig, workspace: Workspace
) -> DataFrame:
    """Compute each source's target, full `epochs`, and the `cut_key` contributing `cut_words` to its partial epoch.

    Hash keys are uniformly distributed, so their leading bits split a source of any size into balanced ranges. A key's
    prefix sum is the total of the preceding ranges plus its prefix sum within its own range. The second term is only
    needed for the range containing the cutoff.
    """
    range_bits = max(
        _MIN_RANGE_BITS, (doc_sizes.count() // ROWS_PER_RANGE).bit_length()
    )
    bucketed = doc_sizes.withColumn("range", F.shiftright("key", 64 - range_bits))
    range_totals = workspace.table(
        bucketed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    targets = compute_source_targets(
        range_totals.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    budgets = workspace.table(
        targets.withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
    )
    cutoff_ranges = _find_cutoff_rows(
        _join_on_source(range_totals, budgets.select("source", "rest")), "range"
    )
    range_lookup = cutoff_ranges.select(
        "source", F.col("range").alias("last_range"), "rest"
    )
    in_range = _join_on_source(
        bucketed,
        workspace.table(range_lookup),
        also=F.col("range") == F.col("last_range"),
    )
    key_totals = in_range.groupBy("source", "rest", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    cutoff_words = (
        F.round(F.col("rest") / F.col("rows")).cast("long").alias("cut_words")
    )
    cutoffs = _find_cutoff_rows(key_totals, "key").select(
        "source", F.col("key").alias("cut_key"), cutoff_words
    )
    return _join_on_source(budgets.drop("budget", "rest"), cutoffs, "left")


def _find_cutoff_rows(df: DataFrame, order_column: str) -> DataFrame:
    """Return each source's row where the prefix sum of `words` reaches `rest`, setting `rest` to that row's budget."""
    window = (
        Window.partitionBy("source")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining = F.col("rest") - F.sum("words").over(window) + F.col("words")
    return df.withColumn("rest", remaining).filter(
        F.col("rest").between(1, F.col("words"))
    )


def _with_allocations(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `whole_copies` and `extra_words` by comparing each row's key with its source's cutoff.

    `cutoffs` is materialized with one row per source, so Spark broadcasts it if it is small enough.
    """
    key, cutoff_key = F.col("key"), F.col("cut_key")
    return _join_on_source(df, cutoffs).withColumns(
        {
            "whole_copies": F.col("epochs") + F.when(key < cutoff_key, 1).otherwise(0),
            "extra_words": F.when(key == cutoff_key, F.col("cut_words")).otherwise(0),
        }
    )
