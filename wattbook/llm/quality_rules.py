"""Quality filter based on text statistics, two fixed heuristics and a boosted tree classifier trained on labels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    counts_per_row,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
)
from wattbook.llm.batches import byte_view, list_view, map_text
from wattbook.llm.boosting import BoostingConfig, Forest, fit_forest
from wattbook.llm.frames import hash_sample
from wattbook.llm.words import Words, between, is_any_of, is_space

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 50_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

# Model features as (numerator, denominator, monotonic constraint): 1 is increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
)


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the `STATISTICS` columns, which are all 0 for null or blank text. Words are split on whitespace.

    `word_chars` counts code points in words, and `n_symbols` counts `SYMBOLS`. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram repeated in
    the text, including its first occurrence. `n_doubled_words` counts words equal to the previous word. Only ASCII
    capitals and digits are counted.
    """
    statistics = map_text(
        text_column,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    return documents.withColumns({name: statistics[name] for name in STATISTICS})


def fit_quality_trees(
    doc_stats: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> Forest:
    """Fit boosted trees on at most `max_rows` labelled rows of `with_statistics` output, sampled by id hash.

    Null ids and null labels are ignored, and an id with several labels is positive only if all of them are. Rows are
    deduplicated. With no labelled rows, the model accepts every text.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("good")
    ).dropna()
    doc_labels = valid_labels.groupBy("id").agg(F.min("good").alias("good"))
    examples = (
        doc_stats.select(F.col(id_column).alias("id"), *STATISTICS)
        .distinct()
        .join(doc_labels, "id")
    )
    sample = (
        hash_sample(examples, max_rows, "id", *STATISTICS)
        .select(_build_features().alias("features"), "good")
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    targets = sample["good"].to_numpy()
    return fit_forest(
        features, targets, [constraint for *_, constraint in FEATURES], config
    )


def evaluate_quality(
    doc_stats: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Add `base_failed`, `kept` and `quality_score` to the output of `with_statistics`.

    The score is the predicted probability that a text is good. Texts that are too short (including null or empty ones)
    or too repetitive fail the fixed heuristics. The rest are kept if their score is at least `threshold`.
    """
    score = F.arrow_udf(
        lambda features: pa.array(forest.probabilities(_to_feature_matrix(features))),
        "double",
    )(_build_features())
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return doc_stats.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= threshold),
            "quality_score": score,
        }
    )


def _build_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return list_view(features)[0].reshape(-1, len(FEATURES))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = byte_view(texts)
    is_word_byte = ~is_space(data)
    words = Words.cut(data, offsets, is_word_byte)
    word_ids, distinct_words = words.numbered()
    word_offsets = lengths_to_offsets(words.per_text)
    row_indices = lengths_to_row_indices(words.per_text)
    row_word_keys = row_indices * len(distinct_words) + word_ids
    n_lines, n_distinct_lines = _count_lines(data, offsets)
    word_bytes = np.diff(byte_view(words.values)[1][word_offsets])
    counts = {
        "n_words": words.per_text,
        "word_chars": word_bytes - counts_per_row(data & 0xC0 == 0x80, offsets),
        "n_symbols": counts_per_row(is_any_of(data, SYMBOLS), offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": counts_per_row(
            _repeated_ngram_mask(row_word_keys, word_ids, row_indices), word_offsets
        ),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_text(row_word_keys, word_offsets),
        "n_doubled_words": counts_per_row(
            row_word_keys[1:] == row_word_keys[:-1], word_offsets
        ),
        "n_capitals": counts_per_row(between(data, ord("A"), ord("Z")), offsets),
        "n_digits": counts_per_row(between(data, ord("0"), ord("9")), offsets),
        "n_exclamations": counts_per_row(data == ord("!"), offsets),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _count_distinct_per_text(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct keys in each text. A text's keys must all be smaller than those of the next text."""
    return np.diff(np.searchsorted(run_offsets(np.sort(keys))[:-1], offsets))


def _count_lines(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lines = Words.cut(data, offsets, data != ord("\n"))
    line_ids, distinct_lines = lines.numbered()
    is_non_blank = ~pc.ascii_is_space(distinct_lines.view(pa.string())).to_numpy(
        zero_copy_only=False
    )[line_ids]
    n_lines = counts_per_row(is_non_blank, lengths_to_offsets(lines.per_text))
    return n_lines, _count_distinct_per_text(
        (lengths_to_row_indices(lines.per_text) * len(distinct_lines) + line_ids)[
            is_non_blank
        ],
        lengths_to_offsets(n_lines),
    )


def _repeated_ngram_mask(
    row_word_keys: np.ndarray, word_ids: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that repeats within the same text.

    Uses prefix doubling: 2-, 4- and 8-grams get ids from the ids of their two halves. An n-gram remains a candidate
    for the next round only if both halves repeat.
    """
    starts = np.flatnonzero(row_indices[:-1] == row_indices[1:])
    keys = row_word_keys[starts] * (word_ids.max(initial=0) + 1) + word_ids[starts + 1]
    for ngram_size in (2, 4, 8):
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        starts = starts[counts[ngram_ids] > 1]
        ngram_ids = ngram_ids[counts[ngram_ids] > 1]
        if ngram_size < 8:
            ids_by_position = np.full(len(row_indices) + ngram_size, -1)
            ids_by_position[starts] = ngram_ids
            starts = starts[ids_by_position[starts + ngram_size] >= 0]
            keys = (
                ids_by_position[starts] * len(counts)
                + ids_by_position[starts + ngram_size]
            )
    mask = np.zeros(len(row_indices), bool)
    mask[starts[:, None] + np.arange(8)] = True
    return mask
