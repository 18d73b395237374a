"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Binary features are scaled by their log odds ratio, as in Wang and Manning (2012), so a small labelled set is enough to
separate predictive words from those that merely co-occur with them.

L1 regularisation drives all but a few weights to exactly 0, so the model is a small sorted array shipped with every
task, and scoring takes one pass with no shuffle. The hashes are wide enough that collisions are negligible even for
long texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lookup_sorted,
    lengths_to_row_indices,
    run_offsets,
    sigmoid,
)
from wattbook.llm.batches import columns, map_text, split_batches_by_bytes
from wattbook.llm.frames import Workspace, hash_sample
from wattbook.llm.words import split_lowercase_words

THRESHOLD = 0.7

# Word offsets of each feature template, relative to its first word: unigram, bigram and two skip-grams.
TEMPLATES = ((0,), (0, 1), (0, 2), (0, 3))

_FEATURE_BITS = 44
_FILTER_BITS = 18
_COUNTER_BITS = 26
_BIAS = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and FTRL hyperparameters.

    Labelled documents are sampled in id hash order, up to `max_documents` or `max_bytes` of text. A feature is used if
    it occurs in at least `min_documents` of them, and is shrunk unless its G statistic against the labels reaches
    `full_evidence`. The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, where `n` is the sum of squared
    gradients. `toxic_weight` is the class weight of toxic documents. With `non_negative`, no feature can lower a score,
    so padding with benign text cannot hide abuse.
    """

    max_documents: int = 16_000
    max_bytes: int = 48 << 20
    min_documents: int = 3
    full_evidence: float = 20.0
    epochs: int = 6
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    toxic_weight: float = 2.0
    non_negative: bool = True


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the sorted hashes of the features with non-zero weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.features >> (_FEATURE_BITS - _FILTER_BITS)] = True
        row_indices, features = _extract_features(texts)
        is_candidate = prefilter[features >> (_FEATURE_BITS - _FILTER_BITS)]
        row_indices, features = _deduplicate_features(
            row_indices[is_candidate], features[is_candidate]
        )
        return sigmoid(
            self.bias
            + np.bincount(
                row_indices,
                lookup_sorted(self.features, self.weights, features, 0.0),
                len(texts),
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents, using text features only.

    Null ids, null labels and labels without a document are ignored. An id with several labels is toxic if any label is
    toxic, and identical texts are deduplicated. If there are no labelled documents, every text scores 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_batches(batches, config)
        yield pa.record_batch(
            {
                "features": [model.features],
                "weights": [model.weights],
                "bias": [model.bias],
            }
        )

    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    texts = documents.select(
        F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
    )
    with Workspace(documents.sparkSession, "toxicity") as workspace:
        sample = (
            _sample_training_texts(
                texts.fillna({"text": ""}), valid_labels, config, workspace
            )
            .repartition(1)
            .sortWithinPartitions("turn")
        )
        for row in sample.mapInArrow(
            fit_partition, "features array<long>, weights array<double>, bias double"
        ).collect():
            return ToxicityModel(
                np.array(row.features, np.int64), np.array(row.weights, float), row.bias
            )
    return fit_batches([], config)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold=THRESHOLD, text_column="text"
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if the score is at or above the threshold.

    A null or empty text has no features and is scored by the bias alone. Empty input returns no rows.
    """
    score = map_text(text_column, lambda texts: pa.array(model.scores(texts)), "double")
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold=THRESHOLD, text_column="text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.filter(
        map_text(
            text_column,
            lambda texts: pa.array(model.scores(texts) < threshold),
            "boolean",
        )
    )


def fit_batches(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> ToxicityModel:
    """Fit a model on batches with `text` and `toxic` columns, read in the given order."""
    sample = list(split_batches_by_bytes(batches, "text"))
    if not sample:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    vocabulary = _frequent_features(sample, config.min_documents)
    examples = []
    for batch in sample:
        row_indices, features = _deduplicate_features(*_extract_features(batch["text"]))
        feature_indices = np.searchsorted(vocabulary, features)
        row_indices, feature_indices = (
            column[vocabulary[feature_indices] == features]
            for column in (row_indices, feature_indices.astype(np.int32))
        )
        end_offsets = np.cumsum(np.bincount(row_indices, minlength=len(batch)))
        features_by_row = np.split(
            feature_indices[np.argsort(row_indices, kind="stable")], end_offsets[:-1]
        )
        examples += zip(features_by_row, *columns(batch, "toxic"))
    feature_values = compute_log_odds_ratios(examples, len(vocabulary), config)
    examples = [
        (indices[feature_values[indices] != 0], is_toxic)
        for indices, is_toxic in examples
    ]
    weights, bias = fit_ftrl(examples, len(vocabulary), config, feature_values)
    return ToxicityModel(
        vocabulary[weights != 0], (weights * feature_values)[weights != 0], bias
    )


def compute_log_odds_ratios(
    examples: list, num_features: int, config: TrainingConfig
) -> np.ndarray:
    """Return each feature's smoothed log odds ratio, shrunk towards 0 when its G statistic is low.

    All ratios are 0 if the examples contain only one class.
    """
    counts = np.zeros((2, num_features))
    toxic_fraction = np.mean([is_toxic for _, is_toxic in examples])
    if toxic_fraction in (0, 1):
        return np.zeros(num_features)
    for indices, is_toxic in examples:
        counts[int(is_toxic), indices] += 1
    prior = np.array([[1 - toxic_fraction], [toxic_fraction]])
    clean_log_rate, toxic_log_rate = np.log(counts / prior + 1)
    expected = prior * np.maximum(counts.sum(axis=0), 1)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    ratios = (toxic_log_rate - clean_log_rate) * np.clip(
        g_statistic / config.full_evidence, 0, 1
    )
    return np.maximum(ratios, 0) if config.non_negative else ratios


def fit_ftrl(
    examples: list,
    num_features: int,
    config: TrainingConfig,
    feature_values: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias on (feature indices, label) examples. The bias is not penalised."""
    z, n = np.zeros((2, num_features + 1))
    feature_values = np.append(np.broadcast_to(feature_values, num_features), 1)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = (
            np.clip(z, -config.l1, np.inf if config.non_negative else config.l1) - z
        )
        thresholded[-1] = -z[-1]
        return thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            indices, is_toxic = examples[i]
            active = np.append(indices, num_features)
            active_z = z[active]
            active_n = n[active]
            inputs = feature_values[active]
            sqrt_n = np.sqrt(active_n)
            weights = compute_weights(active_z, sqrt_n)
            gradient = (
                (sigmoid((weights * inputs).sum()) - is_toxic)
                * (config.toxic_weight if is_toxic else 1)
                * inputs
            )
            n[active] = active_n = active_n + gradient**2
            z[active] = (
                active_z
                + gradient
                - (np.sqrt(active_n) - sqrt_n) / config.alpha * weights
            )
    weights = compute_weights(z, np.sqrt(n))
    return weights[:-1], float(weights[-1])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    words = split_lowercase_words(texts, punctuation=False)
    word_ids, distinct_hashes = words.hashed()
    word_hashes = distinct_hashes[word_ids]
    row_indices = lengths_to_row_indices(words.per_text)
    occurrences = []
    for salt, template in enumerate(TEMPLATES):
        num_windows = max(0, len(word_hashes) - template[-1])
        feature_hashes = np.uint64(salt)
        for offset in template:
            feature_hashes = (
                feature_hashes ^ word_hashes[offset : offset + num_windows]
            ) * _HASH_MULTIPLIER
        is_same_row = row_indices[:num_windows] == row_indices[template[-1] :]
        occurrences.append(
            (
                row_indices[:num_windows][is_same_row],
                (feature_hashes[is_same_row] >> (64 - _FEATURE_BITS)).view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _deduplicate_features(
    row_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs, sorted by feature."""
    num_rows = np.uint64(row_indices.max(initial=0) + 1)
    pairs = np.sort(features.view(np.uint64) * num_rows + row_indices.view(np.uint64))
    features, row_indices = np.divmod(pairs[run_offsets(pairs)[:-1]], num_rows)
    return row_indices.view(np.int64), features.view(np.int64)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig, workspace: Workspace
) -> DataFrame:
    """Sample distinct labelled texts up to the document and byte limits, with `turn` as their sort key.

    The global window sorts only the text sizes, not the texts themselves.
    """
    matched_labels = (
        labels.join(texts, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = hash_sample(matched_labels, config.max_documents, "id")
    labelled_texts = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    sample = workspace.table(
        labelled_texts.select(F.xxhash64("id").alias("turn"), "toxic", "text")
    )
    sizes = sample.groupBy(
        F.xxhash64("text"), F.octet_length("text").alias("size")
    ).agg(F.min("turn").alias("turn"))
    preceding_bytes = F.sum("size").over(Window.orderBy("turn")) - F.col("size")
    within_limit = sizes.withColumn("before", preceding_bytes).filter(
        F.col("before") < config.max_bytes
    )
    return sample.join(F.broadcast(within_limit), "turn", "left_semi")


def _frequent_features(sample: list[pa.RecordBatch], min_documents: int) -> np.ndarray:
    """Return the sorted features found in at least `min_documents` texts, plus a sentinel greater than any hash.

    Document frequencies are estimated with a hashed counter table. Collisions can cause false positives, but never
    false negatives.
    """
    counters = np.zeros(1 << _COUNTER_BITS, np.uint8)
    frequent = [[_BIAS]]
    for batch in sample:
        _, batch_features = _deduplicate_features(*_extract_features(batch["text"]))
        offsets = run_offsets(batch_features)
        batch_features = batch_features[offsets[:-1]]
        buckets = batch_features >> (_FEATURE_BITS - _COUNTER_BITS)
        counts = np.minimum(counters[buckets] + np.diff(offsets), 255).astype(np.uint8)
        np.maximum.at(counters, buckets, counts)
        frequent.append(batch_features[counts >= min_documents])
    features = np.sort(np.concatenate(frequent))
    return features[run_offsets(features)[:-1]]
