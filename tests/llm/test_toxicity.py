import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wattbook.llm import queries, toxicity
from wattbook.llm.frames import Workspace
from wattbook.llm.toxicity import TrainingConfig

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ftrl_matches_published_per_coordinate_update_rule():
    rng = random.Random(1)
    config = TrainingConfig(
        epochs=1, alpha=0.5, l1=0.7, l2=0.1, toxic_weight=1, non_negative=False
    )
    examples = [
        (np.array(features), 0 in features)
        for features in (rng.sample(range(12), 4) for _ in range(200))
    ]
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i: int) -> float:
        l1 = config.l1 if i < 12 else 0
        denominator = (config.beta + n[i] ** 0.5) / config.alpha + config.l2
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - np.sign(z[i]) * l1) / denominator

    for example_index in np.random.default_rng(0).permutation(len(examples)):
        features, label = examples[example_index]
        weights = {i: compute_weight(i) for i in [*features, 12]}
        gradient = 1 / (1 + np.exp(-sum(weights.values()))) - label
        for i, weight in weights.items():
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / config.alpha * weight
            )
            n[i] += gradient**2
    weights, bias = toxicity.fit_ftrl(examples, 12, config)
    assert [*weights, bias] == pytest.approx([compute_weight(i) for i in range(13)])


def test_log_odds_ratios_shrink_for_features_with_weak_evidence():
    # Of 20 toxic and 20 clean texts, feature 0 is in all toxic, 1 in all, 2 in all clean, 3 in two toxic and 4 in none.
    examples = [(np.array([0, 1, 3] if i < 2 else [0, 1]), True) for i in range(20)]
    examples += [(np.array([1, 2]), False)] * 20
    strong_ratio = np.log(41)
    weak_ratio = np.log(5) * 4 * np.log(2) / 20
    assert toxicity.compute_log_odds_ratios(
        examples, 5, TrainingConfig()
    ) == pytest.approx([strong_ratio, 0, 0, weak_ratio, 0])
    signed_ratios = toxicity.compute_log_odds_ratios(
        examples, 5, TrainingConfig(non_negative=False)
    )
    assert signed_ratios == pytest.approx(
        [strong_ratio, 0, -strong_ratio, weak_ratio, 0]
    )
    assert not toxicity.compute_log_odds_ratios(
        examples[:20], 5, TrainingConfig()
    ).any()


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    positive_rates = {
        label: np.mean([row.predicted for row in held_out_rows if row.toxic == label])
        for label in (0, 1)
    }
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, small):
    corpus_df, labels_df = (
        queries.read_table(spark, small, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    model = queries.train_toxicity_model(corpus_df, labels_df)
    other_model = queries.train_toxicity_model(
        corpus_df.repartition(5), flipped_labels_df
    )
    assert 0 < len(model.features) < 1000
    assert np.array_equal(model.features, other_model.features) and np.array_equal(
        model.weights, other_model.weights
    )


def test_learns_toxic_skip_gram_of_benign_words_and_detects_it_at_end_of_long_text(
    spark,
):
    # The synthetic toxic phrase is "zork ... blat" with one word in between. Neither word is toxic on its own.
    rng = random.Random(2)
    phrases = ["blat {} zork", "zork {} blat"]
    texts = [
        f"{generate_text(rng, 10)} {phrases[i % 2].format(generate_text(rng, 1))} {generate_text(rng, 10)}"
        for i in range(400)
    ]
    labels = [(i, i % 2) for i in range(400)] + [
        (None, 1),
        (0, None),
        (1, 0),
        (9999, 1),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    filler = "plain filler " * 100_000
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, filler + "blat, my zork"),
        (20, "zork my"),
        (21, "blat"),
    ]
    toxic_rows = [(30, filler + "“ZORK” my Blat!")] * 2
    df = documents(spark, clean_rows + toxic_rows, clashing=True).withColumn(
        "score", F.lit(9)
    )
    scored_rows = (
        toxicity.score_toxicity(df, model)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 30)
        for row in scored_rows
    )
    filtered_df = toxicity.drop_toxic(df, model)
    assert filtered_df.columns == df.columns and filtered_df.filter(
        "score = 9"
    ).count() == len(clean_rows)


def test_handles_empty_labels_and_documents(spark):
    model = toxicity.fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["anything", None])).tolist() == [0.5, 0.5]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []
    bias_only_model = toxicity.fit_toxicity(
        documents(spark, [None, ""]),
        spark.createDataFrame([(0, 0), (1, 0)], LABELS_SCHEMA),
    )
    assert bias_only_model.scores(pa.array(["anything"])) < 0.5


def test_toxicity_scores_match_reference_over_hashed_features(spark, small):
    def reference_score(text: str) -> float:
        words = re.findall(r"[0-9a-z\xc0-\u1fff\u2040-\U0010ffff]+", text.lower())
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        features = set()
        for salt, template in enumerate(toxicity.TEMPLATES):
            for ngram in zip(*(hashes[offset:] for offset in template)):
                feature = salt
                for word_hash in ngram:
                    feature = (feature ^ word_hash) * 0x9E3779B97F4A7C15 % 2**64
                features.add(feature >> 20)
        return 1 / (
            1
            + math.exp(
                -model.bias
                - sum(weights[feature] for feature in features & weights.keys())
            )
        )

    corpus_df, labels_df = (
        queries.read_table(spark, small, name) for name in ("documents", "labels")
    )
    model = queries.train_toxicity_model(corpus_df, labels_df)
    weights = dict(zip(model.features.tolist(), model.weights))
    actual = {
        row.doc_id: row.score for row in queries.toxicity_scores(spark, small).collect()
    }
    assert actual == pytest.approx(
        {row.doc_id: reference_score(row.text) for row in corpus_df.collect()},
        abs=1e-12,
    )


def test_training_sample_ignores_unmatched_labels_and_respects_max_bytes(spark):
    # "zork" is a placeholder for a toxic word.
    corpus_df = documents(
        spark, [f"{('fine', 'zork')[i % 2]} {i:05d}" for i in range(400)]
    )
    labels_df, superset_labels_df = (
        spark.range(count).selectExpr("id AS doc_id", "id % 2 AS toxic")
        for count in (400, 200_000)
    )
    model, other_model = (
        toxicity.fit_toxicity(corpus_df, df, TrainingConfig(max_documents=400))
        for df in (labels_df, superset_labels_df)
    )
    assert (
        np.array_equal(model.weights, other_model.weights)
        and other_model.scores(pa.array(["zork"])) > 0.9
    )
    with Workspace(spark, "test") as workspace:
        renamed_dfs = (
            df.withColumnRenamed("doc_id", "id") for df in (corpus_df, labels_df)
        )
        assert (
            toxicity._sample_training_texts(
                *renamed_dfs, TrainingConfig(max_bytes=250), workspace
            ).count()
            == 25
        )
