import random
from collections import Counter

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text, words
from wattbook.llm import quality_rules, queries
from wattbook.llm.boosting import BoostingConfig, fit_forest

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_verdicts_match_brute_force(spark, small):
    rows = queries.read_table(spark, small, "documents").collect()
    expected = [(row.doc_id, *reference_counts(row.text)) for row in rows]
    actual = queries.quality_verdicts(spark, small).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_score >= 0.5)


def test_statistics_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=rng.randrange(70)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8",
        "<#*$%&|>",
        generate_text(rng, 300_000, vocabulary=9),
    ]
    stats_df = quality_rules.with_statistics(
        documents(spark, texts, clashing=True)
    ).orderBy("doc_id")
    for text, row in zip(texts, stats_df.drop("text").collect(), strict=True):
        tokens = words(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(text)
        assert (row.n_distinct_words, row.n_doubled_words) == (
            len(set(tokens)),
            sum(map(str.__eq__, tokens, tokens[1:])),
        )


def test_held_out_accuracy(spark, small):
    stats_df = quality_rules.with_statistics(
        queries.read_table(spark, small, "documents")
    )
    labels_df = queries.read_table(spark, small, "labels")
    forest = quality_rules.fit_quality_trees(
        stats_df, labels_df.filter(~queries.is_held_out())
    )
    held_out_rows = (
        quality_rules.evaluate_quality(stats_df, forest)
        .join(labels_df.filter(queries.is_held_out()), "doc_id")
        .collect()
    )
    pass_rates = {
        label: np.mean(
            [
                row.kept
                for row in held_out_rows
                if row.quality == label and row.n_words >= 20
            ]
        )
        for label in (0, 1)
    }
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    labels = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(12 * features).sum(axis=1) > 0
    )

    def compute_deltas(forest, feature_index: int) -> np.ndarray:
        sweeps = np.repeat(features[:100], 50, axis=0)
        sweeps[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.probabilities(sweeps).reshape(100, 50))

    unconstrained, constrained = (
        fit_forest(features, labels, constraints, BoostingConfig(trees=30))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.01
        and compute_deltas(constrained, 2).min()
        < -0.01
        < 0.01
        < compute_deltas(constrained, 2).max()
    )
    assert (
        compute_deltas(constrained, 0).min()
        >= 0
        >= compute_deltas(constrained, 1).max()
    )
    assert np.mean((constrained.probabilities(features) > 0.5) == labels) > 0.75


def test_only_base_rules_apply_without_labels(spark):
    valid_text = generate_text(random.Random(3), 50)
    stats_df = quality_rules.with_statistics(
        documents(
            spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)]
        )
    )
    forest = quality_rules.fit_quality_trees(
        stats_df, spark.createDataFrame([(1, None), (None, 0)], LABELS_SCHEMA)
    )
    actual = (
        quality_rules.evaluate_quality(stats_df, forest)
        .select("doc_id", "kept")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        [(None, True), (1, True), (1, True), (2, False)]
    )
    assert (
        quality_rules.evaluate_quality(
            quality_rules.with_statistics(documents(spark, [])), forest
        ).collect()
        == []
    )


def test_output_columns_overwrite_conflicting_input_columns(spark):
    df = documents(spark, ["one two"]).selectExpr(
        "*", "'mine' AS n_words", "'mine' AS kept", "0 AS base_failed"
    )
    stats_df = quality_rules.with_statistics(df)
    forest = quality_rules.fit_quality_trees(
        stats_df, spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    )
    assert quality_rules.evaluate_quality(stats_df, forest).select(
        "n_words", "base_failed", "kept"
    ).first() == (2, 1, 0)
