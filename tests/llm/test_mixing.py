import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text, words
from wattbook.llm import mixing, queries
from wattbook.llm.mixing import MixingConfig


def reference_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, remaining = {}, Fraction(3, 2) * sum(source_sizes.values())
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocated = {
            name: 2 * source_sizes[name]
            for name in shares
            if shares[name] > 2 * source_sizes[name]
        } or shares
        targets, remaining = targets | allocated, remaining - sum(allocated.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in allocated
        }
    return targets


def assert_plan_matches_config(rows, plan):
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += len(words(row.text))
    targets = reference_targets(source_sizes)
    assert sort_rows((row.doc_id, row["size"]) for row in plan) == sort_rows(
        (row.doc_id, len(words(row.text))) for row in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 200 + ["Z", "a", "é", "\U0001f600", "\uffff", None, ""] * 20
    rows = [
        (i, f" {generate_text(rng, rng.randrange(2, 90))}\n", "en", source)
        for i, source in enumerate(sources)
    ]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None, "a"),
        (2000, None, "en", "wordless"),
        (2001, generate_text(rng, 60_000), "en", "long"),
    ]
    return documents(spark, rows, clashing=True)


def test_source_mix_matches_config(spark, small):
    rows = queries.read_table(spark, small, "documents").collect()
    assert_plan_matches_config(rows, queries.source_mix(spark, small).collect())


def test_edge_case_sources_match_config_regardless_of_partitioning(skewed):
    plan = mixing.build_mixing_plan(skewed, queries.RECIPE).collect()
    assert_plan_matches_config(skewed.collect(), plan)
    assert sort_rows(
        mixing.build_mixing_plan(skewed.repartition(7), queries.RECIPE).collect()
    ) == sort_rows(plan)


def test_mix_matches_planned_word_counts_without_python_udf_or_shuffle(skewed):
    mixed_df = mixing.mix_sources(skewed, queries.RECIPE)
    texts = dict(skewed["doc_id", "text"].collect())
    sampled_words = Counter()
    assert mixed_df.columns == skewed.columns
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.key == "mine"
        sampled_words[row.doc_id] += len(words(row.text))
    assert sampled_words == Counter(
        dict(
            mixing.build_mixing_plan(skewed, queries.RECIPE)[
                "doc_id", "taken"
            ].collect()
        )
    )
    assert not re.search(
        "Python|Arrow|Exchange hash",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_plan_handles_named_weights_multiple_epochs_and_duplicate_rows(spark):
    rows = [
        (1, "a b c d", "en", "small"),
        (2, "a " * 60, "en", "unwanted"),
        *[(3, "a b c d e f", "en", None)] * 6,
    ]
    plan_df = mixing.build_mixing_plan(
        documents(spark, rows),
        MixingConfig({"small": 1, None: 3}, volume=0.72, max_epochs=10),
    )
    assert sorted(map(tuple, plan_df["doc_id", "taken"].collect())) == [
        (1, 18),
        (2, 0),
        *[(3, 9)] * 6,
    ]


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert mixing.mix_sources(documents(spark, []), queries.RECIPE).collect() == []
    with pytest.raises(ValueError):
        MixingConfig([1, -1])
