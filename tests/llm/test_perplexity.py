import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, word
from wattbook.llm import kneser_ney as kn
from wattbook.llm import perplexity, queries, routing


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str]):
        word_counts = Counter(word for text in texts for word in text.split())
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown = max(1, len(word_counts) - len(self.known))
        counts, self.after, self.discounts = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
            {},
        )
        for order in (3, 2, 1):
            self.after[order], n = defaultdict(dict), Counter(counts.values())
            for ngram, count in counts.items():
                self.after[order][ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            assert min(self.discounts[order][1:]) > 0
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        tokens = [
            "|",
            "|",
            *(word if word in self.known else "?" for word in text.split()),
            "|",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        next_counts = self.after[len(ngram)].get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        lower_order_prob = self.chance(ngram[1:])
        if not next_counts:
            return lower_order_prob
        count, discount_mass = next_counts.get(ngram[-1], 0), sum(
            discount[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - discount[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text: str) -> float:
        probs = [
            self.chance(ngram) / (self.unknown if ngram[-1] == "?" else 1)
            for ngram in self.trigrams(text)
        ]
        return math.exp(-np.mean(np.log(probs)))


@pytest.mark.parametrize(
    ("tokens_per_shard", "passes"), [(300, 2), (perplexity.TOKENS_PER_SHARD, 1)]
)
def test_sharded_perplexities_match_reference(
    spark, monkeypatch, tokens_per_shard, passes
):
    monkeypatch.setattr(routing, "FAN_OUT", 5)
    rng = random.Random(1)
    trusted_texts = [
        generate_text(rng, rng.randrange(1, 120), 3000) for _ in range(200)
    ]
    texts = trusted_texts[:5] + [
        generate_text(rng, rng.randrange(1, 120), 6000) for _ in range(30)
    ]
    reference = ReferenceKneserNeyModel(trusted_texts)
    assert sum(
        reference.chance(("lo", "lo", word)) for word in [*reference.known, "?", "|"]
    ) == pytest.approx(1)
    model = perplexity.train_language_model(
        documents(spark, [*trusted_texts, None, " "]), tokens_per_shard=tokens_per_shard
    )
    assert (model.vocabulary.spread.max() > 1) == (tokens_per_shard == 300)
    actual = sorted(
        perplexity.compute_perplexities(
            documents(spark, texts), model, passes=passes
        ).collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-5
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 300, kn.WORD_MASK])] * 3), min_size=1
    )
)
def test_packed_counts_round_trip(trigrams):
    counts = kn.count_ngrams(kn.encode_ngrams(*np.array(trigrams).T))
    assert np.array_equal(kn.unpack_counts(kn.pack_counts(*counts, 3)), counts)


def test_perplexities_are_independent_of_vocabulary_size(spark):
    rng = random.Random(3)
    trusted_texts = [
        generate_text(rng, rng.randrange(1, 120), 3000) for _ in range(200)
    ]
    trusted_texts += trusted_texts[:3]
    texts = (
        trusted_texts[:5] * 2
        + ["lo", "neverseen"]
        + [generate_text(rng, rng.randrange(1, 120), 6000) for _ in range(30)]
    )
    reference = ReferenceKneserNeyModel(trusted_texts)
    results = []
    for vocabulary_size in (1, 60, len(reference.known)):
        model = perplexity.train_language_model(
            documents(spark, [*trusted_texts, None, " "]),
            vocabulary_size,
            tokens_per_shard=700,
        )
        assert len(model.vocabulary.hashes) <= vocabulary_size
        rows = perplexity.compute_perplexities(
            documents(spark, [*texts, None, " "]), model, passes=2
        ).collect()
        results.append([row.perplexity for row in sorted(rows)])
        assert results[-1] == pytest.approx(
            [reference.perplexity(text) for text in texts], rel=1e-5
        )
    assert results[0] == results[1] == results[2]


TRIGRAMS_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from([0, 1, kn.WORD_MASK, kn.WORD_MASK + 1, 2**62])] * 3),
    min_size=1,
)


@given(st.lists(TRIGRAMS_STRATEGY, min_size=1))
def test_large_word_ids_do_not_collide_in_merged_counts(partitions):
    packed = (
        kn.pack_counts(*kn.count_ngrams(kn.encode_ngrams(*np.array(partition).T)), 3)
        for partition in partitions
    )
    ngrams, counts = kn.merged(map(kn.unpack_counts, packed))
    expected = Counter(ngram for partition in partitions for ngram in partition)
    assert list(zip(zip(*kn.decode_ngrams(ngrams, 3)), counts)) == sorted(
        expected.items()
    )


def test_per_language_quantile_threshold_filters_held_out_low_quality_documents(
    spark, small
):
    corpus_df, labels_df = (
        queries.read_table(spark, small, name) for name in ("documents", "labels")
    )
    model = perplexity.train_language_model(
        perplexity.select_trusted_documents(
            corpus_df, labels_df.filter(~queries.is_held_out())
        )
    )
    evaluated_df = perplexity.evaluate_perplexity(corpus_df, model).join(
        labels_df.filter(queries.is_held_out()), "doc_id", "left"
    )
    rows = evaluated_df.collect()
    for language in {row.lang for row in rows}:
        language_rows = [row for row in rows if row.lang == language]
        exact_quantile = np.quantile(
            [row.perplexity for row in language_rows], 0.9, method="inverted_cdf"
        )
        assert all(
            exact_quantile <= row.threshold < exact_quantile * 1.0011
            for row in language_rows
        )
        assert all(
            row.kept == (row.perplexity <= row.threshold) for row in language_rows
        )
    pass_rates = {
        label: np.mean([row.kept for row in rows if row.quality == label])
        for label in (0, 1)
    }
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.5


def test_handles_edge_case_rows_with_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(rng, 50)),
        (20, generate_text(rng, 100_000)),
        *[(21, "lo lo", None)] * 3,
    ]
    df = documents(spark, rows, clashing=True)
    label_rows = [(20, 1), (20, None), (9, 1), (9, 0), (8, None), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    trusted_df = perplexity.select_trusted_documents(df, labels_df)
    assert [row.doc_id for row in trusted_df.select("doc_id").collect()] == [20]
    model = perplexity.train_language_model(trusted_df, vocabulary_size=50)
    actual = perplexity.evaluate_perplexity(df, model, quantile=0.5, passes=1).collect()
    assert len(model.vocabulary.hashes) <= 50 and len(actual) == len(rows)
    assert {
        (row.perplexity, row.kept) for row in actual if row.doc_id in (0, 1, 2)
    } == {(None, False)}
    assert all(
        1 < row.perplexity < math.inf for row in actual if row.doc_id not in (0, 1, 2)
    )
    assert [row.kept for row in actual if row.lang is None] == [True] * 3


def test_handles_empty_training_set_and_empty_input(spark):
    model = perplexity.train_language_model(documents(spark, []))
    assert (
        perplexity.evaluate_perplexity(documents(spark, []), model, passes=1).collect()
        == []
    )
    evaluated_df = perplexity.evaluate_perplexity(
        documents(spark, ["a", "b c"]), model, passes=1
    )
    assert [row.kept for row in evaluated_df.collect()] == [True, True]


def test_query_matches_out_of_fold_reference_on_mixed_case_and_punctuation(
    spark, tmp_path
):
    def generate_sentence() -> str:
        return rng.choice(["{}.", "“{}”?!", "«{}»,", "{} -\n"]).format(
            generate_text(rng, rng.randrange(1, 12), 3000).title()
        )

    def tokenize(text: str) -> str:
        return " ".join(re.findall(r"\w+|[^\w\s]+", text.lower()))

    rng = random.Random(4)
    texts = [" ".join(generate_sentence() for _ in range(10)) for _ in range(500)]
    texts, get_fold = (
        texts + texts[:10],
        lambda text: xxhash.xxh64_intdigest(text.encode(), 42) % 2,
    )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(400).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    models = [
        ReferenceKneserNeyModel(
            [tokenize(text) for text in texts[:400] if get_fold(text) != fold]
        )
        for fold in range(2)
    ]
    actual = [
        row.perplexity
        for row in sorted(queries.perplexity_verdicts(spark, str(tmp_path)).collect())
    ]
    assert actual[::10] == pytest.approx(
        [models[get_fold(text)].perplexity(tokenize(text)) for text in texts[::10]],
        rel=1e-5,
    )
    assert np.median(actual[:400]) == pytest.approx(np.median(actual[400:]), rel=0.1)


def test_ngrams_of_frequent_words_are_split_across_blocks(spark):
    texts = [
        " ".join(f"of the {word(i * 20 + k)}" for k in range(20)) for i in range(100)
    ] * 2
    model = perplexity.train_language_model(
        documents(spark, texts), tokens_per_shard=160
    )
    block_sizes = [
        len(kn.unpack_counts(row.counts)[1]) / (4 if row.totals else 1)
        for row in model.counts.collect()
    ]
    assert max(block_sizes) < 2000 / 4
