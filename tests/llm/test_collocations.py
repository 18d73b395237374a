import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    fetch_sql_rows,
    word,
)
from wattbook.llm import queries, queries_sql, stripes
from wattbook.llm.collocations import SCORE_EXPR, CollocationConfig, top_collocations
from wattbook.llm.frames import Workspace
from wattbook.llm.stripes import frequent_stripes
from wattbook.session import get_shuffle_partitions


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts_by_language = defaultdict(Counter)
    results = []
    for _, text, language in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, config.max_words + 1):
                counts_by_language["und" if language is None else language].update(
                    zip(*(words[offset:] for offset in range(n)))
                )
    for language, counts in counts_by_language.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subphrase_pairs = (
            (phrase, phrase[i:j])
            for phrase in candidates
            for j in range(len(phrase) + 1)
            for i in range(j)
        )
        subsumed = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if subphrase != phrase
            and 100 * counts[phrase] >= config.subsumed_pct * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count, split_counts = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            left_count, right_count = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    " ".join(phrase),
                    count,
                    left_count,
                    right_count,
                    total_words,
                    10**6 * count * count // (left_count * right_count),
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (language, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sort_rows(results)


def test_phrase_collocations_match_sql_and_brute_force(spark, small):
    actual = sort_rows(queries.phrase_collocations(spark, small).collect())
    rows = (
        queries.read_table(spark, small, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    assert len(actual) > 1000
    assert (
        actual
        == fetch_sql_rows(small, queries_sql.PHRASE_COLLOCATIONS)
        == reference_collocations(rows, CollocationConfig())
    )


def test_collocations_match_hand_computed_example(spark):
    # "new york" is mostly subsumed by a longer phrase and "york city" entirely. Phrases do not span the comma.
    texts = ["New York City, old town"] * 2 + ["new\tyork", "old town", "old"]
    assert sort_rows(
        top_collocations(
            documents(spark, texts), CollocationConfig(min_count=2)
        ).collect()
    ) == [
        ("en", 1, "old town", 3, 4, 3, 15, 750_000),
        ("en", 2, "new york city", 2, 3, 2, 15, 666_666),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(2, 1, 50, 10**6),
        CollocationConfig(3, 3, 50, 40),
        CollocationConfig(5, 2, 70, 10**6),
    ],
)
def test_sharded_stripes_match_brute_force_across_configs(spark, mining):
    rng = random.Random(1)
    segments = [
        generate_text(rng, rng.randrange(9), 300) + rng.choice(".,;:!?\n\r\x0b\x0c\t ")
        for _ in range(1500)
    ]
    rows = [
        (
            doc_id,
            "".join(rng.choices(segments, k=12)),
            rng.choice(["en", "a b\n", "", "und", None]),
        )
        for doc_id in range(300)
    ]
    actual = top_collocations(
        documents(spark, rows), mining, shard_entries=64
    ).collect()
    assert sort_rows(actual) == reference_collocations(rows, mining)


def test_skewed_prefix_is_split_across_shards(spark):
    docs = documents(
        spark,
        [
            ". ".join(f"of the {word(i * 50 + k)}" for k in range(50))
            for i in range(100)
        ],
    )
    with Workspace(spark, "test") as workspace:
        stripes_df = frequent_stripes(docs, 3, 1, workspace, shard_entries=256)
        slices = (
            stripes_df.filter("prefix = 'of the '")
            .select("total", F.size("next"))
            .collect()
        )
    assert sum(total for total, _ in slices) == sum(size for _, size in slices) == 5000
    assert max(size for _, size in slices) < 256


def test_task_count_scales_with_stripes_beyond_shuffle_partitions(spark):
    docs = documents(
        spark, [" ".join(word(i * 50 + k) for k in range(50)) for i in range(100)]
    )
    with Workspace(spark, "test") as workspace:
        stripes_df = frequent_stripes(docs, 2, 1, workspace, shard_entries=32)
        assert len(stripes_df.inputFiles()) > 2 * get_shuffle_partitions(spark)
        assert stripes_df.filter("prefix != ''").agg(
            F.count_distinct("prefix"), F.sum("total")
        ).first() == (5000, 5000)


def test_hot_phrase_merges_in_bounded_memory_without_int32_overflow(monkeypatch):
    def spy_added(parts, *args):
        buffer_sizes.append(sum(len(part.counts) for part in parts))
        return original_added(parts, *args)

    buffer_sizes, original_added = [], stripes._added
    monkeypatch.setattr(stripes, "_added", spy_added)
    batch_stripes = stripes._Stripes.of(
        pa.record_batch({"lang": ["en"], "text": ["of the"]}), 2
    )
    single_shard_layout = stripes._Layout(
        1, 1, np.empty(0, np.int64), np.empty(0, np.int64)
    )
    bundles = [
        replace(batch_stripes, count=batch_stripes.count * 10**7).bundled(
            single_shard_layout
        )
    ] * 1000
    (merged,) = stripes._merge_stripes(iter(bundles), least=10**10, shard_entries=10)
    assert {
        row["prefix"]: (row["total"], row["next"]) for row in merged.to_pylist()
    } == {
        b"": (2 * 10**10, []),
        b"of ": (10**10, [(b"the", 10**10)]),
        b"the ": (10**10, []),
    }
    assert max(buffer_sizes) < 25


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15 + 1, 10**15 + 1, 10**15 + 2),
        (3 * 10**9, 3 * 10**9, 3 * 10**9),
        (7, 10**17, 10**17),
    ]
    scores = (
        spark.createDataFrame(cases, "a long, l long, r long")
        .select(F.expr(SCORE_EXPR))
        .collect()
    )
    assert [score for (score,) in scores] == [999_999, 1_000_000, 0]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS * 2] + [
        (1, generate_text(random.Random(2), 400_000, 30), "long")
    ]
    rows += [(2, "￿ a. 😀 b. z c. " * 2, "ties"), (3, None, "wordless")]
    docs = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(("phrase", "a", "rank", "n"), F.lit("x"))
    )
    assert sort_rows(
        top_collocations(docs, CollocationConfig(min_count=2)).collect()
    ) == reference_collocations(rows, CollocationConfig(3, 2))
    assert [
        top_collocations(documents(spark, rows)).count() for rows in ([], [None])
    ] == [0, 0]
