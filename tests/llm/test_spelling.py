import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_rows,
    fetch_sql_rows,
)
from wattbook.llm import queries, queries_sql, spelling
from wattbook.llm.spelling import GroupingConfig, group_variants, find_spelling_variants

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(
    word_counts: dict[str, int], config: GroupingConfig
) -> list[tuple]:
    counts = {
        word: count
        for word, count in word_counts.items()
        if len(word) >= config.min_length and count >= config.min_count
    }
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= config.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word in counts
    )


def test_word_variants_match_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.1")
    actual = queries.word_variants(spark, folder).collect()
    assert sort_rows(actual) == fetch_sql_rows(folder, queries_sql.WORD_VARIANTS)
    assert any(row.root not in (row.word, row.form) for row in actual)


@pytest.mark.parametrize("block_words", [3, 40, spelling.BLOCK_WORDS])
def test_dense_vocabulary_with_anagrams_and_doubled_letters_matches_brute_force_at_any_block_size(
    spark, block_words
):
    rng = random.Random(1)
    config = GroupingConfig(0, 1, 2)
    counts = {
        "".join(rng.choices("aaé😀", k=rng.randrange(9))): 2 ** rng.randrange(12)
        for _ in range(1200)
    }
    variants_df = group_variants(
        spark.createDataFrame(list(counts.items()), WORD_COUNTS_SCHEMA),
        config,
        block_words,
    )
    assert sort_rows(variants_df.collect()) == reference_groups(counts, config)


def test_block_size_limit_holds_when_all_words_share_prefix_and_suffix(
    spark, monkeypatch
):
    def checked_close_pairs(counts, block_ids, is_short):
        assert max(Counter(block_ids.tolist()).values()) <= 50
        return original_close_pairs(counts, block_ids, is_short)

    original_close_pairs = spelling._close_pairs
    monkeypatch.setattr(spelling, "_close_pairs", checked_close_pairs)
    word_counts = [
        ("common" + "".join(middle) + "ending", 5)
        for middle in product("abcdef", repeat=4)
    ]
    actual = group_variants(
        spark.createDataFrame(word_counts, WORD_COUNTS_SCHEMA), block_words=50
    ).collect()
    assert Counter(row.n_near for row in actual) == {20: 6**4}


def test_long_chain_resolves_to_root_and_ties_break_lexicographically(spark):
    chain = [("letter" + "s" * depth, 5 ** (7 - depth)) for depth in range(7)]
    ties = [
        ("tablex", 3),
        ("tablex", 2),
        ("tableé", 25),
        ("tablez", 25),
        ("tabley", 6),
        (None, 9),
        ("tablea", None),
    ]
    actual = {
        row.word: row
        for row in group_variants(
            spark.createDataFrame(chain + ties, WORD_COUNTS_SCHEMA)
        ).collect()
    }
    assert {actual[word].root for word, _ in chain} == {"letter"} and len(actual) == 11
    assert actual["tablex"] == ("tablex", "tablez", "tablez", 5, 3, 25)
    assert actual["tabley"] == ("tabley", None, "tabley", 6, 3, None)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2999 + "y",
        "x" * 3001,
        "ÉCOLES écoles Écoles a×b÷cd naïve1naïves",
    ] * 5
    texts += ["x" * 3000 + " filler" * 300_000] * 20
    counts = Counter(
        word for text in texts for word in re.findall(r"[a-zÀ-ÿ]+", ascii_lower(text))
    )
    df = documents(spark, [(None, text, None, None) for text in texts], clashing=True)
    variants_df = find_spelling_variants(
        df.withColumns(dict.fromkeys(("word", "n", "form"), F.lit("x")))
    )
    assert sort_rows(variants_df.collect()) == reference_groups(
        counts, GroupingConfig()
    )
    assert [
        find_spelling_variants(documents(spark, rows)).count() for rows in ([], [None])
    ] == [0, 0]
