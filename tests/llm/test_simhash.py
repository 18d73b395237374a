import random

import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    reference_components,
    words,
)
from wattbook.llm import queries, simhash
from wattbook.llm.components import LINK_SCHEMA, with_component_ids
from wattbook.llm.frames import Workspace


def plain_fingerprint(text) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
        if tokens
        else []
    )
    bits = zip(*(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0" + "".join(str(int(2 * votes.count("1") > len(votes))) for votes in bits), 2
    )


def collect_component_ids(spark, nodes, build_edges, **kwargs) -> dict:
    nodes_df = spark.createDataFrame(
        [(node, node) for node in nodes], "node long, first_id long"
    )
    with Workspace(spark, "test") as workspace:
        components_df = with_component_ids(
            nodes_df,
            build_edges(nodes_df.select("node"), workspace),
            workspace,
            **kwargs,
        )
        return {row.node: row.component_id for row in components_df.collect()}


def test_simhash_duplicates_match_brute_force(spark, tiny):
    rows = queries.read_table(spark, tiny, "documents").collect()
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in rows}
    components = reference_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(components.values())) < len(components)
    assert sort_rows(queries.simhash_duplicates(spark, tiny).collect()) == sort_rows(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_fingerprints_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", generate_text(random.Random(1), 200_000)]
    actual = (
        documents(spark, texts).select("doc_id", simhash.fingerprint("text")).collect()
    )
    assert {doc_id: value % 2**64 for doc_id, value in actual} == dict(
        enumerate(map(plain_fingerprint, texts))
    )


@pytest.mark.parametrize("tree_size", [16, simhash.TREE_SIZE])
def test_shard_splitting_preserves_components_of_clustered_fingerprints(
    spark, tree_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    perturbed = (
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), 5))
        for centre in centres * 150
    )
    nodes = {value - 2**63 for value in perturbed}
    expected = reference_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    assert 3 < len(set(expected.values())) < len(nodes) / 2
    assert (
        collect_component_ids(
            spark,
            nodes,
            lambda df, workspace: simhash.find_hamming_edges(
                df, 4, workspace, tree_size
            ),
        )
        == expected
    )


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**13])
def test_near_duplicate_fingerprints_share_a_shard_at_any_corpus_size(count):
    rng = random.Random(3)
    masks = simhash.shard_masks(count, 4)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_chain_and_star_components_are_merged_across_tasks(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (999, 999),
        (999, 500),
    ]
    edges_df = spark.createDataFrame(edges, LINK_SCHEMA).repartition(8)
    actual = collect_component_ids(
        spark,
        [*chain, *range(500, 800), 999, 1000],
        lambda *_: edges_df,
        links_per_task=40,
    )
    assert actual == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(500, 800), 999], 500),
        1000: 1000,
    }


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(5)
    text_a, text_b, text_c = (generate_text(rng, 80) for _ in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (9, text_a.upper().replace("É", "é").replace("Ö", "ö")),
    ]
    rows += [(7, text_b), (None, text_c), (3, None), (2, " ")]
    df = documents(spark, rows, clashing=True)
    components = (
        simhash.near_duplicate_groups(df).select("doc_id", "component_id").collect()
    )
    assert sort_rows(components) == sort_rows(
        [(7, 7), (7, 7), (None, 7), (9, 7), (7, 7), (None, None), (3, 2), (2, 2)]
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(7, text_a), (7, text_b), (None, text_c), (2, " ")]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, "en", "web", *["mine"] * len(CONFLICTING_COLUMN_NAMES))
        for row in expected
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, simhash.MAX_BROADCAST_KEYS])
def test_skewed_duplicate_group_keeps_only_first_document(spark, max_broadcast_keys):
    rng = random.Random(6)
    texts = [generate_text(rng, 60) for _ in range(200)]
    rows = [
        *enumerate(texts),
        *((200 + i, texts[50]) for i in range(100)),
        (3, texts[3]),
        (250, texts[50]),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, rows), max_broadcast_keys=max_broadcast_keys
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        enumerate(texts)
    )


def test_dropping_few_duplicates_uses_broadcast_join_without_shuffle(spark, capsys):
    simhash.drop_near_duplicates(
        documents(spark, ["a b c d", "A B C D", "e f g h"])
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
