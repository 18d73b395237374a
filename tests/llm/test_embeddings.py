import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import sort_rows, reference_components
from wattbook.llm import embeddings, queries
from wattbook.llm.embeddings import IndexConfig, cluster_embeddings
from wattbook.llm.quantization import Quantizer

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_groups(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_components(range(len(ids)), lambda a, b: adjacency[a, b])
    return [
        (int(ids[i]), int(adjacency[i].sum()), int(ids[roots[i]]), roots[i] == i)
        for i in range(len(ids))
    ]


@pytest.fixture(scope="module")
def borderline() -> list[tuple]:
    """Generate clusters with pairwise cosine similarities on both sides of the threshold, plus exact duplicates.

    The data is skewed: one cluster holds a third of the rows.
    """
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 20))
    vectors = centroids[np.maximum(0, rng.integers(-30, 60, 700))] + 0.3 * rng.normal(
        size=(700, 20)
    )
    vectors = np.vstack([vectors, vectors[:40], 3 * vectors[:20]])
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def test_embedding_duplicates_match_brute_force_with_injected_near_duplicates(
    spark, small, tmp_path
):
    rng, rows = (
        np.random.default_rng(3),
        queries.read_table(spark, small, "embeddings").collect(),
    )
    noisy_vectors = (
        np.array(row.embedding) * rng.normal(1, 0.35, len(row.embedding))
        for row in rows[:100] * 2
    )
    rows += [
        (10**6 + i, vector.tolist(), rows[i % 100].label)
        for i, vector in enumerate(noisy_vectors)
    ]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = queries.embedding_duplicates(spark, str(tmp_path)).collect()
    assert (
        sort_rows(actual) == sort_rows(reference_groups(rows))
        and sum(row.n_links for row in actual) > 200
    )


@pytest.mark.parametrize(
    ("width", "count", "list_size"), [(64, 3000, 8), (768, 1000, 16)]
)
def test_pairs_at_threshold_have_high_recall_and_no_false_positives(
    spark, width, count, list_size
):
    rng = np.random.default_rng(4)
    base_vectors, orthogonal_vectors = np.linalg.qr(rng.normal(size=(count, width, 2)))[
        0
    ].transpose(2, 0, 1)
    vectors = np.vstack(
        [
            base_vectors,
            0.9301 * base_vectors + math.sqrt(1 - 0.9301**2) * orthogonal_vectors,
        ]
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": range(2 * count), "embedding": list(vectors)})
    )
    actual = cluster_embeddings(
        df, index=IndexConfig(list_size=list_size, min_probes=1), label_column=None
    ).collect()
    assert all(
        row.n_links <= 1 and row.component_id % count == row.vec_id % count
        for row in actual
    )
    assert 0.9 <= np.mean([row.n_links for row in actual]) < 1


def test_dimensions_are_indexed_separately_and_rare_ones_use_exhaustive_search(
    spark, borderline, monkeypatch
):
    monkeypatch.setattr(embeddings, "MAX_FITTED_WIDTHS", 1)
    high_dim_rows = [
        (1000 + vec_id, vector * 2000, label)
        for vec_id, vector, label in borderline[:12]
    ]
    actual = cluster_embeddings(
        spark.createDataFrame(borderline[:200] + high_dim_rows, EMBEDDINGS_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_groups(borderline[:200]) + reference_groups(high_dim_rows)
    )


@pytest.mark.parametrize(
    "index",
    [
        IndexConfig(list_size=10, tile_size=8, reach=1),
        IndexConfig(24, list_size=10, reach=1),
    ],
)
def test_full_recall_with_many_lists_split_tiles_and_inaccurate_quantizer(
    spark, borderline, index
):
    actual = cluster_embeddings(
        spark.createDataFrame(borderline, EMBEDDINGS_SCHEMA), index=index
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_groups(borderline))


def test_smaller_search_radius_has_high_recall_and_no_false_positives(
    spark, borderline
):
    clusters_df = cluster_embeddings(
        spark.createDataFrame(borderline, EMBEDDINGS_SCHEMA),
        index=IndexConfig(list_size=10, reach=0.4),
    )
    result_sets = clusters_df.collect(), reference_groups(borderline)
    actual_degrees, expected_degrees = (
        np.array([row[1] for row in sorted(rows)]) for rows in result_sets
    )
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.95 * expected_degrees.sum()


def test_lookup_table_bound_prunes_most_pairs_and_never_exceeds_true_distance():
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors, 4)
    list_ids = quantizer.nearest_lists(vectors, 1)[:, 0]
    codes, quantization_error = quantizer.encode(vectors, list_ids)
    lower_bound = (
        np.sqrt(quantizer.coded_distances(codes[list_ids == 0], 0, vectors[:100]))
        - quantization_error[list_ids == 0, None]
    )
    assert (
        lower_bound
        <= np.linalg.norm(vectors[list_ids == 0, None] - vectors[:100], axis=2) + 1e-5
    ).all()
    assert np.mean(lower_bound <= math.sqrt(2 - 2 * 0.93)) < 0.01


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (14, [1.0, 1.0], None),
        (15, [1.0, 1.0], None),
    ]
    rows += [(16, [1.0, 1.0, 0.0], 1), (17, [1.0, 1.0], 2)]
    linked_rows = [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (21, [1e300, 1e300], 1),
        (None, [1e-300, 1.1e-300], 1),
    ]
    df = spark.createDataFrame(rows + linked_rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "'mine' AS node", "'mine' AS vector"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(18)] + [
        (row[0], 3, 20, row[0] == 20) for row in linked_rows
    ]
    assert sort_rows(cluster_embeddings(df).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect() == []
    )
