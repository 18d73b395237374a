"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is a member of its nearest inverted list and probes
enough nearby lists to meet a recall target measured on synthetic pairs. Members are shuffled as PQ codes and queries as
int8 vectors. Lookup-table distances, adjusted for the known quantisation error on both sides, prune nearly all pairs
without dropping a true link. Only the remaining candidates' vectors are fetched and reranked by exact cosine
similarity.

Oversized lists are split into tiles of bounded size. Each tile emits a count and one spanning link per vector instead
of every matching pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
    slices,
)
from wattbook.llm.batches import (
    binary_array,
    byte_view,
    columns,
    list_array,
    list_view,
    rebatch_by_group,
)
from wattbook.llm.components import find_connected_components, with_component_ids
from wattbook.llm.frames import Workspace, broadcast_if_small, hash_sample, num_splits
from wattbook.llm.quantization import Quantizer
from wattbook.llm.routing import group_indices_by_key
from wattbook.session import get_shuffle_partitions

MIN_COSINE = 0.93
MAX_FITTED_WIDTHS = 16
MAX_SAMPLE_COMPONENTS = 1 << 23
MAX_BROADCAST_CELLS = 1_000_000

_ROWS_AT_ONCE = 512
_COMPONENTS_AT_ONCE = 1 << 18
_ROUNDING_SLACK = 1e-4
_SALTS = 64
_CELL = ["label", "width", "list"]
_PARTS = ["member_part", "query_part"]
_CODED = "home long, probes array<long>, codes binary, code_error float, rounded binary, rounding_error float"

# Maps vector width to its quantiser and the number of lists to probe.
Indexes = dict[int, tuple[Quantizer, int]]


@dataclass(frozen=True)
class IndexConfig:
    """Vector index settings.

    Each of the MAX_FITTED_WIDTHS most common widths gets a quantiser, fitted on a hash sample of at most `sample_rows`
    distinct vectors and MAX_SAMPLE_COMPONENTS components. All vectors are indexed; other widths fall back to a single
    list. The number of lists is chosen so that the largest label has about `list_size` members per list. A tile holds
    about `tile_size` members and four times as many queries.

    Each vector probes `min_probes` lists, or more if needed to meet the target `recall` on synthetic pairs generated
    from held-out vectors at exactly the similarity threshold. Recall is higher for more similar pairs.

    Setting `reach` to 1 guarantees full recall. Each vector then probes every list whose boundary is within half the
    link radius. In high dimensions that is nearly every list, so the cost is quadratic in the label's size. A smaller
    `reach` scales that distance down.
    """

    sample_rows: int = 16_384
    list_size: int = 256
    tile_size: int = 1024
    min_probes: int = 8
    recall: float = 0.95
    reach: float | None = None


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings and return the id, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they have the same non-null label, the same vector width, and a double-precision cosine
    similarity of at least `min_cosine`. Without a label column, all rows are compared. Vectors that are null, empty or
    all zero, or that contain a null or non-finite value, are never linked. Duplicate rows are linked to each other.

    `component_id` is the smallest id in the row's connected component, including its own, and `kept` is true if it
    equals the row's id. It is null only if the component has no non-null id. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    label = F.col(label_column) if label_column else F.lit(0)
    df = embeddings.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    # Results are joined back on a 128-bit digest. Salt the join key to avoid skew from heavily duplicated vectors.
    digest = F.array(
        *(
            F.xxhash64(F.lit(seed), F.col("label").cast("string"), "vector")
            for seed in range(2)
        )
    )
    salted = df.withColumn("salt", F.pmod(F.hash("id"), _SALTS))
    aggregations = (
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.expr("bit_or(shiftleft(1L, salt)) salts"),
    )
    deduplicated = (
        salted.filter(_is_comparable()).groupBy("label", "vector").agg(*aggregations)
    )
    with Workspace(embeddings.sparkSession, "embeddings") as workspace:
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "width": F.size("vector"),
            "digest": digest,
        }
        distinct_vectors = workspace.table(deduplicated.withColumns(node_columns))
        neighbours = workspace.table(
            _find_neighbours(distinct_vectors, min_cosine, index, workspace)
        )
        degrees = neighbours.groupBy("node").agg(F.sum("linked").alias("linked"))
        links = neighbours.filter("node != parent").select("node", "parent")
        components = with_component_ids(
            distinct_vectors.drop("label", "vector", "width"), links, workspace
        )
        n_links = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias(
            "n_links"
        )
        salts = F.expr(
            f"explode(filter(sequence(0, {_SALTS - 1}), salt -> getbit(salts, salt) = 1)) AS salt"
        )
        assignments = workspace.result(
            components.join(degrees, "node", "left").select(
                "digest", salts, n_links, "component_id"
            )
        )
    component_id = F.coalesce("component_id", "id").cast("long")
    join_keys = salted.select(
        "id", "salt", F.when(_is_comparable(), digest).alias("digest")
    )
    return join_keys.join(assignments, ["digest", "salt"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def generate_synthetic_neighbours(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Generate a neighbour at the given cosine similarity for each unit vector.

    The direction of the offset is derived from the difference between two other vectors.
    """
    directions = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
    directions -= (directions * vectors).sum(axis=1, keepdims=True) * vectors
    norms = np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions / norms


def _is_comparable() -> Column:
    all_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        F.col("label").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _normalise(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute value to avoid overflow when squaring."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True).astype(
        float
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return _normalise(list_view(vectors)[0].reshape(len(vectors), -1))


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _fit_indexes(
    distinct_vectors: DataFrame, min_cosine: float, index: IndexConfig
) -> Indexes:
    max_label_sizes = (
        distinct_vectors.groupBy("label", "width")
        .count()
        .groupBy("width")
        .agg(F.max("count").alias("largest"))
    )
    indexes = {}
    for width, max_label_size in (
        max_label_sizes.filter("largest > 1")
        .orderBy(F.desc("largest"), "width")
        .take(MAX_FITTED_WIDTHS)
    ):
        sample_size = max(1, min(index.sample_rows, MAX_SAMPLE_COMPONENTS // width))
        width_vectors = distinct_vectors.filter(f"width = {width}")
        if not (
            sample_table := hash_sample(width_vectors, sample_size, "digest")
            .select("vector")
            .toArrow()
        ):
            continue
        sample = _to_unit_vectors(sample_table["vector"].combine_chunks())
        held_out, training = np.split(sample, [len(sample) // 8])
        quantizer = Quantizer.fit(
            training,
            math.ceil(max_label_size / index.list_size),
            one_level=index.reach is not None,
        )
        num_probes = index.min_probes
        pairs = (held_out, generate_synthetic_neighbours(held_out, min_cosine))
        while (
            len(held_out)
            and num_probes < quantizer.lists
            and quantizer.recall(*pairs, num_probes) < index.recall
        ):
            num_probes += math.ceil(num_probes / 4)
        indexes[width] = quantizer, num_probes
    return indexes


def _get_index(indexes: Indexes, width: int) -> tuple[Quantizer, int]:
    return indexes.get(width) or (Quantizer.unfitted(width), 1)


def _find_neighbours(
    distinct_vectors: DataFrame,
    min_cosine: float,
    index: IndexConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per tile and linked `node`, with its linked row count (`linked`) and a same-component `parent`."""
    load_indexes = workspace.share(_fit_indexes(distinct_vectors, min_cosine, index))
    radius = math.sqrt(2 - 2 * min_cosine)
    encode_udf = _make_encoder_udf(
        load_indexes, None if index.reach is None else index.reach * radius / 2
    )
    node_columns = ["node", "label", "width"]
    encoded = workspace.table(
        distinct_vectors.select(
            *node_columns, encode_udf("vector").alias("coded")
        ).select(*node_columns, "coded.*")
    )
    members = encoded.selectExpr(
        *node_columns,
        "home AS list",
        "home",
        "probes",
        "codes AS bytes",
        "code_error AS error",
    )
    queries = encoded.selectExpr(
        *node_columns,
        "explode(probes) AS list",
        "home",
        "rounded AS bytes",
        "rounding_error AS error",
    )

    member_parts = num_splits(
        F.count_if(F.col("list") == F.col("home")), index.tile_size
    ).alias("member_parts")
    cells = queries.groupBy(*_CELL).agg(
        member_parts, num_splits(F.count("*"), 4 * index.tile_size).alias("query_parts")
    )
    oversized_cells = broadcast_if_small(
        workspace.table(cells.filter("member_parts > 1 OR query_parts > 1")),
        MAX_BROADCAST_CELLS,
    )

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_parts, num_other_parts = (
            F.greatest(f"{side}_parts", F.lit(1)) for side in (this_side, other_side)
        )
        partitioned = df.join(oversized_cells, _CELL, "left").withColumn(
            f"{this_side}_part", F.pmod(F.hash("node"), num_parts)
        )
        replicated = partitioned.withColumn(
            f"{other_side}_part", F.explode(F.sequence(F.lit(0), num_other_parts - 1))
        )
        return replicated.withColumn("tile", F.xxhash64(*_CELL, *_PARTS)).drop(
            "label", "member_parts", "query_parts"
        )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = load_indexes()
        for batch in rebatch_by_group(batches, "tile", 8 * _ROWS_AT_ONCE):
            tiles = (
                batch[start:stop]
                for start, stop in pairwise(
                    run_offsets(*columns(batch, "tile", "width", "list"))
                )
            )
            is_candidate = np.concatenate(
                [_compute_candidate_mask(tile, indexes, radius) for tile in tiles]
            )
            yield batch.select(["node", "list", *_PARTS, "home", "probes"]).filter(
                is_candidate
            )

    tile_rows = assign_tiles(members, "member", "query").unionByName(
        assign_tiles(queries, "query", "member"), allowMissingColumns=True
    )
    sorted_rows = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", *_CELL[1:])
    candidates = sorted_rows.mapInArrow(
        filter_candidates,
        tile_rows.select("node", "list", *_PARTS, "home", "probes").schema,
    )
    candidates_by_tile = candidates.join(
        distinct_vectors.select(*node_columns, "copies", "vector"), "node"
    ).groupBy(*_CELL, *_PARTS)
    return candidates_by_tile.applyInArrow(
        lambda tile: _rerank_tile(tile, min_cosine),
        "node long, linked long, parent long",
    )


def _make_encoder_udf(
    load_indexes: Callable[[], Indexes], reach: float | None
) -> Callable[[str], Column]:
    def encode_vectors(
        vectors: np.ndarray, quantizer: Quantizer, num_probes: int
    ) -> pa.Array:
        if reach is None:
            nearest_lists = quantizer.nearest_lists(vectors, num_probes)
            assigned_lists = nearest_lists[:, 0]
            probes = list_array(
                nearest_lists.ravel(),
                np.full(len(nearest_lists), nearest_lists.shape[1]),
            )
        else:
            assigned_lists, probe_mask = quantizer.lists_within(vectors, reach)
            probes = list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
        codes, code_error = quantizer.encode(vectors, assigned_lists)
        int8_vectors = np.rint(
            127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        rounding_error = np.linalg.norm(
            _normalise(int8_vectors) - vectors, axis=1
        ).astype(np.float32)
        fields = [
            assigned_lists,
            probes,
            _to_binary_array(codes),
            code_error,
            _to_binary_array(int8_vectors),
            rounding_error,
        ]
        return pa.StructArray.from_arrays(
            fields, [field.split()[0] for field in _CODED.split(",")]
        )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = load_indexes()
        for batch in batches:
            widths = list_view(batch)[1]
            for row_slice in slices(
                lengths_to_offsets(widths + _COMPONENTS_AT_ONCE // _ROWS_AT_ONCE),
                _COMPONENTS_AT_ONCE,
            ):
                indices_by_width = dict(group_indices_by_key(widths[row_slice]))
                vectors_by_width = {
                    width: _to_unit_vectors(batch[row_slice].take(indices))
                    for width, indices in indices_by_width.items()
                }
                encoded = [
                    encode_vectors(vectors, *_get_index(indexes, width))
                    for width, vectors in vectors_by_width.items()
                ]
                yield pa.concat_arrays(encoded).take(
                    np.argsort(np.concatenate(list(indices_by_width.values())))
                )

    return F.arrow_udf(encode, _CODED)


def _split_members_and_queries(
    tile: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's members (non-null `probes`) and queries (null `probes`)."""
    is_member = tile["probes"].is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_member), np.flatnonzero(~is_member)


def _compute_candidate_mask(
    tile: pa.RecordBatch, indexes: Indexes, radius: float
) -> np.ndarray:
    """Return a mask of rows in any member-query pair that PQ distance bounds cannot prune, excluding self-pairs."""
    (members, queries), is_candidate = _split_members_and_queries(tile), np.zeros(
        len(tile), bool
    )
    if not len(members):
        return is_candidate
    nodes, errors, widths, list_ids = columns(tile, "node", "error", "width", "list")
    (quantizer, _), codes = (
        _get_index(indexes, widths[0]),
        byte_view(tile["bytes"].take(members))[0],
    )
    for start in range(0, len(queries), _ROWS_AT_ONCE):
        query_batch = queries[start : start + _ROWS_AT_ONCE]
        query_vectors = _normalise(
            byte_view(tile["bytes"].take(query_batch))[0]
            .view(np.int8)
            .reshape(len(query_batch), -1)
        )
        distances = quantizer.coded_distances(
            codes.reshape(len(members), -1), list_ids[0], query_vectors
        )
        pair_mask = (
            distances
            <= (errors[members, None] + (errors[query_batch] + radius)) ** 2
            + _ROUNDING_SLACK
        )
        pair_mask &= nodes[members, None] != nodes[query_batch]
        is_candidate[members] |= pair_mask.any(axis=1)
        is_candidate[query_batch] = pair_mask.any(axis=0)
    return is_candidate


def _rerank_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compute a tile's links using exact cosine similarity.

    If two vectors probe each other's lists, the pair is counted only once, where the member has the smaller node id.
    """
    (members, queries), vectors = _split_members_and_queries(tile), _to_unit_vectors(
        tile["vector"].combine_chunks()
    )
    row_nodes, copies, assigned_lists = columns(tile, "node", "copies", "home")
    (nodes, node_indices), (assigned_lists, list_indices) = (
        np.unique(values, return_inverse=True) for values in (row_nodes, assigned_lists)
    )
    probed_lists, probe_counts = list_view(
        tile["probes"].combine_chunks().take(members)
    )
    probe_mask = np.zeros((len(members), len(assigned_lists)), bool)
    is_assigned_list = np.isin(probed_lists, assigned_lists)
    probe_mask[
        lengths_to_row_indices(probe_counts)[is_assigned_list],
        np.searchsorted(assigned_lists, probed_lists[is_assigned_list]),
    ] = True

    link_counts = np.zeros(len(nodes), np.int64)
    parent = np.arange(len(nodes))
    for query_batch in np.array_split(queries, len(queries) // _ROWS_AT_ONCE + 1):
        should_count = (
            row_nodes[members, None] < row_nodes[query_batch]
        ) | ~probe_mask[:, list_indices[query_batch]]
        member_rows, query_rows = np.nonzero(
            should_count & (vectors[members] @ vectors[query_batch].T >= min_cosine)
        )
        member_rows = members[member_rows]
        query_rows = query_batch[query_rows]
        np.add.at(link_counts, node_indices[member_rows], copies[query_rows])
        np.add.at(link_counts, node_indices[query_rows], copies[member_rows])
        parent = find_connected_components(
            len(nodes),
            parent[node_indices[member_rows]],
            parent[node_indices[query_rows]],
        )[parent]
    return pa.table(
        {"node": nodes, "linked": link_counts, "parent": nodes[parent]}
    ).filter(link_counts > 0)
