"""Near-duplicate detection using SimHash fingerprints and BK-trees.

A single tree over all fingerprints would prune poorly, because unrelated fingerprints are all about 32 bits apart.
Instead, the bits are split into blocks. Fingerprints within Hamming distance `r` differ in at most `r` blocks, so those
that match on a given combination of the remaining blocks form a shard with its own tree. A shard too large for one tree
is split into parts, and each part's tree is replicated to the others. Every edge is found regardless of the number of
blocks and parts.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from wattbook.llm.batches import (
    byte_view,
    columns,
    list_array,
    list_view,
    map_text,
    rebatch_by_group,
)
from wattbook.llm.components import (
    LINK_SCHEMA,
    build_spanning_links,
    with_component_ids,
)
from wattbook.llm.frames import (
    ROW_KEY,
    Workspace,
    broadcast_if_small,
    wrap_with_row_key,
    num_splits,
    row_key,
)
from wattbook.llm.words import between, split_on_whitespace

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TREE_SIZE = 4096
MAX_BROADCAST_KEYS = 2_000_000

_SHARD_SIZE = 128
_MAX_KEY_BLOCKS = 4
_VISITS_PER_BATCH = 1 << 16
_EDGE_KEYS = 65


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is `shingle_words` consecutive
    words joined by spaces, with A-Z lower-cased; repeated shingles count each time. A shorter text forms a single
    shingle, and a null or blank text has fingerprint 0.
    """
    return map_text(
        text,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most `max_distance` bits. Texts without words share fingerprint 0
    and therefore one group. Duplicate rows are preserved. `component_id` is null only if every id in the group is null.
    """
    rows, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, id_column, text_column, tree_size
    )
    return rows.join(groups, "fingerprint").select(
        F.col("given_id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicate_groups` group, preserving all columns.

    If at most `max_broadcast_keys` documents are dropped, their keys are broadcast to avoid shuffling the texts.
    Otherwise the texts are shuffled once. Empty input returns no rows.
    """
    rows, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, id_column, text_column, TREE_SIZE
    )
    with Workspace(documents.sparkSession, "simhash") as workspace:
        key_counts = workspace.table(
            rows.groupBy("fingerprint", *ROW_KEY).agg(F.count("*").alias("copies"))
        )
        # Pre-aggregate to one row per fingerprint so that a large group of duplicates does not skew the join.
        min_keys = key_counts.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY, "copies")).alias("key")
        )
        canonical_keys = (
            min_keys.join(groups, "fingerprint")
            .groupBy("group")
            .agg(F.min("key").alias("key"))
        )
        canonical_keys = workspace.result(canonical_keys.select("key.*"))
        excluded_keys = workspace.result(
            key_counts.join(
                canonical_keys.filter("copies = 1"), ROW_KEY, "left_anti"
            ).select(ROW_KEY)
        )
    keyed = wrap_with_row_key(documents, id_column, text_column)
    duplicate_keys = canonical_keys.filter("copies > 1").select(ROW_KEY)
    deduplicated = keyed.join(
        broadcast_if_small(excluded_keys, max_broadcast_keys), ROW_KEY, "left_anti"
    )
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(
            broadcast_if_small(duplicate_keys, max_broadcast_keys), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(ROW_KEY))
    return deduplicated.select("row.*")


def _fingerprint_and_group(
    documents, shingle_words, max_distance, id_column, text_column, tree_size
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's key and fingerprint, and each distinct fingerprint's group."""
    with Workspace(documents.sparkSession, "simhash") as workspace:
        value_columns = [
            F.col(id_column).alias("given_id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        ]
        rows = workspace.result(
            documents.select(*row_key(id_column, text_column), *value_columns)
        )
        nodes = workspace.table(
            rows.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min("given_id").alias("first_id")
            )
        )
        edges = find_hamming_edges(
            nodes.select("node"), max_distance, workspace, tree_size
        )
        groups = workspace.result(
            with_component_ids(nodes, edges, workspace).withColumnRenamed(
                "node", "fingerprint"
            )
        )
    return rows, groups


def find_hamming_edges(
    nodes: DataFrame, radius: int, workspace: Workspace, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (`node`) within Hamming distance `radius` of each other."""
    if not 0 <= radius < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in shard_masks(nodes.count(), radius)
    ]
    sharded = nodes.select("node", F.explode(F.array(*shard_keys)).alias("shard"))
    skewed_shards = (
        sharded.groupBy("shard")
        .agg(num_splits(F.count("*"), tree_size).alias("parts"))
        .filter("parts > 1")
    )
    salted = (
        sharded.join(workspace.table(skewed_shards), "shard", "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("tree", F.xxhash64("shard", "part"))
    )
    tree_schema = "shard long, part int, parts int, nodes array<long>, above array<int>, distances array<tinyint>"
    trees = workspace.table(
        salted.repartition("tree")
        .sortWithinPartitions("tree", "node")
        .mapInArrow(_build_bk_trees, tree_schema)
    )

    queries = trees.select(
        "shard", F.col("part").alias("target"), F.col("nodes").alias("queries")
    )
    replicated = trees.filter("part > 0").withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.col("part") - 1))
    )
    cross_part_searches = replicated.join(
        queries.filter("parts > 1").hint("merge"), ["shard", "target"]
    ).drop("target")
    searches = trees.withColumn("queries", F.col("nodes")).unionByName(
        cross_part_searches
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_spanning_links(
            pairs for batch in batches for pairs in _matches(batch, radius)
        )

    return searches.mapInArrow(search_trees, LINK_SCHEMA)


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` match under at least one mask.

    Larger inputs use more and wider masks to limit the number of unrelated fingerprints per shard.
    """
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        if num_fingerprints <= _SHARD_SIZE * 2 ** (
            64 * num_key_blocks / (radius + num_key_blocks)
        ):
            break
    boundaries = [
        64 * block // (radius + num_key_blocks)
        for block in range(radius + num_key_blocks + 1)
    ]
    masks = map(
        sum,
        combinations(
            [2**high - 2**low for low, high in pairwise(boundaries)], num_key_blocks
        ),
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_on_whitespace(texts)
    data, offsets = byte_view(words.values)
    lowercased = data | (between(data, ord("A"), ord("Z")).view(np.uint8) << 5)
    joined = np.insert(lowercased, offsets[1:], ord(" ")).tobytes()
    starts = offsets + np.arange(len(offsets))

    width = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(width > 0, words.per_text - width + 1, 0)
    first_word = concat_ranges(lengths_to_offsets(words.per_text)[:-1], shingle_counts)
    text_idx = lengths_to_row_indices(shingle_counts)
    bounds = zip(
        starts[first_word].data, (starts[first_word + width[text_idx]] - 1).data
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(joined[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(first_word),
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    nonempty_idx = np.flatnonzero(shingle_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)[nonempty_idx]
    for bit in range(64):
        bit_counts[nonempty_idx, bit] = np.add.reduceat(
            (hashes >> bit) & 1, shingle_offsets
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per BK-tree with its nodes (root first) and each node's parent index and distance to its parent.

    All trees in a batch are built together, one level at a time. Among pending nodes with the same parent and distance,
    the first becomes the child and the rest are reassigned to that child for the next level.
    """
    for batch in rebatch_by_group(batches, "tree", _VISITS_PER_BATCH):
        nodes, tree_ids, num_parts = columns(batch, "node", "tree", "parts")
        offsets = run_offsets(tree_ids)
        roots, sizes = offsets[:-1], np.diff(offsets)
        parents = np.repeat(roots, sizes)
        distances = np.zeros(len(nodes), np.int8)
        pending = np.delete(np.arange(len(nodes)), roots)
        while len(pending):
            distances[pending] = _hamming_distance(
                nodes[pending], nodes[parents[pending]]
            )
            edge_keys = parents[pending] * _EDGE_KEYS + distances[pending]
            _, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child = pending[first_idx][edge_idx]
            pending, child = pending[pending != child], child[pending != child]
            parents[pending] = child
        trees = batch.select(["shard", "part", "parts"]).take(roots)
        local_parents = (parents - np.repeat(roots, sizes)).astype(np.int32)
        for name, values in {
            "nodes": nodes,
            "above": local_parents,
            "distances": distances,
        }.items():
            trees = trees.append_column(name, list_array(values, sizes))
        yield trees.filter((sizes > 1) | (num_parts[roots] > 1))


def _matches(
    searches: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each row's tree for its queries and yield the (query, node) pairs within `radius`.

    By the triangle inequality, only edges `d - radius` to `d + radius` need to be followed from a node at distance `d`.
    """
    (nodes, sizes), (queries, query_counts) = list_view(searches["nodes"]), list_view(
        searches["queries"]
    )
    roots = lengths_to_offsets(sizes)[:-1]
    distances = list_view(searches["distances"])[0]
    edge_keys = (
        list_view(searches["above"])[0] + np.repeat(roots, sizes)
    ) * _EDGE_KEYS + distances
    children = np.flatnonzero(distances)
    children = children[np.argsort(edge_keys[children])]
    edge_keys = edge_keys[children]

    stack = [(queries, np.repeat(roots, query_counts))]
    while stack:
        query, node_idx = stack.pop()
        if len(node_idx) > _VISITS_PER_BATCH:
            stack.append((query[_VISITS_PER_BATCH:], node_idx[_VISITS_PER_BATCH:]))
            query = query[:_VISITS_PER_BATCH]
            node_idx = node_idx[:_VISITS_PER_BATCH]
        distance = _hamming_distance(query, nodes[node_idx])
        is_match = (distance > 0) & (distance <= radius)
        yield query[is_match], nodes[node_idx[is_match]]
        low = np.searchsorted(
            edge_keys, node_idx * _EDGE_KEYS + np.maximum(distance - radius, 0)
        )
        high = np.searchsorted(
            edge_keys,
            node_idx * _EDGE_KEYS + np.minimum(distance + radius, 64),
            "right",
        )
        if (high > low).any():
            stack.append(
                (np.repeat(query, high - low), children[concat_ranges(low, high - low)])
            )
