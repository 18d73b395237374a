"""Connected components of a duplicate graph. A component does not need to fit in a single task or machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.batches import columns
from wattbook.llm.frames import Workspace

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1 << 20


def find_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node `0 .. num_nodes - 1` of an in-memory graph to the smallest node in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def build_spanning_links(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], buffer_size=LINKS_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Yield links with the same connectivity as `pairs`: at most one per node for roughly every `buffer_size` pairs."""

    def contract_pairs(buffer: list) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate(buffer, axis=1), return_inverse=True
        )
        parents = nodes[
            find_connected_components(len(nodes), *endpoints.reshape(2, -1))
        ]
        return pa.record_batch(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )

    buffer, num_buffered = [], 0
    for left, right in pairs:
        buffer.append(np.stack((left, right)))
        num_buffered += len(left)
        if num_buffered >= buffer_size:
            yield contract_pairs(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield contract_pairs(buffer)


def with_component_ids(
    nodes: DataFrame,
    links: DataFrame,
    workspace: Workspace,
    links_per_task=LINKS_PER_TASK,
) -> DataFrame:
    """Add each component's minimum node (`group`) and minimum id (`component_id`) to `nodes` (`node`, `first_id`, ...).

    Each task contracts its partition of the links in memory, then pointer jumping merges the results across tasks. This
    repeats until every component is a star. High-degree nodes only affect min aggregations, which are combined
    map-side, and joins of materialised tables, where Spark splits skewed partitions.
    """
    links = workspace.table(links)
    while True:
        stars = workspace.table(_contract_links(links, links_per_task))
        workspace.drop(links)
        if _is_star_forest(stars):
            break
        min_parents = workspace.table(
            stars.groupBy("node").agg(F.min("parent").alias("least"))
        )
        links = workspace.table(_jump_pointers(stars, min_parents))
        workspace.drop(stars, min_parents)
    roots = nodes.join(stars, "node", "left").select(
        *nodes.columns, F.coalesce("parent", "node").alias("group")
    )
    roots_table = workspace.table(roots)
    return roots_table.join(
        workspace.table(
            roots_table.groupBy("group").agg(F.min("first_id").alias("component_id"))
        ),
        "group",
    )


def _contract_links(links: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_spanning_links(
            (columns(batch, "node", "parent") for batch in batches), 2 * links_per_task
        )

    return links.coalesce(max(1, math.ceil(links.count() / links_per_task))).mapInArrow(
        contract_partition, LINK_SCHEMA
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent link and every parent is a root."""
    endpoints = links.select(
        F.stack(F.lit(2), "node", F.lit(1), "parent", F.lit(0)).alias("end", "upward")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.sum("upward").alias("parents"), (F.min("upward") == 0).alias("is_parent")
    )
    return (
        node_stats.filter(F.col("parents") + F.col("is_parent").cast("int") > 1).count()
        == 0
    )


def _jump_pointers(links: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Point each node at its minimum parent's parent, and reassign its other links to its minimum parent."""
    grandparents = min_parents.select(
        F.col("node").alias("parent"), F.col("least").alias("above")
    )
    joined = links.join(min_parents, "node").join(grandparents, "parent", "left")
    src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("least")
    )
    dst = F.coalesce("above", "parent")
    updated_links = joined.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return updated_links.distinct()
