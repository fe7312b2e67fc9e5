"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.llm.tasks import Batches, Columns, map_batches
from ringtally.operators.ranges import prepare_skew_join_lookup
from ringtally.sources.folders import materialize

MAX_PENDING_EDGES = 1_000_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots. A root is the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_mask = nodes[parent] != nodes
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def _unite(batches: Batches) -> Iterator[Columns]:
    pending_edges, num_edges = [], 0
    for batch in batches:
        pending_edges.append([column.to_numpy() for column in batch.columns])
        num_edges += batch.num_rows
        if num_edges >= MAX_PENDING_EDGES:
            yield union_find(*np.concatenate(pending_edges, axis=1))
            pending_edges, num_edges = [], 0
    if pending_edges:
        yield union_find(*np.concatenate(pending_edges, axis=1))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Roots have no row of their own. Edges are partitioned by their larger endpoint, which has at
    most one edge per partition after the first pass, so even large components spread over all tasks.
    """
    id_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        forest_df = materialize(
            map_batches(partitioned_df, _unite, "node long, root long")
        )
        parents_df = forest_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next"), F.count("*").alias("parents")
        )
        joined_df = forest_df.join(prepare_skew_join_lookup(parents_df), "root", "left")
        unresolved_df = joined_df.filter(F.col("next").isNotNull()).select("root")
        if (
            unresolved_df.union(
                parents_df.filter(F.col("parents") > 1).select("root")
            ).count()
            == 0
        ):
            return forest_df
        edges_df = joined_df.select("node", F.coalesce("next", "root").alias("root"))
