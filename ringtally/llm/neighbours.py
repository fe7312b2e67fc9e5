"""Nearest-neighbour search by cosine similarity, with one vantage-point tree per shard (Yianilos).

On unit vectors, Euclidean distance ranks neighbours the same way as cosine similarity and satisfies
the triangle inequality. Each node splits its vectors at their median distance from a vantage point.
A query at distance d from that point is at least ``gap`` away from every vector in a child whose
distances span [near, far], where the gap is how far d lies outside that range. The child is pruned
if ``gap * relaxation`` exceeds the distance to the query's current k-th neighbour. A relaxation of
1 is exact; larger values prune more and return neighbours within that factor of the exact distance.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so both stay bounded in
size even if many vectors are identical. Every block is searched against every shard, and the
results are merged into a global top k per query.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtally.llm.arrays import run_start_mask
from ringtally.llm.tasks import broadcast_if_small, ship_library
from ringtally.sources.folders import materialize

SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 19
MAX_VECTORS_PER_PARTITION = 1 << 14
LEAF_SIZE = 128
VANTAGE_TRIALS = 8

# Rounding tolerances for cosines and the distances derived from them. Both only widen the search.
COSINE_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6

NO_ID = np.iinfo(np.int64).max
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors of the same dimension, with their IDs and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Vectors:
        """Load vectors sorted by ID, keeping the lexicographically smallest one for each ID."""
        ids = rows["vec_id"].to_numpy()
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        order = (
            np.argsort(ids)
            if len(set(ids)) == len(ids)
            else np.lexsort([*values.T[::-1], ids])
        )
        order = order[run_start_mask(ids[order])]
        # Scaling by a power of two preserves cosines and keeps the squares in floating-point range.
        _, exponents = np.frexp(np.abs(values[order]).max(axis=1, keepdims=True))
        values = np.ldexp(values[order], -exponents)
        return cls(ids[order], values, np.sqrt((values * values).sum(axis=1)))

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    @property
    def units(self) -> np.ndarray:
        """The vectors normalised to unit length."""
        return self.values / self.norms[:, None]


class _TopK:
    """The running top-k neighbours of each query, sorted by descending score."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.queries = queries
        self.units = queries.units
        self.k = k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), NO_ID)
        self.compared = 0

    def offer(self, query_indices: np.ndarray, leaf: Vectors) -> None:
        """Compare the selected queries with every vector in a leaf and update their top k."""
        approx_scores = self.units[query_indices] @ leaf.units.T
        self.compared += approx_scores.size
        threshold = self.scores[query_indices, -1]
        if approx_scores.shape[1] > self.k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -self.k - 1)[:, -self.k - 1]
            )
        row, column = np.nonzero(approx_scores >= threshold[:, None] - COSINE_TOLERANCE)
        not_self_match = self.queries.ids[query_indices[row]] != leaf.ids[column]
        row = query_indices[row[not_self_match]]
        column = column[not_self_match]
        step = max(SHARD_VALUES // leaf.values.shape[1], 1)
        for start in range(0, len(row), step):
            self._merge(row[start : start + step], leaf[column[start : start + step]])

    def _merge(self, query_indices: np.ndarray, candidates: Vectors) -> None:
        # Unlike a matrix product, this scores identical vectors equally regardless of position.
        queries = self.queries[query_indices]
        exact_scores = (queries.values * candidates.values).sum(axis=1) / (
            queries.norms * candidates.norms
        )
        updated_rows = np.unique(query_indices)
        query_rows = np.concatenate([np.repeat(updated_rows, self.k), query_indices])
        scores = np.concatenate([self.scores[updated_rows].ravel(), exact_scores])
        ids = np.concatenate([self.ids[updated_rows].ravel(), candidates.ids])
        order = np.lexsort([ids, -scores, query_rows])
        top_indices = order[
            np.flatnonzero(run_start_mask(query_rows[order]))[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: the root is 1 and node n has children 2n and 2n + 1."""

    vectors: Vectors
    vantages: np.ndarray
    spans: np.ndarray
    extents: np.ndarray

    @classmethod
    def build(cls, vectors: Vectors, leaf_size: int = LEAF_SIZE) -> VantageTree:
        """Build a tree by splitting at the median distance until the leaves are small enough."""
        count = len(vectors.ids)
        unit_vectors = vectors.units
        num_leaves = 1 << ((count - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(count)
        vantages = np.zeros((num_leaves, unit_vectors.shape[1]))
        spans = np.zeros((2 * num_leaves, 2))
        extents = np.zeros((2 * num_leaves, 2), np.int64)
        extents[1] = 0, count
        for node in range(1, num_leaves):
            start, stop = extents[node]
            members = order[start:stop]
            # Sample a few vantage points; the one with the highest distance variance splits best.
            candidates = unit_vectors[members[:: -(-len(members) // VANTAGE_TRIALS)]]
            distances = _cosine_to_euclidean(candidates @ unit_vectors[members].T)
            best_index = distances.var(axis=1).argmax()
            distance_order = np.argsort(distances[best_index], kind="stable")
            vantages[node], order[start:stop] = (
                candidates[best_index],
                members[distance_order],
            )
            mid = len(members) // 2
            sorted_distances = distances[best_index, distance_order]
            spans[2 * node : 2 * node + 2] = sorted_distances[[[0, mid - 1], [mid, -1]]]
            extents[2 * node : 2 * node + 2] = (start, start + mid), (start + mid, stop)
        return cls(vectors[order], vantages, spans, extents)

    def to_bytes(self) -> bytes:
        """Serialise the tree as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(
            archive,
            *vars(self.vectors).values(),
            self.vantages,
            self.spans,
            self.extents,
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        """Deserialise a tree written by ``to_bytes``."""
        arrays = list(np.load(io.BytesIO(data)).values())
        return cls(Vectors(*arrays[:3]), *arrays[3:])

    def search(self, queries: Vectors, k: int, relaxation: float) -> _TopK:
        """Seed each query's top k from its own leaf, then traverse with all queries at once."""
        top_k = _TopK(queries, k)
        num_leaves = len(self.vantages)
        seed_nodes = np.ones(len(queries.ids), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            distance = _cosine_to_euclidean(
                (top_k.units * self.vantages[seed_nodes]).sum(axis=1)
            )
            seed_nodes = 2 * seed_nodes + (distance > self.spans[2 * seed_nodes, 1])
        for leaf in np.unique(seed_nodes):
            top_k.offer(
                np.flatnonzero(seed_nodes == leaf),
                self.vectors[slice(*self.extents[leaf])],
            )

        def visit(node: int, query_indices: np.ndarray) -> None:
            if node >= num_leaves:
                top_k.offer(
                    query_indices[seed_nodes[query_indices] != node],
                    self.vectors[slice(*self.extents[node])],
                )
                return
            distance = _cosine_to_euclidean(
                top_k.units[query_indices] @ self.vantages[node]
            )
            for child in (2 * node, 2 * node + 1):
                near, far = self.spans[child]
                gap = np.maximum(near - distance, distance - far) - DISTANCE_TOLERANCE
                active_indices = query_indices[
                    gap * relaxation
                    <= _cosine_to_euclidean(top_k.scores[query_indices, -1])
                ]
                if len(active_indices):
                    visit(child, active_indices)

        visit(1, np.arange(len(queries.ids)))
        return top_k


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null ID and a finite, non-zero vector, and add its ``dimensions``."""
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so checking the maximum absolute value catches both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return rows.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    ).select(
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.size(vector).alias("dimensions"),
    )


def _partition_counts(
    vectors: DataFrame, values_per_partition: int, count_col: str
) -> DataFrame:
    """Return the number of bounded-size partitions needed for each vector dimensionality."""
    capacity = F.floor(values_per_partition / F.col("dimensions"))
    num_partitions = F.ceil(
        F.count("*")
        / F.least(F.greatest(capacity, F.lit(1)), F.lit(MAX_VECTORS_PER_PARTITION))
    )
    return broadcast_if_small(
        materialize(vectors.groupBy("dimensions").agg(num_partitions.alias(count_col)))
    )


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count_col))


def _explode_partition_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def build_index(
    vectors: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``: one row per shard, storable as Parquet.

    Each shard holds about ``shard_values`` vector components. Rows with a null ID are skipped, as
    are vectors that are null, empty or zero or that contain a null or non-finite component.
    """

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(Vectors.of(rows), leaf_size).to_bytes()
        return rows.select(keys).slice(0, 1).append_column("tree", pa.array([tree]))

    ship_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    keys = ["dimensions", "shards", "shard"]
    return (
        valid_vectors.join(
            _partition_counts(valid_vectors, shard_values, "shards"), "dimensions"
        )
        .withColumn("shard", _hash_partition_id("shards"))
        .groupBy(*keys)
        .applyInArrow(
            build_shard, "dimensions int, shards long, shard long, tree binary"
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    lowest ID. A query never matches its own ID and is compared only with vectors of the same
    dimension. Queries that ``build_index`` would skip as invalid return no rows.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation must both be at least 1")

    def search_shard(query_block: pa.Table, trees: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_trees(query_block, trees, k, relaxation), HITS_SCHEMA
        )

    ship_library(queries.sparkSession)
    valid_queries = _filter_valid_vectors(queries)
    keys = ["dimensions", "shard", "block"]
    block_counts = _partition_counts(valid_queries, block_values, "blocks")
    shard_counts = broadcast_if_small(
        materialize(index.select("dimensions", "shards").distinct())
    )
    replicated_queries = (
        valid_queries.join(block_counts, "dimensions")
        .join(shard_counts, "dimensions")
        .select(
            "dimensions",
            _explode_partition_ids("shards"),
            _hash_partition_id("blocks"),
            "vec_id",
            "embedding",
        )
        .toDF(*keys, "vec_id", "embedding")
    )
    replicated_trees = (
        index.join(block_counts, "dimensions")
        .select("dimensions", "shard", _explode_partition_ids("blocks"), "tree")
        .toDF(*keys, "tree")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_queries.groupBy(*keys)
        .cogroup(replicated_trees.groupBy(*keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_trees(
    queries: pa.Table, trees: pa.Table, k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    for tree_bytes in trees["tree"].to_pylist() if queries.num_rows else []:
        top_k = VantageTree.from_bytes(tree_bytes).search(
            Vectors.of(queries), k, relaxation
        )
        row, column = np.nonzero(np.isfinite(top_k.scores))
        columns = (
            top_k.queries.ids[row],
            top_k.ids[row, column],
            top_k.scores[row, column],
        )
        yield pa.record_batch(list(columns), HITS_SCHEMA)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if there are none to find."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]
