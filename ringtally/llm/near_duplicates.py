"""Group near-duplicate documents with SuperMinHash LSH, verifying matches on full shingle sets.

1. Compute a signature per document and deduplicate identical shingle sets, keeping the lowest ID.
2. Split signatures into bands. Documents that match on an entire band share a bucket.
3. Compare each document with the pivots of its buckets. This connects a group of duplicates of any
   size in linear time.
4. Split buckets that still contain multiple groups into bounded-size tiles that together cover
   every cross-group pair, so no candidate is dropped because its bucket is too large.
5. Merge the verified edges into groups with union-find.

Tasks emit only edges that connect two groups, and only candidate texts are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtally.llm import superminhash
from ringtally.llm.arrays import RaggedArray
from ringtally.llm.components import connected_components
from ringtally.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    iter_rows,
    slice_batches,
    select_texts,
)
from ringtally.llm.words import shingle_sets
from ringtally.operators.ranges import prepare_skew_join_lookup
from ringtally.sources.folders import materialize

PIVOTS_PER_DOCUMENT = 2
ROWS_PER_BATCH = 5_000


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold, LSH banding and partitioning settings for near-duplicate detection.

    With 40 bands of 5 rows, the probability that a pair shares no band is 2 in 100,000 at exactly
    75% similarity and 1 in 8 million at 80%. A block (half of a tile) holds about
    ``block_documents`` documents or ``block_shingles`` shingles, whichever limit is reached first.
    These two settings and ``crowded_blocks`` affect only performance.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    block_documents: int = 256
    block_shingles: int = 1 << 20
    crowded_blocks: int = 32

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """The minimum matching slots: five standard deviations below the mean at the threshold."""
        threshold = self.min_percent / 100
        return self.slots * threshold - 5 * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )

    @property
    def weight(self) -> Column:
        """The amount of a block's ``block_shingles`` capacity that a document uses."""
        return F.greatest(
            "n_shingles", F.lit(self.block_shingles // self.block_documents)
        )

    def blocks(self, weight: Column) -> Column:
        """Return the number of blocks needed for documents with this total weight."""
        return F.ceil(weight / self.block_shingles)


def _compute_signatures(texts: DataFrame, config: MatchingConfig) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.lists()]
            # A slot's low bits are uniform, so 16 of them are enough to keep collisions rare.
            slots = superminhash.signatures(sets, config.slots).astype("<u2").ravel()
            signature = RaggedArray(
                slots, np.arange(batch.num_rows + 1) * config.slots
            ).to_binary()
            yield [batch["doc_id"], sets.lengths, digests, signature]

    return map_batches(
        texts,
        hash_batches,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _find_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return documents with a duplicate shingle set, with that set's lowest ID as ``first``."""
    digest_stats = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_digests = broadcast_if_small(
        materialize(digest_stats.filter(F.col("n") > 1).drop("n")), 32
    )
    return (
        signatures.select("doc_id", "digest")
        .join(duplicate_digests, "digest")
        .filter("doc_id != first")
    )


def _find_candidate_buckets(signatures: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return the members of non-singleton LSH buckets, each with its bucket's ``size``."""
    band_bytes = 2 * config.band_rows
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(config.bands)
    ]
    members = signatures.select(
        "doc_id",
        "n_shingles",
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    candidate_buckets = materialize(bucket_sizes.filter(F.col("size") > 1))
    return members.join(broadcast_if_small(candidate_buckets), "bucket")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: the member whose buckets have the largest total size.

    It is the closest to the text or passage the others derive from, so it matches the most of them.
    """
    centrality = materialize(
        members.groupBy("doc_id").agg(F.sum("size").alias("companions"))
    )
    pivot_id = F.max(F.struct("companions", "doc_id"))["doc_id"].alias("pivot")
    pivots = (
        members.join(broadcast_if_small(centrality), "doc_id")
        .groupBy("bucket")
        .agg(pivot_id)
    )
    return members.join(broadcast_if_small(materialize(pivots)), "bucket")


def _build_pivot_candidates(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build tiles of one pivot and a block of the documents that share the most buckets with it."""
    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("buckets"), "pivot")
    pairs = (
        _with_pivots(members)
        .filter("doc_id != pivot")
        .repartition("doc_id")
        .groupBy("doc_id", "pivot")
        .agg(F.count("*").alias("buckets"), F.max(config.weight).alias("weight"))
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") <= PIVOTS_PER_DOCUMENT)
    )
    block_counts = pairs.groupBy("pivot").agg(
        config.blocks(F.sum("weight")).alias("blocks")
    )
    pair_rows = F.array(
        F.struct("doc_id", F.array("pivot").alias("partners")),
        F.struct(
            F.col("pivot").alias("doc_id"),
            F.array().cast("array<long>").alias("partners"),
        ),
    )
    tile = F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("tile")
    candidates = (
        pairs.join(prepare_skew_join_lookup(block_counts), "pivot")
        .select(tile, F.inline(pair_rows))
        .distinct()
    )
    return candidates.withColumn("component_id", F.col("doc_id"))


def _find_multi_group_buckets(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return multi-group buckets with their ``main`` group and block counts for it and the rest."""
    group_weights = members.groupBy("bucket", "component_id").agg(
        F.sum(config.weight).alias("weight")
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    fits_one_block = total_weight <= config.block_shingles
    return (
        group_weights.groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.when(~fits_one_block, F.max_by("component_id", "weight")).alias("main"),
            F.when(fits_one_block, 0)
            .otherwise(config.blocks(max_weight))
            .alias("main_blocks"),
            F.when(fits_one_block, 1)
            .otherwise(config.blocks(total_weight - max_weight))
            .alias("other_blocks"),
        )
        .filter(F.col("groups") > 1)
        .drop("groups")
    )


def _prune_unmatchable_documents(
    members: DataFrame, hot_buckets: DataFrame, texts: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Remove documents from oversized buckets if they provably match no other group there.

    A match requires ``min_percent`` of a document's shingles to occur in another group. This
    linear-time filter clears buckets that shared boilerplate fills with unrelated documents.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            doc_keys = batch.select(["doc_id", "component_id"]).take(sets.owners)
            yield [
                *doc_keys.columns,
                sets.lengths[sets.owners],
                sets.values.view(np.int64),
            ]

    hot_members = members.join(hot_buckets, "bucket", "left_semi")
    docs_to_check = materialize(hot_members.select("doc_id", "component_id").distinct())
    schema = "doc_id long, component_id long, n_shingles long, shingle long"
    shingles = map_batches(
        texts.join(broadcast_if_small(docs_to_check), "doc_id"),
        explode_shingles,
        schema,
    )
    spans_groups = (F.min("component_id") != F.max("component_id")).alias("spread")
    shared_shingles = prepare_skew_join_lookup(
        shingles.groupBy("shingle").agg(spans_groups).filter("spread")
    )
    matchable_docs = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= config.min_percent * F.col("n_shingles"))
    )
    other_members = members.join(hot_buckets, "bucket", "left_anti")
    return other_members.unionByName(
        hot_members.join(matchable_docs, "doc_id", "left_semi")
    )


def _assign_tiles(
    members: DataFrame, texts: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Split multi-group buckets into a tile per block pair, except pairs within the main group."""
    multi_group_buckets = materialize(_find_multi_group_buckets(members, config))
    hot_buckets = multi_group_buckets.filter(
        F.col("other_blocks") > config.crowded_blocks
    )
    if not hot_buckets.isEmpty():
        members = materialize(
            _prune_unmatchable_documents(members, hot_buckets, texts, config)
        )
        multi_group_buckets = materialize(_find_multi_group_buckets(members, config))

    other_blocks = F.col("other_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_main = F.col("component_id").eqNullSafe(F.col("main"))
    main_block = other_blocks + F.pmod(doc_hash, "main_blocks")
    block = (
        F.when(in_main, main_block)
        .otherwise(F.pmod(doc_hash, other_blocks))
        .alias("block")
    )
    num_paired_blocks = F.when(in_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "facing"), F.greatest("block", "facing")
    )
    return (
        members.join(broadcast_if_small(multi_group_buckets), "bucket")
        .select(
            "*",
            block,
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("facing"),
        )
        .select(tile.alias("tile"), "band", "block", "facing", "doc_id", "component_id")
    )


def _find_tile_candidates(rows: list[tuple], config: MatchingConfig) -> Iterator[tuple]:
    """Return the documents in a tile that need verification, each with its candidate matches.

    A pair is emitted only for its first matching band, so it is verified once in the whole job.
    """
    tiles, bands, *numeric_cols, signatures = zip(*rows)
    block, paired_block, ids, groups, sizes = np.array(numeric_cols)
    slots = np.frombuffer(b"".join(signatures), "<u2").reshape(len(rows), -1)
    left = np.flatnonzero(block <= paired_block)
    right = np.flatnonzero(block >= paired_block)
    candidates: dict[int, list[int]] = {}
    for row in left.tolist():
        others = right[right > row] if block[row] == paired_block[row] else right
        min_size = np.minimum(sizes[row], sizes[others])
        max_size = np.maximum(sizes[row], sizes[others])
        close_in_size = 100 * min_size >= config.min_percent * max_size
        others = others[close_in_size & (groups[others] != groups[row])]
        if not len(others):
            continue
        slot_matches = slots[others] == slots[row]
        is_similar = np.count_nonzero(slot_matches, axis=1) >= config.min_agreement
        band_matches = (
            slot_matches[is_similar]
            .reshape(-1, config.bands, config.band_rows)
            .all(axis=2)
        )
        for other in others[is_similar][
            band_matches.argmax(axis=1) == bands[0]
        ].tolist():
            candidates.setdefault(row, []).append(ids[other])
            candidates.setdefault(other, [])
    return (
        (tiles[0], ids[row], groups[row], other_ids)
        for row, other_ids in candidates.items()
    )


def _build_tile_candidates(
    tiles: DataFrame, signatures: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Prefilter each tile's pairs by signature to avoid shuffling the texts of dissimilar pairs."""

    def prefilter(batches: Batches) -> Iterator[Columns]:
        by_tile = groupby(iter_rows(batches), key=itemgetter(0))
        return _to_column_batches(
            row for _, rows in by_tile for row in _find_tile_candidates([*rows], config)
        )

    tile_signatures = tiles.join(signatures, "doc_id").select(
        *tiles.columns, "n_shingles", "signature"
    )
    schema = "tile long, doc_id long, component_id long, partners array<long>"
    return map_batches(
        tile_signatures.repartition("tile").sortWithinPartitions("tile"),
        prefilter,
        schema,
    )


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(zip(*batch)) for batch in batched(rows, ROWS_PER_BATCH))


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    overlap = np.count_nonzero(merged[1:] == merged[:-1])
    return overlap > 0 and 100 * overlap >= min_percent * (len(merged) - overlap)


def _verify_tile(rows: list[tuple], min_percent: int) -> Iterator[tuple[int, int]]:
    """Yield verified edges between a tile's groups, skipping pairs that are already connected."""
    sets_by_doc, component_by_doc, parent = {}, {}, {}
    for _, doc_id, component_id, _, shingles in rows:
        sets_by_doc.setdefault(doc_id, []).append(shingles)
        component_by_doc[doc_id] = parent[component_id] = component_id

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for _, doc_id, component_id, candidate_ids, shingles in rows:
        for candidate_id in candidate_ids:
            roots = find(component_id), find(component_by_doc[candidate_id])
            if roots[0] == roots[1]:
                continue
            if any(
                _meets_jaccard_threshold(shingles, other, min_percent)
                for other in sets_by_doc[candidate_id]
            ):
                parent[max(roots)] = min(roots)
                yield roots


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return the resulting edges."""

    def with_shingles(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words).lists()
            for row, shingles in zip(iter_rows([batch.drop_columns("text")]), sets):
                yield *row, shingles

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        by_tile = groupby(with_shingles(batches), key=itemgetter(0))
        min_percent = config.min_percent
        return _to_column_batches(
            edge for _, rows in by_tile for edge in _verify_tile([*rows], min_percent)
        )

    candidate_texts = (
        texts.join(
            broadcast_if_small(materialize(candidates), 32 + 8 * F.size("partners")),
            "doc_id",
        )
        .select("tile", "doc_id", "component_id", "partners", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return materialize(
        map_batches(candidate_texts, verify_batches, "left long, right long")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
    )
    return joined.select(
        *df.columns, F.coalesce("root", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the lowest ID in the connected component, and only that document is kept.
    Texts that are null or have no words match nothing. Rows that share an ID count as one document,
    which matches if any of its texts does. Rows with a null ID are never matched and always kept.
    """
    texts = select_texts(docs)
    signatures = materialize(_compute_signatures(texts, config))
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = materialize(_find_identical_shingle_sets(valid_signatures))
    deduplicated = valid_signatures.join(
        broadcast_if_small(duplicates, 32), ["doc_id", "digest"], "left_anti"
    )

    members = materialize(_find_candidate_buckets(deduplicated, config))
    pivot_edges = _verify_candidates(
        _build_pivot_candidates(members, config), texts, config
    )
    pivot_components = connected_components(pivot_edges)

    tiles = _assign_tiles(_with_component(members, pivot_components), texts, config)
    tile_edges = _verify_candidates(
        _build_tile_candidates(tiles, deduplicated, config), texts, config
    )

    components = connected_components(
        pivot_components.union(tile_edges).union(duplicates.select("doc_id", "first"))
    )
    result = _with_component(signatures.select("doc_id", "n_shingles"), components)
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one full row per group, choosing arbitrarily among rows that share the kept ID."""
    duplicate_ids = materialize(
        near_duplicate_groups(docs, config)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    result = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_kept_ids.isEmpty():
        result = result.union(
            docs.join(repeated_kept_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return result.to(docs.schema)
