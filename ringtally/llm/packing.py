"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimise the
sum of N(g) squared (Csirik et al., "On the sum-of-squares algorithm for bin packing"). This keeps
gaps of every size available, so most later pieces find an exact fit.

Pieces are hash-partitioned by id into shards of bounded size. Only their ids and lengths are
shuffled for packing. The result is independent of the input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from ringtally.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    ship_library,
    slice_batches,
    select_texts,
)
from ringtally.llm.tokenizing import SLICE_BYTES, encode
from ringtally.sources.folders import materialize

PIECES_PER_SHARD = 50_000
PASSES = 6
PLACEMENT_COLUMNS = ("sequence_id", "offset")
INFEASIBLE_COST = 1 << 40


class SumOfSquaresPacker:
    """Bin packer for one shard, with open sequences indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int) -> None:
        self._capacity, self._opened = capacity, 0
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        # Cost delta when a sequence leaves or joins a gap bucket. Empty and full ones are excluded.
        self._leaving = np.full(capacity + 1, INFEASIBLE_COST)
        self._joining = np.ones(capacity + 1, np.int64)
        self._leaving[capacity] = self._joining[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence and offset, breaking ties by the smallest gap."""
        capacity = self._capacity
        if not 0 < length <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens, not {length}")
        cost_deltas = self._leaving[length:] + self._joining[: capacity + 1 - length]
        gap = length + int(cost_deltas.argmin())
        if gap == capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._by_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._by_gap[gap - length].append(sequence)
            self._recount(gap - length)
        return sequence, capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._by_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else INFEASIBLE_COST
        self._joining[gap] = 1 + 2 * count


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset in that sequence.

    Pieces are placed longest first. To reduce the space wasted by leftover gaps, partially filled
    sequences are repacked, unless doing so would increase the number of sequences.
    """
    placements = np.zeros((len(lengths), 2), np.int64)
    pending, num_unfilled = np.argsort(-lengths, kind="stable"), len(lengths)
    for attempt in range(PASSES):
        packer = SumOfSquaresPacker(capacity)
        trial = np.array(
            [packer.place(length) for length in lengths[pending].tolist()], np.int64
        )
        if not len(trial) or trial[:, 0].max() >= num_unfilled:
            break
        placements[pending] = trial + (attempt * len(lengths), 0)
        has_gap = np.bincount(trial[:, 0], lengths[pending]) < capacity
        pending, num_unfilled = pending[has_gap[trial[:, 0]]], has_gap.sum()
    return np.unique(placements[:, 0], return_inverse=True)[1], placements[:, 1]


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it if it exceeds ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each row has the ``piece``
    index, its ``start`` in the document, its ``length`` and its ``token_ids`` as little-endian
    uint32. Null or empty text yields only the end id. Rows with null or duplicate ids are kept.
    """

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
            ids = encode(batch["text"], tokenizer, end_id)
            piece_counts = -(-ids.lengths // capacity)
            doc_idx = parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            stop = (
                ids.lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(stop, capacity)
            payload = RaggedArray(
                ids.values.astype("<u4"), lengths_to_offsets(length)
            ).to_binary()
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                stop - length,
                length,
                payload,
            ]

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(select_texts(docs), tokenize_and_split, schema)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column so that loaders can verify each piece's token ids."""
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Existing placement columns are overwritten and
    all other columns pass through. Pieces of equal length are placed in id order.
    """
    keyed_columns = F.monotonically_increasing_id().alias("key"), F.struct("*").alias(
        "row"
    )
    keyed_df = materialize(pieces.drop(*PLACEMENT_COLUMNS).select(*keyed_columns))
    num_shards = max(math.ceil(keyed_df.count() / pieces_per_shard), 1)

    def pack_shard(shard_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = pack_lengths(
            table["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_id = sequence * num_shards + shard_key[0].as_py()
        return pa.table(
            [table["key"], sequence_id, offset], ["key", *PLACEMENT_COLUMNS]
        )

    ship_library(pieces.sparkSession)
    shard_hash = F.xxhash64(F.coalesce("doc_id", "key"), "piece", "length")
    placements = (
        keyed_df.select("key", "row.doc_id", "row.piece", "row.length")
        .withColumn("shard", F.pmod(shard_hash, F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "key long, sequence_id long, offset long")
    )
    return keyed_df.join(broadcast_if_small(materialize(placements)), "key").select(
        "row.*", *PLACEMENT_COLUMNS
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with ``cut_documents`` and pack them into ``capacity``-token sequences."""
    return pack_pieces(cut_documents(docs, tokenizer, end_id, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )
