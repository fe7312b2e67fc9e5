"""Store token ids as Parquet list columns, laid out for selective reads.

::

    tokens/    one file per shard of consecutive documents, one row per document
    manifest/  one row per shard: its file, document id range and token offset in the corpus

Reads are pruned at three levels: files by the manifest, row groups by their statistics, and pages
by Parquet's page indexes. Metadata-only reads never scan the token column.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.llm.arrays import RaggedArray, lengths_to_offsets
from ringtally.llm.tasks import (
    MIB,
    SMALL_BATCHES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    select_texts,
)
from ringtally.llm.tokenizing import SLICE_BYTES, encode
from ringtally.session import tuned

STORAGE_SCHEMA = "doc_id long, shard int, shard_start long, shard_stop long, n_tokens long, token_ids array<int>"
MANIFEST_SCHEMA = (
    "shard int, file string, first_doc_id long, last_doc_id long, documents long, tokens long,"
    " tokens_before long"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and sizing options for the token files.

    ``encoding`` applies to the token ids: ``dictionary`` suits text, and ``delta`` suits ids that
    change in regular steps. The ascending metadata columns are always delta-encoded. A page is the
    smallest unit a reader decodes, and holds at most ``page_rows`` documents.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * MIB
    page_bytes: int = MIB // 4
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            "maxRecordsPerFile": 0,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus at ``path``, with token ids concatenated in ascending ``doc_id`` order."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each full text, append ``end_id`` and write the ids. The path must be new.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows
        with duplicate ids are all kept, ordered by text. The manifest is written last, so the
        output of a failed job cannot be read.
        """

        def encode_shard(batches: Batches) -> Iterator[Columns]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
                token_ids = encode(batch["text"], tokenizer, end_id)
                offsets = tokens_written + token_ids.offsets
                tokens_written = offsets[-1]
                position_cols = [
                    np.full(batch.num_rows, shard),
                    offsets[:-1],
                    offsets[1:],
                ]
                yield [
                    batch["doc_id"],
                    *position_cols,
                    token_ids.lengths,
                    token_ids.to_list_array(),
                ]

        # Range partitioning samples its input, so sort first to avoid tokenizing the texts twice.
        sorted_df = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        encoded_df = map_batches(sorted_df, encode_shard, STORAGE_SCHEMA)
        with tuned(self.spark, SMALL_BATCHES):
            encoded_df.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        shards_df = (
            self._files([""])
            .groupBy("shard", F.col("_metadata.file_name").alias("file"))
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
        )
        tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shards_df.withColumn("tokens_before", tokens_before).write.parquet(
            f"{self.path}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard and so at most one per write partition."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``."""
        return self._placed(self._files([""]))

    def read_metadata(self) -> DataFrame:
        """Read each document's offset and length without scanning the token ids."""
        return self.read().drop("token_ids")

    def read_documents(self, first_id: int, last_id: int) -> DataFrame:
        """Read the documents with ids from ``first_id`` to ``last_id``, inclusive."""
        overlaps = (F.col("first_doc_id") <= last_id) & (
            F.col("last_doc_id") >= first_id
        )
        files = [shard.file for shard in self.manifest().filter(overlaps).collect()]
        return self._placed(
            self._files(files).filter(F.col("doc_id").between(first_id, last_id))
        )

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)``, with one row per overlapping document."""
        shard_offset = F.col("tokens_before")
        overlaps = (
            (shard_offset < stop)
            & (shard_offset + F.col("tokens") > start)
            & F.lit(start < stop)
        )
        shards = self.manifest().filter(overlaps).orderBy("shard").collect()
        df = self._files([shard.file for shard in shards])
        if shards:
            # Use only stored columns and literals so the predicates push down to the page indexes.
            first = shards[0]
            last = shards[-1]
            shard = F.col("shard")
            df = df.filter(
                (
                    (shard > first.shard)
                    | (F.col("shard_stop") > start - first.tokens_before)
                )
                & (
                    (shard < last.shard)
                    | (F.col("shard_start") < stop - last.tokens_before)
                )
            )
        return _clip_to_token_range(self._placed(df), F.lit(start), F.lit(stop))

    def _files(self, names: list[str]) -> DataFrame:
        paths = [f"{self.path}/tokens/{name}" for name in names]
        return self.spark.read.schema(STORAGE_SCHEMA).parquet(*paths)

    def _placed(self, df: DataFrame) -> DataFrame:
        offsets_df = F.broadcast(self.manifest().select("shard", "tokens_before"))
        start = (F.col("tokens_before") + F.col("shard_start")).alias("start")
        return df.join(offsets_df, "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


def _clip_to_token_range(
    documents: DataFrame, start: Column, stop: Column
) -> DataFrame:
    clipped_start = F.greatest("start", start)
    length = F.least(F.col("start") + F.col("n_tokens"), stop) - clipped_start
    token_ids = F.slice("token_ids", clipped_start - F.col("start") + 1, length)
    return documents.select("doc_id", clipped_start, length, token_ids).toDF(
        *documents.columns
    )


def checksums(documents: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            *metadata_cols, token_ids = batch.columns
            values = token_ids.flatten().to_numpy().astype("<i4", copy=False)
            token_lists = RaggedArray(
                values, lengths_to_offsets(token_ids.value_lengths().to_numpy())
            ).lists()
            yield [
                *metadata_cols,
                [zlib.crc32(doc_tokens) for doc_tokens in token_lists],
            ]

    df = documents.select("doc_id", "start", "n_tokens", "token_ids")
    return map_batches(
        df, compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
