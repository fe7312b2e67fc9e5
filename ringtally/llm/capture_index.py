"""A web archive with a two-level URL key index for record lookups.

::

    warc/      the WARC records
    captures/  one Parquet row per record; a WARC file belongs to the archive if it is listed here
    index/     per shard of the key range, NAME.cdx.gz with sorted capture lines in gzip blocks,
               and NAME.idx, a sparse index of each block's first key and byte range
    shards/    one Parquet row per shard: its name and its first and last key

A lookup binary-searches the shards and then their block indexes, and reads only the blocks that may
contain its keys. Fetching a record then takes one range read. Keys reverse the host's labels, so a
site and its subdomains each form a contiguous key range.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from ringtally.llm import warc
from ringtally.llm.tasks import Batches, Columns, map_batches, iter_rows, text_or_empty
from ringtally.sources.folders import Storage, materialize, write_new

BLOCK_LINES = 1_000
SHARDS_SCHEMA = "name string, first_key string, last_key string, captures long"

URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?P<port>:[0-9]*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
DEFAULT_PORTS = {None: ":80", "http": ":80", "https": ":443"}


def url_key(url: str | None) -> str:
    """The sort key of a URL, such as ``org,example,blog)/post?a=1&b=2``.

    It ignores case, the scheme, user, default port and fragment, a leading ``www``, a trailing
    slash and the order of query parameters. Any text has a key; null counts as ``about:blank``.
    """
    parts = URL_PATTERN.fullmatch(warc.percent_encode_url(url or "about:blank").lower())
    labels = parts["host"].removeprefix("www.").rstrip(".").split(".")
    host = (
        ".".join(labels)
        if all(map(str.isdigit, labels))
        else ",".join(reversed(labels))
    )
    port = (
        ""
        if parts["port"] in (None, ":", DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){(parts['path'] or '').rstrip('/') or '/'}{query}"


def key_range(url: str | None, match_type: str) -> tuple[str, str]:
    """Return the half-open key range ``[low, high)`` that matches a URL."""
    key = url_key(url)
    host = key.partition(")")[0]
    # Keys consist of visible ASCII, in which ")" is followed by "*" and "," by "-".
    ranges = {
        "exact": (key, key + " "),
        "prefix": (key, key + "\x7f"),
        "host": (host + ")", host + "*"),
        "domain": (host + ")", host + "-"),
    }
    if match_type not in ranges:
        raise ValueError(f"match must be one of {', '.join(ranges)}, not {match_type}")
    return ranges[match_type]


def _capture_lines(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        captures = batch.to_pylist()
        keys = [url_key(capture["url"]) for capture in captures]
        yield [
            keys,
            [f"{capture['timestamp']} {json.dumps(capture)}" for capture in captures],
        ]


def _write_shard(
    index_uri: str, blocks: Iterable[tuple[tuple[str, str], ...]]
) -> tuple:
    name = uuid.uuid4().hex
    block_index = []
    offset = 0
    num_captures = 0
    with warc.create_file(index_uri, f"{name}.cdx.gz") as file:
        for block in blocks:
            length = file.write(
                warc.gzip_member("".join(f"{k} {v}\n" for k, v in block).encode())
            )
            block_index.append((block[0][0], offset, length))
            offset, num_captures, last_key = (
                offset + length,
                num_captures + len(block),
                block[-1][0],
            )
    with warc.create_file(index_uri, f"{name}.idx") as file:
        file.write(
            "".join("{} {} {}\n".format(*entry) for entry in block_index).encode()
        )
    return name, block_index[0][0], last_key, num_captures


def search_shard(
    index_uri: str, name: str, ranges: Iterable[tuple[str, str]]
) -> Iterator[tuple]:
    """Yield a shard's captures whose keys fall in any of the ranges, which must be sorted."""
    with warc.open_random_access(index_uri, f"{name}.idx") as file:
        block_index = [line.split(" ") for line in file.read().decode().splitlines()]
    by_key, high_watermark = itemgetter(0), ""

    with warc.open_random_access(index_uri, f"{name}.cdx.gz") as file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[list[str]]:
            content = warc.read_member(file, *map(int, block_index[block_id][1:]))
            return [line.split(" ", 2) for line in content.decode().splitlines()]

        for low, high in ranges:
            low, high_watermark = max(low, high_watermark), max(high, high_watermark)
            # Start one block early, since the preceding block may extend into the range.
            start, stop = (
                bisect_left(block_index, key, key=by_key) for key in (low, high)
            )
            for block_id in range(max(start - 1, 0), stop if low < high else 0):
                lines = read_block(block_id)
                match_slice = slice(
                    *(bisect_left(lines, key, key=by_key) for key in (low, high))
                )
                yield from (
                    tuple(json.loads(line[2]).values()) for line in lines[match_slice]
                )


@dataclass(frozen=True)
class WebArchive:
    """An indexed web archive stored at ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        block_lines: int = BLOCK_LINES,
        file_bytes: int = warc.FILE_BYTES,
    ) -> None:
        """Write the pages with ``warc.write_warc`` and index them. The path must not exist yet.

        Captures of a very frequent URL can span multiple shards.
        """
        warc_uri = self._uri("warc")
        index_uri = self._uri("index")

        def write_blocks(batches: Batches) -> Iterator[Columns]:
            blocks = batched(iter_rows(batches), block_lines)
            for first_block in blocks:
                yield [
                    [value]
                    for value in _write_shard(index_uri, chain([first_block], blocks))
                ]

        written_df = warc.write_warc(
            pages_df, warc_uri, captured_at, min_revisit_bytes, file_bytes
        )
        captures_df = write_new(written_df, f"{self.path}/captures")
        lines_df = materialize(
            map_batches(captures_df, _capture_lines, "key string, capture string")
        )
        sorted_df = lines_df.repartitionByRange(*lines_df.columns).sortWithinPartitions(
            *lines_df.columns
        )
        map_batches(sorted_df, write_blocks, SHARDS_SCHEMA).write.parquet(
            f"{self.path}/shards"
        )

    def lookup(self, urls_df: DataFrame, match_type: str = "exact") -> DataFrame:
        """Return the captures matching any ``url``. Each appears once, even if several URLs match.

        ``exact`` matches the same key, ``prefix`` keys that start with it, ``host`` the whole
        host, and ``domain`` the host and its subdomains.
        """
        key_range(None, match_type)
        index_uri = self._uri("index")
        # Safe to collect: there is one shard per write partition, regardless of the capture count.
        shard_rows = (
            self.spark.read.schema(SHARDS_SCHEMA)
            .parquet(f"{self.path}/shards")
            .collect()
        )
        shards = sorted(
            (shard.first_key, shard.last_key, shard.name) for shard in shard_rows
        )

        def route_to_shards(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                requests = set()
                for low, high in (
                    key_range(url, match_type) for url in batch["url"].to_pylist()
                ):
                    start = bisect_left(shards, low, key=itemgetter(1))
                    stop = bisect_left(shards, high, key=itemgetter(0))
                    requests.update(
                        (name, low, high) for _, _, name in shards[start:stop]
                    )
                if requests:
                    yield list(zip(*requests))

        def search_shards(batches: Batches) -> Iterator[Columns]:
            for name, requests in groupby(iter_rows(batches), key=itemgetter(0)):
                captures = search_shard(index_uri, name, (row[1:] for row in requests))
                yield from (
                    list(zip(*batch))
                    for batch in batched(captures, warc.ROWS_PER_BATCH)
                )

        queries_df = urls_df.select(text_or_empty("url").alias("url"))
        ranges_df = map_batches(
            queries_df, route_to_shards, "shard string, low string, high string"
        )
        partitioned_df = warc.repartition_requests(
            ranges_df, "shard"
        ).sortWithinPartitions("shard", "low")
        return map_batches(partitioned_df, search_shards, warc.CAPTURES_SCHEMA)

    def read(self, urls_df: DataFrame, match_type: str = "exact") -> DataFrame:
        """Read the WARC records for the captures returned by ``lookup``."""
        return warc.read_records(self.lookup(urls_df, match_type), self._uri("warc"))

    def _uri(self, subdir: str) -> str:
        return quote(
            Storage(self.spark, self.path).uri(f"{self.path}/{subdir}"), safe="/:@"
        )
