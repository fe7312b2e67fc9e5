"""Write pages to WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member, so it can be read given only its file, offset and length.
These are returned as captures, which ``capture_index`` indexes for lookup. Executors open the files
through ``pyarrow.fs``, so the folder must be accessible to it from every executor.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm.tasks import (
    MIB,
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    iter_rows,
    slice_batches,
    text_or_empty,
)
from ringtally.sources.folders import materialize

FILE_BYTES = 1024 * MIB
READ_SPAN_BYTES = 8 * MIB
ROWS_PER_BATCH = 2_000
COMPRESSION_LEVEL = 1
GZIP_WBITS = 31

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES_SCHEMA = (
    "page_id long, url string, timestamp string, record_type string, payload_digest string,"
    " file string, offset long, length long"
)
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload_digest string,"
    " payload_bytes long, refers_to long, refers_to_record string, payload binary"
)


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into one gzip member. Concatenated members form a valid gzip file."""
    return zlib.compress(content, COMPRESSION_LEVEL, GZIP_WBITS)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress the gzip member in the given byte range."""
    return zlib.decompress(file.read_at(length, offset), GZIP_WBITS)


def open_random_access(folder: str, name: str) -> pa.NativeFile:
    """Open a file under the ``folder`` URI for random access."""
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{path}/{name}")


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing.

    Callers use a unique name for each task attempt and include it in their output. Attempts thus
    never overwrite each other, and only files from attempts that Spark accepted are referenced.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=MIB
    )


def repartition_requests(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition read requests by ``keys`` with an explicit partition count.

    The rows are tiny but each triggers a large read, and Spark would otherwise coalesce the
    partitions based on their size.
    """
    n_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(n_partitions, *keys)


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return percent_encode_url(url or "about:blank")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip_member(header + BLANK_LINE + block + BLANK_LINE)


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: ringtally\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: tuple, date: str) -> tuple[dict[str, object], bytes]:
    page_id, url, payload, original = page
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], date, digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    body = b"" if original else payload
    return fields, _build_record(fields, http_header % len(payload) + BLANK_LINE + body)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for duplicates, the ``original`` it revisits."""
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = materialize(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    originals_df = broadcast_if_small(
        duplicates_df, 64 + F.octet_length(text_or_empty("original.url"))
    )
    is_other_page = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return hashed_df.join(originals_df, "content", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(is_other_page, F.col("original")).alias("original"),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the captures.

    Files are written each time the result is evaluated, so materialize it before use. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records. Rows that share that id are all responses,
    and a null id sorts lowest. Null html becomes an empty payload, and a null or empty URL becomes
    ``about:blank``.
    """
    captured_utc = captured_at.astimezone(UTC)
    date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_utc:%Y%m%d%H%M%S}"

    def write_file(pending_pages: Iterator[tuple]) -> Iterator[tuple]:
        name = f"{timestamp}-{uuid.uuid4().hex}.warc.gz"
        with create_file(folder, name) as file:
            offset = file.write(_build_warcinfo_record(name, date))
            for page in pending_pages:
                fields, record = _build_page_record(page, date)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                metadata = (
                    page[0],
                    fields["WARC-Target-URI"],
                    timestamp,
                    fields["WARC-Type"],
                    digest,
                )
                yield *metadata, name, offset, len(record)
                offset += file.write(record)
                if offset >= file_bytes:
                    return

    def write_records(batches: Batches) -> Iterator[Columns]:
        pending_pages = iter_rows(slice_batches(batches, "payload"))
        for first_page in pending_pages:
            for captures in batched(
                write_file(chain([first_page], pending_pages)), ROWS_PER_BATCH
            ):
                yield list(zip(*captures))

    return map_batches(
        _with_originals(pages, min_revisit_bytes), write_records, CAPTURES_SCHEMA
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return (
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        digest,
        int(http_headers["Content-Length"]),
        refers_to and int(refers_to),
        fields.get("WARC-Refers-To"),
        payload if is_response else None,
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record for each capture, validating response payloads against their digests.

    A revisit record has a null ``payload``, but includes the payload's size and digest and the ids
    of the original page and record.
    """

    def read_ranges(batches: Batches) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for name, byte_ranges in groupby(iter_rows(batches), key=itemgetter(0)):
            with open_random_access(folder, name) as file:
                for _, offset, length in byte_ranges:
                    record = read_member(file, offset, length)
                    records.append(_parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= READ_SPAN_BYTES:
                        yield list(zip(*records))
                        records, buffered_bytes = [], 0
        if records:
            yield list(zip(*records))

    span_index = F.floor(F.col("offset") / READ_SPAN_BYTES)
    requests_df = repartition_requests(
        captures.select("file", "offset", "length"), "file", span_index
    )
    return map_batches(
        requests_df.sortWithinPartitions("file", "offset"), read_ranges, RECORDS_SCHEMA
    )
