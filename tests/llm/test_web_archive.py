"""Tests for lossless WARC round trips, and for capture index lookups against a reference filter."""

import gzip
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringtally.llm import warc
from ringtally.llm.capture_index import WebArchive, key_range, search_shard, url_key
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.tables import make_df, settings, values

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
HOSTS = ("example.org", "blog.example.org", "example-two.org", "example.com")
SITE_ROWS = [
    (n, f"https://{HOSTS[n % 4]}/{n % 50}/page{n}", f"<p>{n}</p>") for n in range(400)
]
HOT_URL_ROWS = [
    (n, "http://example.net/", f"<p>{n % 3} é</p>") for n in range(400, 600)
]


def pages(rows: list[tuple]):
    return with_conflicting_columns(
        make_df("page_id long, url string, html string", rows)
    )


def make_urls_df(*urls: str | None):
    return make_df("url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(
        spark, str(tmp_path_factory.mktemp("archive") / "with space")
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        web_archive.write(
            pages(SITE_ROWS + HOT_URL_ROWS),
            CAPTURE_TIME,
            block_lines=5,
            file_bytes=20_000,
        )
    return web_archive


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://WWW.Blog.Example.org:443/Post/?b=2&a=1#top",
            "org,example,blog)/post?a=1&b=2",
        ),
        ("http://user@example.org:8080", "org,example:8080)/"),
        ("example.org/a b/é", "org,example)/a%20b/%c3%a9"),
        ("http://192.0.2.1/x", "192.0.2.1)/x"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_reverses_host_and_canonicalizes_url(url, key):
    assert url_key(url) == key


@given(st.text())
def test_url_key_is_visible_ascii_for_any_input(url):
    assert re.fullmatch(r"[!-~]+", url_key(url))


def test_warc_files_can_be_parsed_sequentially(archive):
    records = []
    for file in Path(archive.path, "warc").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(
                dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
            )
            length = int(records[-1]["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    responses = {
        r["WARC-Record-ID"]: r for r in records if r["WARC-Type"] == "response"
    }
    revisits = [r for r in records if r["WARC-Type"] == "revisit"]
    assert (len(responses), len(revisits)) == (403, 197)
    for revisit in revisits:
        original = responses[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert (
            int(original["Page-ID"]) >= 597
            and revisit["WARC-Date"] == "2024-05-06T07:08:09Z"
        )


@pytest.mark.parametrize(
    "match, asked, pattern",
    [
        (
            "exact",
            ["www.example.net", "http://example.org/4/page4#x", "a.org"],
            r"\.net/|/page4$",
        ),
        ("prefix", ["example.org/1", "example.org/12"], r"//example\.org/1"),
        ("host", ["http://example.org/anything"] * 2, r"//example\.org/"),
        ("domain", ["example.org", "blog.example.org"], r"[/.]example\.org/"),
    ],
)
def test_lookup_finds_each_matching_capture_once(archive, match, asked, pattern):
    expected = [
        page_id
        for page_id, url, _ in SITE_ROWS + HOT_URL_ROWS
        if re.search(pattern, url)
    ]
    assert values(archive.lookup(make_urls_df(*asked), match), "page_id") == expected


def test_lookup_prunes_blocks_and_hot_url_spans_shards(archive, monkeypatch):
    shards = archive.spark.read.parquet(f"{archive.path}/shards").collect()
    assert sum(s.first_key <= url_key("example.net") <= s.last_key for s in shards) > 1

    read_calls, read_member = [], warc.read_member
    monkeypatch.setattr(
        warc, "read_member", lambda *args: read_calls.append(args) or read_member(*args)
    )
    lookup_range = key_range(SITE_ROWS[77][1], "exact")
    (shard,) = [s for s in shards if s.first_key <= lookup_range[0] <= s.last_key]
    captures = search_shard(
        Path(archive.path, "index").as_uri(), shard.name, [lookup_range]
    )
    assert [capture[0] for capture in captures] == [77]
    assert shard.captures > 20 and len(read_calls) <= 2


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This synthetic payload and URL mimic WARC record and header delimiters.
    payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nX: y", payload),
        (None, "b", payload),
    ]
    rows += [(4, "long", LONG_TEXT), *[(6, "twice", "same")] * 2, (0, "zero", "same")]
    web_archive = WebArchive(spark, str(tmp_path))
    web_archive.write(pages(rows), CAPTURE_TIME, min_revisit_bytes=1)
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    assert values(web_archive.read(pages(rows)), *columns) == [
        (None, "revisit", 3, len(payload.encode()), None),
        (0, "revisit", 6, 4, None),
        (1, "response", None, 0, b""),
        (2, "response", None, 0, b""),
        (3, "response", None, len(payload.encode()), payload.encode()),
        (4, "response", None, len(LONG_TEXT.encode()), LONG_TEXT.encode()),
        *[(6, "response", None, 4, b"same")] * 2,
    ]
