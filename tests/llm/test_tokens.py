"""Tests for encoding, the token store and prefix counts against unchunked tokenizer output."""

import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtally.llm import prefix_counts, tokenizing
from ringtally.llm.token_store import StorageLayout, TokenStore, checksums
from ringtally.llm.tokenizing import encode, load_tokenizer, read_tokenizer
from tests import tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    edge_case_texts,
)
from tests.tables import values

pytestmark = pytest.mark.usefixtures("spark")

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
cached_tokenizer_definition = cache(read_tokenizer)
library = cache(load_tokenizer)
cached_prefix_counter = cache(prefix_counts.PrefixCounter)


def encode_text(text: str | None, tokenizer_name: str = BYTES) -> list[int]:
    return (
        library(cached_tokenizer_definition(tokenizer_name))
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    actual = encode(
        pa.array(["skipped", *texts])[1:], cached_tokenizer_definition(name), end_id=2
    )
    assert [ids.tolist() for ids in actual.lists()] == [
        encode_text(text, name) + [2] for text in texts
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 20)
    for text in (generate_text(300, seed) for seed in range(3)):
        assert encode(
            pa.array([text]), cached_tokenizer_definition(BYTES), 2
        ).values.tolist() == encode_text(text) + [2]


def test_all_plain_word_letters_match_full_text_encoding():
    letters = list(
        filter(tokenizing.PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x800)))
    )
    texts = [f"{letter} {letter}{letter} the{letter}s" for letter in letters]
    actual = encode(pa.array(texts), cached_tokenizer_definition(BYTES), end_id=2)
    assert [ids.tolist() for ids in actual.lists()] == [
        encode_text(text) + [2] for text in texts
    ]


def test_plain_words_bypass_tokenizer_pipeline(monkeypatch):
    tokenizer = Mock(wraps=library(cached_tokenizer_definition(BYTES)))
    monkeypatch.setattr(tokenizing, "load_tokenizer", lambda _: tokenizer)
    text = "Plain wörds aren't rare"
    actual = tokenizing._encoder.__wrapped__(cached_tokenizer_definition(BYTES))(
        pa.array([text])
    )
    assert actual.values.tolist() == encode_text(text)
    tokenizer.encode_batch_fast.assert_called_once_with(
        [" aren't"], add_special_tokens=False
    )


def test_added_token_is_matched_inside_plain_word():
    tokenizer = load_tokenizer(cached_tokenizer_definition(BYTES))
    text = "one lokazqmi two"
    tokenizer.add_tokens(["kazq"])
    expected = tokenizer.encode(text).ids + [2]
    assert tokenizer.token_to_id("kazq") in expected
    assert encode(pa.array([text]), tokenizer.to_str(), 2).values.tolist() == expected


def test_chunk_cache_computes_only_new_and_oversized_chunks():
    compute = Mock(side_effect=lambda chunks: [[len(chunk), -1] for chunk in chunks])
    chunk_cache = tokenizing.ChunkCache(compute)
    long_chunk = " " + "x" * tokenizing.MAX_CACHED_CHUNK_LENGTH
    chunk_cache(pa.array([f"a bb{long_chunk} bb"]))
    actual = chunk_cache(pa.array([f"cccc{long_chunk} bb", "", "a"])).lists()
    assert [row.tolist() for row in actual] == [
        [4, -1, len(long_chunk), -1, 3, -1],
        [],
        [1, -1],
    ]
    compute.assert_called_with(["cccc", long_chunk])


def test_unsupported_tokenizer_falls_back_to_full_text_encoding_and_rejects_prefix_counts():
    spec = json.loads(cached_tokenizer_definition(BYTES))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(spec)
    text = "one, two.\nthree"
    expected = library(tokenizer_json).encode(text).ids + [2]
    assert encode(pa.array([text]), tokenizer_json, 2).values.tolist() == expected
    with pytest.raises(ValueError, match="byte-level BPE"):
        prefix_counts.prefix_token_counts(documents([]), tokenizer_json)


def test_store_round_trips_edge_case_rows_in_id_order(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(EDGE_CASE_ROWS), cached_tokenizer_definition(BYTES), end_id=2)
    encoded_rows = [
        (doc_id, encode_text(text) + [2]) for doc_id, text in sort_rows(EDGE_CASE_ROWS)
    ]
    starts = accumulate((len(ids) for _, ids in encoded_rows), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded_rows, starts)
    ]
    assert values(store.read()) == expected
    expected_checksums = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]
    assert values(checksums(store.read())) == expected_checksums


def test_empty_store_can_be_read(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents([]), cached_tokenizer_definition(BYTES), end_id=2)
    assert values(checksums(store.read())) == values(store.read_tokens(0, 9)) == []
    assert values(store.read_documents(0, 9)) == []


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_applies_parquet_layout_and_prunes_reads(
    spark, tmp_path, encoding, stored_as
):
    rows = [(doc_id, generate_text(80, doc_id)) for doc_id in range(1200)]
    store = TokenStore(spark, str(tmp_path))
    layout = StorageLayout(encoding, 8192, page_rows=8)
    with tables.settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.write(
            documents(rows[::-1]), cached_tokenizer_definition(BYTES), 2, layout
        )

    files = sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    metadata = pq.read_metadata(files[0])
    ids_column = metadata.row_group(0).column(5)
    assert len(files) > 2 and metadata.num_row_groups > 1
    assert stored_as in ids_column.encodings
    assert (
        ids_column.has_offset_index and metadata.row_group(0).column(0).has_column_index
    )

    corpus_tokens = [token for _, text in rows for token in encode_text(text) + [2]]
    start = len(corpus_tokens) // 3 + 1
    stop = 2 * len(corpus_tokens) // 3
    token_slices = values(store.read_tokens(start, stop), "start", "token_ids")
    assert token_slices[0][0] == start
    assert [token for _, ids in token_slices for token in ids] == corpus_tokens[
        start:stop
    ]

    subset_df = store.read_documents(600, 601)
    assert values(subset_df, "doc_id", "token_ids") == [
        (n, encode_text(rows[n][1]) + [2]) for n in (600, 601)
    ]
    assert sum("/tokens/" in path for path in subset_df.inputFiles()) <= 2
    plan = store.read_metadata()._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=500)
@given(text=edge_case_texts)
def test_prefix_counts_match_reference_tokenizer(name, text):
    expected = [
        len(encode_text(text[:length], name)) for length in range(len(text) + 1)
    ]
    assert cached_prefix_counter(cached_tokenizer_definition(name))(text) == expected


@pytest.mark.parametrize("repeated", ["ab", " ", "日本語"])
def test_prefix_counts_are_exact_for_very_long_words(repeated):
    text = repeated * 10_000 + "it'll"
    counts = cached_prefix_counter(cached_tokenizer_definition(WORDS))(text)
    for length in (len(text) // 3, len(text) - 1, len(text)):
        assert counts[length] == len(encode_text(text[:length], WORDS))


def test_token_counts_handle_edge_case_rows_and_empty_input():
    counts_df = prefix_counts.prefix_token_counts(
        documents(EDGE_CASE_ROWS), cached_tokenizer_definition(WORDS)
    )
    expected = [
        (doc_id, len(encode_text(text, WORDS))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(counts_df, "doc_id", prefix_counts.token_count()) == sort_rows(
        expected
    )
    assert (
        values(
            prefix_counts.prefix_token_counts(
                documents([]), cached_tokenizer_definition(WORDS)
            )
        )
        == []
    )


def test_token_budget_truncation_handles_non_monotonic_prefix_counts():
    text = "Internationally, it'll\n\nwork <|endoftext|> in Zürich."
    expected = [
        len(encode_text(text[:length], WORDS)) for length in range(len(text) + 1)
    ]
    assert expected != sorted(expected)

    counts_df = prefix_counts.prefix_token_counts(
        documents([(1, text)]), cached_tokenizer_definition(WORDS)
    )
    budgets = range(expected[-1] + 1)
    max_lengths = [
        max(n for n, count in enumerate(expected) if count <= budget)
        for budget in budgets
    ]
    truncated_texts = values(
        counts_df, *map(prefix_counts.truncated_to, [-1, *budgets])
    )
    assert truncated_texts == [(None, *(text[:length] for length in max_lengths))]
    count_columns = map(prefix_counts.token_count, (9, 999))
    assert values(counts_df, "prefix_counts", *count_columns) == [
        (expected, expected[9], expected[-1])
    ]
