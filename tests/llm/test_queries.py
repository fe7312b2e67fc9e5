"""Tests for the built-in corpus queries against reference SQL, and for the end-to-end pipeline."""

import base64
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ringtally.llm import queries, tasks
from ringtally.llm.tokenizing import load_tokenizer, read_tokenizer
from ringtally.portable_sql import load_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import generate_text
from tests.tables import make_arrow_table, settings, values

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            make_arrow_table(schema, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(result_df, run_sql(load_sql("near_duplicate_groups"), sample_dir))


def test_archived_pages_match_reference_sql(spark, sample_dir):
    expected = run_sql(load_sql("archived_pages"), sample_dir)
    assert len(base64.b32decode(expected["payload_digest"][0].as_py())) == 20
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    expected = run_sql(load_sql("exact_neighbours"), sample_dir).to_pylist()
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in expected}
    actual = values(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    hits = [
        row for row in actual if scores.get(row[:2]) == pytest.approx(row[2], abs=1e-12)
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.token_counts,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.pii_surrogates,
        queries.archived_pages,
        queries.nearest_neighbours,
        queries.benchmark_leaks,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert values(query(spark, write_corpus(tmp_path))) == []


def test_pipeline_applies_all_stages_with_broadcasts_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "BROADCAST_BYTES", -1)
    # The insults and the email address are synthetic.
    clean_docs = {n: generate_text(40 + n, n) for n in range(100)}
    toxic_docs = {
        n: f"{generate_text(40, n)} grubwart snivelp grubwart" for n in range(100, 130)
    }
    benchmark_text = generate_text(30, seed=777)
    injected_docs = {
        200: clean_docs[50] + " more",
        201: f"{generate_text(50, 201)} {benchmark_text} {generate_text(9, 202)}",
        202: f"{generate_text(50, 203)} ann@example.com",
        203: None,
        204: generate_text(3000, 204),
    }
    rows = [
        *(clean_docs | toxic_docs | injected_docs).items(),
        (3, clean_docs[3]),
        (None, ""),
    ]
    labels = [(n, int(n in toxic_docs)) for n in [*clean_docs, *toxic_docs]]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    token_ids_by_doc: dict[int, list[int]] = {}
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    for doc_id, _, token_bytes in values(packed_df, "doc_id", "piece", "token_ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    tokenizer = load_tokenizer(read_tokenizer(queries.TRAINING_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    prefix, _, email = texts.pop(202).rpartition(" ")
    assert (
        prefix == generate_text(50, 203) and "@" in email and email != "ann@example.com"
    )
    assert texts == clean_docs | {None: "", 203: "", 204: injected_docs[204]}
