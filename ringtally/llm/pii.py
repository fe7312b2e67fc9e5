"""Replace PII across a corpus with format-preserving surrogates.

Each entity maps to one surrogate regardless of location or formatting, preserving referential
integrity. Surrogates are unique and never equal a real entity in the corpus. Spark checks both
constraints over all entities and retries on collision. A surrogate can be recomputed from its
attempt number, so only the few entities that needed a retry are joined back to the documents.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm.pii_detection import find_mentions, substitute
from ringtally.llm.surrogates import surrogate, match_original_format
from ringtally.llm.tasks import (
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    iter_rows,
    slice_batches,
    text_or_empty,
)
from ringtally.sources.folders import materialize

MAX_ATTEMPTS = 64
ENTITY_COLUMNS = ["kind", "value"]

REWRITE_SCHEMA = (
    "struct<text: string, spans: array<struct<start: int, stop: int, kind: string>>>"
)
SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "kind": pa.string()})
REWRITE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def _text_key(text: Column) -> Column:
    """Hash text into a join key independent of its id. Colliding texts share lookup entries."""
    return F.xxhash64(text_or_empty(text)).alias("text_key")


def entity_mentions(docs: DataFrame) -> DataFrame:
    """Return each text's distinct entities as ``kind`` and ``value``, keyed by ``text_key``."""

    def detect(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            keys = batch["text_key"].to_pylist()
            detections = find_mentions(batch["text"])
            if entities := {
                (keys[row], m.kind, m.value)
                for row, _, mentions in detections
                for m in mentions
            }:
                yield list(zip(*entities))

    texts = docs.select(_text_key(F.col("text")), text_or_empty().alias("text"))
    return map_batches(texts, detect, "text_key long, kind string, value string")


def _generate_surrogate_candidates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = [
                surrogate(key, kind, value, attempt)
                for kind, value in iter_rows([batch])
            ]
            yield [*batch.columns, [attempt] * len(values), values]

    schema = "kind string, value string, attempt int, surrogate string"
    return map_batches(entities.select(*ENTITY_COLUMNS), generate, schema)


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return each entity's collision-free ``surrogate`` and the ``attempt`` that produced it.

    If several entities generate the same unused value, it goes to the first by kind and value. This
    mapping can reverse the replacement, so it is as confidential as the corpus.
    """
    candidates = materialize(
        _generate_surrogate_candidates(
            mentions.select(*ENTITY_COLUMNS).distinct(), key, 0
        )
    )
    reserved = [candidates.select(F.col("value").alias("surrogate"))]
    assigned = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        # Reserved values get null entity columns, so they sort first and block matching candidates.
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            reserved,
            candidates,
        )
        first_entity = F.min(F.struct(*ENTITY_COLUMNS, "attempt")).alias("first")
        deduplicated = (
            combined.groupBy("surrogate")
            .agg(first_entity)
            .select("first.*", "surrogate")
        )
        assigned.append(materialize(deduplicated.filter(F.col("kind").isNotNull())))
        if assigned[-1].count() == candidates.count():
            return reduce(DataFrame.union, assigned)
        reserved.append(assigned[-1].select("surrogate"))
        candidates = materialize(
            _generate_surrogate_candidates(
                candidates.join(assigned[-1], ENTITY_COLUMNS, "left_anti"), key, attempt
            )
        )
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _make_rewriter(key: bytes):
    @F.arrow_udf(REWRITE_SCHEMA)
    def rewrite(texts: pa.Array, retries: pa.Array) -> pa.Array:
        results: list[tuple] = [(None, [])] * len(texts)
        for row, text, mentions in find_mentions(texts):
            attempts = {
                (r["kind"], r["value"]): r["attempt"]
                for r in retries[row].as_py() or []
            }
            replacements, spans, shift = [], [], 0
            for start, stop, kind, value in mentions:
                surrogate_value = surrogate(
                    key, kind, value, attempts.get((kind, value), 0)
                )
                replacements.append(
                    match_original_format(text[start:stop], kind, surrogate_value)
                )
                spans.append(
                    (start + shift, start + shift + len(replacements[-1]), kind)
                )
                shift += len(replacements[-1]) - (stop - start)
            results[row] = substitute(text, mentions, replacements), spans
        return pa.array(results, REWRITE_TYPE)

    return rewrite


def replace_pii(
    docs: DataFrame,
    key: bytes,
    spans_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and columns.

    Texts are scanned in full regardless of length. Texts without PII, including null and empty
    ones, are unchanged. Ids are ignored, so identical texts give identical results. If
    ``spans_column`` is given, it is added or overwritten with each surrogate's ``kind`` and
    character span in the new text. If ``length_column`` exists in ``docs``, it is updated for
    rewritten texts. The result is deterministic for a given key and corpus.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions = materialize(entity_mentions(docs))
    retried_entities = assign_surrogates(mentions, key).filter(F.col("attempt") > 0)
    retries_by_text = materialize(
        mentions.join(retried_entities, ENTITY_COLUMNS)
        .groupBy("text_key")
        .agg(F.collect_set(F.struct(*ENTITY_COLUMNS, "attempt")).alias("redraws"))
    )
    lookup = broadcast_if_small(
        retries_by_text, 2 * F.octet_length(F.to_json("redraws"))
    )
    rewritten = (
        docs.select(F.struct("*").alias("row"), _text_key(F.col("text")))
        .join(lookup, "text_key", "left")
        .select(
            "row",
            _make_rewriter(key)(text_or_empty("row.text"), "redraws").alias("new"),
        )
    )
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    if length_column in docs.columns:
        length = F.length("new.text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    if spans_column:
        row = row.withField(spans_column, F.col("new.spans"))
    return rewritten.select(row.alias("row")).select("row.*")
