"""Tokenize text with a ``tokenizers`` file, caching the results for repeated words.

A BPE tokenizer never merges across its pre-tokenizer's word boundaries. Texts are therefore split
into chunks at positions guaranteed to be such boundaries, and each worker caches the token ids of a
bounded number of chunks. The output is identical to encoding each text in one call.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ringtally.llm.arrays import RaggedArray, lengths_to_offsets, unpack
from ringtally.llm.tasks import MIB, kept_for_the_stage

SLICE_BYTES = 2 * MIB
REMEMBERED_CHUNKS = 500_000
MAX_CACHED_CHUNK_LENGTH = 32
CHUNKS_PER_CALL = 2_000

# Pipeline steps (regexes or type names) of the two tokenizer families with known word boundaries.
BYTE_LEVEL_STEPS = ["ByteLevel with words"]
WORD_END_STEPS = [
    "NFC",
    r"\s+",
    "Lowercase",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    "ByteLevel",
]

UNSURE, VISIBLE, LETTER = 0, 1, 2

# A run of common Latin, Greek and Cyrillic letters, which is one word to a byte-level tokenizer.
PLAIN_WORD_PATTERN = re.compile(
    r" ?[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u03A3-\u03CE\u0400-\u045F]+"
)

# A byte-level vocabulary maps whitespace and non-printable bytes to code points starting at U+0100.
REMAPPED_BYTES = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
BYTE_TO_UNICODE = "".join(chr(REMAPPED_BYTES.get(byte, byte)) for byte in range(256))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``folder`` defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file; the definition is serialized with the tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _describe_steps(step: dict | None) -> list[str]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        substeps = step.get("normalizers") or step.get("pretokenizers") or []
        return [name for substep in substeps for name in _describe_steps(substep)]
    if step["type"] == "ByteLevel":
        use_regex = step.get("use_regex", True)
        add_prefix_space = step["add_prefix_space"]
        return [
            "ByteLevel"
            + " with words" * use_regex
            + " after a space" * add_prefix_space
        ]
    return [step.get("pattern", {}).get("Regex", step["type"])]


def supports_chunking(spec: dict) -> bool:
    """Return whether ``split_into_chunks`` leaves this tokenizer's output unchanged."""
    added_tokens = spec["added_tokens"]
    test_texts = pa.array(
        [f"a{token['content']}a" for token in added_tokens], pa.string()
    )
    steps = _describe_steps(spec["normalizer"]) + _describe_steps(spec["pre_tokenizer"])
    return (
        steps in (BYTE_LEVEL_STEPS, WORD_END_STEPS)
        and len(split_into_chunks(test_texts)[0]) == len(added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


@cache
def _char_classes_by_last_bytes() -> np.ndarray:
    """Build a conservative character class lookup table, indexed by the last two UTF-8 bytes."""
    char_classes = np.full((256, 256), UNSURE, np.uint8)
    char_classes[0x80:0xC0, 0x80:0xC0] = VISIBLE
    for character in map(chr, range(0x3001)):
        *prefix, last_byte = character.encode()[-2:]
        index = (prefix[0] if prefix else slice(None), last_byte)
        category = unicodedata.category(character)
        if category in ("Zs", "Zl", "Zp", "Cc", "Cf"):
            char_classes[index] = UNSURE
        elif len(character.encode()) <= 2:
            is_cased = category in ("Ll", "Lu") and character.lower().isalpha()
            char_classes[index] = LETTER if is_cased else VISIBLE
    return char_classes


def split_into_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return roughly word-sized chunks of the texts and the index of each text's first chunk.

    Splits occur before whitespace that follows a visible character, after a single newline, and
    between a letter and a comma or period.
    """
    data, offsets = unpack(texts)
    padded = np.pad(data, (2, 1))
    positions = np.flatnonzero(
        (data == 0x20) | (data == 0x0A) | (data == 0x2C) | (data == 0x2E)
    )
    delimiter = data[positions]
    prev_class = _char_classes_by_last_bytes()[padded[positions], padded[positions + 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = prev_class >= np.where(delimiter <= 0x20, VISIBLE, LETTER)
    line_starts = positions[(delimiter == 0x0A) & (prev_class >= VISIBLE)] + 1
    is_boundary[
        line_starts[_char_classes_by_last_bytes()[0, padded[line_starts + 2]] == LETTER]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).to_binary().view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """Caches the int32 values that ``compute`` returns per chunk and concatenates them per text.

    Chunks and results are stored in Arrow arrays, so only cache misses become Python objects.
    """

    def __init__(
        self, compute: Callable[[list[str]], list[list[int]]], split: bool = True
    ) -> None:
        self._compute, self._cut = compute, split
        self._known = pa.array([], pa.string())
        self._answers = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> RaggedArray:
        chunks, text_offsets = (
            split_into_chunks(texts)
            if self._cut
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = chunks.cast(pa.string()).dictionary_encode()
        results = unpack(
            self._answers_for(encoded.dictionary).take(encoded.indices), np.int32
        )
        return RaggedArray(results.values, results.offsets[text_offsets])

    def _answers_for(self, unique_chunks: pa.StringArray) -> pa.BinaryArray:
        # Arrow builds a hash table from the second argument, so pass the slice's smaller set there.
        indices = pc.index_in(self._known, unique_chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_chunks)), hits)
        new_chunks = unique_chunks.take(misses)
        results = pa.concat_arrays(
            [self._answers.filter(indices.is_valid()), *self._computed(new_chunks)]
        )
        self._remember(new_chunks, results[len(hits) :])
        order = np.empty(len(unique_chunks), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(unique_chunks))
        return results.take(order)

    def _computed(self, new_chunks: pa.StringArray) -> Iterator[pa.BinaryArray]:
        for batch in batched(
            new_chunks.to_numpy(zero_copy_only=False), CHUNKS_PER_CALL
        ):
            results = self._compute(list(batch))
            values = np.fromiter(chain.from_iterable(results), np.int32)
            yield RaggedArray(
                values, lengths_to_offsets(np.fromiter(map(len, results), np.int64))
            ).to_binary()

    def _remember(self, new_chunks: pa.StringArray, results: pa.BinaryArray) -> None:
        # Evict the newest entries first, since frequent words tend to appear early.
        keep_count = (
            REMEMBERED_CHUNKS * 3 // 4 if len(self._known) > REMEMBERED_CHUNKS else None
        )
        is_cacheable = pc.less_equal(
            pc.utf8_length(new_chunks), MAX_CACHED_CHUNK_LENGTH
        )
        self._known = pa.concat_arrays(
            [self._known[:keep_count], new_chunks.filter(is_cacheable)]
        )
        self._answers = pa.concat_arrays(
            [self._answers[:keep_count], results.filter(is_cacheable)]
        )


def _preserves_plain_words(spec: dict) -> bool:
    """Return whether ``PLAIN_WORD_PATTERN`` matches reach the model unsplit, only byte-mapped."""
    return (
        spec["normalizer"] is None
        and _describe_steps(spec["pre_tokenizer"]) == BYTE_LEVEL_STEPS
        and not any(
            PLAIN_WORD_PATTERN.fullmatch(f"{token['content']}a")
            for token in spec["added_tokens"]
        )
    )


@kept_for_the_stage
def _encoder(definition: str) -> ChunkCache:
    spec = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_word(word: str) -> list[int]:
        byte_mapped = word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        return [token.id for token in tokenize(byte_mapped)]

    def encode_with_fast_path(texts: list[str]) -> list[list[int]]:
        # Send plain words straight to the model: for one word, the other steps double the cost.
        matches = list(map(PLAIN_WORD_PATTERN.fullmatch, texts))
        fallback_ids = iter(
            encode_batch([text for text, match in zip(texts, matches) if not match])
        )
        return [
            encode_word(text) if match else next(fallback_ids)
            for text, match in zip(texts, matches)
        ]

    return ChunkCache(
        encode_with_fast_path if _preserves_plain_words(spec) else encode_batch,
        supports_chunking(spec),
    )


def encode(texts: pa.Array, definition: str, end_id: int) -> RaggedArray:
    """Return each text's token ids followed by ``end_id``. No other special token is added."""
    token_ids, offsets = _encoder(definition)(texts)
    return RaggedArray(
        np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
