"""Compute exact token counts for every prefix of a text using dynamic programming.

A token list is the BPE encoding of a word if and only if every adjacent pair re-encodes to itself.
A prefix therefore ends in the unique token compatible with the last token of the preceding prefix,
and its count is one higher. A single pass over a word yields all of its prefix counts.

Once the counts are stored, truncation and token budget queries are array lookups in Spark SQL.
Counts can decrease as a word completes, so they cannot be derived from the full text's tokens.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import sub

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm.arrays import RaggedArray
from ringtally.llm.tasks import (
    Batches,
    Columns,
    kept_for_the_stage,
    map_batches,
    slice_batches,
    select_texts,
)
from ringtally.llm.tokenizing import (
    SLICE_BYTES,
    ChunkCache,
    supports_chunking,
    load_tokenizer,
)

PAIR_CACHE_SIZE = 600_000
GRAPHEME_CACHE_SIZE = 1 << 16
GRAPHEME_PATTERN = regex.compile(r"\X")
NO_TOKEN = 0


class _TokenPairCache(dict):
    """Cache of whether a token pair BPE-encodes to itself, keyed by ``left << 32 | right``."""

    def __init__(
        self, tokens: list[str], merges: list[str | list[str]], suffix: str
    ) -> None:
        self._tokens, self._suffix = tokens, suffix
        merge_rules = [
            merge if isinstance(merge, str) else " ".join(merge) for merge in merges
        ]
        self._ranks = {rule: rank for rank, rule in enumerate(merge_rules)}

    def __missing__(self, key: int) -> bool:
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        left = self._tokens[key >> 32]
        right = self._tokens[key & 0xFFFFFFFF]
        body = right.removesuffix(self._suffix)
        parts = [*left, *body[:-1], right[len(body) - 1 :]]
        no_merge_rank = len(self._ranks)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(f"{a} {b}", no_merge_rank) for a, b in pairwise(parts)
            ]
            if min(ranks) == no_merge_rank:
                break
            merge_idx = ranks.index(min(ranks))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        self[key] = is_compatible = parts == ([left, right] if left else [right])
        return is_compatible


class _WordCounter:
    """Dynamic programming prefix counter for a pre-tokenized word with one symbol per byte."""

    def __init__(self, model: dict) -> None:
        suffix = model["end_of_word_suffix"] or ""
        tokens = ["", *model["vocab"]]
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._neighbours = _TokenPairCache(tokens, model["merges"], suffix)
        self._spellings = ahocorasick.Automaton()
        for body in {token.removesuffix(suffix) for token in model["vocab"]}:
            variant_ids = token_to_id.get(body, NO_TOKEN), token_to_id.get(
                body + suffix, NO_TOKEN
            )
            self._spellings.add_word(body, (len(body), *variant_ids))
        self._spellings.make_automaton()

    def __call__(self, word: str) -> list[int]:
        """Count the tokens in each prefix, including the empty one, encoded as a complete word."""
        compatible, size = self._neighbours, len(word) + 1
        last_token = [NO_TOKEN] * size
        inner_counts = [0] * size
        final_counts = [0] * size
        for stop, (length, inner_id, final_id) in self._spellings.iter(word):
            stop += 1
            start = stop - length
            if (
                inner_id
                and not last_token[stop]
                and compatible[last_token[start] | inner_id]
            ):
                last_token[stop], inner_counts[stop] = (
                    inner_id << 32,
                    inner_counts[start] + 1,
                )
            if (
                final_id
                and not final_counts[stop]
                and compatible[last_token[start] | final_id]
            ):
                final_counts[stop] = inner_counts[start] + 1
        return final_counts


class PrefixCounter:
    """Prefix counter for full texts, handling pre-tokenization, normalisation and special tokens."""

    def __init__(self, definition: str) -> None:
        spec = _parse_supported_spec(definition)
        tokenizer = load_tokenizer(definition)
        self._word = _WordCounter(spec["model"])
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._normalise = lru_cache(GRAPHEME_CACHE_SIZE)(normalise)
        specials = [token["content"] for token in spec["added_tokens"]]
        self._special = (
            regex.compile(r"(\L<names>)", names=specials) if specials else None
        )

    def __call__(self, text: str) -> list[int]:
        """Return the token count of ``text[:k]`` for each k from 0 to ``len(text)``."""
        *segments, tail = self._special.split(text) if self._special else [text]
        if not segments:
            return self._ordinary(tail)
        counts, tokens_before = [], 0
        for ordinary, special in zip(segments[::2], segments[1::2]):
            # An incomplete special token is encoded as ordinary text.
            segment_counts = self._ordinary(ordinary + special[:-1])
            counts += [tokens_before + count for count in segment_counts]
            tokens_before += segment_counts[len(ordinary)] + 1
        return counts + [tokens_before + count for count in self._ordinary(tail)]

    def _ordinary(self, text: str) -> list[int]:
        graphemes = text if text.isascii() else GRAPHEME_PATTERN.findall(text)
        normal_forms = list(map(self._normalise, graphemes))
        normalised_text = "".join(normal_forms)
        normalised_counts, word_starts = self._normalised(normalised_text)
        if len(text) == len(normal_forms) == len(normalised_text):
            return normalised_counts
        counts, start = [0], 0
        for grapheme, form in zip(graphemes, normal_forms):
            for length in range(1, len(grapheme) + 1):
                part = (
                    grapheme[:length]
                    if grapheme == form
                    else self._normalise(grapheme[:length])
                )
                if form.startswith(part):
                    counts.append(normalised_counts[start + len(part)])
                else:
                    counts.append(
                        self._recount(normalised_text, word_starts, start, part)
                    )
            start += len(form)
        return counts

    def _normalised(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return a normalised text's prefix counts and each word's character and token offsets."""
        counts, word_starts, tokens_before = [0], [(0, 0)], 0
        for symbols, (start, stop) in self._split(text):
            word, counts_by_byte = text[start:stop], self._word(symbols)
            word_starts.append((start, tokens_before))
            counts += [tokens_before] * (start + 1 - len(counts))
            if len(symbols) == len(word):
                counts += [tokens_before + count for count in counts_by_byte[1:]]
            else:
                byte_ends = accumulate(len(character.encode()) for character in word)
                counts += [tokens_before + counts_by_byte[end] for end in byte_ends]
            # Truncation can split a contraction or merge whitespace with the preceding whitespace.
            if word[0] == "'" or start and text[start - 1 : start + 1].isspace():
                for end in range(start + 1, min(start + 2, stop) + 1):
                    counts[end] = self._recount(text, word_starts, end, "")
            tokens_before += counts_by_byte[-1]
        return counts + [tokens_before] * (len(text) + 1 - len(counts)), word_starts

    def _recount(
        self, text: str, word_starts: list[tuple[int, int]], stop: int, tail: str
    ) -> int:
        """Count the tokens in ``text[:stop] + tail``. Only the last two words need re-encoding."""
        start, tokens_before = word_starts[
            max(bisect_left(word_starts, (stop,)) - 2, 0)
        ]
        words = self._split(text[start:stop] + tail)
        return tokens_before + sum(self._word(symbols)[-1] for symbols, _ in words)


def _parse_supported_spec(definition: str) -> dict:
    spec = json.loads(definition)
    model = spec["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    has_normalised_specials = spec["normalizer"] and any(
        t["normalized"] for t in spec["added_tokens"]
    )
    if not is_plain_bpe or has_normalised_specials or not supports_chunking(spec):
        raise ValueError("prefix counts need byte-level BPE, with or without word ends")
    return spec


@kept_for_the_stage
def _count_steps(definition: str) -> ChunkCache:
    """Build a cache of per-character token count deltas."""
    counter = PrefixCounter(definition)

    def compute_deltas(texts: list[str]) -> list[list[int]]:
        return [list(map(sub, counts[1:], counts)) for counts in map(counter, texts)]

    return ChunkCache(compute_deltas)


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_counts``, the token count of each ``text[:k]``.

    Each count matches the tokenizer's output for that prefix alone, without adding special tokens.
    There is one output row per input row, including null and duplicate ids. Null text is returned
    as an empty string with counts ``[0]``. Texts are never truncated.
    """
    _parse_supported_spec(tokenizer)

    def count_prefixes(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
            deltas, offsets = _count_steps(tokenizer)(batch["text"])
            counts = RaggedArray(
                np.insert(deltas, offsets[:-1], 0), offsets + np.arange(len(offsets))
            )
            for doc_counts in counts.lists():
                np.cumsum(doc_counts, out=doc_counts, dtype=np.int32)
            yield [*batch.columns, counts.to_list_array()]

    schema = "doc_id long, text string, prefix_counts array<int>"
    return map_batches(select_texts(docs), count_prefixes, schema)


def token_count(characters: Column | int | None = None) -> Column:
    """Look up the token count of a prefix of length ``characters`` (default: the full text)."""
    last_index = F.size("prefix_counts") - 1
    index = last_index if characters is None else F.least(F.lit(characters), last_index)
    return F.get("prefix_counts", index.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the longest prefix length within ``budget`` tokens, or null for a negative budget."""
    valid_lengths = F.transform(
        "prefix_counts", lambda count, length: F.when(count <= budget, length)
    )
    full_length = F.when(token_count() <= budget, F.size("prefix_counts") - 1)
    return full_length.otherwise(F.array_max(valid_lengths))


def truncated_to(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix within ``budget`` tokens, using ``prefix_counts``."""
    return F.left("text", max_prefix_length(budget))
