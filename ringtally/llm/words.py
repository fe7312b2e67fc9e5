"""Vectorized tokenization, word hashing and shingling for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringtally.llm.arrays import (
    RaggedArray,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack,
)

ALL_BITS = np.uint64(2**64 - 1)
NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text. Words are read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.sizes + 7) // 8
        chunk_offsets = concat_ranges(0, chunk_counts) * 8
        remaining_bytes = np.repeat(self.sizes, chunk_counts) - chunk_offsets
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        chunks &= ALL_BITS >> (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
        chunk_hashes = splitmix64(
            chunks ^ splitmix64(remaining_bytes.astype(np.uint64))
        )
        return RaggedArray(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]),
            self.offsets,
        )


def _words_from_mask(text: RaggedArray, word_mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    return Words(
        text.values, starts, stops - starts, np.searchsorted(starts, text.offsets)
    )


def _append_space(texts: pa.Array) -> RaggedArray:
    return unpack(pc.binary_join_element_wise(texts, "", " "))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    text = _append_space(pc.ascii_lower(texts))
    return _words_from_mask(
        text, (text.values != 0x20) & ((text.values < 0x09) | (text.values > 0x0D))
    )


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters and digits, treating punctuation as a delimiter."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    text = _append_space(normalized)
    is_letter = text.values - np.uint8(ord("a")) < 26
    is_digit = text.values - np.uint8(ord("0")) < 10
    return _words_from_mask(text, is_letter | is_digit | (text.values >= 0x80))


def shingles(words: Words, width: int) -> RaggedArray:
    """Hash each window of ``width`` words, in order. Shorter non-empty texts yield one shingle."""
    hashes = words.hashes()
    word_counts = hashes.lengths
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes.values
    combined = np.zeros(padded_offsets[-1], np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        combined += padded[position : position + len(combined)] * multiplier
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return RaggedArray(
        combined[concat_ranges(padded_offsets[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes, tokenized with ``split_on_whitespace``."""
    hashes = shingles(split_on_whitespace(texts), width)
    for text_hashes in hashes.lists():
        text_hashes.sort()
    distinct_mask = run_start_mask(hashes.values)
    distinct_mask[hashes.offsets[:-1][hashes.lengths > 0]] = True
    return RaggedArray(
        hashes.values[distinct_mask], lengths_to_offsets(distinct_mask)[hashes.offsets]
    )
