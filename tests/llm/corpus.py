"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

import re
import string
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import make_df

SYLLABLES = "ka lo mi nu re sa ti vo ber tion é ß".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Text fragments that trigger edge cases in tokenizers and normalizers.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "the",
        "It",
        "1",
        "23",
        ".",
        ",",
        "'",
        "'s",
        "'ll",
        "'re",
        "<|",
        "<|endoftext|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "\0",
    ),
    *(
        "é",
        "İ",
        "Σ",
        "×",
        "日本",
        "😀",
        "\N{ZERO WIDTH JOINER}",
        "\N{DEVANAGARI LETTER QA}",
    ),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ),
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map(
    "".join
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score label row key text_key new count kept component_id node root tile bucket shard start"
    " length offset piece n_tokens token_ids prefix_counts word n matches held_out content"
).split()


def generate_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of synthetic words. Different seeds rarely share a word 5-gram."""
    rng = Random(seed)
    syllable_counts = rng.choices((1, 2, 3), k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


LONG_TEXT = generate_text(200_000, seed=99)

# Nulls, blank and very long texts, a duplicate row, a duplicate ID, and unsorted IDs.
EDGE_CASE_ROWS = [
    (7, generate_text(40, seed=1)),
    (7, generate_text(40, seed=1)),
    (5, None),
    (-3, ""),
    (2**40, " \n\t"),
    (None, generate_text(30, seed=2)),
    (None, None),
    (9, "One <|endoftext|> Two"),
    (9, "Ünïcode 日本語 😀"),
    (1, LONG_TEXT),
]


def documents(rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns to test name collisions."""
    return with_conflicting_columns(make_df("doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which an operator must ignore or pass through."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
