"""Tests for PII detection and replacement. All names, numbers and credentials are synthetic."""

import re

import pyarrow as pa
import pytest

from ringtally.llm import names, pii
from ringtally.llm.pii_detection import find_mentions
from ringtally.llm.surrogates import surrogate, match_original_format
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.tables import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

KEY = b"made up for the tests"

# Synthetic examples as (entity kind, preceding text, entity).
EXAMPLES = [
    ("email", "to ", "Jo.Doe42@mail.example.com"),
    ("email", "to ", "почта@пример.рф"),
    ("phone", "call +1 ", "(212) 555-0142"),
    ("phone", "call +49 ", "30 5550 1234"),
    ("card", "card ", "4111 1111 1111 1111"),
    ("iban", "pay ", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "id ", "219-09-9999"),
    ("ipv4", "from ", "192.0.2.17"),
    ("ipv6", "from ", "2001:db8::8a2e:370"),
    ("secret", 'api_key = "', "0a1b2c3d4e5f6a7b"),
    ("secret", "key AKIA", "EXAMPLE2EXAMPLE3"),
]


def detect_pii(text: str) -> list[tuple]:
    mentions = [
        mention
        for *_, doc_mentions in find_mentions(pa.array([text]))
        for mention in doc_mentions
    ]
    return [(kind, text[start:stop], value) for start, stop, kind, value in mentions]


def replace_pii_in_texts(*texts: str, key: bytes = KEY) -> list[str]:
    result_df = pii.replace_pii(documents(list(enumerate(texts))), key)
    return [text for _, text in values(result_df, "doc_id", "text")]


@pytest.mark.parametrize("kind, before, entity", EXAMPLES)
def test_surrogate_is_valid_and_preserves_entity_kind_and_format(kind, before, entity):
    ((*mention, value),) = detect_pii(f"{before}{entity}.")
    assert mention == [kind, entity]
    for attempt in range(4):
        replacement = match_original_format(
            entity, kind, surrogate(KEY, kind, value, attempt)
        )
        assert replacement != entity and re.sub(r"\w", "x", replacement) == re.sub(
            r"\w", "x", entity
        )
        assert replacement.isascii() == entity.isascii()
        assert [detected[:2] for detected in detect_pii(f"{before}{replacement}.")] == [
            (kind, replacement)
        ]
    assert surrogate(b"another key", kind, value) != surrogate(KEY, kind, value)


@pytest.mark.parametrize(
    "text",
    [
        "Order 4111111111111112 of 2021-03-01 at 10:30:15 cost 1,234.56.",
        "Version 1.2.3.4.5 and 300.1.2.3 of std::vector, see @home.",
        "The token: something; General Public License; Maria The, and the rest.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert detect_pii(text) == []


def test_adjacent_entities_are_detected_separately():
    text = "+1 (826) 555-0181 198.51.100.204 4111111111111111 a1@example.org"
    assert [kind for kind, *_ in detect_pii(text)] == ["phone", "ipv4", "card", "email"]


def test_name_surrogates_preserve_gender_script_and_coreferences():
    english, russian = replace_pii_in_texts(
        "Maria Quenneville met Mr. John Oakhurst. Later Maria and Ms. Quenneville, OAKHURST",
        "Анна Примерова и Иван Примеров",
    )
    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Later \1 and Ms\. \2, (\w+)"
    female_name, female_surname, male_name, male_surname, uppercase_surname = (
        re.fullmatch(pattern, english).groups()
    )
    assert (
        uppercase_surname == male_surname.upper() != "OAKHURST"
        and female_surname != "Quenneville"
    )
    russian_female_name, russian_male_name = re.fullmatch(
        r"(\w+) [А-я]+ова и (\w+) [А-я]+ов", russian
    ).groups()
    for name, original, script, gender in [
        (female_name, "Maria", "LATIN", names.FEMALE),
        (male_name, "John", "LATIN", names.MALE),
        (russian_female_name, "Анна", "CYRILLIC", names.FEMALE),
        (russian_male_name, "Иван", "CYRILLIC", names.MALE),
    ]:
        is_known_name = name.lower() in names.GIVEN_NAMES[script, gender]
        assert name != original and (
            is_known_name or name.endswith(names.GIVEN_NAME_SUFFIXES[script, gender])
        )


def test_entity_variants_share_one_surrogate_across_documents():
    first, second = replace_pii_in_texts(
        "ann@example.com (212) 555-0142", "ANN@EXAMPLE.COM 212.555.0142"
    )
    assert (
        re.sub(r"\W", "", first).upper()
        == re.sub(r"\W", "", second)
        != "ANNEXAMPLECOM2125550142"
    )


def test_colliding_surrogates_resolve_to_unique_values_disjoint_from_originals():
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 6)
    ]
    assert len({surrogate(KEY, "ipv4", address) for address in addresses}) < len(
        addresses
    )
    *replacements, combined_text = replace_pii_in_texts(*addresses, " ".join(addresses))
    assert len(set(replacements) - set(addresses)) == len(addresses)
    assert combined_text.split() == replacements


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text():
    docs_df = documents(
        [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} é ann@example.com")] * 2]
    )
    result_df = pii.replace_pii(docs_df, KEY, spans_column="matches")
    assert result_df.columns == docs_df.columns
    unchanged_df = result_df.filter("size(matches) = 0").drop("matches")
    assert values(unchanged_df) == values(documents(EDGE_CASE_ROWS).drop("matches"))
    first, second = values(result_df.filter("size(matches) > 0"), "text", "matches")
    text, ((start, stop, kind),) = first
    assert first == second and text[:start] == f"{LONG_TEXT} é "
    assert (text[start:stop], kind) == (
        surrogate(KEY, "email", "ann@example.com"),
        "email",
    )


def test_length_column_is_updated_only_when_text_changes():
    docs_df = make_df(
        "text string, n_chars long", [("Dr. Christopher Oakhurst", 1), ("plain", None)]
    )
    result = dict(values(pii.replace_pii(docs_df, KEY, length_column="n_chars")))
    assert result.pop("plain") is None
    assert [len(text) for text in result] == list(result.values())


def test_key_is_required():
    with pytest.raises(ValueError, match="secret key"):
        pii.replace_pii(documents([]), b"")
