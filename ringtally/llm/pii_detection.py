"""Detect PII in text using regexes, checksum validation, and lists of names and titles."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ringtally.llm.names import FAMILY, GENDER_BY_NAME, GENDER_BY_TITLE


class Mention(NamedTuple):
    """A character span with the canonical ``value`` shared by all variants of the entity."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _normalise_card(text: str) -> str | None:
    digits = _strip_non_alphanumeric(text)
    return digits if luhn_sum(digits) == 0 and int(digits) else None


def _normalise_iban(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text)
        if iban_remainder(_strip_non_alphanumeric(text)) == 1
        else None
    )


def _normalise_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) <= 255 else None


def _normalise_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return address.compressed if regex.search(r"[0-9]", text) else None


def _normalise_phone(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text).lstrip("0")
        if 7 <= len(_strip_non_alphanumeric(text)) <= 14
        else None
    )


@dataclass(frozen=True)
class Detector:
    """Regex detector whose ``pattern`` runs only on texts matching the cheaper ``hint`` prefilter.

    The first capture group is the mention. ``canonical`` normalises it, or returns None if invalid.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None] = str

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the mentions in ``text``."""
        for match in regex.finditer(rf"(?<!\w)(?:{self.pattern})(?!\w)", text):
            if value := self.canonical(match[1]):
                yield Mention(*match.span(1), self.kind, value)


class NameDetector:
    """Detect a known given name or title plus a family name, and all repeats of those names."""

    _given = "|".join(name.title() for name in GENDER_BY_NAME)
    _titles = "|".join(GENDER_BY_TITLE)
    _word = r"\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?\b"
    _full = regex.compile(
        rf"\b(?:(?P<title>{_titles})\.? (?:(?:{_titles})\.? )?(?:(?P<given>{_word}) )?"
        rf"|(?P<given>{_given}) (?:(?P<middle>{_given}) )?(?:\p{{Lu}}\. )?)(?P<family>{_word})"
    )
    hint = rf"(?:{_given}|{_titles})\.? \p{{Lu}}"

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the name mentions in ``text``."""
        kind_by_name: dict[str, str] = {}
        lowercase_words = set(regex.findall(r"\b\p{Ll}+\b", text))
        for match in self._full.finditer(text):
            given = [name.lower() for name in match.group("given", "middle") if name]
            family, title_gender = match["family"].lower(), GENDER_BY_TITLE.get(
                match["title"]
            )
            # Without a title, reject family names that also appear as lowercase words in the text.
            if title_gender or family not in lowercase_words and family not in given:
                for name, default in [
                    *((name, title_gender) for name in given),
                    (family, FAMILY),
                ]:
                    kind_by_name.setdefault(name, GENDER_BY_NAME.get(name, default))
        variants = {
            case_fn(name): name
            for name in kind_by_name
            for case_fn in (str.upper, str.title)
        }
        for match in regex.finditer(
            r"\b\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?", text if kind_by_name else ""
        ):
            if name := variants.get(match[0]):
                yield Mention(*match.span(), kind_by_name[name], name)


SECRET_LABELS = "password|passwd|secret|token|api[_-]?key"
KEY_PREFIXES = "AKIA|ASIA|ghp_|xox[bp]-"

# In order of precedence. Pattern quantifiers are all bounded, which limits the length of a value.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(\w[\w.%+-]{0,127}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
        str.lower,
    ),
    Detector(
        "secret",
        rf"(?i)(?:{SECRET_LABELS})[\"' ]*[:=]",
        rf"(?i:\w{{0,32}}?(?:{SECRET_LABELS}))[\"']? ?[:=] ?[\"']?"
        r"(?=[\w+/-]{0,255}\d)([\w+/-]{8,256})",
    ),
    Detector("secret", KEY_PREFIXES, rf"(?:{KEY_PREFIXES})([A-Za-z0-9-]{{16,255}})"),
    Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)",
        _normalise_iban,
    ),
    Detector(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?![:.]\w)",
        _normalise_ipv6,
    ),
    Detector(
        "ipv4",
        r"\.\d+\.\d+\.",
        r"(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.\d)",
        _normalise_ipv4,
    ),
    Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?<!\d\.)([0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
        _normalise_card,
    ),
    Detector(
        "ssn",
        r"\d-\d\d-\d{4}",
        r"(?<!\d-)([0-9]{3}-[0-9]{2}-[0-9]{4})(?!-\d)",
        _strip_non_alphanumeric,
    ),
    Detector(
        "phone",
        r"\d{3}[.-]\d{4}",
        r"((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?!-\d)",
        _normalise_phone,
    ),
    Detector(
        "phone",
        r"\+\d",
        r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9]{1,5}\)?(?:[ .-]?[0-9]{2,4}){1,4})",
        _normalise_phone,
    ),
    NameDetector(),
)


def substitute(text: str, mentions: list[Mention], replacements: list[str]) -> str:
    """Replace each mention in ``text``. Mentions must be sorted by position."""
    parts, cursor = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += [text[cursor : mention.start], replacement]
        cursor = mention.stop
    return "".join([*parts, text[cursor:]])


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted, non-overlapping mentions for each text with PII."""
    hint_matches = np.array(
        [
            pc.match_substring_regex(texts, detector.hint).fill_null(False)
            for detector in DETECTORS
        ]
    )
    for row in np.flatnonzero(hint_matches.any(axis=0)).tolist():
        text = masked_text = texts[row].as_py()
        mentions: list[Mention] = []
        for detector_idx in np.flatnonzero(hint_matches[:, row]):
            found = list(DETECTORS[detector_idx].find(masked_text))
            masked_text = substitute(
                masked_text, found, ["\0" * (m.stop - m.start) for m in found]
            )
            mentions += found
        if mentions:
            yield row, text, sorted(mentions)
