"""Generate surrogates that preserve an entity's kind, gender, script and format.

A surrogate depends only on the secret key, the entity and an attempt number, so it is deterministic
across tasks. Retries, needed only after collisions, sample from a growing range of values.
"""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Sequence
from functools import cache

from ringtally.llm import names
from ringtally.llm.pii_detection import iban_remainder, luhn_sum

ATTEMPTS_PER_LENGTH = 4
LISTED_NAME_ATTEMPTS = 2

NAME_KINDS = (names.FEMALE, names.MALE, names.EITHER, names.FAMILY)
GROUPED_KINDS = ("card", "iban", "phone", "ssn")
OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class KeyedRandom:
    """Deterministic pseudorandom generator whose output is unpredictable without the key."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._state = hmac.digest(key, ascii(context).encode(), "sha256")
        self._pool = 0

    def one_of(self, options: Sequence):
        """Return a pseudorandom element of ``options``."""
        if self._pool < 1 << 64:
            block = hashlib.sha512(self._state).digest()
            self._state, self._pool = block[:32], int.from_bytes(block[32:])
        self._pool, index = divmod(self._pool, len(options))
        return options[index]

    def like(self, text: str) -> str:
        """Resample each digit, vowel and consonant within its class, preserving script and case."""
        return "".join(
            self.one_of(_similar_characters(character)) for character in text
        )


def _script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


@cache
def _similar_characters(character: str) -> str:
    if not character.isalnum():
        return character
    script = _script(character)
    if script in names.LETTERS:
        vowels, consonants = names.LETTERS[script]
        base = unicodedata.normalize("NFD", character.lower())[0]
        letters = vowels if base in vowels else consonants
        return letters.upper() if character.isupper() else letters
    block_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 0x80))
    return "".join(
        c for c in block if (_script(c), unicodedata.category(c)) == (script, category)
    )


def _generate_name(rng: KeyedRandom, kind: str, value: str, attempt: int) -> str:
    script = _script(value[0])
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if (script, kind) in names.GIVEN_NAMES:
        if attempt < LISTED_NAME_ATTEMPTS:
            return rng.one_of(names.GIVEN_NAMES[script, kind])
        vowel, consonant = (letters[0] for letters in names.LETTERS[script])
        stem = rng.like((consonant + vowel) * (1 + extra_length) + consonant)
        return stem + rng.one_of(names.GIVEN_NAME_SUFFIXES[script, kind])
    suffix = next(
        (suffix for suffix in names.FAMILY_NAME_SUFFIXES if value[2:].endswith(suffix)),
        "",
    )
    return rng.like(value[:2] * extra_length + value.removesuffix(suffix)) + suffix


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate an entity's surrogate in the same canonical form as ``value``."""
    rng = KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    if kind == "email":
        # Addresses with the same domain get the same surrogate domain.
        local, _, domain = value.rpartition("@")
        host, _, suffix = domain.rpartition(".")
        return f"{rng.like(local + '0' * extra_length)}@{KeyedRandom(key, 'domain', domain).like(host)}.{suffix}"
    if kind == "ipv4":
        ranges = [
            range(256) if extra_length else OCTETS_BY_WIDTH[len(o)]
            for o in value.split(".")
        ]
        return ".".join(str(rng.one_of(octets)) for octets in ranges)
    if kind == "ipv6":
        upper_bounds = [16 ** len(group) for group in value.split(":")]
        return ":".join(
            f"{rng.one_of(range(n // 16, n)):x}" if n > 1 else "" for n in upper_bounds
        )
    if kind == "card":
        body = value[0] + rng.like(value[1:-1])
        return body + str(-luhn_sum(body + "0") % 10)
    if kind == "iban":
        account = rng.like(value[4:])
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        )
    if kind in ("phone", "ssn"):
        return rng.one_of("2345678") + rng.like(value[1:] + "0" * extra_length)
    for digits in (string.hexdigits[:16], string.hexdigits[:16].upper()):
        if set(value) <= set(digits) and not value.isdigit():
            return "".join(rng.one_of(digits) for _ in range(len(value) + extra_length))
    return rng.like(value + "0" * extra_length)


def match_original_format(original: str, kind: str, value: str) -> str:
    """Format a surrogate with the original mention's case, or its separators and leading zeros."""
    if kind in GROUPED_KINDS:
        remaining = iter(value.zfill(sum(map(str.isalnum, original))))
        return "".join(
            [*(next(remaining) if c.isalnum() else c for c in original), *remaining]
        )
    if kind == "secret" or original.islower():
        return value
    if original.isupper():
        return value.upper()
    if kind in NAME_KINDS:
        return value.title()
    uppercase_indices = {
        i for i, character in enumerate(original) if character.isupper()
    }
    return "".join(
        c.upper() if i in uppercase_indices else c for i, c in enumerate(value)
    )
