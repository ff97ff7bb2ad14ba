"""Normalization of addresses and place names, so that spelling variants of the same place match."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common postal abbreviations and their expansions.
ABBREVIATIONS = {
    "apt": "apartment",
    "ave": "avenue",
    "blvd": "boulevard",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ste": "suite",
}
# Keywords that introduce a unit within a building.
UNIT_DESIGNATORS = ("apartment", "apt", "flat", "floor", "room", "ste", "suite", "unit")
# Keywords that precede a road, building or PO box number.
NUMBER_PREFIXES = ("box", "building", "county road", "highway", "route", "state road")
# Keywords that introduce delivery instructions.
DELIVERY_NOTE_KEYWORDS = (
    "behind",
    "call",
    "leave",
    "near",
    "next to",
    "opposite",
    "please",
    "ring",
    "then",
)

# Translation table from lowercase accented Latin letters to their base letters.
_LATIN_LETTERS = filter(str.islower, map(chr, range(0xC0, 0x250)))
_ACCENTED = "".join(
    letter for letter in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)

# The last token is a postcode if it has at least four characters, contains a digit, appears somewhere
# after another number, and does not directly follow a unit designator or number prefix.
_NOT_AFTER_DESIGNATOR = "".join(
    f"(?<! {word})" for word in UNIT_DESIGNATORS + NUMBER_PREFIXES
)
_ENDS_IN_POSTCODE = rf"\A(\D*+\d.*){_NOT_AFTER_DESIGNATOR} (?=\S*\d)\S{{4,}}\z"


def normalize_text(text: Column) -> Column:
    """Lowercase, strip accents, collapse punctuation and whitespace to single spaces, and trim; null if empty."""
    translated = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    unaccented = F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
    return F.nullif(
        F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit("")
    )


def plain_address(address: Column) -> Column:
    """Normalize an address with ``normalize_text`` and expand its abbreviations.

    If it has a house number and street, also drop delivery notes and any part with neither a number nor a
    unit designator, such as a building name.
    """
    # Insert the missing space between a number and a following word, leaving "12a" and "3rd" intact.
    lowercased = F.regexp_replace(F.lower(address), r"(?<=\d)(?=\p{L}{3})", " ")
    has_street = lowercased.rlike(r"(\A|,)\s*\d\S*\s+\p{L}")

    def should_keep(part: Column) -> Column:
        is_note = part.rlike(rf"\A\s*({'|'.join(DELIVERY_NOTE_KEYWORDS)})\b")
        return ~has_street | (
            ~is_note & part.rlike(rf"\d|\A\s*({'|'.join(UNIT_DESIGNATORS)})\b")
        )

    tokens = F.split(
        normalize_text(
            F.array_join(F.filter(F.split(lowercased, "[,;()]"), should_keep), " ")
        ),
        " ",
    )
    expansions = F.create_map(
        *[F.lit(token) for pair in ABBREVIATIONS.items() for token in pair]
    )
    return F.array_join(
        F.transform(
            tokens, lambda token: F.coalesce(F.try_element_at(expansions, token), token)
        ),
        " ",
    )


def has_postcode(normalized: Column) -> Column:
    """Return whether a ``plain_address`` result has a house number and ends in a postcode."""
    return normalized.rlike(_ENDS_IN_POSTCODE)


def strip_postcode(normalized: Column) -> Column:
    """Remove the trailing postcode, if any, from a ``plain_address`` result."""
    return F.regexp_replace(normalized, _ENDS_IN_POSTCODE, "$1")


def extract_house_and_unit_numbers(normalized: Column) -> Column:
    """Extract house and unit numbers and letters from a ``plain_address`` result, ignoring a trailing postcode."""
    return F.regexp_extract_all(
        strip_postcode(normalized), F.lit(r"(?<!\S)(\S*\d\S*|\S)(?!\S)"), 1
    )


def has_malformed_number(normalized: Column) -> Column:
    """Return whether a ``plain_address`` result has a letter between two digits, as in ``1y99``."""
    return normalized.rlike(r"\d\p{L}\d")
