"""Normalization of source and actor names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
)

# Legal suffixes and articles appear inconsistently in news text and do not distinguish entities.
_LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LLP",
    "LTD",
    "LIMITED",
    "PLC",
)
_NAME_AFFIX_PATTERN = rf"\ATHE | (?:{'|'.join(_LEGAL_FORMS)})\z"

# Maps accented uppercase Latin letters to their ASCII base letters.
_UNACCENT_MAP = {
    letter: base
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if letter.isupper() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_source_name() -> Column:
    """Trim and lowercase a mention's source name, returning null if the result is empty."""
    return null_if_empty(lower(trim("mentionsourcename")))


def normalize_actor_name(column: str) -> Column:
    """Trim and uppercase an actor name, returning null if the result is empty."""
    return null_if_empty(upper(trim(column)))


def name_match_key(column: str) -> Column:
    """Build an uppercase match key, stripping accents, punctuation, extra spaces, leading article and legal suffix."""
    unaccented = translate(
        upper(column), "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    stripped = regexp_replace(unaccented, r"[\p{InCombiningDiacriticalMarks}.'’]", "")
    normalized = trim(regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}]+", " "))
    return regexp_replace(normalized, _NAME_AFFIX_PATTERN, "")
