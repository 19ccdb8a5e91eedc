"""Text cleaning and normalization for names, codes, e-mail addresses and bank accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_substr,
    replace,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
)

ACCOUNT_LENGTH = 22

# Maps characters decoded with the wrong code page in the resident files to the intended letters.
MOJIBAKE_REPLACEMENTS = {"‚": "é", "¥": "ñ", "¡": "í"}

# Replacements that remove spaces from an e-mail address. Applied in order.
EMAIL_REPLACEMENTS = {" ": "_", "__": "_", "_@": "@"}


def clean(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison."""
    return lower(clean(text))


def code(text: Column | str) -> Column:
    """Trim and uppercase a floor, door or flag code for storage."""
    return upper(clean(text))


def apply_replacements(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def null_unless_fullmatch(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches, else null. An extra trailing newline fails the match."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def account_number(text: Column | str) -> Column:
    """Extract a bank account number, ignoring trailing text; null unless it is all digits."""
    return null_unless_fullmatch(substring(trim(text), 1, ACCOUNT_LENGTH), "[0-9]++")


def person_name(text: Column | str) -> Column:
    """Fix mojibake and capitalize each space-separated word."""

    def capitalize(word: Column) -> Column:
        initial = substring(word, 1, 1)
        return concat(upper(initial), substr(lower(word), length(lower(initial)) + 1))

    words = split(apply_replacements(clean(text), MOJIBAKE_REPLACEMENTS), " ")
    return array_join(transform(words, capitalize), " ")


def email_address(text: Column | str) -> Column:
    """Fix mojibake and stray spaces in an e-mail address, then lowercase it."""
    return lower(
        apply_replacements(clean(text), MOJIBAKE_REPLACEMENTS | EMAIL_REPLACEMENTS)
    )
