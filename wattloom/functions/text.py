"""Column expressions for normalizing free text and decoding bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    try_divide,
    try_validate_utf8,
    when,
)

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(col_name).cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return btrim(text, lit(_WHITE_SPACE)) == ""


def strip_or_null(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(_WHITE_SPACE)), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing emails and names."""
    return lower(strip_or_null(text))


def normalize_phone(text: Column | str) -> Column:
    """Extract the digits of a phone number, returning null for placeholders with no nonzero digit."""
    return when(regexp_like(text, lit("[1-9]")), regexp_replace(text, "[^0-9]", ""))


def levenshtein_similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - edit_distance / max_length``: 1 for identical strings, 0 for completely different ones."""
    return 1 - try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )
