"""Strict JSON validation on top of ``from_json``.

``from_json`` stops after the first value, so it accepts ``{"a": 1} junk`` as an object. To detect
trailing content, the input is parsed as ``[<text>, <sentinel>]``, where the sentinel (``_seal``) holds
a hash of the text. The sentinel is the second element only if the text is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wattloom.functions.once import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Matches a JSON string after its opening quote. Possessive quantifiers avoid stack overflows on long strings.
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_whole_object(text: Column, object_type: str) -> Column:
    wrapped = concat(
        lit('{"items":['), text, lit(',{"_seal":"'), _seal(text), lit('"}]}')
    )
    schema = f"items ARRAY<{object_type}>, trouble STRING"

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["items"], 1)["_seal"] == _seal(text)
        # Spark skips fields on both type mismatches and syntax errors. Parse again to tell them apart.
        is_well_formed = parsed["trouble"].isNull() | is_json_value(text)
        return when(has_sentinel & is_well_formed, get(parsed["items"], 0))

    return let(
        from_json(
            wrapped,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "trouble"},
        ),
        unwrap_if_valid,
    )


def json_struct(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of the given ``fields``, or null if it is not exactly one JSON object."""
    return _parse_whole_object(text, f"STRUCT<{fields}, _seal STRING>")


def json_map(text: Column) -> Column:
    """Parse ``text`` into a string-to-string map, or null if it is not exactly one JSON object.

    Entry order and duplicate keys are preserved.
    """
    return _parse_whole_object(text, "MAP<STRING, STRING>")


def is_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type."""
    wrapped = concat(lit("["), text, lit(',"'), _seal(text), lit('"]'))
    return get(from_json(wrapped, "ARRAY<STRING>", STRICT_JSON_OPTIONS), 1).eqNullSafe(
        _seal(text)
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object."""
    return text.rlike(r"\A\s*\{") & is_json_value(text)


def minify_json(text: Column) -> Column:
    """Remove whitespace between the tokens of valid JSON, preserving each token verbatim."""
    return regexp_replace(text, rf'("{_STRING_TAIL})|[ \t\r\n]++', "$1")


def quote_json(text: Column) -> Column:
    """Encode arbitrary text as a JSON string literal."""
    json_array = to_json(array(text))
    return btrim(json_array, lit("[]"))


def json_type(text: Column) -> Column:
    """Return the type name of a JSON value. The value must have no leading whitespace."""
    type_map = create_map(
        *(lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    return when(
        text.isNotNull(),
        coalesce(try_element_at(type_map, substring(text, 1, 1)), lit("number")),
    )


def json_fields(text: Column) -> Column:
    """Return the top-level ``(field, json_type)`` pairs in order, or null if ``text`` is not exactly one JSON object."""

    def describe_field(entry: Column) -> Column:
        value = coalesce(entry["value"], lit("null"))
        # Only the numbers NaN and Infinity are quoted after parsing.
        dtype = (
            when(value.startswith("s"), "string")
            .when(value.startswith('"'), "number")
            .otherwise(json_type(value))
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field"), dtype.alias("json_type")
        )

    # Parsing drops the quotes that distinguish "4" from 4, so first prefix every string, including keys, with "s".
    prefixed = regexp_replace(text, f'"({_STRING_TAIL})', '"s$1')
    return transform(map_entries(let(prefixed, json_map)), describe_field)
