"""Strict JSON parsing and validation on top of `from_json`.

By default, `from_json` stops reading after the first value, accepts single quotes and NaN, and
coerces numbers and objects to text for string fields. These functions accept exactly one
well-formed value and return null for a field of the wrong type.

To detect trailing content, a sentinel member is inserted before the last closing bracket. Spark
parses the sentinel only if that bracket closes the first value. The sentinel's value is a hash of the
text, so a document that already has a member of the same name does not pass by accident.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_extract,
    schema_of_variant,
    size,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_damage"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    # Raise the parser limits so valid JSON is not rejected because of its size.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# Matches the start of an object, array, number or boolean coerced to a string. Spark quotes numbers that overflow.
_MAY_NOT_BE_STRING = r"\A(?:[-0-9{\[\"]|true\z|false\z)"


def parse_object(
    text: Column, string_fields: Sequence[str], integer_fields: Sequence[str] = ()
) -> Column:
    """Parse the named top-level fields into a struct for `is_object`, `string_field` and `as_integer`."""
    fields = [
        f"`{name}` STRING"
        for name in (*string_fields, _SENTINEL_FIELD, _CORRUPT_RECORD_FIELD)
    ] + [f"`{name}` VARIANT" for name in integer_fields]
    return from_json(
        _seal(text, "{}", f'"{_SENTINEL_FIELD}":"', '"'), ", ".join(fields), _OPTIONS
    )


def is_object(parsed: Column, text: Column) -> Column:
    """Return whether `text`, given its `parsed` struct, is exactly one well-formed JSON object. Never null."""
    return (
        parsed[_SENTINEL_FIELD].eqNullSafe(_digest(text))
        & parsed[_CORRUPT_RECORD_FIELD].isNull()
    )


def string_field(parsed: Column, text: Column, name: str) -> Column:
    """Return a field of a well-formed object if it is a JSON string, otherwise null.

    Only the few values that look like another JSON type are re-parsed to check their type.
    """
    variant = from_json(text, f"`{name}` VARIANT", _OPTIONS)[name]
    is_ambiguous = substring(parsed[name], 1, 6).rlike(_MAY_NOT_BE_STRING)
    return when(is_ambiguous, as_string(variant)).otherwise(parsed[name])


def object_array(text: Column, fields: Sequence[str]) -> Column:
    """Parse exactly one JSON array of objects into structs of variants. Return null for invalid input."""
    element_schema = ", ".join(
        [f"`{name}` VARIANT" for name in fields] + [f"{_SENTINEL_FIELD} STRING"]
    )
    parsed = from_json(
        _seal(text, "[]", f'{{"{_SENTINEL_FIELD}":"', '"}'),
        f"ARRAY<STRUCT<{element_schema}>>",
        _OPTIONS,
    )

    def strip_sentinel(items: Column) -> Column:
        has_sentinel = try_element_at(items, lit(-1))[_SENTINEL_FIELD] == _digest(text)
        return when(has_sentinel, F.slice(items, 1, size(items) - 1))

    # Bind the array to a lambda variable so it is parsed once despite being referenced three times.
    return transform(array(parsed), strip_sentinel)[0]


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _digest(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _seal(text: Column, brackets: str, prefix: str, suffix: str) -> Column:
    """Append the sentinel as the last member. The result won't parse unless `text` is enclosed in `brackets`."""
    opener, closer = brackets
    start_pattern = rf"\A{_WHITESPACE_PATTERN}\{opener}"
    end_pattern = rf"\{closer}{_WHITESPACE_PATTERN}\z"
    all_but_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    comma = lit(",")
    # The first branch is a fast path for the common case, compact JSON, which needs no regex.
    unclosed = (
        when(
            text.startswith(opener + prefix[0]) & text.endswith(closer),
            concat(all_but_last_byte, comma),
        )
        .when(text.rlike(start_pattern + _WHITESPACE_PATTERN + end_pattern), opener)
        .when(
            text.rlike(start_pattern),
            concat(regexp_extract(text, rf"(?s)\A(.*){end_pattern}", 1), comma),
        )
    )
    return concat(unclosed, lit(prefix), _digest(text), lit(suffix + closer))
