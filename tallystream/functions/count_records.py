"""Serialization formats for count records, which are (word, count) pairs.

The binary format is the protobuf message `{string word = 1; int32 count = 2}` with both fields always
present. The JSON format has a plain layout and a legacy layout that existing readers expect.

The functions take column names or SQL expressions. The bit arithmetic is more readable in SQL, and
building it takes one JVM call instead of a hundred.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, struct, to_json

MAX_COUNT = 2**31 - 1

# Protobuf tags: field 1 as length-delimited bytes, field 2 as a varint.
_WORD_TAG = "X'0A'"
_COUNT_TAG = "X'10'"

_MAX_VARINT_BYTES = 5


def checked_count(count: str) -> Column:
    """Return `count`, failing the job unless it is non-negative and fits the record's int32 field."""
    error_sql = f"raise_error('count does not fit a count record: ' || string({count}))"
    return expr(f"if({count} BETWEEN 0 AND {MAX_COUNT}, {count}, {error_sql})")


def to_protobuf(word: str = "word", count: str = "count") -> Column:
    """Encode a record as protobuf. The count must be between 0 and `MAX_COUNT`."""
    length_sql = _varint_sql(f"octet_length({word})")
    return expr(
        f"concat({_WORD_TAG}, {length_sql}, binary({word}), {_COUNT_TAG}, {_varint_sql(count)})"
    )


def to_plain_json(word: str = "word", count: str = "count") -> Column:
    """Encode a record as `{"word":...,"count":...}`."""
    return expr(f"to_json(struct({word} AS word, {count} AS count))")


def to_old_json(word: str = "word", count: str = "count") -> Column:
    """Encode a record in the legacy JSON layout, a dump of a generated protobuf class's fields."""
    # Field names, order and constant values must match the legacy layout.
    legacy_fields = {
        "bitField0_": lit(3),
        "word_": expr(word),
        "count_": expr(count),
        "memoizedIsInitialized": lit(1),
        "unknownFields": expr(
            "struct(struct() AS fields, struct() AS fieldsDescending)"
        ),
        "memoizedSize": length(to_protobuf(word, count)),
        "memoizedHashCode": lit(0),
    }
    return to_json(
        struct(*(value.alias(name) for name, value in legacy_fields.items()))
    )


def varint_at(data: str, position: str) -> Column:
    """Return the varint bytes at 1-based `position` in `data`, or empty bytes if truncated or too long."""
    hex_sql = f"hex(substr({data}, {position}, {_MAX_VARINT_BYTES}))"
    return expr(f"unhex(regexp_extract({hex_sql}, '^(?:[89A-F].)*[0-7].', 0))")


def varint_value(encoded: str) -> Column:
    """Decode the bytes returned by `varint_at` to an integer."""
    terms = [
        f"shiftleft(bigint(conv('0' || hex(substr({encoded}, {i + 1}, 1)), 16, 10)) % 128, {7 * i})"
        for i in range(_MAX_VARINT_BYTES)
    ]
    return expr(" + ".join(terms))


def _varint_sql(number: str) -> str:
    """Build SQL to encode a varint: little-endian base 128, with the continuation bit set on all but the last byte."""

    def encode_from(byte_index: int) -> str:
        remaining = f"shiftright({number}, {7 * byte_index})"
        last_byte = f"lpad(hex({remaining}), 2, '0')"
        if byte_index == _MAX_VARINT_BYTES - 1:
            return last_byte
        return f"if({remaining} < 128, {last_byte}, hex({remaining} % 128 + 128) || {encode_from(byte_index + 1)})"

    return f"unhex({encode_from(0)})"
