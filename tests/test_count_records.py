import json

import pytest
from google.protobuf.descriptor_pb2 import EnumValueDescriptorProto
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.functions.count_records import MAX_COUNT
from tallystream.operators import count_writes, keyed_store
from tallystream.sources.tables import SCHEMAS
from tests.support import assert_rows

COUNTS_SCHEMA = "word STRING, count BIGINT"


def encode_with_protobuf_library(word, count):
    """Serialize a count record using a built-in protobuf message with the same fields (string, int32)."""
    return EnumValueDescriptorProto(name=word, number=count).SerializeToString()


def test_encodes_record_as_protobuf_json_and_legacy_json(spark):
    writes_df = spark.createDataFrame(
        [(1, 0, "word", "afa", 2)], SCHEMAS["count_writes"]
    )
    legacy_json = (
        '{"bitField0_":3,"word_":"afa","count_":2,"memoizedIsInitialized":1,'
        '"unknownFields":{"fields":{},"fieldsDescending":{}},"memoizedSize":7,"memoizedHashCode":0}'
    )
    assert_rows(
        count_writes.encode_protobuf(writes_df),
        [(1, "afa", 2, bytes.fromhex("0A036166611002"))],
    )
    assert_rows(
        count_writes.encode_json(writes_df),
        [(1, '{"word":"afa","count":2}', legacy_json)],
    )


def test_encoding_matches_protobuf_library_at_varint_boundaries(spark):
    counts = [
        0,
        MAX_COUNT,
        *(2**bits + delta for bits in (7, 14, 21, 28) for delta in (-1, 0)),
    ]
    records = [
        ("é" * length, count) for length in (0, 63, 64, 8191, 8192) for count in counts
    ]
    encoded_df = keyed_store.with_serialized_values(
        spark.createDataFrame(records, COUNTS_SCHEMA)
    )
    assert_rows(
        encoded_df.select("proto"),
        [(encode_with_protobuf_library(*record),) for record in records],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text().map(lambda word: word + "!"), st.integers(0, MAX_COUNT), min_size=20
    )
)
def test_records_round_trip_through_json_and_protobuf(spark, counts):
    entries_df = keyed_store.with_serialized_values(
        keyed_store.with_row_key(
            spark.createDataFrame(counts.items(), COUNTS_SCHEMA), "p"
        )
    )
    assert {row.word: json.loads(row.json) for row in entries_df.collect()} == {
        word: {"word": word, "count": count} for word, count in counts.items()
    }
    audit_df = keyed_store.audit_file_pairs(
        keyed_store.to_store_files(entries_df).selectExpr("*", "now() AS modified_at")
    )
    assert_rows(
        audit_df.select("status", "binary.word", "binary.count"),
        [("ok", *record) for record in counts.items()],
    )


@pytest.mark.parametrize("count", [-1, MAX_COUNT + 1])
def test_out_of_range_count_raises_instead_of_overflowing(spark, count):
    with pytest.raises(Exception, match="does not fit"):
        keyed_store.with_serialized_values(
            spark.createDataFrame([("a", count)], COUNTS_SCHEMA)
        ).select("proto").collect()
