import hashlib
import random
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tallystream.llm import queries
from tallystream.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from tallystream.llm.tables import tokenizer_file
from tallystream.llm.transducers import MergeTransducer, Utf8StreamDecoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, fetch_rows


@cache
def library(name: str = queries.RANKS_FILE) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(tokenizer_file(name)),
        special_tokens={},
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1f",
        "'s",
        "'",
        ".",
        ",",
        "the",
        "in",
        "g",
        "A",
        "é",
        "я",
        "語",
        "—",
        "7",
        "😀",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    codec = BytePairCodec(spark, tokenizer_file(name))
    rows = codec.decode(
        codec.encode(with_conflicting_columns(create_documents_df(spark, texts)))
    ).collect()
    assert [row.token_ids for row in rows] == [
        pack_token_ids(library(name).encode_ordinary(text or "")) for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, sample_tables):
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in fetch_rows(
            sample_tables, "SELECT doc_id, text FROM documents"
        )
        for token_ids in [library().encode_ordinary(text)]
    ]
    assert_rows(queries.byte_pair_round_trip(spark, sample_tables), expected)


def test_lookahead_is_bounded_on_long_word_despite_cache_eviction():
    word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    transducer = MergeTransducer(
        read_ranks(tokenizer_file(queries.RANKS_FILE)), max_transitions=500
    )
    token_ids, state = [], b""
    for byte in word.encode():
        state, emitted = transducer.step(state, byte)
        token_ids += emitted
        assert len(state) <= 32
    assert [*token_ids, *transducer.finish(state)] == library().encode_ordinary(word)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            ),
            max_size=5,
        ).map(bytes)
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode("utf-8", "replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
    ]


def test_handles_invalid_token_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, tokenizer_file(queries.RANKS_FILE))
    lead_byte_id = library().encode_single_token(b"\xc3")
    df = create_df(
        spark,
        [
            (None,),
            (pack_token_ids([2**31]),),
            (pack_token_ids([lead_byte_id]),),
            (b"\x01",),
        ],
        "token_ids BINARY",
    )
    assert [row.decoded for row in codec.decode(df).collect()] == [
        "",
        "\ufffd",
        "\ufffd",
        "\ufffd",
    ]
    assert codec.round_trip(create_df(spark, [])).collect() == []
