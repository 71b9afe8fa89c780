import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallystream.llm import queries
from tallystream.llm.packing import assemble_sequences, pack_documents
from tallystream.llm.tables import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import fetch_rows


def encode_texts(tokenizer_path, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_are_concatenated_and_split_into_fixed_length_sequences(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "'s",
        "'",
        ".",
        ",",
        "!",
        "The",
        "Σ",
        "e",
        "\u0301",
        "語",
        "12",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2000)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(i % 7 or None, text) for i, text in enumerate(texts)])
    )
    segments_df = pack_documents(
        docs_df, tokenizer_file(name), end_id=1, sequence_length=500
    )
    sequences = (
        assemble_sequences(segments_df, pad_id=0, sequence_length=500)
        .orderBy("sequence_id")
        .collect()
    )
    all_tokens = [
        token for ids in encode_texts(tokenizer_file(name), texts) for token in ids
    ]
    assert [unpack_token_ids(row.token_ids)[: row.n_tokens] for row in sequences] == [
        all_tokens[i : i + 500] for i in range(0, len(all_tokens), 500)
    ]
    assert sum(
        boundary.start == 0 for row in sequences for boundary in row.boundaries
    ) == len(texts)


def test_query_packs_every_token_exactly_once(spark, sample_tables):
    doc_ids, texts = zip(
        *fetch_rows(sample_tables, "SELECT doc_id, text FROM documents")
    )
    tokens_by_doc = dict(
        zip(doc_ids, encode_texts(tokenizer_file(queries.PACKING_TOKENIZER), texts))
    )
    position = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for segment in (
        queries.packed_pieces(spark, sample_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (
            segment.sequence_id,
            segment.offset,
            segment.start,
            segment.doc_tokens,
        ) == (*divmod(position, 2048), packed_counts[segment.doc_id], len(token_ids))
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start : segment.start + segment.length], "<u4")
        )
        assert 0 < segment.length <= 2048 - segment.offset
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.mark.parametrize(
    ("documents", "expected"),
    [(0, []), (3, [[1, 1, 1, 9, 9, 9, 9, 9]]), (4, [[1, 1, 1, 1]])],
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, documents, expected
):
    segments_df = pack_documents(
        create_documents_df(spark, [None] * documents),
        tokenizer_file(queries.PACKING_TOKENIZER),
        end_id=1,
        sequence_length=8,
    )
    assert [
        unpack_token_ids(row.token_ids)
        for row in assemble_sequences(
            segments_df, pad_id=9, sequence_length=8
        ).collect()
    ] == expected


def test_tokenizer_with_multiword_tokens_encodes_whole_texts(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "new york": 5}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("|")
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert unpack_token_ids(
        pack_documents(
            create_documents_df(spark, ["new york"]),
            tmp_path / "phrases.json",
            end_id=1,
        )
        .first()
        .token_ids
    ) == [5, 1]
