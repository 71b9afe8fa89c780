import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallystream.llm.packing import pack_documents
from tallystream.llm.tables import tokenizer_file
from tests.llm.corpus import create_documents_df

TEXT_FRAGMENTS = [
    *"abSTé7 \n\t'.,;:!?\")#$%&*|<",
    "The",
    " word",
    " ",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_whole_text_encoding(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    segments_df = pack_documents(
        create_documents_df(spark, texts),
        tokenizer_file(name),
        end_id=1,
        sequence_length=10**6,
    )
    tokens_by_doc = {
        segment.doc_id: np.frombuffer(segment.token_ids, "<u4").tolist()
        for segment in segments_df.collect()
    }
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }
