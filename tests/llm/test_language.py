import random
import zlib

import numpy as np
import pytest

from tallystream.llm import queries
from tallystream.llm.language import (
    sum_trigram_vectors,
    identify_languages,
    filter_known_languages,
    fit_profiles,
    letter_vector,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import fetch_rows

LABELLED_SCHEMA = "lang STRING, text STRING"


def reference_trigram_vector(text: str, dimensions: int) -> np.ndarray:
    letters = [letter if letter.isalpha() else " " for letter in f" {text.lower()} "]
    signs = {
        letter: 1 - 2 * np.unpackbits(letter_vector(letter, dimensions)).astype(int)
        for letter in set(letters)
    }
    trigrams = (
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    return sum(
        (
            np.roll(signs[a], 16) * np.roll(signs[b], 8) * signs[c]
            for a, b, c in trigrams
        ),
        np.zeros(dimensions),
    )


def test_vectorized_trigram_sum_matches_reference():
    high_cardinality_text = prose(
        random.Random(0), 2000, "".join(map(chr, range(0x4E00, 0x4F00)))
    )
    texts = [*EDGE_CASE_TEXTS[1:-1], high_cardinality_text]
    assert np.array_equal(
        sum_trigram_vectors(texts, np.arange(len(texts)), 128),
        [reference_trigram_vector(text, 128) for text in texts],
    )


def test_predicts_language_of_held_out_documents(spark, larger_tables):
    labels = dict(fetch_rows(larger_tables, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, larger_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_texts_ties_and_unknown_languages(spark):
    rng = random.Random(1)
    latin = prose(rng, 300, "abcde")
    greek = prose(rng, 300, "αβγδε")
    profiles = fit_profiles(
        create_df(
            spark,
            [
                ("la", latin),
                ("twin", latin),
                ("el", greek),
                (None, "zzz"),
                ("none", None),
            ],
            LABELLED_SCHEMA,
        )
    )
    texts = [None, "", "12 + ½", latin, latin, f"{latin} {greek * 200}", "щщщ жжж"]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    rows = identify_languages(docs, profiles).collect()
    assert profiles.languages == ("el", "la", "twin")
    assert [row.lang_pred for row in rows[:-1]] == [
        "und",
        "und",
        "und",
        "la",
        "la",
        "el",
    ]
    assert [row.score for row in rows[:5]] == pytest.approx([0, 0, 0, 1, 1])
    assert filter_known_languages(docs, profiles).collect() == docs.collect()[3:6]
    assert identify_languages(create_df(spark, []), profiles).collect() == []


def test_empty_profiles_predict_und_and_drop_only_texts_without_letters(spark):
    profiles = fit_profiles(create_df(spark, [], LABELLED_SCHEMA))
    docs = create_documents_df(spark, ["word", "42"])
    assert [row.lang_pred for row in identify_languages(docs, profiles).collect()] == [
        "und",
        "und",
    ]
    assert [row.text for row in filter_known_languages(docs, profiles).collect()] == [
        "word"
    ]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(
            create_df(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA), max_languages=1
        )
