import random
import string

from corpus_pipeline import (
    STAGES,
    deduplicate_documents,
    deduplicate_lines,
    filter_languages,
    run,
)
from tallystream.llm.tables import SCHEMAS
from tallystream.scratch import stored
from tests.llm.corpus import create_df, prose, with_conflicting_columns
from tests.support import fetch_rows


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    clean_texts = {doc_id: prose(rng, 80) for doc_id in range(20)} | {
        20: prose(rng, 30_000)
    }
    texts = {
        doc_id: f"{text}\nSubscribe to our letter" if doc_id < 12 else text
        for doc_id, text in clean_texts.items()
    }
    # The email address is synthetic.
    texts |= {
        30: None,
        31: "",
        32: "12345",
        33: f"{clean_texts[15]} again",
        34: clean_texts[16],
        17: f"{clean_texts[17]} ann@example.org",
    }
    rows = [
        (doc_id, text, "xx" if doc_id % 3 else None, None, None)
        for doc_id, text in [*texts.items(), (18, clean_texts[18])]
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMAS["documents"]))
    input_dtypes = docs_df.dtypes

    for _, stage in STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
    expected = clean_texts | {0: texts[0], 17: f"{clean_texts[17]} <EMAIL>"}
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert {
        segment.doc_id for segment in STAGES[-1][1](spark, docs_df, "").collect()
    } == set(expected)


def test_near_duplicates_with_different_edits_deduplicate_to_one_document(spark):
    rng = random.Random(0)
    original_lines = [prose(rng, 60) for _ in range(4)]
    texts = []
    for doc_id in range(40):
        lines = [line.split() for line in original_lines]
        lines[doc_id % 4][2 + doc_id] = "edited"
        texts.append("\n".join(map(" ".join, lines)))
    docs_df = stored(
        deduplicate_lines(spark, create_df(spark, list(enumerate(texts))), "")
    )
    assert deduplicate_documents(spark, docs_df, "").select(
        "doc_id", "text"
    ).collect() == [(0, texts[0])]


def test_language_filter_drops_gibberish_and_unseen_language_but_keeps_short_texts(
    spark, larger_tables
):
    rng = random.Random(0)
    source_rows = fetch_rows(
        larger_tables, "SELECT text, lang FROM documents ORDER BY doc_id"
    )
    prose_rows = [
        (text, lang)
        for text, lang in source_rows
        if len(set(text.split())) > 100 and text.count(". ") > 10
    ]
    known_lang_rows = [(text, lang) for text, lang in prose_rows if lang != "fr"]
    short_rows = [(" ".join(text.split()[:3]), lang) for text, lang in known_lang_rows]
    unseen_lang_rows = [(text, None) for text, lang in prose_rows if lang == "fr"]
    # The gibberish is synthetic.
    gibberish_rows = [
        (prose(rng, num_words, string.ascii_lowercase), "en")
        for num_words in (200, 2000, 20_000)
    ] + [("щщщ жжж", "en")]
    retained_rows = set(
        filter_languages(
            spark,
            create_df(
                spark,
                known_lang_rows + short_rows + unseen_lang_rows + gibberish_rows,
                "text STRING, lang STRING",
            ),
            "",
        ).collect()
    )
    assert unseen_lang_rows and retained_rows.isdisjoint(
        unseen_lang_rows + gibberish_rows
    )
    assert sum(row in retained_rows for row in known_lang_rows) >= 0.99 * len(
        known_lang_rows
    )
    assert sum(row in retained_rows for row in short_rows) >= 0.99 * len(short_rows)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []
