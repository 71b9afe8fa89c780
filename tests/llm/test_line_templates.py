import random
from collections import Counter

from tallystream.llm import queries
from tallystream.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, fetch_rows


def test_removes_injected_templates_and_preserves_other_lines(spark):
    rng = random.Random(0)
    content_lines = [
        [f"It was {prose(rng, 6)}", "", f"{doc_id} {doc_id * 7} 1.5", prose(rng, 30)]
        for doc_id in range(40)
    ]
    for lines in content_lines[:9]:
        lines += ["Just nine documents say this."] * 2
    texts = [
        "\n".join(
            [
                f"Page {doc_id} of 40",
                *lines[:2],
                f"Posted by {prose(rng, 1)} in the {('news', 'sport', 'arts', 'food', 'tech')[doc_id % 5]} section today",
                *lines[2:],
                " All  rights reserved.\r" if doc_id % 2 else "All rights reserved.",
            ]
        )
        for doc_id, lines in enumerate(content_lines)
    ]
    result = drop_recurring_lines(create_documents_df(spark, texts + EDGE_CASE_TEXTS))
    unchanged_rows = [
        (doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 40)
    ]
    assert_rows(
        result.docs,
        [(doc_id, "\n".join(lines), 3) for doc_id, lines in enumerate(content_lines)]
        + unchanged_rows,
    )
    templates = [
        "Page <*> of <*>",
        "Posted by <*> in the <*> section today",
        "All rights reserved.",
    ]
    assert_rows(result.templates, [(template, 40, 40) for template in templates])


def edited(line: str, positions, replacement: str) -> str:
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(line.split())
    )


def test_removes_variants_that_meet_similarity_threshold(spark):
    line = prose(random.Random(0), 10)
    removed_lines = (
        [line] * 10
        + [edited(line, [5], "one"), edited(line, [2, 6, 9], "three")]
        + ["1 2 3 4"] * 10
    )
    retained_lines = [edited(line, [3, 4, 7, 8], "four"), "1 2 3 5"]
    cleaned = drop_recurring_lines(
        create_documents_df(spark, removed_lines + retained_lines)
    ).docs
    assert_rows(
        cleaned.select("doc_id", "text"),
        enumerate([""] * len(removed_lines) + retained_lines),
    )


def test_unique_variants_count_toward_same_template(spark):
    rng = random.Random(0)
    frequent_line = prose(rng, 12)
    infrequent_line = prose(rng, 12)
    removed_lines = [
        edited(frequent_line, [position], "other") for position in range(2, 12)
    ]
    retained_lines = [
        edited(infrequent_line, [position], "other") for position in range(2, 11)
    ]
    result = drop_recurring_lines(
        create_documents_df(spark, removed_lines + retained_lines)
    )
    assert_rows(
        result.docs.select("doc_id", "text"), enumerate([""] * 10 + retained_lines)
    )
    assert_rows(result.templates.drop("template"), [(10, 10)])


def test_wildcard_count_is_limited_only_by_fixed_token_ratio(spark):
    rng = random.Random(0)
    templates = {
        num_wildcards: edited(prose(rng, 25), range(2, 2 + 3 * num_wildcards, 3), "<*>")
        for num_wildcards in range(4, 9)
    }
    lines_by_doc = [
        [
            " ".join(
                prose(rng, 1) if token == "<*>" else token for token in template.split()
            )
            for template in templates.values()
        ]
        for _ in range(20)
    ]
    result = drop_recurring_lines(
        create_documents_df(spark, ["\n".join(lines) for lines in lines_by_doc])
    )
    assert_rows(
        result.docs,
        [(doc_id, lines[-1], 4) for doc_id, lines in enumerate(lines_by_doc)],
    )
    assert_rows(
        result.templates,
        [(templates[num_wildcards], 20, 20) for num_wildcards in range(4, 8)],
    )


def test_keep_first_preserves_first_document_and_duplicate_rows_count_once(
    spark, as_if_large
):
    rows = [
        (None, "menu\nx"),
        (7, "menu\ny"),
        (8, "menu\n \nmenu"),
        *[(9, "menu\nmy own")] * 30,
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    cleaned = drop_recurring_lines(
        docs,
        TemplateTree(min_documents=3),
        keep_first=True,
        keep_emptied=False,
        count_column=None,
    ).docs
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned.select("doc_id", "text"),
        [(None, "x"), (7, "menu\ny"), *[(9, "my own")] * 30],
    )


def test_query_removes_all_frequent_lines_with_few_false_positives(
    spark, larger_tables
):
    lines_by_doc = {
        doc_id: text.split("\n")
        for doc_id, text in fetch_rows(
            larger_tables, "SELECT doc_id, text FROM documents"
        )
    }
    doc_frequency = Counter(
        line for lines in lines_by_doc.values() for line in set(lines)
    )
    expected = {
        doc_id: "\n".join(
            line for line in lines if doc_frequency[line] < 10 or not line.strip()
        )
        for doc_id, lines in lines_by_doc.items()
    }
    cleaned = {
        row.doc_id: row.text
        for row in queries.without_recurring_lines(spark, larger_tables).collect()
    }
    assert all(
        doc_frequency[line] < 10
        for text in cleaned.values()
        for line in text.split("\n")
        if line.strip()
    )
    assert sum(
        cleaned[doc_id] == text for doc_id, text in expected.items()
    ) >= 0.98 * len(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(create_df(spark, [])).docs.collect() == []
