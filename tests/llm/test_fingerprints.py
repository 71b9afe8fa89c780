import hashlib
import random
import re

from tallystream.llm import queries
from tallystream.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    diff_snapshots,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, capture_plan


def reference_merkle_root(text: str | None) -> str:
    def hash_parts(*parts: str) -> str:
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(hash_parts("P", paragraph))
        if sections[-1][-1] < "2" or not paragraph.strip(" "):
            sections.append([])
    return hash_parts("R", *(hash_parts("S", *leaves) for leaves in sections if leaves))


def test_merkle_trees_match_reference_and_span_full_text(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "b\na",
        "a\nb\n",
        "ab",
        "\n".join(prose(rng, 2) for _ in range(20_000)),
    ]
    rows = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, texts))
    ).collect()
    assert [row.tree.root for row in rows] == [
        reference_merkle_root(text) for text in texts
    ]
    assert len({row.tree.root for row in rows}) == len({text or "" for text in texts})
    for text, row in zip((text or "" for text in texts), rows):
        assert [
            text[paragraph.start : paragraph.end]
            for section in row.tree.sections
            for paragraph in section.paragraphs
        ] == text.split("\n")


def test_similarity_is_fraction_of_shared_characters(spark):
    pairs = create_df(
        spark,
        [(None, ""), ("abc\nd", "abc\ne"), ("a", "b")],
        "text STRING, other STRING",
    )
    trees = fingerprint_documents(
        fingerprint_documents(pairs), text="other", tree="other"
    )
    assert [
        row[0] for row in trees.select(tree_similarity("tree", "other")).collect()
    ] == [1, 0.5, 0]


def test_snapshot_diff_locates_edits(spark):
    lines = [f"paragraph {number:03d}" for number in range(200)]
    edited_lines = ["new", *lines[:120], "altered", *lines[121:]]
    before = create_df(
        spark,
        [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (3, "gone"), (None, "x")],
    )
    after = create_df(spark, [(1, "\n".join(edited_lines)), (2, "same")])
    edits = diff_snapshots(
        fingerprint_documents(before), fingerprint_documents(after)
    ).drop("section")
    expected = [
        (1, "added", 0, 0, 3),
        (1, "added", 121, 1684, 1691),
        (1, "removed", 120, 1680, 1693),
        (3, "removed", 0, 0, 4),
    ]
    assert_rows(edits, expected)
    old_hashes, new_hashes = (
        {
            section.hash
            for section in fingerprint_documents(snapshot).first().tree.sections
        }
        for snapshot in (before, after)
    )
    assert len(new_hashes - old_hashes) <= 4 < len(new_hashes)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(create_df(spark, [])).collect() == []


def test_query_plan_has_no_python_udfs(spark, sample_tables, capsys):
    assert not re.search(
        "Python|Arrow",
        capture_plan(queries.document_fingerprints(spark, sample_tables), capsys),
    )
