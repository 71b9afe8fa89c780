import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallystream.llm import queries
from tallystream.llm.components import star_components
from tallystream.llm.near_copies import drop_near_duplicates, group_near_duplicates
from tallystream.llm.shingles import SimilarityConfig
from tallystream.plans import get_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_near_duplicates(
    texts: list[str | None], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - config.shingle_words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + config.shingle_words]) for start in starts}
        )
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    edges = [
        (i, j)
        for i, j, overlap, total_size in pairs
        if overlap and 100 * overlap >= config.min_percent * (total_size - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(range(len(texts)), edges).items()
    ]


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.near_copy_groups(spark, sample_tables),
        sample_tables,
        get_reference_sql(queries.near_copy_groups),
    )


def test_groups_spanning_many_tiles_match_brute_force(spark):
    rng = random.Random(0)
    base = prose(rng, 100)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    words = prose(rng, 22).split()
    borderline_texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = (
        [edited(rng, base, rng.randint(0, 4)) for _ in range(90)]
        + chain
        + borderline_texts
    )
    texts += (
        [f"{passage} {prose(rng, 12)}" for _ in range(30)]
        + EDGE_CASE_TEXTS * 2
        + ["Two  WORDS", "two\twords", "É x", "é x"]
    )
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    assert_rows(
        group_near_duplicates(create_documents_df(spark, texts), config, tile_rows=16),
        brute_force_near_duplicates(texts, config),
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = prose(random.Random(1), 50)
    other_text = prose(random.Random(2), 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
        (5, other_text),
        (5, "a"),
        (6, other_text),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text), (3, None), (4, None), (None, text), (5, "a")],
    )


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []


def test_star_components_handles_chains_hubs_and_cycles(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (70, 70),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = star_components(create_df(spark, edges, "id BIGINT, other BIGINT"))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    words = prose(random.Random(4), 1000).split()
    texts = [
        " ".join(part)
        for start in range(0, 1000, 20)
        for part in (words[start : start + 18], words[start + 2 : start + 20])
    ]
    (batch,) = SimilarityConfig(shingle_words=1).sketch(
        [pa.record_batch({"id": range(len(texts)), "text": texts})]
    )
    signatures = np.array(
        [list(signature) for signature in batch["signature"].to_pylist()]
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.02)


def test_band_rows_and_min_agreement_are_derived_from_threshold():
    assert [
        (SimilarityConfig(min_percent=percent).band_rows) for percent in (80, 85, 100)
    ] == [5, 6, 192]
    assert (
        120 < SimilarityConfig().min_agreement < 130
        and SimilarityConfig(min_percent=100).min_agreement == 192
    )
