import itertools
import re

import numpy as np
import pytest

from tallystream.operators.graph import connected_components, page_rank
from tallystream.plans.text.queries import word_graph_rank
from tests.support import fetch_rows, extract_words


def exact_pagerank(nodes, edges):
    """Solve for the random walk's stationary distribution with dense linear algebra."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - damped_transitions,
                np.full(len(index), 0.15 / len(index)),
            ),
        )
    )


def test_word_scores_match_exact_page_rank(spark, sample_tables):
    texts = fetch_rows(
        sample_tables, "SELECT file_text FROM text_files WHERE file_text IS NOT NULL"
    )
    lines = [
        extract_words(line) for (text,) in texts for line in re.split("[\r\n]", text)
    ]
    edges = [(*pair, 1) for line in lines for pair in itertools.pairwise(line)]
    scores = dict(word_graph_rank(spark, sample_tables).collect())
    assert scores == pytest.approx(
        exact_pagerank({word for line in lines for word in line}, edges), rel=1e-6
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_page_rank_handles_hub_rank_sinks_and_isolated_node(spark, as_if_large):
    leaves = [f"leaf{n}" for n in range(25)]
    edges = [("hub", leaf, n + 1) for n, leaf in enumerate(leaves)]
    edges += [
        ("leaf0", "loop", 1),
        ("loop", "loop", 2),
        ("leaf1", "ping", 1),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
    ]
    nodes = [*leaves, "hub", "loop", "ping", "pong", "lone"]
    edges_df = spark.createDataFrame(
        edges + [(n, None, 9) for n in nodes],
        "source STRING, target STRING, weight BIGINT",
    )
    assert dict(page_rank(edges_df).collect()) == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-6
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_connected_components_finds_long_chain_star_and_pair(spark):
    groups = [range(600), range(1000, 1100), range(2000, 2002)]
    edges = [
        *itertools.pairwise(groups[0]),
        *((1050, n) for n in groups[1]),
        tuple(groups[2]),
    ]
    assignments = connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    ).collect()
    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]
