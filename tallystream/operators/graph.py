"""PageRank and connected components over an edge table.

Both algorithms are iterative and checkpoint their state to the shared scratch directory, so that
losing an executor requires recomputing only a few steps.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallystream.operators.joins import Lookup, Salting
from tallystream.scratch import cached, materialize
from tallystream.session import session_conf

_STEPS_PER_CYCLE = 8
_HISTORY_STEPS = 3
_MAX_CYCLES = 100
_LINKS_PER_TASK = 4_000_000
_MIN_LINKS_PER_TASK = 100_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over (source, target, weight) edges and return (node, score). Scores sum to 1.

    Every node must appear as a source, with a null target if necessary. Up to normalization, the
    scores solve `x = 1 + damping * (incoming contributions from x)`, which also accounts for
    teleportation from dangling nodes. An iteration needs no global sum, so a cycle of iterations runs
    as one Spark job with one pre-aggregated shuffle per iteration and no reshuffling of the edges.
    The algorithm converges when no score's relative change exceeds `tolerance`.
    """
    edges = materialize(edges)
    nodes = Lookup.of(
        edges.groupBy(col("source").alias("node"))
        .agg(expr("sum(weight) FILTER (WHERE target IS NOT NULL) AS total"))
        .withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.select(expr("node AS source"), expr("id AS source_id"), "total")
    targets = nodes.select(expr("node AS target"), expr("id AS target_id"))
    transitions = targets.join(
        sources.join(edges, ["source"]), ["target"], same_keys=edges
    ).selectExpr(
        "source_id AS id", "target_id", f"{damping}D * weight / total AS share"
    )
    # Add a zero-weight self-loop to every node so that nodes with no incoming edges aren't dropped.
    scores = _solve_page_rank(
        materialize(transitions.union(nodes.rows.selectExpr("id", "id", "0D"))),
        tolerance,
    )
    return nodes.rows.join(scores, "id").select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of undirected (source, target) edges.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the smallest hash among itself and its neighbors. This shrinks the graph by a
    constant fraction, so even a chain of n nodes takes O(log n) iterations.
    """
    edges = materialize(edges.select("source", "target"))
    components = None
    for seed in itertools.count():
        representatives = Lookup.of(_find_representatives(edges, seed))
        components = (
            representatives.rows
            if components is None
            else _relabel(components, "component", representatives)
        )
        contracted_edges = _relabel(
            _relabel(edges, "source", representatives), "target", representatives
        )
        edges = materialize(contracted_edges.filter("source <> target").distinct())
        if edges.isEmpty():
            return materialize(components)


def _solve_page_rank(links: DataFrame, tolerance: float) -> DataFrame:
    """Run PageRank to convergence on (id, target_id, share) links and return (id, score)."""
    spark = links.sparkSession
    link_count = links.count()
    usable_cores = min(
        spark.sparkContext.defaultParallelism, link_count // _MIN_LINKS_PER_TASK
    )
    num_partitions = max(2, usable_cores, math.ceil(link_count / _LINKS_PER_TASK))
    salting = Salting.plan(links, ["id"])
    static_plan_conf = {
        # AQE would change the shuffle partition count, forcing repeated reshuffles of the links.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Let identical iterations reuse generated code, so that it is compiled only once.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    partitioned = salting.split(links).repartition(num_partitions, *salting.join_keys)
    with session_conf(spark, static_plan_conf), cached(partitioned):
        scores = links.filter("share = 0").selectExpr("id", "1D AS x0").distinct()
        for _ in range(_MAX_CYCLES):
            for steps_left in reversed(range(_STEPS_PER_CYCLE)):
                scores = _page_rank_step(
                    partitioned,
                    salting,
                    scores,
                    remembered=max(_HISTORY_STEPS - steps_left, 0),
                )
            scores, max_change, total = _extrapolate(materialize(scores))
            if max_change <= tolerance:
                return scores.select("id", (col("x0") / total).alias("score"))
    raise RuntimeError(
        f"PageRank still changed by {max_change:.1e} after {_MAX_CYCLES} cycles."
    )


def _page_rank_step(
    links: DataFrame, salting: Salting, scores: DataFrame, remembered: int
) -> DataFrame:
    """Compute the next scores as `x0`, retaining the previous `remembered` iterates as `x1`, `x2`, etc."""
    prior_scores = [
        expr(f"max(if(id = target_id, x{lag}, NULL)) AS x{lag + 1}")
        for lag in range(remembered)
    ]
    return (
        links.join(salting.replicate(scores).hint("shuffle_hash"), salting.join_keys)
        .groupBy(expr("target_id AS id"))
        .agg(expr("1 + sum(share * x0) AS x0"), *prior_scores)
    )


def _extrapolate(scores: DataFrame) -> tuple[DataFrame, float, float]:
    """Combine the last few iterates to minimize the residual (reduced rank extrapolation).

    This removes the slowly decaying error terms that otherwise take most of the iterations. Returns
    the extrapolated scores as `x0`, the maximum relative change in the last iteration, and the sum
    of the extrapolated scores.
    """
    lags = range(_HISTORY_STEPS)
    deltas = [f"(x{lag} - x{lag + 1})" for lag in lags]
    products_sql = ", ".join(
        f"sum({a} * {b} / greatest(x0, 1))" for a in deltas for b in deltas
    )
    sums_sql = ", ".join(f"sum(x{lag})" for lag in lags)
    max_change_sql = f"max(abs{deltas[0]} / greatest(x0, 1))"
    max_change, gram, totals = scores.selectExpr(
        max_change_sql, f"array({products_sql})", f"array({sums_sql})"
    ).first()
    if max_change is None:
        return scores, 0.0, 1.0

    # Least squares with weights constrained to sum to 1: the latest iterate's weight is 1 minus the rest.
    gram = np.reshape(gram, (len(lags), len(lags)))
    rhs = gram[0, 0] - gram[1:, 0]
    prior_weights = np.linalg.lstsq(
        gram[1:, 1:] - gram[0, 1:] + rhs[:, None], rhs, rcond=1e-12
    )[0]
    weights = np.append(1 - prior_weights.sum(), prior_weights)
    weighted_sum_sql = " + ".join(
        f"{weight:.17e}D * x{lag}" for lag, weight in zip(lags, weights)
    )
    return (
        scores.selectExpr("id", f"{weighted_sum_sql} AS x0"),
        max_change,
        float(weights @ totals),
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    min_endpoint = least(build_sort_key("source"), build_sort_key("target")).alias(
        "best"
    )
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, representatives: Lookup) -> DataFrame:
    renamed = representatives.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    joined = renamed.join(df, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
