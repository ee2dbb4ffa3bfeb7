"""Iterative graph algorithms that run to convergence, using joins and aggregations to scale to large graphs."""

import math
from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame

from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.operators.joins import Lookup
from skystrata.runtime.scratch import materialize_with_metrics

_RIDGE = 1e-14


def compute_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float = 1e-10,
    steps_per_checkpoint: int = 8,
) -> DataFrame:
    """Add the normalized PageRank score of each ``node`` as ``share``.

    Each edge has a ``source``, a ``target`` and a transition probability, ``weight``. Teleportation is uniform,
    including from dangling nodes, so the scores are proportional to the solution of visits = 1 + damping *
    inflow(visits). Power iteration stops when no value's relative change in one step exceeds ``tolerance``.

    Hub-and-spoke graphs converge slowly, so each checkpoint extrapolates from the preceding iterates, for as long as
    the residual shrinks at least as fast as plain power iteration guarantees.
    """
    # Null-weight self-loops retain nodes with no incoming edges and carry each node's previous iterates forward.
    self_loops = nodes.selectExpr("node", "node AS target", "double(NULL) AS weight")
    transitions = Lookup(
        edges.selectExpr("source AS node", "target", "double(weight)").union(
            self_loops
        ),
        ["node"],
    )
    rank_columns = [f"visits_{step}" for step in range(steps_per_checkpoint + 1)]
    deltas = [f"({after} - {before})" for before, after in pairwise(rank_columns)]
    latest = rank_columns[-1]
    ranks = nodes.selectExpr("node", f"{1 / (1 - damping)}D AS {rank_columns[0]}")
    residual, extrapolating = math.inf, True
    while True:
        for step in range(1, len(rank_columns)):
            previous = {
                name: f"max(if(weight IS NULL, {name}, NULL))"
                for name in rank_columns[:step]
            }
            updated = {
                rank_columns[
                    step
                ]: f"1 + {damping}D * coalesce(sum({rank_columns[step - 1]} * weight), 0)"
            }
            ranks = (
                transitions.join(ranks)
                .groupBy(*aliased_columns(node="target"))
                .agg(*aliased_columns(**previous, **updated))
            )
        ranks, metrics = materialize_with_metrics(
            ranks,
            unsettled=f"count_if(abs({deltas[-1]}) > {tolerance}D * {latest})",
            total=f"coalesce(sum({latest}), 1)",
            movement=f"sum(abs({deltas[-1]}))",
            products=f"array({comma_separated(f'sum({left} * {right} / {latest})' for left in deltas for right in deltas)})",
        )
        if not metrics["unsettled"]:
            return nodes.join(
                ranks.selectExpr("node", f"{latest} / {metrics['total']}D AS share"),
                "node",
            )
        extrapolating &= metrics["movement"] <= residual * damping**steps_per_checkpoint
        restart_expr = (
            _extrapolate_iterates(rank_columns[1:], metrics["products"])
            if extrapolating
            else latest
        )
        ranks = ranks.selectExpr("node", f"{restart_expr} AS {rank_columns[0]}")
        residual = metrics["movement"]


def compute_hop_counts(nodes: DataFrame, edges: DataFrame, is_start: str) -> DataFrame:
    """Add the shortest-path distance from any start node to each ``node`` as ``hops``, or null if unreachable.

    Runs a breadth-first search, following only the frontier's outgoing edges until the frontier is empty.
    """
    adjacency = Lookup(edges.selectExpr("source AS node", "target"), ["node"])
    visited = nodes.where(is_start).selectExpr("node", "0 AS hops")
    for hops in count(1):
        neighbors = adjacency.join(visited.where(f"hops = {hops - 1}")).selectExpr(
            "target", "hops + 1"
        )
        min_hops = (
            visited.union(neighbors)
            .groupBy("node")
            .agg(*aliased_columns(hops="min(hops)"))
        )
        visited, metrics = materialize_with_metrics(
            min_hops, frontier=f"count_if(hops = {hops})"
        )
        if not metrics["frontier"]:
            return nodes.join(visited, "node", "left")


def _extrapolate_iterates(
    iterates: Sequence[str], inner_products: Sequence[float]
) -> str:
    """Return SQL for the residual-minimizing weighted mean of the iterates, given their deltas' inner products."""
    gram = np.reshape(inner_products, (len(iterates), -1))
    weights = np.linalg.solve(
        gram / gram.trace() + _RIDGE * np.eye(len(gram)), np.ones(len(gram))
    )
    terms = (
        f"{weight}D * {name}" for weight, name in zip(weights / weights.sum(), iterates)
    )
    return f"greatest({' + '.join(terms)}, 1)"
