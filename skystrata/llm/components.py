"""Connected components of a document graph."""

from pyspark.sql import DataFrame

from skystrata.functions.sql import aliased_columns
from skystrata.operators.joins import Lookup
from skystrata.runtime.scratch import materialize_with_metrics


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``pairs`` (two id columns) to its ``root``, the smallest id in its component.

    Each node picks its smallest neighbour as its parent. The edge to the parent is then redirected to the grandparent,
    and every other edge to the parents of its endpoints, until each component is a star (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components", 2019). Path lengths halve with each iteration and the
    edge count never grows. No task collects a node's adjacency list, so components can be arbitrarily large.
    """
    edges, n_changed = _deduplicate_edges(
        pairs.toDF("one", "other").selectExpr("*", "true AS moved")
    )
    while n_changed:
        parents = Lookup(
            edges.groupBy("node").agg(*aliased_columns(parent="min(neighbour)")),
            ["node"],
        )
        edges_with_parent = parents.join(edges).withColumnRenamed(
            "parent", "own_parent"
        )
        edges, n_changed = _deduplicate_edges(
            parents.join(edges_with_parent, "left", on=["neighbour"]).select(
                *aliased_columns(
                    one="if(neighbour = own_parent, node, own_parent)",
                    other="coalesce(parent, neighbour)",
                    moved="neighbour != own_parent OR parent IS NOT NULL",
                )
            )
        )
    return edges.toDF("node", "root")


def _deduplicate_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, directed from ``node`` to a smaller ``neighbour``, and the number that changed."""
    endpoints = aliased_columns(
        node="greatest(one, other)", neighbour="least(one, other)"
    )
    edges = (
        pairs.where("one != other")
        .groupBy(*endpoints)
        .agg(*aliased_columns(moved="bool_or(moved)"))
    )
    edges, metrics = materialize_with_metrics(edges, moved="count_if(moved)")
    return edges.drop("moved"), metrics["moved"]
