"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.skew import aggregate_for_skew_join
from landloom.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node of a (doc_id, linked_id) edge list to the smallest node in its component.

    The smallest node itself has no output row. In each iteration, a node takes its smallest
    neighbour as its parent, the edge to the parent is redirected to the grandparent (pointer
    jumping), and all other edges are redirected to the parents of their endpoints. The edge count
    never grows, chain lengths halve, and no task has to gather a node's full adjacency list.
    """
    edges = input_edges.selectExpr(
        "doc_id AS one", "linked_id AS other", "true AS moved"
    )
    while True:
        edges = materialize(
            edges.filter("one != other")
            .groupBy(
                F.greatest("one", "other").alias("high"),
                F.least("one", "other").alias("low"),
            )
            .agg(F.max("moved").alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.selectExpr("high AS doc_id", "low AS linked_id")
        parents = aggregate_for_skew_join(edges, "high", F.min("low"))
        edges = (
            edges.join(parents.toDF("high", "high_parent"), "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .selectExpr(
                "if(low = high_parent, high, high_parent) AS one",
                "coalesce(low_parent, low) AS other",
                "low != high_parent OR low_parent IS NOT NULL AS moved",
            )
        )
