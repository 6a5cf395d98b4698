"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.llm.corpus import store
from carepace.operators.skew import salted_lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each id in ``pairs`` (``left``, ``right``) to the minimum id in its component, omitting self-mappings.

    Returns ``doc_id`` and ``component_id``. Edges point from the larger id to the smaller. Each iteration relinks a
    node's other neighbours to its smallest one and applies pointer jumping, until every component is a star
    (Liu and Tarjan, 2019). Path lengths shrink geometrically. Joins are salted to handle skew from high-degree roots.
    """
    node = F.greatest("left", "right").alias("node")
    target = F.least("left", "right").alias("target")
    edges = store(
        pairs.where(F.col("left") != F.col("right")).select(node, target).distinct()
    )
    while True:
        parents = store(edges.groupBy("node").agg(F.min("target").alias("parent")))
        is_parent_edge = F.col("target") == F.col("parent")
        relinked_edges = salted_lookup_join(edges, parents, ["node"], "inner").select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("target"))
            .alias("node"),
            "parent",
            (~is_parent_edge).alias("moved"),
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("ahead")
        )
        shortcut_edges = salted_lookup_join(
            relinked_edges, grandparents, ["parent"], skewed_like=parents
        )
        grouped_edges = shortcut_edges.groupBy(
            "node", F.coalesce("ahead", "parent").alias("target")
        )
        edges = store(
            grouped_edges.agg(
                F.bool_or(F.col("moved") | F.col("ahead").isNotNull()).alias("changed")
            )
        )
        if edges.where("changed").isEmpty():
            return edges.select(
                F.col("node").alias("doc_id"), F.col("target").alias("component_id")
            )
