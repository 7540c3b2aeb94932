"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
the number of steps is roughly logarithmic in the size of the largest component.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from airshed.llm.tables import Store, lookup_join


def find_connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, parent)`` for every linked non-root node. The parent is the root: its component's smallest node.

    ``links`` is an undirected edge list with two long columns.
    """
    endpoints = links.toDF("one", "other").filter("one != other")
    edges = store(
        endpoints.select(
            greatest("one", "other").alias("node"),
            least("one", "other").alias("parent"),
        )
    )
    steps = cycle((_large_star, _small_star))
    while True:
        degrees = store(_compute_degrees(edges))
        if degrees.filter("parents > 1 OR (parents = 1 AND children > 0)").isEmpty():
            return edges
        edges = store(next(steps)(edges, degrees.filter("parents > 0")).distinct())


def _compute_degrees(edges: DataFrame) -> DataFrame:
    parent_nodes = edges.select(
        col("parent").alias("node"), lit(None).cast("long").alias("parent")
    )
    return (
        edges.unionByName(parent_nodes)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            count("parent").alias("parents"),
            count_if(isnull("parent")).alias("children"),
        )
    )


def _large_star(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = degrees.select(
        col("node").alias("parent"), "lowest", col("children").alias("count")
    )
    joined = lookup_join(edges, min_parents, ["parent"], "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = degrees.select("node", "lowest", col("parents").alias("count"))
    joined = lookup_join(edges, min_parents, ["node"], spread_by="parent")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))
