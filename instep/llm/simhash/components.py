"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, when

from instep.functions.columns import col
from instep.operators.skew import Lookup


def connected_components(
    pairs: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Given edges ``(one, other)``, return each non-root ``node`` with its component's minimum node as ``root``.

    The edge count never grows, and a chain of ``n`` nodes converges in about ``log n`` iterations. A node's neighbours
    are only used in aggregations and salted joins, so it is safe for one component to hold most of the graph.
    """
    directed_edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = materialize(directed_edges.where("node != root").distinct())
    while True:
        updated_edges = _small_star_step(_large_star_step(edges))
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = Lookup.of(min_neighbours, ["root"]).join_to(edges, salt=col("node"))
    return joined.select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = Lookup.of(_get_min_neighbours(edges), ["node"]).join_to(
        edges, salt=col("root")
    )
    is_min = col("root") == col("least")
    new_node = when(is_min, col("node")).otherwise(col("root"))
    return joined.select(
        new_node.alias("node"),
        col("least").alias("root"),
        (col("moved") | ~is_min).alias("moved"),
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
