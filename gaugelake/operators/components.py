"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically rather than linearly with path length. No step
collects adjacency lists, so high-degree nodes are handled with aggregations and lookup joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.skew import lookup_join
from gaugelake.runtime import checkpoint, measure


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own."""
    current_edges = _normalise_edges(edges, F.col(src_col), F.col(dst_col))
    while True:
        bidirectional_edges = current_edges.selectExpr(
            "high AS node", "low AS neighbour"
        ).union(current_edges.select("low", "high"))
        node_stats = measure(
            bidirectional_edges.groupBy("node").agg(
                F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
            ),
            tangled=F.count_if(
                (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not node_stats.facts["tangled"]:
            return current_edges.selectExpr("high AS node", "low AS root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        min_neighbours = node_stats.narrowed(
            node_stats.frame.withColumnRenamed("node", "low")
        )
        current_edges = _normalise_edges(
            lookup_join(current_edges, min_neighbours, ["low"], weight="degree"),
            F.col("high"),
            F.least("low", "lowest"),
        )

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = current_edges.groupBy("high").agg(
            F.min("low").alias("lowest"), F.count("*").alias("degree")
        )
        new_src = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        current_edges = _normalise_edges(
            lookup_join(current_edges, min_neighbours, ["high"], weight="degree"),
            new_src,
            F.col("lowest"),
        )


def _normalise_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return checkpoint(ordered_edges.distinct())
