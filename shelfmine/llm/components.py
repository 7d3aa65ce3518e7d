"""Connected components via the alternating large-star/small-star algorithm.

See Kiveris et al. 2014, "Connected Components in MapReduce and Beyond".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.operators.skew import salted_join
from shelfmine.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of the edges ``a, b``. A root is its component's smallest node.

    The number of iterations is logarithmic in the longest path, and the edge count never increases. Each iteration
    is checkpointed. No task collects a node's full adjacency list: only aggregations and salted joins are used.
    """
    edges = edges_df.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialize(edges.distinct())
        node_stats = materialize(_summarize_neighbours(edges))
        if node_stats.filter("below > 1 OR (below = 1 AND above > 0)").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(materialize(_large_star(edges, node_stats)))


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Count each node's larger (``above``) and smaller (``below``) neighbours, and find the ``lowest`` smaller one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", "low", "low", F.lit(None)).alias("node", "lower")
    )
    return endpoints.groupBy("node").agg(
        F.count_if(F.isnull("lower")).alias("above"),
        F.count("lower").alias("below"),
        F.min("lower").alias("lowest"),
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    lookup = node_stats.filter("above > 0").select(
        F.col("node").alias("low"), "above", "lowest"
    )
    joined = salted_join(edges, lookup, ["low"], ["high"], size="above")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    lookup = edges.groupBy("high").agg(
        F.count("*").alias("below"), F.min("low").alias("lowest")
    )
    joined = salted_join(edges, lookup, ["high"], ["low"], size="below")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))
