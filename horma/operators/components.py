"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from horma.runtime import settle, settle_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node of its `component`.

    The minimum nodes themselves are omitted, as are nodes with no edge to another node.
    """
    src, dst = edges.columns
    current_edges = settle(
        edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .where(col("high") != col("low"))
        .distinct()
    )
    while True:
        min_neighbors = _lowest_neighbors(current_edges)
        star_edges = settle(_large_star(current_edges, min_neighbors))
        if _is_star_forest(star_edges):
            return star_edges.toDF("node", "component")
        # A checkpoint would propagate its size estimate, which each iteration raises to a higher power.
        current_edges = settle_as_table(
            _small_star(star_edges, _lowest_neighbors(star_edges))
        )


def _lowest_neighbors(edges: DataFrame) -> DataFrame:
    return settle(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame, min_neighbors: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    return (
        edges.join(min_neighbors.withColumnRenamed("node", "low"), "low", "left")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, min_neighbors: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbors.withColumnRenamed("node", "high"), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("open"))
        .where("open")
        .isEmpty()
    )
